"""Hourly means of PM2.5 and what is read from them: the NowCast and comparisons of stations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.aqi import PM25_BANDS, Band, aqi_category, aqi_index
from smogwatch.operators.nearest import nearest, valid_place
from smogwatch.operators.quality import is_pm25, plausible_value
from smogwatch.session import materialize

NOWCAST_HOURS = 12


def usable_pm25() -> Column:
    """A plausible PM2.5 reading whose sensor and time are known."""
    return is_pm25() & plausible_value() & F.col("ts").isNotNull() & F.col("sensor_id").isNotNull()


def _hour() -> Column:
    return F.date_trunc("hour", "ts").alias("hour")


def nowcast_aqi(readings: DataFrame, bands: Sequence[Band] = PM25_BANDS) -> DataFrame:
    """The EPA NowCast of every sensor and hour: the current AQI from a weighted mean of the last twelve hours.

    Recent hours weigh more, and the more so the more the concentration changes. A sensor has a NowCast for an hour if
    two of the last three hours have readings; the hour itself may lack them. Readings are averaged by hour before
    anything is ordered, so a sensor's window holds at most one row for each hour of the history.
    """
    means = readings.filter(usable_pm25()).groupBy("sensor_id", _hour()).agg(F.avg("value").alias("mean"))
    number = F.floor(F.unix_seconds("hour") / 3600)
    by_sensor = Window.partitionBy("sensor_id").orderBy("n")
    numbered = means.select("sensor_id", number.alias("n"), "mean").withColumn("next", F.lead("n").over(by_sensor))
    # The hour after one with readings may have a NowCast without readings of its own.
    own = F.struct("n", "mean")
    after = F.struct((F.col("n") + 1).alias("n"), F.lit(None).cast("double").alias("mean"))
    hours = numbered.select("sensor_id", F.inline(
        F.when(F.col("next") == F.col("n") + 1, F.array(own)).otherwise(F.array(own, after))))
    seen = F.collect_list(F.when(F.col("mean").isNotNull(), F.struct("n", "mean"))).over(
        by_sensor.rangeBetween(1 - NOWCAST_HOURS, 0))
    recent = F.filter("seen", lambda x: x["n"] > F.col("n") - 3)
    lowest, highest = (pick(F.transform("seen", lambda x: x["mean"])) for pick in (F.array_min, F.array_max))
    weighed = hours.withColumn("seen", seen).where(F.size(recent) >= 2).withColumn(
        "weight", F.when(highest == 0, 1.0).otherwise(F.greatest(lowest / highest, F.lit(0.5))))

    def total(term) -> Column:
        return F.aggregate("seen", F.lit(0.0), lambda s, x: s + term(x) * F.pow("weight", F.col("n") - x["n"]))

    cast = weighed.withColumn("nowcast", total(lambda x: x["mean"]) / total(lambda x: F.lit(1.0)))
    rounded = F.round("nowcast", 6)
    return cast.select("sensor_id", F.timestamp_seconds(F.col("n") * 3600).alias("hour"), F.size("seen").alias("hours"),
                       "nowcast", aqi_index(rounded, bands).alias("aqi"), aqi_category(rounded, bands).alias("category"))


def _paired(readings: DataFrame, low_cost: str, official: str) -> tuple[DataFrame, DataFrame]:
    """Each low-cost sensor with its nearest official station, and the hours in which both have means.

    A station stands where its newest reading says. One pass over the history gives both hourly means and places.
    """
    rows = readings.filter(usable_pm25() & valid_place() & F.col("source").isin(low_cost, official))
    hours = materialize(rows.groupBy("source", "sensor_id", _hour()).agg(
        F.avg("value").alias("mean"), F.max(F.struct("ts", "id", "lat", "lon")).alias("newest")), "station-hours")

    def stations(source: str) -> DataFrame:
        return (hours.where(F.col("source") == source).groupBy(F.col("sensor_id").alias("id"))
                .agg(F.max("newest").alias("newest")).select("id", "newest.lat", "newest.lon"))

    def means(source: str, name: str, mean: str) -> DataFrame:
        return hours.where(F.col("source") == source).select(F.col("sensor_id").alias(name), "hour", F.col("mean").alias(mean))

    pairs = materialize(nearest(stations(low_cost), stations(official)).select(
        F.col("id").alias("sensor_id"), F.col("nearest_id").alias("station_id"), "distance_km"), "station-pairs")
    shared = (means(low_cost, "sensor_id", "sensor_mean").join(pairs.select("sensor_id", "station_id"), "sensor_id")
              .join(means(official, "station_id", "station_mean"), ["station_id", "hour"]))
    return pairs, shared


def low_cost_bias(readings: DataFrame, low_cost: str = "purpleair", official: str = "airnow") -> DataFrame:
    """Each low-cost sensor against its nearest official station, over the hours that both have readings for."""
    pairs, shared = _paired(readings, low_cost, official)
    compared = shared.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("sensor_mean").alias("sensor_avg"), F.avg("station_mean").alias("station_avg"))
    return pairs.join(compared, "sensor_id", "left").select(
        "sensor_id", "station_id", "distance_km", F.coalesce("hours", F.lit(0)).cast("bigint").alias("shared_hours"),
        "sensor_avg", "station_avg")


def fit_correction(readings: DataFrame, low_cost: str = "purpleair", official: str = "airnow") -> tuple[float, float, int]:
    """Intercept, slope and number of points of the line that leads from low-cost to official hourly means.

    Least squares over the shared hours of all pairs; without two different low-cost means the line changes nothing.
    """
    _, shared = _paired(readings, low_cost, official)
    y, x = "station_mean", "sensor_mean"
    fit = shared.agg(F.count(F.lit(1)), F.min(x) < F.max(x), F.regr_intercept(y, x), F.regr_slope(y, x)).first()
    return (fit[2], fit[3], fit[0]) if fit[1] else (0.0, 1.0, fit[0])


def corrected(readings: DataFrame, intercept: float, slope: float, low_cost: str = "purpleair") -> DataFrame:
    """Plausible PM2.5 readings of the low-cost network with their corrected value, never below 0."""
    value = F.greatest(F.lit(intercept) + F.lit(slope) * F.col("value"), F.lit(0.0))
    return (readings.filter(is_pm25() & plausible_value() & (F.col("source") == low_cost))
            .select("id", "value", value.alias("corrected")))


def archive_vs_live(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Archive and live OpenAQ readings of each location, hour by hour, whether one side has them or both.

    ``sensors`` tells where live sensors stand. Both sides are brought to one row for each location and hour by the
    same aggregate, so nothing is joined but the directory, and a busy sensor shrinks before it is moved.
    """
    archive = F.col("source") == "openaq_archive"
    hours = (readings.filter(usable_pm25() & F.col("source").isin("openaq", "openaq_archive"))
             .groupBy(archive.alias("archive"), "sensor_id", _hour())
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total")))
    placed = hours.where(~F.col("archive")).join(
        sensors.where("location_id IS NOT NULL").select("sensor_id", "location_id"), "sensor_id")
    columns = ["location_id", "hour", "archive", "rows", "total"]
    both = hours.where("archive").withColumnRenamed("sensor_id", "location_id").select(columns).unionByName(placed.select(columns))
    side = {"archive": F.col("archive"), "live": ~F.col("archive")}
    sums = both.groupBy("location_id", "hour").agg(
        *[F.coalesce(F.sum(F.when(of, F.col("rows"))), F.lit(0)).alias(f"{name}_rows") for name, of in side.items()],
        *[F.sum(F.when(of, F.col("total"))).alias(f"{name}_total") for name, of in side.items()])
    return sums.select("location_id", "hour", "archive_rows", "live_rows", *[
        F.try_divide(f"{name}_total", f"{name}_rows").alias(f"{name}_avg") for name in side])
