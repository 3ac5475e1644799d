"""Alert-log and coverage reports: counts, latency, newest alerts, hotspots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.aqi import ALERT_AQI, PM25_BANDS, Band, aqi_category, aqi_index
from smogwatch.functions.numbers import round_half_up, seconds_between
from smogwatch.operators.quality import is_pm25, plausible_value
from smogwatch.schemas import ALERT_COLUMNS


def latency_seconds() -> Column:
    """Detection latency of an alert: write time minus reading time."""
    return seconds_between(F.col("ingested_at"), F.col("ts"))


def alerts_by_level(alerts: DataFrame) -> DataFrame:
    """Alert count per level (NULL is a level), dashboard order."""
    return (alerts.groupBy("level").agg(F.count(F.lit(1)).alias("alerts"))
            .orderBy(F.col("alerts").desc(), F.col("level").asc_nulls_first()))


def alert_latency(alerts: DataFrame) -> DataFrame:
    """Total alerts and mean and maximum latency in seconds, one decimal.

    Rows with a NULL ts count in the total only. No rows gives a total of 0
    and NULL latencies (a global aggregate always returns one row).
    """
    lat = latency_seconds()
    return alerts.agg(
        F.count(F.lit(1)).alias("total"),
        round_half_up(F.avg(lat)).alias("avg_seconds"),
        round_half_up(F.max(lat)).alias("max_seconds"))


def latency_by_source(alerts: DataFrame) -> DataFrame:
    """Unrounded mean and maximum latency per provider (NULL is a group)."""
    lat = latency_seconds()
    return alerts.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"), F.avg(lat).alias("avg_seconds"),
        F.max(lat).alias("max_seconds"))


def detection_lanes(alerts: DataFrame, batch_seconds: int = 3600) -> DataFrame:
    """Detection delay of the alert stream by level, beside that of a batch run at every full hour.

    An alert that a repeated drain wrote again counts once, from its first write. Alerts without a time are left out.
    """
    once = (alerts.filter(F.col("ts").isNotNull()).groupBy(*ALERT_COLUMNS)
            .agg(F.min("ingested_at").alias("ingested_at")))
    period = batch_seconds * 1_000_000
    delays = once.select("level", latency_seconds().alias("stream"),
                         ((period - F.pmod(F.unix_micros("ts"), F.lit(period))) / 1_000_000).alias("batch"))
    return delays.groupBy("level").agg(
        F.count(F.lit(1)).alias("alerts"), F.avg("stream").alias("stream_avg"), F.max("stream").alias("stream_max"),
        F.avg("batch").alias("batch_avg"), F.max("batch").alias("batch_max"),
        F.count_if(F.col("stream") < F.col("batch")).alias("stream_first"))


def approx_latency_quantiles(alerts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p95 and p99 latency per source with a bounded-memory sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose
    rank error is 1/accuracy of the group size, merged map-side.
    """
    q = F.percentile_approx(latency_seconds(), [0.5, 0.95, 0.99], accuracy)
    return (alerts.filter(F.col("ts").isNotNull())
            .groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("source", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def newest_first() -> tuple:
    """NULL ts first (PostgreSQL's DESC), then ts descending, then id descending."""
    return (F.col("ts").desc_nulls_first(), F.col("id").desc())


def recent_alerts(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k newest alerts (NULL ts first, then id descending) with a rank."""
    top = alerts.orderBy(*newest_first()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*newest_first())).alias("rank"),
                      "sensor_id", "pollutant", "value", "level", "ts")


def coverage(readings: DataFrame) -> DataFrame:
    """PM2.5 rows, exact distinct stations and exact distinct sources."""
    return (readings.filter(is_pm25())
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("sensor_id").alias("stations"),
                 F.count_distinct("source").alias("sources")))


def approx_coverage(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Coverage with HyperLogLog++ estimates (relative standard deviation ``rsd``).

    One pass with mergeable sketches instead of one shuffle per exact
    distinct count.
    """
    return (readings.filter(is_pm25())
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("sensor_id", rsd).cast("double").alias("stations_est"),
                 F.approx_count_distinct("source", rsd).cast("double").alias("sources_est")))


def monthly_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct alerting sensors per UTC month and level."""
    return (alerts.filter(F.col("ts").isNotNull())
            .groupBy(F.date_trunc("month", "ts").alias("month"), "level")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("sensor_id").alias("sensors")))


def _plausible_pm25_in_period(readings: DataFrame, start=None, end=None) -> DataFrame:
    kept = readings.filter(is_pm25() & plausible_value() & F.col("ts").isNotNull())
    if start is not None:
        kept = kept.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        kept = kept.filter(F.col("ts") < F.lit(end).cast("timestamp"))
    return kept


def hotspot_cells(readings: DataFrame, cell: float = 0.5, start=None, end=None,
                  threshold: int = ALERT_AQI, bands: Sequence[Band] = PM25_BANDS) -> DataFrame:
    """Grid cells of ``cell`` degrees with their breach counts and shares."""
    aqi = aqi_index("value", bands)
    size = F.lit(float(cell))

    def corner(degrees: str) -> Column:  # floor gives a whole number, which can't be NaN
        return F.when(F.isnan(degrees), F.col(degrees)).otherwise((F.floor(F.col(degrees) / size) * size).cast("double"))

    return (_plausible_pm25_in_period(readings, start, end)
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .groupBy(corner("lat").alias("cell_lat"), corner("lon").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count_distinct("sensor_id").alias("n_sensors"),
                 F.count_if(aqi >= F.lit(threshold)).alias("n_breaches"),
                 F.avg("value").alias("mean_value"))
            .withColumn("breach_share", F.col("n_breaches") / F.col("n_readings"))
            .select("cell_lat", "cell_lon", "n_readings", "n_sensors", "n_breaches",
                    "breach_share", "mean_value"))


def hotspot_sensors(readings: DataFrame, k: int = 20, start=None, end=None,
                    threshold: int = ALERT_AQI, bands: Sequence[Band] = PM25_BANDS) -> DataFrame:
    """The k sensors with the most breaches, with their largest AQI."""
    aqi = aqi_index("value", bands)
    per_sensor = (_plausible_pm25_in_period(readings, start, end)
                  .filter(F.col("sensor_id").isNotNull())
                  .groupBy("sensor_id")
                  .agg(F.count_if(aqi >= F.lit(threshold)).alias("n_breaches"),
                       F.count(F.lit(1)).alias("n_readings"), F.max(aqi).alias("max_aqi"))
                  .filter(F.col("n_breaches") > 0))
    order = (F.col("n_breaches").desc(), F.col("sensor_id").asc())
    return (per_sensor.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                    "sensor_id", "n_breaches", "n_readings", "max_aqi"))


def sensor_uptime(readings: DataFrame) -> DataFrame:
    """Share of a UTC month's hours in which a sensor sent a plausible PM2.5 reading.

    Hours are de-duplicated per (sensor, month, hour) first, a partial
    aggregate that collapses a busy sensor's rows before the shuffle, and
    only then counted per month.
    """
    hours = (readings
             .filter(is_pm25() & plausible_value() & F.col("ts").isNotNull()
                     & F.col("sensor_id").isNotNull())
             .select("sensor_id", F.date_trunc("month", "ts").alias("month"),
                     F.date_trunc("hour", "ts").alias("hour"))
             .distinct())
    month_hours = (F.unix_seconds(F.col("month") + F.expr("INTERVAL 1 MONTH"))
                   - F.unix_seconds(F.col("month"))) / F.lit(3600)
    return (hours.groupBy("sensor_id", "month").agg(F.count(F.lit(1)).alias("hours_with_data"))
            .withColumn("hours_in_month", month_hours.cast("bigint"))
            .withColumn("uptime", F.col("hours_with_data") / F.col("hours_in_month")))


def daily_aqi(readings: DataFrame, bands: Sequence[Band] = PM25_BANDS) -> DataFrame:
    """Per sensor and UTC day: the mean of plausible PM2.5 readings and its AQI.

    The EPA reports PM2.5 on the daily (24-hour) mean, which smooths single
    spikes that the per-reading score alerts on. The mean is scored with the
    same bands as a single reading.
    """
    daily = (readings
             .filter(is_pm25() & plausible_value() & F.col("ts").isNotNull()
                     & F.col("sensor_id").isNotNull())
             .groupBy("sensor_id", F.to_date("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_value")))
    return daily.select("sensor_id", "day", "n_readings", "mean_value",
                        aqi_index("mean_value", bands).alias("aqi"),
                        aqi_category("mean_value", bands).alias("category"))
