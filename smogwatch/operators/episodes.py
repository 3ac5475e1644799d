"""Breaches in the order of time: pollution episodes, and the time between alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.aqi import ALERT_AQI, aqi_index
from smogwatch.operators.hourly import usable_pm25


def pollution_episodes(readings: DataFrame, threshold: int = ALERT_AQI, gap_seconds: int = 3600) -> DataFrame:
    """Each sensor's breaches joined into episodes, in which less than the gap lies between one and the next.

    Breaches within one slot of the gap's length always belong together. They are combined first, before any shuffle,
    so a busy sensor is spread over all tasks, and only its slots are put in order.
    """
    gap = int(gap_seconds * 1_000_000)
    at = F.unix_micros("ts")
    breaches = (readings.filter(usable_pm25()).withColumn("aqi", aqi_index("value")).where(F.col("aqi") >= threshold)
                .select("sensor_id", at.alias("at"), "aqi", "value"))
    slots = breaches.groupBy("sensor_id", F.floor(F.col("at") / gap).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("breaches"),
        F.max(F.struct("aqi", (-F.col("at")).alias("earliest"))).alias("peak"), F.sum("value").alias("total"))
    by_sensor = Window.partitionBy("sensor_id").orderBy("slot")
    apart = F.col("first") - F.lag("last").over(by_sensor)
    return (slots.withColumn("starts", F.when(apart < gap, 0).otherwise(1))
            .withColumn("episode", F.sum("starts").over(by_sensor))
            .groupBy("sensor_id", "episode")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("breaches").alias("breaches"),
                 F.max("peak").alias("peak"), F.sum("total").alias("total"))
            .select("sensor_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
                    "breaches", F.col("peak.aqi").alias("peak_aqi"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"),
                    (F.col("total") / F.col("breaches")).alias("avg_value")))


def with_time_before(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``rows`` with the seconds since the row before, by ``ts``, of those that equal them in ``keys`` (NULL equals NULL).

    Rows are ordered within a day only. What the first of a day needs from earlier days is carried over from the last
    row of each day, so one key with a large share of the rows is spread over its days.
    """
    day, at = F.to_date("ts"), F.unix_micros("ts")
    # Keys as text that is never NULL, so that the join below can hash them.
    key = F.struct(*[F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")).alias(k) for k in keys])
    keyed = rows.withColumns({"_key": key, "_day": day, "_at": at})
    last = keyed.groupBy("_key", "_day").agg(F.max("_at").alias("_last"))
    earlier = last.select("_key", "_day", F.lag("_last").over(Window.partitionBy("_key").orderBy("_day")).alias("_earlier"))
    in_day = F.lag("_at").over(Window.partitionBy("_key", "_day").orderBy("_at", "id"))
    return (keyed.withColumn("_before", in_day).join(earlier, ["_key", "_day"])
            .withColumn(name, (F.col("_at") - F.coalesce("_before", "_earlier")) / 1_000_000)
            .select(*rows.columns, name))


def alert_gaps(emitted: DataFrame) -> DataFrame:
    """Each emitted alert with the time since its sensor's alert before it, of any AQI and of the same one."""
    rows = with_time_before(emitted.select("id", "sensor_id", "value", "ts"), ["sensor_id"], "gap_seconds")
    return with_time_before(rows, ["sensor_id", "value"], "same_aqi_gap_seconds")
