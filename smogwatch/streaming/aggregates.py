"""Live aggregates over streams: hourly PM2.5 statistics and alert counts by level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogwatch.operators.quality import is_pm25, plausible_value
from smogwatch.operators.wire import decode_messages
from smogwatch.streaming import prefer_rocksdb

WATERMARK = "1 hour"


def hourly_stats(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Per sensor and event-time hour: count, mean and maximum of plausible PM2.5.

    The watermark bounds state: an hour's window is final once event time
    passes its end plus the watermark delay.
    """
    d = decode_messages(messages)
    kept = d.filter(is_pm25() & plausible_value() & F.col("ts").isNotNull()
                    & F.col("sensor_id").isNotNull())
    return (kept.withWatermark("ts", watermark)
            .groupBy("sensor_id", F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_value"),
                 F.max("value").alias("max_value"))
            .select("sensor_id", F.col("w.start").alias("window_start"), "n", "avg_value", "max_value"))


def start_hourly_stats(messages: DataFrame, updates: str, checkpoint: str, *,
                       once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Write each micro-batch's updated windows to ``updates/batch=<id>``.

    Update mode emits a window whenever it changes; writing each batch to its
    own folder with overwrite makes a replayed batch idempotent. The current
    state of a window is its row from the latest batch (see ``latest_windows``).
    """
    prefer_rocksdb(messages.sparkSession)
    stats = hourly_stats(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    writer = (stats.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def latest_windows(spark: SparkSession, updates: str) -> DataFrame:
    """Each window's newest emitted state from the update folders."""
    u = spark.read.parquet(updates)
    return (u.groupBy("sensor_id", "window_start")
            .agg(F.max_by(F.struct("n", "avg_value", "max_value"), F.col("batch")).alias("s"))
            .select("sensor_id", "window_start", "s.n", "s.avg_value", "s.max_value"))


def level_counts(alerts: DataFrame) -> DataFrame:
    """Running alert count per level. State is one row per level, so it stays tiny."""
    return alerts.groupBy("level").agg(F.count(F.lit(1)).alias("alerts"))


def start_level_counts(alerts: DataFrame, table: str, checkpoint: str, *,
                       once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the current counts: complete output, overwritten per batch."""

    prefer_rocksdb(alerts.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (level_counts(alerts).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval or "10 seconds")
    return writer.start()
