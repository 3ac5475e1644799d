"""Streaming runs over the reading topic and the payload landing folder.

Each runner starts a real Structured Streaming query with a checkpoint under
a new folder of ``spark.checkpoint.dir``, lets it process what is available,
and returns the sink's content as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch import schemas
from smogwatch.plans.jobs import INGEST_COLUMNS
from smogwatch.session import read_table, run_folder, use_utc
from smogwatch.sources import topic
from smogwatch.sources.tables import create_table, path_exists, read_rows
from smogwatch.streaming import aggregates
from smogwatch.streaming.alerts import start_alert_stream
from smogwatch.streaming.ingest import read_payload_stream, start_ingest_stream

TOPIC_FILE = "reading_messages.parquet"
PAYLOAD_FILE = "provider_payloads.parquet"


def _topic_stream(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return topic.read_topic_stream(spark, data_dir, file_name=TOPIC_FILE, **kw)


def _read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schemas.ALERTS)
    return read_rows(spark, sink, schemas.ALERTS)


def stream_alerts_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the whole topic once from the earliest offset into a checkpointed alert sink."""
    use_utc(spark)
    run = run_folder(spark, "alerts-drain")
    q = start_alert_stream(_topic_stream(spark, data_dir), f"{run}/alerts", f"{run}/checkpoint", once=True)
    q.awaitTermination()
    return _read_alerts(spark, f"{run}/alerts")


def stream_alerts_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream on a processing-time trigger until the backlog is processed.

    A micro-batch takes the files that have arrived, up to 1 GB, since each one costs the same however small it is.
    """
    use_utc(spark)
    run = run_folder(spark, "alerts-live")
    q = start_alert_stream(_topic_stream(spark, data_dir, max_bytes_per_trigger=1 << 30), f"{run}/alerts",
                           f"{run}/checkpoint", once=False, interval="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return _read_alerts(spark, f"{run}/alerts")


def stream_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time PM2.5 statistics per sensor, maintained by a stream."""
    use_utc(spark)
    run = run_folder(spark, "hourly")
    q = aggregates.start_hourly_stats(_topic_stream(spark, data_dir), f"{run}/updates",
                                      f"{run}/checkpoint", once=True)
    q.awaitTermination()
    if not path_exists(spark, f"{run}/updates"):
        return spark.createDataFrame(
            [], "sensor_id string, window_start timestamp, n bigint, avg_value double, max_value double")
    return aggregates.latest_windows(spark, f"{run}/updates")


def stream_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts per level, kept current by a second stream while the alert stream drains the topic."""
    use_utc(spark)
    run = run_folder(spark, "levels")
    create_table(spark, f"{run}/alerts", schemas.ALERTS)
    alerts = spark.readStream.schema(schemas.ALERTS).option("recursiveFileLookup", "true").parquet(f"{run}/alerts")
    counts = aggregates.start_level_counts(alerts, f"{run}/levels", f"{run}/checkpoint-levels", once=False,
                                           interval="1 second")
    try:
        start_alert_stream(_topic_stream(spark, data_dir), f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
        counts.processAllAvailable()
    finally:
        counts.stop()
    if not path_exists(spark, f"{run}/levels"):
        return spark.createDataFrame([], "level string, alerts bigint")
    return spark.read.parquet(f"{run}/levels")


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed payloads every second into a checkpointed reading sink until the backlog is done."""
    use_utc(spark)
    run = run_folder(spark, "ingest-stream")
    payloads = read_payload_stream(spark, data_dir, file_name=PAYLOAD_FILE)
    q = start_ingest_stream(payloads, read_table(spark, data_dir, "source_settings"),
                            f"{run}/readings", f"{run}/checkpoint", once=False, interval="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    if not path_exists(spark, f"{run}/readings"):
        return spark.createDataFrame([], schemas.PROVIDER_READINGS)
    return read_rows(spark, f"{run}/readings", schemas.PROVIDER_READINGS).select(*INGEST_COLUMNS)
