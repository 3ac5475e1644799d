"""Queries over the alert log: counts, latency, newest alerts, maps and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import documents, integrity, reports
from smogwatch.session import read_table, run_folder, use_utc


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "alerts")


def alerts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert volume per severity level."""
    return reports.alerts_by_level(_alerts(spark, data_dir))


ALERTS_BY_LEVEL_SQL = "SELECT level, count(*) AS alerts FROM alerts GROUP BY level"


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert total with mean and maximum detection latency."""
    return reports.alert_latency(_alerts(spark, data_dir))


ALERT_LATENCY_SQL = """
SELECT count(*) AS total,
       round(avg(epoch_us(ingested_at) - epoch_us(ts)) / 1e6, 1) AS avg_seconds,
       round(max(epoch_us(ingested_at) - epoch_us(ts)) / 1e6, 1) AS max_seconds
FROM alerts
"""


def latency_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection latency per provider."""
    return reports.latency_by_source(_alerts(spark, data_dir))


LATENCY_BY_SOURCE_SQL = """
SELECT source, count(*) AS total,
       avg((epoch_us(ingested_at) - epoch_us(ts)) / 1e6) AS avg_seconds,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1e6) AS max_seconds
FROM alerts GROUP BY source
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 latency per provider."""
    return reports.approx_latency_quantiles(_alerts(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest alerts."""
    return reports.recent_alerts(_alerts(spark, data_dir), k=10)


RECENT_ALERTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
       sensor_id, pollutant, value, level, ts
FROM alerts ORDER BY ts DESC NULLS FIRST, id DESC LIMIT 10
"""


def monthly_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alerting sensors per UTC month and level."""
    return reports.monthly_alert_counts(_alerts(spark, data_dir))


MONTHLY_ALERT_COUNTS_SQL = """
SELECT date_trunc('month', ts) AS month, level, count(*) AS alerts, count(DISTINCT sensor_id) AS sensors
FROM alerts WHERE ts IS NOT NULL GROUP BY ALL
"""


def summary_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's summary JSON."""
    return documents.summary_document(_alerts(spark, data_dir), recent=15)


def alert_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert map: 500 newest located alerts as a FeatureCollection, written as a text file."""
    folder = f"{run_folder(spark, 'alert-map')}/alerts.geojson"
    documents.write_document(documents.alert_geojson(_alerts(spark, data_dir)), folder)
    return spark.read.text(folder).withColumnRenamed("value", "doc")


def alert_geojson_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's alert layer with level, value and sensor id only."""
    return documents.alert_geojson(_alerts(spark, data_dir),
                                   properties=documents.COMPACT_ALERT_PROPERTIES)


def alert_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts written again by a repeated drain."""
    return integrity.alert_repeats(_alerts(spark, data_dir))


ALERT_REPEATS_SQL = """
SELECT id, first_id, (epoch_us(ingested_at) - epoch_us(first_at)) / 1e6 AS delay_seconds FROM (
  SELECT id, ingested_at,
         first_value(id) OVER w AS first_id, first_value(ingested_at) OVER w AS first_at
  FROM alerts
  WINDOW w AS (PARTITION BY source, sensor_id, pollutant, value, level, lat, lon, ts ORDER BY id)) a
WHERE id <> first_id
"""
