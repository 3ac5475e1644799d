"""GeoJSON documents and the dashboard summary as JSON text.

A FeatureCollection is one row, so the single-document forms keep the map's
caps (500 alerts, 5,000 station rows). The uncapped export writes one
Feature per row instead, which scales with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.geo import feature, feature_collection, located, to_json
from smogwatch.operators.reports import newest_first, alert_latency, recent_alerts

ALERT_MAP_CAP = 500
ALERT_PROPERTIES = ["level", "pollutant", "value", "sensor_id", "ts"]
COMPACT_ALERT_PROPERTIES = ["level", "value", "sensor_id"]
STATION_PROPERTIES = ["source", "sensor_id", "value", "aqi", "category"]


def _collection(ranked: DataFrame) -> DataFrame:
    """One-row document from ``(rank, feature)`` rows (an empty input gives [])."""
    doc = feature_collection(F.collect_list(F.struct("rank", "feature")))
    return ranked.agg(to_json(doc).alias("doc"))


def alert_geojson(alerts: DataFrame, properties=None, cap: int = ALERT_MAP_CAP) -> DataFrame:
    """The ``cap`` newest located alerts as one FeatureCollection."""
    props = properties or ALERT_PROPERTIES
    top = alerts.filter(located()).orderBy(*newest_first()).limit(cap)
    ranked = top.select(F.row_number().over(Window.orderBy(*newest_first())).alias("rank"),
                        feature(props).alias("feature"))
    return _collection(ranked)


def alert_features(alerts: DataFrame, properties=None) -> DataFrame:
    """Every located alert as its own Feature: ``id, feature`` (JSON text)."""
    props = properties or ALERT_PROPERTIES
    return alerts.filter(located()).select("id", to_json(feature(props)).alias("feature"))


def station_geojson(stations: DataFrame) -> DataFrame:
    """Station layer rows as one FeatureCollection, newest first."""
    order = (F.col("ts").desc_nulls_first(), F.col("sensor_id").asc_nulls_last())
    ranked = stations.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                             feature(STATION_PROPERTIES).alias("feature"))
    return _collection(ranked)


def summary_document(alerts: DataFrame, recent: int = 15) -> DataFrame:
    """The dashboard summary as one JSON object.

    Three one-row aggregates (latency, counts by level, newest alerts) are
    cross-joined; each side is exactly one row, so the join is a constant.
    Missing latencies become 0, as the dashboard shows them.
    """
    lat = alert_latency(alerts).select(
        "total", F.coalesce("avg_seconds", F.lit(0.0)).alias("avg_latency"),
        F.coalesce("max_seconds", F.lit(0.0)).alias("max_latency"))
    levels = (alerts.groupBy("level").agg(F.count(F.lit(1)).alias("count"))
              .agg(F.collect_list(F.struct(
                  (-F.col("count")).alias("k0"), F.col("level").alias("k1"),
                  F.struct("level", "count").alias("item"))).alias("xs"))
              .select(F.transform(F.array_sort("xs"), lambda x: x["item"]).alias("by_level")))
    newest = (recent_alerts(alerts, recent)
              .agg(F.collect_list(F.struct(
                  "rank", F.struct("sensor_id", "level", "value", "ts").alias("item"))).alias("xs"))
              .select(F.transform(F.array_sort("xs"), lambda x: x["item"]).alias("recent")))
    doc = F.struct("total", "avg_latency", "max_latency", "by_level", "recent")
    return lat.crossJoin(levels).crossJoin(newest).select(to_json(doc).alias("doc"))


def write_document(doc: DataFrame, path: str) -> None:
    """Write a one-row ``doc`` column as a single text file (the map's export)."""
    doc.select("doc").coalesce(1).write.mode("overwrite").text(path)
