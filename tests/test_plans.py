"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

import pytest
from pyspark.sql import functions as F

from smogwatch.plans import alerts, providers, readings, topic
from tests.conftest import data_dir

NATIVE_QUERIES = [
    readings.aqi_scores, readings.breaches, readings.plausible_readings, readings.bbox_readings,
    readings.monthly_trends, readings.trend_sample, readings.coverage, readings.hotspot_cells,
    readings.station_latest_all, readings.station_snapshot, readings.repeated_readings,
    readings.daily_aqi, readings.sensor_uptime, alerts.alerts_by_level, alerts.alert_latency,
    alerts.recent_alerts, alerts.summary_document, alerts.alert_geojson_compact,
    providers.provider_union, providers.source_audit, topic.message_decode, topic.bad_messages,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=[q.__name__ for q in NATIVE_QUERIES])
def test_no_python_evaluation(spark, query):
    plan = _plan(query(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct"):
        assert node not in plan


def test_pm25_filter_and_columns_reach_the_scan(spark):
    plan = _plan(readings.aqi_scores(spark, data_dir("sf0.01")))
    assert "EqualTo(pollutant,pm25)" in plan
    assert "ReadSchema: struct<id:bigint,pollutant:string,value:double>" in plan


def test_hotspot_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    plan = _plan(readings.hotspot_cells(spark, data_dir("sf0.01")))
    for pushed in ("GreaterThanOrEqual(value,0.0)", "LessThanOrEqual(value,1000.0)", "IsNotNull(lat)"):
        assert pushed in plan


@pytest.mark.parametrize("query", [alerts.recent_alerts, readings.trend_sample, readings.station_snapshot])
def test_top_k_without_global_sort(spark, query):
    plan = _plan(query(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_newest_per_sensor_combines_before_shuffle(spark):
    plan = _plan(readings.station_latest_all(spark, data_dir("sf0.01")))
    assert plan.count("SortAggregate") >= 2 or plan.count("HashAggregate") >= 2
    assert "Window" not in plan


def test_broadcast_only_when_small(spark):
    from smogwatch.sources.tables import broadcast_if_small
    big = spark.range(1000)
    small = spark.range(10)
    probe = spark.range(100).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = probe.join(broadcast_if_small(big, max_rows=100), probe["k"] == F.col("id"))
        hinted = probe.join(broadcast_if_small(small, max_rows=100), probe["k"] == F.col("id"))
        assert "BroadcastHashJoin" not in _plan(kept)
        assert "BroadcastHashJoin" in _plan(hinted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
