"""Alert streams, batch de-duplication, documents, trends and audits."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from smogwatch.operators import audit, dedup, documents, freshness, stations, trends
from smogwatch.plans import alerts, readings, streams
from smogwatch.schemas import ALERTS, PAYLOADS, READINGS, SOURCE_SETTINGS
from smogwatch.schemas import ALERTS
from smogwatch.sources.tables import read_rows
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir

T0 = dt.datetime(2025, 12, 1)


def _breach_rows(spark, seq):
    """seq: (id, sensor, aqi value, minutes after T0)."""
    rows = [(i, "openaq", s, "pm25", float(v), "x", 1.0, 1.0, T0 + dt.timedelta(minutes=m))
            for i, s, v, m in seq]
    return spark.createDataFrame(rows, "id long, source string, sensor_id string, pollutant string, "
                                       "value double, level string, lat double, lon double, ts timestamp")


def test_batch_dedup_rules(spark):
    df = _breach_rows(spark, [(1, "a", 150, 0), (2, "a", 150, 40), (3, "a", 150, 80), (4, "a", 150, 130),
                              (5, "b", 150, 0), (6, "b", 160, 1), (7, "b", 150, 2), (8, None, 150, 0),
                              (9, None, 150, 30), (10, None, 150, 61)])
    kept = sorted(r.id for r in dedup.batch_alert_dedup(df, 3600).collect())
    assert kept == [1, 3, 5, 6, 8, 10]


def test_small_files_share_a_micro_batch(spark, tmp_path):
    messages = spark.read.parquet(f"{data_dir('sf0.01')}/reading_messages.parquet")
    messages.repartition(6).write.parquet(f"{tmp_path}/reading_messages.parquet")
    alerts = streams.stream_alerts_continuous(spark, str(tmp_path))
    assert alerts.count() > 0 and len({path.split("/")[-2] for path in alerts.inputFiles()}) == 1


def test_summary_document(spark):
    d = data_dir("sf0.01")
    doc = json.loads(alerts.summary_document(spark, d).first()["doc"])
    lat = alerts.alert_latency(spark, d).first()
    assert doc["total"] == lat.total and doc["avg_latency"] == lat.avg_seconds
    levels = alerts.alerts_by_level(spark, d).collect()
    assert [(x["level"], x["count"]) for x in doc["by_level"]] == [(r.level, r.alerts) for r in levels]
    recent = alerts.recent_alerts(spark, d).collect()
    assert [x["sensor_id"] for x in doc["recent"][:10]] == [r.sensor_id for r in recent]
    assert len(doc["recent"]) == 15


def test_empty_documents(spark):
    empty = spark.createDataFrame([], ALERTS)
    doc = json.loads(documents.summary_document(empty).first()["doc"])
    assert doc == {"total": 0, "avg_latency": 0.0, "max_latency": 0.0, "by_level": [], "recent": []}
    geo = json.loads(documents.alert_geojson(empty).first()["doc"])
    assert geo == {"type": "FeatureCollection", "features": []}


def test_alert_geojson_order_and_cap(spark):
    d = data_dir("sf0.01")
    geo = json.loads(alerts.alert_geojson(spark, d).first()["doc"])
    feats = geo["features"]
    assert len(feats) == 500
    top = (spark.read.parquet(f"{d}/alerts.parquet").filter("lat is not null and lon is not null")
           .orderBy(F.col("ts").desc_nulls_first(), F.col("id").desc()).limit(500).collect())
    assert [f["properties"]["sensor_id"] for f in feats] == [r.sensor_id for r in top]
    assert feats[0]["geometry"]["coordinates"] == [top[0].lon, top[0].lat]
    compact = json.loads(alerts.alert_geojson_compact(spark, d).first()["doc"])
    assert set(compact["features"][0]["properties"]) == {"level", "value", "sensor_id"}


def test_station_newest_invalid_hides_sensor(spark):
    rows = [(1, "openaq", "s1", "pm25", 20.0, "u", 1.0, 1.0, T0),
            (2, "openaq", "s1", "pm25", -5.0, "u", 1.0, 1.0, T0 + dt.timedelta(hours=1)),
            (3, "openaq", "s2", "pm25", 0.15, "u", 1.0, 1.0, None),
            (4, "openaq", "s2", "pm25", 99.0, "u", 1.0, 1.0, T0)]
    df = spark.createDataFrame(rows, READINGS)
    got = stations.station_snapshot(df).collect()
    assert [(r.sensor_id, r.value, r.aqi) for r in got] == [("s2", 0.1, 1)]


def test_trend_sample(spark):
    d = data_dir("sf0.01")
    rows = readings.trend_sample(spark, d).collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    full = readings.monthly_trends(spark, d).collect()
    newest = max(r.month for r in full if r.month is not None)
    assert rows[0].month is None or rows[0].month == newest


def test_source_audit_verdicts(spark):
    # Provider responses made up for the test.
    df = spark.createDataFrame([
        (1, "openaq", 1, '{"results": [{"sensorsId": 1, "value": 5, "coordinates": {"latitude": 1, "longitude": 2}}]}', T0),
        (2, "airnow", 1, '[{"FullAQSCode": "9", "Value": 0, "Latitude": 1, "Longitude": 2}]', T0),
        (3, "purpleair", 1, '{"fields": ["sensor_index", "pm2.5"], "data": []}', T0),
        (4, "purpleair", 1, '{"fields": ["sensor_index", "pm2.5"], "data": [[1, 2]]}', T0 - dt.timedelta(hours=1)),
    ], PAYLOADS)
    settings = spark.createDataFrame([("openaq", True, 50, 2, "OPENAQ_KEY"), ("airnow", True, 50, 1, "AIRNOW_KEY"),
                                      ("purpleair", True, 50, 1, "PURPLEAIR_KEY"),
                                      ("citizen_net", False, 50, 1, "CITIZEN_NET_KEY")],
                                     SOURCE_SETTINGS)
    got = {r.source: (r.status, r.live_rows) for r in audit.source_audit(df, settings).collect()}
    assert got == {"openaq": ("PASS", 1), "airnow": ("WARN", 1), "purpleair": ("FAIL", 0),
                   "citizen_net": ("SKIP", None)}


def test_fresh_readings(spark):
    # Provider responses made up for the test.
    fetched = dt.datetime(2025, 12, 1, 12, 30)
    seen = (fetched - dt.timedelta(seconds=4000)).replace(tzinfo=dt.timezone.utc).timestamp()
    df = spark.createDataFrame([
        (1, "airnow", 1, '[{"UTC": "2025-12-01T10:00", "Value": 1}, {"UTC": "2025-12-01T09:00", "Value": 2},'
                         ' {"UTC": "bad", "Value": 3}]', fetched),
        (2, "purpleair", 1, '{"fields": ["sensor_index", "pm2.5", "last_seen"], "data": [[1, 2, %d], [2, 3]]}'
         % int(seen), fetched),
    ], PAYLOADS)
    got = sorted((r.payload_id, r.position) for r in freshness.fresh_readings(df).collect())
    assert got == [(1, 0), (2, 1)]


def test_approximations_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = readings.coverage(spark, d).first()
    est = readings.approx_coverage(spark, d).first()
    assert abs(est.stations_est - exact.stations) <= 0.05 * exact.stations
    assert abs(est.sources_est - exact.sources) <= 0.05 * exact.sources
    q = alerts.approx_latency_quantiles(spark, d).collect()
    lat = (spark.read.parquet(f"{d}/alerts.parquet").filter("ts is not null")
           .select("source", ((F.unix_micros("ingested_at") - F.unix_micros("ts")) / 1e6).alias("l")).collect())
    for row in q:
        xs = sorted(r.l for r in lat if r.source == row.source)
        assert row.n == len(xs)
        for qq, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            below = sum(1 for x in xs if x < v)
            upto = sum(1 for x in xs if x <= v)
            target = qq * len(xs)
            assert below - 0.01 * len(xs) <= target <= upto + 0.01 * len(xs)


def test_batch_dedup_dense_random(spark):
    """Dense, tied and gapped breach times (made up for the test) against the plain rule."""
    import random
    rng = random.Random(7)
    seq, i = [], 0
    for sensor in ("a", "b", None):
        minute = 0
        for _ in range(400):
            minute += rng.choice([0, 1, 7, 13, 30, 59, 60, 61, 200])
            i += 1
            seq.append((i, sensor, rng.choice([150, 160]), minute))
    df = _breach_rows(spark, seq)
    kept = sorted(r.id for r in dedup.batch_alert_dedup(df, 3600, partitions=3).collect())
    assert kept == sorted(brute.batch_dedup([r.asDict() for r in df.collect()], 3600))


@pytest.mark.parametrize("long_segment", [1, 2, 1000])
def test_batch_dedup_long_segments(spark, long_segment):
    """Long runs without a reset (made up for the test), solved by lifting and by streaming."""
    import random
    rng = random.Random(11)
    seq, i = [], 0
    for sensor in ("a", "b", None):
        minute = 0
        for _ in range(300):
            minute += rng.choice([0, 5, 17, 31, 45, 59, 60, 61])
            i += 1
            seq.append((i, sensor, rng.choice([150, 160]), minute))
    df = _breach_rows(spark, seq)
    kept = sorted(r.id for r in dedup.batch_alert_dedup(df, 3600, long_segment=long_segment).collect())
    assert kept == sorted(brute.batch_dedup([r.asDict() for r in df.collect()], 3600))
