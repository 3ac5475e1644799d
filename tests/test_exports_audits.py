"""Exports, audits, freshness and samples against plain Python over the real tables."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from smogwatch.plans import alerts, providers, readings, streams, topic
from tests import brute
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]
EPOCH = dt.datetime(1970, 1, 1)


def _epoch(ts):
    return None if ts is None else (ts - EPOCH).total_seconds()


@pytest.mark.parametrize("folder", FOLDERS)
def test_source_audit(spark, folder):
    d = data_dir(folder)
    got = {r.source: (r.status, r.live_rows, r.missing_coords, r.zero_values, r.sample_sensor_id)
           for r in providers.source_audit(spark, d).collect()}
    assert got == brute.source_audit(d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fresh_readings(spark, folder):
    d = data_dir(folder)
    assert_same_rows(providers.fresh_readings(spark, d).collect(), brute.fresh(d))


def _half_up(x):
    if x is None or x != x:
        return x
    return float(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("folder", FOLDERS)
def test_trend_sample(spark, folder):
    d = data_dir(folder)
    rows = duck(d, readings.MONTHLY_TRENDS_SQL)

    def order_key(r):
        month = r[2].replace(tzinfo=None) if r[2] is not None else None
        newest_first = (0, 0.0) if month is None else (1, -(month - EPOCH).total_seconds())
        return (*newest_first, (r[0] is None, r[0] or ""), (r[1] is None, r[1] or ""))

    order = sorted(range(len(rows)), key=lambda i: order_key(rows[i]))
    want = [(k + 1, rows[i][0], rows[i][1], rows[i][2], _half_up(rows[i][3]), _half_up(rows[i][4]))
            for k, i in enumerate(order[:10])]
    got = readings.trend_sample(spark, d).collect()
    assert_same_rows(got, want, ordered=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_wire_publish(spark, folder):
    d = data_dir(folder)
    want = {r["id"]: r for r in brute.table(d, "readings") if brute.plausible(r["pollutant"], r["value"])}
    got = topic.wire_publish(spark, d).collect()
    assert len(got) == len(want)
    for row in got:
        msg, ref = json.loads(row.message), want[row.id]
        assert set(msg) == {"source", "sensor_id", "pollutant", "value", "unit", "lat", "lon", "ts"}
        for k in ("source", "sensor_id", "pollutant", "unit"):
            assert msg[k] == ref[k]
        for k in ("value", "lat", "lon"):
            assert (msg[k] is None and ref[k] is None) or msg[k] == ref[k] or (msg[k] != msg[k] and ref[k] != ref[k])
        ts = ref["ts"]
        assert (msg["ts"] is None and ts is None) or abs(msg["ts"] - ts.timestamp()) < 1e-6


def test_reading_points(spark):
    d = data_dir("odd")
    got = {r.id: r.geom for r in readings.reading_points(spark, d).collect()}
    for r in brute.table(d, "readings"):
        g = got[r["id"]]
        if r["lat"] is None or r["lon"] is None:
            assert g is None
        else:
            assert g.type == "Point" and list(g.coordinates)[0] == r["lon"] or r["lon"] != r["lon"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_geojson(spark, folder):
    d = data_dir(folder)
    doc = json.loads(readings.station_geojson(spark, d).first()["doc"])
    snap = readings.station_snapshot(spark, d).collect()
    snap.sort(key=lambda r: (r.ts is not None, -(_epoch(r.ts) or 0), r.sensor_id is None, r.sensor_id or ""))
    assert [f["properties"]["sensor_id"] for f in doc["features"]] == [r.sensor_id for r in snap]
    for f, r in zip(doc["features"], snap):
        assert f["properties"]["aqi"] == r.aqi and f["properties"]["category"] == r.category
        assert f["geometry"]["coordinates"] == [r.lon, r.lat]


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_ingest_matches_batch(spark, folder):
    d = data_dir(folder)
    assert_same_rows(streams.stream_ingest_payloads(spark, d).collect(), brute.ingest(d))


def test_alert_geojson_written(spark):
    d = data_dir("odd")
    doc = json.loads(alerts.alert_geojson(spark, d).first()["doc"])
    assert doc["type"] == "FeatureCollection"
