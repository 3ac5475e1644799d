"""Normalisers, union, quarantine, topic decoding and archive parsing against plain Python."""

import json

import pytest

from smogwatch.operators import archive, audit, normalize
from smogwatch.operators.freshness import fresh_readings
from smogwatch.plans import providers, topic
from smogwatch.schemas import PAYLOADS, SOURCE_SETTINGS
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("source", ["openaq", "airnow", "purpleair"])
def test_normalisers(spark, folder, source):
    d = data_dir(folder)
    query = getattr(providers, f"normalize_{source}")
    assert_same_rows(query(spark, d).collect(), brute.normalize_source(d, source))


@pytest.mark.parametrize("folder", FOLDERS)
def test_provider_union(spark, folder):
    d = data_dir(folder)
    assert_same_rows(providers.provider_union(spark, d).collect(), brute.provider_union(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_quarantine(spark, folder):
    d = data_dir(folder)
    got = {r["payload_id"]: r["reason"] for r in providers.payload_quarantine(spark, d).collect()}
    assert got == brute.quarantine(d)


def _payloads(spark, rows):
    import datetime as dt
    t = dt.datetime(2025, 12, 1, 12, 30)
    return spark.createDataFrame([(i, s, 1, p, t) for i, (s, p) in enumerate(rows)], PAYLOADS)


def test_small_provider_cases(spark):
    # Provider responses made up for the test.
    df = _payloads(spark, [
        ("openaq", '{"results": [{"sensorsId": 7, "value": null, "coordinates": null},'
                   ' {"value": "12.5", "coordinates": {"latitude": 1.5}}, {"sensorsId": 8, "value": "abc"}]}'),
        ("airnow", '[{"FullAQSCode": "", "SiteName": "Pier ", "Value": 9},'
                   ' {"SiteName": "Dock", "Unit": null, "Value": ""}, {"Value": "x"}]'),
        ("purpleair", '{"fields": ["sensor_index", "pm2.5"], "data": [[7, 12.5], [8, null], [9]]}'),
        ("airnow", '{"error": "rate limited"}'),
    ])
    oa = normalize.normalize_openaq(df).orderBy("position").collect()
    assert [(r.sensor_id, r.value, r.lat, r.lon) for r in oa] == [
        ("7", 0.0, None, None), ("unknown", 12.5, 1.5, None), ("8", None, None, None)]
    an = normalize.normalize_airnow(df).orderBy("position").collect()
    assert [(r.sensor_id, r.value, r.unit) for r in an] == [
        ("Pier ", 9.0, "ug/m3"), ("Dock", 0.0, None), ("unknown", None, "ug/m3")]
    pa = normalize.normalize_purpleair(df).orderBy("position").collect()
    assert [(r.sensor_id, r.value) for r in pa] == [("7", 12.5), ("8", 0.0), ("9", 0.0)]
    q = {r.payload_id: r.reason for r in normalize.payload_quarantine(df).collect()}
    assert q == {3: "wrong_shape"}


@pytest.mark.parametrize("source,body", [
    ("openaq", '{"results": [{"value": 5}]}'), ("airnow", '[{"Value": 5}]'),
    ("purpleair", '{"fields": ["pm2.5"], "data": [[5]]}')])
def test_text_after_the_body_makes_it_no_json(spark, source, body):
    # Provider responses made up for the test.
    df = _payloads(spark, [(source, text) for text in (f" {body}\n", f"{body}<html>", f"{body},", f"{body} {body}", body[:-1], " ")])
    assert [(r.payload_id, r.value) for r in normalize.normalize(df).collect()] == [(0, 5.0)]
    assert {r.payload_id: r.reason for r in normalize.payload_quarantine(df).collect()} == {i: "not_json" for i in range(1, 6)}
    settings = spark.createDataFrame([(source, True, 9, 1, "KEY")], SOURCE_SETTINGS)
    assert audit.source_audit(df.where("payload_id <= 1"), settings).first()["status"] == "FAIL"


def test_odd_items_leave_their_neighbours(spark):
    # Provider responses made up for the test.
    df = _payloads(spark, [("openaq", '{"results": [{"value": 5, "sensorsId": 1}, null, 5, {"value": {"a": 1}}]}'),
                           ("airnow", '[{"Value": 5, "SiteName": "1"}, null, 5, {"Value": [1]}]'),
                           ("purpleair", '{"fields": ["pm2.5", "sensor_index"], "data": [[5, 1], null, 5, [{"a": 1}]]}')])
    for i in range(3):
        rows = normalize.normalize(df.where(f"payload_id = {i}")).orderBy("position").collect()
        assert [(r.sensor_id, r.value) for r in rows] == [("1", 5.0), ("unknown", 0.0), ("unknown", 0.0), ("unknown", None)]


def test_any_number_may_stand_for_last_seen(spark):
    # Provider response made up for the test; the payload is fetched at 2025-12-01 12:30.
    seen = ["1764592200", "1764588599", "1764592200000000", "1e300", '"soon"', "null"]
    data = ", ".join(f"[{i}, {value}]" for i, value in enumerate(seen))
    df = _payloads(spark, [("purpleair", f'{{"fields": ["sensor_index", "last_seen"], "data": [{data}]}}')])
    got = {r.sensor_id: r.observed_at is not None for r in fresh_readings(df).collect()}
    assert got == {"0": True, "2": False, "3": False, "4": False, "5": False}


def test_union_caps_and_skips(spark):
    # Provider responses and settings made up for the test.
    df = _payloads(spark, [
        ("openaq", '{"results": [{"value": 1}, {"value": 2}, {"value": 3}]}'),
        ("citizen_net", '[{"value": 1}]'),
        ("purpleair", '{"fields": ["pm2.5"], "data": [[1], [2], [3]]}'),
    ])
    settings = spark.createDataFrame([("openaq", True, 2, 1, "OPENAQ_KEY"), ("purpleair", False, 5, 1, "PURPLEAIR_KEY"),
                                      ("citizen_net", True, 5, 1, "CITIZEN_NET_KEY")], SOURCE_SETTINGS)
    got = normalize.provider_union(df, settings).orderBy("position").collect()
    assert [(r.source, r.position, r.value) for r in got] == [("openaq", 0, 1.0), ("openaq", 1, 2.0)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_decode(spark, folder):
    d = data_dir(folder)
    want = [(m["partition"], m["offset"], *brute.decode(m["value"])) for m in brute.table(d, "reading_messages")]
    assert_same_rows(topic.message_decode(spark, d).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bad_messages(spark, folder):
    d = data_dir(folder)
    got = {(r["partition"], r["offset"]): r["reason"] for r in topic.bad_messages(spark, d).collect()}
    assert got == brute.bad_message_reasons(d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_wire_roundtrip_is_identity(spark, folder):
    d = data_dir(folder)
    from smogwatch.plans import readings
    original = readings.plausible_readings(spark, d).drop("id")
    back = topic.wire_roundtrip(spark, d).drop("id")
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_wire_message_keys(spark):
    d = data_dir("sf0.01")
    msg = json.loads(topic.wire_publish(spark, d).first()["message"])
    assert set(msg) == {"source", "sensor_id", "pollutant", "value", "unit", "lat", "lon", "ts"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_rows(spark, folder):
    d = data_dir(folder)
    assert_same_rows(providers.archive_rows(spark, d).collect(), brute.archive_rows(d))


def test_archive_small_cases(spark):
    # Made-up archive bodies for the test.
    header = "location_id,sensors_id,location,datetime,lat,lon,parameter,units,value"
    files = spark.createDataFrame([
        ("locationid=7/year=2024/month=01/location-7-20240131.csv.gz",
         header + '\r\n7,70,"Pier, North",2024-01-31T23:00:00-07:00,40.1,-74.2,pm25,ug,12.5\r\n'
         '7,70,x,2024-01-31T23:00:00-07:00,,-74.2,pm25,ug,1\r\n7,70,x,2024-01-31T23:00:00Z,40,-74,pm25,ug,n/a\r\n'
         '7,70,x,2024-01-31T23:00:00Z,40,-74,pm25,ug,-999\r\n', None),
        ("locationid=9/year=2024/month=02/location-9-20240201.csv.gz",
         "datetime,value,parameter,lat,lon\n2024-02-01T00:00:00+01:00,5,pm25,1,2\n", None),
        ("locationid=9/year=2024/month=02/location-9-20240202.csv.gz", header + "\n", None),
        ("locationid=9/year=2024/month=02/location-9-20240203.csv.gz", "<html>oops</html>", None),
        ("locationid=9/year=2024/month=02/location-9-20240204.csv.gz",
         header + "\n9,1,x,2024-02-04T00:00:00Z,1,2,pm10,ug,5\n", None),
    ], "path string, body string, landed_at timestamp")
    rows = archive.parse_archive(files).orderBy("path", "line").collect()
    import datetime as dt
    assert [(r.sensor_id, r.line, r.value, r.ts) for r in rows] == [
        ("7", 2, 12.5, dt.datetime(2024, 2, 1, 6, 0)), ("7", 5, -999.0, dt.datetime(2024, 1, 31, 23, 0)),
        ("9", 2, 5.0, dt.datetime(2024, 1, 31, 23, 0))]
    empty = {r.path.rsplit("-", 1)[-1][:8]: (r.reason, r.location) for r in archive.empty_files(files).collect()}
    assert empty == {"20240202": ("no_data", "9"), "20240203": ("not_csv", "9"), "20240204": ("all_rejected", "9")}
    picked = archive.select_files(files, ["9"], "2024-02-02", "2024-02-03").count()
    assert picked == 2


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_empty_files_agree(spark, folder):
    d = data_dir(folder)
    with_rows = {r[0] for r in brute.archive_rows(d)}
    all_paths = {f["path"] for f in brute.table(d, "archive_files")}
    got = {r["path"] for r in providers.archive_empty_files(spark, d).collect()}
    assert got == all_paths - with_rows


def test_archive_folder_reader(spark, tmp_path):
    """Gzip day files on disk (made up for the test) read with partition pruning."""
    import gzip
    from smogwatch.sources.archive import read_archive_dir
    header = "location_id,sensors_id,location,datetime,lat,lon,parameter,units,value\n"
    days = {("7", "20240131"): header + "7,1,a,2024-01-31T23:00:00-07:00,40,-74,pm25,ug,12.5\n",
            ("7", "20240201"): header + "7,1,a,2024-02-01T01:00:00Z,40,-74,pm25,ug,8\n",
            ("9", "20240201"): header + "9,1,a,2024-02-01T01:00:00Z,40,-74,pm25,ug,3\n"}
    for (loc, day), text in days.items():
        folder = tmp_path / f"locationid={loc}" / f"year={day[:4]}" / f"month={day[4:6]}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"location-{loc}-{day}.csv.gz").write_bytes(gzip.compress(text.encode()))
    import datetime as dt
    files = read_archive_dir(spark, str(tmp_path), ["7"], dt.date(2024, 2, 1), dt.date(2024, 2, 1))
    rows = archive.parse_archive(files).collect()
    assert [(r.sensor_id, r.value) for r in rows] == [("7", 8.0)]
    everything = archive.parse_archive(read_archive_dir(spark, str(tmp_path))).count()
    assert everything == 3
