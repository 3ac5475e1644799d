"""The command line: a report, both outcomes of the source audit, and jobs that keep lasting tables."""

import datetime as dt
import gzip
import json

from smogwatch import cli, schemas
from smogwatch.session import run_folder
from smogwatch.sources import tables
from tests.conftest import data_dir


def test_report(spark, tmp_path):
    out = str(tmp_path / "coverage")
    assert cli.main(["report", "coverage", data_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def _landed(spark, body):
    """A folder with one provider response, made up for the test."""
    folder = run_folder(spark, "landed")
    spark.createDataFrame([(1, "openaq", 1, body, dt.datetime(2025, 1, 1))], schemas.PAYLOADS).write.parquet(
        f"{folder}/provider_payloads.parquet")
    settings = spark.createDataFrame([("openaq", True, 100, 1, "KEY")], schemas.TABLE_SCHEMAS["source_settings"])
    settings.write.parquet(f"{folder}/source_settings.parquet")
    return folder


GOOD = '{"results": [{"sensorsId": 1, "value": 80.0, "coordinates": {"latitude": 40.0, "longitude": -74.0}}]}'


def test_audit_status(spark):
    assert cli.main(["audit", _landed(spark, GOOD)]) == 0
    assert cli.main(["audit", _landed(spark, '{"results": []}')]) == 1


def test_document_as_a_file(spark, tmp_path):
    file = tmp_path / "alerts.geojson"
    assert cli.main(["export", "alert_geojson", data_dir("sf0.001"), str(file)]) == 0
    assert json.loads(file.read_text())["type"] == "FeatureCollection"


def test_regional_refresh_replaces_tables(spark):
    landed, root = _landed(spark, GOOD), run_folder(spark, "tables")
    for _ in range(2):
        assert cli.main(["refresh-region", landed, root]) == 0
        assert tables.read_rows(spark, f"{root}/readings", schemas.READINGS).count() == 1
        assert tables.read_rows(spark, f"{root}/alerts", schemas.ALERTS).count() == 1


def test_jobs_add_to_lasting_tables(spark, tmp_path):
    landed, root = _landed(spark, GOOD), run_folder(spark, "tables")
    for _ in range(2):  # the second run finds nothing new
        assert cli.main(["ingest", landed, root]) == 0
    for _ in range(2):  # the second run finds nothing new
        assert cli.main(["drain", root]) == 0
    assert tables.read_rows(spark, f"{root}/alerts", schemas.ALERTS).count() == 1

    folder = tmp_path / "locationid=7" / "year=2024" / "month=02"
    folder.mkdir(parents=True)
    rows = "location_id,datetime,lat,lon,parameter,value\n" + "7,2024-02-01T01:00:00Z,40,-74,pm25,8\n" * 200
    whole = gzip.compress(rows.encode())
    (folder / "location-7-20240201.csv.gz").write_bytes(whole)
    (folder / "location-7-20240202.csv.gz").write_bytes(whole[:len(whole) // 2])
    (folder / "location-7-20240203.csv.gz").write_bytes(gzip.compress(b"no,table"))
    assert cli.main(["backfill", str(tmp_path), root, "--locations", "7", "--start", "2024-02-01"]) == 0
    empty = spark.read.parquet(f"{root}/empty_files").collect()
    assert {(r.day.day, r.reason) for r in empty} == {(2, "unreadable"), (3, "not_csv")}

    history = tables.read_rows(spark, f"{root}/readings", schemas.READINGS)
    assert history.count() == history.select("id").distinct().count() == 201
    assert cli.main(["refresh-trends", root]) == 0
    assert spark.read.parquet(f"{root}/trends").count() == 2
