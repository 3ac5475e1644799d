"""Nearest places, episodes and times between alerts against plain versions, on rows made up for the test."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from smogwatch.operators import confirmation, episodes, hourly
from smogwatch.operators.nearest import nearest
from smogwatch.plans import analysis, readings
from smogwatch.schemas import READINGS
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir


def apart(a, b):
    (lat, lon), (other_lat, other_lon) = (map(math.radians, p[1:]) for p in (a, b))
    part = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


@pytest.mark.parametrize("per_cube", [1, 5, 1000])
def test_nearest_equals_comparing_all(spark, per_cube):
    draw = random.Random(per_cube)
    globe = lambda: (math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180))
    town = lambda: (40 + draw.gauss(0, 0.01), -74 + draw.gauss(0, 0.01))
    odd = [(90.0, 12.0), (90.0, -70.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.99), (0.0, -179.99)]
    points = [(f"p{i}", *place) for i, place in enumerate([globe() for _ in range(60)] + [town() for _ in range(60)] + odd)]
    targets = [(f"t{i}", *place) for i, place in enumerate([globe() for _ in range(40)] + [town() for _ in range(150)] + odd[::2])]
    targets += [("a copy", *targets[0][1:]), ("t0 copy", *targets[0][1:])]
    schema = "id string, lat double, lon double"
    found = nearest(spark.createDataFrame(points, schema), spark.createDataFrame(targets, schema), per_cube)
    got = {r.id: r for r in found.collect()}
    assert len(got) == len(points)
    for point in points:
        best = min(apart(point, t) for t in targets)
        assert got[point[0]].distance_km == pytest.approx(best, abs=1e-6)
        near = [t[0] for t in targets if apart(point, t) <= best + 1e-6]
        assert got[point[0]].nearest_id in near
    assert "t0" not in {r.nearest_id for r in got.values()}  # the copy's id comes first


def test_no_stations_to_compare_with(spark):
    row = (1, "purpleair", "s", "pm25", 5.0, "ug/m3", 40.0, -74.0, dt.datetime(2025, 1, 1))
    found = hourly.low_cost_bias(spark.createDataFrame([row], READINGS)).collect()
    assert list(map(tuple, found)) == [("s", None, None, 0, None, None)]
    assert hourly.fit_correction(spark.createDataFrame([row], READINGS)) == (0.0, 1.0, 0)


@pytest.mark.parametrize("gap", [60, 3600, 100_000])
def test_episodes_of_any_gap(spark, gap):
    draw = random.Random(gap)
    start = dt.datetime(2025, 1, 1)
    rows = [(i, "airnow", draw.choice("ab"), "pm25", draw.choice([40.0, 60.0, 5.0]), None, None, None,
             start + dt.timedelta(seconds=draw.randrange(0, 400_000, 20))) for i in range(600)]
    expected = []
    for sensor in "ab":
        before = None
        for r in sorted((r for r in rows if r[2] == sensor and r[4] > 35.4), key=lambda r: r[8]):
            if before is None or (r[8] - before).total_seconds() >= gap:
                expected.append([sensor, r[8], r[8], 0])
            expected[-1][2:] = r[8], expected[-1][3] + 1
            before = r[8]
    found = episodes.pollution_episodes(spark.createDataFrame(rows, READINGS), gap_seconds=gap)
    assert sorted(map(tuple, found.select("sensor_id", "started_at", "ended_at", "breaches").collect())) == sorted(map(tuple, expected))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alert_gaps(spark, folder):
    d = data_dir(folder)
    last, expected = {}, []
    emitted = readings.batch_alert_dedup(spark, d).select("id", "sensor_id", "value", "ts").collect()
    for r in sorted(emitted, key=lambda r: (r.ts, r.id)):
        gaps = [None if key not in last else (r.ts - last[key]) / dt.timedelta(seconds=1)
                for key in ((r.sensor_id,), (r.sensor_id, r.value))]
        last[r.sensor_id,] = last[r.sensor_id, r.value] = r.ts
        expected.append((*r, *gaps))
    assert_same_rows(analysis.alert_dedup_gaps(spark, d).collect(), expected)


def test_alerts_are_judged_by_the_nearest_other_station(spark):
    noon = dt.datetime(2025, 7, 1, 12, 0)
    at = lambda minutes: noon + dt.timedelta(minutes=minutes)
    stations = [(1, "here", 40.0, -75.0, at(0), 200.0), (2, "near", 40.1, -75.0, at(-61), 200.0), (3, "near", 40.1, -75.0, at(60), 2.0),
                (4, "near", 40.1, -75.0, at(-20), 3.0), (5, "twin", 40.1, -75.0, at(20), 90.0), (6, "far", -60.0, 100.0, at(5), 90.0),
                (7, "date line", 0.0, 179.99, at(600), 90.0), (8, "wrong side", 0.0, -179.5, at(600), 1.0)]
    rows = [(i, "s", name, "pm25", value, "ug/m3", lat, lon, ts) for i, name, lat, lon, ts, value in stations]
    alerts = [(1, "here", 40.0, -75.0, at(0)), (2, None, 40.0, -75.0, at(0)), (3, "here", 40.0, -75.0, at(300)),
              (4, "here", None, -75.0, at(0)), (5, "here", 40.0, -75.0, None), (6, "x", 0.0, -179.99, at(570)), (7, "x", -89.0, 0.0, at(-55)),
              (1, "here", 40.0, -75.0, at(0))]
    found = confirmation.confirmed_alerts(
        spark.createDataFrame(alerts, "id long, sensor_id string, lat double, lon double, ts timestamp"), spark.createDataFrame(rows, READINGS))
    got = sorted((r.id, r.station_id, r.station_aqi and r.station_aqi > 100, r.confirmed) for r in found.collect())
    nothing = (None, None, None)
    assert got == [(1, "near", False, False)] * 2 + [(2, "here", True, True), (3, *nothing), (4, *nothing), (5, *nothing),
                                                     (6, "date line", True, True), (7, "far", True, True)]


def test_alerts_look_into_few_cubes_around_them(spark):
    spots = spark.range(1000).selectExpr("sin(id) AS x", "sin(id * 7) AS y", "sin(id * 13) AS z")
    sizes = spots.select(F.size(confirmation._cubes_within(256, confirmation._REACH)).alias("n")).agg(F.avg("n"), F.max("n")).first()
    assert sizes[0] < 4 and sizes[1] <= 8
