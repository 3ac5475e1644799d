"""AQI scoring, rounding and quality filters on small hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from smogwatch.functions.aqi import aqi_category, aqi_index, register_sql_functions
from smogwatch.functions.numbers import round_binary_half_even, round_half_up
from smogwatch.operators import quality
from smogwatch.schemas import READINGS

AQI_CASES = [
    (0.0, 0, "Good"), (6.0, 25, "Good"), (12.0, 50, "Good"),
    (12.1, 51, "Moderate"), (35.4, 100, "Moderate"),
    (35.5, 101, "Unhealthy for Sensitive Groups"), (55.5, 151, "Unhealthy"),
    (150.5, 201, "Very Unhealthy"), (250.5, 301, "Hazardous"), (600.0, 500, "Hazardous"),
    (None, None, None), (-1.0, None, None),
    # ties round half to even
    (0.6, 2, "Good"), (3.0, 12, "Good"), (7.8, 32, "Good"),
    # values in the gaps between bands join the higher band
    (12.05, 51, "Moderate"), (35.41, 101, "Unhealthy for Sensitive Groups"), (55.45, 151, "Unhealthy"),
    (350.4, 400, "Hazardous"), (350.5, 401, "Hazardous"), (500.4, 500, "Hazardous"),
    (500.5, 500, "Hazardous"), (float("nan"), 500, "Hazardous"),
]


def test_aqi_cases(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in AQI_CASES], "c double")
    got = df.select(aqi_index("c").alias("a"), aqi_category("c").alias("k")).collect()
    for (value, aqi, cat), row in zip(AQI_CASES, got):
        assert (row["a"], row["k"]) == (aqi, cat), value


def test_aqi_is_monotone_and_bounded(spark):
    df = spark.range(0, 60001).select((F.col("id") / 100.0).alias("c"))
    rows = df.select("c", aqi_index("c").alias("a")).orderBy("c").collect()
    values = [r["a"] for r in rows]
    assert all(0 <= v <= 500 for v in values)
    assert all(a <= b for a, b in zip(values, values[1:]))


def test_sql_function_agrees(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(v,) for v, _, _ in AQI_CASES], "c double")
    df.createOrReplaceTempView("aqi_cases")
    got = spark.sql("SELECT pm25_aqi(c) AS a, pm25_category(c) AS k FROM aqi_cases").collect()
    assert [(r["a"], r["k"]) for r in got] == [(a, k) for _, a, k in AQI_CASES]


def test_roundings(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (2.675,), (float("nan"),), (None,)], "x double")
    rows = df.select(round_binary_half_even(F.col("x")).alias("b"), round_half_up(F.col("x")).alias("u")).collect()
    assert [r["b"] for r in rows[:3]] == [round(0.15, 1), round(0.25, 1), round(2.675, 1)]
    assert [r["u"] for r in rows[:2]] == [0.2, 0.3]
    assert math.isnan(rows[3]["b"]) and rows[4]["b"] is None


def _readings(spark, rows):
    full = [(i + 1, "openaq", "s1", p, v, "ug/m3", lat, lon, None) for i, (p, v, lat, lon) in enumerate(rows)]
    return spark.createDataFrame(full, READINGS)


def test_plausibility(spark):
    df = _readings(spark, [("pm25", -999.0, 1.0, 1.0), ("pm25", 0.0, 1.0, 1.0), ("pm25", 1000.0, 1.0, 1.0),
                           ("pm25", 1000.1, 1.0, 1.0), ("pm25", float("nan"), 1.0, 1.0),
                           ("o3", 1500.0, 1.0, 1.0), ("pm25", None, 1.0, 1.0), ("PM25", -5.0, 1.0, 1.0),
                           (None, -5.0, 1.0, 1.0)])
    kept = [r["id"] for r in quality.plausible_readings(df).orderBy("id").collect()]
    assert kept == [2, 3, 6, 8, 9]


def test_bbox(spark):
    df = _readings(spark, [("pm25", 1.0, 24.0, -125.0), ("pm25", 1.0, 50.0, -66.0), ("pm25", 1.0, None, -100.0),
                           ("pm25", 1.0, 30.0, -126.0), ("pm25", 1.0, float("nan"), -100.0)])
    kept = [r["id"] for r in quality.bbox_readings(df).orderBy("id").collect()]
    assert kept == [1, 2]
    wrapped = quality.bbox_readings(df, (170.0, -10.0, -170.0, 10.0)).count()
    assert wrapped == 0


def test_rejection_reasons(spark):
    df = _readings(spark, [("pm25", -999.0, None, None), ("pm25", 5.0, None, 1.0), ("pm25", 5.0, 60.0, -100.0),
                           ("pm25", 5.0, 30.0, -100.0)])
    got = {r["id"]: r["reason"] for r in quality.rejected_readings(df).collect()}
    assert got == {1: "implausible", 2: "no_coordinates", 3: "outside_box"}
