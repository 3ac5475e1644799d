"""Results do not depend on how the input is partitioned."""

import re

from smogwatch.operators import integrity, stations, trends
from smogwatch.session import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _readings(spark, pieces):
    return read_table(spark, data_dir("odd"), "readings").repartition(pieces)


def test_aggregates_ignore_partitioning(spark):
    one, many = _readings(spark, 1), _readings(spark, 7)
    assert_same_rows(trends.monthly_trends(one).collect(), trends.monthly_trends(many).collect())
    assert_same_rows(stations.station_snapshot(one, cap=None).collect(),
                     stations.station_snapshot(many, cap=None).collect(), rel=0.0)
    assert_same_rows(integrity.repeated_readings(one).collect(), integrity.repeated_readings(many).collect())


def test_repeated_readings_are_found_without_moving_their_content(spark):
    """Rows made up for the test: 3 repeats 1 and 5 repeats 4; 2 and 6 have the values of 1 in other columns."""
    nan, schema = float("nan"), read_table(spark, data_dir("odd"), "readings").schema
    rows = [(1, "a", None, "pm25", 0.0, None, nan, None, None), (2, None, "a", "pm25", 0.0, None, nan, None, None),
            (3, "a", None, "pm25", -0.0, None, nan, None, None), (4, *[None] * 8), (5, *[None] * 8),
            (6, "a", None, "pm25", 0.0, None, None, nan, None)]
    found = integrity.repeated_readings(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect())) == [(3, 1), (5, 4)]
    plan = integrity.repeated_readings(read_table(spark, data_dir("odd"), "readings"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and not re.search(r"(Join|Aggregate) .*sensor_id", plan)


def test_each_row_learns_its_first_copy_in_one_join(spark):
    history = read_table(spark, data_dir("odd"), "readings")
    marked = integrity.with_first(history, history.columns[1:])
    assert marked.columns == [*history.columns, "first_id"] and marked.count() == history.count()
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    assert_same_rows(marked.where("id <> first_id").select("id", "first_id").collect(), integrity.repeated_readings(history).collect())
