"""Monthly and seasonal concentration trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.numbers import round_half_up

TREND_KEYS = ("sensor_id", "pollutant", "month")


def monthly_trends(readings: DataFrame, keys: Sequence[str] = ("sensor_id", "pollutant")) -> DataFrame:
    """Mean and maximum value per key and UTC calendar month.

    No filter: sentinels, spikes and repeated rows all count, NULL keys form
    groups, and NaN propagates to both measures. ``source`` is not a key by
    default, so equal ids of different providers merge; pass ``keys`` to
    separate them. The aggregate is partial-then-final, so a sensor holding a
    large share of rows is combined map-side before the shuffle.
    """
    return (readings
            .groupBy(*[F.col(k) for k in keys], F.date_trunc("month", "ts").alias("month"))
            .agg(F.avg("value").alias("avg_value"), F.max("value").alias("max_value")))


def trend_sample(trends: DataFrame, k: int = 10) -> DataFrame:
    """The report's sample: newest months, then sensor id as text; one decimal.

    ``orderBy`` followed by ``limit`` plans as a top-k (TakeOrderedAndProject),
    so no global sort happens; the rank window then runs over k rows only.
    """
    order = [F.col("month").desc_nulls_first(), F.col("sensor_id").asc_nulls_last(),
             F.col("pollutant").asc_nulls_last(), F.col("avg_value").asc_nulls_last(),
             F.col("max_value").asc_nulls_last()]
    top = trends.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "sensor_id", "pollutant", "month",
        round_half_up(F.col("avg_value")).alias("avg_value"),
        round_half_up(F.col("max_value")).alias("max_value"))


def seasonal_trends(readings: DataFrame) -> DataFrame:
    """Mean and maximum per sensor, pollutant and calendar month, pooled over years.

    ``n_years`` counts distinct UTC years through a per-group set of years,
    which is bounded by the history's span, so no second (Expand) pass is
    needed for the distinct count.
    """
    return (readings
            .filter(F.col("ts").isNotNull())
            .groupBy("sensor_id", "pollutant", F.month("ts").alias("month_of_year"))
            .agg(F.avg("value").alias("avg_value"), F.max("value").alias("max_value"),
                 F.size(F.collect_set(F.year("ts"))).cast("bigint").alias("n_years"),
                 F.count(F.lit(1)).alias("n_rows")))
