"""History integrity reports: double loads, repeated drains and id collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.numbers import seconds_between
from smogwatch.schemas import ALERT_COLUMNS, READING_COLUMNS


def _marks(content: Sequence[str]) -> dict[str, Column]:
    """128 bits of hashes that tell apart rows of different content; NULL equals NULL and NaN equals NaN."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in content])  # hashes pass over NULLs
    return {f"_mark{i}": F.xxhash64(F.lit(i), missing, *content) for i in (1, 2)}


def _firsts(marked: DataFrame, first_of: Sequence[str] = ()) -> DataFrame:
    """The smallest id of each content that occurs more than once. Copies are combined before they are moved."""
    return (marked.groupBy("_mark1", "_mark2")
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("_copies"),
                 *[F.min_by(c, "id").alias(f"first_{c}") for c in first_of])
            .filter(F.col("_copies") > 1).drop("_copies"))


def with_first(rows: DataFrame, content: Sequence[str]) -> DataFrame:
    """``rows`` with ``first_id``, the smallest id of all rows that are equal in every ``content`` column, NULL without a twin."""
    marks = _marks(content)
    firsts = _firsts(rows.select("id", *[mark.alias(name) for name, mark in marks.items()]))
    return rows.join(firsts, [mark == firsts[name] for name, mark in marks.items()], "left").drop(*marks)


def _repeats(rows: DataFrame, content: Sequence[str], first_of: Sequence[str] = ()) -> DataFrame:
    """Rows equal to a smaller-id row in every ``content`` column, with that smallest id.

    Only hashes and ids are grouped and joined, the content itself is not moved. The rows of a content that makes up
    much of the table are split by adaptive skew-join handling.
    """
    marked = rows.select("id", *first_of, *[mark.alias(name) for name, mark in _marks(content).items()])
    return (marked.join(_firsts(marked, first_of), ["_mark1", "_mark2"]).filter(F.col("id") != F.col("first_id"))
            .select("id", *first_of, "first_id", *[f"first_{c}" for c in first_of]))


def repeated_readings(readings: DataFrame) -> DataFrame:
    """History rows that repeat an earlier row in every column but the id."""
    return _repeats(readings, READING_COLUMNS).select("id", "first_id")


def alert_repeats(alerts: DataFrame) -> DataFrame:
    """Alerts written again by a repeated drain, with the extra write delay."""
    return (_repeats(alerts, ALERT_COLUMNS, first_of=("ingested_at",))
            .select("id", "first_id",
                    seconds_between(F.col("ingested_at"), F.col("first_ingested_at"))
                    .alias("delay_seconds")))


def id_collisions(readings: DataFrame) -> DataFrame:
    """Sensor ids used by more than one source.

    The set of sources per id is bounded by the number of providers, so
    ``collect_set`` is safe and combines map-side even for a hot sensor.
    """
    return (readings.filter(F.col("sensor_id").isNotNull() & F.col("source").isNotNull())
            .groupBy("sensor_id")
            .agg(F.sort_array(F.collect_set("source")).alias("sources"),
                 F.count(F.lit(1)).alias("n_rows"))
            .withColumn("n_sources", F.size("sources").cast("bigint"))
            .filter(F.col("n_sources") >= 2)
            .select("sensor_id", "n_sources", "sources", "n_rows"))
