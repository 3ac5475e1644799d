"""Quality filters on readings: plausibility, bounding box and rejection audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Continental United States: min lon, min lat, max lon, max lat.
DEFAULT_BOX = (-125.0, 24.0, -66.0, 50.0)

PM25 = "pm25"
MAX_PLAUSIBLE_PM25 = 1000.0

Box = Sequence[float]


# The predicates below are plain comparisons (NULL where an input is NULL) so
# that the parquet scan can push them down; a filter drops NULL like false.
# Negate them only through ``is_false``.


def is_false(cond: Column) -> Column:
    """True where ``cond`` is false or NULL."""
    return ~F.coalesce(cond, F.lit(False))


def is_pm25(pollutant: str = "pollutant") -> Column:
    """Pollutant is exactly 'pm25' (case-sensitive)."""
    return F.col(pollutant) == F.lit(PM25)


def plausible_value(value: str = "value") -> Column:
    """Value in [0, 1000]; NULL and NaN fail (NaN is above every number)."""
    return F.col(value).between(F.lit(0.0), F.lit(MAX_PLAUSIBLE_PM25))


def plausible(pollutant: str = "pollutant", value: str = "value") -> Column:
    """A PM2.5 reading must be plausible; other pollutants (and NULL) always pass."""
    p = F.col(pollutant)
    return p.isNull() | (p != F.lit(PM25)) | plausible_value(value)


def in_box(box: Box, lon: str = "lon", lat: str = "lat") -> Column:
    """Inclusive box test with no antimeridian wrap; NULL and NaN are outside."""
    min_lon, min_lat, max_lon, max_lat = (float(b) for b in box)
    return (F.col(lon).between(F.lit(min_lon), F.lit(max_lon))
            & F.col(lat).between(F.lit(min_lat), F.lit(max_lat)))


def plausible_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(plausible())


def bbox_readings(readings: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    return readings.filter(in_box(box))


def quality_filter(readings: DataFrame, box: Box | None = None) -> DataFrame:
    """Plausibility, then the optional box: what the ingest keeps."""
    kept = readings.filter(plausible())
    return kept if box is None else kept.filter(in_box(box))


def rejection_reason(box: Box | None = DEFAULT_BOX) -> Column:
    """First failing quality check of a reading, NULL when it passes."""
    reason = F.when(is_false(plausible()), F.lit("implausible"))
    if box is not None:
        reason = (reason.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_coordinates"))
                  .when(is_false(in_box(box)), F.lit("outside_box")))
    return reason


def rejected_readings(readings: DataFrame, box: Box | None = DEFAULT_BOX) -> DataFrame:
    """Rows the quality filters remove, each with its first failing reason."""
    return (readings
            .select("id", "source", "sensor_id", "value", rejection_reason(box).alias("reason"))
            .filter(F.col("reason").isNotNull()))
