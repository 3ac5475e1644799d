"""EPA PM2.5 Air Quality Index as a native Column expression.

The index is a piecewise-linear map from concentration to a 0-500 scale.
Scoring stays inside whole-stage codegen (a ``CASE`` chain and ``rint``), so
it costs the same in a filter, a projection or a streaming query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# EPA PM2.5 breakpoints (ug/m3), in order:
# (concentration low, concentration high, index low, index high, category).
PM25_BANDS: tuple[tuple[float, float, int, int, str], ...] = (
    (0.0, 12.0, 0, 50, "Good"),
    (12.1, 35.4, 51, 100, "Moderate"),
    (35.5, 55.4, 101, 150, "Unhealthy for Sensitive Groups"),
    (55.5, 150.4, 151, 200, "Unhealthy"),
    (150.5, 250.4, 201, 300, "Very Unhealthy"),
    (250.5, 350.4, 301, 400, "Hazardous"),
    (350.5, 500.4, 401, 500, "Hazardous"),
)

# Alerts start at "Unhealthy for Sensitive Groups".
ALERT_AQI = 101

Band = tuple[float, float, int, int, str]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aqi_index(value: Column | str, bands: Sequence[Band] = PM25_BANDS) -> Column:
    """Integer AQI of a concentration, NULL for NULL or negative input.

    The first band whose upper bound is at least the value wins, so values in
    the gaps between bands (35.41) join the higher band. The interpolation is
    done in doubles in the order slope * (c - c_lo) + i_lo and rounded half to
    even. Values above the last band, and NaN, get the last band's top index.
    """
    c = _col(value).cast("double")
    expr = F.when(c.isNull() | (c < F.lit(0.0)), F.lit(None).cast("int"))
    for c_lo, c_hi, i_lo, i_hi, _ in bands:
        slope = (i_hi - i_lo) / (c_hi - c_lo)
        scaled = F.lit(slope) * (c - F.lit(float(c_lo))) + F.lit(float(i_lo))
        expr = expr.when(c <= F.lit(float(c_hi)), F.rint(scaled).cast("int"))
    return expr.otherwise(F.lit(int(bands[-1][3])))


def aqi_category(value: Column | str, bands: Sequence[Band] = PM25_BANDS) -> Column:
    """AQI category text of a concentration, NULL where the index is NULL."""
    c = _col(value).cast("double")
    expr = F.when(c.isNull() | (c < F.lit(0.0)), F.lit(None).cast("string"))
    for _, c_hi, _, _, category in bands:
        expr = expr.when(c <= F.lit(float(c_hi)), F.lit(category))
    return expr.otherwise(F.lit(bands[-1][4]))


def _sql_case(bands: Sequence[Band], pick_index: bool) -> str:
    parts = ["CASE WHEN c IS NULL OR c < 0 THEN NULL"]
    for c_lo, c_hi, i_lo, i_hi, category in bands:
        if pick_index:
            slope = repr((i_hi - i_lo) / (c_hi - c_lo))
            then = f"CAST(rint({slope}D * (c - {float(c_lo)!r}D) + {float(i_lo)!r}D) AS INT)"
        else:
            then = "'" + category.replace("'", "''") + "'"
        parts.append(f"WHEN c <= {float(c_hi)!r}D THEN {then}")
    last = str(int(bands[-1][3])) if pick_index else "'" + bands[-1][4] + "'"
    parts.append(f"ELSE {last} END")
    return " ".join(parts)


def register_sql_functions(spark: SparkSession, bands: Sequence[Band] = PM25_BANDS) -> None:
    """Expose ``pm25_aqi(c)`` and ``pm25_category(c)`` to SQL as SQL functions.

    They are SQL-bodied functions, so the optimizer inlines them like any
    other expression; no Python runs per row.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION pm25_aqi(c DOUBLE) RETURNS INT RETURN "
              + _sql_case(bands, True))
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION pm25_category(c DOUBLE) RETURNS STRING RETURN "
              + _sql_case(bands, False))
