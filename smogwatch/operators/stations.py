"""Station snapshot: each sensor's newest located PM2.5 reading, scored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.aqi import PM25_BANDS, Band, aqi_category, aqi_index
from smogwatch.functions.geo import located
from smogwatch.functions.numbers import round_binary_half_even
from smogwatch.operators.quality import is_pm25
from smogwatch.operators.reports import newest_first

STATION_CAP = 5000


def newest_per_sensor(rows: DataFrame) -> DataFrame:
    """Each sensor's newest row: NULL ts counts as newest, then the largest id.

    Built as ``max_by`` over a sort key rather than a ``row_number`` window:
    the aggregate combines map-side, so a sensor that holds a third of the
    rows never lands whole in one task.
    """
    cols = [c for c in rows.columns]
    newest_key = F.struct(F.col("ts").isNull().alias("k0"), F.col("ts").alias("k1"),
                          F.col("id").alias("k2"))
    picked = (rows.groupBy("sensor_id")
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), newest_key).alias("r")))
    return picked.select("r.*")


def station_layer(newest: DataFrame, bands: Sequence[Band] = PM25_BANDS) -> DataFrame:
    """Score each sensor's newest reading; drop it when its AQI is NULL.

    The index uses the unrounded value; the shown value is rounded to one
    decimal on the exact binary double, half to even.
    """
    return (newest
            .filter(aqi_index("value", bands).isNotNull())
            .select("sensor_id", "source",
                    round_binary_half_even(F.col("value")).alias("value"),
                    aqi_index("value", bands).alias("aqi"),
                    aqi_category("value", bands).alias("category"),
                    "lat", "lon", "ts"))


def station_snapshot(readings: DataFrame, cap: int | None = STATION_CAP,
                     bands: Sequence[Band] = PM25_BANDS) -> DataFrame:
    """The station map layer.

    Order of steps matters: cap to the newest ``cap`` located PM2.5 rows, take
    each sensor's newest row among them, then drop sensors whose row has no
    index; an older valid row does not stand in. ``cap=None`` uses the whole
    history.
    """
    rows = (readings.filter(is_pm25() & located())
            .select("id", "source", "sensor_id", "value", "lat", "lon", "ts"))
    if cap is not None:
        rows = rows.orderBy(*newest_first()).limit(cap)
    return station_layer(newest_per_sensor(rows), bands)
