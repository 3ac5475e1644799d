"""Freshness of provider items at fetch time (what the poll requests asked for)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.numbers import decimal_number, epoch_seconds, from_epoch_seconds
from smogwatch.operators.normalize import normalize_airnow, normalize_purpleair

AIRNOW_LOOKBACK_HOURS = 2
PURPLEAIR_MAX_AGE_SECONDS = 3600

_OUT = ["payload_id", "position", "source", "sensor_id", "value", "observed_at"]


def fresh_readings(payloads: DataFrame, lookback_hours: int = AIRNOW_LOOKBACK_HOURS,
                   max_age_seconds: int = PURPLEAIR_MAX_AGE_SECONDS) -> DataFrame:
    """AirNow hours within the lookback and PurpleAir sensors seen within the max age.

    AirNow: the item's UTC hour must lie between the fetch hour minus
    ``lookback_hours`` and the fetch hour, inclusive. PurpleAir: ``last_seen``
    at most ``max_age_seconds`` before the fetch; items without it are kept.
    A ``last_seen`` beyond the range of timestamps counts, but ``observed_at`` is NULL.
    """
    an = normalize_airnow(payloads, keep=["observed_text"])
    observed = F.date_trunc("hour", F.try_to_timestamp(F.col("observed_text"), F.lit("yyyy-MM-dd'T'HH:mm")))
    fetch_hour = F.date_trunc("hour", F.col("ts"))
    airnow = (an.withColumn("observed_at", observed)
              .filter(F.col("observed_at").between(
                  fetch_hour - F.make_interval(hours=F.lit(lookback_hours)), fetch_hour))
              .select(*_OUT))
    pa = normalize_purpleair(payloads, keep=["observed_text"])
    seen = decimal_number(F.col("observed_text"))
    purple = (pa.withColumn("_seen", seen)
              .filter(F.col("_seen").isNull()
                      | (epoch_seconds(F.col("ts")) - F.col("_seen") <= F.lit(float(max_age_seconds))))
              .withColumn("observed_at", from_epoch_seconds(F.col("_seen")))
              .select(*_OUT))
    return airnow.unionByName(purple)
