"""Source audit: a verdict per configured provider from its newest landed response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.operators.normalize import MAPPERS, normalize, payload_quarantine
from smogwatch.session import materialize
from smogwatch.sources.tables import broadcast_if_small


def newest_payloads(payloads: DataFrame) -> DataFrame:
    """Each requested source's newest response (largest fetched_at, then payload_id).

    The newest are found without their bodies; one more scan then fetches the
    bodies of these few rows, which are stored for whatever reads them next.
    """
    last = materialize(payloads.groupBy(F.col("requested_source").alias("_of"))
                       .agg(F.max(F.struct("fetched_at", "payload_id")).alias("_last")), "newest-ids")
    same = [payloads["requested_source"].eqNullSafe(last["_of"]),
            payloads["fetched_at"].eqNullSafe(last["_last"]["fetched_at"]),
            payloads["payload_id"].eqNullSafe(last["_last"]["payload_id"])]
    return materialize(payloads.join(last, same, "left_semi").dropDuplicates(["requested_source"]), "newest")


def source_audit(payloads: DataFrame, settings: DataFrame) -> DataFrame:
    """One verdict per settings row: SKIP, FAIL, WARN or PASS, with the counts behind it.

    FAIL: no payload, a missing or malformed body, no items, or a
    non-numeric value. WARN: an item without coordinates or with value 0.
    Everything here is a handful of rows once the newest payloads are picked.
    """
    newest = newest_payloads(payloads)
    limits = settings.select(F.col("source").alias("_src"), "poll_limit")
    capped = newest.join(broadcast_if_small(limits), newest["requested_source"] == limits["_src"], "left")
    rows = normalize(capped, limit=F.col("poll_limit"))
    counts = (rows.groupBy(F.col("source").alias("_csrc"))
              .agg(F.count(F.lit(1)).alias("live_rows"),
                   F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("missing_coords"),
                   F.count_if(F.col("value") == 0).alias("zero_values"),
                   F.count_if(F.col("value").isNull()).alias("_non_numeric"),
                   F.min_by("sensor_id", "position").alias("sample_sensor_id")))
    broken = (payload_quarantine(newest)
              .filter(F.col("reason").isin("no_body", "not_json", "wrong_shape"))
              .select(F.col("requested_source").alias("_bsrc"), F.lit(True).alias("_broken")))
    has_payload = newest.select(F.col("requested_source").alias("_psrc"), F.lit(True).alias("_has"))
    s = (settings.select("source", "configured")
         .join(has_payload, F.col("source") == F.col("_psrc"), "left")
         .join(broken, F.col("source") == F.col("_bsrc"), "left")
         .join(counts, F.col("source") == F.col("_csrc"), "left"))
    checked = F.coalesce(F.col("configured"), F.lit(False)) & F.col("source").isin(list(MAPPERS))
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
         ("live_rows", "missing_coords", "zero_values", "_non_numeric")}
    status = (F.when(~checked, F.lit("SKIP"))
              .when(F.col("_has").isNull() | F.col("_broken").isNotNull() | (n["live_rows"] == 0)
                    | (n["_non_numeric"] > 0), F.lit("FAIL"))
              .when((n["missing_coords"] > 0) | (n["zero_values"] > 0), F.lit("WARN"))
              .otherwise(F.lit("PASS")))
    return s.select(
        "source", status.alias("status"),
        *[F.when(checked, n[c]).alias(c) for c in ("live_rows", "missing_coords", "zero_values")],
        F.when(checked, F.col("sample_sensor_id")).alias("sample_sensor_id"))
