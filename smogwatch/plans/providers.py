"""Queries over landed provider payloads and archive files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import archive, audit, freshness, normalize
from smogwatch.session import read_table, use_utc
from smogwatch.sources.tables import spread_small

log = logging.getLogger(__name__)


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spread_small(read_table(spark, data_dir, "provider_payloads"))


def normalize_openaq(spark: SparkSession, data_dir: str) -> DataFrame:
    """OpenAQ responses unnested to readings (uncapped)."""
    return normalize.normalize_openaq(_payloads(spark, data_dir))


def normalize_airnow(spark: SparkSession, data_dir: str) -> DataFrame:
    """AirNow responses unnested to readings (uncapped)."""
    return normalize.normalize_airnow(_payloads(spark, data_dir))


def normalize_purpleair(spark: SparkSession, data_dir: str) -> DataFrame:
    """PurpleAir positional rows paired with their field names (uncapped)."""
    return normalize.normalize_purpleair(_payloads(spark, data_dir))


def provider_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All configured providers' items, capped per page, before any filter."""
    return normalize.provider_union(_payloads(spark, data_dir), read_table(spark, data_dir, "source_settings"))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that yield no readings, with the reason."""
    return normalize.payload_quarantine(_payloads(spark, data_dir))


def fresh_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider items that were fresh when fetched."""
    return freshness.fresh_readings(_payloads(spark, data_dir))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKIP, FAIL, WARN or PASS per provider from its newest response."""
    return audit.source_audit(_payloads(spark, data_dir), read_table(spark, data_dir, "source_settings"))


def archive_rows(spark: SparkSession, data_dir: str, locations=None, start=None, end=None) -> DataFrame:
    """Archive CSV lines parsed into PM2.5 readings (selected files only)."""
    use_utc(spark)
    files = archive.select_files(read_table(spark, data_dir, "archive_files"), locations, start, end)
    return archive.parse_archive(spread_small(files))


def archive_empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files that give no readings, with the reason."""
    use_utc(spark)
    files = read_table(spark, data_dir, "archive_files")
    return archive.empty_files(spread_small(files))


def audit_exit_code(verdicts: DataFrame) -> int:
    """Log the verdicts and return 1 if any source failed, else 0.

    Configured sources that sent nothing are named in the log. The verdict
    table has one row per configured provider name, so collecting it is safe.
    """
    rows = verdicts.collect()
    for r in rows:
        log.info("%s: %s (%s rows, %s without coordinates, %s zero values)", r.source, r.status,
                 r.live_rows, r.missing_coords, r.zero_values)
        if r.status == "FAIL" and not r.live_rows:
            log.warning("configured source %s sent nothing usable", r.source)
    return 1 if any(r.status == "FAIL" for r in rows) else 0
