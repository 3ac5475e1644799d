"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["readings", "alerts", "reading_messages", "provider_payloads", "archive_files", "source_settings",
          "openaq_sensors"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_value(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, ordered=False):
    left = [tuple(canon(x) for x in r) for r in spark_rows]
    right = [tuple(canon(x) for x in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(left, right):
        assert same_value(a, b, rel), f"rows differ:\n spark {a}\n sql   {b}"
