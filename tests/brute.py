"""Plain-Python statements of what the provider, topic and archive queries return.

They read the parquet tables with pyarrow and follow the rules row by row,
so the Spark operators can be checked against an independent version.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _naive(ts):
    if ts is None:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v) if not isinstance(v, str) else v


def _num(v):
    """Provider value rule: missing, null or empty text is 0.0; other text parses or is NULL."""
    if v is None or v == "":
        return 0.0
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _double(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _load(payload, want):
    if payload is None:
        return None
    try:
        body = json.loads(payload)
    except ValueError:
        return None
    return body if isinstance(body, want) else None


def items(row, limit=None):
    src, body = row["requested_source"], row["payload"]
    if src == "openaq":
        b = _load(body, dict)
        xs = b.get("results") if b else None
        xs = xs if isinstance(xs, list) else []
    elif src == "airnow":
        b = _load(body, list)
        xs = b if b is not None else []
    elif src == "purpleair":
        b = _load(body, dict)
        xs = b.get("data") if b else None
        xs = xs if isinstance(xs, list) else []
    else:
        xs = []
    return xs if limit is None else xs[:max(limit, 0)]


def normalise(row, limit=None):
    out = []
    src = row["requested_source"]
    ts = _naive(row["fetched_at"])
    fields = []
    if src == "purpleair":
        b = _load(row["payload"], dict)
        fields = (b or {}).get("fields") or []
    for pos, it in enumerate(items(row, limit)):
        if src == "openaq":
            it = it or {}
            coords = it.get("coordinates") or {}
            sid = _text(it.get("sensorsId"))
            rec = (sid if sid is not None else "unknown", _num(it.get("value")), "ug/m3",
                   _double(coords.get("latitude")), _double(coords.get("longitude")))
        elif src == "airnow":
            it = it or {}
            code = _text(it.get("FullAQSCode"))
            site = _text(it.get("SiteName"))
            sid = code if code not in (None, "") else (site if site is not None else "unknown")
            unit = _text(it["Unit"]) if "Unit" in it else "ug/m3"
            rec = (sid, _num(_text(it.get("Value"))), unit, _double(it.get("Latitude")),
                   _double(it.get("Longitude")))
        else:
            cells = dict(zip(fields, it or []))
            sid = _text(cells.get("sensor_index"))
            rec = (sid if sid is not None else "unknown", _num(_text(cells.get("pm2.5"))), "ug/m3",
                   _double(cells.get("latitude")), _double(cells.get("longitude")))
        sid, value, unit, lat, lon = rec
        out.append((row["payload_id"], pos, src, sid, "pm25", value, unit, lat, lon, ts))
    return out


def normalize_source(data_dir: str, source: str) -> list[tuple]:
    return [r for p in table(data_dir, "provider_payloads") if p["requested_source"] == source
            for r in normalise(p)]


def provider_union(data_dir: str) -> list[tuple]:
    settings = {s["source"]: s for s in table(data_dir, "source_settings")}
    out = []
    for p in table(data_dir, "provider_payloads"):
        s = settings.get(p["requested_source"])
        if s is None or not s["configured"] or p["requested_source"] not in ("openaq", "airnow", "purpleair"):
            continue
        if p["requested_source"] == "openaq" and p["page"] > s["pages"]:
            continue
        out.extend(normalise(p, s["poll_limit"]))
    return out


def plausible(pollutant, value) -> bool:
    if pollutant != "pm25":
        return True
    return value is not None and value == value and 0 <= value <= 1000


def ingest(data_dir: str) -> list[tuple]:
    return [r for r in provider_union(data_dir) if plausible(r[4], r[5])]


def quarantine(data_dir: str) -> dict:
    out = {}
    for p in table(data_dir, "provider_payloads"):
        body, src = p["payload"], p["requested_source"]
        if body is None or body == "":
            reason = "no_body"
        else:
            try:
                parsed = json.loads(body)
                ok = True
            except ValueError:
                ok = False
            if not ok:
                reason = "not_json"
            elif src not in ("openaq", "airnow", "purpleair"):
                reason = "unknown_source"
            else:
                if src == "openaq":
                    shaped = isinstance(parsed, dict) and isinstance(parsed.get("results"), list)
                    n = len(parsed["results"]) if shaped else 0
                elif src == "airnow":
                    shaped = isinstance(parsed, list)
                    n = len(parsed) if shaped else 0
                else:
                    shaped = (isinstance(parsed, dict) and isinstance(parsed.get("fields"), list)
                              and isinstance(parsed.get("data"), list))
                    n = len(parsed["data"]) if shaped else 0
                reason = "wrong_shape" if not shaped else ("empty" if n == 0 else None)
        if reason:
            out[p["payload_id"]] = reason
    return out


def decode(value: bytes | None):
    try:
        obj = json.loads(value.decode("utf-8")) if value is not None else None
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 8
    def s(k):
        return _text(obj.get(k))
    def d(k):
        v = obj.get(k)
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    ts = d("ts")
    tsv = None
    if ts is not None:
        tsv = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(ts * 1_000_000))
    return (s("source"), s("sensor_id"), s("pollutant"), d("value"), s("unit"), d("lat"), d("lon"), tsv)


def bad_message_reasons(data_dir: str) -> dict:
    out = {}
    for m in table(data_dir, "reading_messages"):
        try:
            obj = json.loads(m["value"].decode("utf-8")) if m["value"] is not None else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        def num(k):
            v = obj.get(k)
            return isinstance(v, (int, float)) and not isinstance(v, bool)
        if not isinstance(obj, dict):
            reason = "not_json"
        elif not num("ts"):
            reason = "no_ts"
        elif not num("value"):
            reason = "bad_value"
        elif obj.get("sensor_id") is None:
            reason = "no_sensor"
        else:
            reason = None
        if reason:
            out[(m["partition"], m["offset"])] = reason
    return out


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$")


def archive_rows(data_dir: str) -> list[tuple]:
    out = []
    for f in table(data_dir, "archive_files"):
        path, body = f["path"], f["body"] or ""
        loc = re.search(r"locationid=([^/]+)", path)
        loc = loc.group(1) if loc else None
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
        header = next(csv.reader([lines[0]])) if lines else []
        for no, line in enumerate(lines[1:], start=2):
            if not line:
                continue
            fields = next(csv.reader([line]))
            row = dict(zip(header, fields))
            if row.get("parameter") != "pm25":
                continue
            when = row.get("datetime")
            if when is None or not ISO.match(when):
                continue
            try:
                ts = dt.datetime.fromisoformat(when.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)
                value, lat, lon = float(row["value"]), float(row["lat"]), float(row["lon"])
            except (KeyError, ValueError, TypeError):
                continue
            sid = row.get("location_id") if "location_id" in header else loc
            out.append((path, no, "openaq_archive", sid, "pm25", value, "ug/m3", lat, lon, ts))
    return out


def batch_dedup(candidates: list[dict], window_seconds: int) -> set:
    groups = {}
    for c in candidates:
        if c["ts"] is None:
            continue
        groups.setdefault((c["sensor_id"], c["value"]), []).append(c)
    kept = set()
    w = dt.timedelta(seconds=window_seconds)
    for rows in groups.values():
        rows.sort(key=lambda r: (r["ts"], r["id"]))
        last = None
        for r in rows:
            if last is None or r["ts"] >= last + w:
                kept.add(r["id"])
                last = r["ts"]
    return kept


def source_audit(data_dir: str) -> dict:
    payloads = table(data_dir, "provider_payloads")
    newest = {}
    for p in payloads:
        k = p["requested_source"]
        if k not in newest or (p["fetched_at"], p["payload_id"]) > (newest[k]["fetched_at"], newest[k]["payload_id"]):
            newest[k] = p
    broken = quarantine(data_dir)
    out = {}
    for s in table(data_dir, "source_settings"):
        name = s["source"]
        if not s["configured"] or name not in ("openaq", "airnow", "purpleair"):
            out[name] = ("SKIP", None, None, None, None)
            continue
        p = newest.get(name)
        rows = normalise(p, s["poll_limit"]) if p else []
        missing = sum(1 for r in rows if r[7] is None or r[8] is None)
        zeros = sum(1 for r in rows if r[5] == 0)
        bad_body = p is not None and broken.get(p["payload_id"]) in ("no_body", "not_json", "wrong_shape")
        if p is None or bad_body or not rows or any(r[5] is None for r in rows):
            status = "FAIL"
        elif missing or zeros:
            status = "WARN"
        else:
            status = "PASS"
        out[name] = (status, len(rows), missing, zeros, rows[0][3] if rows else None)
    return out


def fresh(data_dir: str) -> list[tuple]:
    out = []
    for p in table(data_dir, "provider_payloads"):
        fetched = _naive(p["fetched_at"])
        if p["requested_source"] == "airnow":
            fetch_hour = fetched.replace(minute=0, second=0, microsecond=0)
            for r in normalise(p):
                item = _load(p["payload"], list)[r[1]] or {}
                text = item.get("UTC")
                try:
                    hour = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M").replace(minute=0)
                except (TypeError, ValueError):
                    continue
                if fetch_hour - dt.timedelta(hours=2) <= hour <= fetch_hour:
                    out.append((r[0], r[1], r[2], r[3], r[5], hour))
        elif p["requested_source"] == "purpleair":
            body = _load(p["payload"], dict) or {}
            fields = body.get("fields") or []
            for r in normalise(p):
                cells = dict(zip(fields, body["data"][r[1]] or []))
                seen = _double(cells.get("last_seen"))
                epoch = (fetched - dt.datetime(1970, 1, 1)).total_seconds()
                if seen is None:
                    out.append((r[0], r[1], r[2], r[3], r[5], None))
                elif epoch - seen <= 3600:
                    out.append((r[0], r[1], r[2], r[3], r[5],
                                dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(seen * 1e6))))
    return out
