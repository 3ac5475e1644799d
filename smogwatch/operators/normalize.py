"""Provider payloads to readings.

Each landed response page is one row ``(payload_id, requested_source, page,
payload, fetched_at)``. A body counts only if all of its text is one JSON value
of the provider's shape. Its items are taken as separate pieces of JSON, so an
odd one can't spoil its neighbours, and mapped to readings; then one generator
gives a row for each, with its 0-based position. Ids and values are read as text
and parsed afterwards, so quoted numbers, numbers and nulls follow one rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.numbers import provider_number
from smogwatch.schemas import PROVIDER_READINGS
from smogwatch.sources.tables import broadcast_if_small

UNKNOWN_ID = "unknown"
DEFAULT_UNIT = "ug/m3"

OPENAQ_ITEM = "struct<sensorsId: string, value: string, coordinates: struct<latitude: double, longitude: double>>"
# AirNow items are read as maps so that a missing Unit can be told from a null one.
AIRNOW_ITEM = "map<string, string>"

OUT_COLUMNS = [f.name for f in PROVIDER_READINGS.fields]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _in_brackets(payload: Column) -> Column:
    """A list that is valid JSON with one item only if the payload is one JSON value without other text."""
    return F.concat(F.lit("["), payload, F.lit("]"))


def _whole(payload: Column, start: str, shape: str) -> Column:
    """The payload as ``shape``; NULL unless its text is one JSON value that begins with ``start``."""
    usable = payload.rlike(r"^[ \t\r\n]*\%s" % start)
    found = F.from_json(F.when(usable, _in_brackets(payload)), f"array<{shape}>")
    return _with(found, lambda values: F.when(F.size(values) == 1, values[0]))


def _reading(sensor_id: Column, value: Column, unit: Column, lat: Column, lon: Column, observed: Column) -> Column:
    return F.struct(F.coalesce(sensor_id, F.lit(UNKNOWN_ID)).alias("sensor_id"), provider_number(value).alias("value"),
                    unit.alias("unit"), lat.alias("lat"), lon.alias("lon"), observed.alias("observed_text"))


def _body(items: Column, fields: Column | None = None) -> Column:
    return F.struct(items.alias("items"), (F.lit(None) if fields is None else fields).cast("array<string>").alias("fields"))


def _openaq_body(payload: Column) -> Column:
    return _body(_whole(payload, "{", "struct<results: array<string>>")["results"])


def _openaq_reading(item: Column, fields: Column) -> Column:
    return _with(F.from_json(item, OPENAQ_ITEM), lambda x: _reading(
        x["sensorsId"], x["value"], F.lit(DEFAULT_UNIT), x["coordinates"]["latitude"], x["coordinates"]["longitude"],
        F.lit(None).cast("string")))


def _airnow_body(payload: Column) -> Column:
    return _body(_whole(payload, "[", "array<string>"))


def _airnow_reading(item: Column, fields: Column) -> Column:
    return _with(F.from_json(item, AIRNOW_ITEM), lambda x: _reading(
        F.coalesce(F.nullif(x["FullAQSCode"], F.lit("")), x["SiteName"]), x["Value"],
        F.when(F.map_contains_key(x, "Unit"), x["Unit"]).otherwise(F.lit(DEFAULT_UNIT)),
        x["Latitude"].try_cast("double"), x["Longitude"].try_cast("double"), x["UTC"]))


def _purpleair_body(payload: Column) -> Column:
    return _with(_whole(payload, "{", "struct<fields: array<string>, data: array<string>>"), lambda body: _body(
        F.when(body["fields"].isNotNull(), body["data"]), body["fields"]))


def _purpleair_reading(item: Column, fields: Column) -> Column:
    def cell(row: Column, name: str) -> Column:
        """The cell of a positional row under field ``name``; NULL if absent or ragged."""
        return F.try_element_at(row, F.nullif(F.array_position(fields, F.lit(name)), F.lit(0)).cast("int"))

    return _with(F.from_json(item, "array<string>"), lambda row: _reading(
        cell(row, "sensor_index"), cell(row, "pm2.5"), F.lit(DEFAULT_UNIT), cell(row, "latitude").try_cast("double"),
        cell(row, "longitude").try_cast("double"), cell(row, "last_seen")))


@dataclass(frozen=True)
class Mapper:
    """How a provider's payload gives ``items``, each a JSON text, and how an item becomes a reading.

    Beside the items, a body holds the names of their ``fields``, where a provider sends positional items.
    """

    body: Callable[[Column], Column]
    reading: Callable[[Column, Column], Column]


# The source registry: provider name -> mapper. Extend it to add a provider.
MAPPERS: dict[str, Mapper] = {
    "openaq": Mapper(_openaq_body, _openaq_reading),
    "airnow": Mapper(_airnow_body, _airnow_reading),
    "purpleair": Mapper(_purpleair_body, _purpleair_reading),
}


def _by_source(choose: Callable[[Mapper], Column], sources: Sequence[str]) -> Column:
    """Each source's own expression, and NULL for other sources."""
    chosen = F.when(F.lit(False), F.lit(None))
    for name in sources:
        chosen = chosen.when(F.col("requested_source") == name, choose(MAPPERS[name]))
    return chosen


def normalize(payloads: DataFrame, sources: Sequence[str] = tuple(MAPPERS), limit: Column | None = None,
              keep: Sequence[str] = ()) -> DataFrame:
    """One reading for each item of the given sources' payloads, from one pass over them.

    ``limit`` keeps a payload's first items only, and NULL keeps all. ``keep`` may name ``observed_text``, when the
    item says it was measured.
    """
    body = _by_source(lambda mapper: mapper.body(F.col("payload")), sources)
    columns = ["payload_id", "requested_source", "fetched_at"]
    # Generators keep later filters and projections from repeating the parsing below them.
    found = (payloads.where(F.col("requested_source").isin(list(sources)))
             .select(*columns, *([] if limit is None else [limit.alias("_limit")]),
                     F.inline(F.array(body))))
    kept = F.col("items")
    if limit is not None:
        kept = F.when(F.col("_limit").isNull(), kept).otherwise(F.slice(kept, 1, F.greatest("_limit", F.lit(0))))
    rows = found.select(*columns, "fields", F.posexplode(kept).alias("position", "item"))
    reading = _by_source(lambda mapper: mapper.reading(F.col("item"), F.col("fields")), sources)
    return (rows.select(*columns, "position", F.inline(F.array(reading)))
            .select(F.col("payload_id").cast("bigint").alias("payload_id"), F.col("position").cast("int").alias("position"),
                    F.col("requested_source").alias("source"), "sensor_id", F.lit("pm25").alias("pollutant"), "value",
                    "unit", "lat", "lon", F.col("fetched_at").alias("ts"), *keep))


def normalize_openaq(payloads: DataFrame) -> DataFrame:
    """OpenAQ latest values: one reading per element of ``results``."""
    return normalize(payloads, ["openaq"])


def normalize_airnow(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """AirNow: one reading per array element; the site code, else the site name, is the id."""
    return normalize(payloads, ["airnow"], keep=keep)


def normalize_purpleair(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """PurpleAir: pair each positional data row with the payload's field names."""
    return normalize(payloads, ["purpleair"], keep=keep)


def active_sources(settings: DataFrame, sources: Sequence[str] | None = None) -> DataFrame:
    """Configured sources that have a mapper, with their poll settings.

    The settings table has one row per provider name and does not grow with
    the data; ``provider_union`` broadcasts it after checking its size.
    """
    known = list(MAPPERS) if sources is None else [s for s in sources if s in MAPPERS]
    return (settings.filter(F.col("configured") & F.col("source").isin(known))
            .select(F.col("source").alias("_src"), "poll_limit", "pages"))


def skipped_sources(settings: DataFrame, sources: Sequence[str] | None = None) -> list[str]:
    """Names that will be skipped (unknown or unconfigured), for a notice."""
    names = [r["source"] for r in settings.select("source", "configured").collect()
             if not r["configured"] or r["source"] not in MAPPERS]
    if sources is not None:
        names += [s for s in sources if s not in MAPPERS]
    return sorted(set(names))


def provider_union(payloads: DataFrame, settings: DataFrame,
                   sources: Sequence[str] | None = None) -> DataFrame:
    """Union of all configured, known providers, capped per page, before filtering.

    OpenAQ pages beyond the configured page count are ignored. Each payload
    keeps its first ``poll_limit`` items in payload order. Repeats stay.
    """
    active = broadcast_if_small(active_sources(settings, sources))
    tagged = (payloads.join(active, payloads["requested_source"] == active["_src"], "inner")
              .filter((F.col("requested_source") != "openaq") | (F.col("page") <= F.col("pages"))))
    return normalize(tagged, limit=F.col("poll_limit")).select(*OUT_COLUMNS)


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Landed responses that yield no items, with the first matching reason."""
    p, source = F.col("payload"), F.col("requested_source")
    parsed = F.try_parse_json(_in_brackets(p))
    one_value = F.try_variant_get(parsed, "$[0]", "variant").isNotNull() & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    n_items = F.size(_by_source(lambda mapper: mapper.body(p), list(MAPPERS))["items"])
    reason = (F.when(p.isNull() | (p == F.lit("")), F.lit("no_body"))
              .when(~F.coalesce(one_value, F.lit(False)), F.lit("not_json"))
              .when(~F.coalesce(source.isin(list(MAPPERS)), F.lit(False)), F.lit("unknown_source"))
              .when(n_items.isNull() | (n_items < 0), F.lit("wrong_shape"))
              .when(n_items == 0, F.lit("empty")))
    return (payloads.select("payload_id", "requested_source", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
