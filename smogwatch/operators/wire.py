"""The reading topic's wire format: one unkeyed JSON object per reading.

``ts`` travels as epoch seconds (a double with microseconds); inside the
engine it is always a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.numbers import epoch_seconds, from_epoch_seconds
from smogwatch.schemas import READING_COLUMNS, WIRE

WIRE_JSON_OPTIONS = {"ignoreNullFields": "false"}


def message_json() -> Column:
    """JSON text of a reading with every key present and NULL written as null."""
    cols = [F.col(c) for c in READING_COLUMNS[:-1]] + [epoch_seconds(F.col("ts")).alias("ts")]
    return F.to_json(F.struct(*cols), WIRE_JSON_OPTIONS)


def encode_messages(readings: DataFrame, keep=("id",)) -> DataFrame:
    """Readings as topic messages: ``keep`` columns plus ``key`` (NULL) and ``value``."""
    return readings.select(*keep, F.lit(None).cast("binary").alias("key"),
                           message_json().alias("message"))


def _as_only_item(value: Column) -> Column:
    """The message's text in brackets: valid JSON with one item only if the message is one JSON value.

    NULL unless the bytes are UTF-8 and start an object.
    """
    text = value.cast("string")
    usable = F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*\{")
    return F.when(usable, F.concat(F.lit("["), text, F.lit("]")))


def decoded_struct(value: Column) -> Column:
    """The eight reading fields of a message, parsed with the declared wire schema.

    A field that is missing, null or of the wrong JSON type is NULL; a value
    that is not a JSON object gives NULL in every field.
    """
    items = F.from_json(_as_only_item(value), T.ArrayType(WIRE))
    # Within the lambda the parsed items are used twice but parsed once.
    return F.transform(F.array(items), lambda found: F.when(F.size(found) == 1, found[0]))[0]


def decode_messages(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Topic rows to reading columns with ``ts`` as a timestamp.

    The parsed struct is produced by a generator (``inline`` of a one-element
    array). Filters on the decoded fields then stay above it, so each message
    is parsed once; with a plain projection the optimizer would push such
    filters below it and repeat the JSON parse in every predicate.
    """
    parsed = messages.select(*keep, F.inline(F.array(decoded_struct(F.col("value")))))
    return parsed.select(*keep, *READING_COLUMNS[:-1], from_epoch_seconds(F.col("ts")).alias("ts"))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a scorable reading, with the first reason.

    The value is parsed once as a variant so that JSON types are exact: a
    quoted number is text, not a number.
    """
    only = F.try_parse_json(_as_only_item(F.col("value")))
    v = F.when(F.try_variant_get(only, "$[1]", "variant").isNull(), F.try_variant_get(only, "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def numeric(path: str) -> Column:
        field = F.try_variant_get(v, path, "variant")
        kind = F.schema_of_variant(field)
        return F.coalesce(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"),
                          F.lit(False))

    def present(path: str) -> Column:
        field = F.try_variant_get(v, path, "variant")
        return field.isNotNull() & ~F.coalesce(F.is_variant_null(field), F.lit(True))

    reason = (F.when(~is_object, F.lit("not_json"))
              .when(~numeric("$.ts"), F.lit("no_ts"))
              .when(~numeric("$.value"), F.lit("bad_value"))
              .when(~present("$.sensor_id"), F.lit("no_sensor")))
    return (messages.select("partition", "offset", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
