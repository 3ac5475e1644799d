"""Queries over the reading topic's messages and the wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import quality, wire
from smogwatch.session import read_table, run_folder, use_utc
from smogwatch.sources import topic
from smogwatch.sources.tables import spread_small


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages decoded into the eight reading columns."""
    use_utc(spark)
    return wire.decode_messages(spread_small(read_table(spark, data_dir, "reading_messages")))


def bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot become a scorable reading, with the reason."""
    use_utc(spark)
    return wire.bad_messages(spread_small(read_table(spark, data_dir, "reading_messages")))


def wire_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plausible readings as JSON messages to a new topic; return the messages."""
    use_utc(spark)
    kept = quality.plausible_readings(read_table(spark, data_dir, "readings"))
    messages = wire.encode_messages(kept).select("id", "message")
    topic.publish(messages, f"{run_folder(spark, 'publish')}/topic")
    return messages


def wire_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible readings encoded and decoded again; equal to the input."""
    use_utc(spark)
    kept = quality.plausible_readings(read_table(spark, data_dir, "readings"))
    encoded = wire.encode_messages(kept).withColumnRenamed("message", "value")
    return wire.decode_messages(encoded, keep=("id",))
