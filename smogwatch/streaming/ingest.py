"""Continuous ingest: landed payload files -> normalised, plausible readings.

The payload folder is read as a file stream with the declared schema; each
micro-batch is normalised against the (small, static) source settings and
added to the reading history, so a stop and restart neither loses nor repeats
rows. The history may be one that batch loads add to as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smogwatch.operators.normalize import provider_union
from smogwatch.operators.quality import Box, quality_filter
from smogwatch.operators.wire import encode_messages
from smogwatch.schemas import PAYLOADS
from smogwatch.sources.topic import publish, table_pattern
from smogwatch.streaming.sinks import batch_appender


def read_payload_stream(spark: SparkSession, folder: str, *, file_name: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_pattern(spark, folder, file_name) if file_name else folder)


def ingest_rows(payloads: DataFrame, settings: DataFrame, box: Box | None = None,
                sources: Sequence[str] | None = None) -> DataFrame:
    """Known, configured, capped, normalised and quality-filtered readings."""
    return quality_filter(provider_union(payloads, settings, sources), box)


def start_ingest_stream(payloads: DataFrame, settings: DataFrame, sink: str, checkpoint: str, *,
                        once: bool = True, interval: str | None = "1 minute", box: Box | None = None,
                        sources: Sequence[str] | None = None, topic_path: str | None = None) -> StreamingQuery:
    """Start adding the readings of landed payloads to the table ``sink``, and to a topic if one is given.

    Each reading is stored once. Messages may be sent again if a run stops between sending and storing them.
    """
    rows = ingest_rows(payloads, settings, box, sources)
    send = None if topic_path is None else lambda batch: publish(encode_messages(batch, keep=()), topic_path)
    writer = (rows.writeStream.outputMode("append").foreachBatch(batch_appender(sink, checkpoint, before=send))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()
