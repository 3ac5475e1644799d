"""Declared schemas for every table and message the engine reads or writes.

Schemas are never inferred: a changed upstream layout must fail loudly rather
than silently shift columns.
"""

from pyspark.sql import types as T

READING_COLUMNS = ["source", "sensor_id", "pollutant", "value", "unit", "lat", "lon", "ts"]
ALERT_COLUMNS = ["source", "sensor_id", "pollutant", "value", "level", "lat", "lon", "ts"]

READINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("source", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

# value holds the AQI, not the concentration.
ALERTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("source", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType(), False),
])

TRENDS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("month", T.TimestampType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])

# One reading as it travels on the topic: ts is epoch seconds.
WIRE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ts", T.DoubleType()),
])

# The columns a broker source delivers (same layout as Spark's Kafka source).
MESSAGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType(), False),
    T.StructField("requested_source", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ARCHIVE_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

SOURCE_SETTINGS = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("configured", T.BooleanType()),
    T.StructField("poll_limit", T.IntegerType()),
    T.StructField("pages", T.IntegerType()),
    T.StructField("key_var", T.StringType()),
])

# Where OpenAQ's live sensors stand; the archive is ordered by location.
OPENAQ_SENSORS = T.StructType([
    T.StructField("sensor_id", T.StringType(), False),
    T.StructField("location_id", T.StringType()),
    T.StructField("location", T.StringType()),
])

# A normalised provider item: provenance (payload_id, position) plus the reading.
PROVIDER_READINGS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "readings": READINGS,
    "alerts": ALERTS,
    "trends": TRENDS,
    "reading_messages": MESSAGES,
    "provider_payloads": PAYLOADS,
    "archive_files": ARCHIVE_FILES,
    "source_settings": SOURCE_SETTINGS,
    "openaq_sensors": OPENAQ_SENSORS,
}
