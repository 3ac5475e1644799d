"""Spark-native air-quality analytics.

Normalises provider payloads and archive files into one table of readings,
audits and filters them, scores PM2.5 on the EPA AQI, raises de-duplicated
alerts with Structured Streaming, rolls history into monthly trends and
builds latency, coverage and GeoJSON reports. Every operator is a
``DataFrame -> DataFrame`` function built from native Spark expressions.
"""

__version__ = "0.1.0"
