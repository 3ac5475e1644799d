"""Readers and writers: parquet tables, the reading topic, archives, JDBC."""
