"""Runnable queries: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the engine's tables as ``<name>.parquet``. Jobs that write
(ingest, refreshes, exports, streams) put their output under a new folder in
the session's ``spark.checkpoint.dir`` and return what they wrote.
"""
