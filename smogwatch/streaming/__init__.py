"""Structured Streaming jobs: alerting, continuous ingest and live aggregates."""

from pyspark.sql import SparkSession

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HDFS_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless another store was chosen.

    RocksDB keeps state off the JVM heap and, with change-log checkpointing,
    commits each micro-batch as a small log of changes, so de-duplication
    state that grows with sensors times AQI values neither pressures executor
    memory nor slows every commit. The choice is recorded in each checkpoint, so a
    restarted query keeps the store it started with.
    """
    current = spark.conf.get(STATE_STORE_KEY, HDFS_PROVIDER)
    if current == HDFS_PROVIDER:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
        # Commit each micro-batch as a change log instead of a full snapshot.
        spark.conf.set(CHANGELOG_KEY, "true")
