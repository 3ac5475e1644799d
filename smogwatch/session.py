"""Session helpers: UTC time, the shared work folder and table locations."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from smogwatch import schemas

log = logging.getLogger(__name__)


def use_utc(spark: SparkSession) -> None:
    """Month, hour and day boundaries are UTC; the session must agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, sinks and lineage cuts live under it so that a lost
    executor or a restarted driver finds them again. When the session names
    none, a folder inside the SQL warehouse (which a cluster keeps on shared
    storage) is used and registered as the checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            root = f"{warehouse}/_smogwatch_checkpoints"
            log.warning("spark.checkpoint.dir is not set; using %s", root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return _parent_of_context_dir(root)


def _parent_of_context_dir(root: str) -> str:
    """``setCheckpointDir`` adds a per-application sub-folder; jobs share its parent."""
    root = root.rstrip("/")
    tail = root.rsplit("/", 1)[-1]
    if len(tail) == 36 and tail.count("-") == 4:
        return root.rsplit("/", 1)[0]
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the engine's tables with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` does, survives lost
    executors (the copy is on shared storage), and stores the rows columnar
    and compressed, so later reads prune columns. The copy is deleted when
    the application ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    copy = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    copy.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(copy)
    return spark.read.schema(df.schema).parquet(path)
