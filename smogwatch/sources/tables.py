"""Table writers: append, overwrite keeping the declared schema, create-if-absent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast to a declared schema, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def file_system(spark: SparkSession, path: str):
    """The storage that ``path`` lies in, as Spark reaches it, and the path in its terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, place = file_system(spark, path)
    return fs.exists(place)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text, such as a map's document, as one file; an existing file is replaced."""
    fs, place = file_system(spark, path)
    out = fs.create(place, True)
    out.write(bytearray(text.encode()))
    out.close()


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True if created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table that batch jobs and streams both write to.

    Batch jobs add files to the table's folder; each stream adds a folder of
    its own for every micro-batch.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def append(df: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """Add rows to the table at ``path``."""
    (conform(df, schema) if schema is not None else df).write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str, schema: T.StructType | None = None,
              partition_by: list[str] | None = None) -> int:
    """Replace a table's content keeping its declared schema; returns the row count.

    The count is an ``observe`` metric collected while writing, so the data
    is not scanned a second time.
    """
    out = conform(df, schema) if schema is not None else df
    obs = Observation("written")
    writer = out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return obs.get["rows"]


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str = "id",
              num_partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """Read a table over JDBC split into ``num_partitions`` id ranges.

    The bounds come from the table itself, so every partition reads a
    similar slice instead of one task reading the whole table.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
              .options(**props).load().first())
    if bounds is None or bounds[0] is None:
        return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props).load()
    lo, hi = int(bounds[0]), int(bounds[1])
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column).option("lowerBound", lo)
            .option("upperBound", hi + 1).option("numPartitions", num_partitions)
            .options(**props).load())


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Write over JDBC; overwrite truncates so the declared schema is kept."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", "true")
              .options(**(properties or {})))
    writer.mode(mode).save()


# A lookup side is broadcast only when it is proven small; beyond this it is
# joined with an ordinary shuffle join.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it costs little even
    when the side turns out to be large.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def spread_small(df: DataFrame) -> DataFrame:
    """Spread a table stored in fewer pieces than there are cores over all cores.

    Meant for inputs whose rows are expensive to parse (JSON bodies, CSV
    files, topic messages). A large table already arrives in many pieces and
    is returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
