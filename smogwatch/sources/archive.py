"""Archive day files on storage: ``<root>/locationid=L/year=Y/month=MM/location-L-YYYYMMDD.csv.gz``.

Each file is read whole (``wholetext``), gzip is decoded by the file
extension, and the result has the same ``(path, body, landed_at)`` shape as
the landed archive table, so ``operators.archive`` parses both alike.
Location, year and month are partition columns, so a selection prunes the
listing to the chosen folders before any file is opened.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.operators.archive import path_day, path_location, select_files

PARTITIONS = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("locationid", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


def _months(start: date, end: date) -> list[tuple[int, int]]:
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_archive_dir(spark: SparkSession, root: str, locations: Sequence[str] | None = None,
                     start: date | None = None, end: date | None = None,
                     ignore_corrupt: bool = True) -> DataFrame:
    """Archive files under ``root`` as ``(path, body, landed_at)`` rows.

    Unreadable files (a broken gzip stream) are skipped when
    ``ignore_corrupt`` is set; ``unreadable_files`` names them.
    """
    reader = spark.read.schema(PARTITIONS).option("basePath", root)
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    files = _selected(reader.text(root, wholetext=True), locations, start, end)
    out = files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"),
                       F.col("_metadata.file_modification_time").alias("landed_at"))
    return select_files(out, None, start, end)


def unreadable_files(spark: SparkSession, root: str, locations: Sequence[str] | None = None,
                     start: date | None = None, end: date | None = None) -> DataFrame:
    """The selected files under ``root`` that ``read_archive_dir`` can't read, as ``empty_files`` reports others.

    The files are listed without opening them and compared with those that gave a body.
    """
    listed = spark.read.format("binaryFile").option("basePath", root).load(root)
    listed = _selected(listed, locations, start, end).select(F.col("_metadata.file_path").alias("path"))
    read = read_archive_dir(spark, root, locations, start, end).filter(F.col("body").isNotNull()).select("path")
    return (select_files(listed, None, start, end).join(read, "path", "left_anti")
            .select("path", path_location(F.col("path")).alias("location"), path_day(F.col("path")).alias("day"),
                    F.lit("unreadable").alias("reason")))


def _selected(files: DataFrame, locations: Sequence[str] | None, start: date | None, end: date | None) -> DataFrame:
    """The files in the partition folders of these locations and months."""
    if locations is not None:
        files = files.filter(F.col("locationid").isin([str(x) for x in locations]))
    if start is not None and end is not None:
        months = _months(start, end)
        files = files.filter(F.struct("year", "month").isin(
            [F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in months]))
    return files
