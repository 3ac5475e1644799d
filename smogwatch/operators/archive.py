"""Archive day files (CSV text with a header) to PM2.5 readings.

Each file row carries its own header, so files with reordered, missing or
extra columns are read by name without a join or shuffle: the header is
split once per file and every data line looks its fields up by position in
that header. Quoted fields may hold commas.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.numbers import decimal_number

ARCHIVE_SOURCE = "openaq_archive"
REQUIRED_COLUMNS = ("parameter", "datetime", "value", "lat", "lon")

# A comma outside double quotes separates fields.
_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# ISO-8601 local time with an explicit offset (Z or +-hh:mm).
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def path_location(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, r"locationid=([^/]+)", 1), F.lit(""))


def path_day(path: Column) -> Column:
    digits = F.regexp_extract(path, r"location-[^/]*-(\d{8})\.csv[^/]*$", 1)
    return F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")).cast("date")


def select_files(files: DataFrame, locations: Sequence[str] | None = None,
                 start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Files for the given locations and inclusive day range (by the path's date)."""
    out = files
    if locations is not None:
        out = out.filter(path_location(F.col("path")).isin([str(x) for x in locations]))
    if start is not None:
        out = out.filter(path_day(F.col("path")) >= F.lit(str(start)).cast("date"))
    if end is not None:
        out = out.filter(path_day(F.col("path")) <= F.lit(str(end)).cast("date"))
    return out


def csv_fields(line: Column) -> Column:
    """Split one CSV line into unquoted fields."""
    raw = F.split(line, _FIELD_SPLIT)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
    ).otherwise(f))


def _lines(body: Column) -> Column:
    """Physical lines of a body, without the carriage return of CRLF ends."""
    return F.transform(F.split(body, "\n"), lambda x: F.regexp_replace(x, "\r$", ""))


def _field(header: Column, fields: Column, name: str) -> Column:
    index = F.nullif(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")
    return F.try_element_at(fields, index)


def _row(path: Column, header: Column, line: Column) -> Column:
    """Parse one data line by its file's header into the reading candidate struct."""
    fields = csv_fields(line)
    dt = _field(header, fields, "datetime")
    ts = F.when(dt.rlike(_ISO_WITH_OFFSET), F.try_to_timestamp(dt))
    has_location = F.array_contains(header, F.lit("location_id"))
    sensor = F.when(has_location, _field(header, fields, "location_id")).otherwise(path_location(path))
    return F.struct(
        (F.coalesce(_field(header, fields, "parameter") == F.lit("pm25"), F.lit(False))
         & (F.length(line) > 0)).alias("is_pm25"),
        sensor.alias("sensor_id"),
        decimal_number(_field(header, fields, "value")).alias("value"),
        decimal_number(_field(header, fields, "lat")).alias("lat"),
        decimal_number(_field(header, fields, "lon")).alias("lon"),
        ts.alias("ts"))


def _with_lines(files: DataFrame) -> DataFrame:
    return (files.select("path", _lines(F.col("body")).alias("lines"))
            .withColumn("header", csv_fields(F.col("lines")[0])))


def parse_archive(files: DataFrame) -> DataFrame:
    """One reading per accepted data line: path, 1-based line number and reading columns.

    A line is accepted when its parameter is exactly 'pm25', its datetime is
    ISO-8601 with an offset, and value, lat and lon parse as numbers.
    Sentinels such as -999 stay; the plausibility filter is a separate step.
    """
    exploded = (_with_lines(files)
                .select("path", "header", F.posexplode("lines").alias("pos", "line"))
                .filter(F.col("pos") > 0))
    # The parsed line comes out of a generator so that the acceptance filter
    # does not get pushed below it and split each line once per field test.
    parsed = exploded.select(
        "path", (F.col("pos") + 1).cast("int").alias("line"),
        F.inline(F.array(_row(F.col("path"), F.col("header"), F.col("line")))))
    return (parsed.filter(F.col("is_pm25") & F.col("ts").isNotNull() & F.col("value").isNotNull()
                          & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("path", "line", F.lit(ARCHIVE_SOURCE).alias("source"), "sensor_id",
                    F.lit("pm25").alias("pollutant"), "value", F.lit("ug/m3").alias("unit"),
                    "lat", "lon", "ts"))


def empty_files(files: DataFrame) -> DataFrame:
    """Files that give no readings, with the reason.

    Lines are parsed exactly as for the readings (one generator row per
    line, inside whole-stage code generation), then folded to one row per
    file by a partial-then-final aggregate, so the shuffle carries a few
    values per file.
    """
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    lines = (_with_lines(files)
             .select("path", F.posexplode("lines").alias("pos", "line"),
                     F.size(F.array_except(required, F.col("header"))).alias("_missing"),
                     "header"))
    parsed = lines.select("path", "_missing", ((F.col("pos") > 0) & (F.length("line") > 0)).alias("_data"),
                          F.inline(F.array(_row(F.col("path"), F.col("header"), F.col("line")))))
    accepted = (F.col("_data") & F.col("is_pm25") & F.col("ts").isNotNull() & F.col("value").isNotNull()
                & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per_file = (parsed.groupBy("path")
                .agg(F.max("_missing").alias("_missing"),
                     F.count_if(F.col("_data")).alias("_data_lines"),
                     F.count_if(accepted).alias("_rows")))
    reason = (F.when(F.col("_missing") > 0, F.lit("not_csv"))
              .when(F.col("_data_lines") == 0, F.lit("no_data"))
              .when(F.col("_rows") == 0, F.lit("all_rejected")))
    return (per_file.select("path", path_location(F.col("path")).alias("location"),
                            path_day(F.col("path")).alias("day"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
