"""Read and validate delivered ping files: headerless CSV, one file per day, named by date.

The files are read as text and validated against the declared schema. Spark's CSV reader is too
lenient for that: it honours quotes, trims numbers, and accepts ``NaN``, ``1e3`` and ``1d``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    replace,
    split,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)

from cabflow.dates import DateRange, format_day
from cabflow.functions.arrays import evaluate_once
from cabflow.functions.clock import TIME_PATTERN, day_text, format_month
from cabflow.sources.files import Location, without_wildcards
from cabflow.sources.schemas import PING_FIELDS

LOADED = "loaded"
MALFORMED = "malformed"
WRONG_DAY = "wrong_day"

_FIELD_PATTERNS = {
    "string": "[^,]*+",
    "int": "(?:-?[0-9]++)?",
    "double": r"(?:-?[0-9]++(?:\.[0-9]++)?)?",
    "timestamp_ntz": f"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {TIME_PATTERN}",
}
_LINE_PATTERN = (
    r"\A" + ",".join(_FIELD_PATTERNS[dtype] for dtype in PING_FIELDS.values()) + r"\z"
)

_CSV_GLOB = "*.csv*"
_READ_OPTIONS = {"pathGlobFilter": _CSV_GLOB, "recursiveFileLookup": "true"}


def list_files(
    spark: SparkSession, inbox: str, name_glob: str = _CSV_GLOB
) -> DataFrame:
    """List the ``path``, ``file_uri``, ``file_name`` and ``size`` of files that match a glob.

    Only metadata is read. Empty and hidden files are skipped.
    """
    reader = spark.read.format("binaryFile").options(
        **_READ_OPTIONS | {"pathGlobFilter": name_glob}
    )
    files = reader.load(without_wildcards(inbox)).select(
        *_file_metadata_columns(), col("length").alias("size")
    )
    return files.select(relative_path(spark, inbox), "*")


def relative_path(spark: SparkSession, inbox: str) -> Column:
    """Return each row's ``file_uri`` as a ``path`` relative to ``inbox``."""
    uri = col("file_uri")
    depth = Location(spark, inbox).absolute.rstrip("/").count("/") + 1
    return _percent_decode(
        substr(uri, length(substring_index(uri, "/", depth)) + 2)
    ).alias("path")


def is_csv() -> Column:
    """Check whether ``file_name`` identifies a CSV ping file."""
    return col("file_name").contains(".csv")


def is_in_range(days: DateRange | None) -> Column:
    """Check whether the 8-character prefix of ``file_name`` is in the range, compared as text."""
    if days is None:
        return lit(True)
    return substring("file_name", 1, 8).between(
        format_day(days.first), format_day(days.last)
    )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read ``.csv`` files into rows of ``file_uri``, ``file_name`` and ``line``."""
    escaped_paths = list(map(without_wildcards, paths))
    return _select_lines_with_file_info(
        spark.read.options(**_READ_OPTIONS).text(escaped_paths)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land in a folder, with the same schema as :func:`read_lines`."""
    reader = spark.readStream.options(**_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_lines_with_file_info(reader.text(folder))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Validate the non-empty lines of ``.csv`` files, adding the ping columns and a ``verdict``.

    A line is :data:`MALFORMED` unless it has exactly nine fields, numbers that are empty or plain
    decimals within their type's range, and a valid timestamp. It is :data:`WRONG_DAY` if its date
    differs from the file name up to the first dot, which catches trackers with a faulty clock.
    All other lines are :data:`LOADED`.
    """
    line = col("line")
    file_name = col("file_name")
    raw_fields = when(line.rlike(_LINE_PATTERN), split(line, ","))
    split_df = lines.where(is_csv() & (line != "")).withColumn(
        "_texts", evaluate_once(raw_fields)
    )
    parsed_cols = {}
    is_well_formed = col("_texts").isNotNull()
    for position, (name, dtype) in enumerate(PING_FIELDS.items()):
        raw_value = col("_texts")[position]
        parsed_cols[name] = when(raw_value != "", raw_value.try_cast(dtype))
        is_well_formed &= (raw_value == "") | _is_valid_value(col(name), dtype)

    matches_file_date = day_text(col("date_time")) == substring_index(file_name, ".", 1)
    status = (
        when(~is_well_formed, MALFORMED)
        .when(matches_file_date, LOADED)
        .otherwise(WRONG_DAY)
    )
    return (
        split_df.withColumns(parsed_cols)
        .withColumn("verdict", evaluate_once(status))
        .withColumn("partition_month", format_month(col("date_time")))
        .drop("_texts")
    )


def is_accepted() -> Column:
    """Check whether :func:`parse_lines` accepted the line."""
    return col("verdict") == LOADED


def _is_valid_value(value: Column, dtype: str) -> Column:
    return F.abs(value) < float("inf") if dtype == "double" else value.isNotNull()


def _select_lines_with_file_info(text_df: DataFrame) -> DataFrame:
    return text_df.select(*_file_metadata_columns(), col("value").alias("line"))


def _file_metadata_columns() -> list[Column]:
    file_name = _percent_decode(col("_metadata.file_name"))
    return [col("_metadata.file_path").alias("file_uri"), file_name.alias("file_name")]


def _percent_decode(uri_part: Column) -> Column:
    """Decode a percent-encoded URI component, preserving literal plus signs."""
    decoded = url_decode(replace(uri_part, lit("+"), lit("%2B")))
    return when(uri_part.contains("%"), decoded).otherwise(uri_part)
