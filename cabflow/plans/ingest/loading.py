"""Load each delivered CSV file into the ping table exactly once."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, md5, when

from cabflow.dates import DateRange
from cabflow.runtime import cached
from cabflow.sources import deliveries
from cabflow.sources.tables import Layout, Table
from cabflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FILE_COLUMNS = ["file_name", "path"]
_LINE_STATUSES = (deliveries.MALFORMED, deliveries.WRONG_DAY, deliveries.LOADED)

# Load a backlog in batches to limit both the cache size and the work lost on failure.
MAX_BATCH_BYTES = 256 << 30

# Each file gets its own partition directory, and the driver commits these sequentially.
_MAX_FILES_PER_BATCH = 2000


def loaded_files(warehouse: Warehouse) -> Table:
    """Return the audit table of loaded files, with non-empty line counts in total and by status."""
    count_columns = dict.fromkeys(("total_lines", *_LINE_STATUSES), "bigint")
    columns = {"file_name": "string", **count_columns, "path": "string"}
    return warehouse.side_table("loaded_files", Layout(columns))


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Sum the line counts in :func:`loaded_files` by file name, across directories."""
    counts = (F.sum(name).alias(name) for name in ("total_lines", *_LINE_STATUSES))
    return loaded_files(warehouse).read().groupBy("file_name").agg(*counts)


def rejected_lines(warehouse: Warehouse) -> Table:
    """Return the table of rejected lines, with their source file and rejection reason."""
    columns = dict.fromkeys(("file_name", "line", "verdict"), "string")
    return warehouse.side_table("rejected_lines", Layout(columns, ["delivery"]))


def load_files(
    inbox: str,
    warehouse: Warehouse,
    days: DateRange | None = None,
    lot_bytes: int = MAX_BATCH_BYTES,
) -> list[str]:
    """Load the new ``.csv`` files under ``inbox`` and return their paths.

    A file is identified by its path relative to the inbox. Its pings go to their own partition and
    it is recorded in :func:`loaded_files` last, so an interrupted run is always safe to retry.

    Args:
        days: load only files whose name starts with a date in this range.
        lot_bytes: approximate batch size in bytes.
    """
    spark, loaded_paths = warehouse.spark, []
    for batch in batch_files(
        filter_new_files(deliveries.list_files(spark, inbox), warehouse, days),
        lot_bytes,
    ):
        lines = deliveries.read_lines(
            spark, *(unquote(file.file_uri) for file in batch)
        )
        lines_with_path = lines.select(
            deliveries.relative_path(spark, inbox), "file_name", "line"
        )
        load_lines(lines_with_path, warehouse)
        log.info("Loaded %s to %s from %s", batch[0].path, batch[-1].path, inbox)
        loaded_paths += (file.path for file in batch)
    return loaded_paths


def filter_new_files(
    files: DataFrame, warehouse: Warehouse, days: DateRange | None
) -> DataFrame:
    """Return the files within ``days`` whose ``path`` is not yet in :func:`loaded_files`."""
    loaded_paths = (
        loaded_files(warehouse)
        .read()
        .select(coalesce("path", "file_name").alias("path"))
    )
    return files.where(deliveries.is_in_range(days)).join(loaded_paths, "path", "anti")


def batch_files(files: DataFrame, lot_bytes: int) -> Iterator[list[Row]]:
    """Yield batches of up to ``lot_bytes`` in ``path`` order. A larger file gets its own batch."""
    batch, total_bytes = [], 0
    for file in sorted(files.collect(), key=lambda file: file.path):
        if batch and (
            total_bytes + file.size > lot_bytes or len(batch) == _MAX_FILES_PER_BATCH
        ):
            yield batch
            batch, total_bytes = [], 0
        batch.append(file)
        total_bytes += file.size
    if batch:
        yield batch


def load_lines(
    lines: DataFrame, warehouse: Warehouse, expected: DataFrame | None = None
) -> None:
    """Parse and write each ``line``, then append an audit record per ``path`` and ``file_name``.

    Args:
        expected: the source files; pass them to also write audit records for empty files.
    """
    derived_columns = {
        "line": when(~deliveries.is_accepted(), col("line")),
        "delivery": md5("path"),
    }
    parsed = deliveries.parse_lines(lines).withColumns(derived_columns)
    status_counts = (
        count_if(col("verdict") == status).alias(status) for status in _LINE_STATUSES
    )
    with cached(parsed):
        write_parsed_lines(parsed, warehouse)
        file_stats = parsed.groupBy(*_FILE_COLUMNS).agg(
            count("*").alias("total_lines"), *status_counts
        )
        if expected is not None:
            file_stats = (
                expected.select(*_FILE_COLUMNS)
                .join(file_stats, _FILE_COLUMNS, "left")
                .fillna(0)
            )
        loaded_files(warehouse).append(file_stats)


def write_parsed_lines(parsed: DataFrame, warehouse: Warehouse) -> None:
    """Write parsed lines as pings or rejects, overwriting their ``delivery`` partitions."""
    rejected_lines(warehouse).replace(parsed.where(~deliveries.is_accepted()))
    warehouse.pings.replace(parsed.where(deliveries.is_accepted()))
