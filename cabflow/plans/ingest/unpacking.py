"""Load CSV files from delivered tar archives, such as monthly ``.tar.bz2`` files.

A member is identified by its archive's path relative to the inbox plus its path within the archive.
It is then treated like any other file: loaded once, validated and recorded in the audit table.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, substring_index

from cabflow.dates import DateRange
from cabflow.plans.ingest.loading import (
    MAX_BATCH_BYTES,
    batch_files,
    load_lines,
    filter_new_files,
)
from cabflow.runtime import materialize, working_data
from cabflow.sources import deliveries
from cabflow.sources.archives import ARCHIVE_GLOB, DecompressedArchives
from cabflow.sources.tables import Layout, Table
from cabflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ARCHIVE_KEY = ["archive", "archive_size"]

# Patterns for hidden files or directories (which Spark also skips in an inbox) and compressed files.
_HIDDEN = "(^|/)[._]"
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|xz|zip|zst)$"


def archived_files(warehouse: Warehouse) -> Table:
    """Return the manifest of CSV members per opened archive; one with none has a null ``path``."""
    columns = dict(
        archive="string", archive_size="bigint", path="string", file_name="string"
    )
    return warehouse.side_table("archived_files", Layout(columns))


def load_archives(
    inbox: str,
    warehouse: Warehouse,
    days: DateRange | None = None,
    lot_bytes: int = MAX_BATCH_BYTES // 8,
) -> list[str]:
    """Load the new ``.csv`` members of the archives under ``inbox`` and return their paths.

    An archive is reopened only if its size has changed, or to load members that an earlier date
    range excluded. An archive with ``.csv`` in its own name is treated as a plain file instead.

    Args:
        days: load only members whose name starts with a date in this range.
        lot_bytes: approximate size in bytes of each batch of archives.

    Raises:
        ValueError: if an archive is incomplete, or a selected member is itself compressed.
            Nothing from that batch is loaded.
    """
    spark = warehouse.spark
    manifest = archived_files(warehouse).read()
    completed = manifest.join(
        filter_new_files(manifest, warehouse, days).dropna(), _ARCHIVE_KEY, "anti"
    )
    listing = deliveries.list_files(spark, inbox, ARCHIVE_GLOB).where(
        ~deliveries.is_csv()
    )
    pending = listing.join(
        completed.select(*_ARCHIVE_KEY).toDF("path", "size"), ["path", "size"], "anti"
    )
    archives = listing.select("file_uri", "path", "size").toDF(
        "file_uri", *_ARCHIVE_KEY
    )

    loaded_paths = []
    for batch in batch_files(pending, lot_bytes):
        uris = [archive.file_uri for archive in batch]
        with working_data():
            decompressed = DecompressedArchives.open(spark, *map(unquote, uris))
            files = materialize(
                _list_csv_members(
                    archives.where(col("file_uri").isin(uris)), decompressed
                )
            )
            loaded_paths += _load_members(
                filter_new_files(files, warehouse, days).dropna(),
                decompressed,
                warehouse,
            )
            archived_files(warehouse).append(files.join(manifest, _ARCHIVE_KEY, "anti"))
        log.info("Unpacked %s to %s from %s", batch[0].path, batch[-1].path, inbox)
    return loaded_paths


def _list_csv_members(
    archives: DataFrame, decompressed: DecompressedArchives
) -> DataFrame:
    members = decompressed.members.withColumn(
        "file_name", substring_index("member", "/", -1)
    )
    members = members.where(deliveries.is_csv() & ~col("member").rlike(_HIDDEN))
    path = concat("archive", lit("/"), "member")
    return archives.join(members, "file_uri", "left").withColumn("path", path)


def _load_members(
    members: DataFrame, decompressed: DecompressedArchives, warehouse: Warehouse
) -> list[str]:
    members = materialize(
        members.select("file_uri", "start", "end", "path", "file_name")
    )
    if compressed_member := members.where(col("file_name").rlike(_COMPRESSED)).first():
        raise ValueError(
            f"{compressed_member.path} is compressed inside its archive; extract that first"
        )
    if paths := sorted(path for (path,) in members.select("path").collect()):
        lines = decompressed.lines(members).select("path", "file_name", "line")
        load_lines(lines, warehouse, expected=members)
    return paths
