"""Distributed reading of text files inside tar archives, without extracting them.

Plain and bzip2 archives are splittable, so even a single archive is read in parallel; a gzip
archive is one split. Tasks stage the data as *chunks* of whole lines and record candidate tar
headers. A running sum of chunk sizes gives each chunk's byte offset in its archive. Only the
headers are shuffled to one task per archive, which resolves each member's byte range; members are
then sliced out of the chunks in place. Member names are never used as output paths.
"""

from __future__ import annotations

import posixpath
import re
import tarfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    split,
    when,
)

from cabflow.functions.vectorized import Records, flat_map
from cabflow.operators.joins import measured
from cabflow.operators.sequences import Sequences, running_sum
from cabflow.runtime import materialize, store
from cabflow.sources.files import without_wildcards

ARCHIVE_GLOB = "*.{tar,tar.bz2,tar.gz}"

# Tar format constants: the POSIX/GNU magic bytes, the header offsets of the magic and size fields,
# and the pattern between those offsets in an extended header (long name or extra attributes).
_USTAR_MAGIC = re.compile(rb"ustar(?:\x0000|  \x00)")
_MARK_AT, _SIZE_AT = 257, 124
_EXTENDED_HEADER_PATTERN = re.compile(rb"([0-7]{11}).{21}[xgLK].{100}", re.DOTALL)
_TAR_BLOCK_SIZE = tarfile.BLOCKSIZE

_LINES_PER_CHUNK = 256

# Bin size for the range join between byte ranges and chunks.
_BIN_SIZE_BYTES = 1 << 20

_CHUNK_COLUMNS = {
    "content": "binary",
    "size": "bigint",
    "filled": "bigint",
    "headers": "array<struct<start: bigint, end: bigint>>",
}
_MEMBER_SCHEMA = "file_uri string, member string, start bigint, end bigint"


@dataclass(frozen=True)
class DecompressedArchives:
    """Tar archives decompressed into scratch storage.

    Attributes:
        members: one row per regular file, with the archive's ``file_uri``, the ``member`` path and
            its ``start`` and ``end`` byte offsets. For duplicate paths only the last entry is
            kept, as on extraction. Links are excluded.
        chunks: the ``content`` of each chunk, keyed by ``chunk`` id.
        places: each chunk's byte range in its archive, from ``first`` to ``after`` (exclusive).
    """

    members: DataFrame
    chunks: DataFrame
    places: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, *paths: str) -> DecompressedArchives:
        """Read archives in the POSIX or GNU format.

        Raises:
            ValueError: if an archive is in another format, is truncated, or has a corrupt header.
        """
        lines = spark.read.text(
            list(map(without_wildcards, paths)), lineSep="\n"
        ).select(
            col("_metadata.file_path").alias("file_uri"),
            col("_metadata.file_block_start").alias("split"),
            col("value").cast("binary"),
        )
        chunks = flat_map(
            lines, ["file_uri", "split"], _lines_to_chunks, _CHUNK_COLUMNS
        )
        chunks = store(chunks.withColumn("chunk", monotonically_increasing_id()))
        ordered_chunks = Sequences.of(
            chunks.drop("content"), ["file_uri"], ["split", "chunk"]
        )
        offsets = ordered_chunks.scan(after=running_sum(col("size"))).rows
        offsets = materialize(offsets.withColumn("first", col("after") - col("size")))

        members = materialize(_list_members(chunks, offsets))
        if invalid_archive := members.where(isnull("member")).first():
            raise ValueError(f"{invalid_archive.file_uri} is not a whole tar archive")
        return cls(members, chunks, offsets)

    def lines(self, members: DataFrame) -> DataFrame:
        """Return each non-empty ``line`` of the given members, along with the member's columns."""
        text = col("content").cast("string")
        without_bom = regexp_replace(text, "^\N{BYTE ORDER MARK}", "")
        text = when(col("at") == col("start"), without_bom).otherwise(text)
        line = explode(split(replace(text, lit("\r"), lit("\n")), "\n")).alias("line")
        parts = _read_byte_ranges(members, self.chunks, self.places)
        return parts.select(*members.columns, line).where(col("line") != "")


def _list_members(chunks: DataFrame, offsets: DataFrame) -> DataFrame:
    """List each archive's members. An invalid archive yields one row with a null ``member``."""
    bounds = ((col("first") + col(name)).alias(name) for name in ("start", "end"))
    headers = offsets.select("file_uri", "first", inline("headers")).select(
        "file_uri", *bounds
    )
    headers = _read_byte_ranges(
        headers.where(col("start") % _TAR_BLOCK_SIZE == 0), chunks, offsets
    )
    archive_sizes = offsets.groupBy("file_uri").agg(
        F.max("after").alias("size"),
        F.max(col("first") + col("filled")).alias("filled"),
    )
    archive_headers = archive_sizes.join(headers, "file_uri", "left")
    return archive_headers.groupBy("file_uri").applyInArrow(
        _parse_member_headers, _MEMBER_SCHEMA
    )


def _read_byte_ranges(
    ranges: DataFrame, chunks: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Read each ``start``-``end`` range as one ``content`` slice per chunk, at offset ``at``."""
    range_bins = ranges.withColumn("stretch", _explode_range_bins("start", "end"))
    chunk_bins = offsets.select(
        "file_uri", "chunk", "first", "after", _explode_range_bins("first", "after")
    )
    overlap_start = greatest("start", "first")
    size = least("end", "after") - overlap_start
    parts = (
        range_bins.join(chunk_bins, ["file_uri", "stretch"])
        .where((size > 0) & (col("stretch") == floor(overlap_start / _BIN_SIZE_BYTES)))
        .withColumns(
            {
                "at": overlap_start,
                "skipped": overlap_start - col("first"),
                "taken": size,
            }
        )
        .select(*ranges.columns, "chunk", "at", "skipped", "taken")
    )
    content = expr("substring(content, int(skipped) + 1, int(taken))").alias("content")
    matched_chunks = chunks.select("chunk", "content").join(measured(parts), "chunk")
    return matched_chunks.select(*ranges.columns, "at", content)


def _explode_range_bins(start: str, end: str) -> Column:
    bounds = (floor(col(name) / _BIN_SIZE_BYTES) for name in (start, end))
    return explode(sequence(*bounds)).alias("stretch")


def _lines_to_chunks(batch: pa.RecordBatch) -> Records:
    """Group consecutive lines of each split into chunks.

    ``filled`` is the length of a chunk without its final newline and trailing zero bytes.
    """
    file_ids = batch["file_uri"].dictionary_encode().indices.to_numpy()
    split_starts = (
        np.flatnonzero(np.diff(file_ids) | np.diff(batch["split"].to_numpy())) + 1
    )
    bounds = np.union1d(
        [*range(0, len(batch), _LINES_PER_CHUNK), len(batch)], split_starts
    )
    lines = pa.ListArray.from_arrays(bounds.astype(np.int32), batch["value"])
    contents = pc.binary_join(lines, b"\n").to_pylist()
    return {
        "owner": bounds[:-1],
        "content": [content + b"\n" for content in contents],
        "size": [len(content) + 1 for content in contents],
        "filled": [len(content.rstrip(b"\0")) for content in contents],
        "headers": [list(_find_header_ranges(content)) for content in contents],
    }


def _find_header_ranges(content: bytes) -> Iterator[tuple[int, int]]:
    """Yield each candidate header's byte range, including its extension. Ranges may span chunks."""
    for magic_match in _USTAR_MAGIC.finditer(content):
        start = magic_match.start() - _MARK_AT
        extended = _EXTENDED_HEADER_PATTERN.fullmatch(
            content, max(start + _SIZE_AT, 0), magic_match.start()
        )
        yield start, start + _TAR_BLOCK_SIZE + (int(extended[1], 8) if extended else 0)


def _parse_member_headers(parts: pa.Table) -> pa.Table:
    """Parse one archive's headers into member byte ranges.

    An archive is valid only if its last member is followed by zeros alone, at least two blocks.
    """
    uri, size, data_end = (
        parts[name][0].as_py() for name in ("file_uri", "size", "filled")
    )
    try:
        archive = tarfile.TarFile(
            fileobj=_HeaderOnlyFile(parts), encoding="utf-8", errors="replace"
        )
        entries = archive.getmembers()
    except tarfile.TarError:
        entries = []
    spans = [(entry.offset_data, entry.offset_data + entry.size) for entry in entries]
    files = {
        posixpath.normpath(e.name): span
        for e, span in zip(entries, spans)
        if e.isfile()
    }
    if (
        not data_end
        <= max((end for _, end in spans), default=0)
        < size - 2 * _TAR_BLOCK_SIZE
    ):
        files = {None: (0, 0)}
    starts, ends = np.array(list(files.values()), np.int64).reshape(-1, 2).T
    name_arrays = (
        pa.array(values, pa.string()) for values in ([uri] * len(files), list(files))
    )
    return pa.table(
        [*name_arrays, starts, ends], ["file_uri", "member", "start", "end"]
    )


class _HeaderOnlyFile:
    """A sparse file-like view of an archive's headers. All other bytes read as zeros."""

    def __init__(self, parts: pa.Table) -> None:
        headers = defaultdict(bytes)
        for part in (
            parts.select(["start", "at", "content"])
            .drop_null()
            .sort_by("at")
            .to_pylist()
        ):
            headers[part["start"]] += part["content"]
        self._blocks = {
            start + block_start: header[block_start:block_end]
            for start, header in headers.items()
            for block_start, block_end in pairwise(
                range(0, len(header) + _TAR_BLOCK_SIZE, _TAR_BLOCK_SIZE)
            )
        }
        self._position = 0

    def tell(self) -> int:
        return self._position

    def seek(self, position: int) -> None:
        self._position = position

    def read(self, size: int) -> bytes:
        offsets = range(self._position, self._position + size, _TAR_BLOCK_SIZE)
        self._position += size
        return b"".join(
            self._blocks.get(offset, b"").ljust(_TAR_BLOCK_SIZE, b"\0")
            for offset in offsets
        )[:size]
