"""Exact deduplication against a persistent index of digests.

The index is a Parquet table, bucketed and sorted by the SHA-256 of each text seen so far. A new
batch is reduced to one candidate per digest, the candidates are sort-merge anti-joined with the
index, and the remaining ones are appended. Only the batch is shuffled, never the index, and the
text itself is never shuffled.

Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty. The
row kept is the one with the largest ``doc_id`` in the first batch containing the text. Null ids
sort lowest, and exactly one of several identical rows is kept. Texts of any length are hashed in
full.
"""

from __future__ import annotations

import hashlib
import json
import string
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    struct,
    translate,
    unhex,
)

from cabflow.llm.rows import (
    KEY_COLUMNS,
    filter_kept_documents,
    key_columns,
    salted_join,
    text_or_empty,
)
from cabflow.runtime import (
    store_in_outer_scope,
    materialize,
    working_data,
    working_folder,
)
from cabflow.sources.files import Location

_INDEX_ENTRY_SCHEMA = "digest binary, keep_id bigint, keep_variant bigint, batch string"
_DIGESTS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 16


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 of the text with A-Z lower-cased."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return unhex(sha2(lowercased, 256))


class DigestIndex:
    """A folder-backed index of all ingested text digests. Not safe for concurrent writers."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        """``buckets`` applies only to a new index; by default it is sized from the first batch."""
        self._spark = spark
        self._folder = Location(spark, folder)
        self._wanted_buckets = buckets
        self._table = (
            "digests_" + hashlib.sha256(self._folder.absolute.encode()).hexdigest()[:24]
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[DigestIndex]:
        """Yield a new index in a ``working_data`` scope, removing its files and table on exit."""
        with working_data():
            index = cls(spark, working_folder(spark, "digests"))
            try:
                yield index
            finally:
                spark.sql(f"DROP TABLE IF EXISTS {index._table}")

    def admit(self, docs: DataFrame, batch_name: str, lots: int = 1) -> DataFrame:
        """Add unseen digests to the index and flag each row of ``docs`` as kept or duplicate.

        Idempotent: rerunning a batch under the same name, including after a failure, adds only the
        missing entries and returns the same result.

        Args:
            lots: number of chunks to process the batch in, by descending ``doc_id``. Each is
                appended before the next starts, so a failure loses at most one chunk. Does not
                affect the result.

        Returns:
            ``doc_id``, ``variant``, ``digest``, ``keep_id`` (the retained row, from this batch or
            an earlier one), ``group_size`` (rows with this digest in this batch) and ``kept``.
        """
        row_id = monotonically_increasing_id().alias("serial")
        digest = text_digest(text_or_empty()).alias("digest")
        rows = materialize(docs.select(*key_columns(), row_id, digest))
        buckets = self._open(rows)
        for chunk in _split_by_descending_id(rows, lots):
            unseen = _group_by_digest(chunk, buckets).join(
                self.entries().hint("merge"), "digest", "anti"
            )
            self._append(
                unseen.select("digest", "best.doc_id", "best.variant", lit(batch_name)),
                buckets,
            )

        indexed_groups = _group_by_digest(rows, buckets).join(
            self.entries().hint("merge"), "digest"
        )
        is_kept = (
            (col("batch") == batch_name)
            & (col("serial") == col("best.serial"))
            & col("doc_id").eqNullSafe(col("keep_id"))
            & (col("variant") == col("keep_variant"))
        )
        joined = salted_join(rows, indexed_groups, ["digest"], ["serial"])
        return joined.select(
            *KEY_COLUMNS, "digest", "keep_id", "group_size", is_kept.alias("kept")
        )

    def entries(self) -> DataFrame:
        """Return each ``digest`` with its kept row's ``keep_id``, ``keep_variant``, ``batch``."""
        self._open(self._spark.range(0))
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def compact_into(self, folder: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new folder, rebucketed to fit, with one sorted file per bucket."""
        compacted = DigestIndex(self._spark, folder, buckets)
        buckets = compacted._open(self.entries())
        compacted._append(
            self.entries().join(compacted.entries(), "digest", "anti"), buckets
        )
        return compacted

    def _open(self, initial_rows: DataFrame) -> int:
        """Register the index table, creating it if needed, and return its bucket count."""
        layout_file = self._folder / "layout.json"
        entries_dir = self._folder / "entries"
        if not layout_file.exists():
            default_buckets = max(
                _MIN_BUCKETS, initial_rows.count() // _DIGESTS_PER_BUCKET
            )
            entries_dir.make_folder()
            layout_file.write_text(
                json.dumps({"buckets": self._wanted_buckets or default_buckets})
            )
        buckets = int(json.loads(layout_file.read_text())["buckets"])
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({_INDEX_ENTRY_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION {{folder}}",
            folder=entries_dir.absolute,
        )
        return buckets

    def _append(self, entries: DataFrame, buckets: int) -> None:
        entries.repartition(buckets, "digest").write.insertInto(self._table)


def group_exact_duplicates(docs: DataFrame, lots: int = 3) -> DataFrame:
    """Run :meth:`DigestIndex.admit` on a temporary index to find duplicates within ``docs``."""
    with DigestIndex.temporary(docs.sparkSession) as index:
        return store_in_outer_scope(index.admit(docs, "all", lots))


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, batch_name: str = "first"
) -> DataFrame:
    """Deduplicate ``docs``. If ``index`` is given, also deduplicate against it and update it."""
    return filter_kept_documents(
        docs, index.admit(docs, batch_name) if index else group_exact_duplicates(docs)
    )


def _group_by_digest(rows: DataFrame, buckets: int) -> DataFrame:
    """Return the ``best`` row and ``group_size`` per digest, co-partitioned with the index."""
    best = F.max(struct(*KEY_COLUMNS, "serial")).alias("best")
    groups = rows.groupBy("digest").agg(best, count("*").alias("group_size"))
    return groups.repartition(buckets, "digest")


def _split_by_descending_id(rows: DataFrame, lots: int) -> list[DataFrame]:
    """Split rows into ``doc_id`` ranges of roughly equal size, highest ids first and nulls last."""
    doc_id = col("doc_id")
    quantiles = [i / lots for i in range(1, lots)]
    cutoffs = (
        rows.agg(percentile_approx(doc_id, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    descending_cutoffs = sorted(set(cutoffs or ()), reverse=True)
    above_cutoffs = (
        coalesce(doc_id > cutoff, lit(False)) for cutoff in descending_cutoffs
    )
    bounds = pairwise([lit(False), *above_cutoffs, lit(True)])
    return [
        rows.where(above_lower & ~above_upper) for above_upper, above_lower in bounds
    ]
