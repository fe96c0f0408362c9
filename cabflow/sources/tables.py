"""Partitioned Parquet tables with idempotent overwrites and upserts."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, hour, lit, pmod, xxhash64

from cabflow.dates import format_day
from cabflow.functions.clock import day_text, format_month
from cabflow.operators.joins import broadcast_if_small, join_null_safe
from cabflow.runtime import materialize, working_data
from cabflow.sources.files import Location
from cabflow.sources.schemas import to_ddl

# The values of a table's leading partition columns, such as a month, or a month and a day.
# All partitions in a list must have the same length.
Partition = Sequence[str]

WHOLE_TABLE: Sequence[Partition] = [()]

# Parquet keeps statistics per row group and per page, so their sizes limit how much a lookup reads.
DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": 65_536,
    "parquet.page.row.count.limit": 1024,
}


def day_partitions(days: Iterable[date]) -> list[Partition]:
    """Return the partitions of a :meth:`Layout.daily` table for the given days."""
    return [(day_str[:6], day_str) for day_str in map(format_day, days)]


@dataclass(frozen=True)
class Layout:
    """A table's declared schema (``columns``) and partitioning.

    ``derived`` holds the expressions for computed partition columns. They let a job overwrite or
    read a single day of a month-partitioned table, and are hidden from readers unless declared.
    ``optional`` columns are filled with null when missing from the input. Each file is sorted
    by ``clustered_by``, which enables data skipping for filters on the first of those columns.
    """

    columns: dict[str, str]
    partition_by: Sequence[str] = ()
    derived: dict[str, Callable[[], Column]] = field(default_factory=dict)
    optional: Sequence[str] = ()
    clustered_by: Sequence[str] = ()

    @classmethod
    def daily(
        cls, columns: dict[str, str], time_col: str, *subpartition_cols: str
    ) -> Layout:
        """Partition by the month and day of ``time_col``, then by any ``subpartition_cols``."""
        derived = {
            "partition_month": lambda: format_month(col(time_col)),
            "partition_day": lambda: day_text(col(time_col)),
        }
        return cls(columns, (*derived, *subpartition_cols), derived)

    @classmethod
    def hourly(
        cls, columns: dict[str, str], time_col: str, *subpartition_cols: str
    ) -> Layout:
        """Partition like :meth:`daily` and by hour, for streaming jobs that revisit recent rows."""
        daily_layout = cls.daily(
            columns, time_col, "partition_hour", *subpartition_cols
        )
        derived_hour = {"partition_hour": lambda: hour(time_col)}
        return cls(
            columns, daily_layout.partition_by, daily_layout.derived | derived_hour
        )

    @classmethod
    def bucketed(
        cls, columns: dict[str, str], key: str, num_buckets: int = 4
    ) -> Layout:
        """Partition by a hash of ``key``, so that an upsert rewrites only part of the table."""
        return cls(columns).with_buckets(key, num_buckets)

    def with_buckets(self, key: str, num_buckets: int) -> Layout:
        """Return a copy with a hash bucket of ``key`` as the last partition column."""
        derived_bucket = {"bucket": lambda: pmod(xxhash64(key), num_buckets)}
        partition_cols = (*self.partition_by, *derived_bucket)
        return replace(
            self, partition_by=partition_cols, derived=self.derived | derived_bucket
        )

    def clustered(self, *columns: str) -> Layout:
        """Return a copy that sorts each file by the given columns."""
        return replace(self, clustered_by=columns)

    def derived_columns(self) -> dict[str, Column]:
        """Return the expression for each derived partition column."""
        return {name: build_expr() for name, build_expr in self.derived.items()}

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared columns plus any additional partition columns."""
        return self.columns | {
            name: self.columns.get(name, "string") for name in self.partition_by
        }


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared layout. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    layout: Layout

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._root.make_folder()

    def read(self, partitions: Sequence[Partition] = WHOLE_TABLE) -> DataFrame:
        """Read the declared columns, optionally from given partitions without listing the rest."""
        return self._scan(partitions).select(*self.layout.columns)

    def partitions(
        self, within: Sequence[Partition] = WHOLE_TABLE, depth: int | None = None
    ) -> list[Partition]:
        """List the existing partitions under ``within``, to ``depth`` levels (default: all)."""
        matched = [()] if within and self._root.exists() else []
        for level, column in enumerate(self.layout.partition_by[:depth]):
            matched = [
                (*parent, name.partition("=")[2])
                for parent in matched
                for name in self._folder(parent).children()
                if name.startswith(f"{column}=")
            ]
            if matched and level < len(within[0]):
                prefixes = {tuple(partition[: level + 1]) for partition in within}
                matched = [partition for partition in matched if partition in prefixes]
        return matched

    def partitions_of(
        self, rows: DataFrame, depth: int | None = None
    ) -> list[Partition]:
        """Return the partitions that ``rows`` belong to, to ``depth`` levels (default: all)."""
        derived_df = rows.withColumns(self.layout.derived_columns())
        partition_cols = (
            col(name).cast("string") for name in self.layout.partition_by[:depth]
        )
        return sorted(
            map(tuple, derived_df.select(*partition_cols).distinct().collect())
        )

    def version(self, partitions: Sequence[Partition] = WHOLE_TABLE) -> str:
        """Return a digest that changes whenever any of the given partitions is written."""
        digest = hashlib.sha256()
        for leaf in self.partitions(partitions):
            digest.update(repr((leaf, self._folder(leaf).children())).encode())
        return digest.hexdigest()

    def leftovers(self) -> list[str]:
        """List orphaned staging and journal directories of killed writers, which are safe to delete.

        They are only reported, because a job never deletes anything it did not create.
        """
        journal = self._root / "_journal"
        entries = (journal / name for name in journal.children())
        stale_entries = [entry for entry in entries if not _needs_recovery(entry)]
        staging_dirs = (
            self._root / name
            for name in self._root.children()
            if name.startswith(".spark-staging-")
        )
        return [directory.path for directory in (*staging_dirs, *stale_entries)]

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(self._arrange(rows)).mode("append").parquet(self.path)

    def replace(self, rows: DataFrame, partitions: Sequence[Partition] = ()) -> None:
        """Overwrite every partition present in ``rows``, atomically per partition.

        Args:
            partitions: Additional partitions to overwrite. Their existing data is removed even if
                they receive no new rows.
        """
        self.recover()
        self._overwrite(self._arrange(rows), partitions)

    def rewrite(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows.

        The new rows go to a write-ahead journal first. If the job fails while swapping partitions,
        the next overwrite replays the journal, so rows that exist nowhere else are never lost.
        """
        self.recover()
        if not partitions:
            return
        transformed_df = self._arrange(transform(self._scan(partitions)))
        with (self._root / "_journal").working_folder() as entry:
            self._writer(transformed_df).parquet(f"{entry.path}/rows")
            (entry / "partitions").write_text(json.dumps(partitions))
            (entry / "ready").write_text()
            self._apply(entry)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates_df``, replacing all existing rows with matching keys.

        The keys must determine the partition. Only affected partitions are rewritten.
        """
        self.recover()
        with working_data():
            updates_df = materialize(self._with_levels(updates_df))
            partition_counts = (
                updates_df.groupBy(*self.layout.partition_by).count().collect()
            )
            affected_partitions = [row[:-1] for row in partition_counts]
            if not self.partitions(affected_partitions):
                self.replace(updates_df)
                return
            keys_df = broadcast_if_small(
                updates_df.select(*keys), sum(row[-1] for row in partition_counts)
            )
            self.rewrite(
                affected_partitions,
                lambda rows: join_null_safe(rows, keys_df, keys, "anti").unionByName(
                    updates_df
                ),
            )

    def recover(self) -> None:
        """Complete any interrupted :meth:`rewrite`. Runs before every overwrite or upsert."""
        journal = self._root / "_journal"
        for name in journal.children():
            if _needs_recovery(journal / name):
                self._apply(journal / name)

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _folder(self, partition: Partition) -> Location:
        segments = (
            f"{name}={value}"
            for name, value in zip(self.layout.partition_by, partition)
        )
        return Location(self.spark, "/".join([self.path, *segments]))

    def _scan(self, partitions: Sequence[Partition]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.layout.stored_columns))
        existing_partitions = (
            self.partitions(partitions, depth=len(partitions[0])) if partitions else []
        )
        if existing_partitions:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(self._folder(partition).path for partition in existing_partitions)
        )

    def _with_levels(self, rows: DataFrame) -> DataFrame:
        typed_cols = (
            col(name).cast(dtype) for name, dtype in self.layout.stored_columns.items()
        )
        missing_cols = {
            name: lit(None) for name in self.layout.optional if name not in rows.columns
        }
        return rows.withColumns(missing_cols | self.layout.derived_columns()).select(
            *typed_cols
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that few tasks write each partition; AQE splits the large ones."""
        return self._with_levels(rows).hint("rebalance", *self.layout.partition_by)

    def _no_rows(self) -> DataFrame:
        return self._scan([]).drop(*self.layout.partition_by)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_cols = self.layout.partition_by
        clustered_by = self.layout.clustered_by
        if not clustered_by:
            return rows.write.partitionBy(*partition_cols)
        sorted_df = rows.sortWithinPartitions(*partition_cols, *clustered_by)
        return sorted_df.write.options(**DATA_SKIPPING_OPTIONS).partitionBy(
            *partition_cols
        )

    def _overwrite(self, rows: DataFrame, partitions: Sequence[Partition]) -> None:
        partition_dirs = [self._folder(leaf) for leaf in self.partitions(partitions)]
        files_before = [partition_dir.children() for partition_dir in partition_dirs]
        writer = (
            self._writer(rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)

        # Dynamic overwrite skips partitions that get no rows, so truncate any with unchanged files.
        for partition_dir, files in zip(partition_dirs, files_before):
            if files and files == partition_dir.children():
                self._no_rows().write.mode("overwrite").parquet(partition_dir.path)

    def _apply(self, entry: Location) -> None:
        partitions = json.loads((entry / "partitions").read_text())
        journal_table = Table(self.spark, f"{entry.path}/rows", self.layout)
        self._overwrite(journal_table._scan(WHOLE_TABLE), partitions)
        (entry / "applied").write_text()


def _needs_recovery(entry: Location) -> bool:
    markers = entry.children()
    return "ready" in markers and "applied" not in markers
