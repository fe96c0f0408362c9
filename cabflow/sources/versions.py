"""Versioned tables with atomic multi-table commits.

Data files are immutable. Each write goes to its own directory, and a *manifest* maps every
partition of every table to the write that holds it. Readers rely only on the manifest, so a version
becomes visible for all tables when its manifest is renamed into place, and never changes afterwards.
A version shares its unmodified partitions with the previous one::

    _versions/00000002.json             the manifest of version 2
    _drafts/<transaction>/<table>.json  a completed write, which a resumed transaction can reuse
    <table>/<write>/part=<partition>/   Parquet files with all of the table's columns

A manifest has one entry per partition and one checksum (see :mod:`~cabflow.sources.seals`) per
referenced write, so its size grows with the date range rather than the data volume.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from decimal import Decimal
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when
from pyspark.sql.types import StructType

from cabflow.operators.tallies import ObservedMetrics
from cabflow.sources.files import Location
from cabflow.sources.schemas import to_ddl
from cabflow.sources.seals import CHECKSUM_TYPE, read_checksums, checksum_aggregates
from cabflow.sources.tables import DATA_SKIPPING_OPTIONS

_PARTITION_COLUMN = "part"


class ConflictError(RuntimeError):
    """Raised when a concurrent writer has changed data that a transaction depends on."""


@dataclass(frozen=True)
class TableState:
    """A table's metadata in one version, or for the partitions that a transaction overwrites.

    Attributes:
        folders: The directory of each committed partition, or None if the partition is empty.
        seals: The ``rows`` and ``checksum`` of each entire write that those directories belong to.
    """

    columns: dict[str, str]
    folders: dict[str, str | None]
    seals: dict[str, dict[str, int]] = field(default_factory=dict)

    def writes(self) -> set[str]:
        """Return the IDs of the writes that hold the table's rows."""
        return {path.split("/")[-2] for path in self.folders.values() if path}

    def updated(self, change: TableState) -> TableState:
        """Return a copy with the partitions of ``change`` applied and unused checksums dropped."""
        merged = replace(self, folders=self.folders | change.folders)
        checksums = self.seals | change.seals
        return replace(
            merged,
            seals={
                write_id: checksums[write_id]
                for write_id in sorted(merged.writes() & checksums.keys())
            },
        )


@dataclass(frozen=True)
class Snapshot:
    """All tables as of one version. Version 0 is the empty state before the first commit."""

    root: Location
    version: int = 0
    note: str = ""
    tables: Mapping[str, TableState] = field(default_factory=dict)

    def partitions(self, table: str) -> list[str]:
        """List a table's committed partitions in sorted order."""
        return sorted(self.folders(table))

    def folders(self, table: str) -> Mapping[str, str | None]:
        """Map each partition of a table to its directory. Equal paths imply identical rows."""
        return self.tables[table].folders if table in self.tables else {}

    def not_shared(self, other: Snapshot, table: str) -> set[str]:
        """Return the partitions of a table whose rows may differ in another snapshot."""
        return {
            name
            for name, _ in self.folders(table).items() ^ other.folders(table).items()
        }

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table or some of its partitions. Later commits do not affect the result."""
        if table not in self.tables:
            raise LookupError(
                f"Version {self.version} of {self.root.path} has no table {table}"
            )
        state = self.tables[table]
        selected_partitions = sorted(
            state.folders if partitions is None else set(partitions)
        )
        paths = (
            f"{self.root.path}/{path}"
            for path in map(state.folders.get, selected_partitions)
            if path
        )
        return self.root.spark.read.schema(to_ddl(state.columns)).parquet(*paths)


class VersionedTables:
    """A set of tables versioned together under one directory.

    Concurrency is optimistic: writers to different partitions can run in parallel, and on a conflict
    the later commit fails. This is guaranteed only where a rename fails if the target exists, as on
    HDFS; on other file systems, use a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._root = Location(spark, folder)

    def versions(self) -> list[int]:
        """List the committed version numbers, oldest first."""
        names = (self._root / "_versions").children()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a version (default: latest). Use one snapshot for consistent reads across tables."""
        version = max(self.versions(), default=0) if version is None else version
        if version == 0:
            return Snapshot(self._root)
        if not _manifest_path(self._root, version).exists():
            raise LookupError(f"{self._root.path} has no version {version}")
        manifest = json.loads(_manifest_path(self._root, version).read_text())
        tables = {
            name: TableState(**state) for name, state in manifest["tables"].items()
        }
        return Snapshot(self._root, version, manifest["note"], tables)

    def draft(
        self, note: str, input_fingerprint: object = None, independent: bool = False
    ) -> Transaction:
        """Begin a transaction for the next version.

        Args:
            input_fingerprint: A value whose ``repr`` identifies all inputs of the new rows. If set,
                completed writes of an interrupted transaction with the same value are reused.
            independent: Whether the new rows depend only on the partitions they overwrite. If so,
                the transaction can be rebased onto concurrent commits to other partitions.
        """
        base = self.snapshot()
        transaction_key = (
            uuid.uuid4()
            if input_fingerprint is None
            else (base.version, note, input_fingerprint)
        )
        transaction_id = hashlib.sha256(repr(transaction_key).encode()).hexdigest()[:32]
        return Transaction(
            base, note, self._root / "_drafts" / transaction_id, independent
        )

    def restore(self, version: int) -> Snapshot:
        """Commit the contents of an earlier version as a new version, without copying data.

        Fails if any of that version's writes is missing, e.g. after unused directories were deleted.
        """
        current = self.snapshot()
        target = self.snapshot(version)
        for table, state in target.tables.items():
            if missing_writes := state.writes().difference(
                (self._root / table).children()
            ):
                raise LookupError(
                    f"Version {version} needs {self._root.path}/{table}/{min(missing_writes)}"
                )
        note = f"restore version {version}"
        return _publish(replace(target, version=current.version + 1, note=note))

    def audit(self, since: int = 1) -> DataFrame:
        """Verify the data files of all versions from ``since`` onward against their checksums.

        Each write is scanned once in full, however many versions reference all or part of it.

        Returns:
            One row per ``table_name`` and ``write``, with the ``versions`` that reference it, the
            expected count ``sealed_rows``, the readable count ``stored_rows``, and ``is_intact``,
            which is false if rows were lost, added or modified, and null if there is no checksum.
        """
        versions_by_write = {}
        expected_checksums = {}
        writes_by_schema = {}
        for snapshot in self._snapshots(since):
            for table, state in snapshot.tables.items():
                writes_by_schema.setdefault(
                    (table, *state.columns.items()), set()
                ).update(state.writes())
                for write_id in state.writes():
                    versions_by_write.setdefault((table, write_id), []).append(
                        snapshot.version
                    )
                for write_id, metrics in state.seals.items():
                    expected_checksums[table, write_id] = metrics["rows"], Decimal(
                        metrics["checksum"]
                    )
        expected_df = self._root.spark.createDataFrame(
            [
                (*key, versions, *expected_checksums.get(key, (None, None)))
                for key, versions in versions_by_write.items()
            ],
            f"table_name string, write string, versions array<int>, rows long, checksum {CHECKSUM_TYPE}",
        )
        checksum_dfs = (
            read_checksums(self._root / table, write_ids, dict(columns)).select(
                lit(table), "*"
            )
            for (table, *columns), write_ids in writes_by_schema.items()
        )
        actual_df = reduce(
            DataFrame.union, checksum_dfs, expected_df.drop("versions").limit(0)
        )
        actual_df = actual_df.toDF(
            "table_name", "write", "stored_rows", "stored_checksum"
        )
        is_match = expr("rows <=> stored_rows AND checksum <=> stored_checksum")
        return expected_df.join(actual_df, ["table_name", "write"], "left").select(
            *("table_name", "write", "versions", col("rows").alias("sealed_rows")),
            coalesce("stored_rows", lit(0)).alias("stored_rows"),
            when(isnotnull("rows"), is_match).alias("is_intact"),
        )

    def unused_folders(self, since: int = 1) -> list[str]:
        """List the write directories that no version from ``since`` onward references.

        These include the output of interrupted transactions. They are only reported, because a job
        never deletes anything it did not create.
        """
        referenced_dirs = {
            f"{table}/{write_id}"
            for snapshot in self._snapshots(since)
            for table, state in snapshot.tables.items()
            for write_id in state.writes()
        }
        tables = (
            name for name in self._root.children() if not name.startswith(("_", "."))
        )
        write_dirs = (
            f"{name}/{write_id}"
            for name in tables
            for write_id in (self._root / name).children()
        )
        return [
            f"{self._root.path}/{write_dir}"
            for write_dir in write_dirs
            if write_dir not in referenced_dirs
        ]

    def _snapshots(self, since: int) -> Iterable[Snapshot]:
        return (
            self.snapshot(version) for version in self.versions() if version >= since
        )


@dataclass
class Transaction:
    """An uncommitted version: a ``base`` snapshot and the pending ``changes`` per table."""

    base: Snapshot
    note: str
    receipts: Location
    independent: bool = False
    changes: dict[str, TableState] = field(default_factory=dict)

    @property
    def coming(self) -> Snapshot:
        """The snapshot with pending changes applied, visible only to this transaction."""
        tables = dict(self.base.tables)
        for table, change in self.changes.items():
            tables[table] = tables[table].updated(change) if table in tables else change
        return Snapshot(self.base.root, self.base.version + 1, self.note, tables)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_expr: Column,
        partitions: Iterable[str] = (),
        order_by: Sequence[str] = (),
        clustered_by: Sequence[str] = (),
    ) -> None:
        """Overwrite every partition of a table that is present in ``rows``. Call once per table.

        If the table exists, rows are cast to its schema, and rejected if they are incompatible.

        Args:
            partition_expr: Each row's partition value, as a string that is never null or empty.
            partitions: Additional partitions to overwrite, left empty if they receive no rows.
            order_by: The sort order of each partition, across all of its files.
            clustered_by: The sort order within each file, used for data skipping.
        """
        base_state = self.base.tables.get(table)
        columns = base_state.columns if base_state else dict(rows.dtypes)
        checkpoint_file = self.receipts / f"{table}.json"
        if not checkpoint_file.exists():
            rows = rows.to(StructType.fromDDL(to_ddl(columns))).withColumn(
                _PARTITION_COLUMN, partition_expr
            )
            rows = (
                rows.orderBy(_PARTITION_COLUMN, *order_by)
                if order_by
                else rows.hint("rebalance", _PARTITION_COLUMN)
            )
            options = DATA_SKIPPING_OPTIONS if clustered_by else {}
            written_state = self._write(
                table, rows, columns, [*order_by, *clustered_by], options
            )
            checkpoint_file.publish_text(json.dumps(asdict(written_state)))
        truncated_state = TableState(columns, dict.fromkeys(partitions))
        self.changes[table] = truncated_state.updated(
            TableState(**json.loads(checkpoint_file.read_text()))
        )

    def commit(self) -> Snapshot:
        """Commit the version atomically for all tables, or raise :class:`ConflictError`."""
        while True:
            try:
                return _publish(self.coming)
            except ConflictError:
                latest = VersionedTables(
                    self.base.root.spark, self.base.root.path
                ).snapshot()
                if latest.version == self.base.version or not self._can_follow(latest):
                    raise
                self.base = latest

    def _can_follow(self, latest: Snapshot) -> bool:
        """Return whether the transaction can be rebased onto ``latest`` with the same result."""
        return self.independent and all(
            latest.tables.get(table, change).columns == change.columns
            and latest.not_shared(self.base, table).isdisjoint(change.folders)
            for table, change in self.changes.items()
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        columns: dict[str, str],
        sort_cols: list[str],
        options: dict,
    ) -> TableState:
        """Write to a new directory and return the partition paths and the write's checksum."""
        write_id = uuid.uuid4().hex
        folder = self.base.root / table / write_id
        observation = ObservedMetrics(rows, **checksum_aggregates(columns))
        sorted_df = observation.rows.sortWithinPartitions(_PARTITION_COLUMN, *sort_cols)
        sorted_df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
            folder.path
        )
        partition_dirs = [
            name
            for name in folder.children()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        if not partition_dirs:
            folder.remove()
            return TableState(columns, {})
        metrics = observation.result(
            copy=folder.spark.read.schema(to_ddl(columns)).parquet(folder.path)
        )
        partition_paths = {
            unquote(name.partition("=")[2]): f"{table}/{write_id}/{name}"
            for name in partition_dirs
        }
        return TableState(
            columns,
            partition_paths,
            {write_id: {name: int(value) for name, value in metrics.items()}},
        )


def _publish(snapshot: Snapshot) -> Snapshot:
    root, version = snapshot.root, snapshot.version
    tables = {name: asdict(state) for name, state in snapshot.tables.items()}
    try:
        _manifest_path(root, version).publish_text(
            json.dumps({"note": snapshot.note, "tables": tables})
        )
    except FileExistsError as error:
        raise ConflictError(f"{root.path} already has a version {version}") from error
    return snapshot


def _manifest_path(root: Location, version: int) -> Location:
    return root / "_versions" / f"{version:08d}.json"
