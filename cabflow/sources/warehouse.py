"""The five warehouse tables, and progress tracking for the jobs that populate them."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from cabflow.runtime import new_output_path
from cabflow.sources import schemas
from cabflow.sources.files import Location
from cabflow.sources.tables import Layout, Table

# Pings are also partitioned by source delivery, which makes reloading a delivery idempotent.
_DELIVERY_LAYOUT = Layout.daily(schemas.PINGS, "date_time", "delivery")

LAYOUTS = {
    "probe_data": _DELIVERY_LAYOUT.clustered("vehicle_id", "date_time"),
    "trip_point": Layout.daily(schemas.TRIPS, "trip_date"),
    "od_occupied": Layout(schemas.RIDES, ["partition_month"]),
    "speed_acc": Layout.daily(schemas.SPEED_POINTS, "trip_date"),
    "spark_stat": Layout(schemas.RUN_LOG, ["partition_month"]),
}


@dataclass(frozen=True)
class ProgressTracker:
    """File-based checkpoints that record the state in which each job step last completed.

    A state identifies all of the step's inputs and outputs, so the step must rerun whenever its
    parameters or input change, or something else overwrites its output.
    """

    folder: Location

    def is_done(self, step: str, state: object) -> bool:
        """Return whether the step last completed in exactly this state."""
        checkpoint_file = self.folder / step
        return checkpoint_file.exists() and checkpoint_file.read_text().endswith(
            _hash_state(state)
        )

    def mark_done(self, step: str, state: object, note: str = "") -> None:
        """Write or overwrite the step's checkpoint. Call only after all its output is written."""
        (self.folder / step).write_text(f"{note}\n{_hash_state(state)}")

    def note(self, step: str) -> str:
        """Return the note stored in a completed step's checkpoint."""
        return (self.folder / step).read_text().rpartition("\n")[0]


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per table.

    Attributes:
        names: Table name overrides, keyed by the default name in :data:`LAYOUTS`.
    """

    spark: SparkSession
    folder: str
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def new(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_output_path(spark, "warehouse"))

    @property
    def pings(self) -> Table:
        """One row per GPS ping."""
        return self.table("probe_data")

    @property
    def trips(self) -> Table:
        """One row per STAY or MOVE episode."""
        return self.table("trip_point")

    @property
    def rides(self) -> Table:
        """One row per occupied ride, with its origin and destination."""
        return self.table("od_occupied")

    @property
    def speeds(self) -> Table:
        """One row per point of a MOVE episode, with speed and acceleration."""
        return self.table("speed_acc")

    @property
    def run_log(self) -> Table:
        """One row per run of the trip job."""
        return self.table("spark_stat")

    def table(self, default_name: str) -> Table:
        """Return one of the five tables, using its custom schema if one was declared."""
        layout, schema_file = LAYOUTS[default_name], self._declaration(default_name)
        if schema_file.exists():
            columns = json.loads(schema_file.read_text())
            extra_cols = [name for name in columns if name not in layout.columns]
            layout = replace(layout, columns=columns, optional=extra_cols)
        return self.side_table(self.names.get(default_name, default_name), layout)

    def declare(self, default_name: str, columns: dict[str, str]) -> None:
        """Create a table with a custom schema, to which all writers then cast their rows.

        Does nothing if the table already exists.
        """
        if not Location(self.spark, self.table(default_name).path).exists():
            self._declaration(default_name).write_text(json.dumps(columns))

    def side_table(self, name: str, layout: Layout) -> Table:
        """Return an auxiliary table, e.g. for a job's quarantined rows."""
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def table_like(self, name: str, trips_df: DataFrame) -> Table:
        """Return an auxiliary table with the schema of ``trips_df``, partitioned by trip date."""
        return self.side_table(name, Layout.daily(dict(trips_df.dtypes), "trip_date"))

    def progress(self, job_name: str) -> ProgressTracker:
        """Return a job's progress tracker, scoped to this warehouse's trip table."""
        trip_table_name = self.names.get("trip_point", "trip_point")
        return ProgressTracker(
            Location(
                self.spark, f"{self.folder}/_progress/{trip_table_name}/{job_name}"
            )
        )

    def create(self) -> None:
        """Create any missing tables."""
        for default_name in LAYOUTS:
            self.table(default_name).create()

    def register(self, database: str) -> None:
        """Create any missing tables and register all in the catalog as ``<database>.<name>``.

        Call again after a job has run to sync new partitions to the catalog.
        """
        self.create()
        # Use absolute paths; the catalog resolves relative ones against its own directory.
        sql = self.spark.sql
        warehouse_path = Location(self.spark, self.folder).absolute
        sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(warehouse_path)}"
        )
        for default_name in LAYOUTS:
            table = self.table(default_name)
            qualified_name = self.sql_name(database, default_name)
            sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schemas.to_ddl(table.layout.stored_columns)}) "
                f"USING PARQUET PARTITIONED BY ({', '.join(table.layout.partition_by)}) "
                f"LOCATION {_quote_literal(Location(self.spark, table.path).absolute)}"
            )
            if table.partitions(depth=1):
                sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")

    def sql_name(self, database: str, default_name: str) -> str:
        """Return the quoted, database-qualified name of a registered table."""
        return f"{_quote_identifier(database)}.{_quote_identifier(self.names.get(default_name, default_name))}"

    def _declaration(self, default_name: str) -> Location:
        name = self.names.get(default_name, default_name)
        return Location(self.spark, f"{self.folder}/{name}/_columns.json")


def _hash_state(state: object) -> str:
    return hashlib.sha256(repr(state).encode()).hexdigest()


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
