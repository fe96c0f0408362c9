"""Publish the trip, ride and speed tables atomically as numbered versions.

Readers always see a consistent snapshot, and any change can be rolled back. All three tables are
partitioned by day, so a version writes only the days it changes and jobs for different days can run
concurrently. Files are sorted by vehicle id, so lookups benefit from data skipping.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    when,
)

from cabflow.dates import DateRange, format_day
from cabflow.functions.clock import day_text
from cabflow.operators.joins import join_null_safe, measured
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stored_trips import rides_with_areas, speed_points
from cabflow.operators.tracks import VEHICLE_DAY_KEYS
from cabflow.plans.trips.jobs import filter_by_date_range
from cabflow.runtime import materialize, store, working_data
from cabflow.sources import schemas
from cabflow.sources.lookups import apply_data_skipping_filter
from cabflow.sources.seals import (
    CHECKSUM_TYPE,
    row_hash,
    checksum_aggregates,
    compute_checksums_by,
)
from cabflow.sources.versions import Transaction, Snapshot, VersionedTables
from cabflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each table to the column that is summed for its control total.
PUBLISHED_TABLES = {
    "trip_point": "total_distance",
    "od_occupied": "origin_lat",
    "speed_acc": "speed",
}


class PublishedTrips(VersionedTables):
    """Versioned :data:`PUBLISHED_TABLES`, stored in a warehouse's ``published`` folder."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, f"{warehouse.folder}/published")
        self._spark = warehouse.spark

    def publish_days(
        self, trips: DataFrame, areas: AreaIndex, days: Iterable[date]
    ) -> Snapshot:
        """Add or overwrite the given days in all tables. A day without trips becomes empty."""
        for table in self.publish_in_steps(trips, areas, days):
            log.info("Staged %s", table)
        return self.snapshot()

    def publish_in_steps(
        self, trips: DataFrame, areas: AreaIndex, days: Iterable[date]
    ) -> Iterator[str]:
        """Like :meth:`publish_days`, but yield each table name once the table is staged.

        The caller may stop at any point, in which case readers still see the previous version. A
        later call skips the tables already staged, provided that trips and areas are unchanged.

        Trips are stored as is, including duplicates and those with unreadable point lists. Rides
        and speeds are derived from that stored copy, so the three tables are always consistent.
        """
        days = sorted(set(days))
        partitions = list(map(format_day, days))
        trips = _filter_by_dates(trips, days)
        checksum = checksum_aggregates(dict(trips.dtypes))["checksum"]
        input_fingerprint = partitions, trips.agg(checksum).first()[0], areas.edition
        range_label = f" from {days[0]} to {days[-1]}" if days else ""
        txn = self.draft(
            f"publish {len(days)} days{range_label}",
            input_fingerprint,
            independent=True,
        )

        _overwrite_day_partitions(txn, "trip_point", trips, partitions)
        yield "trip_point"
        for table, rows in _derived(
            txn.coming.read("trip_point", partitions), areas
        ).items():
            _overwrite_day_partitions(txn, table, rows, partitions)
            yield table
        txn.commit()

    def revise_days(
        self, trips: DataFrame, areas: AreaIndex, days: Iterable[date]
    ) -> Snapshot:
        """Update published days from corrected trips, for example after late-arriving pings.

        Rides and speeds are recomputed only for vehicle-days whose trips changed, and only the
        affected partitions are rewritten. If nothing changed, no version is created. Other rides
        keep their area names, so use :meth:`publish_days` after a boundary change.

        Args:
            trips: all trips for the given days. Vehicle-days missing from it are deleted.
            days: days that have already been published.
        """
        days = sorted(set(days))
        txn = self.draft("revise vehicle-days", independent=True)
        base_snapshot = txn.base
        partitions = set(map(format_day, days))
        if missing := partitions.difference(base_snapshot.partitions("trip_point")):
            raise LookupError(f"The day {min(missing)} has not been published")
        if not days:
            return base_snapshot
        published_trips = base_snapshot.read("trip_point", partitions)
        trips = _filter_by_dates(trips, days).to(published_trips.schema)
        with working_data():
            changed_keys = measured(_find_changed_vehicle_days(published_trips, trips))
            changed_days = sorted(
                day for (day,) in changed_keys.select("trip_date").distinct().collect()
            )
            if not changed_days:
                return base_snapshot
            partitions = list(map(format_day, changed_days))
            updated_trips = store(
                join_null_safe(
                    _filter_by_dates(trips, changed_days),
                    changed_keys,
                    VEHICLE_DAY_KEYS,
                    "semi",
                )
            )
            for table, rows in {
                "trip_point": updated_trips,
                **_derived(updated_trips, areas),
            }.items():
                unchanged_rows = join_null_safe(
                    base_snapshot.read(table, partitions),
                    changed_keys,
                    VEHICLE_DAY_KEYS,
                    "anti",
                )
                _overwrite_day_partitions(
                    txn, table, unchanged_rows.unionByName(rows), partitions
                )
        return txn.commit()

    def fetch(
        self, requests: DataFrame, version: int | None = None
    ) -> dict[str, DataFrame]:
        """Return each table's rows for the given vehicle-days at one version (default: latest).

        Only the partitions for those days are read, and pages for other vehicles are skipped.

        Args:
            requests: any number of exact ``id`` and ``trip_date`` keys. Duplicates, keys with a
                null and keys without published rows are ignored.
        """
        snapshot = self.snapshot(version)
        lookup_keys = measured(requests.select(*VEHICLE_DAY_KEYS).dropna().distinct())
        days = [
            day for (day,) in lookup_keys.select(_day_partition()).distinct().collect()
        ]

        def read_matching_rows(table: str) -> DataFrame:
            candidate_rows = apply_data_skipping_filter(
                snapshot.read(table, days), "id", lookup_keys
            )
            return candidate_rows.join(lookup_keys, VEHICLE_DAY_KEYS, "semi")

        return {table: read_matching_rows(table) for table in snapshot.tables}

    def remove_ids(self, ids: DataFrame | Iterable[str]) -> Snapshot:
        """Publish a version without the given vehicles, rewriting only the affected partitions.

        Earlier versions retain those rows; :meth:`unused_folders` lists the folders to delete.

        Args:
            ids: the exact ids, or a DataFrame of any size with an ``id`` column.
        """
        if not isinstance(ids, DataFrame):
            id_array = lit(list(ids)).cast("array<string>")
            ids = self._spark.range(1).select(explode(id_array).alias("id"))
        txn = self.draft("remove vehicles")
        base_snapshot = txn.base
        with working_data():
            ids_to_remove = measured(ids.select("id").distinct())
            for table in base_snapshot.tables:
                candidate_rows = apply_data_skipping_filter(
                    base_snapshot.read(table), "id", ids_to_remove
                )
                affected_partitions = (
                    candidate_rows.join(ids_to_remove, "id", "semi")
                    .select(_day_partition())
                    .distinct()
                )
                if days := [day for (day,) in affected_partitions.collect()]:
                    remaining_rows = base_snapshot.read(table, days).join(
                        ids_to_remove, "id", "anti"
                    )
                    _overwrite_day_partitions(txn, table, remaining_rows, days)
        return txn.commit()

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Count the rows ``added`` and ``removed`` between two versions, per table and vehicle-day.

        Use this to assess the impact of a bad write or to preview a rollback. Only partitions that
        the versions do not share are read. Vehicle-days are compared by row count and checksum, and
        row hashes are shuffled only where both versions have rows and these differ. An updated row
        counts as both added and removed; a row republished unchanged counts as neither.

        Args:
            since: the baseline version; 0 means empty tables.
            until: the target version; defaults to the current one.
        """
        before = self.snapshot(since)
        after = self.snapshot(until)
        signed_hashes = (
            snapshot.read(name, before.not_shared(after, name)).select(
                lit(name), "id", "trip_date", row_hash(state.columns), lit(sign)
            )
            for snapshot, sign in ((before, -1), (after, 1))
            for name, state in snapshot.tables.items()
        )
        schema_exprs = (
            "'' table_name",
            "'' id",
            "date(NULL) trip_date",
            "0L content",
            "0 net",
        )
        rows = reduce(
            DataFrame.union,
            signed_hashes,
            self._spark.range(0).selectExpr(*schema_exprs),
        )
        keys = ("table_name", "id", "trip_date")
        net = col("net")
        version_checksums = rows.groupBy(*keys, "net").agg(
            count("*").alias("size"),
            F.sum(col("content").cast(CHECKSUM_TYPE)).alias("checksum"),
        )
        comparison = version_checksums.groupBy(*keys).agg(
            F.sum(when(net > 0, col("size")).otherwise(0)).alias("added"),
            F.sum(when(net < 0, col("size")).otherwise(0)).alias("removed"),
            (F.min("checksum") != F.max("checksum")).alias("altered"),
        )
        changed = materialize(
            comparison.where("altered OR added != removed").drop("altered")
        )
        in_both_versions = least("added", "removed") > 0
        rows_to_diff = join_null_safe(
            rows, measured(changed.where(in_both_versions).select(*keys)), keys, "semi"
        )
        net_counts = rows_to_diff.groupBy(*keys, "content").agg(F.sum(net).alias("net"))
        row_level_diff = net_counts.groupBy(*keys).agg(
            F.sum(greatest(net, lit(0))).alias("added"),
            F.sum(greatest(-net, lit(0))).alias("removed"),
        )
        return changed.where(~in_both_versions).union(row_level_diff)

    def daily_totals(self, version: int | None = None) -> DataFrame:
        """Return the row count, vehicle count and control total per table and non-empty day."""
        snapshot = self.snapshot(version)
        table_dfs = (
            snapshot.read(name).select(lit(name), "id", "trip_date", control_column)
            for name, control_column in PUBLISHED_TABLES.items()
        )
        rows = reduce(DataFrame.union, table_dfs).toDF(
            "table_name", "id", "trip_date", "value"
        )
        return rows.groupBy("table_name", "trip_date").agg(
            count("*").alias("stored_rows"),
            count_distinct("id").alias("vehicles"),
            F.sum("value").alias("total"),
        )

    def summary(self) -> DataFrame:
        """Scan each version's tables for their row, vehicle and day counts and control totals."""
        versions = self.versions()
        placeholder_rows = (
            self._spark.range(1)
            .select(explode(lit(versions).cast("array<int>")).alias("version"))
            .withColumn("table_name", explode(lit(list(PUBLISHED_TABLES))))
            .selectExpr(
                "*",
                "string(NULL) id",
                "date(NULL) trip_date",
                "0 AS row",
                "0D AS value",
            )
        )
        table_dfs = (
            snapshot.read(name).select(
                lit(snapshot.version),
                lit(name),
                "id",
                "trip_date",
                lit(1),
                PUBLISHED_TABLES[name],
            )
            for snapshot in map(self.snapshot, versions)
            for name in snapshot.tables
        )
        by_vehicle_day = (
            reduce(DataFrame.union, table_dfs, placeholder_rows)
            .groupBy("version", "table_name", "id", "trip_date")
            .agg(F.sum("row").alias("row"), F.sum("value").alias("value"))
        )
        return by_vehicle_day.groupBy("version", "table_name").agg(
            F.sum("row").alias("stored_rows"),
            count_distinct("id").alias("vehicles"),
            count_distinct("trip_date").alias("days"),
            F.sum("value").alias("total"),
            (col("version") == max(versions, default=0)).alias("is_current"),
        )


def _day_partition() -> Column:
    return day_text(col("trip_date"))


def _derived(trips: DataFrame, areas: AreaIndex) -> dict[str, DataFrame]:
    rides = rides_with_areas(trips, areas).select(*schemas.RIDES)
    return {"od_occupied": rides, "speed_acc": speed_points(trips)}


def _overwrite_day_partitions(
    txn: Transaction, table: str, rows: DataFrame, partitions: Iterable[str]
) -> None:
    txn.replace(table, rows, _day_partition(), partitions, clustered_by=["id"])


def _find_changed_vehicle_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find added, removed or modified vehicle-days by checksum, without shuffling episode rows."""
    checksums = [
        compute_checksums_by(df, dict(old.dtypes), *VEHICLE_DAY_KEYS)
        for df in (old, new)
    ]
    checksum_counts = (
        checksums[0].union(checksums[1]).groupBy(*checksums[0].columns).count()
    )
    return checksum_counts.where(col("count") == 1).select(*VEHICLE_DAY_KEYS).distinct()


def _filter_by_dates(trips: DataFrame, days: list[date]) -> DataFrame:
    if not days:
        return trips.limit(0)
    trips_in_range = filter_by_date_range(
        trips, "trip_date", DateRange(days[0], days[-1])
    )
    return trips_in_range.where(col("trip_date").isin(days))
