"""Entry points that build trips from a dataset's pings, and rides and speeds from its trips.

Those that write tables use the given warehouse, or create one in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, lit

from cabflow.dates import DateRange, format_day
from cabflow.operators.stays import StayRule
from cabflow.plans.archive.repair import compact_trips, get_compaction_tables
from cabflow.plans.inputs import load_area_index, pings, trips
from cabflow.plans.trips import jobs, run_log, segments
from cabflow.plans.trips.publishing import PublishedTrips
from cabflow.runtime import entry_point
from cabflow.sources.datasets import read_table
from cabflow.sources.warehouse import Warehouse

# Default cluster configurations to compare.
COMPARED_CONFIGS = (
    (2, 1, "4g"),
    (2, 2, "4g"),
    (3, 2, "4g"),
    (2, 4, "8g"),
    (3, 3, "6g"),
)

# Default id sent by all unconfigured trackers.
SHARED_ID = "A" * 27


@entry_point
def anchor_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Split each vehicle-day into segments whose pings stay within 150 m of the segment's first."""
    return segments.anchor_segments(pings(spark, dataset))


@entry_point
def stay_points(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect stay points, where a vehicle remained within 150 m for at least eight minutes."""
    return segments.stay_points(pings(spark, dataset), load_area_index(spark, dataset))


@entry_point
def episode_bounds(spark: SparkSession, dataset: str) -> DataFrame:
    """Split each vehicle-day at stays and occupancy changes into numbered ranges of pings."""
    return segments.episode_bounds(pings(spark, dataset))


@entry_point
def ping_stay_labels(spark: SparkSession, dataset: str) -> DataFrame:
    """Label each ping with its stay, so stationary and moving pings can be analysed separately."""
    return segments.ping_stay_labels(pings(spark, dataset))


@entry_point
def stay_threshold_sweep(spark: SparkSession, dataset: str) -> DataFrame:
    """Sweep the distance and duration thresholds of stay detection to help tune them."""
    return segments.stay_threshold_sweep(
        pings(spark, dataset), (0.1, 0.15, 0.3), (5, 8, 15)
    )


@entry_point
def generate_trips(
    spark: SparkSession,
    dataset: str,
    days: DateRange | None = None,
    rule: StayRule = StayRule(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the STAY and MOVE episodes for ``days`` (default: all) and return the trip table."""
    source = pings(spark, dataset)
    warehouse = warehouse or Warehouse.new(spark)
    if days := days or DateRange.spanning(source, "date_time"):
        jobs.store_trips(source, load_area_index(spark, dataset), warehouse, days, rule)
    return warehouse.trips.read()


@entry_point
def generate_trips_daily(
    spark: SparkSession, dataset: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the trip table day by day and return the daily totals.

    The first day is written alone as a trial run. The backfill is then restarted and resumes from
    its saved progress.
    """
    source = pings(spark, dataset)
    warehouse = warehouse or Warehouse.new(spark)
    if days := DateRange.spanning(source, "date_time"):
        areas = load_area_index(spark, dataset)
        for max_days in (1, None):
            list(islice(jobs.backfill_trips(source, areas, warehouse, days), max_days))
    return jobs.daily_totals(warehouse.trips.read(), days.days() if days else [])


@entry_point
def generate_od(
    spark: SparkSession,
    dataset: str,
    months: Sequence[str] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return occupied rides' origins and destinations for ``months`` (default: all)."""
    warehouse = warehouse or Warehouse.new(spark)
    if months is None:
        days = DateRange.spanning(trips(spark, dataset), "trip_date")
        months = days.months() if days else []
    source = trips(spark, dataset, spread=True)
    jobs.store_rides(source, load_area_index(spark, dataset), warehouse, months)
    return warehouse.rides.read()


@entry_point
def generate_speed_acc(
    spark: SparkSession,
    dataset: str,
    days: DateRange | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return the speed and acceleration along each move for ``days`` (default: all)."""
    warehouse = warehouse or Warehouse.new(spark)
    if days := days or DateRange.spanning(trips(spark, dataset), "trip_date"):
        jobs.store_speeds(trips(spark, dataset, spread=True), warehouse, days)
    return warehouse.speeds.read()


@entry_point
def publish_table_versions(
    spark: SparkSession, dataset: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the archive with its rides and speeds in four versions and return their totals.

    The first contains all days except the latest. The second adds that day; it is interrupted after
    its first table and then resumed. The third removes the shared id and the fourth reverts that.
    """
    return _publish_four_versions(dataset, warehouse or Warehouse.new(spark)).summary()


@entry_point
def version_changes(
    spark: SparkSession, dataset: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the vehicle-days whose trips, rides or speeds changed in each published version.

    A warehouse with no versions is first populated as in :func:`publish_table_versions`.
    """
    warehouse = warehouse or Warehouse.new(spark)
    published = PublishedTrips(warehouse)
    versions = (
        published.versions() or _publish_four_versions(dataset, warehouse).versions()
    )
    diffs = (
        published.changes(n - 1, n).select(lit(n).alias("version"), "*")
        for n in versions
    )
    return reduce(DataFrame.union, diffs)


@entry_point
def audit_table_versions(
    spark: SparkSession, dataset: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Verify the integrity of the rows that each published version wrote to each table.

    A warehouse with no versions is first populated as in :func:`publish_table_versions`.
    """
    warehouse = warehouse or Warehouse.new(spark)
    published = PublishedTrips(warehouse)
    if not published.versions():
        _publish_four_versions(dataset, warehouse)
    version = array_min("versions").alias("version")
    return published.audit().select(version, "*").drop("write", "versions")


@entry_point
def publish_archive_repairs(
    spark: SparkSession, dataset: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Remove duplicate and conflicting rows left by reruns from published trips, rides and speeds.

    Unpublished days are first published as is from the archive, so the repair can be rolled back.
    Only the affected vehicle-days are then recomputed. Returns the daily totals of each table.
    """
    warehouse = warehouse or Warehouse.new(spark)
    archive = trips(spark, dataset)
    areas = load_area_index(spark, dataset)
    published = PublishedTrips(warehouse)
    days = _distinct_trip_dates(archive)
    published_partitions = published.snapshot().folders("trip_point")
    if (
        new_days := [day for day in days if format_day(day) not in published_partitions]
    ) or not published_partitions:
        published.publish_days(archive, areas, new_days)
    compact_trips(archive, warehouse)
    clean_table, _ = get_compaction_tables(warehouse, archive)
    return published.daily_totals(
        published.revise_days(clean_table.read(), areas, days).version
    )


@entry_point
def run_stats_by_config(
    spark: SparkSession,
    dataset: str,
    configs: Sequence[run_log.Config] = COMPARED_CONFIGS,
) -> DataFrame:
    """Compare the logged trip runs across cluster sizes and run lengths."""
    return run_log.run_stats_by_config(read_table(spark, dataset, "run_stats"), configs)


def _distinct_trip_dates(archive: DataFrame) -> list[date]:
    return sorted(day for (day,) in archive.select("trip_date").distinct().collect())


def _publish_four_versions(dataset: str, warehouse: Warehouse) -> PublishedTrips:
    archive = trips(warehouse.spark, dataset)
    areas = load_area_index(warehouse.spark, dataset)
    published = PublishedTrips(warehouse)
    days = _distinct_trip_dates(archive)
    published.publish_days(archive, areas, days[:-1])
    next(published.publish_in_steps(archive, areas, days[-1:]))
    full_snapshot = published.publish_days(archive, areas, days[-1:])
    published.remove_ids([SHARED_ID])
    published.restore(full_snapshot.version)
    return published
