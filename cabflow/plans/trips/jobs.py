"""Jobs that populate the trip, ride and speed tables.

Each job overwrites only the requested day or month partitions, so it is idempotent. Each cleans up
its temporary data on exit and warns about orphaned folders left in its table by a killed run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    when,
    xxhash64,
)

from cabflow.dates import DateRange, check_month, format_day
from cabflow.operators import stored_trips
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.operators.tallies import ObservedMetrics
from cabflow.operators.tracks import select_usable_pings
from cabflow.operators.trips import DailyTripBuilder, build_trips
from cabflow.runtime import new_output_path, working_data
from cabflow.sources.files import Location
from cabflow.sources.tables import Layout, Partition, Table, day_partitions
from cabflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Backfill batch size. It bounds the temporary data and the work lost if a run is interrupted.
_DAYS_PER_BATCH = 31


class RunCounts(NamedTuple):
    """Counts of a run's input pings (usable or not), output episodes and distinct episode dates."""

    pings: int
    episodes: int
    dates: int


def filter_by_date_range(df: DataFrame, column: str, days: DateRange) -> DataFrame:
    """Filter a month-partitioned table to a date range, using predicates that push down."""
    data_type = df.schema[column].dataType
    start, end = (
        lit(day).cast(data_type) for day in (days.first, days.last + timedelta(1))
    )
    months = days.months()
    partition_filter = col("partition_month").between(months[0], months[-1])
    return df.where(partition_filter & (col(column) >= start) & (col(column) < end))


def store_trips(
    pings: DataFrame,
    areas: AreaIndex,
    warehouse: Warehouse,
    days: DateRange,
    rule: StayRule = StayRule(),
) -> None:
    """Compute the episodes for a date range and overwrite the corresponding partitions."""
    with working_data():
        _overwrite_trips(
            build_trips(filter_by_date_range(pings, "date_time", days), areas, rule),
            warehouse,
            days,
        )


def store_and_count_trips(
    pings: DataFrame,
    areas: AreaIndex,
    warehouse: Warehouse,
    days: DateRange,
    rule: StayRule = StayRule(),
) -> RunCounts:
    """Like :func:`store_trips`, but return counts observed during the job, with no extra scan."""
    input_metrics = ObservedMetrics(
        filter_by_date_range(pings, "date_time", days), pings=count("*")
    )
    with working_data():
        date_count = size(collect_set("trip_date"))
        output_metrics = ObservedMetrics(
            build_trips(input_metrics.rows, areas, rule),
            episodes=count("*"),
            dates=date_count,
        )
        _overwrite_trips(output_metrics.rows, warehouse, days)
    written_trips = warehouse.trips.read(day_partitions(days.days()))
    return RunCounts(
        **input_metrics.result(), **output_metrics.result(copy=written_trips)
    )


def backfill_trips(
    pings: DataFrame,
    areas: AreaIndex,
    warehouse: Warehouse,
    days: DateRange,
    rule: StayRule = StayRule(),
) -> Iterator[date]:
    """Write trips one day at a time, yielding each day once it is written.

    The caller may stop at any point. A day is skipped only if its stored output was produced by a
    backfill with the same pings, areas and rule.

    Each day's episodes are built and written separately, but oversized vehicle-days are split and
    resolved in multi-day batches. The first day is prepared alone to keep a trial run cheap.
    """
    checksum = F.sum(xxhash64("*").cast("decimal(38, 0)"))
    pings_by_day = select_usable_pings(
        filter_by_date_range(pings, "date_time", days)
    ).groupBy("trip_date")
    daily_checksums = dict(pings_by_day.agg(checksum).collect())
    progress = warehouse.progress("backfill")

    def get_state(day: date) -> tuple:
        output_version = warehouse.trips.version(day_partitions([day]))
        return daily_checksums.get(day), areas.edition, rule, output_version

    def is_pending(day: date) -> bool:
        return not progress.is_done(format_day(day), get_state(day))

    pending_days = filter(is_pending, days.days())
    for batch_start in pending_days:
        batch = (
            [batch_start]
            if batch_start == days.first
            else [batch_start, *islice(pending_days, _DAYS_PER_BATCH - 1)]
        )
        with _prepare_daily_trips(pings, areas, rule, batch) as builder:
            for day in filter(is_pending, batch):
                day_range = DateRange(day, day)
                _overwrite_trips(
                    builder.build(
                        day, filter_by_date_range(pings, "date_time", day_range)
                    ),
                    warehouse,
                    day_range,
                )
                progress.mark_done(format_day(day), get_state(day))
                yield day


def store_rides(
    trips: DataFrame, areas: AreaIndex, warehouse: Warehouse, months: Sequence[str]
) -> None:
    """Write the origin, destination and times of occupied rides for the given ``yyyyMM`` months."""
    partitions = [(check_month(month),) for month in months]
    rides = trips.where(col("partition_month").isin(*months) & stored_trips.is_ride())
    monthly_layout = Layout(dict(trips.dtypes), ["partition_month"])
    quarantine_table = warehouse.side_table("unreadable_rides", monthly_layout)
    with _quarantine_unreadable(rides, quarantine_table, partitions) as flagged_rides:
        warehouse.rides.replace(
            stored_trips.rides_with_areas(flagged_rides, areas), partitions
        )
    _warn_about_orphaned_folders(warehouse.rides)
    log.info("Stored the rides of %s", ", ".join(months))


def store_speeds(trips: DataFrame, warehouse: Warehouse, days: DateRange) -> None:
    """Write the speed and acceleration along each usable move in a date range."""
    partitions = day_partitions(days.days())
    moves = filter_by_date_range(trips, "trip_date", days).where(
        stored_trips.is_usable_move()
    )
    quarantine_table = warehouse.table_like("unreadable_moves", trips)
    with _quarantine_unreadable(moves, quarantine_table, partitions) as flagged_moves:
        warehouse.speeds.replace(stored_trips.speed_points(flagged_moves), partitions)
    _warn_about_orphaned_folders(warehouse.speeds)
    log.info("Stored the speeds of %s to %s", days.first, days.last)


def episode_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the ``stays`` and ``moves`` in a trip table."""
    return [
        count_if(stored_trips.is_stay()).alias("stays"),
        count_if(stored_trips.is_move()).alias("moves"),
    ]


def daily_totals(trips: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return vehicle, episode, point and km totals per given day, zero for days without trips."""
    totals = trips.groupBy("trip_date").agg(
        count_distinct("id").alias("vehicles"),
        *episode_count_aggregates(),
        F.sum("total_points").alias("total_points"),
        F.sum("total_distance").alias("total_distance"),
    )
    date_spine = explode(lit(list(days)).cast("array<date>")).alias("trip_date")
    return (
        trips.sparkSession.range(1)
        .select(date_spine)
        .join(totals, "trip_date", "left")
        .fillna(0)
    )


def _overwrite_trips(trips: DataFrame, warehouse: Warehouse, days: DateRange) -> None:
    warehouse.trips.replace(trips, day_partitions(days.days()))
    _warn_about_orphaned_folders(warehouse.trips)
    log.info("Stored the trips of %s to %s", days.first, days.last)


@contextmanager
def _prepare_daily_trips(
    pings: DataFrame, areas: AreaIndex, rule: StayRule, days: list[date]
) -> Iterator[DailyTripBuilder]:
    """Yield a trip builder for ``days``, which must be in ascending order.

    The ``working_data`` context is closed first, so the caller can safely yield too.
    """
    pings_in_range = filter_by_date_range(
        pings, "date_time", DateRange(days[0], days[-1])
    )
    batch_pings = pings_in_range.where(col("date_time").cast("date").isin(days))
    temp_dir = Location(
        pings.sparkSession, new_output_path(pings.sparkSession, "pieces")
    )
    try:
        with working_data():
            builder = DailyTripBuilder(batch_pings, areas, rule, temp_dir.path)
        yield builder
    finally:
        temp_dir.remove()


@contextmanager
def _quarantine_unreadable(
    trips: DataFrame, quarantine_table: Table, partitions: Sequence[Partition]
) -> Iterator[DataFrame]:
    """Yield flagged trips for a single pass, then quarantine those with unreadable point lists.

    Only the days on which the pass observed an unreadable list are scanned again.
    """
    flagged_trips = stored_trips.with_readable_flag(trips)
    trip_date = col("trip_date")
    metrics = ObservedMetrics(
        flagged_trips,
        days=collect_set(when(~stored_trips.is_readable(flagged_trips), trip_date)),
    )
    yield metrics.rows
    unreadable_trips = stored_trips.unreadable(
        trips.where(trip_date.isin(metrics.result()["days"]))
    )
    quarantine_table.replace(unreadable_trips, partitions)


def _warn_about_orphaned_folders(table: Table) -> None:
    for folder in table.leftovers():
        log.warning("A stopped run left %s, which nothing needs any more", folder)
