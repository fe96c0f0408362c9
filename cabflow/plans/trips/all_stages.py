"""Resumable end-to-end pipeline from raw input files to the ride and speed tables."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from cabflow.dates import DateRange, parse_day
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.plans.ingest.loading import load_files
from cabflow.plans.trips.jobs import episode_count_aggregates, store_rides, store_speeds
from cabflow.plans.trips.run_log import log_run, run_trips
from cabflow.sources.tables import day_partitions
from cabflow.sources.warehouse import Warehouse


def run_stages(
    inbox: str,
    warehouse: Warehouse,
    areas: AreaIndex,
    days: DateRange | None = None,
    rule: StayRule = StayRule(),
) -> Iterator[str]:
    """Run ``ingest``, ``trips``, ``log``, ``rides`` and ``speeds``, yielding each on completion.

    The caller may stop at any point. A later call skips a stage if its arguments, input and stored
    output are all unchanged since it last completed.

    Args:
        days: the days to process; defaults to all days with pings.
    """
    warehouse.create()
    if load_files(inbox, warehouse, days):
        yield "ingest"

    stored_days = [parse_day(day) for _, day in warehouse.pings.partitions(depth=2)]
    if not stored_days:
        return
    days = days or DateRange(min(stored_days), max(stored_days))
    partitions = day_partitions(days.days())
    months = days.months()
    month_partitions = [(month,) for month in months]
    progress = warehouse.progress("stages")
    input_fingerprint = days, rule, areas.edition, warehouse.pings.version(partitions)
    pings = warehouse.pings.read(partitions)
    trips = warehouse.trips

    # Each stage has a function that runs it and one that returns the state used to detect changes.
    stages = {
        "trips": (
            lambda: run_trips(pings, areas, warehouse, days, rule),
            lambda: (input_fingerprint, trips.version(partitions)),
        ),
        "log": (
            lambda: log_run(warehouse, json.loads(progress.note("trips"))),
            lambda: progress.note("trips"),
        ),
        "rides": (
            lambda: store_rides(trips.read(month_partitions), areas, warehouse, months),
            lambda: (
                areas.edition,
                trips.version(month_partitions),
                warehouse.rides.version(month_partitions),
            ),
        ),
        "speeds": (
            lambda: store_speeds(trips.read(partitions), warehouse, days),
            lambda: (trips.version(partitions), warehouse.speeds.version(partitions)),
        ),
    }
    for name, (run, get_state) in stages.items():
        if not progress.is_done(name, get_state()):
            result = run()
            progress.mark_done(
                name, get_state(), json.dumps(result) if name == "trips" else ""
            )
            yield name


def count_stage_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows stored by each stage for every date with pings."""
    is_located = (col("origin_province") != "") & (col("destination_province") != "")
    table_aggregates = [
        (warehouse.trips, episode_count_aggregates()),
        (
            warehouse.rides,
            [count("*").alias("od_rows"), count_if(is_located).alias("od_located")],
        ),
        (warehouse.speeds, [count("*").alias("speed_rows")]),
    ]
    trip_date = col("date_time").cast("date").alias("trip_date")
    totals = warehouse.pings.read().groupBy(trip_date).agg(count("*").alias("pings"))
    for table, aggregates in table_aggregates:
        daily_counts = table.read().groupBy("trip_date").agg(*aggregates)
        totals = totals.join(daily_counts, "trip_date", "left")
    return totals.fillna(0)
