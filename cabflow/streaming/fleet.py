"""Streaming fleet aggregates: positions, activity, traffic speeds and work shifts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, window

from cabflow.functions.clock import seconds_between
from cabflow.functions.geo import has_gps_fix
from cabflow.functions.kinematics import MAX_PLAUSIBLE_KMH
from cabflow.operators.regions import AreaIndex
from cabflow.operators.sequences import earlier_rows
from cabflow.operators.tracks import is_usable, is_vacant
from cabflow.runtime import materialize
from cabflow.sources.tables import Layout, day_partitions
from cabflow.sources.warehouse import Warehouse
from cabflow.streaming.jobs import (
    StreamingJob,
    make_incremental_agg_sink,
    hourly_partials_layout,
    make_upsert_sink,
)

SHIFT_COLUMNS = {
    "vehicle_id": "string",
    "shift_start": "timestamp_ntz",
    "shift_end": "timestamp_ntz",
    "pings": "bigint",
    "vacant_pings": "bigint",
}


def latest_positions(pings: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Maintain each taxi's latest position, for-hire light status and ping count."""
    latest_ping = F.max(struct("date_time", "lat", "lon", "for_hire_light"))
    positions = (
        pings.where(is_usable())
        .groupBy("vehicle_id")
        .agg(latest_ping.alias("newest"), count("*").alias("pings"))
        .select("vehicle_id", "newest.*", "pings")
    )
    layout = Layout.bucketed(dict(positions.dtypes), "vehicle_id")
    table = warehouse.side_table("latest_positions", layout)
    sink = make_upsert_sink(table, ["vehicle_id"])
    return StreamingJob.of("latest_positions", positions, sink, warehouse, table)


def district_speeds(
    pings: DataFrame,
    warehouse: Warehouse,
    areas: AreaIndex,
    length: str = "30 minutes",
    slide: str = "10 minutes",
) -> StreamingJob:
    """Aggregate the reported speeds of moving taxis per district over sliding windows.

    Without a watermark, the state store could never evict a window. Each batch writes partial
    aggregates instead, and the totals for the affected hours are recomputed from them.
    """
    speed = col("speed")
    is_moving = (
        has_gps_fix(col("lat"), col("lon")) & (speed > 0) & (speed <= MAX_PLAUSIBLE_KMH)
    )
    keys = ["window_start", "province", "district"]

    def compute_partials(batch_df: DataFrame) -> DataFrame:
        return (
            areas.locate(batch_df)
            .where(col("region_idx").isNotNull())
            .withColumn("window_start", window("date_time", length, slide)["start"])
            .groupBy(*keys)
            .agg(
                count("*").alias("pings"),
                F.sum(speed).alias("sum"),
                F.max(speed).alias("max"),
            )
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*keys).agg(
            F.sum("pings").alias("pings"),
            F.sum("sum").alias("sum"),
            F.max("max").alias("max"),
        )

    def compute_totals(partials: DataFrame) -> DataFrame:
        mean_speed = (col("sum") / col("pings")).alias("mean_speed")
        return partials.select(
            *keys, "pings", mean_speed, col("max").alias("max_speed")
        )

    speeds = pings.where(is_moving).select("date_time", "lat", "lon", speed)
    hourly_layout = hourly_partials_layout(compute_partials(speeds), "window_start")
    daily_layout = Layout.daily(
        dict(compute_totals(compute_partials(speeds)).dtypes), "window_start"
    )
    partials_table = warehouse.side_table("district_speed_sums", hourly_layout)
    table = warehouse.side_table("district_speeds", daily_layout)
    sink = make_incremental_agg_sink(
        compute_partials, partials_table, merge_partials, compute_totals, table, keys
    )
    return StreamingJob.of("district_speeds", speeds, sink, warehouse, table)


def fleet_windows(
    pings: DataFrame, warehouse: Warehouse, length: str = "15 minutes"
) -> StreamingJob:
    """Maintain exact counts of reporting, running and vacant taxis per time window.

    Distinct counts are not additive, so each batch writes one partial aggregate per taxi and
    window, and the counts for the affected hours are recomputed from them.
    """
    status_columns = ("running", "vacant")

    def compute_partials(batch_df: DataFrame) -> DataFrame:
        window_start = window("date_time", length)["start"].alias("window_start")
        return batch_df.groupBy(window_start, "vehicle_id").agg(
            count("*").alias("pings"),
            bool_or(col("engine_acc") == 1).alias("running"),
            bool_or(is_vacant(col("for_hire_light"))).alias("vacant"),
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_start", "vehicle_id").agg(
            F.sum("pings").alias("pings"),
            *(bool_or(status).alias(status) for status in status_columns),
        )

    def compute_totals(partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_start").agg(
            F.sum("pings").alias("pings"),
            count("*").alias("vehicles"),
            *(
                count_if(status).alias(f"{status}_vehicles")
                for status in status_columns
            ),
        )

    hourly_layout = hourly_partials_layout(compute_partials(pings), "window_start")
    daily_layout = Layout.daily(
        dict(compute_totals(compute_partials(pings)).dtypes), "window_start"
    )
    partials_table = warehouse.side_table("sightings", hourly_layout)
    table = warehouse.side_table("fleet_windows", daily_layout)
    sink = make_incremental_agg_sink(
        compute_partials,
        partials_table,
        merge_partials,
        compute_totals,
        table,
        ["window_start"],
    )
    pings_with_id = pings.where(col("vehicle_id").isNotNull())
    return StreamingJob.of("fleet_windows", pings_with_id, sink, warehouse, table)


def work_shifts(
    pings: DataFrame, warehouse: Warehouse, max_gap: timedelta = timedelta(minutes=30)
) -> StreamingJob:
    """Sessionize each taxi's engine-on pings into shifts, splitting at gaps over ``max_gap``.

    Shifts are partitioned by end date, so a batch can only affect partitions from its earliest
    ping onward. Each shift also records the ``last_batch`` merged into it, which is used to detect
    replayed batches.
    """
    columns = {**SHIFT_COLUMNS, "last_batch": "bigint"}
    table = warehouse.side_table("work_shifts", Layout.daily(columns, "shift_end"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_window = window("date_time", f"{int(max_gap.total_seconds())} seconds")
        intervals = batch_df.groupBy("vehicle_id", time_window).agg(
            F.min("date_time").alias("shift_start"),
            F.max("date_time").alias("shift_end"),
            count("*").alias("pings"),
            count_if(is_vacant(col("for_hire_light"))).alias("vacant_pings"),
            lit(batch_id).cast("bigint").alias("last_batch"),
        )
        intervals = materialize(intervals.select(*columns))
        earliest_start = intervals.agg(F.min("shift_start")).first()[0]
        if earliest_start is None:
            return

        def merge_shifts(existing_df: DataFrame) -> DataFrame:
            if existing_df.where(col("last_batch") == batch_id).isEmpty():
                return _merge_intervals(
                    existing_df.select(*columns).union(intervals), max_gap
                )
            return existing_df

        table.recover()
        (first_day,) = day_partitions([(earliest_start - max_gap).date()])
        table.rewrite(
            [first_day, *(day for day in table.partitions() if day > first_day)],
            merge_shifts,
        )

    engine_on_pings = pings.where(
        col("vehicle_id").isNotNull() & (col("engine_acc") == 1)
    )
    return StreamingJob.of(
        "work_shifts", engine_on_pings, write_batch, warehouse, table
    )


def _merge_intervals(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge intervals at most ``max_gap`` apart. A vehicle has at most two per time window."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(
        "shift_start", "last_batch"
    )
    gap_seconds = seconds_between(
        F.max("shift_end").over(earlier_rows(vehicle_window)), col("shift_start")
    )
    shifts = (
        intervals.withColumn("pause", gap_seconds)
        .withColumn(
            "shift",
            count_if(col("pause") > max_gap.total_seconds()).over(vehicle_window),
        )
        .groupBy("vehicle_id", "shift")
    )
    return shifts.agg(
        F.min("shift_start").alias("shift_start"),
        F.max("shift_end").alias("shift_end"),
        F.sum("pings").alias("pings"),
        F.sum("vacant_pings").alias("vacant_pings"),
        F.max("last_batch").alias("last_batch"),
    )
