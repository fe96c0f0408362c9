"""Trip counts and distributions, vehicle utilisation, and passenger search between rides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    format_string,
    least,
    lit,
    percentile,
    struct,
    try_divide,
    when,
)

from cabflow.functions.clock import weekday_name
from cabflow.functions.ranges import TOLERANCE, exceeds, upper_fence
from cabflow.operators.quantiles import QUARTILES, Distribution
from cabflow.operators.sequences import Sequences, max_before, running_count
from cabflow.operators.stored_trips import is_move, is_stay, is_usable_move, trip_type
from cabflow.operators.tracks import VEHICLE_DAY_KEYS

# Maps each measure to its source column in the trip table.
MEASURES = {
    "distance": "total_distance",
    "duration": "total_time",
    "speed": "overall_speed",
}


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Count busy and vacant ``trips`` per vehicle-day, omitting days without any."""
    by_day = trips.where(is_usable_move()).groupBy(
        "partition_month", *VEHICLE_DAY_KEYS, trip_type()
    )
    return by_day.agg(count("*").alias("trips"))


def total_trip_summary(trips: DataFrame) -> DataFrame:
    """Return five-number summaries of :func:`trips_per_day` by month, type and weekday/``All``."""
    day_label = explode(array(lit("All"), weekday_name(col("trip_date"))))
    # n moves yield fewer than sqrt(2n) distinct counts, which bounds the exact percentile's memory.
    quartiles = (
        percentile("trips", fraction).alias(name)
        for name, fraction in QUARTILES.items()
    )
    return (
        trips_per_day(trips)
        .withColumn("day", day_label)
        .groupBy("partition_month", "trip_type", "day")
        .agg(
            count("*").alias("vehicle_days"),
            F.min("trips").alias("min_trips"),
            *quartiles,
            F.max("trips").alias("max_trips"),
        )
    )


def trip_histograms(
    trips: DataFrame, measures: Sequence[str] = tuple(MEASURES), bin_width: int = 2
) -> DataFrame:
    """Build monthly histograms of busy and vacant trips, excluding each month's outliers.

    Bin edges are the multiples of ``bin_width`` below the floor of the upper IQR fence. The last
    bin includes its right edge, and larger values are dropped.
    """
    value = col("value")
    floored_fence = floor(upper_fence(col("q1"), col("q3")) + TOLERANCE)
    num_bins = floor((floored_fence - 1) / bin_width)
    bin_index = least(floor((value + TOLERANCE) / bin_width), num_bins - 1)
    return (
        _exclude_outliers(trips, measures)
        .where((num_bins >= 1) & ~exceeds(value, num_bins * bin_width))
        .withColumn("bin_start", (bin_index * bin_width).cast("int"))
        .groupBy("partition_month", "measure", "trip_type", "bin_start")
        .agg(F.sum("frequency").alias("trips"))
    )


def trip_quartile_groups(
    trips: DataFrame, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Return five-number summaries of busy and vacant trips per quartile group of each measure.

    Group boundaries are the quartiles of the whole month, computed before outliers are removed.
    """
    quartile_index = sum(
        (~exceeds(col(quartile), col("value"))).cast("int") for quartile in QUARTILES
    )
    bucketed = _exclude_outliers(trips, measures).withColumn(
        "value_group", format_string("Group%d", quartile_index + 1)
    )
    keys = ["partition_month", "measure", "value_group", "trip_type"]
    distribution = Distribution.of(bucketed, keys, "value", col("frequency"))
    summary = distribution.quantiles(min_value=0.0, **QUARTILES, max_value=1.0)
    return summary.withColumnRenamed("size", "trips")


def vehicle_utilisation(trips: DataFrame) -> DataFrame:
    """Aggregate occupied driving, vacant driving and stationary time per taxi and month."""
    is_busy, is_vacant = (is_usable_move() & (col("passenger") == n) for n in (1, 0))
    busy_km = _sum_if(is_busy, "total_distance")
    vacant_km = _sum_if(is_vacant, "total_distance")
    return trips.groupBy("partition_month", "id").agg(
        count_distinct("trip_date").cast("int").alias("active_days"),
        count_if(is_busy).alias("busy_trips"),
        count_if(is_vacant).alias("vacant_trips"),
        busy_km.alias("busy_km"),
        vacant_km.alias("vacant_km"),
        _sum_if(is_busy, "total_time").alias("busy_minutes"),
        _sum_if(is_vacant, "total_time").alias("vacant_minutes"),
        _sum_if(is_stay(), "total_time").alias("stay_minutes"),
        try_divide(busy_km, busy_km + vacant_km).alias("busy_share"),
    )


def passenger_search(trips: DataFrame) -> DataFrame:
    """Aggregate cruising and waiting between consecutive rides of each vehicle-day.

    Episodes are deduplicated and ordered by time, because reruns make their sequence numbers
    unreliable.
    """
    sort_cols = [
        "start_time",
        "end_time",
        "mobility_type",
        "passenger",
        "total_distance",
        "total_time",
    ]
    is_ride = is_move() & (col("passenger") == 1)
    is_cruising = is_move() & ~is_ride
    deduplicated = trips.select(*VEHICLE_DAY_KEYS, *sort_cols).distinct()
    episodes = Sequences.of(
        deduplicated, VEHICLE_DAY_KEYS, sort_cols, sized_by=trips
    ).scan(
        rides_so_far=running_count(is_ride),
        last_ride=max_before(when(is_ride, struct("start_time", "end_time"))),
    )
    ride_number = (
        (col("rides_so_far") + (~is_ride).cast("int")).cast("int").alias("ride_number")
    )
    searches = episodes.rows.groupBy(*VEHICLE_DAY_KEYS, ride_number).agg(
        F.max(when(is_ride, col("last_ride.end_time"))).alias("dropoff_time"),
        F.max(when(is_ride, col("start_time"))).alias("pickup_time"),
        _sum_if(is_cruising, "total_distance").alias("cruise_km"),
        _sum_if(is_cruising, "total_time").alias("cruise_minutes"),
        count_if(is_stay()).alias("stays"),
        _sum_if(is_stay(), "total_time").alias("wait_minutes"),
    )
    return searches.where(col("dropoff_time").isNotNull())


def _exclude_outliers(trips: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return value frequencies of usable moves within the IQR fences of their month and measure."""
    measure_cols = [col(MEASURES[name]).alias(name) for name in measures]
    unpivoted = trips.where(is_usable_move()).unpivot(
        ["partition_month", trip_type()], measure_cols, "measure", "value"
    )
    distribution = Distribution.of(
        unpivoted, ["partition_month", "measure"], "value", labels=["trip_type"]
    )
    return distribution.without_outliers().values.rows


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0.0))
