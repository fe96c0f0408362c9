"""Indicators of when, where and for how long taxis are stationary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    median,
    min_by,
    posexplode,
    struct,
    when,
)

from cabflow.functions import clock
from cabflow.functions.arrays import record
from cabflow.functions.geo import haversine_metres
from cabflow.functions.ranges import matching_bands
from cabflow.operators.sequences import Sequences, previous_row, running_count
from cabflow.operators.stays import StayRule
from cabflow.operators.stored_trips import is_stay, stays_with_centroid

# Deduplication key for stays. Excludes the sequence number, which can differ between reruns.
STAY_KEY = ["id", "trip_date", "start_time", "end_time", "lat", "lon"]


def stays_per_hour(trips: DataFrame) -> DataFrame:
    """Count the stays overlapping each hour, as a 24-element ``by_hour`` per date with stays."""
    by_date = _with_hour_flags(trips.where(is_stay())).groupBy(
        "partition_month", "trip_date"
    )
    return by_date.agg(_sum_hour_flags())


def stay_hourly_volume(trips: DataFrame) -> DataFrame:
    """Compute the monthly median of :func:`stays_per_hour` for all 7 x 24 hours of the week."""
    matches_weekday = clock.weekday_name(col("trip_date")) == col("weekday")
    stays = when(matches_weekday, col("stays"))
    return (
        stays_per_hour(trips)
        .withColumn("weekday", explode(lit(list(clock.WEEKDAYS))))
        .select("*", posexplode("by_hour").alias("hour", "stays"))
        .groupBy("partition_month", "weekday", "hour")
        .agg(
            count(stays).cast("int").alias("dates"), median(stays).alias("median_stays")
        )
    )


def pivot_weekday_by_hour(volume: DataFrame) -> DataFrame:
    """Pivot :func:`stay_hourly_volume` to one column per hour, with rows from Monday to Sunday."""
    hours = list(range(clock.HOURS_PER_DAY))
    pivoted = (
        volume.groupBy("partition_month", "weekday")
        .pivot("hour", hours)
        .max("median_stays")
    )
    weekday_order = array_position(lit(list(clock.WEEKDAYS)), col("weekday"))
    renamed = pivoted.withColumnsRenamed(
        {str(hour): f"hour_{hour:02d}" for hour in hours}
    )
    return renamed.orderBy("partition_month", weekday_order)


def stay_duration_bands(
    trips: DataFrame, province: str, bands: Sequence[str]
) -> DataFrame:
    """A province's stays per month, district and duration band; a stay counts in all that fit."""
    stays = trips.where(is_stay() & (col("province") == province))
    return (
        _with_hour_flags(stays)
        .withColumn("band", explode(matching_bands(col("total_time"), bands)))
        .groupBy("partition_month", "district", "band")
        .agg(
            count("*").alias("stays"),
            F.sum("total_time").alias("minutes"),
            _sum_hour_flags(),
        )
    )


def overnight_stays(trips: DataFrame, rule: StayRule = StayRule()) -> DataFrame:
    """Merge stays that daily processing split at midnight, across any number of nights.

    A stay continues the previous one if it is on the next date, and both the time gap and the
    distance between them are within the rule's thresholds.
    """
    start, end = (
        clock.timestamp_from_day_second(
            col("trip_date"), clock.parse_second_of_day(col(name))
        )
        for name in ("start_time", "end_time")
    )
    previous = col("before")
    is_continuation = (
        (datediff("trip_date", previous["trip_date"]) == 1)
        & (clock.seconds_between(previous["end"], start) <= rule.max_duration * 60)
        & (haversine_metres(previous, struct("lat", "lon")) <= rule.max_distance * 1000)
    )
    vehicle_key, *order_keys = STAY_KEY
    stays = (
        Sequences.of(
            distinct_stays(trips),
            [vehicle_key],
            order_keys,
            sized_by=trips.where(is_stay()),
        )
        .with_columns(start=start, end=end)
        .scan(before=previous_row("trip_date", "end", "lat", "lon"))
        .scan(chain=running_count(~is_continuation.eqNullSafe(True)))
    )
    merged_stays = stays.rows.groupBy("id", "chain").agg(
        F.min("start").alias("stay_start"),
        F.max("end").alias("stay_end"),
        count("*").cast("int").alias("pieces"),
        (clock.seconds_between(F.min("start"), F.max("end")) / 60).alias("minutes"),
        min_by("lat", "start").alias("lat"),
        min_by("lon", "start").alias("lon"),
    )
    return merged_stays.where(col("pieces") >= 2).drop("chain")


def peak_standing_taxis(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent stays per day and district, and when the peak is first reached."""
    group_keys = ["trip_date", "province", "district"]
    start = col("start_time")
    end = col("end_time")
    events = array(record(time=start, change=1), record(time=end, change=-1))
    deltas = (
        trips.where(is_stay() & (col("province") != "") & (start < end))
        .select(*group_keys, "id", start, end)
        .distinct()
        .select(*group_keys, inline(events))
        .groupBy(*group_keys, "time")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") == 1).alias("arrivals"),
        )
    )
    concurrent_stays = F.sum("change").over(
        Window.partitionBy(*group_keys).orderBy("time")
    )
    return (
        deltas.withColumn("standing", concurrent_stays)
        .groupBy(*group_keys)
        .agg(
            F.sum("arrivals").alias("stays"),
            F.max("standing").alias("peak_stays"),
            min_by("time", struct(-col("standing"), "time")).alias("peak_time"),
        )
    )


def distinct_stays(trips: DataFrame) -> DataFrame:
    """Return the distinct :data:`STAY_KEY` values of the parseable stays."""
    return stays_with_centroid(trips).select(*STAY_KEY).distinct()


def _with_hour_flags(stays: DataFrame) -> DataFrame:
    return stays.withColumn(
        "hour_flags", clock.hour_flags(col("start_time"), col("end_time"))
    )


def _sum_hour_flags() -> Column:
    totals = (F.sum(col("hour_flags")[hour]) for hour in range(clock.HOURS_PER_DAY))
    return array(*totals).alias("by_hour")
