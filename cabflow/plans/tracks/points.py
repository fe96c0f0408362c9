"""Ordered pings, step metrics, and cleaned or resampled tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    median,
    sequence,
    struct,
    when,
)

from cabflow.functions.clock import format_time_of_day, timestamp_from_day_second
from cabflow.functions.kinematics import MAX_PLAUSIBLE_KMH, speed_between
from cabflow.operators.sequences import next_row, previous_row
from cabflow.operators.tracks import (
    VEHICLE_DAY_KEYS,
    build_day_tracks,
    build_tracks_with_steps,
)


def vehicle_day_points(pings: DataFrame) -> DataFrame:
    """Return the usable pings of each vehicle-day, numbered from 1 in time order."""
    return _select_point_columns(build_day_tracks(pings).numbered("point_index").rows)


def step_metrics(pings: DataFrame) -> DataFrame:
    """Compute distance (km), duration (minutes) and speed (km/h) since the previous ping."""
    steps = build_tracks_with_steps(pings).rows.where(col("point_index") > 1)
    return steps.select(
        *VEHICLE_DAY_KEYS, "point_index", "distance", "duration", "speed"
    )


def vehicle_day_summary(pings: DataFrame) -> DataFrame:
    """Return each vehicle-day's time range, ping count, distance, median speed and centroid."""
    # A step within one second has speed 0, so the median sees at most 86,400 distinct values.
    vehicle_days = build_tracks_with_steps(pings).rows.groupBy(*VEHICLE_DAY_KEYS)
    return vehicle_days.agg(
        format_time_of_day(F.min("second")).alias("start_time"),
        format_time_of_day(F.max("second")).alias("end_time"),
        count("*").alias("total_points"),
        coalesce(F.sum("distance"), lit(0.0)).alias("total_distance"),
        median("speed").alias("median_speed"),
        avg("lat").alias("lat"),
        avg("lon").alias("lon"),
    )


def remove_gps_spikes(
    pings: DataFrame, max_speed: float = MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Return the numbered pings with single-point GPS outliers removed.

    A ping is a spike if its incoming and outgoing speeds both exceed ``max_speed``, but the direct
    speed between its neighbours does not. Pings are evaluated in a single pass over the original
    track and keep their original ``point_index``.
    """
    previous_point = col("before")
    current_point = struct("second", "lat", "lon")
    next_point = col("after")
    outgoing_speed = speed_between(current_point, next_point)
    bypass_speed = speed_between(previous_point, next_point)
    is_spike = (
        (col("speed") > max_speed)
        & (outgoing_speed > max_speed)
        & (bypass_speed <= max_speed)
    )
    tracks = build_tracks_with_steps(pings, after=next_row("second", "lat", "lon"))
    return _select_point_columns(tracks.rows.where(~is_spike.eqNullSafe(True)))


def resample_tracks(pings: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Resample tracks to whole minutes, linearly interpolating gaps up to ``max_gap_seconds``.

    Pings in the same second are deduplicated, keeping the first. The hire light is forward-filled.
    """
    second = col("second")
    next_point = col("after")
    minute = col("minute")
    gap_seconds = next_point["second"] - second
    first_minute = ceil(second / 60)
    last_minute = floor(
        when(gap_seconds <= max_gap_seconds, next_point["second"] - 1).otherwise(second)
        / 60
    )
    elapsed = minute * 60 - second
    position = (
        when(elapsed == 0, col(axis))
        .otherwise(col(axis) + (next_point[axis] - col(axis)) * elapsed / gap_seconds)
        .alias(axis)
        for axis in ("lat", "lon")
    )
    deduplicated = (
        build_day_tracks(pings)
        .scan(before=previous_row("second"))
        .where(~col("before.second").eqNullSafe(second))
        .scan(after=next_row("second", "lat", "lon"))
    )
    minute_time = timestamp_from_day_second(col("trip_date"), minute * 60).alias(
        "minute_time"
    )
    sample_minutes = explode(
        when(first_minute <= last_minute, sequence(first_minute, last_minute))
    )
    return deduplicated.rows.withColumn("minute", sample_minutes).select(
        "id", minute_time, *position, "for_hire_light"
    )


def _select_point_columns(numbered_pings: DataFrame) -> DataFrame:
    point_time = format_time_of_day(col("second")).alias("point_time")
    return numbered_pings.select(
        *VEHICLE_DAY_KEYS, "point_index", point_time, "lat", "lon", "for_hire_light"
    )
