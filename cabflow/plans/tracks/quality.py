"""Data quality reports on pings, for review before trips are computed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lead,
    when,
)

from cabflow.functions.clock import second_of_day, seconds_between
from cabflow.functions.geo import has_gps_fix, is_valid_coordinate
from cabflow.functions.kinematics import MAX_PLAUSIBLE_KMH
from cabflow.operators.tracks import VEHICLE_DAY_KEYS, build_tracks_with_steps

# A tracker reports once a minute with the engine on, and every three minutes with it off.
SECONDS_RUNNING, SECONDS_PARKED = 60, 180

# An interval between pings is a gap if it exceeds this many reporting periods.
_GAP_THRESHOLD_PERIODS = 3


def reporting_period(engine_on: Column) -> Column:
    """Return the expected number of seconds until a tracker's next ping."""
    return when(engine_on, SECONDS_RUNNING).otherwise(SECONDS_PARKED)


def ping_quality_report(pings: DataFrame) -> DataFrame:
    """Count pings, vehicles, duplicates and the failures of each quality check per day."""
    lat, lon = col("lat"), col("lon")
    has_position = has_gps_fix(lat, lon).eqNullSafe(True)
    checks = {
        "no_vehicle": col("vehicle_id").isNotNull(),
        "no_position": has_position,
        "out_of_range": ~has_position | is_valid_coordinate(lat, lon),
        "no_fix": col("gpsvalid") == 1,
        "bad_speed": col("speed").between(0, MAX_PLAUSIBLE_KMH),
        "bad_heading": col("heading").between(0, 359),
        "bad_flags": col("for_hire_light").isin(0, 1) & col("engine_acc").isin(0, 1),
    }
    row_count = col("count")
    failure_counts = (
        F.sum(when(is_valid, 0).otherwise(row_count)).alias(name)
        for name, is_valid in checks.items()
    )
    return (
        pings.groupBy(*pings.columns)
        .count()
        .groupBy(col("date_time").cast("date").alias("ping_date"))
        .agg(
            F.sum(row_count).alias("pings"),
            count_distinct("vehicle_id").alias("vehicles"),
            *failure_counts,
            F.sum(row_count - 1).alias("repeats"),
        )
    )


def reporting_gaps(pings: DataFrame) -> DataFrame:
    """Find the gaps between each tracker's pings that exceed three reporting periods.

    No gap fits inside a three-minute bucket, so pings are first aggregated to the first and last
    timestamp of each bucket. The window then processes at most 480 rows per vehicle and day.
    """
    time_bucket = floor(
        second_of_day(col("date_time")) / (_GAP_THRESHOLD_PERIODS * SECONDS_RUNNING)
    )
    last_engine_on_time = F.max(when(col("engine_acc") == 1, col("date_time")))
    bucket_bounds = (
        pings.where(col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", col("date_time").cast("date").alias("day"), time_bucket)
        .agg(
            F.min("date_time").alias("first_report"),
            F.max("date_time").alias("gap_start"),
            reporting_period(last_engine_on_time == F.max("date_time")).alias(
                "expected_seconds"
            ),
        )
    )
    next_report = lead("first_report").over(
        Window.partitionBy("vehicle_id").orderBy("gap_start")
    )
    elapsed_periods = seconds_between(col("gap_start"), col("gap_end")) / col(
        "expected_seconds"
    )
    return (
        bucket_bounds.withColumn("gap_end", next_report)
        .where(elapsed_periods > _GAP_THRESHOLD_PERIODS)
        .withColumn("missed_reports", floor(elapsed_periods) - 1)
        .select(
            "vehicle_id", "gap_start", "gap_end", "expected_seconds", "missed_reports"
        )
    )


def shared_id_report(pings: DataFrame) -> DataFrame:
    """Count impossible steps per id, flagging ids above 10% as ``suspected`` of being shared.

    A step is impossible if it covers more than 1 km in zero time or at an implausible speed.
    """
    is_too_fast = (col("duration") == 0) | (col("speed") > MAX_PLAUSIBLE_KMH)
    is_impossible = (col("distance") > 1) & is_too_fast
    daily_counts = (
        build_tracks_with_steps(pings)
        .rows.where(col("point_index") > 1)
        .groupBy(*VEHICLE_DAY_KEYS)
        .agg(count("*").alias("steps"), count_if(is_impossible).alias("impossible"))
    )
    total_steps = F.sum("steps")
    impossible_steps = F.sum("impossible")
    return daily_counts.groupBy("id").agg(
        total_steps.alias("total_steps"),
        impossible_steps.alias("impossible_steps"),
        count_if(col("impossible") > 0).cast("int").alias("days_affected"),
        (impossible_steps / total_steps).alias("impossible_share"),
        (impossible_steps * 10 > total_steps).alias("suspected"),
    )
