"""Driving behaviour reports: sustained speeding and engine idling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from cabflow.functions.clock import format_time_of_day, second_of_day
from cabflow.functions.kinematics import MAX_PLAUSIBLE_KMH
from cabflow.operators.sequences import running_count
from cabflow.operators.tracks import VEHICLE_DAY_KEYS, build_tracks_with_steps
from cabflow.plans.tracks.quality import SECONDS_PARKED


def speeding_runs(pings: DataFrame, speed_limit: float = 80) -> DataFrame:
    """Return each run of two or more consecutive steps above the speed limit.

    Implausible speeds are treated as GPS errors and end a run. Zero-duration steps are ignored.
    """
    is_speeding = (col("speed") > speed_limit) & (col("speed") <= MAX_PLAUSIBLE_KMH)
    steps = (
        build_tracks_with_steps(pings)
        .where(col("duration") > 0)
        .scan(run=running_count(~is_speeding))
    )
    runs = steps.rows.where(is_speeding).groupBy(*VEHICLE_DAY_KEYS, "run")
    run_stats = runs.agg(
        F.min("point_index").alias("first_step"),
        format_time_of_day(F.min("before.second")).alias("start_time"),
        format_time_of_day(F.max("second")).alias("end_time"),
        count("*").cast("int").alias("fast_steps"),
        F.sum("distance").alias("distance"),
        F.max("speed").alias("max_speed"),
    )
    return run_stats.where(col("fast_steps") >= 2).drop("run")


def engine_idling(pings: DataFrame) -> DataFrame:
    """Compute engine-on seconds and idle seconds (engine on, speed zero) per vehicle and day.

    A ping's state lasts until the day's next ping, capped at the parked reporting period. Pings
    are first aggregated to one row per second, which bounds the size of each window partition.
    """
    engine_on = col("engine_acc") == 1
    engine_states = (
        pings.where(col("vehicle_id").isNotNull())
        .groupBy(
            "vehicle_id",
            col("date_time").cast("date").alias("ping_date"),
            second_of_day(col("date_time")).alias("second"),
        )
        .agg(
            bool_or(engine_on).alias("running"),
            bool_or(engine_on & (col("speed") == 0)).alias("idling"),
        )
    )
    day_window = Window.partitionBy("vehicle_id", "ping_date").orderBy("second")
    seconds_to_next = coalesce(lead("second").over(day_window) - col("second"), lit(0))
    running_seconds, idle_seconds = (
        F.sum(when(col(state), col("length")).otherwise(0))
        for state in ("running", "idling")
    )
    return (
        engine_states.withColumn("length", least(seconds_to_next, lit(SECONDS_PARKED)))
        .groupBy("vehicle_id", "ping_date")
        .agg(
            running_seconds.alias("running_seconds"),
            idle_seconds.alias("idle_seconds"),
            try_divide(idle_seconds, running_seconds).alias("idle_share"),
        )
    )
