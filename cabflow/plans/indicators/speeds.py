"""Speed and acceleration indicators: extremes, distributions and congestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    percentile,
    percentile_approx,
    size,
    sort_array,
    try_divide,
    when,
)

from cabflow.functions.arrays import array_sum, evaluate_once, record, sorted_quantile
from cabflow.functions.kinematics import MAX_PLAUSIBLE_KMH
from cabflow.functions.ranges import exceeds, is_within_fences
from cabflow.operators.joins import measured
from cabflow.operators.quantiles import Distribution
from cabflow.operators.regions import AreaIndex
from cabflow.operators.sampling import sample_per_group
from cabflow.operators.stored_trips import is_usable_move, with_step_speeds


def speeding_area(points: DataFrame, percent: float = 5) -> DataFrame:
    """Return each day's fastest ``percent`` of non-outlier points, with the speed ``threshold``."""
    inliers = _with_percentile_bounds(points, "speed", percent).withColumnRenamed(
        "high", "threshold"
    )
    fastest = inliers.where(exceeds(col("speed"), col("threshold")))
    return fastest.select("trip_date", "hour", "lat", "lon", "speed", "threshold")


def harsh_acceleration_area(points: DataFrame, percent: float = 5) -> DataFrame:
    """Return each day's harshest ``percent`` of braking (low ``tail``) and acceleration (high)."""
    acceleration = col("acc")
    tail = when(exceeds(col("low"), acceleration), "low").when(
        exceeds(acceleration, col("high")), "high"
    )
    tail_points = _with_percentile_bounds(points, "acc", percent).where(
        tail.isNotNull()
    )
    return tail_points.select(
        "trip_date", "hour", "lat", "lon", "acc", tail.alias("tail")
    )


def move_speed_without_outliers(trips: DataFrame) -> DataFrame:
    """Compute each usable move's mean step speed, excluding steps outside its own IQR fences."""
    speeds = col("speeds")
    inlier_speeds = col("kept")
    quartiles = record(
        q1=sorted_quantile(speeds, 0.25), q3=sorted_quantile(speeds, 0.75)
    )
    inliers_expr = F.filter(
        speeds, lambda speed: is_within_fences(speed, col("q.q1"), col("q.q3"))
    )
    return (
        with_step_speeds(trips.where(is_usable_move()))
        .withColumn("speeds", sort_array("step_speeds"))
        .withColumn("q", evaluate_once(quartiles))
        .withColumn("kept", inliers_expr)
        .select(
            "id",
            "trip_date",
            "trip_sequence",
            size(speeds).alias("total_steps"),
            size(inlier_speeds).alias("kept_steps"),
            try_divide(array_sum(inlier_speeds), size(inlier_speeds)).alias(
                "mean_speed"
            ),
        )
    )


def district_speed_profile(points: DataFrame, area_index: AreaIndex) -> DataFrame:
    """Compare each district's hourly speeds with its free-flow speed (all-day 85th percentile)."""
    district_keys = ["province", "district"]
    plausible_points = area_index.locate(
        points.where(col("speed") <= MAX_PLAUSIBLE_KMH)
    )
    # Plausible two-decimal speeds have at most 20,001 values, which bounds the percentile's memory.
    percentiles = percentile("speed", [0.5, 0.85], col("count"))
    profiles = (
        plausible_points.where(col("region_idx").isNotNull())
        .groupBy(*district_keys, "hour", "speed")
        .count()
        .groupingSets([[*district_keys, "hour"], district_keys], *district_keys, "hour")
        .agg(
            F.sum("count").alias("points"),
            percentiles[0].alias("median_speed"),
            percentiles[1].alias("p85_speed"),
        )
    )
    all_day_p85 = when(col("hour").isNull(), col("p85_speed"))
    return (
        profiles.withColumn(
            "free_speed", F.max(all_day_p85).over(Window.partitionBy(*district_keys))
        )
        .where(col("hour").isNotNull())
        .withColumn("speed_ratio", try_divide("median_speed", "free_speed"))
    )


def approx_speed_quantiles(
    points: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate monthly ``speed`` and ``acc`` percentiles with a rank error of at most 0.01%."""
    fractions = [percent / 100 for percent in percents]
    percentile_aggs = (
        percentile_approx(name, fractions, 10_000).alias(name)
        for name in ("speed", "acc")
    )
    zipped_estimates = arrays_zip(lit(list(percents)).alias("percent"), col("estimate"))
    return (
        points.groupBy("partition_month")
        .agg(count("*").alias("points"), *percentile_aggs)
        .unpivot(["partition_month", "points"], None, "measure", "estimate")
        .select("partition_month", "measure", "points", inline(zipped_estimates))
        .select("partition_month", "measure", "percent", "points", "estimate")
    )


def sample_speed_points(
    points: DataFrame, per_hour: int = 500, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample stratified by month and hour, small enough to plot on a map."""
    return sample_per_group(points, ["partition_month", "hour"], per_hour, seed)


def _with_percentile_bounds(
    points: DataFrame, measure: str, percent: float
) -> DataFrame:
    """Drop each day's IQR outliers and add the ``low`` and ``high`` percentiles of the rest."""
    if not 0 <= percent <= 50:
        raise ValueError(f"A tail holds 0 to 50 percent, not {percent}")
    inlier_distribution = Distribution.of(
        points, ["trip_date"], measure
    ).without_outliers()
    bounds = inlier_distribution.quantiles(
        least=0.0, low=percent / 100, high=(100 - percent) / 100, most=1.0
    )
    with_bounds = points.join(measured(bounds), "trip_date")
    return with_bounds.where(col(measure).between(col("least"), col("most")))
