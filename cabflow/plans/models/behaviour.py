"""Cluster taxis by working hours and detect anomalous vehicle-days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    sqrt,
    transform,
    try_divide,
    when,
)

from cabflow.functions.arrays import array_sum, record
from cabflow.functions.clock import HOURS_PER_DAY
from cabflow.functions.kinematics import MAX_PLAUSIBLE_KMH
from cabflow.operators.kmeans import assign, fit_centroids
from cabflow.operators.quantiles import Distribution
from cabflow.operators.stored_trips import is_move, is_stay
from cabflow.operators.tracks import VEHICLE_DAY_KEYS
from cabflow.runtime import materialize

# Features used to score a vehicle-day, each mapped to its minimum scale in log1p units. The
# minimum avoids inflated deviations for fleets in which the feature barely varies.
DAY_FEATURES = {
    "moves": 0.1,
    "driven_km": 0.1,
    "driving_minutes": 0.1,
    "standing_minutes": 0.1,
    "driving_speed": 0.1,
    "points_per_move": 0.1,
    "busy_share": 0.05,
    "implausible_share": 0.05,
}


def vehicle_work_patterns(
    rides: DataFrame, folder: str, segments: int = 4, min_rides: int = 20
) -> DataFrame:
    """Cluster taxis with k-means on ``profile``, their share of pickups in each hour of the day.

    The mean profile of each ``segment`` is written to ``<folder>/segments``.
    """
    hours = range(HOURS_PER_DAY)
    shares = (count_if(col("origin_hour") == hour) / count("*") for hour in hours)
    vehicles = materialize(
        rides.groupBy("id")
        .agg(count("*").alias("rides"), array(*shares).alias("vector"))
        .where(col("rides") >= min_rides)
    )
    equally_weighted = vehicles.withColumn("weight", lit(1))
    centroids = fit_centroids(equally_weighted, segments, tolerance=1e-6)
    segmented = (
        assign(vehicles, centroids)
        .select("id", "rides", "vector", "centre")
        .toDF("id", "rides", "profile", "segment")
    )
    mean = array(*(avg(col("profile")[hour]) for hour in hours))
    means = segmented.groupBy("segment").agg(
        count("*").alias("vehicles"), mean.alias("profile")
    )
    means.write.parquet(f"{folder}/segments")
    return segmented


def compute_day_features(trips: DataFrame) -> DataFrame:
    """Compute the :data:`DAY_FEATURES` of each vehicle-day, dropping duplicates from reruns.

    Ratios are null on a day without driving.
    """
    move_columns = {name: when(is_move(), col(name)) for name in trips.columns}
    km, minutes = (
        F.sum(move_columns[name]) for name in ("total_distance", "total_time")
    )
    features = {
        "moves": count_if(is_move()),
        "driven_km": coalesce(km, lit(0)),
        "driving_minutes": coalesce(minutes, lit(0)),
        "standing_minutes": F.sum(when(is_stay(), col("total_time")).otherwise(0)),
        "driving_speed": try_divide(km * 60, minutes),
        "points_per_move": avg(move_columns["total_points"]),
        "busy_share": try_divide(
            F.sum(move_columns["total_distance"] * col("passenger")), km
        ),
        "implausible_share": avg(
            (move_columns["overall_speed"] > MAX_PLAUSIBLE_KMH).cast("int")
        ),
    }
    episodes = trips.drop("trip_sequence", "point_list").distinct()
    return episodes.groupBy(*VEHICLE_DAY_KEYS).agg(
        *(
            F.round(features[name].cast("double"), 4).alias(name)
            for name in DAY_FEATURES
        )
    )


def fit_daily_baseline(day_features: DataFrame) -> DataFrame:
    """Compute the fleet's p10, median and p90 of each feature from :func:`compute_day_features`."""
    values = day_features.unpivot([], list(DAY_FEATURES), "trait", "value")
    return Distribution.of(values, ["trait"], "value").quantiles(
        low=0.1, usual=0.5, high=0.9
    )


def score_days(
    model: DataFrame, day_features: DataFrame, threshold: float
) -> DataFrame:
    """Add each day's anomaly ``score``, top contributor (``main_reason``) and ``is_unusual`` flag.

    A feature's deviation is its log-scale distance from the median, divided by the distance from
    the median to the baseline quantile on that side. The score is the L2 norm of the deviations.
    """
    deviations = [record(size=0.0, reason=lit(None).cast("string"))]
    for baseline in model.collect():
        low, median, high = (
            log1p(lit(baseline[name])) for name in ("low", "usual", "high")
        )
        offset = coalesce(log1p(baseline.trait) - median, lit(0.0))
        scale = when(offset > 0, high - median).otherwise(median - low)
        deviation = F.abs(offset) / greatest(scale, lit(DAY_FEATURES[baseline.trait]))
        reason = when(offset > 0, f"high {baseline.trait}").when(
            offset < 0, f"low {baseline.trait}"
        )
        deviations.append(record(size=deviation, reason=reason))

    score = sqrt(array_sum(transform("surprises.size", lambda x: x * x)))
    return (
        day_features.withColumn("surprises", array(*deviations))
        .withColumns({"score": score, "main_reason": array_max("surprises")["reason"]})
        .withColumn("is_unusual", col("score") > threshold)
        .drop("surprises")
    )


def unusual_vehicle_days(
    trips: DataFrame, folder: str, threshold: float = 6.0
) -> DataFrame:
    """Fit the fleet's baseline, save it to ``folder``, and score every vehicle-day against it."""
    day_features = materialize(compute_day_features(trips))
    fit_daily_baseline(day_features).write.parquet(f"{folder}/model")
    return score_days(
        trips.sparkSession.read.parquet(f"{folder}/model"), day_features, threshold
    )
