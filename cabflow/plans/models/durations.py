"""Predict a ride's duration from its origin, destination and departure time.

Duration is roughly distance times a pace that depends on the hour, so its logarithm is fitted by
least squares. The fit takes a single pass over the rides and does not depend on row order.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    transform,
    weekday,
    when,
)

from cabflow.functions.arrays import record
from cabflow.functions.clock import HOURS_PER_DAY, parse_hour
from cabflow.functions.geo import haversine_metres
from cabflow.operators.quantiles import Distribution
from cabflow.operators.stored_trips import RIDE_ENDS, rides_with_endpoints
from cabflow.plans.indicators.flows import has_plausible_duration
from cabflow.plans.models.holdout import get_latest_week, split_train_test, write_report
from cabflow.runtime import materialize

# Down-weight rides with implausible speeds, so a model can still be fitted if there are no others.
_IMPLAUSIBLE_WEIGHT = 1e-3
_MAX_DURATION_MINUTES = 24 * 60


def fit_durations(rides: DataFrame) -> LinearRegressionModel:
    """Fit a log-duration regression on rides with origin and destination coordinates."""
    weight = when(has_plausible_duration(), 1.0).otherwise(_IMPLAUSIBLE_WEIGHT)
    train_df = rides.withColumns(
        {"features": _feature_vector(), "label": log1p("total_time"), "weight": weight}
    )
    return LinearRegression(weightCol="weight", regParam=1e-4, solver="normal").fit(
        train_df
    )


def score_durations(model: LinearRegressionModel, rides: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, clamped between zero and 24 hours."""
    scored = model.transform(rides.withColumn("features", _feature_vector()))
    log_minutes = greatest(
        least("prediction", lit(math.log1p(_MAX_DURATION_MINUTES))), lit(0.0)
    )
    return scored.select(*rides.columns, expm1(log_minutes).alias("predicted_minutes"))


def predict_trip_duration(trips: DataFrame, folder: str) -> DataFrame:
    """Train on all but the latest week, save the model to ``folder``, and score that week.

    The report compares the median absolute error with a baseline that predicts the training median.
    """
    spark = trips.sparkSession
    ride_keys = ["id", "trip_date", "trip_sequence"]
    rides = materialize(rides_with_endpoints(trips).drop("point_list"))
    train_df, test_df = split_train_test(rides, get_latest_week(trips))
    train_medians = _compute_medians(train_df, minutes=col("total_time"))
    if train_medians:
        fit_durations(train_df).save(f"{folder}/model")
        scored = score_durations(LinearRegressionModel.load(f"{folder}/model"), test_df)
        metrics = _compute_medians(
            scored,
            median_error=F.abs(col("total_time") - col("predicted_minutes")),
            baseline_median_error=F.abs(col("total_time") - train_medians["minutes"]),
        )
        write_report(spark, folder, metrics)
    else:
        scored = test_df.withColumn("predicted_minutes", lit(None).cast("double"))
    return scored.select(
        *ride_keys, col("total_time").alias("actual_minutes"), "predicted_minutes"
    )


def _feature_vector() -> Column:
    start, end = (record(lat=col(f"{e}_lat"), lon=col(f"{e}_lon")) for e in RIDE_ENDS)
    corner = record(lat=col("origin_lat"), lon=col("destination_lon"))
    log_haversine = log1p(haversine_metres(start, end) / 1000)
    log_manhattan = log1p(
        (haversine_metres(start, corner) + haversine_metres(corner, end)) / 1000
    )
    hour = parse_hour(col("start_time"))
    is_weekend = weekday("trip_date") >= 5
    slot = hour + is_weekend.cast("int") * HOURS_PER_DAY
    one_hot_slot = transform(
        sequence(lit(0), lit(2 * HOURS_PER_DAY - 1)), lambda n: n == slot
    )
    distances = array(log_haversine, log_haversine * log_haversine, log_manhattan)
    return array_to_vector(concat(distances, one_hot_slot.cast("array<double>")))


def _compute_medians(df: DataFrame, **measures: Column) -> dict[str, float]:
    values = df.unpivot(
        [], [value.alias(name) for name, value in measures.items()], "name", "value"
    )
    medians = Distribution.of(values, ["name"], "value").quantiles(median=0.5)
    return dict(medians.select("name", "median").collect())
