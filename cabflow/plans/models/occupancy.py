"""Classify moves as occupied or vacant from driving patterns, for taxis with a faulty hire light.

Occupied taxis tend to drive faster and more directly, while vacant ones cruise, turn back and
pause. A logistic regression is fitted on such features of each move's trajectory.
"""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    element_at,
    least,
    lit,
    log1p,
    sin,
    sort_array,
)

from cabflow.functions.arrays import evaluate_once, sorted_quantile
from cabflow.functions.clock import SECONDS_PER_DAY, parse_second_of_day
from cabflow.functions.kinematics import MAX_PLAUSIBLE_KMH, distance_km
from cabflow.operators.stored_trips import is_usable_move, with_step_speeds
from cabflow.plans.models.holdout import get_latest_week, split_train_test, write_report
from cabflow.runtime import materialize

_MOVE_COLUMNS = ["id", "trip_date", "trip_sequence", "passenger"]

# Frequencies, in cycles per day, of the Fourier terms that let the model capture rush hours.
_DAILY_HARMONICS = (1, 2, 3)

# Effectively unlimited iterations, so only the convergence tolerance stops the fit.
_NO_LIMIT = 2**31 - 1


def driving_features(trips: DataFrame) -> DataFrame:
    """Build a ``features`` vector of driving behaviour for each parseable, usable move."""
    displacement_km = distance_km(element_at("points", 1), element_at("points", -1))
    directness = least(displacement_km / (col("total_distance") + 0.01), lit(1.0))
    magnitudes = [
        col("total_distance"),
        col("total_time"),
        col("overall_speed"),
        displacement_km,
        element_at("step_speeds", 1),
        element_at("step_speeds", -1),
        *(sorted_quantile(col("speeds"), q) for q in (0.0, 0.25, 0.5, 0.75, 1.0)),
    ]
    angle = parse_second_of_day(col("start_time")) * (2 * math.pi / SECONDS_PER_DAY)
    features = array(
        directness,
        directness * directness,
        (col("overall_speed") > MAX_PLAUSIBLE_KMH).cast("double"),
        *(log1p(F.abs(magnitude)) for magnitude in magnitudes),
        *(
            trig_fn(angle * harmonic)
            for harmonic in _DAILY_HARMONICS
            for trig_fn in (sin, cos)
        ),
    )
    return (
        with_step_speeds(trips.where(is_usable_move()))
        .withColumn("speeds", evaluate_once(sort_array("step_speeds")))
        .select(*_MOVE_COLUMNS, array_to_vector(features).alias("features"))
    )


def score_occupancy(model: LogisticRegressionModel, moves: DataFrame) -> DataFrame:
    """Predict the ``busy_probability`` of each row of :func:`driving_features`."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(moves).select(
        *_MOVE_COLUMNS, probability.alias("busy_probability")
    )


def infer_occupancy(trips: DataFrame, folder: str) -> DataFrame:
    """Train on all but the latest week, save the model to ``folder``, and score that week.

    The report contains the area under the ROC curve and the number of training iterations. If the
    training set lacks either class, nothing is saved and the probabilities are null.
    """
    train_df, test_df = split_train_test(
        materialize(driving_features(trips)), get_latest_week(trips)
    )
    if train_df.select("passenger").distinct().count() < 2:
        return test_df.select(
            *_MOVE_COLUMNS, lit(None).cast("double").alias("busy_probability")
        )

    estimator = LogisticRegression(
        labelCol="passenger", regParam=1e-3, maxIter=_NO_LIMIT, tol=1e-4
    )
    model = estimator.fit(train_df)
    model.save(f"{folder}/model")
    scored = score_occupancy(LogisticRegressionModel.load(f"{folder}/model"), test_df)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="busy_probability", labelCol="passenger", numBins=0
    )
    metrics = {
        "area_under_roc": evaluator.evaluate(scored),
        "iterations": model.summary.totalIterations,
    }
    write_report(trips.sparkSession, folder, metrics)
    return scored
