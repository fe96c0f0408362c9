"""Predict a ride's most likely destination districts from its pickup location and time.

The model is naive Bayes stored as a table. A destination's prior (its overall share of rides) is
multiplied by its *lift* in each pickup context: the ratio of its share in that context to its
overall share. Lifts are shrunk towards 1 where data is sparse.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    to_json,
    when,
)

from cabflow.operators.joins import measured
from cabflow.plans.models.holdout import get_latest_week, split_train_test, write_report

_GLOBAL_CONTEXT = "overall"

# Prior weight, as a pseudo-count of rides, for smoothing each context towards the overall shares.
_PRIOR_RIDES = 100


def destination_label() -> Column:
    """Return the destination's province and district, joined by a slash."""
    return concat_ws("/", "destination_province", "destination_district")


def fit_destinations(rides: DataFrame) -> DataFrame:
    """Compute the ``evidence`` for each observed pair of ``context`` and ``label``.

    Evidence is a log weight, relative to a label never observed in that context. Unseen labels
    therefore need no row, and evidence can be summed across a pickup's contexts.
    """
    counts = (
        rides.select(
            explode(_context_features()).alias("context"),
            destination_label().alias("label"),
        )
        .groupBy("context", "label")
        .count()
    )
    is_global = col("context") == _GLOBAL_CONTEXT
    count = col("count")
    context_share = count / F.sum(count).over(Window.partitionBy("context"))
    prior = F.max(when(is_global, col("share_here"))).over(Window.partitionBy("label"))
    evidence = when(is_global, log(prior)).otherwise(
        log1p(count / (_PRIOR_RIDES * prior))
    )
    return counts.withColumn("share_here", context_share).select(
        "context", "label", evidence.alias("evidence")
    )


def score_destinations(model: DataFrame, rides: DataFrame, top_k: int = 3) -> DataFrame:
    """Add ``predicted``, the top-k labels in order. Each distinct context set is ranked once."""
    pickups = rides.withColumn("contexts", _context_features())
    ranked_labels = sort_array(collect_list(struct(-F.round("total", 9), "label")))[
        "label"
    ]
    rankings = (
        pickups.select("contexts")
        .distinct()
        .withColumn("context", explode("contexts"))
        .join(model, "context")
        .groupBy("contexts", "label")
        .agg(F.sum("evidence").alias("total"))
        .groupBy("contexts")
        .agg(F.slice(ranked_labels, 1, top_k).alias("predicted"))
    )
    predicted = coalesce("predicted", array()).alias("predicted")
    return pickups.join(measured(rankings), "contexts", "left").select(
        *rides.columns, predicted
    )


def predict_destination(rides: DataFrame, folder: str, top_k: int = 3) -> DataFrame:
    """Train on all but the latest week, save the model to ``folder``, and score that week.

    The report compares the hit rate with a baseline of the most frequent destinations.
    """
    spark = rides.sparkSession
    train_df, test_df = split_train_test(rides, get_latest_week(rides))
    fit_destinations(train_df).write.parquet(f"{folder}/model")
    model = spark.read.parquet(f"{folder}/model")
    scored = score_destinations(model, test_df, top_k).select(
        "id",
        "trip_date",
        "trip_sequence",
        destination_label().alias("actual"),
        "predicted",
    )

    priors = model.where(col("context") == _GLOBAL_CONTEXT).orderBy(
        desc("evidence"), "label"
    )
    hits = {
        "hit_rate": array_contains("predicted", col("actual")),
        "baseline_hit_rate": col("actual").isin(
            *(row.label for row in priors.take(top_k))
        ),
    }
    metrics = scored.agg(
        *(avg(hit.cast("int")).alias(name) for name, hit in hits.items())
    )
    write_report(spark, folder, metrics.first().asDict())
    return scored


def _context_features() -> Column:
    origin = to_json(struct("origin_province", "origin_district"))
    return array(lit(_GLOBAL_CONTEXT), origin, to_json(struct("origin_hour")))
