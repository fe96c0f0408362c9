"""Forecast hourly pickups per district.

The forecast is a district's mean pickups for an hour of the day, multiplied by a weekday factor for
that hour estimated across all districts. Both factors are shrunk towards the overall pattern where
data is sparse. The model is a table of 168 expected values per district.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    explode,
    lit,
    posexplode,
    sequence,
    sqrt,
)

from cabflow.dates import DateRange
from cabflow.functions.clock import HOURS_PER_DAY, WEEKDAYS, all_hours
from cabflow.plans.models.holdout import get_latest_week, split_train_test, write_report
from cabflow.runtime import materialize

_DISTRICT_KEYS = ["province", "district"]

# Prior weight, as a pseudo-count of rides, for smoothing the district and weekday estimates.
_PRIOR_RIDES = 24


def hourly_pickups(rides: DataFrame) -> DataFrame:
    """Count ``pickups`` per district, date and hour, omitting combinations with none."""
    columns = ["origin_province", "origin_district", "trip_date", "origin_hour"]
    counts = rides.where(col("origin_province") != "").groupBy(*columns).count()
    return counts.toDF(*_DISTRICT_KEYS, "trip_date", "hour", "pickups")


def fit_demand(history: DataFrame) -> DataFrame:
    """Estimate ``expected`` pickups per district, ``weekday`` and hour from :func:`hourly_pickups`.

    ``flat`` is the baseline forecast: the district's mean over all hours.
    """
    history = history.withColumn("weekday", F.weekday("trip_date"))
    date_counts = dict(
        history.groupBy("weekday").agg(count_distinct("trip_date")).collect()
    )
    dates_by_weekday = [date_counts.get(weekday, 0) for weekday in range(len(WEEKDAYS))]
    num_dates = max(sum(dates_by_weekday), 1)
    slot_keys = [*_DISTRICT_KEYS, "weekday", "hour"]
    weekly_grid = (
        history.select(*_DISTRICT_KEYS)
        .distinct()
        .select("*", posexplode(lit(dates_by_weekday)).alias("weekday", "dates"))
        .withColumn("hour", explode(all_hours()))
        .join(
            history.groupBy(*slot_keys).agg(F.sum("pickups").alias("pickups")),
            slot_keys,
            "left",
        )
        .fillna(0)
    )

    def sum_over(*keys: str) -> Column:
        return F.sum("pickups").over(Window.partitionBy(*keys))

    grand_total = history.agg(F.sum("pickups")).first()[0] or 1
    district_total = sum_over(*_DISTRICT_KEYS)
    prior = _PRIOR_RIDES * sum_over("hour") / grand_total
    hour_share = (sum_over(*_DISTRICT_KEYS, "hour") + prior) / (
        district_total + _PRIOR_RIDES
    )
    expected_total = sum_over("hour") * col("dates") / num_dates
    weekday_factor = (sum_over("weekday", "hour") + _PRIOR_RIDES) / (
        expected_total + _PRIOR_RIDES
    )
    return weekly_grid.select(
        *slot_keys,
        (district_total / num_dates * hour_share * weekday_factor).alias("expected"),
        (district_total / num_dates / HOURS_PER_DAY).alias("flat"),
    )


def score_demand(model: DataFrame, days: DateRange) -> DataFrame:
    """Expand the weekly model into a forecast for each ``trip_date`` in the range."""
    dates = sequence(lit(days.first), lit(days.last))
    matching_dates = F.filter(dates, lambda day: F.weekday(day) == col("weekday"))
    return model.withColumn("trip_date", explode(matching_dates))


def forecast_pickups(rides: DataFrame, folder: str) -> DataFrame:
    """Train on all but the latest week, save the model to ``folder``, and forecast that week.

    The report compares the root mean squared error with that of a flat baseline forecast.
    """
    spark = rides.sparkSession
    test_week = get_latest_week(rides)
    join_keys = [*_DISTRICT_KEYS, "trip_date", "hour"]
    history, actual = split_train_test(materialize(hourly_pickups(rides)), test_week)
    fit_demand(history).write.parquet(f"{folder}/model")
    forecast = score_demand(spark.read.parquet(f"{folder}/model"), test_week)
    scored = forecast.join(actual, join_keys, "left").fillna({"pickups": 0})

    forecast_columns = {"rms_error": "expected", "baseline_rms_error": "flat"}
    squared_errors = {
        name: (col("pickups") - col(column)) ** 2
        for name, column in forecast_columns.items()
    }
    metrics = scored.agg(
        *(sqrt(avg(error)).alias(name) for name, error in squared_errors.items())
    )
    write_report(spark, folder, metrics.first().asDict())
    return scored.select(*join_keys, "pickups", "expected").toDF(
        *join_keys, "actual_pickups", "predicted_pickups"
    )
