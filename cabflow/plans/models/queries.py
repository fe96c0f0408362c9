"""Entry points that train models on a dataset's archives.

Each saves its model to the given folder, or to a new one under the cluster's shared folder. A
folder that already contains a model is rejected, so training never overwrites a model in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans.inputs import rides, trips
from cabflow.plans.models import behaviour, demand, destinations, durations, occupancy
from cabflow.runtime import entry_point, new_output_path


@entry_point
def predict_trip_duration(
    spark: SparkSession, dataset: str, folder: str | None = None
) -> DataFrame:
    """Predict the latest week's ride durations from origin, destination and departure time."""
    folder = folder or new_output_path(spark, "durations")
    return durations.predict_trip_duration(trips(spark, dataset), folder)


@entry_point
def infer_occupancy(
    spark: SparkSession, dataset: str, folder: str | None = None
) -> DataFrame:
    """Classify the latest week's moves as occupied or vacant based on driving behaviour."""
    folder = folder or new_output_path(spark, "occupancy")
    return occupancy.infer_occupancy(trips(spark, dataset, spread=True), folder)


@entry_point
def forecast_pickups(
    spark: SparkSession, dataset: str, folder: str | None = None
) -> DataFrame:
    """Forecast the latest week's hourly pickups for every district."""
    return demand.forecast_pickups(
        rides(spark, dataset), folder or new_output_path(spark, "demand")
    )


@entry_point
def predict_destination(
    spark: SparkSession, dataset: str, folder: str | None = None
) -> DataFrame:
    """Predict the top three destination districts for each ride in the latest week."""
    folder = folder or new_output_path(spark, "destinations")
    return destinations.predict_destination(rides(spark, dataset), folder)


@entry_point
def vehicle_work_patterns(
    spark: SparkSession, dataset: str, folder: str | None = None
) -> DataFrame:
    """Cluster taxis into four segments by the hours in which they pick up passengers."""
    folder = folder or new_output_path(spark, "work-patterns")
    return behaviour.vehicle_work_patterns(rides(spark, dataset), folder)


@entry_point
def unusual_vehicle_days(
    spark: SparkSession, dataset: str, folder: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each vehicle-day to detect faulty trackers or misuse."""
    folder = folder or new_output_path(spark, "normal-days")
    return behaviour.unusual_vehicle_days(trips(spark, dataset), folder)
