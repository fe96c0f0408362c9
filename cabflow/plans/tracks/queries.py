"""Entry points for the reports on a dataset's pings."""

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans.inputs import load_area_index, pings
from cabflow.plans.tracks import driving, places, points, quality, shared_ids, supply
from cabflow.runtime import entry_point


@entry_point
def vehicle_day_points(spark: SparkSession, dataset: str) -> DataFrame:
    """Clean the pings and number them in time order within each vehicle-day."""
    return points.vehicle_day_points(pings(spark, dataset))


@entry_point
def step_metrics(spark: SparkSession, dataset: str) -> DataFrame:
    """Measure distance, duration and speed between consecutive pings."""
    return points.step_metrics(pings(spark, dataset))


@entry_point
def vehicle_day_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each vehicle-day's first and last ping time, ping count, distance and centroid."""
    return points.vehicle_day_summary(pings(spark, dataset))


@entry_point
def remove_gps_spikes(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove single-point GPS outliers that would inflate distances and split stays."""
    return points.remove_gps_spikes(pings(spark, dataset))


@entry_point
def resample_tracks(spark: SparkSession, dataset: str) -> DataFrame:
    """Align all vehicles in time by interpolating their positions at whole minutes."""
    return points.resample_tracks(pings(spark, dataset))


@entry_point
def ping_quality_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report daily ping volume and data quality issues."""
    return quality.ping_quality_report(pings(spark, dataset))


@entry_point
def reporting_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """List the periods in which a tracker missed its reporting schedule."""
    return quality.reporting_gaps(pings(spark, dataset))


@entry_point
def shared_id_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect ids used by several vehicles at once, which makes their trips invalid."""
    return quality.shared_id_report(pings(spark, dataset))


@entry_point
def split_shared_tracks(spark: SparkSession, dataset: str) -> DataFrame:
    """Split the pings of shared ids into one plausible track per vehicle."""
    return shared_ids.split_shared_tracks(pings(spark, dataset))


@entry_point
def speeding_runs(spark: SparkSession, dataset: str) -> DataFrame:
    """List runs of sustained speeding above 80 km/h, for safety follow-up."""
    return driving.speeding_runs(pings(spark, dataset))


@entry_point
def engine_idling(spark: SparkSession, dataset: str) -> DataFrame:
    """Measure engine idle time per vehicle and day."""
    return driving.engine_idling(pings(spark, dataset))


@entry_point
def region_tag(spark: SparkSession, dataset: str) -> DataFrame:
    """Tag every ping with its sub-district, district and province."""
    return places.region_tag(pings(spark, dataset), load_area_index(spark, dataset))


@entry_point
def mercator_grid_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Count pings and vehicles per 500 m cell and hour of the day, as input to heat maps."""
    return places.mercator_grid_counts(pings(spark, dataset))


@entry_point
def district_visits(spark: SparkSession, dataset: str) -> DataFrame:
    """Convert each track into a sequence of district visits."""
    return places.district_visits(
        pings(spark, dataset), load_area_index(spark, dataset)
    )


@entry_point
def supply_and_demand(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare vacant taxis with pickups per district and hour, to find underserved areas."""
    return supply.supply_and_demand(
        pings(spark, dataset), load_area_index(spark, dataset)
    )


@entry_point
def nearest_vacant_taxi(spark: SparkSession, dataset: str) -> DataFrame:
    """Measure availability as the distance to the nearest other vacant taxi just before pickup."""
    return supply.nearest_vacant_taxi(pings(spark, dataset))
