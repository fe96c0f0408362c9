"""Entry points for the network analyses of a dataset's archives."""

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators.stored_trips import rides_with_areas
from cabflow.plans.inputs import load_area_index, rides, trips
from cabflow.plans.network import routes, structure
from cabflow.runtime import entry_point


@entry_point
def cell_flow_rank(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank 500 m grid cells by their PageRank in the ride graph."""
    return structure.cell_flow_rank(rides(spark, dataset))


@entry_point
def travel_time_reach(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the shortest travel time between all sub-districts, to measure accessibility."""
    geocoded_rides = rides_with_areas(
        trips(spark, dataset, spread=True), load_area_index(spark, dataset)
    )
    return structure.travel_time_reach(geocoded_rides)


@entry_point
def flow_communities(spark: SparkSession, dataset: str) -> DataFrame:
    """Group sub-districts into service zones using community detection on ride flows."""
    return structure.flow_communities(rides(spark, dataset))


@entry_point
def common_routes(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster moves into common routes and select a representative move for each route."""
    return routes.common_routes(trips(spark, dataset, spread=True))
