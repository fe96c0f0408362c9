"""Structure of the ride graph: centrality, shortest travel times and communities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, xxhash64

from cabflow.functions.geo import cell_number, decode_cell_number
from cabflow.operators.communities import detect_communities
from cabflow.operators.graphs import pagerank, shortest_paths
from cabflow.operators.quantiles import Distribution
from cabflow.operators.stored_trips import RIDE_ENDS
from cabflow.plans.indicators import flows
from cabflow.runtime import materialize


def cell_flow_rank(rides: DataFrame, cell_metres: float = 500) -> DataFrame:
    """Return each grid cell's departure count, arrival count and PageRank in the ride graph."""
    source, target = (
        cell_number(col(f"{end}_x"), col(f"{end}_y")) for end in RIDE_ENDS
    )
    edges = materialize(
        flows.ride_cells(rides, cell_metres)
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )
    ranked = pagerank(edges)
    for end, count_column in (("source", "departures"), ("target", "arrivals")):
        totals = edges.groupBy(col(end).alias("node")).agg(
            F.sum("weight").alias(count_column)
        )
        ranked = ranked.join(totals, "node", "left")
    return ranked.select(
        *decode_cell_number(col("node")), "departures", "arrivals", "score"
    ).fillna(0)


def travel_time_reach(geocoded_rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Compute the shortest-path travel time in ``minutes`` between sub-districts.

    An edge requires ``min_rides`` rides and is weighted by their median time, ``direct_minutes``.
    """
    rides = geocoded_rides.where(
        _connects_sub_districts() & flows.has_plausible_duration()
    )
    duration_distribution = Distribution.of(
        rides, flows.ORIGIN + flows.DESTINATION, "total_time"
    )
    edges = materialize(
        duration_distribution.quantiles(length=0.5)
        .where(col("size") >= min_rides)
        .withColumns(
            {"source": _node_id(flows.ORIGIN), "target": _node_id(flows.DESTINATION)}
        )
    )
    direct_times = edges.select(
        "source", "target", col("length").alias("direct_minutes")
    )
    return (
        shortest_paths(edges)
        .withColumnRenamed("length", "minutes")
        .join(direct_times, ["source", "target"], "left")
        .join(edges.select("source", *flows.ORIGIN).distinct(), "source")
        .join(edges.select("target", *flows.DESTINATION).distinct(), "target")
        .select(*flows.ORIGIN, *flows.DESTINATION, "minutes", "direct_minutes")
    )


def flow_communities(rides: DataFrame) -> DataFrame:
    """Group sub-districts into zones by community detection, numbered by descending traffic."""
    edges = materialize(
        rides.where(_connects_sub_districts())
        .groupBy(*flows.ORIGIN, *flows.DESTINATION)
        .agg(count("*").alias("weight"))
        .withColumns({"a": _node_id(flows.ORIGIN), "b": _node_id(flows.DESTINATION)})
    )
    node_areas = edges.select("a", *flows.ORIGIN).union(
        edges.select("b", *flows.DESTINATION)
    )
    nodes = detect_communities(edges).withColumnRenamed("zone", "label")
    # A single partition is safe: there are fewer zones than sub-districts at any ride volume.
    traffic_window = Window.partitionBy(lit(0)).orderBy(desc("traffic"), "label")
    zone_ids = (
        nodes.groupBy("label")
        .agg(F.sum("degree").alias("traffic"))
        .withColumn("zone", (row_number().over(traffic_window) - 1).cast("bigint"))
    )
    area_zones = nodes.join(
        node_areas.distinct().toDF("node", *flows.AREA_LEVELS), "node"
    ).join(zone_ids, "label")
    return area_zones.select(*flows.AREA_LEVELS, col("degree").alias("rides"), "zone")


def _connects_sub_districts() -> Column:
    has_sub_districts = (col("origin_sub_district") != "") & (
        col("destination_sub_district") != ""
    )
    return has_sub_districts & flows.crosses_areas()


def _node_id(area_columns: list[str]) -> Column:
    # Even with a million sub-districts, the chance of a 64-bit hash collision is below 1e-7.
    return xxhash64(*area_columns)
