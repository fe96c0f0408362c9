"""Fleet-wide and per-vehicle places of interest: clusters, catchments and taxi stand sites."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from cabflow.functions import geo
from cabflow.functions.arrays import record
from cabflow.operators.dbscan import NOISE_CLUSTER, dbscan
from cabflow.operators.graphs import find_roots
from cabflow.operators.joins import measured
from cabflow.operators.kmeans import assign, centroids_to_literal, fit_centroids
from cabflow.operators.stored_trips import stays_with_centroid
from cabflow.plans.hotspots.zones import Density, explode_stays_by_hour
from cabflow.plans.indicators.flows import ride_cells
from cabflow.runtime import materialize


def label_stays(trips: DataFrame, density: Density) -> DataFrame:
    """Return one row per stay and hour it overlaps, with its DBSCAN ``role`` and ``cluster``."""
    keys = ["partition_month", "hour"]
    stay_cols = ["id", "trip_date", "trip_sequence", "lat", "lon"]
    points = explode_stays_by_hour(trips).select(*keys, *stay_cols)
    labels = dbscan(points, keys, *density).select(
        *keys, "lat", "lon", "role", "cluster"
    )
    labelled = points.join(measured(labels), [*keys, "lat", "lon"])
    return labelled.select(*keys, *stay_cols, "role", "cluster")


def vehicle_frequent_places(trips: DataFrame, density: Density) -> DataFrame:
    """Cluster each vehicle's stays and report the visit count and dwell time per cluster."""
    position_keys = ["id", "lat", "lon"]
    visits = materialize(
        stays_with_centroid(trips)
        .groupBy(*position_keys, "trip_date")
        .agg(count("*").alias("stays"), F.sum("total_time").alias("minutes"))
    )
    stay_count = col("stays")
    labels = dbscan(visits, ["id"], *density, weight=stay_count)
    return (
        visits.join(labels.where(col("cluster") != NOISE_CLUSTER), position_keys)
        .groupBy("id", "cluster")
        .agg(
            F.sum(stay_count).alias("stays"),
            count_distinct("trip_date").cast("int").alias("days"),
            F.sum("minutes").alias("minutes"),
            *(
                (F.sum(col(axis) * stay_count) / F.sum(stay_count)).alias(axis)
                for axis in ("lat", "lon")
            ),
        )
    )


def approx_standing_clusters(
    pings: DataFrame, density: Density, slack_metres: float
) -> DataFrame:
    """Cluster idling pings (stopped, engine on) at a radius from ``eps`` to ``eps + slack_metres``.

    Positions are snapped to a grid that changes no distance by more than half the slack, and the
    grid points are clustered with exact DBSCAN. The cost then scales with the area covered rather
    than the number of pings.
    """
    lat, lon = col("lat"), col("lon")
    is_idling = (col("speed") == 0) & (col("engine_acc") == 1)
    spacing = 0.99 * slack_metres / 2 / math.sqrt(2)
    x, y = ((cell + 0.5) * spacing for cell in geo.grid_cell(lat, lon, spacing))
    positions = materialize(
        pings.where(
            is_idling
            & geo.has_gps_fix(lat, lon)
            & geo.is_projectable_position(lat, lon)
        )
        .groupBy("lat", "lon")
        .agg(count("*").alias("pings"))
        .withColumn(
            "snapped",
            record(lat=geo.mercator_y_to_lat(y), lon=geo.mercator_x_to_lon(x)),
        )
    )
    grid_points = positions.groupBy("snapped").agg(F.sum("pings").alias("pings"))
    fleet_points = grid_points.select(lit(0).alias("fleet"), "snapped.*", "pings")
    radius = density.eps + slack_metres / 2
    labels = dbscan(fleet_points, ["fleet"], radius, density.min_samples, col("pings"))
    clusters = labels.select(
        struct(lat, lon).alias("snapped"), col("cluster").cast("bigint")
    )
    return positions.join(clusters, "snapped").drop("snapped")


def pickup_catchments(rides: DataFrame, cell_metres: float = 250) -> DataFrame:
    """Assign each grid cell with pickups to a local peak by hill climbing.

    A cell's parent is the cell with the most pickups among itself and its eight neighbours; ties
    go to the most south-westerly. Cells that reach the same peak form its catchment.
    """
    x = col("origin_x")
    y = col("origin_y")
    pickups = col("pickups")
    cells = (
        ride_cells(rides, cell_metres).groupBy(x, y).agg(count("*").alias("pickups"))
    )
    neighbourhood = array(
        *(record(x=x + dx, y=y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))
    )
    parents = materialize(
        cells.select(
            record(x=x, y=y).alias("cell"),
            pickups,
            explode(neighbourhood).alias("node"),
        )
        .groupBy("node")
        .agg(
            min_by("cell", struct(-pickups, "cell")).alias("parent"),
            F.max(when(col("cell") == col("node"), pickups)).alias("pickups"),
        )
        .where(pickups.isNotNull())
    )
    cells_with_peaks = find_roots(parents).join(parents, "node")
    totals = cells_with_peaks.groupBy("root").agg(
        F.sum(pickups).alias("catchment_pickups")
    )
    return (
        cells_with_peaks.join(totals, "root")
        .select("node.*", pickups, "root.*", "hops", "catchment_pickups")
        .toDF(
            "cell_x",
            "cell_y",
            "pickups",
            "peak_x",
            "peak_y",
            "hops",
            "catchment_pickups",
        )
    )


def plan_taxi_stands(
    rides: DataFrame, province: str, num_stands: int = 20
) -> DataFrame:
    """Choose taxi stand sites by running k-means on a province's pickups.

    Stands are numbered in (lat, lon) order, each with its pickup count and RMS pickup distance.
    """
    lat = col("origin_lat")
    lon = col("origin_lon")
    weight = col("weight")
    points = materialize(
        rides.where(
            (col("origin_province") == province) & geo.is_projectable_latitude(lat)
        )
        .groupBy(lat, lon)
        .agg(count("*").alias("weight"))
        .select(array(geo.mercator_y(lat), geo.mercator_x(lon)).alias("vector"), weight)
    )
    centroids = fit_centroids(points, num_stands, tolerance=40.0)
    centroid = centroids_to_literal(centroids)[col("centre")]
    points_by_stand = assign(points, centroids).groupBy("centre")
    return points_by_stand.agg(
        geo.mercator_y_to_lat(centroid[0]).alias("lat"),
        geo.mercator_x_to_lon(centroid[1]).alias("lon"),
        F.sum(weight).alias("pickups"),
        sqrt(F.sum(col("squared_distance") * weight) / F.sum(weight)).alias(
            "rms_metres"
        ),
    ).withColumnRenamed("centre", "stand")
