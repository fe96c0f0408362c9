"""Cluster moves with similar paths into routes using locality-sensitive hashing (LSH).

Each move is resampled to a few waypoints at equal fractions of its length, so speed and stops have
no effect. Moves whose waypoints all fall into the same grid cells share a bucket, and shorter moves
use finer cells. A cell boundary can separate two nearby paths, so each move is hashed on several
shifted grids and assigned to its largest bucket. A move that ends up as a singleton there joins the
route of a move with which it shares another bucket. No pairwise comparisons are needed.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cabflow.functions.arrays import array_sum, evaluate_once, array_max_abs
from cabflow.functions.geo import is_projectable_position
from cabflow.operators import outlines
from cabflow.operators.joins import measured
from cabflow.operators.stored_trips import is_move, with_points
from cabflow.plans.indicators.flows import has_plausible_duration
from cabflow.runtime import store_in_outer_scope, materialize, store, working_data

ON_ROUTE = "on route"
ALONE = "alone"
OFF_MAP = "off the map"
IMPLAUSIBLE = "implausible time"

_MOVE_COLUMNS = [
    "id",
    "trip_date",
    "start_time",
    "total_distance",
    "total_time",
    "points",
]
_WAYPOINT_FRACTIONS = [0.0, 0.25, 0.5, 0.75, 1.0]
_NUM_COORDINATES = 2 * len(_WAYPOINT_FRACTIONS)
_NUM_GRIDS = 12

# Cells should not be smaller than the GPS position error.
_MIN_CELL_METRES = 30


def assign_routes(trips: DataFrame, cell_metres: float = 600) -> DataFrame:
    """Return deduplicated, parseable moves with their ``copies``, ``route_id`` and ``status``.

    ``route_id`` is null unless the status is :data:`ON_ROUTE`. A move is :data:`ALONE` only if it
    shares no bucket with any other move.

    Args:
        cell_metres: the maximum cell width. Cells are also capped at about half the move's length.
    """
    points = col("points")
    is_projectable = is_projectable_position(
        array_max_abs(points["lat"]), array_max_abs(points["lon"])
    )
    status = (
        when(~is_projectable, OFF_MAP)
        .when(~has_plausible_duration(), IMPLAUSIBLE)
        .alias("status")
    )
    grouped_moves = with_points(trips.where(is_move())).groupBy(*_MOVE_COLUMNS, status)
    distinct_moves = grouped_moves.agg(count("*").alias("copies"))
    moves_with_waypoints = (
        distinct_moves.where("status IS NULL")
        .withColumn(
            "waypoints", evaluate_once(outlines.waypoints(points, _WAYPOINT_FRACTIONS))
        )
        .unionByName(
            distinct_moves.where("status IS NOT NULL"), allowMissingColumns=True
        )
        .withColumn("shape", xxhash64("points", "total_distance", "status"))
    )
    with working_data():
        moves = materialize(moves_with_waypoints)
        routes = _assign_route_ids(
            _compute_lsh_buckets(moves.where("status IS NULL"), cell_metres)
        )
        match_status = when(isnull("route_id"), ALONE).otherwise(ON_ROUTE)
        return store_in_outer_scope(
            moves.join(routes, "shape", "left")
            .withColumn("status", coalesce("status", match_status))
            .select(*_MOVE_COLUMNS, "copies", "waypoints", "route_id", "status")
        )


def describe_routes(assigned_moves: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`assign_routes` to one row per route.

    The representative is the move closest to the route's centroid (its mean waypoints), given by
    ``id``, ``trip_date``, ``start_time`` and ``points``. ``spread_metres`` is the root mean square
    distance of all members' waypoints from the centroid.
    """
    members = assigned_moves.where(col("route_id").isNotNull())
    waypoints = col("waypoints")
    routes = members.groupBy("route_id").agg(
        count("*").alias("moves"),
        count_distinct("id").alias("vehicles"),
        avg("total_distance").alias("mean_km"),
        avg("total_time").alias("mean_minutes"),
        array(*(avg(waypoints[i]) for i in range(_NUM_COORDINATES))).alias(
            "mean_waypoints"
        ),
    )
    routes = measured(routes)

    squared_distance = array_sum(
        zip_with(waypoints, "mean_waypoints", lambda a, b: (a - b) * (a - b))
    )
    centroid_distance = sqrt(squared_distance / len(_WAYPOINT_FRACTIONS))
    # Round so that both members of a two-move route tie exactly and the choice is deterministic.
    candidate = struct(F.round("offset", 3), "id", "trip_date", "start_time", "points")
    spread = sqrt(avg(F.pow("offset", 2)))
    representatives = (
        members.join(routes.select("route_id", "mean_waypoints"), "route_id")
        .withColumn("offset", centroid_distance)
        .groupBy("route_id")
        .agg(spread.alias("spread_metres"), F.min(candidate).alias("best"))
    )
    summary_columns = [
        "route_id",
        "moves",
        "vehicles",
        "mean_km",
        "mean_minutes",
        "spread_metres",
    ]
    representative_columns = [
        "best.id",
        "best.trip_date",
        "best.start_time",
        "best.points",
    ]
    return representatives.join(routes, "route_id").select(
        *summary_columns, *representative_columns
    )


def common_routes(trips: DataFrame) -> DataFrame:
    """Return each move from :func:`assign_routes`, joined with its route's metrics.

    ``route_points``, the geometry to draw, is set only where ``is_representative`` is true.
    """
    assigned_moves = assign_routes(trips)
    move_key = xxhash64("id", "trip_date", "start_time", "points")
    metric_columns = ("moves", "vehicles", "mean_km", "mean_minutes", "spread_metres")
    route_stats = describe_routes(assigned_moves).withColumn("representative", move_key)
    routes = measured(
        route_stats.select("route_id", "representative", "points", *metric_columns)
    )
    # Only representatives output their points, so take them from the route side of the join.
    moves = assigned_moves.withColumn("move", move_key).drop("points")
    is_representative = col("representative").eqNullSafe(col("move"))
    return moves.join(routes, "route_id", "left").select(
        *_MOVE_COLUMNS[:-1],
        "copies",
        "status",
        "route_id",
        *(col(name).alias(f"route_{name}") for name in metric_columns),
        is_representative.alias("is_representative"),
        when(is_representative, col("points")).alias("route_points"),
    )


def _compute_lsh_buckets(moves: DataFrame, cell_metres: float) -> DataFrame:
    """Return each ``shape`` with its count of ``moves`` and its LSH ``buckets``, one per grid."""
    rng = random.Random(0)
    grids = [
        [rng.random() for _ in range(_NUM_COORDINATES + 1)] for _ in range(_NUM_GRIDS)
    ]
    half_length = greatest(col("total_distance") * 500, lit(1))
    widths, buckets = {}, []
    for grid_index, (scale_offset, *shifts) in enumerate(grids):
        # Widths are quantized on a log2 scale, offset so each grid doubles at different lengths.
        quantized_width, width_column = (
            F.pow(2, F.round(log2(half_length) + scale_offset) - scale_offset),
            f"width_{grid_index}",
        )
        widths[width_column] = least(
            greatest(quantized_width, lit(_MIN_CELL_METRES)), lit(cell_metres)
        )
        cells = (
            floor(col("waypoints")[i] / col(width_column) + shift)
            for i, shift in enumerate(shifts)
        )
        buckets.append(xxhash64(lit(scale_offset), width_column, *cells))
    hashed = moves.withColumns(widths).select("shape", array(*buckets).alias("buckets"))
    return (
        hashed.repartition("shape")
        .groupBy("shape", "buckets")
        .agg(count("*").alias("moves"))
    )


def _assign_route_ids(shapes: DataFrame) -> DataFrame:
    """Assign a ``route_id`` to each ``shape`` that shares a bucket with another move.

    Each shape stays a single row and is exploded only to join or aggregate by bucket.
    """

    def find_multi_move_groups(df: DataFrame, key: str) -> DataFrame:
        return measured(
            df.groupBy(key).agg(F.sum("moves").alias("size")).where("size > 1")
        )

    def explode_buckets(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(explode("buckets").alias("bucket"), *columns)

    def max_by_size(key: str) -> Column:
        return F.max(struct("size", col(key).alias("route_id"))).alias("best")

    shapes = store(shapes)
    routes = shapes.limit(0).select("shape", col("shape").alias("route_id"))
    while True:
        bucket_members = explode_buckets(shapes, "shape", "moves")
        if (
            shared_buckets := find_multi_move_groups(bucket_members, "bucket")
        ).isEmpty():
            return routes
        assignments = store(
            bucket_members.join(shared_buckets, "bucket")
            .repartition("shape")
            .groupBy("shape", "moves")
            .agg(collect_list("bucket").alias("buckets"), max_by_size("bucket"))
            .select("shape", "moves", "buckets", "best.route_id")
        )
        with_route_size = store(
            assignments.join(
                find_multi_move_groups(assignments, "route_id"), "route_id", "left"
            )
        )
        clustered = with_route_size.where("size IS NOT NULL")
        singletons = with_route_size.where("size IS NULL")
        best_route_by_bucket = (
            explode_buckets(clustered, "size", "route_id")
            .groupBy("bucket")
            .agg(max_by_size("route_id"))
        )
        candidates = (
            explode_buckets(singletons, "shape")
            .join(best_route_by_bucket, "bucket")
            .groupBy("shape")
        )
        reassigned = store(candidates.agg(F.max("best")["route_id"].alias("route_id")))
        routes = routes.union(clustered.select("shape", "route_id")).union(reassigned)
        shapes = store(
            singletons.join(reassigned, "shape", "anti").select(*shapes.columns)
        )
