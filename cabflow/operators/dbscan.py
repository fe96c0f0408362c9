"""Exact DBSCAN on the Web Mercator plane, for many groups of arbitrary size.

1. Duplicate positions are aggregated into counts, so they add no clustering cost.
2. The map is partitioned into tiles, each clustered independently together with its halo.
3. Clusters that share a cell across tiles are merged as connected components and assigned IDs.

If a tile is too large for one task, its oversized dense cells are first downsampled to the
positions that can affect anything outside the cell. The remaining positions are core points and
inherit their cell's cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabflow.functions import boxes
from cabflow.functions.arrays import record
from cabflow.functions.geo import (
    cell_number,
    mercator_x,
    mercator_y,
    is_projectable_latitude,
)
from cabflow.functions.vectorized import flat_map
from cabflow.operators import dbscan_tiles as tiles
from cabflow.operators.components import connected_components
from cabflow.operators.joins import join_null_safe, measured
from cabflow.operators.proximity import PLANE, find_set_pairs_within_radius
from cabflow.runtime import materialize, max_group_rows

NOISE_CLUSTER = -1


def dbscan(
    points: DataFrame,
    keys: Sequence[str],
    eps: Column | float,
    min_samples: Column | int,
    weight: Column | int = 1,
) -> DataFrame:
    """Cluster ``lat`` and ``lon`` positions separately for each key. Keys must not be null.

    A position is ``core`` if at least ``min_samples`` points, including its own, lie within
    ``eps`` metres. Core positions transitively connected within ``eps`` form a cluster. Clusters
    are numbered from 0 by their smallest core position, so the result is independent of input
    order. A ``border`` position joins the lowest-numbered cluster within ``eps``, and all other
    positions are ``noise``. Points at the poles are excluded.

    Args:
        eps: a number, or a column derived from the keys. The same applies to ``min_samples``.
        weight: the number of points each row represents.

    Returns:
        One row per key and distinct position, with its ``points`` count, ``role`` and ``cluster``,
        plus the key's ``clusters`` count and ``has_noise`` flag.
    """
    lat, lon = col("lat"), col("lon")
    by_position = points.where(is_projectable_latitude(lat)).groupBy(
        *keys, "lat", "lon"
    )
    point = record(x=_clamp_grid_x(mercator_x(lon) / eps, lon), y=mercator_y(lat) / eps)
    positions = (
        materialize(by_position.agg(F.sum(lit(weight)).alias("points")))
        .withColumn("point", point)
        .withColumn("cell", boxes.point_to_cell(col("point"), PLANE, tiles.CELL_SIDE))
        .withColumn("cell_number", cell_number(col("cell.x"), col("cell.y")))
        .withColumns({"min_samples": lit(min_samples), "thinned": lit(False)})
    )
    tile = boxes.point_to_cell(col("point"), PLANE, tiles.CELL_SIDE * tiles.TILE_CELLS)
    tile_sizes = positions.groupBy(xxhash64(*keys, tile)).count()
    if tile_sizes.where(col("count") > max_group_rows(points.sparkSession)).isEmpty():
        return _assign_cluster_ids(materialize(_label_tiles(positions, keys)), keys)

    positions = _downsample_dense_cells(positions, keys)
    unsampled_labels = positions.where(~col("kept")).select(
        *keys, lit(tiles.CORE), "lat", "lon", "points", "cell_number", "cell_number"
    )
    labels = _label_tiles(positions.where("kept"), keys).union(unsampled_labels)
    return _assign_cluster_ids(materialize(labels), keys)


def _clamp_grid_x(x: Column, lon: Column) -> Column:
    """Prevent grid overflow for extreme longitudes, where only equal values can be neighbours."""
    return when(F.abs(x) < 1e16, x).otherwise(F.hash(lon) * 16.0 + 2e16)


def _replicate_to_tiles(positions: DataFrame) -> DataFrame:
    for axis in PLANE:
        halo_bounds = (
            col("cell")[axis] + halo for halo in (-tiles.HALO_CELLS, tiles.HALO_CELLS)
        )
        tile_indices = sequence(
            *(floor(cell / tiles.TILE_CELLS) for cell in halo_bounds)
        )
        positions = positions.withColumn(f"tile_{axis}", explode(tile_indices))
    return positions


def _label_tiles(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    tile_keys = [*keys, "tile_x", "tile_y"]
    member = struct(
        *(
            "lat",
            "lon",
            "points",
            "cell_number",
            "point.x",
            "point.y",
            "min_samples",
            "thinned",
        ),
        (col("cell.x") - col("tile_x") * tiles.TILE_CELLS).alias("column"),
        (col("cell.y") - col("tile_y") * tiles.TILE_CELLS).alias("row"),
    )
    by_tile = _replicate_to_tiles(positions).repartition(*tile_keys).groupBy(*tile_keys)
    packed = by_tile.agg(collect_list(member).alias("members"))
    root = when(col("kind") != tiles.NOISE, col("root"))
    labels = flat_map(
        packed, keys, tiles.label_tiles, tiles.LABEL_FIELDS, long_array="members"
    )
    return labels.withColumn("root", root)


def _assign_cluster_ids(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    kind, root = col("kind"), col("root")
    links = labels.where((kind == tiles.LINK) & (col("cell_number") != root))
    edges = links.select(*keys, "cell_number", "root").toDF(*keys, "a", "b")
    components = connected_components(edges, keys)

    # There is at most one root per grid cell, so these window partitions do not grow with the data.
    position_labels = labels.where(kind != tiles.LINK)
    smallest_core = F.min(when(kind == tiles.CORE, struct("lat", "lon")))
    key_window = Window.partitionBy(*keys)
    rank = dense_rank().over(key_window.orderBy(asc_nulls_last("smallest"))) - 1
    cluster_ids = (
        position_labels.groupBy(*keys, "root")
        .agg(smallest_core.alias("smallest"))
        .join(components.withColumnRenamed("node", "root"), [*keys, "root"], "left")
        .withColumn("component", coalesce("component", "root"))
        .withColumn(
            "smallest", F.min("smallest").over(Window.partitionBy(*keys, "component"))
        )
        .withColumn("cluster", when(root.isNull(), NOISE_CLUSTER).otherwise(rank))
        .withColumn("clusters", F.max("cluster").over(key_window) + 1)
        .withColumn("has_noise", bool_or(root.isNull()).over(key_window))
        .drop("smallest", "component")
    )

    is_border = kind == tiles.BORDER
    role = when(kind == tiles.CORE, "core").when(is_border, "border").otherwise("noise")
    position_cols = [*keys, "lat", "lon", "points", "role", "clusters", "has_noise"]
    clustered = join_null_safe(
        position_labels, measured(cluster_ids), [*keys, "root"]
    ).withColumn("role", role)
    borders = clustered.where(is_border).groupBy(*position_cols).agg(F.min("cluster"))
    return clustered.where(~is_border).select(*position_cols, "cluster").union(borders)


def _downsample_dense_cells(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag positions in oversized dense cells as ``thinned``, and those the tiles need as ``kept``.

    A thinned cell retains a hash-based sample of its positions, one witness for each connection to
    another dense cell, and enough positions for nearby sparse positions to count their neighbours.
    """
    sample_size = max(max_group_rows(positions.sparkSession) // 50, 2)
    cell_keys = [*keys, "cell"]
    cell_stats = positions.groupBy(*cell_keys).agg(
        count("*").alias("size"),
        (F.sum("points") >= F.max("min_samples")).alias("dense"),
    )
    positions = materialize(
        positions.join(measured(cell_stats), cell_keys)
        .withColumn("thinned", col("dense") & (col("size") > sample_size))
        .withColumn(
            "scattered", pmod(xxhash64("lat", "lon"), col("size")) < sample_size
        )
    )
    if positions.where("thinned").isEmpty():
        return positions.withColumn("kept", lit(True))
    thinned, dense = (
        positions.where(flag).select(*keys, "point", col("cell").alias("member"))
        for flag in ("thinned", "dense")
    )
    # Every thinned cell also pairs with itself, so each retains at least one position.
    cell_pairs = find_set_pairs_within_radius(thinned, dense, keys, radius=1.0)
    witnesses = cell_pairs.select(
        *keys, explode(array("left_point", "right_point")).alias("point")
    )
    required = witnesses.union(
        _find_sparse_point_neighbours(positions, keys)
    ).distinct()
    required_flags = measured(required.withColumn("needed", lit(True)))
    is_kept = ~col("thinned") | col("scattered") | col("needed").isNotNull()
    return positions.join(required_flags, required.columns, "left").withColumn(
        "kept", is_kept
    )


def _find_sparse_point_neighbours(
    positions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Per sparse position and thinned cell, find all neighbours or enough to make it core."""
    offsets = range(-tiles.REACH_CELLS, tiles.REACH_CELLS + 1)
    x = col("cell.x")
    y = col("cell.y")
    cell_keys = [*keys, "cell"]
    nearby_cells = array(
        *(record(x=x + dx, y=y + dy) for dx, dy in product(offsets, offsets))
    )
    thinned = positions.where("thinned")
    probes = (
        positions.where(~col("dense"))
        .select(*keys, explode(nearby_cells).alias("cell"), col("point").alias("asker"))
        .join(thinned.select(*cell_keys).distinct(), cell_keys, "semi")
    )

    def join_neighbours(probe_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        in_radius = boxes.distance(col("asker"), col("point"), PLANE) <= 1
        return candidate_df.join(measured(probe_df), cell_keys).where(in_radius)

    threshold = positions.agg(F.max("min_samples")).first()[0]
    sample_counts = (
        join_neighbours(probes, thinned.where("scattered"))
        .groupBy(*probes.columns)
        .count()
    )
    unresolved = probes.join(
        sample_counts.where(col("count") >= threshold), probes.columns, "anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*probes.columns).orderBy("lat", "lon")
    )
    ranked = join_neighbours(unresolved, thinned).withColumn("turn", row_number)
    return ranked.where(col("turn") <= threshold).select(*keys, "point")
