"""Exact search for links out of dense components (``crowd``), which have a full neighbour list.

A full list keeps only its node's nearest links, so NN-descent cannot reach a dense component from
outside. However, a vector linked to a member is no further from the component's centre than the
component's radius plus the threshold angle. Every such vector that shares a leaf with any member is
compared with all members, so the cost scales with the dense components' leaves, not the table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from cabflow.functions.vectorized import Fields, Records, concat_records
from cabflow.llm.batches import map_slices
from cabflow.llm.descent import group_by_dimension, normalize_vectors
from cabflow.llm.rows import salted_join, spanning_forest, add_connected_components
from cabflow.operators.joins import measured
from cabflow.runtime import materialize, store

# Upper bound on the floating-point error of a cosine or an angle.
TOLERANCE = 1e-7


def expand_dense_components(
    nodes: DataFrame,
    dense_nodes: DataFrame,
    leaves: DataFrame,
    threshold: float,
    tile: int,
) -> DataFrame:
    """Merge each ``component`` that contains a dense ``node`` with all components linked to it.

    Newly merged members are searched in the next iteration, until no outgoing links remain.
    """
    visited = dense_nodes.limit(0)
    while True:
        dense_components = measured(
            nodes.join(dense_nodes, "node", "semi").select("component").distinct()
        )
        members = nodes.select("component", "node", "vector").join(
            dense_components, "component", "semi"
        )
        new_members = materialize(members.join(visited, "node", "anti"))
        if new_members.isEmpty():
            return nodes
        candidates = _find_external_candidates(
            new_members, nodes, leaves, threshold, tile
        )
        if candidates.isEmpty():
            return nodes
        candidates = materialize(
            candidates.join(nodes.select("component", "node", "vector"), "node")
        )
        keyed_members = new_members.withColumn("crowd", col("component"))
        find_links = partial(_find_component_links, threshold=threshold)
        edges = _compare_in_tiles(
            keyed_members,
            candidates,
            "crowd",
            tile,
            find_links,
            {"a": "bigint", "b": "bigint"},
        )
        if edges.isEmpty():
            return nodes
        edges = edges.union(
            nodes.where("node != component").select("component", "node")
        )
        nodes = store(add_connected_components(nodes.drop("component"), edges))
        visited = members.select("node")


def angles_to_centre(batch: pa.RecordBatch) -> Records:
    """Compute the ``angle`` between each row's ``vector`` and its ``centre``."""
    angles = np.zeros(len(batch))
    for rows in group_by_dimension(batch["vector"]):
        vectors, centres = (
            normalize_vectors(batch[name].take(rows)) for name in ("vector", "centre")
        )
        angles[rows] = np.arccos(np.einsum("ij,ij->i", vectors, centres).clip(-1, 1))
    return {"angle": angles}


def _find_external_candidates(
    members: DataFrame, nodes: DataFrame, leaves: DataFrame, threshold: float, tile: int
) -> DataFrame:
    """Pair each ``crowd`` with every external ``node`` in its leaves within the angular bound."""
    centres = members.groupBy("component").agg(min_by("vector", "node").alias("centre"))
    centres = materialize(centres)
    with_centres = salted_join(members, centres, ["component"], ["node"])
    fields = {"angle": "double"}
    angles = map_slices(
        with_centres, ["component"], angles_to_centre, fields, "vector", 1 << 18
    )
    search_radius = (F.max("angle") + math.acos(threshold) + 2 * TOLERANCE).alias(
        "reach"
    )
    balls = centres.join(angles.groupBy("component").agg(search_radius), "component")
    component_leaves = (
        members.join(leaves, "node").select("component", "circle").distinct()
    )
    balls = salted_join(store(component_leaves), balls, ["component"], ["circle"])
    balls = balls.select(
        col("component").alias("node"), "centre", "reach", _leaf_key("centre")
    )
    leaf_nodes = leaves.join(nodes, "node").select(
        "node", "component", "vector", _leaf_key("vector")
    )
    fields = {"crowd": "bigint", "node": "bigint"}
    return _compare_in_tiles(
        store(balls), leaf_nodes, "leaf", tile, _in_reach, fields
    ).distinct()


def _leaf_key(vector_col: str) -> Column:
    return struct("circle", size(vector_col).alias("size")).alias("leaf")


def _compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile: int,
    compare: Callable[[pa.StructArray, pa.StructArray], Records],
    fields: Fields,
) -> DataFrame:
    """Hash-partition both sides into tiles by ``node`` and compare all tile pairs per join key."""
    sides = {"left": left, "right": right}
    counts = [
        df.groupBy(key).agg(ceil(count("*") / tile).alias(f"{side}_tiles"))
        for side, df in sides.items()
    ]
    tile_counts = measured(counts[0].join(counts[1], key))

    def replicate_tiles(side: str, other: str) -> DataFrame:
        tile_id = pmod(xxhash64("node"), f"{side}_tiles").alias(f"{side}_number")
        other_tile_id = explode(sequence(lit(0), col(f"{other}_tiles") - 1))
        return (
            sides[side]
            .join(tile_counts, key)
            .groupBy(key, tile_id, f"{other}_tiles")
            .agg(collect_list(struct(*sides[side].columns)).alias(side))
            .select(key, side, f"{side}_number", other_tile_id.alias(f"{other}_number"))
        )

    def kernel(batch: pa.RecordBatch) -> Records:
        return concat_records(
            compare(a.values, b.values) for a, b in zip(batch["left"], batch["right"])
        )

    join_keys = [key, "left_number", "right_number"]
    pairs = replicate_tiles("left", "right").join(
        replicate_tiles("right", "left").hint("merge"), join_keys
    )
    return store(map_slices(pairs.select(*sides), [], kernel, fields, "left", 1))


def _in_reach(balls: pa.StructArray, nodes: pa.StructArray) -> Records:
    component_ids = balls.field("node").to_numpy()
    min_cosine = (
        np.cos(np.minimum(balls.field("reach").to_numpy(), math.pi)) - TOLERANCE
    )
    in_range = (
        normalize_vectors(balls.field("centre"))
        @ normalize_vectors(nodes.field("vector")).T
        >= min_cosine[:, None]
    )
    row, column = np.nonzero(
        in_range & (component_ids[:, None] != nodes.field("component").to_numpy())
    )
    return {"crowd": component_ids[row], "node": nodes.field("node").to_numpy()[column]}


def _find_component_links(
    members: pa.StructArray, candidates: pa.StructArray, threshold: float
) -> Records:
    is_linked = (
        normalize_vectors(members.field("vector"))
        @ normalize_vectors(candidates.field("vector")).T
        >= threshold
    )
    matches = candidates.filter(is_linked.any(axis=0))
    return spanning_forest(
        matches.field("crowd").to_numpy(), matches.field("component").to_numpy()
    )
