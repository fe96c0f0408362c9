"""NN-descent: build a nearest-neighbour graph and refine it through neighbours of neighbours.

All comparisons happen within *buckets* (the ``circle`` column), groups of bounded size whose members
are compared pairwise. The initial buckets are the leaves of random-hyperplane trees. After that, a
node's bucket holds its neighbours and reverse neighbours, so one join per iteration compares each
node with its neighbours' neighbours and shuffles each vector once per bucket, not once per pair.

A *link* is a pair whose cosine reaches the threshold. A neighbour list is *saturated* when all its
entries are links, and its capacity is then doubled. A node whose list is saturated at the maximum
capacity is *dense*; its links are left to an exact search.

Oversized buckets are split into parts, and every pair of parts is compared. Leaves are the exception:
they are first compared within each part, so that dense nodes can skip the cross-part comparisons.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cabflow.functions.vectorized import Records, concat_records
from cabflow.llm.batches import value_lengths, map_slices
from cabflow.llm.rows import spanning_forest
from cabflow.operators.joins import measured
from cabflow.runtime import materialize, store

_CANDIDATE_FIELDS = {"node": "bigint", "other": "bigint", "cosine": "double"}

# Sentinels below and above every valid cosine.
_ANY, _NONE = -2.0, 2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the neighbour search.

    Attributes:
        neighbours: the capacity of an unsaturated neighbour list.
        max_neighbours: the capacity at which a saturated list stops growing.
        circle_size: the typical leaf size, and the size above which any bucket is split.
        seed_recall: the target probability that a pair at the threshold shares at least one leaf.
    """

    neighbours: int = 4
    max_neighbours: int = 32
    circle_size: int = 1024
    seed_recall: float = 0.99


@dataclass(frozen=True)
class NeighbourGraph:
    """Neighbour ``lists`` with ``node``, ``other``, ``cosine``, ``fresh``, ``links`` and ``floor``.

    The ``links`` column counts the node's entries that reach the threshold, and ``floor`` is the
    cosine a new entry must exceed. ``bridges`` are edges from ``a`` to ``b`` that preserve the
    connectivity of links that did not fit in full lists.
    """

    lists: DataFrame
    bridges: DataFrame
    links: int


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix of L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def group_by_dimension(vectors: pa.ListArray) -> list[np.ndarray]:
    """Return the row indices for each distinct vector dimension."""
    dims = value_lengths(vectors)
    return [np.flatnonzero(dims == dim) for dim in np.unique(dims)]


class NeighbourSearch:
    """Builds the neighbour graph for ``count`` rows of ``node``, ``lottery`` and ``vector``."""

    def __init__(
        self, nodes: DataFrame, count: int, threshold: float, descent: NNDescentConfig
    ) -> None:
        self._nodes = nodes
        self._threshold = threshold
        self._descent = descent
        self._depth = max(
            math.ceil(math.log2(2 * max(count, 1) / descent.circle_size)), 1
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** self._depth
        miss_prob = max(1 - collision_prob, 1e-9)
        self._trees = max(
            math.ceil(math.log(1 - descent.seed_recall) / math.log(miss_prob)), 1
        )
        self._forests: dict[int, DataFrame] = {}

    def seed(self, graph: NeighbourGraph | None, forest: int) -> NeighbourGraph:
        """Add candidates from within each leaf of a new forest, or each part of a split leaf."""
        nodes = self._nodes.withColumn("floor", lit(_ANY))
        return self._merge(
            graph, self._offers(self.leaves(forest), nodes, across=False)
        )

    def mend(self, graph: NeighbourGraph, forest: int) -> NeighbourGraph:
        """Compare all non-dense members of each leaf that :meth:`seed` split."""
        members = self.leaves(forest)
        dense_nodes = graph.lists.where(col("floor") == _NONE).select("node")
        split_members = members.join(self._large(members), "circle", "semi")
        split_members = materialize(split_members.join(dense_nodes, "node", "anti"))
        if split_members.isEmpty():
            return graph
        candidates = self._offers(
            split_members, self._nodes.withColumn("floor", lit(_ANY))
        )
        # Resubmit entries that NN-descent has not explored yet, so that they stay marked as fresh.
        candidates = candidates.union(
            graph.lists.where("fresh").select(*_CANDIDATE_FIELDS)
        )
        return self._merge(
            replace(graph, lists=graph.lists.where("NOT fresh")), candidates
        )

    def descend(self, graph: NeighbourGraph) -> NeighbourGraph:
        """Compare each node with its neighbours' neighbours until no new links are found."""
        while True:
            lists = graph.lists.where(col("floor") < _NONE)
            both_directions = array(_member("node", "other"), _member("other", "node"))
            members = lists.select(inline(both_directions)).groupBy("circle", "node")
            members = materialize(members.agg(F.max("fresh").alias("fresh")))
            members = members.join(
                members.where("fresh").select("circle"), "circle", "semi"
            )
            floors = graph.lists.groupBy("node").agg(F.max("floor").alias("floor"))
            nodes = self._nodes.join(floors, "node", "left").fillna({"floor": _ANY})
            previous = graph
            graph = self._merge(graph, self._offers(members, nodes))
            if graph.links == previous.links:
                return graph

    def leaves(self, forest: int) -> DataFrame:
        """Return each ``node`` with its leaf id (``circle``) in every tree of a forest."""
        if forest not in self._forests:
            trees = range(forest * self._trees, (forest + 1) * self._trees)
            kernel = partial(_assign_leaves, trees=trees, depth=self._depth)
            fields = {"circle": "bigint"}
            leaves = map_slices(
                self._nodes, ["node"], kernel, fields, "vector", 1 << 18
            )
            self._forests[forest] = materialize(leaves.withColumn("fresh", lit(True)))
        return self._forests[forest]

    def _large(self, members: DataFrame) -> DataFrame:
        """Return each oversized bucket (``circle``) and the number of ``parts`` to split it into."""
        num_parts = ceil(F.count("*") / self._descent.circle_size).alias("parts")
        return measured(members.groupBy("circle").agg(num_parts).where("parts > 1"))

    def _offers(
        self, members: DataFrame, nodes: DataFrame, across: bool = True
    ) -> DataFrame:
        """Generate candidates per bucket. Split large ones, comparing ``across`` parts if set."""
        bucket_size = self._descent.circle_size
        num_parts = col("parts")
        assignments = members.join(self._large(members), "circle", "left").join(
            nodes, "node"
        )
        part = pmod(xxhash64("circle", "lottery"), num_parts)
        if across:
            assignments = assignments.withColumn(
                "step", explode_outer(sequence(lit(1), num_parts - 1))
            )
            other_part = pmod(part + col("step"), num_parts)
            part = least(part, other_part) * num_parts + greatest(part, other_part)
        member = struct("lottery", "node", "fresh", "floor", "vector")
        buckets = (
            assignments.withColumn("part", part)
            .select("circle", "part", size("vector").alias("size"), member.alias("m"))
            .repartition("circle", "part", "size")
            .groupBy("circle", "part", "size")
            .agg(sort_array(collect_list("m")).alias("members"))
            .select("members")
        )
        kernel = partial(
            _generate_candidates, threshold=self._threshold, descent=self._descent
        )
        return store(
            map_slices(
                buckets, [], kernel, _CANDIDATE_FIELDS, "members", 8 * bucket_size
            )
        )

    def _merge(
        self, graph: NeighbourGraph | None, candidates: DataFrame
    ) -> NeighbourGraph:
        """Merge in candidates, keeping each node's best entries and growing saturated lists."""
        min_neighbours = self._descent.neighbours
        max_neighbours = self._descent.max_neighbours
        bridges = candidates.where(col("cosine") == _NONE).selectExpr(
            "node AS a", "other AS b"
        )
        entries = candidates.where(col("cosine") < _NONE).withColumn("fresh", lit(True))
        if graph:
            bridges = bridges.union(graph.bridges)
            entries = entries.union(graph.lists.select(*_CANDIDATE_FIELDS, lit(False)))
        node_window = Window.partitionBy("node")
        doublings = greatest(ceil(log2((col("links") + 0.5) / min_neighbours)), lit(0))
        kth_cosine = F.max(when(col("rank") == col("capacity"), col("cosine"))).over(
            node_window
        )
        floor = when(col("links") >= max_neighbours, _NONE).otherwise(
            coalesce(kth_cosine, lit(_ANY))
        )
        lists = store(
            entries.groupBy("node", "other")
            .agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
            .withColumn(
                "rank", row_number().over(node_window.orderBy(desc("cosine"), "other"))
            )
            .where(col("rank") <= max_neighbours)
            .withColumn(
                "links", count_if(col("cosine") >= self._threshold).over(node_window)
            )
            .withColumn("capacity", min_neighbours * F.pow(2, doublings))
            .where("rank <= capacity")
            .select(*_CANDIDATE_FIELDS, "fresh", "links", floor.alias("floor"))
        )
        return NeighbourGraph(
            lists, bridges, lists.where(col("cosine") >= self._threshold).count()
        )


def _member(bucket_col: str, node_col: str) -> Column:
    return struct(col(bucket_col).alias("circle"), col(node_col).alias("node"), "fresh")


def _assign_leaves(batch: pa.RecordBatch, trees: range, depth: int) -> Records:
    """Compute each vector's leaf id per tree from the tree index and the hyperplane sign bits."""
    results = []
    for rows in group_by_dimension(batch["vector"]):
        unit_vectors = normalize_vectors(batch["vector"].take(rows))
        for tree in trees:
            hyperplanes = np.random.default_rng(tree).standard_normal(
                (unit_vectors.shape[1], depth)
            )
            sign_bits = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(depth))
            results.append({"owner": rows, "circle": (tree << depth) + sign_bits})
    return concat_records(results)


def _generate_candidates(
    batch: pa.RecordBatch, threshold: float, descent: NNDescentConfig
) -> Records:
    """Generate candidate pairs, with one batched matrix multiplication per bucket shape."""
    members = batch["members"].flatten()
    sizes = value_lengths(batch["members"])
    starts, results = np.cumsum(sizes) - sizes, []
    shapes = sizes << 32 | value_lengths(members.field("vector"))[starts]
    for shape in np.unique(shapes):
        rows = starts[shapes == shape][:, None] + np.arange(shape >> 32)
        selected = members.take(rows.ravel())
        unit_vectors = normalize_vectors(selected.field("vector")).reshape(
            *rows.shape, -1
        )
        node_ids, fresh, floor = (
            selected.field(name).to_numpy(zero_copy_only=False).reshape(rows.shape)
            for name in ("node", "fresh", "floor")
        )
        cosines = unit_vectors @ unit_vectors.transpose(0, 2, 1)
        cosines[
            ~(fresh[:, :, None] | fresh[:, None, :]) | np.eye(rows.shape[1], dtype=bool)
        ] = _ANY
        flat_cosines = cosines.reshape(rows.size, -1)
        results.append(
            _select_best_candidates(
                flat_cosines, node_ids.ravel(), floor.ravel(), threshold, descent
            )
        )
    return concat_records(results)


def _select_best_candidates(
    cosines: np.ndarray,
    node_ids: np.ndarray,
    floor: np.ndarray,
    threshold: float,
    descent: NNDescentConfig,
) -> Records:
    """Select each member's nearest neighbour and links, plus bridge edges where links overflow."""
    bucket_size = cosines.shape[1]
    max_neighbours = descent.max_neighbours
    mask = cosines >= threshold
    overflow_rows = np.flatnonzero(mask.sum(axis=1) > max_neighbours)
    row, column = np.nonzero(mask[overflow_rows])
    bridges = spanning_forest(
        overflow_rows[row], overflow_rows[row] // bucket_size * bucket_size + column
    )
    if len(overflow_rows):
        mask[overflow_rows] = False
        mask[
            overflow_rows[:, None],
            np.argpartition(cosines[overflow_rows], -max_neighbours)[
                :, -max_neighbours:
            ],
        ] = True
    mask[np.arange(len(node_ids)), cosines.argmax(axis=1)] = True
    row, column = np.nonzero(mask)
    above_floor = cosines[row, column] > floor[row]
    row = row[above_floor]
    column = column[above_floor]
    return {
        "node": node_ids[np.append(row, bridges["a"])],
        "other": node_ids[
            np.append(row // bucket_size * bucket_size + column, bridges["b"])
        ],
        "cosine": np.append(cosines[row, column], np.full(len(bridges["a"]), _NONE)),
    }
