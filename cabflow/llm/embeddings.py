"""Near-duplicate vector detection using a k-NN graph and a cosine similarity threshold.

Identical vectors are deduplicated into one node. :mod:`~cabflow.llm.descent` finds the neighbours,
and a recall audit checks a sample of nodes against brute force; the search is reseeded until recall
is high enough. Similarities are always computed in double precision, so there are no false
positives. Components with more links than the neighbour lists can hold are expanded by
:mod:`~cabflow.llm.crowds`. Their links are then counted exactly, without materializing the pairs.

A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors of
different dimensions are never linked. Duplicate rows count as separate vectors, and a null
``vec_id`` represents a component only if all of its ids are null. Other columns are ignored
regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    forall,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cabflow.functions.vectorized import Records, concat_records
from cabflow.llm.batches import map_slices, share
from cabflow.llm.crowds import TOLERANCE, angles_to_centre, expand_dense_components
from cabflow.llm.descent import (
    NNDescentConfig,
    NeighbourGraph,
    NeighbourSearch,
    group_by_dimension,
    normalize_vectors,
)
from cabflow.llm.rows import salted_join, add_connected_components
from cabflow.operators.joins import broadcast_if_small, measured
from cabflow.runtime import store_in_outer_scope, materialize, store, working_data

# Number of probes per matrix multiplication, and approximate number per broadcast.
_PROBE_BATCH_SIZE = 1024
_PROBES_PER_BLOCK = 16_384


@dataclass(frozen=True)
class RecallAuditConfig:
    """Settings for the recall audit.

    Attributes:
        probes: approximate size of the initial hash-based sample that is compared with all vectors.
        recall: minimum mean recall, required separately of dense probes (those with a full
            neighbour list) and sparse ones. A probe with a true neighbour in another component
            scores 0.
        linked_probes: sampling continues until this many sparse probes have links.
        share: if links are too rare to reach ``linked_probes``, sampling stops once it has covered
            one full block of probes and at least this fraction of all vectors.
    """

    probes: int = 1024
    recall: float = 0.98
    linked_probes: int = 50
    share: float = 0.01


@dataclass(frozen=True)
class VectorGroups:
    """Result ``rows`` (``vec_id``, ``n_links``, ``component_id``, ``kept``) and estimated recall.

    ``recall`` is the lower of the dense and sparse probe means, or None if no probe had a link.
    """

    rows: DataFrame
    recall: float | None


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    descent: NNDescentConfig = NNDescentConfig(),
    audit: RecallAuditConfig = RecallAuditConfig(),
) -> VectorGroups:
    """Group ``vec_id``/``embedding`` rows whose cosine similarity is at least ``threshold``.

    ``n_links`` is the number of other rows directly linked to a row, ``component_id`` is the
    smallest id in its connected component, and ``kept`` is true if that id is the row's own.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    with working_data():
        rows = store(_add_vector_identity(vectors))
        deduplicated = rows.groupBy("identity").agg(
            F.min("serial").alias("node"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        node_vectors = rows.select(col("serial").alias("node"), "lottery", "vector")
        nodes = store(
            deduplicated.join(node_vectors.where("vector IS NOT NULL"), "node")
        )
        node_stats, recall = _search_with_recall_audit(nodes, threshold, descent, audit)
        node_stats = node_stats.select("identity", "n_links", "component_id")
        component_id = coalesce("component_id", "vec_id")
        result = salted_join(rows, node_stats, ["identity"], ["serial"]).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return VectorGroups(store_in_outer_scope(result), recall)


def _add_vector_identity(vectors: DataFrame) -> DataFrame:
    """Add a ``serial`` row id, the ``vector`` (null if invalid) and a 128-bit ``identity`` hash."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = when(is_finite & exists(embedding, lambda x: x != 0), embedding).alias(
        "vector"
    )
    vector_hash = xxhash64("vector").alias("lottery")
    identity = struct(vector_hash, xxhash64(size("vector"), "vector").alias("check"))
    return vectors.select(col("vec_id").cast("bigint"), vector).select(
        "*",
        vector_hash,
        identity.alias("identity"),
        monotonically_increasing_id().alias("serial"),
    )


def _search_with_recall_audit(
    nodes: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
    audit: RecallAuditConfig,
) -> tuple[DataFrame, float | None]:
    """Search until the audit passes; return the :func:`_add_component_stats` output and recall."""
    num_nodes, graph = nodes.count(), None
    search = NeighbourSearch(nodes, num_nodes, threshold, descent)
    for forest in count():
        graph = search.descend(search.mend(search.seed(graph, forest), forest))
        leaves = reduce(DataFrame.union, map(search.leaves, range(forest + 1)))
        node_stats = store(
            _add_component_stats(nodes, graph, leaves, threshold, descent)
        )
        recall = _estimate_recall(
            node_stats, num_nodes, threshold + TOLERANCE, descent, audit
        )
        if recall is None or recall >= min(audit.recall, 1):
            return node_stats, recall


def _estimate_recall(
    node_stats: DataFrame,
    num_nodes: int,
    threshold: float,
    descent: NNDescentConfig,
    audit: RecallAuditConfig,
) -> float | None:
    """Return the lower of the mean recalls of the dense probes and the sparse probes."""
    sample_key = pmod("lottery", max(num_nodes, 1))
    sample_limit = min(max(_PROBES_PER_BLOCK, audit.share * num_nodes), num_nodes)
    is_dense = (col("partners") >= descent.max_neighbours).alias("crowded")
    sampled = 0
    probe_counts = Counter()
    recall_sums = Counter()
    while sampled < sample_limit and (
        not sampled or probe_counts[False] < audit.linked_probes
    ):
        step = min(max(3 * sampled, audit.probes, 1), _PROBES_PER_BLOCK)
        scores = _evaluate_probes(
            node_stats, threshold, sample_key.between(sampled, sampled + step - 1)
        )
        by_density = scores.groupBy(is_dense).agg(F.count("*"), F.sum("share"))
        for dense, num_probes, recall_sum in by_density.collect():
            probe_counts[dense] += num_probes
            recall_sums[dense] += recall_sum
        sampled += step
    return min(
        (recall_sums[dense] / probe_counts[dense] for dense in probe_counts),
        default=None,
    )


def _evaluate_probes(
    node_stats: DataFrame, threshold: float, is_probe: Column
) -> DataFrame:
    """Compute each probe's true neighbour count (``partners``) and recall (``share``).

    Neighbours are found by brute force, and probes without any are omitted. Recall is 0 if a true
    neighbour was assigned to another component.
    """
    nodes = node_stats.select("node", "component", "copies", "vector")
    probes = node_stats.where(is_probe).select(*nodes.columns).toArrow()
    node_ids = probes["node"].to_numpy()
    components = probes["component"].to_numpy()
    vectors = probes["vector"].combine_chunks()
    probes_by_dim = {}
    for rows in group_by_dimension(vectors):
        for block in np.array_split(rows, math.ceil(len(rows) / _PROBE_BATCH_SIZE)):
            normalized = normalize_vectors(vectors.take(block))
            probes_by_dim.setdefault(normalized.shape[1], []).append(
                (node_ids[block], components[block], normalized)
            )
    broadcast_probes = share(nodes.sparkSession, probes_by_dim)
    count_columns = ["partners", "true_links", "apart"]
    fields = dict.fromkeys(["node", *count_columns], "bigint")

    def compare_with_probes(batch: pa.RecordBatch) -> Records:
        results = [dict.fromkeys(fields, np.zeros(0, np.int64))]
        for rows in group_by_dimension(batch["vector"]):
            node, component, copies = (
                column.to_numpy()[rows] for column in batch.columns[:3]
            )
            normalized = normalize_vectors(batch["vector"].take(rows))
            for (
                probe_ids,
                probe_components,
                probe_vectors,
            ) in broadcast_probes.value.get(normalized.shape[1], []):
                linked = (probe_vectors @ normalized.T >= threshold) & (
                    probe_ids[:, None] != node
                )
                has_links = linked.any(axis=1)
                linked = linked[has_links]
                cross_component = probe_components[has_links, None] != component
                sums = (
                    linked.sum(axis=1),
                    linked @ copies,
                    (linked & cross_component).sum(axis=1),
                )
                results.append(dict(zip(fields, (probe_ids[has_links], *sums))))
        return concat_records(results)

    ground_truth = map_slices(nodes, [], compare_with_probes, fields, "vector", 1 << 16)
    ground_truth = ground_truth.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    recall = least((col("n_links") - col("copies") + 1) / col("true_links"), lit(1.0))
    return node_stats.join(
        broadcast_if_small(ground_truth, len(probes)), "node"
    ).select("partners", when(col("apart") == 0, recall).otherwise(0.0).alias("share"))


def _add_component_stats(
    nodes: DataFrame,
    graph: NeighbourGraph,
    leaves: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
) -> DataFrame:
    """Add ``component``, ``n_links`` and ``component_id`` to each node."""
    links = graph.lists.where(col("cosine") >= threshold).selectExpr(
        "node AS a", "other AS b"
    )
    nodes = materialize(add_connected_components(nodes, links.union(graph.bridges)))
    dense_nodes = graph.lists.where(col("links") >= descent.max_neighbours).select(
        "node"
    )
    nodes = expand_dense_components(
        nodes, dense_nodes, leaves, threshold, descent.circle_size
    )
    dense_link_counts = _count_dense_component_links(
        nodes, dense_nodes, threshold, descent.circle_size
    )
    graph_link_counts = (
        links.union(links.select("b", "a"))
        .distinct()
        .join(nodes.selectExpr("node AS b", "copies"), "b")
        .groupBy(col("a").alias("node"))
        .agg(F.sum("copies").alias("listed"))
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = coalesce("counted", "listed", lit(0)) + col("copies") - 1
    return (
        salted_join(nodes, component_ids, ["component"], ["node"])
        .join(graph_link_counts, "node", "left")
        .join(dense_link_counts, "node", "left")
        .select(*nodes.columns, n_links.alias("n_links"), "component_id")
    )


def _count_dense_component_links(
    nodes: DataFrame, dense_nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """For each ``node`` in a component with a dense node, count the linked rows of other nodes.

    A component's *core* lies within half the threshold angle of its centre, so every pair in it is
    linked and can be counted with a sum. Pairs with a non-core member are compared in tiles.
    """
    if dense_nodes.isEmpty():
        return dense_nodes.limit(0).withColumn("counted", lit(0))
    centres = nodes.join(dense_nodes, "node", "semi").groupBy("component")
    centres = materialize(centres.agg(min_by("vector", "lottery").alias("centre")))
    columns = ["component", "node", "lottery", "copies", "vector"]
    flag_core = partial(_flag_core_members, angle=math.acos(threshold) / 2 - TOLERANCE)
    with_centres = salted_join(nodes.select(*columns), centres, ["component"], ["node"])
    with_centres = with_centres.where("centre IS NOT NULL")
    members = materialize(
        map_slices(
            with_centres, columns, flag_core, {"core": "boolean"}, "vector", 1 << 18
        )
    )
    group_sizes = members.groupBy("component", "core").agg(
        F.sum("copies").alias("rows"), ceil(F.count("*") / tile_size).alias("tiles")
    )
    group_sizes = measured(group_sizes)
    members = members.join(group_sizes, ["component", "core"])
    core_counts = members.where("core").select(
        "node", expr("rows - copies").alias("counted")
    )
    if group_sizes.where("NOT core").isEmpty():
        return core_counts

    tile_id = pmod("lottery", "tiles").alias("number")
    tiles = members.groupBy("component", "core", tile_id).agg(
        collect_list(struct("node", "copies", "vector")).alias("tile")
    )
    other_tile_id = explode(sequence(lit(0), col("tiles") - 1)).alias("other_number")
    other_tile_keys = group_sizes.select(
        "component", col("core").alias("other_core"), other_tile_id
    )
    tile_pairs = (
        tiles.join(other_tile_keys, "component")
        .where("NOT (core AND other_core)")
        .join(
            tiles.toDF("component", "other_core", "other_number", "other_tile"),
            ["component", "other_core", "other_number"],
        )
        .select("tile", "other_tile")
    )
    kernel = partial(_count_links, threshold=threshold)
    tile_counts = map_slices(
        tile_pairs,
        [],
        kernel,
        {"node": "bigint", "counted": "bigint"},
        "tile",
        tile_size,
    )
    return (
        core_counts.union(tile_counts)
        .groupBy("node")
        .agg(F.sum("counted").alias("counted"))
    )


def _flag_core_members(batch: pa.RecordBatch, angle: float) -> Records:
    return {"core": angles_to_centre(batch)["angle"] <= angle}


def _count_links(batch: pa.RecordBatch, threshold: float) -> Records:
    results = []
    for tile, other_tile in zip(batch["tile"], batch["other_tile"]):
        node_ids, _, vectors = tile.values.flatten()
        other_ids, copies, other_vectors = other_tile.values.flatten()
        linked = (
            normalize_vectors(vectors) @ normalize_vectors(other_vectors).T >= threshold
        )
        linked &= node_ids.to_numpy()[:, None] != other_ids.to_numpy()
        results.append(
            {"node": node_ids.to_numpy(), "counted": linked @ copies.to_numpy()}
        )
    return concat_records(results)
