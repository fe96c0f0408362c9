"""Iterative join-based graph algorithms. Each checkpoints to shared storage to truncate lineage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from cabflow.functions.ranges import exceeds
from cabflow.operators.joins import broadcast_if_small
from cabflow.runtime import cached, materialize, max_group_rows

_STEPS_PER_CHECKPOINT = 6

# Virtual node that routes teleportation (random jumps). It retains part of its flow on each
# iteration, which keeps the random walk from oscillating indefinitely.
_HUB_NODE_ID = -(2**63)
_HUB_OUTFLOW = 0.75

# Teleport flow reaches the hub through relay nodes to avoid skew. Their IDs follow the hub's.
_NUM_RELAY_NODES = 1024


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from ``source``, ``target``, ``weight`` edges.

    Node IDs are integers. Teleportation and the score of dangling nodes are distributed uniformly.
    Both are routed through virtual nodes, so each iteration is a plain join with no global sum.
    Self-loops only slow convergence, so they are excluded and accounted for at the end.

    If an iteration changes no node by more than a given fraction of its teleport inflow, every node
    is within that fraction of the fixed point, so ``tolerance`` bounds each score's relative error.
    """
    source = col("source")
    weight = col("weight")
    out_weight = col("out")
    is_self_loop = source == col("target")
    hub = lit(_HUB_NODE_ID)
    zero_weight_reverse_edges = edges.select("target", source, lit(0))
    bidirectional_edges = edges.select(source, "target", weight).union(
        zero_weight_reverse_edges
    )
    self_loop_prob = damping * try_divide(
        F.sum(when(is_self_loop, weight)), F.sum(weight)
    )
    nodes = materialize(
        bidirectional_edges.groupBy(source).agg(
            F.sum(weight).alias("out"),
            coalesce(1 - self_loop_prob, lit(1.0)).alias("leaving"),
        )
    )
    num_nodes = max(nodes.count(), 1)

    transition_prob = (damping * weight / out_weight / col("leaving")).alias("share")
    teleport_prob = when(out_weight > 0, (1 - damping) / col("leaving")).otherwise(1.0)
    relay_id = hub + 1 + pmod(xxhash64(source), _NUM_RELAY_NODES)
    relays = nodes.select(relay_id.alias("source")).distinct()
    links = (
        edges.where(~is_self_loop)
        .join(nodes, "source")
        .select(source, "target", transition_prob)
        .union(nodes.select(source, relay_id, teleport_prob))
        .union(relays.select(source, hub, lit(1.0)))
        .union(nodes.select(hub, source, lit(_HUB_OUTFLOW / num_nodes)))
        .union(edges.sparkSession.range(1).select(hub, hub, lit(1 - _HUB_OUTFLOW)))
        # A zero-weight self-loop gives each node access to its flow from the previous iteration.
        .union(nodes.select(source).union(relays).select(source, source, lit(0.0)))
    )
    # Partition by target so the links are not shuffled again as long as the flows are broadcast.
    num_partitions = max(
        math.ceil(edges.count() / max_group_rows(edges.sparkSession)), 2
    )
    with cached(
        materialize(links).repartition(num_partitions, "target")
    ) as links_by_target:
        flows = _iterate_flows_to_convergence(links_by_target, num_nodes, tolerance)

    scores = nodes.join(flows, "source").select(source, col("flow") / col("leaving"))
    scores = materialize(scores.toDF("node", "score"))
    return scores.withColumn(
        "score", col("score") / (scores.agg(F.sum("score")).first()[0] or 1)
    )


def _iterate_flows_to_convergence(
    links: DataFrame, num_nodes: int, tolerance: float
) -> DataFrame:
    source, flow = col("source"), col("flow")
    is_self_loop = source == col("target")
    flow_aggs = [
        F.sum(flow * col("share")).alias("flow"),
        F.max(when(is_self_loop, flow)).alias("before"),
    ]
    convergence_aggs = [
        F.max(
            when(
                source > _HUB_NODE_ID + _NUM_RELAY_NODES, F.abs(flow - col("before"))
            ).otherwise(0)
        ),
        F.max(when(source == _HUB_NODE_ID, col("before") * _HUB_OUTFLOW / num_nodes)),
    ]
    flows = links.where(is_self_loop).select(source, lit(1.0).alias("flow"))
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = links.join(broadcast_if_small(flows, num_nodes), "source")
            flows = contributions.groupBy(col("target").alias("source")).agg(*flow_aggs)
        flows = materialize(flows)
        max_delta, teleport_inflow = flows.agg(*convergence_aggs).first()
        if max_delta <= teleport_inflow * tolerance / 2.1:
            return flows


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` from each ``source`` to each other reachable ``target``.

    Each iteration joins the newly improved paths with all known paths, doubling the number of
    edges covered. The joined pairs are reduced to their minimum map-side, before the shuffle.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    paths = materialize(
        edges.select("source", "target", "length", lit(True).alias("improved"))
    )
    while True:
        num_paths, num_improved = paths.agg(count("*"), count_if("improved")).first()
        if not num_improved:
            return paths.drop("improved")
        prefixes = (
            paths.where("improved").drop("improved").toDF("source", "via", "head")
        )
        suffixes = broadcast_if_small(
            paths.drop("improved").toDF("via", "target", "tail"), num_paths
        )
        candidate_paths = (
            prefixes.repartition(parallelism, "source")
            .join(suffixes, "via")
            .where(col("source") != col("target"))
            .select("source", "target", (col("head") + col("tail")).alias("found"))
        )
        old_length = F.min("length")
        new_length = F.min("found")
        is_improved = coalesce(exceeds(old_length, new_length), old_length.isNull())
        paths = materialize(
            candidate_paths.unionByName(paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                least(old_length, new_length).alias("length"),
                is_improved.alias("improved"),
            )
        )


def find_roots(pointers: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to find each ``node``'s ``root`` and its distance in ``hops``.

    A root is its own parent. Uses pointer jumping: each iteration doubles every pointer's span.
    """
    is_root = col("node") == col("parent")
    ancestors = materialize(
        pointers.select("node", "parent", (~is_root).cast("int"), is_root).toDF(
            "node", "root", "hops", "arrived"
        )
    )
    while True:
        num_nodes, num_resolved = ancestors.agg(count("*"), count_if("arrived")).first()
        if num_resolved == num_nodes:
            return ancestors.drop("arrived")
        lookup = broadcast_if_small(
            ancestors.toDF("root", "next", "further", "arrives"), num_nodes
        )
        next_ancestors = ancestors.join(lookup, "root").select(
            "node", "next", col("hops") + col("further"), "arrives"
        )
        ancestors = materialize(next_ancestors.toDF(*ancestors.columns))
