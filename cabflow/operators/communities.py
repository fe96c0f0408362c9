"""Modularity-based community detection, based on the Louvain method of Blondel et al. (2008).

Each pass uses joins and aggregations to find the best community (``zone``) for every node, assuming
no other node moves. Candidate moves are ranked by gain per degree. A move is accepted only if its
gain exceeds the worst-case loss from all higher-ranked moves, so moves within a pass never conflict
and modularity strictly increases. Moving nodes of the aggregated community graph merges
communities. The two phases alternate until neither improves modularity. Gains are integers, so
ties are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from cabflow.operators.joins import broadcast_if_small
from cabflow.operators.sequences import Sequences, running_sum
from cabflow.runtime import store_in_outer_scope, materialize, store, working_data


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each node to a community, returning ``node``, ``degree`` and ``zone``.

    ``edges`` holds undirected edges between integer nodes ``a`` and ``b``, with an integer
    ``weight``. The result is a local optimum: neither moving one node nor merging two communities
    increases modularity. It is deterministic regardless of size limits and partitioning.
    """
    with working_data():
        graph = _Graph(
            edges.select("a", "b", "weight").union(edges.select("b", "a", "weight"))
        )
        zones = graph.singletons
        while True:
            zones, _ = graph.improve(zones)
            zone_graph = _Graph(graph.arcs_between(zones))
            merged, num_passes = zone_graph.improve(zone_graph.singletons)
            if not num_passes:
                return store_in_outer_scope(zones)
            mapping = merged.select("node", "zone").toDF("zone", "merged")
            zones = store(
                zones.join(mapping, "zone").selectExpr("node", "degree", "merged zone")
            )


class _Graph:
    """A weighted graph stored as one arc per edge direction, plus a self-loop on every node."""

    def __init__(self, arcs: DataFrame) -> None:
        with_loops = arcs.union(arcs.select("a", "a", lit(0)))
        self._arcs = store(
            with_loops.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )
        degrees = self._arcs.groupBy(col("a").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        self.singletons = materialize(degrees.withColumn("zone", col("node")))
        self._nodes, self._volume = self.singletons.agg(
            count("*"), F.sum("degree")
        ).first()

    def arcs_between(self, zones: DataFrame) -> DataFrame:
        """Return the arcs with each endpoint replaced by its zone."""
        endpoints = self._with_ends(zones)
        return endpoints.select("at_a.zone", "at_b.zone", "weight").toDF(
            "a", "b", "weight"
        )

    def improve(self, zones: DataFrame) -> tuple[DataFrame, int]:
        """Move nodes until convergence; return the zones and the number of passes with moves."""
        num_passes = 0
        while not (candidates := materialize(self._wishes(zones))).isEmpty():
            with_moves = zones.join(
                self._small(self._granted(candidates)), "node", "left"
            )
            zones = store(
                with_moves.selectExpr(
                    "node", "degree", "coalesce(target, zone) AS zone"
                )
            )
            num_passes += 1
        return zones, num_passes

    def _wishes(self, zones: DataFrame) -> DataFrame:
        """Return candidate moves: each node's best ``target``, if moving alone has ``gain`` > 0."""
        volumes = zones.groupBy(col("zone").alias("target")).agg(
            F.sum("degree").alias("volume")
        )
        is_current_zone = col("target") == col("zone")
        other_volume = col("volume") - when(is_current_zone, col("degree")).otherwise(0)
        score = _multiply_counts(col("pull"), lit(self._volume)) - _multiply_counts(
            col("degree"), other_volume
        )
        best = F.max(struct(score.alias("merit"), "target"))
        gain = best.merit - F.max(when(is_current_zone, score))
        return (
            self._with_ends(zones)
            .groupBy(
                "at_a.node",
                "at_a.degree",
                "at_a.zone",
                col("at_b.zone").alias("target"),
            )
            .agg(F.sum(expr("if(a = b, 0, weight)")).alias("pull"))
            .join(self._small(volumes), "target")
            .groupBy("node", "degree", "zone")
            .agg(best.target.alias("target"), gain.alias("gain"))
            .where("gain > 0")
            .withColumn(
                "rank", struct(-col("gain").cast("double") / col("degree"), "node")
            )
        )

    def _granted(self, candidates: DataFrame) -> DataFrame:
        """Return ``node`` and ``target`` for moves that gain under any set of higher-ranked moves.

        A move's gain is reduced by each node that leaves the same source zone or enters the same
        target zone, and by each neighbour that leaves its target zone or enters its source zone.
        """
        conflicts = expr("int(at_a.target = at_b.zone) + int(at_a.zone = at_b.target)")
        lost_weights = (
            self._with_ends(candidates)
            .where("at_b.rank < at_a.rank")
            .groupBy(col("a").alias("node"))
            .agg(F.sum(col("weight") * conflicts).alias("missed"))
        )
        for zone_col, sum_col in (("zone", "leaving"), ("target", "entering")):
            ranked = Sequences.of(candidates, [zone_col], ["rank"], at_most=self._nodes)
            scanned = ranked.scan(**{sum_col: running_sum(col("degree"))})
            candidates = scanned.rows.select(*candidates.columns, sum_col)
        volume_penalty = _multiply_counts(
            col("degree"), expr("leaving + entering - 2 * degree")
        )
        max_loss = volume_penalty + _multiply_counts(
            coalesce("missed", lit(0)), lit(self._volume)
        )
        with_losses = candidates.join(self._small(lost_weights), "node", "left")
        return with_losses.where(col("gain") > max_loss).select("node", "target")

    def _with_ends(self, nodes: DataFrame) -> DataFrame:
        """Inner join the arcs to ``nodes``, adding the endpoint rows as ``at_a`` and ``at_b``."""
        arcs = self._arcs
        for endpoint in ("a", "b"):
            rows = nodes.select(
                col("node").alias(endpoint), struct("*").alias(f"at_{endpoint}")
            )
            arcs = arcs.join(self._small(rows), endpoint)
        return arcs

    def _small(self, per_node_df: DataFrame) -> DataFrame:
        return broadcast_if_small(per_node_df, self._nodes)


def _multiply_counts(a: Column, b: Column) -> Column:
    """Multiply two counts as decimals, since the product may overflow 64 bits."""
    return a.cast("decimal(18, 0)") * b.cast("decimal(18, 0)")
