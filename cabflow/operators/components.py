"""Connected components, computed by recursively contracting subgraphs of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, struct

from cabflow.functions.vectorized import Records, flat_map, unpack
from cabflow.operators.sequences import Sequences
from cabflow.runtime import materialize


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``node`` and ``component`` (its smallest node ID) for every edge endpoint.

    Each key defines a separate graph, with undirected edges between integer nodes ``a`` and ``b``.
    A large graph is split into pieces, and the links between their local components form a smaller
    graph that is solved recursively. This converges fastest when adjacent nodes have similar IDs.
    ``edges`` is read twice.
    """
    graphs = Sequences.of(edges, keys, ["a", "b"])
    edge_list = collect_list(struct("a", "b")).alias("edges")
    subgraphs = graphs.rows.groupBy(*graphs.piece_keys).agg(edge_list)
    local_labels = flat_map(
        subgraphs,
        keys,
        _find_local_components,
        {"node": "bigint", "component": "bigint"},
    )
    if not graphs.pieces:
        return local_labels

    local_labels = materialize(local_labels)
    min_labels = local_labels.groupBy(*keys, "node").agg(
        F.min("component").alias("lowest")
    )
    links = (
        local_labels.join(min_labels, [*keys, "node"])
        .where(col("component") != col("lowest"))
        .select(*keys, col("component").alias("a"), col("lowest").alias("b"))
    )
    merged = connected_components(materialize(links.distinct()), keys)
    relabelled = min_labels.join(
        merged.withColumnRenamed("node", "lowest"), [*keys, "lowest"], "left"
    )
    component = coalesce("component", "lowest").alias("component")
    return materialize(relabelled.select(*keys, "node", component))


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_local_components(batch: pa.RecordBatch) -> Records:
    edges, _ = unpack(batch["edges"])
    unique_ids, endpoints = np.unique(
        np.append(edges["a"], edges["b"]), return_inverse=True
    )
    nodes, endpoints = np.unique(
        np.tile(edges["owner"], 2) * len(unique_ids) + endpoints, return_inverse=True
    )
    node_ids = unique_ids[nodes % len(unique_ids)]
    root = find_component_roots(len(nodes), *np.split(endpoints, 2))
    return {
        "owner": nodes // len(unique_ids),
        "node": node_ids,
        "component": node_ids[root],
    }
