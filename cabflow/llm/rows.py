"""Document keys, and join and grouping helpers that avoid skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from cabflow.functions.vectorized import Records, flat_map
from cabflow.operators.components import connected_components, find_component_roots
from cabflow.operators.joins import broadcast_if_small
from cabflow.runtime import materialize, max_group_rows

# Composite document key. The variant is a hash of the text and distinguishes texts sharing an id.
KEY_COLUMNS = ("doc_id", "variant")

# Maximum number of tasks that the rows of one key can be spread across.
_NUM_SALTS = 1024


def key_columns() -> list[Column]:
    """Return the expressions that compute :data:`KEY_COLUMNS` for a document row."""
    variant = xxhash64(text_or_empty()).alias("variant")
    return [col("doc_id").cast("bigint").alias("doc_id"), variant]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD, for code that decodes it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the :data:`KEY_COLUMNS` and ``text`` of each document."""
    return docs.select(*key_columns(), text_or_empty())


def first_row_per_key(rows: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row for each value of ``key``. Tasks prune rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return (
        rows.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each document key with at least one ``kept`` decision.

    Only keys with rows to drop are joined to the documents. Texts are not shuffled while those keys
    are few enough to broadcast, and are shuffled once otherwise. Ties between rows with the same id
    and text are broken by their other columns.

    Args:
        decisions: one decision per row of ``docs``.
    """
    by_key = decisions.groupBy(struct(*KEY_COLUMNS).alias("key"))
    key_stats = by_key.agg(
        count("*").alias("rows"), (count_if("kept") > 0).alias("kept")
    )
    affected_keys = materialize(key_stats.where("rows > 1 OR NOT kept"))
    num_affected, num_duplicated = affected_keys.agg(
        count("*"), count_if("kept")
    ).first()

    keyed = docs.select(struct(*key_columns()).alias("key"), struct("*").alias("row"))
    retained = keyed.join(
        broadcast_if_small(affected_keys, num_affected), "key", "anti"
    )
    if num_duplicated:
        duplicates = keyed.join(
            broadcast_if_small(affected_keys.where("kept"), num_duplicated),
            "key",
            "semi",
        )
        retained = retained.union(
            first_row_per_key(
                duplicates, "key", col("row").dropFields("text").cast("string")
            )
        )
    return retained.select("row.*")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on ``keys``, salting the join key to avoid skew.

    The rows of one key are spread across tasks by a hash of ``salt_cols``, and each lookup row is
    replicated only for the salts that occur with its key. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*salt_cols), _NUM_SALTS))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def join_salting_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Use :func:`salted_join` for hot keys and a plain left join for the rest, when few are hot.

    Hot keys are identified by their hash, so the broadcast size depends only on their count.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    is_hot = col("count") > max_group_rows(rows.sparkSession)
    hot_keys = materialize(
        hashed.groupBy("_hash").count().where(is_hot).select("_hash")
    )
    if not (num_hot := hot_keys.count()):
        return rows.join(lookup, list(keys), "left")
    hot_keys = broadcast_if_small(hot_keys, num_hot)
    hot_rows, other_rows = (
        hashed.join(hot_keys, "_hash", how).drop("_hash") for how in ("semi", "anti")
    )
    hot_joined = salted_join(hot_rows, lookup, keys, salt_cols)
    return other_rows.join(lookup, list(keys), "left").unionByName(hot_joined)


def add_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest ``node`` reachable via the edges between ``a`` and ``b``."""
    forest = flat_map(
        edges.select("a", "b"), [], _reduce_edges, {"a": "bigint", "b": "bigint"}
    )
    graph = materialize(forest.distinct().withColumn("graph", lit(0)))
    components = connected_components(graph, ["graph"]).drop("graph")
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> Records:
    """Return a forest with the same connected components as the edges from ``src`` to ``dst``."""
    node_ids, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    roots = node_ids[find_component_roots(len(node_ids), *np.split(endpoints, 2))]
    return {"a": roots[roots != node_ids], "b": node_ids[roots != node_ids]}


def _reduce_edges(batch: pa.RecordBatch) -> Records:
    forest = spanning_forest(batch["a"].to_numpy(), batch["b"].to_numpy())
    return {"owner": np.zeros(len(forest["a"]), np.int64), **forest}
