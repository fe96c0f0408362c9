"""Exact top-k maximum inner product search, using one ball tree per shard.

Vectors are sorted by the signs of their components and range-partitioned into *regions* of bounded
size, each holding a few shards. Duplicate vectors can span regions like any others. A query
searches its home region first, then progressively wider *rings* of neighbouring regions. Its kth
best score serves as a pruning threshold, passed between leaves and shards within a task, and
between rings through a small materialized table. Each task processes one region and one bounded
bucket of queries (the ``lot`` column), and returns only matches that beat the threshold.

Each component ``x`` is quantized to ``floor(scale * x)``. Scores are exact integers, clamped to the
range of a long, and ties are broken by the smaller id. A row is dropped if its id or vector is
null, or a component is null or not finite. Shorter vectors are zero-padded. Duplicate rows are
treated as separate candidates or queries. Other columns are ignored regardless of their names. The
result is empty if there are no queries or no candidates.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from cabflow.functions.vectorized import expand_ranges
from cabflow.llm.ball_tree import NO_MATCH, BallTree, TopKMatches
from cabflow.llm.batches import to_list_array, value_lengths
from cabflow.runtime import store
from cabflow.sources.files import Location

_MATCH_SCHEMA = (
    "serial bigint, query_id bigint, vec_id bigint, score bigint, is_own boolean"
)

_NUM_SIGN_BITS = 32
_RING_GROWTH = 16
_QUERY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class IndexConfig:
    """The quantization scale, and size settings that do not affect results.

    Attributes:
        leaf_size: maximum number of vectors per leaf.
        shard_values: approximate number of vector components per ball tree.
        task_values: approximate number of vector components per region and per query bucket.
    """

    scale: float = 256
    leaf_size: int = 128
    shard_values: int = 1 << 20
    task_values: int = 1 << 23


@dataclass(frozen=True)
class VectorIndex:
    """A sharded ball tree index.

    ``shards`` holds the ``tree`` and ``region`` of each shard. ``regions`` lists the region ids, and
    ``first_signs`` the smallest sign key in each.
    """

    shards: DataFrame
    regions: np.ndarray
    first_signs: np.ndarray
    shape: IndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, shape: IndexConfig = IndexConfig()
    ) -> VectorIndex:
        """Index the valid rows of a DataFrame with ``vec_id`` and ``embedding`` columns."""
        valid_df = _prepare_vectors(vectors, shape)
        count, dimension = _get_count_and_dimension(valid_df)
        per_shard = max(shape.shard_values // dimension, 1)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_regions = max(math.ceil(count * dimension / shape.task_values), parallelism)
        sort_cols = ["signs", "vec_id", "serial"]
        sorted_df = valid_df.repartitionByRange(
            num_regions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        trees_df = sorted_df.withColumn("region", spark_partition_id()).mapInArrow(
            partial(_build_shard_trees, shape=shape, per_shard=per_shard),
            "region int, signs bigint, tree binary",
        )
        shards = store(trees_df)
        region_starts = sorted(shards.groupBy("region").agg(F.min("signs")).collect())
        return cls(shards, *np.array(region_starts, np.int64).reshape(-1, 2).T, shape)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> VectorIndex:
        """Load an index saved by :meth:`write`. Trees are read lazily, at search time."""
        metadata = json.loads(Location(spark, f"{folder}/index.json").read_text())
        arrays = (
            np.array(metadata[name], np.int64) for name in ("regions", "first_signs")
        )
        return cls(
            spark.read.parquet(f"{folder}/shards"),
            *arrays,
            IndexConfig(**metadata["shape"]),
        )

    def write(self, folder: str) -> None:
        """Save the index to a new folder. It becomes readable only once fully written."""
        self.shards.write.option("compression", "zstd").parquet(f"{folder}/shards")
        metadata = {
            "regions": self.regions.tolist(),
            "first_signs": self.first_signs.tolist(),
        }
        target = Location(self.shards.sparkSession, f"{folder}/index.json")
        target.publish_text(json.dumps(metadata | {"shape": asdict(self.shape)}))

    def union(self, other: VectorIndex) -> VectorIndex:
        """Combine two indexes, such as a saved index and one built from a new batch.

        No trees are rebuilt. The regions of both are merged into one sort order, so a query visits
        the nearest regions of each index first and shares its kth best score between them.
        """
        if other.shape.scale != self.shape.scale:
            raise ValueError(
                f"The scales {self.shape.scale} and {other.shape.scale} differ"
            )
        offset = int(self.regions.max(initial=-1)) + 1
        shards = self.shards.unionByName(
            other.shards.withColumn("region", col("region") + offset)
        )
        regions = np.append(self.regions, other.regions + offset)
        first_signs = np.append(self.first_signs, other.first_signs)
        order = np.argsort(first_signs, kind="stable")
        return VectorIndex(shards, regions[order], first_signs[order], self.shape)

    def search(self, queries: DataFrame, k: int, skip_own: bool = False) -> DataFrame:
        """Return the top ``k`` matches for each query, or all matches if there are fewer.

        Args:
            queries: a DataFrame of any size with ``vec_id`` and ``embedding`` columns.
            skip_own: exclude self-matches, for queries that are rows of the indexed table.

        Returns:
            A DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        queries = _prepare_vectors(queries, self.shape)
        search_k = k + skip_own
        count, dimension = _get_count_and_dimension(queries)
        num_buckets = max(math.ceil(count * dimension / self.shape.task_values), 1)
        top_df = _select_top_k(
            queries.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0), search_k
        )
        ring = range(1)
        while ring.start < len(self.regions):
            thresholds = top_df.where(col("rank") == search_k).select(
                "serial", col("score").alias("floor"), col("vec_id").alias("floor_id")
            )
            ring_df = self._search_ring(
                queries.join(thresholds, "serial", "left"), ring, num_buckets, search_k
            )
            top_df = store(_select_top_k(top_df.drop("rank").union(ring_df), search_k))
            ring = range(ring.stop, min(ring.stop * _RING_GROWTH, len(self.regions)))

        if skip_own:
            self_rank = F.min(when(col("is_own"), col("rank"))).over(
                Window.partitionBy("serial")
            )
            top_df = _select_top_k(
                top_df.withColumn("own", self_rank).where("rank IS DISTINCT FROM own"),
                k,
            )
        return top_df.select("query_id", "rank", "vec_id", "score")

    def _search_ring(
        self, queries: DataFrame, ring: range, num_buckets: int, k: int
    ) -> DataFrame:
        """Return the matches that beat each query's threshold (``floor``) in one ring of regions."""
        scale, keys = self.shape.scale, ["region", "lot"]

        def search_group(group_queries: pa.Table, shards: pa.Table) -> pa.Table:
            return _search_region(group_queries, shards, k, scale)

        probes = queries.withColumn("region", explode(self._regions_in(ring)))
        probes = probes.withColumn(
            "lot", pmod(xxhash64("serial"), num_buckets).cast("int")
        )
        replicas = self.shards.withColumn(
            "lot", explode(sequence(lit(0), lit(num_buckets - 1)))
        )
        # Fix the partition count: AQE would coalesce these small but compute-heavy partitions.
        num_partitions = num_buckets * len(self.regions)
        left, right = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (probes, replicas)
        )
        return left.cogroup(right).applyInArrow(search_group, _MATCH_SCHEMA)

    def _regions_in(self, ring: range) -> Column:
        """Return each query's regions at the ``ring`` positions of its probe order.

        The order is: home region, next, previous, second next, and so on.
        """
        regions = self.regions
        first_signs = self.first_signs
        positions = np.array(ring)
        offsets = np.where(positions % 2, (positions + 1) // 2, -(positions // 2))

        def assign_regions(signs: pa.Array, salts: pa.Array) -> pa.Array:
            low, high = (
                np.searchsorted(first_signs, signs, side) for side in ("left", "right")
            )
            home = np.maximum(
                high - 1 - salts.to_numpy() % np.maximum(high - low, 1), 0
            )
            region_ids = regions[(home[:, None] + offsets) % len(regions)].astype(
                np.int32
            )
            return to_list_array(
                region_ids.ravel(), len(offsets) * np.arange(len(home) + 1)
            )

        return arrow_udf(assign_regions, "array<int>")("signs", F.hash("serial"))


def _prepare_vectors(vectors: DataFrame, shape: IndexConfig) -> DataFrame:
    """Drop invalid rows, then add a row id (``serial``) and the leading sign bits (``signs``)."""
    is_finite = forall(
        "embedding", lambda x: F.abs(x.cast("double") * shape.scale) < math.inf
    )
    prefix = F.slice("embedding", 1, _NUM_SIGN_BITS)
    zero = lit(0).cast("bigint")
    signs = aggregate(prefix, zero, lambda acc, x: 2 * acc + (x > 0).cast("bigint"))
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    key_cols = {"signs": signs, "serial": monotonically_increasing_id()}
    return store(df.where(isnotnull("vec_id") & is_finite).withColumns(key_cols))


def _get_count_and_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension (at least 1)."""
    return tuple(
        df.agg(F.count("*"), greatest(F.max(size("embedding")), lit(1))).first()
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("serial").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).where(col("rank") <= k)


def _quantize(vectors: pa.ListArray, scale: float) -> np.ndarray:
    """Quantize vectors to integer values and return them as a zero-padded matrix."""
    lengths = value_lengths(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return np.floor(matrix * scale)


def _build_shard_trees(
    batches: Iterator[pa.RecordBatch], shape: IndexConfig, per_shard: int
) -> Iterator[pa.RecordBatch]:
    """Split a region's sorted rows into shards and yield one serialized ball tree per shard."""

    def build_shard(rows: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _quantize(rows["embedding"], shape.scale)
        with np.errstate(all="ignore"):
            tree = BallTree.build(rows["vec_id"].to_numpy(), vectors, shape.leaf_size)
        return (
            rows[:1]
            .select(["region", "signs"])
            .append_column("tree", pa.array([bytes(tree)]))
        )

    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        end = len(rows) - len(rows) % per_shard
        yield from (
            build_shard(rows[start : start + per_shard])
            for start in range(0, end, per_shard)
        )
        remainder = [rows[end:]]
    yield from map(build_shard, filter(len, remainder))


def _search_region(
    queries: pa.Table, shards: pa.Table, k: int, scale: float
) -> pa.Table:
    """Search all shards of a region for each query batch, highest mean score bound first."""
    trees = (
        [BallTree.load(tree.as_py()) for tree in shards["tree"]] if len(queries) else []
    )
    names = [column.split()[0] for column in _MATCH_SCHEMA.split(",")]
    schema = pa.schema(dict.fromkeys(names, pa.int64()) | {"is_own": pa.bool_()})
    matches = []
    for batch in (
        queries.sort_by("signs").to_batches(_QUERY_BATCH_SIZE) if trees else ()
    ):
        thresholds = (
            batch[n].fill_null(v).to_numpy()
            for n, v in zip(("floor", "floor_id"), NO_MATCH)
        )
        with np.errstate(all="ignore"):
            top_k = TopKMatches(_quantize(batch["embedding"], scale), k, *thresholds)
            all_queries = np.arange(len(batch))
            for tree in sorted(
                trees, key=lambda tree: -tree.bounds(0, top_k, all_queries).mean()
            ):
                tree.search(top_k)
            query_idx, ids, scores = top_k.found()
            row_ids, query_ids = (
                batch[name].to_numpy()[query_idx] for name in ("serial", "vec_id")
            )
            is_own = ids == query_ids
            is_own[is_own] = scores[is_own] == top_k.own_scores(query_idx[is_own])
        matches.append(
            pa.record_batch([row_ids, query_ids, ids, scores, is_own], schema=schema)
        )
    return pa.Table.from_batches(matches, schema)
