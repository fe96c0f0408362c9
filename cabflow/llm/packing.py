"""Bin packing of document pieces into as few fixed-length sequences as possible.

Pieces are hash-partitioned into *pools* of bounded size, each a representative sample of the piece
lengths. Each pool is packed by several *islands* of the :mod:`~cabflow.llm.genetic` algorithm,
which run as separate groups in a Spark job. After each epoch, a shuffle migrates each island's best
packing to the next island in its pool. The lowest-cost packing is selected for each pool, and is
never worse than best-fit decreasing on that pool. The result is independent of input partitioning.

Duplicate pieces are all packed, and empty input produces no sequences.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabflow.llm.genetic import Island
from cabflow.operators.sequences import Sequences, position
from cabflow.runtime import store_in_outer_scope, store, working_data

_ISLANDS_PER_TASK = 256

_INDIVIDUAL_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "sizes": pa.list_(pa.int32()),
        "packing": pa.list_(pa.int32()),
        "cost": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Tuning parameters for the genetic packing algorithm.

    Attributes:
        pool_pieces: target number of pieces per pool.
        islands: number of populations per pool.
        population: number of packings that each island keeps.
        epochs: number of evolution rounds. The best packings migrate between rounds.
        generations: number of offspring per island per epoch.
    """

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 3
    epochs: int = 3
    generations: int = 10
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    Existing columns with those names are overwritten. Pieces of equal length are interchangeable,
    and each duplicate row is placed separately.

    Args:
        pieces: rows with a ``length`` from 1 to ``capacity``, as returned by
            :func:`~cabflow.llm.pieces.tokenize_into_pieces`. Any other length raises an error.
    """
    valid_length = when(col("length").between(1, capacity), col("length").cast("int"))
    size = valid_length.otherwise(
        raise_error(f"A piece must have 1 to {capacity} tokens")
    )
    with working_data():
        rows = store(
            pieces.select(
                monotonically_increasing_id().alias("serial"),
                size.alias("size"),
                xxhash64("*").alias("content"),
                struct("*").alias("row"),
            )
        )
        pools = store(_assign_pools(rows.drop("row"), config.pool_pieces))
        best_packings = _evolve_packings(
            pools.select("pool", "sizes"), capacity, config
        )
        items = pools.join(best_packings, "pool").select(
            "pool",
            posexplode(arrays_zip("serials", "sizes", "packing")).alias("rank", "item"),
        )
        sequence_window = Window.partitionBy("pool", "item.packing").orderBy(
            desc("rank")
        )
        assignments = items.select(
            col("item.serials").alias("serial"),
            (shiftleft("pool", 32) + col("item.packing")).alias("sequence_id"),
            (F.sum("item.sizes").over(sequence_window) - col("item.sizes")).alias(
                "offset"
            ),
        )
        row = col("row").withField("sequence_id", col("sequence_id"))
        packed = rows.join(assignments, "serial").select(
            row.withField("offset", col("offset"))
        )
        return store_in_outer_scope(packed.toDF("row").select("row.*"))


def build_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Group packed pieces with ``ids`` into sequences with padded ``ids`` and ``segments``."""
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    ids = flatten("segments.ids")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_segments.alias("segments"))
        .select(
            "sequence_id",
            concat(ids, array_repeat(lit(pad_id), capacity - F.size(ids))).alias("ids"),
            transform("segments", lambda segment: segment.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def _assign_pools(df: DataFrame, pool_size: int) -> DataFrame:
    """Hash pieces into pools, returning each ``pool``'s ``serials`` and ``sizes`` sorted by size."""
    num_pools = max(math.ceil(df.count() / pool_size), 1)
    numbered = Sequences.of(df, ["content"], ["size"]).scan(copy=position()).rows
    piece_hash = xxhash64("content", "copy").alias("lottery")
    members = sort_array(collect_list(struct("size", piece_hash, "serial"))).alias(
        "members"
    )
    pools = numbered.groupBy(pmod(piece_hash, num_pools).alias("pool")).agg(members)
    return pools.selectExpr(
        "pool", "members.serial AS serials", "members.size AS sizes"
    )


def _evolve_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return the lowest-cost ``packing`` for each ``pool``."""
    island_ids = explode(sequence(lit(0), lit(config.islands - 1)))
    individuals = pools.select("pool", island_ids.alias("island"), "sizes")
    # Islands are small but CPU-intensive, so AQE must not coalesce their partitions.
    parallelism = pools.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        pools.count() * config.islands // _ISLANDS_PER_TASK, parallelism
    )
    for epoch in range(config.epochs):
        by_island = individuals.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        run_epoch = _make_epoch_fn(epoch, capacity, config)
        individuals = by_island.applyInArrow(
            run_epoch, from_arrow_schema(_INDIVIDUAL_SCHEMA)
        )
    return individuals.groupBy("pool").agg(
        F.min(struct("cost", "packing"))["packing"].alias("packing")
    )


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def run_epoch(individuals: pa.Table) -> pa.Table:
        pool_id = individuals["pool"][0].as_py()
        island_id = individuals["island"][0].as_py()
        sizes = individuals["sizes"][0].values.to_numpy()
        island = Island(sizes, capacity, [config.seed, pool_id, island_id, epoch])
        if epoch:
            population = [
                row.values.to_numpy().astype(np.int64) for row in individuals["packing"]
            ]
        else:
            population = island.founders(config.population, with_greedy=island_id == 0)
        survivors = island.evolve(population, config.population, config.generations)
        assignments = [(island_id, packing) for packing in survivors]
        assignments.append(((island_id + 1) % config.islands, survivors[0]))
        rows = [
            (pool_id, target_island, sizes, p.astype(np.int32), island.cost(p))
            for target_island, p in assignments
        ]
        return pa.table(list(zip(*rows)), schema=_INDIVIDUAL_SCHEMA)

    return run_epoch
