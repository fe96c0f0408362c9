"""Row expansion by count and uniform per-group sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cabflow.operators.joins import join_null_safe, measured
from cabflow.runtime import max_group_rows

# Number of hash buckets in a group for each row to be sampled from it.
_BUCKETS_PER_SAMPLE = 32


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a 1-based ``copy`` index.

    Very large counts are split across tasks. ``df`` is scanned twice.
    """
    spark = df.sparkSession
    num_copies = col(count_col)
    offset = col("_done")
    chunk_size = max_group_rows(spark)
    extra_chunks = (
        df.where(num_copies > chunk_size)
        .withColumn(
            "_done", explode(sequence(lit(chunk_size), num_copies - 1, lit(chunk_size)))
        )
        .repartition(spark.sparkContext.defaultParallelism, "_done", count_col)
    )
    chunks = df.withColumn("_done", lit(0)).union(extra_chunks)
    copy_indices = sequence(offset + 1, least(offset + chunk_size, num_copies))
    return chunks.withColumn("copy", explode(copy_indices)).drop("_done", count_col)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows per group, or all rows of a smaller group.

    Duplicate rows count separately. Uses systematic sampling: rows are ordered by a seeded hash of
    their values and selected at regular intervals from a random offset. The first pass only counts
    rows per hash bucket, and the second shuffles only the few buckets containing a sampled row.
    Each sampled row's ``weight`` is the number of input rows it represents.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    bucketed = df.withColumn("_cell", pmod(row_hash, sample_size * _BUCKETS_PER_SAMPLE))
    count = col("_count")
    total = col("_total")
    group_window = Window.partitionBy(*keys)
    num_samples = least(total, lit(sample_size))
    offset = pmod(xxhash64(lit(seed), *keys), total)

    def count_samples(rows_before: Column) -> Column:
        """Return how many of the ``count`` rows after the first ``rows_before`` are sampled."""
        low, high = (
            rank * num_samples + offset for rank in (rows_before, rows_before + count)
        )
        return call_function("div", high, total) - call_function("div", low, total)

    sampled_buckets = (
        bucketed.groupBy(*keys, "_cell")
        .agg(F.count("*").alias("_count"))
        .withColumn("_total", F.sum(count).over(group_window))
        .withColumn("_before", F.sum(count).over(group_window.orderBy("_cell")) - count)
        .where(count_samples(col("_before")) > 0)
    )
    bucket_window = Window.partitionBy(*keys, "_cell").orderBy(row_hash, *df.columns)
    rows_before = col("_before") + F.sum(count).over(bucket_window) - count
    return (
        join_null_safe(
            bucketed, measured(sampled_buckets.drop("_count")), [*keys, "_cell"]
        )
        .groupBy(*bucketed.columns, "_total", "_before")
        .agg(F.count("*").alias("_count"))
        .withColumn("_draws", count_samples(rows_before).cast("int"))
        .withColumn("weight", explode(array_repeat(total / num_samples, "_draws")))
        .select(*keys, *df.drop(*keys).columns, "weight")
    )
