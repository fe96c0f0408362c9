"""Join helpers that broadcast a DataFrame only when it is known to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from cabflow.runtime import materialize, max_broadcast_rows

# Bytes of variable-width data that count as one additional narrow row in size estimates.
_NARROW_ROW_BYTES = 64
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the upper bound ``max_rows`` is small, else a sort-merge join.

    In the sort-merge join, adaptive query execution splits skewed partitions.
    """
    is_small = max_rows <= max_broadcast_rows(df.sparkSession)
    return df.hint("broadcast" if is_small else "merge")


def measured(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and choose its join strategy from its row count and byte size."""
    df = materialize(df)
    variable_width_cols = (
        df[name] for name, dtype in df.dtypes if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    )
    size_aggs = (
        F.sum(octet_length(column.cast("string"))) for column in variable_width_cols
    )
    num_rows, *byte_sizes = df.agg(count("*"), *size_aggs).first()
    return broadcast_if_small(
        df, num_rows + sum(filter(None, byte_sizes)) // _NARROW_ROW_BYTES
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that a null key matches a null key."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
