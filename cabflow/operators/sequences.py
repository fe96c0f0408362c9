"""Window functions that stay parallel under key skew.

A standard window sorts each key in a single task. :class:`Sequences` first counts the rows per key.
If no key exceeds ``spark.cabflow.maxGroupRows``, it uses a standard window. Otherwise it splits
skewed keys into consecutive ranges (*pieces*), evaluates the window per piece, and merges in a
one-row partial aggregate from each of the key's other pieces. Both paths give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from cabflow.operators.joins import broadcast_if_small, join_null_safe
from cabflow.runtime import materialize, max_group_rows

# Piece ID column: 0 for unsplit keys; at least 1 and increasing in sort order for split keys.
PIECE = "piece"

_PIECES_PER_TASK = 32

# Up to this many skewed keys are collected and used in a filter, which avoids recounting for a join.
_MAX_COLLECTED_KEYS = 100


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be evaluated per piece.

    Attributes:
        within: evaluates the function over a single piece's window.
        digest: computes a piece's partial aggregate, given the sort key of its rows.
        carry: computes a piece's carry-in from the partial aggregates, given a window over the
            key's pieces.
        merge: combines the ``within`` and ``carry`` results into the final value.
    """

    within: Callable[[WindowSpec], Column]
    digest: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def earlier_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def all_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def position() -> Scan:
    """Compute the 1-based row number within each key."""
    return Scan(
        within=row_number().over,
        digest=lambda _: count("*"),
        carry=lambda counts, window: F.sum(counts)
        .over(earlier_rows(window))
        .cast("int"),
        merge=_add,
    )


def previous_row(*columns: str) -> Scan:
    """Get the previous row's ``columns`` as a struct, or null for a key's first row."""
    return _offset_scan(struct(*columns), lag, max_by)


def next_row(*columns: str) -> Scan:
    """Get the next row's ``columns`` as a struct, or null for a key's last row."""
    return _offset_scan(struct(*columns), lead, min_by)


def running_sum(value: Column) -> Scan:
    """Compute the cumulative sum up to and including the current row."""
    return replace(
        _aggregate_scan(F.sum, value, earlier_rows, _add),
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )


def running_count(condition: Column) -> Scan:
    """Count the rows matching ``condition`` up to and including the current row."""
    return running_sum(when(condition, 1).otherwise(0))


def max_before(value: Column) -> Scan:
    """Compute the maximum over all preceding rows, or null for a key's first row."""
    return _aggregate_scan(F.max, value, earlier_rows, greatest)


def group_sum(value: Column) -> Scan:
    """Compute the sum over all rows of the key."""
    return _aggregate_scan(F.sum, value, all_rows, _prefer_carried)


def group_max(value: Column) -> Scan:
    """Compute the maximum over all rows of the key."""
    return _aggregate_scan(F.max, value, all_rows, _prefer_carried)


def _add(within: Column, carried: Column) -> Column:
    return within + coalesce(carried, lit(0))


def _prefer_carried(within: Column, carried: Column) -> Column:
    return coalesce(carried, within)


def _offset_scan(row: Column, offset_fn: Callable, boundary_fn: Callable) -> Scan:
    return Scan(
        within=offset_fn(row).over,
        digest=lambda sort_key: boundary_fn(row, sort_key),
        carry=lambda boundary_rows, window: offset_fn(boundary_rows).over(window),
        merge=coalesce,
    )


def _aggregate_scan(
    agg_fn: Callable, value: Column, frame_fn: Callable, merge_fn: Callable
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(frame_fn(window)),
        digest=lambda _: agg_fn(value),
        carry=lambda partials, window: agg_fn(partials).over(frame_fn(window)),
        merge=merge_fn,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order`` within each key.

    ``pieces`` is an upper bound on the number of pieces that skewed keys were split into. When it
    is 0, the rows have no :data:`PIECE` column.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    pieces: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
        at_most: float = math.inf,
        max_piece_rows: float = math.inf,
    ) -> Sequences:
        """Count the rows per key and split skewed keys into pieces.

        Args:
            sized_by: a DataFrame that is cheaper to count than ``df`` and has at least as many
                rows for every key.
            at_most: a known upper bound on the row count; counting is skipped if within the limit.
            max_piece_rows: a stricter row limit than the session's, for work with superlinear cost.
        """
        limit = min(max_group_rows(df.sparkSession), max_piece_rows)
        key_hash = xxhash64(*keys).alias("_key_hash")
        key_counts = (df if sized_by is None else sized_by).groupBy(key_hash).count()
        skewed_keys = key_counts.where(col("count") > limit)
        skewed_counts = (
            dict(skewed_keys.take(_MAX_COLLECTED_KEYS + 1)) if at_most > limit else {}
        )
        if not skewed_counts:
            return cls(df, keys, order)

        if len(skewed_counts) <= _MAX_COLLECTED_KEYS:
            num_skewed_keys = len(skewed_counts)
            num_skewed_rows = sum(skewed_counts.values())
            unsplit_df = df.where(~key_hash.isin(*skewed_counts))
            skewed_df = df.where(key_hash.isin(*skewed_counts))
        else:
            skewed_keys = materialize(skewed_keys)
            num_skewed_keys, num_skewed_rows = skewed_keys.agg(
                count("*"), F.sum("count")
            ).first()
            skewed_keys = broadcast_if_small(skewed_keys, num_skewed_keys)
            hashed_df = df.select("*", key_hash)
            unsplit_df = hashed_df.join(skewed_keys, "_key_hash", "anti").select(
                *df.columns
            )
            skewed_df = hashed_df.join(skewed_keys, "_key_hash", "semi").select(
                *df.columns
            )
        unsplit_df = unsplit_df.withColumn(PIECE, lit(0))
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        min_pieces = math.ceil(num_skewed_rows / limit)
        num_partitions = max(min_pieces // _PIECES_PER_TASK, parallelism)
        split_df = _split_into_pieces(skewed_df, [*keys, *order], num_partitions, limit)
        return cls(
            unsplit_df.unionByName(split_df),
            keys,
            order,
            min_pieces + 2 * num_partitions + num_skewed_keys,
        )

    @property
    def piece_keys(self) -> list[str]:
        """The partition columns: the keys, plus the piece ID if any key was split."""
        return [*self.keys, PIECE] if self.pieces else list(self.keys)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Apply a row-wise transformation that preserves the key, order and piece columns."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> Sequences:
        """Filter rows by ``condition``; later scans see only the remaining rows."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Sequences:
        """Add columns computed from row-wise expressions."""
        return replace(self, rows=self.rows.withColumns(columns))

    def numbered(self, name: str, **scans: Scan) -> Sequences:
        """Run ``scans`` and add :func:`position` as ``name``, which breaks ties in later scans."""
        return replace(self.scan(**{name: position()}, **scans), order=[name])

    def scan(self, **scans: Scan) -> Sequences:
        """Add one column per window function."""
        piece_window = Window.partitionBy(*self.piece_keys).orderBy(*self.order)
        if not self.pieces:
            return self.with_columns(
                **{name: s.within(piece_window) for name, s in scans.items()}
            )

        joined = join_null_safe(
            self.rows, self._carries(scans), self.piece_keys, "left"
        )
        merged_cols = {
            name: scan.merge(scan.within(piece_window), col("_carried")[name])
            for name, scan in scans.items()
        }
        return replace(self, rows=joined.withColumns(merged_cols).drop("_carried"))

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self.order)
        partials = (
            self.rows.where(col(PIECE) > 0)
            .groupBy(*self.piece_keys)
            .agg(*(scan.digest(sort_key).alias(name) for name, scan in scans.items()))
        )
        key_window = Window.partitionBy(*self.keys).orderBy(PIECE)
        carry_cols = [
            scan.carry(col(name), key_window).alias(name)
            for name, scan in scans.items()
        ]
        carries = partials.select(
            *self.piece_keys, struct(*carry_cols).alias("_carried")
        )
        return broadcast_if_small(materialize(carries), self.pieces)


def _split_into_pieces(
    df: DataFrame, order: list[str], num_partitions: int, limit: int
) -> DataFrame:
    """Range-partition and sort the rows, then split them into pieces of at most ``limit`` rows.

    A unique row ID lets a partition boundary fall between identical rows. It is materialized before
    the shuffle so that a retried task sends each row to the same partition as the first attempt.
    """
    with_id = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    sorted_df = with_id.repartitionByRange(
        num_partitions, *order, "_serial"
    ).sortWithinPartitions(*order)
    piece_id = expr(f"monotonically_increasing_id() DIV {limit}") + 1
    return materialize(sorted_df.select(*df.columns, piece_id.alias(PIECE)))
