"""Exact quantiles for groups of any size.

The built-in ``percentile`` holds every distinct value of a group in one task's memory. This module
counts equal values before the shuffle and derives quantiles from the cumulative count.
Quantile p is linearly interpolated at position p * (size - 1) of the sorted values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnan, lit, when

from cabflow.functions.ranges import is_within_fences
from cabflow.operators.sequences import Sequences, group_max, group_sum, running_sum
from cabflow.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """A sorted frequency table per group: each distinct ``value`` and its ``frequency``."""

    values: Sequences

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        frequency: Column | int = 1,
        labels: Sequence[str] = (),
    ) -> Distribution:
        """Count a column's values per key, excluding null and NaN.

        Args:
            frequency: weight of each row.
            labels: extra columns to break the counts down by; they do not define separate groups.
        """
        value = col(value_col)
        counts = (
            df.where(value.isNotNull() & ~isnan(value))
            .groupBy(*keys, value.alias("value"), *labels)
            .agg(F.sum(lit(frequency)).alias("frequency"))
        )
        return cls(Sequences.of(materialize(counts), keys, ["value", *labels]))

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Return one row per group with its keys, ``size`` and the named quantiles."""
        last_rows = self.with_quantiles(**probabilities).rows.where(
            col("_reached") == col("size")
        )
        return last_rows.select(*self.values.keys, "size", *probabilities)

    def without_outliers(self) -> Distribution:
        """Keep values strictly inside their group's outlier fences, adding the :data:`QUARTILES` used."""
        is_inlier = is_within_fences(col("value"), col("q1"), col("q3"))
        return Distribution(self.with_quantiles(**QUARTILES).where(is_inlier))

    def with_quantiles(self, **probabilities: float) -> Sequences:
        """Add the group's ``size`` and named quantiles to each value."""
        frequency = col("frequency")
        cumulative = self.values.scan(
            _reached=running_sum(frequency), size=group_sum(frequency)
        )
        first_rank = col("_reached") - frequency
        bounds, interpolated = {}, {}
        for name, probability in probabilities.items():
            rank = (col("size") - 1) * probability
            low, high = f"_{name}_low", f"_{name}_high"
            bounds[low] = group_max(when(first_rank <= floor(rank), col("value")))
            bounds[high] = group_max(when(first_rank <= ceil(rank), col("value")))
            interpolated[name] = col(low) + (col(high) - col(low)) * (
                rank - floor(rank)
            )
        return cumulative.scan(**bounds).with_columns(**interpolated)
