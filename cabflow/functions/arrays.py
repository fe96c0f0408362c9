"""Helpers for array and struct columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    explode,
    floor,
    get,
    greatest,
    lit,
    size,
    struct,
    when,
)


def record(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def array_drop_first(array: Column, count: int = 1) -> Column:
    """Return the array without its first ``count`` elements."""
    return F.slice(array, count + 1, size(array))


def array_drop_last(array: Column) -> Column:
    """Return the array without its last element."""
    return F.slice(array, 1, greatest(size(array) - 1, lit(0)))


def array_sum(array: Column) -> Column:
    """Sum the elements from left to right, returning 0 for an empty array."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + x)


def array_max_abs(array: Column) -> Column:
    """Return the maximum absolute value in the array."""
    return greatest(array_max(array), -array_min(array))


def sorted_quantile(sorted_array: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    rank = (size(sorted_array) - 1) * quantile
    low = get(sorted_array, floor(rank).cast("int"))
    high = get(sorted_array, ceil(rank).cast("int"))
    return low + (high - low) * (rank - floor(rank))


def evaluate_once(expr: Column, condition: Column | None = None) -> Column:
    """Wrap ``expr`` in a generator, keeping only rows that satisfy ``condition`` if it is given.

    The optimizer inlines an ordinary expression into the filters and lambdas that reference it,
    which repeats expensive work. A generator's output is evaluated exactly once per row.
    """
    return explode(
        F.array(expr) if condition is None else when(condition, F.array(expr))
    )
