"""Grid cells and bounding boxes in any number of dimensions.

A point is a struct with one field per axis. A box is a struct of two points, ``low`` and ``high``.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, greatest, lit, sqrt

from cabflow.functions.arrays import record


def point_to_cell(point: Column, axes: Sequence[str], cell_size: float) -> Column:
    """Return the grid cell that contains a point."""
    return record(**{axis: floor(point[axis] / cell_size) for axis in axes})


def neighbor_cells(point: Column, axes: Sequence[str], cell_size: float) -> Column:
    """Return the cells (two per axis) covering all points less than ``cell_size / 2`` away."""
    min_cell = {axis: floor(point[axis] / cell_size - 0.5) for axis in axes}
    offsets = product((0, 1), repeat=len(axes))
    return array(
        *(record(**{a: min_cell[a] + d for a, d in zip(axes, o)}) for o in offsets)
    )


def cell_size_for_radius(radius: float) -> float:
    """Return a cell size for :func:`neighbor_cells` to cover ``radius``, with a rounding margin."""
    return radius * 2.001


def bounding_box(point: Column, axes: Sequence[str]) -> Column:
    """Aggregate points into their bounding box."""
    return record(
        low=record(**{axis: F.min(point[axis]) for axis in axes}),
        high=record(**{axis: F.max(point[axis]) for axis in axes}),
    )


def point_to_box(point: Column) -> Column:
    """Return the degenerate bounding box of a single point."""
    return record(low=point, high=point)


def distance(a: Column, b: Column, axes: Sequence[str]) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(a[axis] - b[axis] for axis in axes)


def min_box_distance(a: Column, b: Column, axes: Sequence[str]) -> Column:
    """Return a lower bound on the distance between any point in ``a`` and any point in ``b``."""
    return _euclidean_norm(
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in axes
    )


def max_box_distance(a: Column, b: Column, axes: Sequence[str]) -> Column:
    """Return an upper bound on the distance between any point in ``a`` and any point in ``b``."""
    return _euclidean_norm(
        greatest(a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis])
        for axis in axes
    )


def _euclidean_norm(deltas: Iterable[Column]) -> Column:
    return sqrt(reduce(add, (delta * delta for delta in deltas)))
