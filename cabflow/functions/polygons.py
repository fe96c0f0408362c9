"""Vectorized point-in-polygon tests against in-memory polygons, using ray casting."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from cabflow.functions.vectorized import expand_ranges, unpack

# Grid lines per axis in the spatial index used to find candidate polygons. Lines are placed at
# quantiles of the polygon bounds, so the grid is finer where polygons are small.
_GRID_LINES = 255


def index_polygons(polygons: pa.ListArray) -> SimpleNamespace:
    """Build an array-backed spatial index for :func:`find_containing_polygon`.

    Each polygon is a list of closed rings. It is split into as many horizontal bands as it has
    vertices, which keeps the number of edges per band small.
    """
    vertices, ring_offsets = unpack(polygons.flatten())
    x = vertices["lon"]
    y = vertices["lat"]
    ring = vertices["owner"]
    offsets = ring_offsets[polygons.offsets.to_numpy()]
    index = SimpleNamespace(first_band=offsets[:-1], bands=np.diff(offsets))
    index.west, index.south = (
        np.minimum.reduceat(axis, offsets[:-1]) for axis in (x, y)
    )
    index.east, index.north = (
        np.maximum.reduceat(axis, offsets[:-1]) for axis in (x, y)
    )

    quantiles = np.linspace(0, 1, _GRID_LINES)
    index.meridians = np.quantile([index.west, index.east], quantiles)
    index.parallels = np.quantile([index.south, index.north], quantiles)
    min_col, max_col = np.searchsorted(index.meridians, [index.west, index.east])
    min_row, max_row = np.searchsorted(index.parallels, [index.south, index.north])
    polygon, column = expand_ranges(min_col, max_col + 1)
    strip, row = expand_ranges(min_row[polygon], max_row[polygon] + 1)
    index.by_cell = _file(
        polygon[strip], _cell(column[strip], row), (_GRID_LINES + 1) ** 2
    )

    # Orient every edge northward so that polygons sharing an edge compute an identical crossing.
    start = np.flatnonzero(ring[:-1] == ring[1:])
    is_southward = y[start] > y[start + 1]
    south = start + is_southward
    north = start + ~is_southward
    index.edges = np.stack([x[south], y[south], x[north], y[north]])
    polygon = np.searchsorted(offsets, start, side="right") - 1
    edge, band = expand_ranges(
        _band(index, polygon, y[south]), _band(index, polygon, y[north]) + 1
    )
    index.by_band = _file(edge, band, len(x))
    return index


def find_containing_polygon(
    index: SimpleNamespace, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the index of the first polygon strictly containing each point, or -1 if none does.

    Containment follows the even-odd rule.
    """
    cell = _cell(
        np.searchsorted(index.meridians, x), np.searchsorted(index.parallels, y)
    )
    point, polygon = _look_up(index.by_cell, cell)
    in_bbox = (index.west[polygon] < x[point]) & (x[point] < index.east[polygon])
    in_bbox &= (index.south[polygon] < y[point]) & (y[point] < index.north[polygon])
    point, polygon = point[in_bbox], polygon[in_bbox]

    pair, edge = _look_up(index.by_band, _band(index, polygon, y[point]))
    px, py, (x1, y1, x2, y2) = x[point][pair], y[point][pair], index.edges[:, edge]
    cross_product = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    crosses_edge = (y1 <= py) & (py < y2) & (cross_product > 0)
    on_edge = (
        (y1 <= py) & (py <= y2) & (cross_product == 0) & ((x1 - px) * (x2 - px) <= 0)
    )
    inside = np.bincount(pair[crosses_edge], minlength=len(point)) % 2 == 1
    inside[pair[on_edge]] = False

    result = np.full(len(x), -1)
    matched_points, first_match = np.unique(point[inside], return_index=True)
    result[matched_points] = polygon[inside][first_match]
    return result


def _cell(column: np.ndarray, row: np.ndarray) -> np.ndarray:
    return column * (_GRID_LINES + 1) + row


def _band(index: SimpleNamespace, polygon: np.ndarray, y: np.ndarray) -> np.ndarray:
    south = index.south[polygon]
    north = index.north[polygon]
    fraction = (y - south) / np.maximum(north - south, np.finfo(float).tiny)
    return index.first_band[polygon] + (fraction * (index.bands[polygon] - 1)).astype(
        int
    )


def _file(
    items: np.ndarray, bucket: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort items by bucket ID and return the sorted items and the bucket offsets."""
    order = np.argsort(bucket, kind="stable")
    return items[order], np.searchsorted(bucket[order], np.arange(num_buckets + 1))


def _look_up(bucket_index: tuple, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(query indices, items)`` for every item in each queried bucket."""
    items, offsets = bucket_index
    query_idx, item_idx = expand_ranges(offsets[bucket], offsets[bucket + 1])
    return query_idx, items[item_idx]
