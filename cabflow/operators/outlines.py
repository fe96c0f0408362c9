"""Map geometry: convex hulls of grouped positions, line simplification and line sampling."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    collect_list,
    flatten,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from cabflow.functions.arrays import (
    array_sum,
    record,
    array_drop_first,
    array_drop_last,
)
from cabflow.functions.geo import mercator_x, mercator_y
from cabflow.functions.vectorized import (
    expand_ranges,
    pack_list_array,
    unpack_struct,
    unpack,
)
from cabflow.operators.sequences import Sequences

# Positions within this distance of a line count as collinear, given the limits of double precision.
_COLLINEAR_TOLERANCE_DEGREES = 1e-12

Vertex = tuple[float, float]


def convex_hulls(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sum of ``points`` and the convex ``hull`` in the lon-lat plane for each key.

    The hull runs counter-clockwise from the smallest (lon, lat) and is not closed. It has one or
    two vertices if the positions are identical or collinear. Large groups are split into pieces
    whose partial hulls are then merged, which gives the same result.
    """

    def aggregate_hulls(
        df: DataFrame, group_keys: Sequence[str], vertices: Column
    ) -> DataFrame:
        aggregated = df.groupBy(*group_keys).agg(
            F.sum("points").alias("points"), vertices.alias("hull")
        )
        return aggregated.withColumn("hull", _compute_hull(col("hull")))

    groups = Sequences.of(
        positions.select(*keys, "lon", "lat", "points"), keys, ["lon", "lat"]
    )
    hulls = aggregate_hulls(
        groups.rows, groups.piece_keys, collect_list(struct("lon", "lat"))
    )
    return (
        aggregate_hulls(hulls, keys, flatten(collect_list("hull")))
        if groups.pieces
        else hulls
    )


def hull_area(hull: Column) -> Column:
    """Compute a hull's area in square degrees by fan triangulation from its first vertex."""
    lon, lat = hull[0]["lon"], hull[0]["lat"]

    def triangle_area(a: Column, b: Column) -> Column:
        return (
            (a["lon"] - lon) * (b["lat"] - lat) - (b["lon"] - lon) * (a["lat"] - lat)
        ) / 2

    return array_sum(
        zip_with(array_drop_last(hull), array_drop_first(hull), triangle_area)
    )


def hull_to_geojson(hull: Column, feature_id: Column) -> Column:
    """Serialize a hull as a GeoJSON Feature: a Polygon, or a LineString or Point if degenerate."""
    positions = transform(hull, lambda vertex: array(vertex["lon"], vertex["lat"]))

    def to_feature_json(geometry_type: str, coordinates: Column) -> Column:
        geometry = record(type=geometry_type, coordinates=coordinates)
        feature = record(
            type="Feature", id=feature_id, properties=record(), geometry=geometry
        )
        return to_json(feature)

    return (
        when(size(hull) == 1, to_feature_json("Point", positions[0]))
        .when(size(hull) == 2, to_feature_json("LineString", positions))
        .otherwise(
            to_feature_json("Polygon", array(array_append(positions, positions[0])))
        )
    )


def simplify_line_indexes(points: Column, tolerance_metres: float) -> Column:
    """Return the indexes of the ``lat``/``lon`` points kept by Douglas-Peucker in Web Mercator."""

    @arrow_udf("array<int>")
    def simplify_lines(batch: pa.Array) -> pa.Array:
        lines, offsets = unpack(batch)
        kept_indexes = np.flatnonzero(
            _douglas_peucker(lines["x"], lines["y"], offsets, tolerance_metres)
        )
        line_ids = lines["owner"][kept_indexes]
        return pack_list_array(
            (kept_indexes - offsets[line_ids]).astype(np.int32), line_ids, len(batch)
        )

    return simplify_lines(_project_to_mercator(points))


def waypoints(points: Column, fractions: Sequence[float]) -> Column:
    """Return interleaved Web Mercator x and y values at the given fractions of a line's length."""

    @arrow_udf("array<double>")
    def interpolate_waypoints(batch: pa.Array) -> pa.Array:
        lines, offsets = unpack(batch)
        # Whole millimetres sum exactly, so a line's result is independent of earlier lines.
        segment_lengths = (
            np.rint(np.hypot(np.diff(lines["x"]), np.diff(lines["y"])) * 1000) + 1
        )
        cumulative_length = np.append(0, np.cumsum(segment_lengths))
        start = cumulative_length[offsets[:-1], None]
        end = cumulative_length[offsets[1:] - 1, None]
        target_distances = start + np.rint((end - start) * np.array(fractions))
        coords = np.dstack(
            [
                np.interp(target_distances, cumulative_length, lines[axis])
                for axis in ("x", "y")
            ]
        )
        return pack_list_array(
            coords.ravel(), np.arange(len(batch)).repeat(2 * len(fractions)), len(batch)
        )

    return interpolate_waypoints(_project_to_mercator(points))


def _project_to_mercator(points: Column) -> Column:
    return transform(
        points, lambda p: record(x=mercator_x(p["lon"]), y=mercator_y(p["lat"]))
    )


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep, splitting all lines' segments until within tolerance."""
    start, end = offsets[:-1], offsets[1:] - 1
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[start] = keep_mask[end] = True
    while (has_interior := end - start > 1).any():
        start = start[has_interior]
        end = end[has_interior]
        segment_ids, interior = expand_ranges(start + 1, end)
        a, b = start[segment_ids], end[segment_ids]
        dx = x[b] - x[a]
        dy = y[b] - y[a]
        px = x[interior] - x[a]
        py = y[interior] - y[a]
        squared_length = dx * dx + dy * dy
        projection = np.clip(
            (px * dx + py * dy) / np.where(squared_length > 0, squared_length, 1), 0, 1
        )
        distances = np.hypot(px - projection * dx, py - projection * dy)
        farthest = np.lexsort((-distances, segment_ids))[
            np.searchsorted(segment_ids, np.arange(len(start)))
        ]
        needs_split = distances[farthest] > tolerance
        split_indexes = interior[farthest[needs_split]]
        keep_mask[split_indexes] = True
        start = np.append(start[needs_split], split_indexes)
        end = np.append(split_indexes, end[needs_split])
    return keep_mask


def _compute_hull(vertices: Column) -> Column:
    vertex_type = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])

    @arrow_udf("array<struct<lon:double,lat:double>>")
    def compute_batch_hulls(batch: pa.Array) -> pa.Array:
        hulls = []
        for group in batch:
            fields = unpack_struct(group.values)
            sorted_vertices = sorted(
                set(zip(fields["lon"].tolist(), fields["lat"].tolist()))
            )
            hull_vertices = (
                _half_hull(sorted_vertices)[:-1]
                + _half_hull(reversed(sorted_vertices))[:-1]
            )
            hulls.append(hull_vertices or sorted_vertices)
        return pa.array(hulls, pa.list_(vertex_type))

    return compute_batch_hulls(vertices)


def _half_hull(sorted_vertices: Iterable[Vertex]) -> list[Vertex]:
    """Build the lower or upper hull with Andrew's monotone chain, keeping only left turns."""
    chain: list[Vertex] = []
    for x, y in sorted_vertices:
        while len(chain) >= 2:
            (ax, ay), (bx, by) = chain[-2:]
            cross_product = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            if cross_product > _COLLINEAR_TOLERANCE_DEGREES * math.hypot(
                x - ax, y - ay
            ):
                break
            chain.pop()
        chain.append((x, y))
    return chain
