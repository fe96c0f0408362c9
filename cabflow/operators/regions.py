"""Point-in-polygon lookup of administrative areas.

An area contains a point that is inside an odd number of its rings and on none of its edges, treating
longitude and latitude as planar coordinates. A ray cast east from a point only crosses edges at that
latitude, so edges are indexed by horizontal band and a long coastline costs no more than a square.

There are two join strategies, which give the same result. Small boundary sets, by vertex count, are
broadcast to avoid shuffling the points. Larger ones are joined on a grid cell.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    avg,
    bit_xor,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cabflow.functions.arrays import evaluate_once, array_drop_first, array_drop_last
from cabflow.functions.polygons import find_containing_polygon, index_polygons
from cabflow.runtime import materialize, max_broadcast_rows

AREA_NAME_COLUMNS = ["sub_district", "district", "province"]

_AREA_COLUMNS = ["region_idx", *AREA_NAME_COLUMNS]


class AreaIndex(ABC):
    """Spatial index of areas. Build it once with :meth:`of` and reuse it across DataFrames.

    Attributes:
        edition: content hash of the areas, identifying the version of the boundaries.
    """

    edition: int | None = None

    @staticmethod
    def of(areas: DataFrame) -> AreaIndex:
        """Index a table with ``region_idx``, the :data:`AREA_NAME_COLUMNS` and closed ``rings``."""
        vertex_count = size(flatten("rings"))
        row_hash = xxhash64(*_AREA_COLUMNS, "rings")
        total_vertices, content_hash = areas.agg(
            F.sum(vertex_count), bit_xor(row_hash)
        ).first()
        can_broadcast = (
            0 < (total_vertices or 0) <= max_broadcast_rows(areas.sparkSession)
        )
        index = _BroadcastIndex(areas) if can_broadcast else _GridIndex(areas)
        index.edition = content_hash
        return index

    def locate(self, points: DataFrame, *prefixes: str) -> DataFrame:
        """Add the ``region_idx`` and names of the area containing ``lat`` and ``lon``.

        Where areas overlap, the lowest ``region_idx`` is used. Points outside all areas get a null
        ``region_idx`` and empty names. ``points`` may be a streaming DataFrame.

        Args:
            prefixes: column name prefixes for rows with several positions, applied to both the
                input coordinates and the output columns.
        """
        prefixes, columns = prefixes or ("",), {}
        for prefix in prefixes:
            area = col(f"{prefix}area")
            columns[f"{prefix}region_idx"] = area["region_idx"]
            for name in AREA_NAME_COLUMNS:
                columns[prefix + name] = when(area.isNull(), "").otherwise(area[name])
        located = self._with_areas(points, prefixes).withColumns(columns)
        return located.drop(*(f"{prefix}area" for prefix in prefixes))

    @abstractmethod
    def _with_areas(self, points: DataFrame, prefixes: tuple[str, ...]) -> DataFrame:
        """Add ``<prefix>area``, a struct of the area's ID and names, or null if none matches."""


class _BroadcastIndex(AreaIndex):
    """Index that broadcasts all polygon edges to every executor."""

    def __init__(self, areas: DataFrame) -> None:
        table = (
            areas.select(*_AREA_COLUMNS, "rings")
            .toArrow()
            .sort_by("region_idx")
            .combine_chunks()
        )
        labels = table.select(_AREA_COLUMNS).to_struct_array().chunk(0)
        rings = table["rings"].chunk(0)
        broadcast_index = areas.sparkSession.sparkContext.broadcast(
            (index_polygons(rings), labels)
        )

        @arrow_udf(areas.select(*_AREA_COLUMNS).schema.toNullable())
        def find_area(lon: pa.Array, lat: pa.Array) -> pa.Array:
            polygons, labels = broadcast_index.value
            polygon_idx = find_containing_polygon(
                polygons, np.asarray(lon), np.asarray(lat)
            )
            return labels.take(pa.array(polygon_idx, mask=polygon_idx < 0))

        self._find_area = find_area

    def _with_areas(self, points: DataFrame, prefixes: tuple[str, ...]) -> DataFrame:
        area_cols = (
            self._find_area(f"{p}lon", f"{p}lat").alias(f"{p}area") for p in prefixes
        )
        # Emit the columns through a generator so downstream filters do not re-evaluate the UDF.
        return points.select("*", inline(array(struct(*area_cols))))


class _GridIndex(AreaIndex):
    """Index with one row per wide, short grid cell, listing its candidate areas and their edges.

    Each point joins at most one row, so the join causes no fan-out and needs no re-aggregation.
    """

    # Number of cells spanning an area of root-mean-square extent. Index size therefore depends only
    # on the number of areas, however skewed their sizes are.
    _COLUMNS_PER_AREA, _BANDS_PER_AREA = 4, 32
    _SMALLEST_CELL_DEGREES = 1e-4

    def __init__(self, areas: DataFrame) -> None:
        vertices = flatten("rings")
        extents = (
            array_max(vertices[c]) - array_min(vertices[c]) for c in ("lon", "lat")
        )
        rms_width, rms_height = areas.agg(
            *(sqrt(avg(extent**2)) for extent in extents)
        ).first()
        self._width = max(
            (rms_width or 0) / self._COLUMNS_PER_AREA, self._SMALLEST_CELL_DEGREES
        )
        self._height = max(
            (rms_height or 0) / self._BANDS_PER_AREA, self._SMALLEST_CELL_DEGREES
        )

        bands = (
            _extract_edges(areas)
            .withColumn(
                "_band", _explode_cell_range(col("y1"), col("y2"), self._height)
            )
            .groupBy(*_AREA_COLUMNS, "_band")
            .agg(
                F.min(least("x1", "x2")).alias("west"),
                F.max(greatest("x1", "x2")).alias("east"),
                collect_list(struct("x1", "y1", "x2", "y2")).alias("edges"),
            )
        )
        candidate = struct(
            struct(*_AREA_COLUMNS).alias("area"), "west", "east", "edges"
        )
        self._cells = materialize(
            bands.withColumn(
                "_column", _explode_cell_range(col("west"), col("east"), self._width)
            )
            .groupBy("_column", "_band")
            .agg(sort_array(collect_list(candidate)).alias("_candidates"))
        ).hint("merge")

    def _with_areas(self, points: DataFrame, prefixes: tuple[str, ...]) -> DataFrame:
        for prefix in prefixes:
            lat = col(f"{prefix}lat")
            lon = col(f"{prefix}lon")
            cell_keys = {
                "_column": floor(lon / self._width),
                "_band": floor(lat / self._height),
            }
            area = evaluate_once(_first_containing_area(lat, lon)).alias(
                f"{prefix}area"
            )
            joined = points.withColumns(cell_keys).join(
                self._cells, list(cell_keys), "left"
            )
            points = joined.select(*points.columns, area)
        return points


def _extract_edges(areas: DataFrame) -> DataFrame:
    ring, a, b = col("ring"), col("a"), col("b")
    edges = arrays_zip(
        array_drop_last(ring).alias("a"), array_drop_first(ring).alias("b")
    )
    # Orient edges south to north so adjacent areas compute identical crossings for a shared edge.
    south = when(a["lat"] <= b["lat"], a).otherwise(b)
    north = when(a["lat"] <= b["lat"], b).otherwise(a)
    endpoints = {
        "x1": south["lon"],
        "y1": south["lat"],
        "x2": north["lon"],
        "y2": north["lat"],
    }
    rings = areas.withColumn("ring", explode("rings"))
    return rings.select(*_AREA_COLUMNS, inline(edges)).withColumns(endpoints)


def _explode_cell_range(low: Column, high: Column, cell_size: float) -> Column:
    return explode(sequence(floor(low / cell_size), floor(high / cell_size)))


def _first_containing_area(lat: Column, lon: Column) -> Column:
    def update_parity(inside: Column, edge: Column) -> Column:
        """Flip the parity for an edge east of the point; it becomes and stays null on an edge."""
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        cross_product = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)
        is_on_edge = (cross_product == 0) & lon.between(least(x1, x2), greatest(x1, x2))
        crosses_ray = (lat < y2) & (cross_product > 0)
        return when((lat < y1) | (lat > y2), inside).when(
            ~is_on_edge, inside != crosses_ray
        )

    def contains_point(candidate: Column) -> Column:
        in_lon_range = lon.between(candidate["west"], candidate["east"])
        return in_lon_range & aggregate(candidate["edges"], lit(False), update_parity)

    return get(F.filter("_candidates", contains_point), 0)["area"]
