"""Geospatial expressions for spherical and Web Mercator coordinates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan,
    cos,
    degrees,
    floor,
    lit,
    log,
    nanvl,
    pmod,
    radians,
    shiftleft,
    shiftright,
    sin,
    sinh,
    sqrt,
    tan,
)

# Mean Earth radius, and the sphere radius used by the Web Mercator projection.
EARTH_RADIUS_KM = 6371
EARTH_RADIUS_METRES = EARTH_RADIUS_KM * 1000
MERCATOR_RADIUS_METRES = 6378137


def has_gps_fix(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are finite and non-zero; trackers without a fix send zeros."""
    return (lat != 0) & (lon != 0) & (F.abs(lat) < math.inf) & (F.abs(lon) < math.inf)


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that the latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def is_projectable_latitude(lat: Column) -> Column:
    """Check that the latitude projects to a finite Web Mercator coordinate."""
    return (lat > -90) & (lat < 90)


def is_projectable_position(lat: Column, lon: Column) -> Column:
    """Check that the position is valid and can be projected to Web Mercator."""
    return is_projectable_latitude(lat) & lon.between(-180, 180)


def mercator_x(lon: Column) -> Column:
    """Project a longitude to Web Mercator metres east of the prime meridian."""
    return radians(lon) * MERCATOR_RADIUS_METRES


def mercator_y(lat: Column) -> Column:
    """Project a latitude to Web Mercator metres north of the equator."""
    return log(tan(radians(lat) / 2 + math.pi / 4)) * MERCATOR_RADIUS_METRES


def mercator_x_to_lon(x: Column) -> Column:
    """Convert Web Mercator x to longitude; the inverse of :func:`mercator_x`."""
    return degrees(x / MERCATOR_RADIUS_METRES)


def mercator_y_to_lat(y: Column) -> Column:
    """Convert Web Mercator y to latitude; the inverse of :func:`mercator_y`."""
    return degrees(atan(sinh(y / MERCATOR_RADIUS_METRES)))


def grid_cell(
    lat: Column, lon: Column, cell_size_m: float, prefix: str = "cell"
) -> list[Column]:
    """Return a position's square Web Mercator grid cell as ``<prefix>_x`` and ``<prefix>_y``."""
    return [
        floor(mercator_x(lon) / cell_size_m).alias(f"{prefix}_x"),
        floor(mercator_y(lat) / cell_size_m).alias(f"{prefix}_y"),
    ]


def cell_number(x: Column, y: Column) -> Column:
    """Encode a grid cell as a single integer ID, preserving locality within a grid column."""
    return shiftleft(x, 32) + pmod(y, 1 << 32)


def decode_cell_number(cell_id: Column) -> list[Column]:
    """Decode a cell ID into ``cell_x`` and ``cell_y``; the inverse of :func:`cell_number`."""
    y = shiftright(shiftleft(cell_id, 32), 32)
    return [shiftright(cell_id, 32).alias("cell_x"), y.alias("cell_y")]


def haversine_metres(a: Column, b: Column) -> Column:
    """Return the unrounded great-circle distance in metres between two ``lat``/``lon`` structs."""
    sin_half_dlat = sin(radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlon = sin(radians(b["lon"] - a["lon"]) / 2)
    cos_lat_product = cos(radians(a["lat"])) * cos(radians(b["lat"]))
    half_chord = sqrt(
        F.abs(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon
        )
    )
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * EARTH_RADIUS_METRES)


def to_ecef(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred (ECEF) ``x``, ``y`` and ``z`` in metres on a sphere.

    A grid in these coordinates has no discontinuity at the poles or the antimeridian.
    """
    parallel_radius = cos(radians(lat)) * EARTH_RADIUS_METRES
    return {
        "x": parallel_radius * cos(radians(lon)),
        "y": parallel_radius * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_METRES,
    }


def arc_to_chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def chord_to_arc_metres(chord_metres: Column) -> Column:
    """Convert a chord length to haversine distance; the inverse of :func:`arc_to_chord_metres`."""
    return asin(chord_metres / (2 * EARTH_RADIUS_METRES)) * (2 * EARTH_RADIUS_METRES)
