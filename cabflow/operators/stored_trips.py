"""Filters for a trip table, and tables derived from its point lists.

Every function accepts ``point_list`` as either a typed array or the JSON string of legacy tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import StringType

from cabflow.functions import kinematics, point_lists
from cabflow.functions.arrays import evaluate_once, record
from cabflow.functions.clock import parse_hour, parse_second_of_day
from cabflow.operators.regions import AreaIndex
from cabflow.sources import schemas

RIDE_ENDS = ("origin", "destination")

_READABLE_COLUMN = "_readable"


def is_stay() -> Column:
    """Whether the episode is a stay."""
    return col("mobility_type") == "STAY"


def is_move() -> Column:
    """Whether the episode is a move."""
    return col("mobility_type") == "MOVE"


def is_usable_move() -> Column:
    """Whether the episode is a move with more than two points."""
    return is_move() & (col("total_points") > 2)


def is_ride() -> Column:
    """Whether the episode is a usable move with a passenger and a positive distance."""
    return is_usable_move() & (col("passenger") == 1) & (col("total_distance") > 0)


def trip_type() -> Column:
    """Return ``Busy`` if the trip has a passenger, otherwise ``Vacant``."""
    return when(col("passenger") == 1, "Busy").otherwise("Vacant").alias("trip_type")


def is_readable(trips: DataFrame) -> Column:
    """Whether the row's point list is present and well-formed; never null."""
    if _READABLE_COLUMN in trips.columns:
        return col(_READABLE_COLUMN)
    if _has_json_point_list(trips):
        return point_lists.is_valid_point_list(col("point_list"), is_stay())
    size = array_size("point_list")
    return coalesce(when(is_stay(), size == 1).otherwise(size >= 2), lit(False))


def with_readable_flag(trips: DataFrame) -> DataFrame:
    """Add the result of :func:`is_readable` as a column, so later steps skip revalidation."""
    return trips.withColumn(_READABLE_COLUMN, evaluate_once(is_readable(trips)))


def unreadable(trips: DataFrame) -> DataFrame:
    """Return the rows whose point list is missing or malformed."""
    return trips.where(~is_readable(trips))


def parse_points(trips: DataFrame) -> Column:
    """Parse a readable row's point list into an array of ``time``, ``lat`` and ``lon`` structs."""
    point_list = col("point_list")
    if not _has_json_point_list(trips):
        return point_list
    stay_points = array(point_lists.parse_stay_centroid(point_list))
    return when(is_stay(), stay_points).otherwise(
        point_lists.parse_move_points(point_list)
    )


def with_points(trips: DataFrame) -> DataFrame:
    """Keep the readable rows and add their typed point list as ``points``."""
    return trips.withColumn(
        "points", evaluate_once(parse_points(trips), is_readable(trips))
    )


def with_step_speeds(moves: DataFrame) -> DataFrame:
    """Keep the readable moves and add ``points`` and the ``step_speeds`` between them."""
    return (
        with_points(moves)
        .withColumn("_timed", evaluate_once(transform("points", _timed)))
        .withColumn(
            "step_speeds", evaluate_once(kinematics.segment_speeds(col("_timed")))
        )
        .drop("_timed")
    )


def centroid(trips: DataFrame) -> Column:
    """Return a generator column with a readable stay's single point, and null for other rows."""
    point_list = col("point_list")
    point = (
        point_lists.parse_stay_centroid(point_list)
        if _has_json_point_list(trips)
        else get(point_list, 0)
    )
    return evaluate_once(when(is_stay() & is_readable(trips), point))


def stays_with_centroid(trips: DataFrame) -> DataFrame:
    """Return the readable stays with their centroid as ``lat`` and ``lon``."""
    return (
        trips.where(is_stay())
        .withColumn("_centroid", centroid(trips))
        .where(col("_centroid").isNotNull())
        .select(*trips.columns, "_centroid.lat", "_centroid.lon")
    )


def rides_with_endpoints(trips: DataFrame) -> DataFrame:
    """Return the readable rides with ``hour``, ``lat`` and ``lon`` for both :data:`RIDE_ENDS`."""
    point_list = col("point_list")
    if _has_json_point_list(trips):
        endpoints = point_lists.parse_move_endpoints(point_list)
    else:
        endpoints = array(element_at(point_list, 1), element_at(point_list, -1))
    rides = trips.where(is_ride()).withColumn(
        "_ends", evaluate_once(endpoints, is_readable(trips))
    )
    columns = {}
    for index, prefix in enumerate(RIDE_ENDS):
        point = col("_ends")[index]
        columns[f"{prefix}_hour"] = parse_hour(point["time"])
        columns[f"{prefix}_lat"] = point["lat"]
        columns[f"{prefix}_lon"] = point["lon"]
    return rides.withColumns(columns).drop("_ends")


def rides_with_areas(trips: DataFrame, areas: AreaIndex) -> DataFrame:
    """Add origin and destination area names to :func:`rides_with_endpoints`, without a shuffle."""
    return areas.locate(rides_with_endpoints(trips), "origin_", "destination_")


def speed_points(trips: DataFrame) -> DataFrame:
    """Compute speed and acceleration from the third point onward of each readable, usable move.

    A point's speed is measured from the previous point. No shuffle is required.
    """
    triples = _explode_point_triples(trips.where(is_usable_move()))
    a, b, c = col("a"), col("b"), col("c")
    duration = kinematics.minutes(c["second"] - b["second"])
    acceleration = kinematics.acceleration_ms2(
        kinematics.speed_between(a, b), col("speed"), duration
    )
    hour = (c["second"] / 3600).cast("int")
    return (
        triples.withColumn("speed", kinematics.speed_between(b, c))
        .withColumns(
            {"hour": hour, "lat": c["lat"], "lon": c["lon"], "acc": acceleration}
        )
        .select(*schemas.SPEED_POINTS)
    )


def _explode_point_triples(moves: DataFrame) -> DataFrame:
    """Explode each readable move into one row per three consecutive points ``a``, ``b`` and ``c``.

    Array indexing supports codegen, whereas a higher-order function would be interpreted.
    """
    point_list = col("point_list")
    array_col = col("_list")
    if _has_json_point_list(moves):
        parsed = point_lists.parse_move_flat_array(point_list)
        size = (F.size(array_col) / 3).cast("int")
        points = [
            point_lists.get_flat_array_point(array_col, col("_start") + n)
            for n in range(3)
        ]
    else:
        parsed, size = point_list, F.size(array_col)
        points = [_timed(array_col[col("_start") + n]) for n in range(3)]
    return (
        moves.withColumn("_list", evaluate_once(parsed, is_readable(moves)))
        .withColumn("_start", explode(when(size >= 3, sequence(lit(0), size - 3))))
        .withColumns(dict(zip("abc", points)))
    )


def _timed(point: Column) -> Column:
    return record(
        second=parse_second_of_day(point["time"]), lat=point["lat"], lon=point["lon"]
    )


def _has_json_point_list(trips: DataFrame) -> bool:
    return isinstance(trips.schema["point_list"].dataType, StringType)
