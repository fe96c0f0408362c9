"""Parsers for the point lists stored as JSON strings in legacy trip tables.

A stay's list is ``[[lat, lon]]`` and a move's is ``[["HH:mm:ss", lat, lon], ...]`` with two or more
points. The parsers expect input that has passed :func:`is_valid_point_list`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    floor,
    instr,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from cabflow.functions.arrays import record
from cabflow.functions.clock import TIME_PATTERN

# Possessive quantifiers prevent regex recursion, so long lists cannot overflow the stack.
_SPACE = r"[ \t\r\n]*+"
_NUMBER = (
    rf"{_SPACE}-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+{_SPACE}"
)
_PAIR = rf"{_SPACE}\[{_NUMBER},{_NUMBER}\]{_SPACE}"
_TRIPLE = rf'{_SPACE}\[{_SPACE}"{TIME_PATTERN}"{_SPACE},{_NUMBER},{_NUMBER}\]{_SPACE}'
_STAY_LIST = rf"\A{_SPACE}\[{_PAIR}\]{_SPACE}\z"
_MOVE_LIST = rf"\A{_SPACE}\[{_TRIPLE}(?:,{_TRIPLE})++\]{_SPACE}\z"


def point(time: Column, lat: Column, lon: Column) -> Column:
    """Build a typed point struct with ``time``, ``lat`` and ``lon`` fields."""
    return struct(
        time.cast("string").alias("time"),
        lat.cast("double").alias("lat"),
        lon.cast("double").alias("lon"),
    )


def is_valid_point_list(json_str: Column, is_stay: Column) -> Column:
    """Check that the string is a well-formed point list for its episode type; never null."""
    matches = when(is_stay, json_str.rlike(_STAY_LIST)).otherwise(
        json_str.rlike(_MOVE_LIST)
    )
    return coalesce(matches, lit(False))


def parse_stay_centroid(json_str: Column) -> Column:
    """Parse the single point of a stay. Its ``time`` is null."""
    pair = _extract_last_element(json_str)
    return point(
        lit(None), substring_index(pair, ",", 1), substring_index(pair, ",", -1)
    )


def parse_move_points(json_str: Column) -> Column:
    """Parse a move's point list into an array of point structs."""
    return transform(
        regexp_extract_all(json_str, lit(r'"[^\]]*+'), 0), _parse_move_point
    )


def parse_move_flat_array(json_str: Column) -> Column:
    """Parse a move's point list into a flat array of doubles: ``[HHmmss, lat, lon, ...]``.

    Unlike :func:`parse_move_points`, this uses no higher-order function, so it supports codegen.
    """
    for char in '[]":':
        json_str = replace(json_str, lit(char))
    return split(json_str, ",").cast("array<double>")


def get_flat_array_point(flat_array: Column, index: Column) -> Column:
    """Return the point at ``index`` in a :func:`parse_move_flat_array` result.

    The struct has the fields ``second`` (since midnight), ``lat`` and ``lon``.
    """
    time, lat, lon = (flat_array[index * 3 + offset] for offset in range(3))
    second = (
        floor(time / 10_000) * 3600 + floor(time / 100) % 100 * 60 + floor(time) % 100
    )
    return record(second=second, lat=lat, lon=lon)


def parse_move_endpoints(json_str: Column) -> Column:
    """Parse only the first and last points of a move's point list."""
    first = substring_index(substring_index(json_str, "]", 1), "[", -1)
    return array(
        _parse_move_point(first), _parse_move_point(_extract_last_element(json_str))
    )


def _extract_last_element(json_str: Column) -> Column:
    return substring_index(substring_index(json_str, "[", -1), "]", 1)


def _parse_move_point(triple: Column) -> Column:
    time = substring(triple, instr(triple, '"') + 1, 8)
    lat = substring_index(substring_index(triple, ",", 2), ",", -1)
    return point(time, lat, substring_index(triple, ",", -1))
