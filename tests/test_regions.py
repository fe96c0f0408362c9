"""Tests for broadcast and non-broadcast area lookups on borders, holes, islands and overlaps."""

import math

import pytest

from cabflow.operators.regions import AreaIndex
from cabflow.plans.inputs import CAPITAL
from tests.made_up import AREAS, make_df

CENTRE = (7, "Mid", "Centre", CAPITAL)
EAST = (9, "Mid", "L'Est", "Ôutland")
NO_REGION = (None, "", "", "")

LOCATION_CASES = {
    "inside": (13.7, 100.6, CENTRE),
    "level with a vertex": (13.702, 100.595, CENTRE),
    "null name": (13.72, 100.6, (3, None, "North", CAPITAL)),
    "overlap, where the lower number wins": (13.695, 100.607, CENTRE),
    "in the lake": (13.703, 100.603, NO_REGION),
    "in the lake, over another area": (13.703, 100.607, EAST),
    "on the island": (13.705, 100.6045, CENTRE),
    "on a shared edge": (13.71, 100.6, NO_REGION),
    "on an edge inside another area": (13.695, 100.61, EAST),
    "on a vertex of the lake": (13.702, 100.602, NO_REGION),
    "behind a slanted edge": (13.68, 100.58, (1, "Wedge", "Centre", CAPITAL)),
    "in a bounding box only": (13.72, 100.585, NO_REGION),
    "off the globe": (95.0, 1e300, NO_REGION),
    "not a number": (math.nan, 100.6, NO_REGION),
    "null": (None, None, NO_REGION),
}


@pytest.mark.parametrize("broadcast", [True, False])
def test_locate_assigns_expected_area(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("tight_limits")
    rows = [(name, lat, lon) for name, (lat, lon, _) in LOCATION_CASES.items()]
    points_df = spark.createDataFrame(rows, "name string, lat double, lon double")
    located = (
        AreaIndex.of(make_df(spark, "admin_areas", AREAS)).locate(points_df).collect()
    )
    assert {row.name: row[3:] for row in located} == {
        name: case[2] for name, case in LOCATION_CASES.items()
    }
