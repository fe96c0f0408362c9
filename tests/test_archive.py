"""Tests for trip archive compaction, migration, retagging and route simplification."""

import json
from collections import Counter

from cabflow.operators.regions import AreaIndex
from cabflow.plans.archive import queries, repair, upgrade
from cabflow.plans.inputs import CAPITAL, trips
from tests import made_up
from tests.compare import assert_same_rows, run_sql_definition
from tests.geometry import distance_to_segment, mercator
from tests.made_up import LAT, LON, make_df, move, stay


def test_compaction_is_idempotent(spark, warehouse):
    valid = [stay(0, 600, sub_district=None), stay(700, 1300, trip_sequence=2)]
    conflicting = [
        stay(0, 600, id="b"),
        stay(0, 660, id="b"),
        stay(700, 900, id="b", trip_sequence=2),
    ]
    archive_df = make_df(spark, "trip_archive", (valid + conflicting) * 2)
    assert repair.compact_trips(archive_df, warehouse).first()[1:] == (10, 5, 2, 3, 1)

    clean, quarantine = repair.get_compaction_tables(warehouse, archive_df)
    assert repair.compact_trips(clean.read(), warehouse).first()[1:] == (2, 0, 2, 0, 0)
    assert_same_rows(
        clean.read().toArrow(), made_up.make_arrow_table("trip_archive", valid)
    )
    assert_same_rows(
        quarantine.read().toArrow(),
        made_up.make_arrow_table("trip_archive", conflicting),
    )


def test_migration_quarantines_malformed_point_lists(spark, awkward, warehouse):
    archive_df = trips(spark, awkward)
    upgrade.migrate_point_lists(archive_df, warehouse)
    quarantined = warehouse.table_like("unreadable_trips", archive_df).read().collect()
    assert Counter(row.point_list for row in quarantined) == Counter(
        made_up.MALFORMED_POINT_LISTS * 2
    )
    assert warehouse.trips.read().count() == archive_df.count() - len(quarantined)


def test_retagging_updates_only_area_names_of_parseable_stays(spark, warehouse):
    unchanged = [
        stay(0, 600),
        stay(0, 600, point_list="[[1"),
        move(0, [(LAT, LON), (13.72, LON)]),
    ]
    north = stay(0, 600, 13.72)
    unmatched = stay(0, 600, 12.0)
    archive_df = make_df(spark, "trip_archive", [*unchanged, north, north, unmatched])
    table = warehouse.table_like("archive", archive_df)
    table.replace(archive_df)
    areas = AreaIndex.of(make_df(spark, "admin_areas", made_up.AREAS))

    assert upgrade.retag_stays(table, areas).count() == 3
    north |= {"sub_district": None, "district": "North", "province": CAPITAL}
    unmatched |= {"sub_district": "", "district": "", "province": ""}
    expected = made_up.make_arrow_table(
        "trip_archive", [*unchanged, north, north, unmatched]
    )
    assert_same_rows(table.read().toArrow(), expected)

    files_before = table.read().inputFiles()
    assert upgrade.retag_stays(table, areas).isEmpty()
    assert table.read().inputFiles() == files_before


def reference_simplify(points):
    line = [mercator(point["lat"], point["lon"]) for point in points]
    distances = [
        distance_to_segment(vertex, line[0], line[-1]) for vertex in line[1:-1]
    ]
    if max(distances, default=0) <= 50:
        return [points[0], points[-1]]
    split_idx = distances.index(max(distances)) + 1
    return reference_simplify(points[: split_idx + 1])[:-1] + reference_simplify(
        points[split_idx:]
    )


def test_simplify_routes_matches_recursive_douglas_peucker(spark, medium):
    parsed_trips = run_sql_definition(medium, "parsed_trips").to_pylist()
    expected = [
        (row["id"], len(row["points"]), json.dumps(reference_simplify(row["points"])))
        for row in parsed_trips
        if row["mobility_type"] == "MOVE" and row["points"]
        if all(abs(point["lat"]) < 90 for point in row["points"])
    ]
    actual = queries.simplify_routes(spark, medium).toArrow().to_pylist()
    assert sorted(
        (r["id"], r["points_before"], json.dumps(r["points"])) for r in actual
    ) == sorted(expected)
    assert all(row["points_after"] == len(row["points"]) for row in actual)


def test_simplify_loop_breaks_distance_ties_by_earliest_point(spark):
    loop = move(0, [(LAT, LON), (13.71, LON), (13.71, LON), (LAT, LON)])
    polar = move(0, [(LAT, LON), (-90.0, LON)])
    (row,) = upgrade.simplify_routes(
        make_df(spark, "trip_archive", [loop, polar])
    ).collect()
    assert [point.time for point in row.points] == ["00:00:00", "00:01:00", "00:03:00"]
