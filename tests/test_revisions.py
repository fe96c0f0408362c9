"""Tests for revising and fetching individual vehicle-days in the published tables."""

from datetime import timedelta
from itertools import product

import pytest

from cabflow import cli
from cabflow.operators.regions import AreaIndex
from cabflow.plans.archive.upgrade import migrate_point_lists
from cabflow.plans.ingest.areas import area_table
from cabflow.plans.trips import publishing
from cabflow.plans.trips.publishing import PUBLISHED_TABLES, PublishedTrips
from cabflow.plans.trips.queries import publish_archive_repairs
from tests import made_up
from tests.compare import assert_same_rows, run_sql_definition
from tests.effort import rows_scanned
from tests.made_up import DAY, make_df, move

NEXT_DAY = DAY + timedelta(1)
PATH = [(13.7, 100.6), (13.71, 100.6), (13.72, 100.6)]
REQUEST_SCHEMA = "id string, trip_date date"


@pytest.fixture(scope="module")
def areas(spark):
    return AreaIndex.of(make_df(spark, "admin_areas", made_up.AREAS))


def test_repairs_match_full_recompute_from_clean_archive(spark, awkward, warehouse):
    totals_df = publish_archive_repairs(spark, awkward, warehouse)
    assert_same_rows(
        totals_df.toArrow(), run_sql_definition(awkward, "repaired_daily_totals")
    )
    published = PublishedTrips(warehouse)
    assert published.versions() == [1, 2]
    trips_df = published.snapshot().read("trip_point")
    assert_same_rows(trips_df.toArrow(), run_sql_definition(awkward, "clean_trips"))


def test_empty_archive_produces_no_repairs(spark, tmp_path):
    dataset = made_up.write_dataset(tmp_path, admin_areas=made_up.AREAS)
    assert publish_archive_repairs(spark, dataset).isEmpty()


def test_revise_days_recomputes_only_changed_vehicle_days(
    spark, areas, warehouse, monkeypatch
):
    def make_trips(*vehicle_ids, edited_path):
        rows = [move(0, PATH, id=vehicle_id) for vehicle_id in vehicle_ids]
        rows += [
            move(0, edited_path, id="edited"),
            move(0, PATH, id="edited", trip_date=NEXT_DAY),
        ]
        return make_df(spark, "trip_archive", rows)

    def spy_derived(changed_df, areas):
        recomputed_ids.extend(row.id for row in changed_df.collect())
        return original_derived(changed_df, areas)

    published = PublishedTrips(warehouse)
    days = [DAY, NEXT_DAY]
    old_df = make_trips("same", "twice", "twice", "twice", "gone", edited_path=PATH)
    new_df = make_trips("same", "twice", "Same", edited_path=[*PATH, (13.74, 100.6)])
    first_snapshot = published.publish_days(old_df, areas, days)
    original_derived = publishing._derived
    recomputed_ids = []
    monkeypatch.setattr(publishing, "_derived", spy_derived)
    second_snapshot = published.revise_days(new_df, areas, days)

    assert sorted(recomputed_ids) == ["Same", "edited", "twice"]
    for table, expected_df in {
        "trip_point": new_df,
        **original_derived(new_df, areas),
    }.items():
        assert_same_rows(second_snapshot.read(table).toArrow(), expected_df.toArrow())
        assert second_snapshot.not_shared(first_snapshot, table) == {"20230131"}
    assert published.revise_days(new_df, areas, days).version == 2
    assert published.revise_days(old_df, areas, []).version == 2
    with pytest.raises(LookupError):
        published.revise_days(new_df, areas, [DAY - timedelta(1)])


def test_revise_command_publishes_corrected_trips(spark, areas, warehouse):
    def store_trips(path):
        df = make_df(
            spark, "trip_archive", [move(0, PATH, id="a"), move(0, path, id="b")]
        )
        migrate_point_lists(df, warehouse)

    bounds = product(("min", "max"), ("lon", "lat"))
    bbox_exprs = (
        f"array_{agg}(flatten(rings).{axis}) AS {agg}_{axis}" for agg, axis in bounds
    )
    area_table(warehouse).replace(
        make_df(spark, "admin_areas", made_up.AREAS).selectExpr("*", *bbox_exprs)
    )
    published = PublishedTrips(warehouse)
    store_trips(PATH)
    published.publish_days(warehouse.trips.read(), areas, [DAY])
    store_trips([*PATH, (13.73, 100.6)])
    cli.main(["revise", warehouse.folder, "--days", "20230131", "20230131"])
    speeds = (
        published.snapshot(n).read("speed_acc").collect() for n in published.versions()
    )
    assert [sorted(row.id for row in rows) for rows in speeds] == [
        ["a", "b"],
        ["a", "b", "b"],
    ]


def test_fetch_avoids_full_scan_and_reads_requested_version(
    spark, areas, warehouse, tmp_path
):
    trips_df = make_df(
        spark, "trip_archive", [move(0, PATH, id=str(n)) for n in range(8000)]
    )
    published = PublishedTrips(warehouse)
    published.publish_days(trips_df, areas, [DAY])
    cli_args = [
        "--vehicle",
        "7",
        "--days",
        "20230131",
        "20230201",
        "--to",
        f"{tmp_path}/out",
    ]
    cli.main(["history", warehouse.folder, *cli_args])
    published.remove_ids(["7"])

    lookup_keys = [("7", DAY), ("7", DAY), ("7", NEXT_DAY), (None, DAY), ("8", None)]
    requests_df = spark.createDataFrame(lookup_keys, REQUEST_SCHEMA)
    assert all(df.isEmpty() for df in published.fetch(requests_df).values())
    dfs_by_table = published.fetch(requests_df, version=1)
    assert list(dfs_by_table) == list(PUBLISHED_TABLES)
    for table, df in dfs_by_table.items():
        assert [row.id for row in df.collect()] == ["7"] and rows_scanned(df) <= 1024
        assert spark.read.parquet(f"{tmp_path}/out/{table}").collect() == df.collect()
