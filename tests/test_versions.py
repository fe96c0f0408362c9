"""Tests for versioned tables with atomic multi-table commits."""

from datetime import timedelta
from itertools import islice
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from cabflow import cli
from cabflow.operators.regions import AreaIndex
from cabflow.plans import monthly_report
from cabflow.plans.inputs import CAPITAL
from cabflow.plans.monthly_report import MonthlyReports, ReportOptions, refresh_reports
from cabflow.plans.trips.publishing import PUBLISHED_TABLES, PublishedTrips
from cabflow.plans.trips.queries import (
    audit_table_versions,
    publish_table_versions,
    version_changes,
)
from cabflow.sources.versions import ConflictError, VersionedTables
from tests import made_up
from tests.compare import assert_same_rows, run_sql_definition, run_sql
from tests.made_up import DAY, make_df, move

NEXT_DAY = DAY + timedelta(1)
PATH = [(13.7, 100.6), (13.71, 100.6), (13.72, 100.6)]


@pytest.fixture(scope="module")
def areas(spark):
    return AreaIndex.of(make_df(spark, "admin_areas", made_up.AREAS))


def rides(spark, *vehicle_days):
    rows = [
        move(0, PATH, id=vehicle_id, trip_date=day) for vehicle_id, day in vehicle_days
    ]
    return make_df(spark, "trip_archive", rows)


def checked_vehicle_days(snapshot) -> list[tuple]:
    """Return a snapshot's vehicle-days, asserting that they match across all three tables."""
    trip_keys, *derived_keys = (
        sorted(row[:2] for row in snapshot.read(name).collect())
        for name in PUBLISHED_TABLES
    )
    assert derived_keys == [trip_keys, trip_keys]
    return trip_keys


def test_four_versions_match_sql_definitions(spark, small, warehouse):
    summary_df = publish_table_versions(spark, small, warehouse)
    assert_same_rows(summary_df.toArrow(), run_sql_definition(small, "table_versions"))
    published = PublishedTrips(warehouse)
    current = published.snapshot()
    assert (
        current.tables == published.snapshot(2).tables
        and not published.unused_folders()
    )
    assert_same_rows(
        current.read("trip_point").toArrow(), run_sql(small, "FROM trip_archive")
    )
    assert_same_rows(
        current.read("od_occupied").toArrow(), run_sql_definition(small, "ride_ends")
    )
    assert_same_rows(
        current.read("speed_acc").toArrow(), run_sql_definition(small, "speed_points")
    )
    changes_df = version_changes(spark, small, warehouse)
    assert_same_rows(changes_df.toArrow(), run_sql_definition(small, "version_changes"))
    audit_df = audit_table_versions(spark, small, warehouse)
    assert_same_rows(audit_df.toArrow(), run_sql_definition(small, "version_writes"))


def test_empty_archive_produces_four_empty_versions(spark, tmp_path):
    dataset = made_up.write_dataset(tmp_path, admin_areas=made_up.AREAS)
    summary_df = publish_table_versions(spark, dataset)
    assert_same_rows(
        summary_df.toArrow(), run_sql_definition(dataset, "table_versions")
    )
    assert version_changes(spark, dataset).isEmpty()
    assert audit_table_versions(spark, dataset).isEmpty()


def test_uncommitted_version_is_invisible_to_readers(spark, areas, warehouse):
    published = PublishedTrips(warehouse)
    v1 = published.publish_days(rides(spark, ("a", DAY)), areas, [DAY])
    v1_speeds_df = v1.read("speed_acc")
    update_args = (
        rides(spark, ("b", DAY), ("b", NEXT_DAY), ("b", NEXT_DAY)),
        areas,
        [DAY, NEXT_DAY],
    )
    for num_steps in (1, 3):
        list(islice(published.publish_in_steps(*update_args), num_steps))
        assert published.snapshot().tables == v1.tables
        assert len(published.unused_folders()) == num_steps

    files_before = set(Path(warehouse.folder).rglob("*.parquet"))
    v2 = published.publish_days(*update_args)
    assert set(Path(warehouse.folder).rglob("*.parquet")) == files_before
    assert checked_vehicle_days(v2) == [("b", DAY), ("b", NEXT_DAY), ("b", NEXT_DAY)]
    assert (
        checked_vehicle_days(published.snapshot(1)) == [("a", DAY)]
        and v1_speeds_df.first().id == "a"
    )


def test_interrupted_publish_is_not_resumed_with_different_input(
    spark, areas, warehouse
):
    published = PublishedTrips(warehouse)
    next(published.publish_in_steps(rides(spark, ("wrong", DAY)), areas, [DAY]))
    assert checked_vehicle_days(
        published.publish_days(rides(spark, ("a", DAY)), areas, [DAY])
    ) == [("a", DAY)]
    assert len(published.unused_folders()) == 1


def test_delete_rewrites_only_affected_days_and_can_be_rolled_back(
    spark, areas, warehouse, capsys
):
    published = PublishedTrips(warehouse)
    trips_df = rides(spark, ("A", DAY), ("a", NEXT_DAY))
    v1 = published.publish_days(trips_df, areas, [DAY, NEXT_DAY])
    cli.main(["withdraw", warehouse.folder, "--vehicle", "a", "--vehicle", "unknown"])
    v2 = published.snapshot()
    assert checked_vehicle_days(v2) == [("A", DAY)]
    assert set(v2.read("trip_point").inputFiles()) < set(
        v1.read("trip_point").inputFiles()
    )

    assert (
        checked_vehicle_days(published.publish_days(trips_df.limit(0), areas, [DAY]))
        == []
    )
    assert len(published.unused_folders(since=3)) == 3
    cli.main(["restore", warehouse.folder, "--version", "1"])
    assert published.snapshot().tables == v1.tables
    cli.main(["versions", warehouse.folder])
    assert capsys.readouterr().out.endswith("4 restore version 1\n")
    with pytest.raises(LookupError):
        published.restore(9)


def test_changes_count_duplicates_and_read_only_changed_partitions(
    spark, areas, warehouse, tmp_path
):
    published = PublishedTrips(warehouse)
    assert published.changes(0).isEmpty()
    unchanged = ("same", DAY)
    duplicated = ("twice", DAY)
    edited = ("edited", DAY)
    later = ("z", NEXT_DAY)
    published.publish_days(
        rides(spark, unchanged, duplicated, duplicated, edited, later),
        areas,
        [DAY, NEXT_DAY],
    )
    edited_df = make_df(
        spark, "trip_archive", [move(0, PATH, id="edited", total_distance=9.0)]
    )
    published.publish_days(
        rides(spark, unchanged, duplicated).union(edited_df), areas, [DAY]
    )

    cli.main(
        ["changes", warehouse.folder, "--version", "1", "--to", f"{tmp_path}/changes"]
    )
    expected = [
        ("trip_point", *edited, 1, 1),
        *((name, *duplicated, 0, 1) for name in PUBLISHED_TABLES),
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/changes").collect()) == sorted(
        expected
    )
    input_files = published.changes(1).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"part=20230131"}
    published.restore(1)
    assert not published.changes(1).inputFiles()


def test_refresh_reports_recomputes_only_changed_months(
    spark, areas, warehouse, monkeypatch
):
    def get_max_trips_by_month():
        summary_df = (
            MonthlyReports.of(warehouse)
            .reports()
            .read("total_trip_summary", both_months)
        )
        return dict(summary_df.groupBy("partition_month").max("max_trips").collect())

    original_indicators = monthly_report._indicators
    both_months = ["202301", "202302"]
    published = PublishedTrips(warehouse)
    assert refresh_reports(warehouse) == []
    trips_df = rides(
        spark, ("a", DAY), ("a", NEXT_DAY), ("b", NEXT_DAY), ("b", NEXT_DAY)
    )
    published.publish_days(trips_df, areas, [DAY, NEXT_DAY])
    cli.main(["refresh", warehouse.folder, "--province", CAPITAL])
    assert refresh_reports(warehouse) == [] and get_max_trips_by_month() == {
        "202301": 1,
        "202302": 2,
    }

    monkeypatch.setattr(
        monthly_report,
        "_indicators",
        lambda *args: islice(original_indicators(*args), 1),
    )
    published.remove_ids(["b"])
    assert refresh_reports(warehouse) == ["202302"] and get_max_trips_by_month() == {
        "202301": 1,
        "202302": 1,
    }
    MonthlyReports.of(warehouse).restore(1)
    assert refresh_reports(warehouse) == ["202302"]
    assert refresh_reports(warehouse, ReportOptions(percent=10)) == both_months


def test_rejects_conflicting_commit_and_incompatible_schema(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    first_draft = tables.draft("first")
    second_draft = tables.draft("second")
    first_draft.replace("numbers", spark.range(3), lit("a/b"))
    first_draft.commit()
    with pytest.raises(ConflictError):
        second_draft.commit()
    assert (
        tables.versions() == [1]
        and tables.snapshot().read("numbers", ["a/b"]).count() == 3
    )
    with pytest.raises(AnalysisException):
        tables.draft("lists").replace(
            "numbers", spark.sql("SELECT array(1) id"), lit("c")
        )
