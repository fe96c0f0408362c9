"""Tests for writing, rerunning, resuming and refreshing the trip, ride and speed tables."""

import json
from datetime import timedelta
from itertools import islice
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cabflow import cli
from cabflow.dates import DateRange
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.operators.trips import build_trips
from cabflow.plans.ingest.late_pings import upsert_lines
from cabflow.plans.ingest.queries import init_tables
from cabflow.plans.inputs import CAPITAL
from cabflow.plans.trips import all_stages, jobs, refresh, run_log
from cabflow.runtime import get_shared_folder
from cabflow.sources.warehouse import LAYOUTS
from tests import made_up
from tests.compare import assert_same_rows
from tests.effort import jobs_started
from tests.made_up import DAY, csv_line, make_df, ping

NEXT_DAY = DAY + timedelta(1)
BOTH_DAYS = DateRange(DAY, NEXT_DAY)
LONG_STAY_RULE = StayRule(max_duration=30)


def working_day_pings(day: int, **overrides: object) -> list[dict]:
    """Return pings for a stay, a short vacant move, a four-ping ride and another vacant move."""
    samples = [
        (0, 0, 1),
        (5, 0, 1),
        (10, 0, 1),
        (11, 0.3, 0),
        (12, 0.5, 0),
        (13, 0.9, 0),
    ]
    samples += [(14, 1.5, 1), (15, 2, 1)]
    return [
        ping(day * 1440 + minute, km, light, **overrides)
        for minute, km, light in samples
    ]


@pytest.fixture(scope="module")
def areas(spark):
    return AreaIndex.of(make_df(spark, "admin_areas", made_up.AREAS))


@pytest.fixture(scope="module")
def pings(spark):
    return make_df(
        spark,
        "probe_data",
        [*working_day_pings(0), *working_day_pings(1), ping(9, lat=0.0)],
    )


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    for day_offset, day in enumerate(BOTH_DAYS.days()):
        (folder / f"{day:%Y%m%d}.csv").write_text(
            "\n".join(map(csv_line, working_day_pings(day_offset)))
        )
    return folder


def count_rows_by_day(table):
    return dict(table.read().groupBy("trip_date").count().collect())


def test_rerun_overwrites_only_requested_days(pings, areas, warehouse):
    def run_jobs(source_df, days):
        jobs.store_trips(source_df, areas, warehouse, days)
        jobs.store_rides(warehouse.trips.read(), areas, warehouse, days.months())
        jobs.store_speeds(warehouse.trips.read(), warehouse, days)
        return [
            count_rows_by_day(t)
            for t in (warehouse.trips, warehouse.rides, warehouse.speeds)
        ]

    assert run_jobs(pings, BOTH_DAYS) == [{DAY: n, NEXT_DAY: n} for n in (4, 1, 2)]
    stationary_df = pings.where(col("lat") == made_up.LAT)
    rerun_counts = run_jobs(stationary_df, DateRange(DAY, DAY))
    assert rerun_counts == [{DAY: 1, NEXT_DAY: 4}, {NEXT_DAY: 1}, {NEXT_DAY: 2}]


def test_backfill_resumes_after_interruption(pings, areas, warehouse):
    args = (pings, areas, warehouse, BOTH_DAYS)
    assert list(islice(jobs.backfill_trips(*args), 1)) == [DAY]
    # Simulate partial output from a run that crashed while writing the second day.
    warehouse.trips.append(
        build_trips(pings, areas).where(col("trip_date") == NEXT_DAY).limit(1)
    )
    assert list(jobs.backfill_trips(*args)) == [NEXT_DAY]
    assert list(jobs.backfill_trips(*args)) == []
    assert count_rows_by_day(warehouse.trips) == {DAY: 4, NEXT_DAY: 4}


def test_backfill_reprocesses_days_when_rule_pings_or_trips_change(
    spark, pings, areas, warehouse
):
    def run_backfill(source_df, rule=StayRule(), days=BOTH_DAYS):
        processed_days = list(
            jobs.backfill_trips(source_df, areas, warehouse, days, rule)
        )
        return processed_days, count_rows_by_day(warehouse.trips)

    run_backfill(pings)
    assert run_backfill(pings, LONG_STAY_RULE, DateRange(DAY, DAY)) == (
        [DAY],
        {DAY: 3, NEXT_DAY: 4},
    )
    assert run_backfill(pings) == ([DAY], {DAY: 4, NEXT_DAY: 4})
    jobs.store_trips(pings, areas, warehouse, DateRange(DAY, DAY), LONG_STAY_RULE)
    assert run_backfill(pings) == ([DAY], {DAY: 4, NEXT_DAY: 4})
    late_df = make_df(spark, "probe_data", [ping(1456, 3, 0), ping(1457, 4, 0)])
    assert run_backfill(pings.union(late_df)) == ([NEXT_DAY], {DAY: 4, NEXT_DAY: 5})


def test_run_cleans_up_own_temp_data_and_reports_orphaned_folders(
    spark, areas, warehouse, tight_limits, caplog
):
    table_dir = Path(warehouse.trips.path)
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    other_dirs = [
        table_dir / ".spark-staging-killed",
        table_dir / "_journal" / "killed",
        table_dir / "_notes",
    ]
    for folder in other_dirs:
        folder.mkdir(parents=True)
    files_before = set(shared_dir.rglob("part-*"))
    oversized_df = make_df(
        spark, "probe_data", [ping(minute, minute // 20) for minute in range(250)]
    )
    jobs.store_trips(oversized_df, areas, warehouse, BOTH_DAYS)
    assert set(shared_dir.rglob("part-*")) <= files_before and count_rows_by_day(
        warehouse.trips
    ) == {DAY: 25}
    assert all(folder.exists() for folder in other_dirs)
    assert warehouse.trips.leftovers() == list(map(str, other_dirs[:2]))
    assert caplog.text.count("A stopped run left") == 2


def test_log_run_is_idempotent_and_preserves_earlier_entries(pings, areas, warehouse):
    entry = run_log.run_trips(
        pings, areas, warehouse, DateRange(DAY - timedelta(1), DAY)
    )
    run_log.log_run(warehouse, entry | {"name": "earlier", "input_record": 2**40})
    for _ in range(2):
        (log_row,) = run_log.log_run(warehouse, entry).collect()
    assert log_row[1:10] == ("trip", "20230130", "20230131", 1, 9, 4, None, None, None)
    assert (
        log_row.process_time >= 0
        and log_row.partition_month == f"{log_row.process_ts:%Y%m}"
    )
    assert warehouse.run_log.read().count() == 2


def test_run_counts_rows_without_extra_spark_jobs(spark, pings, areas, warehouse):
    with jobs_started(spark) as baseline_jobs:
        jobs.store_trips(pings, areas, warehouse, BOTH_DAYS)
    with jobs_started(spark) as jobs_with_counts:
        entry = run_log.run_trips(pings, areas, warehouse, BOTH_DAYS)
    assert len(jobs_with_counts) == len(baseline_jobs)
    assert (entry["input_record"], entry["output_record"], entry["total_date"]) == (
        17,
        8,
        2,
    )


def test_row_counts_for_split_days_invalid_pings_and_empty_input(
    spark, areas, warehouse, tight_limits
):
    def store_and_count(rows):
        source_df = make_df(spark, "probe_data", rows)
        return jobs.store_and_count_trips(source_df, areas, warehouse, BOTH_DAYS)

    assert store_and_count([ping(minute, minute // 20) for minute in range(250)]) == (
        250,
        25,
        1,
    )
    assert store_and_count(
        [ping(0, lat=0.0), ping(1, vehicle_id=None), ping(3000)]
    ) == (2, 0, 0)
    assert store_and_count([]) == (0, 0, 0)


def test_malformed_point_lists_are_quarantined_until_fixed(spark, areas, warehouse):
    def run_and_get_quarantined_ids(rows):
        trips_df = make_df(spark, "trip_archive", rows)
        jobs.store_rides(trips_df, areas, warehouse, BOTH_DAYS.months())
        jobs.store_speeds(trips_df, warehouse, BOTH_DAYS)
        folders = (
            f"{warehouse.folder}/unreadable_{kind}" for kind in ("rides", "moves")
        )
        return [
            [row.id for row in spark.read.parquet(folder).collect()]
            for folder in folders
        ]

    valid = made_up.move(0, [(13.7, 100.6), (13.71, 100.6), (13.72, 100.6)])
    # This truncated point list is synthetic test data.
    truncated = valid | {"id": "b", "point_list": valid["point_list"][:-5]}
    assert (
        run_and_get_quarantined_ids([valid, truncated])
        == run_and_get_quarantined_ids([truncated])
        == [["b"], ["b"]]
    )
    assert run_and_get_quarantined_ids([valid]) == [[], []]


def test_all_stages_resume_and_detect_new_files(inbox, areas, warehouse):
    def run_pipeline():
        return all_stages.run_stages(str(inbox), warehouse, areas)

    assert list(islice(run_pipeline(), 2)) == ["ingest", "trips"]
    assert list(run_pipeline()) == ["log", "rides", "speeds"]
    assert list(run_pipeline()) == []
    totals = sorted(all_stages.count_stage_rows(warehouse).collect())
    assert totals == [(day, 8, 1, 3, 1, 1, 2) for day in BOTH_DAYS.days()]
    assert warehouse.run_log.read().count() == 1

    (inbox / "20230131.late.csv").write_text(csv_line(ping(16, 3)))
    assert list(islice(run_pipeline(), 2)) == ["ingest", "trips"]


def test_all_stages_rebuild_trips_when_rule_is_reverted(inbox, areas, warehouse):
    for rule, expected_count in ((StayRule(), 4), (LONG_STAY_RULE, 3), (StayRule(), 4)):
        assert "trips" in all_stages.run_stages(str(inbox), warehouse, areas, rule=rule)
        assert count_rows_by_day(warehouse.trips) == {
            DAY: expected_count,
            NEXT_DAY: expected_count,
        }


def test_all_stages_write_declared_table_schemas(
    spark, inbox, areas, warehouse, tmp_path
):
    dataset = made_up.write_dataset(tmp_path / "dataset")
    base_schema = made_up.make_arrow_table("probe_data", []).schema
    custom_schema = base_schema.set(1, pa.field("gpsvalid", pa.int8())).append(
        pa.field("depot", pa.string())
    )
    pq.write_table(custom_schema.empty_table(), f"{dataset}/probe_data.parquet")

    declared_columns = init_tables(
        spark, dataset, warehouse.folder, "declared"
    ).collect()
    assert {("gpsvalid", "tinyint"), ("depot", "string")} < {
        row[1:3] for row in declared_columns
    }
    list(all_stages.run_stages(str(inbox), warehouse, areas))
    warehouse.register("declared")
    counts = [
        len(spark.sql(f"SELECT * FROM declared.{table}").collect()) for table in LAYOUTS
    ]
    assert counts == [16, 8, 2, 4, 1]


def test_incremental_refresh_matches_full_rebuild(spark, areas, warehouse):
    initial_rows = [
        *working_day_pings(0),
        *working_day_pings(0, vehicle_id="other"),
        ping(1440),
        ping(1441, 1),
    ]
    warehouse.pings.replace(
        make_df(spark, "probe_data", initial_rows).withColumn("delivery", lit("x"))
    )
    jobs.store_trips(warehouse.pings.read(), areas, warehouse, BOTH_DAYS)
    # One ping interrupts the first day's stay; the other removes the second day's only move.
    lines = [
        {"line_id": 1, "file_name": "20230131.csv", "line": csv_line(ping(6, -0.5))},
        {
            "line_id": 2,
            "file_name": "20230201.csv",
            "line": csv_line(ping(1441, lat=0.0)),
        },
    ]
    changes = upsert_lines(make_df(spark, "probe_lines", lines), warehouse)
    expected = build_trips(warehouse.pings.read(), areas).toArrow()

    for day1_before, day2_before in ((4, 1), (3, 0)):
        report = sorted(refresh.refresh_trips(warehouse, changes, areas).collect())
        assert [row[:4] for row in report] == [
            ("a", DAY, day1_before, 3),
            ("a", NEXT_DAY, day2_before, 0),
        ]
        assert_same_rows(warehouse.trips.read().toArrow(), expected)


def test_cli_runs_end_to_end_from_files_to_report(spark, inbox, warehouse, tmp_path):
    geojson = tmp_path / "areas.geojson"
    city_feature = made_up.feature("Polygon", [made_up.box(100, 13, 101, 14)])
    geojson.write_text(json.dumps({"features": [json.loads(city_feature)]}))
    for command, *options in (
        ["boundaries", "--geojson", str(geojson)],
        ["ingest", "--inbox", str(inbox)],
        ["trips", "--days", "20230131", "20230131"],
        ["rides", "--month", "202301"],
        ["speeds", "--days", "20230131", "20230131"],
        [
            "report",
            "--month",
            "202301",
            "--province",
            CAPITAL,
            "--output",
            f"{tmp_path}/report",
        ]
        + [
            "--days",
            "20230131",
            "20230131",
            "--percent",
            "10",
            "--band",
            "<20",
            "50",
            "1",
        ],
    ):
        cli.main([command, warehouse.folder, *options])

    def read_report(name):
        return spark.read.parquet(f"{tmp_path}/report/{name}")

    assert read_report("ride_matrix").select("origin_district", "Centre").collect() == [
        ("Centre", 1)
    ]
    weekday_rows = (
        read_report("standing_by_hour")
        .select("weekday", "hour_00", "hour_01")
        .collect()
    )
    assert weekday_rows[:3] == [("Mon", None, None), ("Tue", 1, 0), ("Wed", None, None)]
    assert read_report("stay_zones").select("band", "hour").collect() == [("<20", 0)]


def test_cli_rejects_reversed_date_range(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["trips", str(tmp_path), "--days", "20230202", "20230201"])


def make_skewed_pings(spark, day_offsets):
    """Build pings for two taxis per given day: one exceeding ``tight_limits``, one with few pings."""
    rows = [
        ping(1440 * day + m, max(m // 20, m - 150), m // 70 % 2, vehicle_id=vehicle_id)
        for day in day_offsets
        for vehicle_id, num_pings in (("long", 250 + day), ("short", 30))
        for m in range(num_pings)
    ]
    return make_df(spark, "probe_data", rows)


def test_backfill_processes_oversized_days_in_one_batch(
    spark, areas, warehouse, tight_limits
):
    regular_df = make_df(
        spark, "probe_data", [ping(2880 + m, vehicle_id="long") for m in range(20)]
    )
    source_df = make_skewed_pings(spark, (1, 3)).union(regular_df)
    days = DateRange(DAY, DAY + timedelta(4))
    backfill = jobs.backfill_trips(source_df, areas, warehouse, days)
    assert list(islice(backfill, 3)) == days.days()[:3]
    assert sorted(count_rows_by_day(warehouse.trips)) == days.days()[1:3]
    with jobs_started(spark) as spark_jobs:
        assert next(backfill) == DAY + timedelta(3)
    assert len(spark_jobs) <= 10 and list(backfill) == [days.last]
    assert_same_rows(
        warehouse.trips.read().toArrow(), build_trips(source_df, areas).toArrow()
    )


def test_interrupted_backfill_cleans_up_temp_data(
    spark, areas, warehouse, tight_limits
):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = set(shared_dir.rglob("part-*"))
    days = DateRange(DAY, DAY + timedelta(2))
    processed_days = list(
        islice(
            jobs.backfill_trips(
                make_skewed_pings(spark, (1, 2)), areas, warehouse, days
            ),
            2,
        )
    )
    assert processed_days == [DAY, NEXT_DAY] and list(
        count_rows_by_day(warehouse.trips)
    ) == [NEXT_DAY]
    assert set(shared_dir.rglob("part-*")) <= files_before
