"""Tests for streaming jobs with late data, and a restart and replay after each micro-batch."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.operators.trips import build_trips
from cabflow.plans.ingest.loading import rejected_lines
from cabflow.plans.inputs import CAPITAL
from cabflow.sources.datasets import DATASET_TABLES
from cabflow.sources.lookups import PingLookup
from cabflow.sources.tables import WHOLE_TABLE, Table
from cabflow.streaming import fleet, ingest, trips
from cabflow.streaming.jobs import stream_parquet
from cabflow.streaming.live_trips import LiveTrips
from tests import made_up
from tests.compare import assert_same_rows
from tests.effort import rows_scanned
from tests.made_up import LAT, LON, MIDNIGHT, csv_line, make_df, move, ping


def at(minute):
    return MIDNIGHT + timedelta(minutes=minute)


def catch_up_twice(job, warehouse):
    """Run the job, then replay the batch as if it had crashed just before writing the commit log."""
    commit_glob = "_streams/*/commits/*"
    existing_commits = set(Path(warehouse.folder).glob(commit_glob))
    job.catch_up()
    for commit_file in set(Path(warehouse.folder).glob(commit_glob)) - existing_commits:
        commit_file.unlink()
    job.catch_up()


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    def run(job_factory, table, *batches, run_batch=catch_up_twice, **job_kwargs):
        source_dir = tmp_path / job_factory.__name__
        source_dir.mkdir()
        stream_df = stream_parquet(spark, str(source_dir), DATASET_TABLES[table])
        job = job_factory(stream_df, warehouse, **job_kwargs)
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                made_up.make_arrow_table(table, rows),
                source_dir / f"{batch_id}.parquet",
            )
            run_batch(job, warehouse)
        return job.table.read()

    return run


@pytest.fixture(scope="module")
def areas(spark):
    return AreaIndex.of(make_df(spark, "admin_areas", made_up.AREAS))


def test_files_are_ingested_exactly_once_in_any_order(warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    job = ingest.ingest_files(str(landing_dir), warehouse)
    for name, row in (("20230201", ping(1441)), ("20230131", ping(1))):
        (landing_dir / f"{name}.csv").write_text(
            f"{csv_line(row)}\n{csv_line(row)}\ncut off"
        )
        (landing_dir / f"{name}.tmp").write_text(csv_line(row))
        catch_up_twice(job, warehouse)
    expected = made_up.make_arrow_table("probe_data", [ping(1), ping(1441)] * 2)
    assert_same_rows(job.table.read().toArrow(), expected)
    assert sorted(rejected_lines(warehouse).read().collect()) == [
        (f"{name}.csv", "cut off", "malformed") for name in ("20230131", "20230201")
    ]


def test_deduplicates_across_batches(feed):
    edge_cases = [ping(1, vehicle_id=None), ping(1, speed=float("nan")), ping(1)]
    batches = [*edge_cases, ping(1), ping(3000)], [*edge_cases, ping(1, 5)]
    result_df = feed(ingest.dedupe_pings, "probe_data", *batches)
    expected = made_up.make_arrow_table(
        "probe_data", [*edge_cases, ping(3000), ping(1, 5)]
    )
    assert_same_rows(result_df.toArrow(), expected)


def test_lateness_is_measured_against_preceding_lines_only(feed):
    lines = [
        {
            "line_id": line_id,
            "file_name": "20230131.csv",
            "line": csv_line(ping(minute)),
        }
        for line_id, minute in enumerate([30, 20, 19, 19, 25, 60, 45])
    ]
    late_df = feed(ingest.flag_late_pings, "probe_lines", lines[:3], lines[3:])
    actual = sorted(late_df.select("line_id", "seconds_behind").collect())
    assert actual == [(2, 660), (3, 660), (6, 900)]


def test_late_ping_is_counted_without_updating_latest_position(feed):
    batches = [ping(5, light=0), ping(5, light=None)], [ping(1, 3), ping(9, lat=0.0)]
    assert feed(fleet.latest_positions, "probe_data", *batches).collect() == [
        ("a", at(5), LAT, LON, 0, 3)
    ]


def test_windows_count_distinct_vehicles_across_batches(feed):
    parked = {"light": 0, "engine_acc": None}
    batches = [ping(0), ping(15, **parked)], [
        ping(14.99),
        ping(3, vehicle_id="b", **parked),
    ]
    windows = sorted(feed(fleet.fleet_windows, "probe_data", *batches).collect())
    assert windows == [(at(0), 3, 2, 1, 1), (at(15), 1, 1, 0, 0)]


def test_each_moving_ping_counts_in_three_sliding_windows(feed, areas, warehouse):
    batches = [ping(10, speed=30.0), ping(10, speed=255.0)], [
        ping(0, speed=10.0),
        ping(0),
    ]
    speeds = sorted(
        feed(fleet.district_speeds, "probe_data", *batches, areas=areas).collect()
    )
    expected = {-20: (1, 10, 10), -10: (2, 20, 30), 0: (2, 20, 30), 10: (1, 30, 30)}
    assert speeds == [
        (at(start), CAPITAL, "Centre", *values) for start, values in expected.items()
    ]
    assert not list(Path(warehouse.folder).glob("_streams/*/state/*"))


def test_late_ping_merges_two_shifts_across_midnight(feed):
    batches = [ping(1415), ping(1475, light=0), ping(1505.1)], [ping(1445)]
    shifts_df = feed(fleet.work_shifts, "probe_data", *batches).select(
        *fleet.SHIFT_COLUMNS
    )
    assert sorted(shifts_df.collect()) == [
        ("a", at(1415), at(1475), 3, 2),
        ("a", at(1505.1), at(1505.1), 1, 1),
    ]


def test_late_ping_updates_episodes_of_its_day(spark, feed, areas):
    first_batch = [
        ping(m, km, vehicle_id=v)
        for v in "ab"
        for m, km in ((0, 0), (5, 0), (9, 0), (10, 1))
    ]
    result_df = feed(
        trips.trip_episodes, "probe_data", first_batch, [ping(4, 2)], areas=areas
    )
    expected_df = build_trips(
        make_df(spark, "probe_data", [*first_batch, ping(4, 2)]), areas
    )
    assert_same_rows(result_df.toArrow(), expected_df.toArrow())
    assert dict(result_df.groupBy("id").count().collect()) == {"a": 1, "b": 2}


def edge_case_pings(num_taxis: int, seed: int) -> list[dict]:
    """Generate tracks with frequent duplicate timestamps, short stays and for-hire light toggles."""
    rng, rows = random.Random(seed), []
    for taxi_id in range(num_taxis):
        minute, km, light = 0, 0, 1
        while minute < 120:
            rows.append(ping(minute, km, light, vehicle_id=str(taxi_id)))
            minute += rng.choice([0, 1, 1, 3, 5, 9])
            km += rng.choice([0, 0, 0, 0.1, -0.1, 1])
            light ^= rng.random() < 0.2
    return rows


def test_incremental_episodes_match_full_recompute(spark, feed, areas):
    rows = edge_case_pings(400, seed=5)
    batches = [[], [], [], []]
    for i, row in enumerate(rows):
        delay = i % 150 == 0
        batches[min((row["date_time"] - MIDNIGHT).seconds // 1800 + delay, 3)].append(
            row
        )
    result_df = feed(
        trips.trip_episodes,
        "probe_data",
        *batches,
        areas=areas,
        run_batch=lambda j, _: j.catch_up(),
    )
    expected_df = build_trips(make_df(spark, "probe_data", rows), areas)
    assert_same_rows(result_df.toArrow(), expected_df.toArrow())


def test_episodes_match_full_recompute_with_arbitrarily_late_pings(
    spark, areas, warehouse
):
    rows = edge_case_pings(1500, seed=6)
    batches = [[], [], []]
    rng = random.Random(6)
    for row in rows:
        delay = rng.choices([0, 1, 2], [90, 6, 4])[0]
        batches[min((row["date_time"] - MIDNIGHT).seconds // 3600 + delay, 2)].append(
            row
        )
    live_trips = LiveTrips(warehouse, areas, StayRule())
    for batch_id, batch in enumerate(batches):
        live_trips.add(make_df(spark, "probe_data", batch), batch_id)
        if batch_id == 1:
            live_trips.table.compact(WHOLE_TABLE)
            assert [lot for *_, lot in live_trips.table.partitions()] == [
                "0",
                "1",
                "open",
            ]
            assert (
                spark.read.parquet(live_trips.table.path).count()
                == live_trips.table.read().count()
            )
    expected_df = build_trips(make_df(spark, "probe_data", rows), areas)
    assert_same_rows(live_trips.table.read().toArrow(), expected_df.toArrow())


def test_late_ping_does_not_reprocess_other_vehicles(
    spark, areas, warehouse, monkeypatch
):
    original_fetch = PingLookup.fetch
    fetch_results = []
    all_pings = []

    def spy_fetch(lookup, requests):
        pings_df = original_fetch(lookup, requests)
        fetch_results.append((pings_df.collect(), rows_scanned(pings_df)))
        return pings_df

    def get_finalized_files():
        files = Path(warehouse.folder).glob("live_trips/*/*/lot=[0-9]/*.parquet")
        return {(file, file.stat().st_mtime_ns) for file in files}

    monkeypatch.setattr(PingLookup, "fetch", spy_fetch)
    live_trips = LiveTrips(warehouse, areas, StayRule())
    for hour in range(3):
        minutes = range(60 * hour, 60 * hour + 60)
        batch = [
            ping(m, m, m // 10 % 2, vehicle_id=str(v))
            for m in minutes
            for v in range(300)
        ]
        batch += [ping(60 * hour - 25.5, 500, vehicle_id="7")] * (hour > 0)
        files_before = get_finalized_files()
        live_trips.add(make_df(spark, "probe_data", batch), hour)
        assert files_before < get_finalized_files()
        all_pings += batch

    for hour, (pings, scanned_count) in enumerate(fetch_results, start=1):
        assert {row.vehicle_id for row in pings} == {"7"}
        assert min(row.date_time for row in pings) == at(60 * hour - 30)
        # Only one Parquet page is read from each 18,000-ping batch stored so far.
        assert scanned_count <= 1024 * (hour + 1)
    assert len(fetch_results) == 2
    expected_df = build_trips(make_df(spark, "probe_data", all_pings), areas)
    assert_same_rows(live_trips.table.read().toArrow(), expected_df.toArrow())


def test_includes_pings_written_by_another_job(spark, areas, warehouse):
    rows = [ping(minute, minute, minute // 10 % 2) for minute in range(60)]
    live_trips = LiveTrips(warehouse, areas, StayRule())
    live_trips.add(make_df(spark, "probe_data", rows[5:40]), 0)
    backfill_df = make_df(spark, "probe_data", rows[:5]).selectExpr(
        "*", "'file' AS delivery"
    )
    warehouse.pings.replace(backfill_df)
    live_trips.add(make_df(spark, "probe_data", rows[40:]), 1)
    expected_df = build_trips(make_df(spark, "probe_data", rows), areas)
    assert_same_rows(live_trips.table.read().toArrow(), expected_df.toArrow())


@pytest.mark.parametrize(
    "job", [trips.trip_episodes, fleet.fleet_windows, ingest.dedupe_pings]
)
def test_stored_rows_read_per_batch_do_not_grow(feed, areas, monkeypatch, job):
    original_scan, rows_read = Table._scan, []

    def spy_scan(table, partitions):
        df = original_scan(table, partitions)
        # Exclude the window output table: it has 96 rows per day regardless of fleet size.
        if "vehicles" not in df.columns:
            rows_read[-1] += sum(
                pq.read_metadata(file).num_rows for file in df.inputFiles()
            )
        return df

    def run_batch(streaming_job, _):
        rows_read.append(0)
        streaming_job.catch_up()

    def make_hourly_batch(hour):
        return [
            ping(60 * hour + m, 60 * hour + max(m, 15), m // 20 % 2) for m in range(60)
        ]

    monkeypatch.setattr(Table, "_scan", spy_scan)
    job_kwargs = {"areas": areas} if job is trips.trip_episodes else {}
    feed(
        job,
        "probe_data",
        *map(make_hourly_batch, range(4)),
        [],
        run_batch=run_batch,
        **job_kwargs,
    )
    assert rows_read[3] <= rows_read[1]


def test_counts_valid_rides_and_quarantines_malformed_ones(feed, areas):
    ride = move(0, [(LAT, LON), (13.705, LON), (14.0, LON)], total_distance=2.5)
    malformed = ride | {"point_list": ride["point_list"][:-1]}
    matrix_df = feed(
        trips.ride_matrix, "trip_archive", [ride, malformed], [ride], areas=areas
    )
    assert matrix_df.collect() == [("202301", CAPITAL, "Centre", "", "", 2, 5, 4)]
    uncounted_df = feed(trips.uncounted_rides, "trip_archive", [ride, malformed])
    assert [row.asDict() for row in uncounted_df.collect()] == [malformed]


def test_hourly_partition_stays_compacted_across_batches(spark, feed, warehouse):
    batches = [
        [ping(n), ping(n, light=n % 2, vehicle_id="b", engine_acc=0)] for n in range(4)
    ]
    batches[1].append(ping(70))
    windows_df = feed(fleet.fleet_windows, "probe_data", *batches[:2], [], *batches[2:])
    assert sorted(windows_df.collect()) == [(at(0), 8, 2, 1, 2), (at(60), 1, 1, 1, 1)]

    (partition_dir,) = Path(warehouse.folder).rglob("sightings/*/*/partition_hour=0")
    assert len(list(partition_dir.rglob("*.parquet"))) == 1
    stored_rows = (
        spark.read.parquet(str(partition_dir)).select("vehicle_id", "pings").collect()
    )
    assert sorted(stored_rows) == [("a", 1), ("a", 3), ("b", 1), ("b", 3)]
