"""Tests that jobs do not shuffle or compare more rows than necessary."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, struct
from cabflow.operators import proximity
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule
from cabflow.operators.trips import build_trips
from cabflow.plans.indicators.queues import stay_queue_lengths
from cabflow.plans.ingest import late_pings
from cabflow.plans.network import routes
from cabflow.plans.tracks import shared_ids
from cabflow.plans.trips import publishing
from cabflow.streaming import ingest
from cabflow.streaming.jobs import stream_parquet
from cabflow.streaming.live_trips import LiveTrips
from tests.compare import assert_same_rows
from tests.made_up import (
    AREAS,
    LAT,
    LON,
    make_arrow_table,
    csv_line,
    make_df,
    move,
    ping,
    stay,
)


def ride_ends(
    rng: np.random.Generator, count: int, seconds: int, stddev_deg: float
) -> dict:
    lat, lon = rng.normal([[LAT], [LON]], stddev_deg, (2, count)).round(2)
    return {
        "second": np.sort(rng.integers(seconds, size=count)),
        "lat": lat,
        "lon": lon,
    }


@pytest.fixture(scope="module")
def areas(spark):
    return AreaIndex.of(make_df(spark, "admin_areas", AREAS))


@pytest.fixture
def watch(monkeypatch):
    """Spy on a function, recording the result of ``capture(*args)`` for each call."""

    def install_spy(target, name, capture):
        original, calls = getattr(target, name), []

        def spy(*args):
            calls.append(capture(*args))
            return original(*args)

        monkeypatch.setattr(target, name, spy)
        return calls

    return install_spy


def test_live_episodes_and_restart_state_are_computed_in_one_pass(
    spark, areas, warehouse, watch
):
    pings_df = make_df(
        spark, "probe_data", [ping(m, m, m // 10 % 2) for m in range(40)]
    )
    map_calls = watch(type(pings_df), "mapInArrow", lambda *_: 1)
    live_trips = LiveTrips(warehouse, areas, StayRule())
    live_trips.add(pings_df, 0)
    assert len(map_calls) == 1
    assert_same_rows(
        live_trips.table.read().toArrow(), build_trips(pings_df, areas).toArrow()
    )
    tail_df = spark.read.parquet(f"{warehouse.folder}/live_tails").select(
        "earlier", "settled"
    )
    assert tail_df.collect() == [(3, 31 * 60)] * 10


def test_dedupe_compares_full_rows_only_for_duplicate_pings(
    spark, warehouse, tmp_path, watch
):
    (inbox := tmp_path / "inbox").mkdir()
    columns = dict(warehouse.pings.read().dtypes)
    job = ingest.dedupe_pings(stream_parquet(spark, str(inbox), columns), warehouse)
    join_counts = watch(
        ingest, "join_null_safe", lambda new, old, *_: (new.count(), old.count())
    )
    for name, minutes in (("a", [0, *range(30)]), ("b", range(29, 60))):
        pq.write_table(
            make_arrow_table("probe_data", [*map(ping, minutes)]),
            inbox / f"{name}.parquet",
        )
        job.catch_up()
    assert join_counts == [(1, 0), (1, 1)]
    assert_same_rows(
        job.table.read().toArrow(),
        make_arrow_table("probe_data", [*map(ping, range(60))]),
    )


def test_upsert_skips_join_for_new_days_and_unaffected_pings(spark, warehouse, watch):
    existing_df = make_df(spark, "probe_data", [ping(minute) for minute in range(50)])
    warehouse.pings.replace(existing_df.withColumn("delivery", lit("first")))
    lines = [
        {
            "line_id": n,
            "file_name": f"{row['date_time']:%Y%m%d}.csv",
            "line": csv_line(row),
        }
        for n, row in enumerate(map(ping, [49, 50, *range(1440, 1450)]))
    ]
    key_counts = watch(late_pings, "broadcast_if_small", lambda df, _: df.count())
    labelled_counts = watch(late_pings, "with_outcomes", lambda df, _: df.count())
    changes = late_pings.upsert_lines(make_df(spark, "probe_lines", lines), warehouse)
    assert max(key_counts) == 2
    outcomes_df = (
        late_pings.read_merged_pings(warehouse, changes).groupBy("outcome").count()
    )
    assert dict(outcomes_df.collect()) == {"kept": 49, "replaced": 1, "inserted": 11}
    assert labelled_counts == [12]


def test_route_assignment_materializes_one_row_per_move(spark, watch):
    paths = [
        [(LAT + n // 2 / 10, LON), (LAT + n // 2 / 10, LON + 0.05)] for n in range(9)
    ]
    moves_df = make_df(
        spark, "trip_archive", [move(n, path, 600) for n, path in enumerate(paths)]
    )
    stored_counts = watch(routes, "store", lambda df: df.count())
    actual = routes.assign_routes(moves_df).orderBy("start_time").collect()
    assert max(stored_counts) == 9
    assert [row.status for row in actual] == [routes.ON_ROUTE] * 8 + [routes.ALONE]
    assert len({row.route_id for row in actual[:8]}) == 4


def test_queue_lengths_at_busy_stand_avoid_per_box_rows(spark, watch):
    rows = [stay(n, n + 100, LAT + n % 2 * 0.0014, id=str(n)) for n in range(1200)]
    box_row_counts = watch(proximity, "_count_over_time", lambda df, *_: df.count())
    actual_df = stay_queue_lengths(make_df(spark, "trip_archive", rows)).select(
        "id", "taxis_ahead"
    )
    assert dict(actual_df.collect()) == {str(n): min(n // 2, 49) for n in range(1200)}
    assert sum(box_row_counts) == 0


def test_successor_search_is_not_repeated_for_pings_without_candidates(spark, watch):
    parked = [ping(minute) for minute in (0, 1, 4, 5)]
    spikes = [ping(100 * n, 50 * n) for n in range(1, 9)]
    probe_counts = watch(shared_ids, "nearest", lambda probes_df, *_: probes_df.count())
    tracks_df = shared_ids.split_tracks(make_df(spark, "probe_data", parked + spikes))
    assert sorted(
        row[1] for row in tracks_df.groupBy("track_id").count().collect()
    ) == [1] * 8 + [4]
    assert probe_counts == [12, 10, 10 * 6, 1]


def test_row_level_diff_runs_only_on_modified_vehicle_days(spark, warehouse, watch):
    published = publishing.PublishedTrips(warehouse)
    for removed_or_added_id, end in (("gone", 600), ("new", 660)):
        rows = [
            stay(0, 300, id=vehicle_id)
            for vehicle_id in ("same", "revised", removed_or_added_id)
        ]
        trips_df = make_df(spark, "trip_archive", [*rows, stay(300, end, id="revised")])
        draft = published.draft("stays")
        draft.replace("trip_point", trips_df, lit("20230131"))
        draft.commit()
    compared_ids = watch(
        publishing, "measured", lambda days_df: [row.id for row in days_df.collect()]
    )
    changes = {
        row.id: (row.added, row.removed) for row in published.changes(1).collect()
    }
    assert changes == {"revised": (1, 1), "gone": (0, 1), "new": (1, 0)}
    assert compared_ids == [["revised"]]


@pytest.mark.parametrize("crowded", [False, True])
def test_nearest_search_uses_one_shuffle_for_all_radii(spark, request, watch, crowded):
    if crowded:
        request.getfixturevalue("tight_limits")
    rng = random.Random(3)
    widths = [2] * 300 + [300] * 200
    points = [
        (n, *(float(rng.randint(-w, w)) for _ in "xy")) for n, w in enumerate(widths)
    ]
    points_df = spark.createDataFrame(points, "n int, x double, y double")
    probes_df, targets_df = (
        points_df.select(struct("*").alias(name)) for name in ("probe", "target")
    )

    def is_not_self(a, b):
        return a.field("n").to_numpy() != b.field("n").to_numpy()

    materialize_calls = watch(proximity, "materialize", lambda _: 1)
    actual_df = proximity.nearest(
        probes_df, targets_df, [], proximity.PLANE, [0.1, 1.6, 25], is_not_self, 0.5
    )
    expected = {}
    for n, x, y in points:
        distances = {
            m: ((x - a) ** 2 + (y - b) ** 2) ** 0.5 for m, a, b in points if m != n
        }
        limit = min(min(distances.values()) + 0.5, 25)
        if tied := [m for m, distance in distances.items() if distance <= limit]:
            expected[n] = min(tied)
    assert sorted(actual_df.select("probe.n", "target.n").collect()) == list(
        expected.items()
    )
    assert not materialize_calls
