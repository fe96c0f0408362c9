"""Edge-case tests for track and episode rules, using synthetic rows and hand-computed results."""

from datetime import timedelta

import pytest

from cabflow.plans.indicators import flows, moves, standing
from cabflow.plans.inputs import CAPITAL
from cabflow.plans.tracks import driving, points, quality
from tests.made_up import DAY, LAT, LON, MIDNIGHT, make_df, move, ping, stay

PATH = [(LAT, LON), (13.71, LON), (13.72, LON)]
NEXT_DAY = DAY + timedelta(1)


def at(minutes, seconds=0):
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds)


def test_gap_must_exceed_three_reporting_intervals_of_previous_ping(spark):
    engine_off = {"engine_acc": 0}
    rows = [
        ping(0),
        ping(3),
        ping(3, **engine_off),
        ping(6 + 1 / 60, **engine_off),
        ping(15 + 1 / 60, **engine_off),
    ]
    rows += [ping(1441, lat=None), ping(700, vehicle_id=None)]
    assert sorted(
        quality.reporting_gaps(make_df(spark, "probe_data", rows)).collect()
    ) == [
        ("a", at(3), at(6, 1), 60, 2),
        ("a", at(15, 1), at(1441), 180, 474),
    ]


def test_idling_requires_engine_on_and_zero_speed_in_same_row(spark):
    rows = [
        ping(0),
        ping(1, speed=30.0),
        ping(1, engine_acc=0),
        ping(10, speed=float("nan")),
    ]
    rows += [ping(11, engine_acc=None), ping(1439), ping(1440)]
    assert sorted(
        driving.engine_idling(make_df(spark, "probe_data", rows)).collect()
    ) == [
        ("a", DAY, 60 + 180 + 60, 60, 0.2),
        ("a", NEXT_DAY, 0, 0, None),
    ]


def test_speeding_run_requires_two_steps_above_80_and_at_most_200_kmh(spark):
    # Step speeds in km/h: 90, a duplicate ping, 120, 80, 120, 240, 200, 90.
    track = [
        (0, 0),
        (1, 1.5),
        (1, 1.5),
        (2, 3.5),
        (5, 7.5),
        (6, 9.5),
        (7, 13.5),
        (10, 23.5),
    ]
    pings_df = make_df(
        spark, "probe_data", [ping(*point) for point in [*track, (11, 25)]]
    )
    assert sorted(row[3:] for row in driving.speeding_runs(pings_df).collect()) == [
        ("00:00:00", "00:02:00", 2, 3.5, 120),
        ("00:07:00", "00:11:00", 2, 11.5, 200),
    ]


def test_gps_spike_is_removed_only_if_remaining_track_is_plausible(spark):
    # The steps into and out of the fifth ping are also too fast, but its neighbours imply 300 km/h.
    pings_df = make_df(
        spark, "probe_data", [ping(*p) for p in enumerate([50, 0, 0.5, 20, 1, 30])]
    )
    cleaned_rows = points.remove_gps_spikes(pings_df).collect()
    assert sorted(row.point_index for row in cleaned_rows) == [1, 2, 3, 5, 6]


def test_resampling_interpolates_gaps_of_at_most_five_minutes(spark):
    rows = [ping(0.5, lat=10.0), ping(2.5, light=None, lat=10.4), ping(2.5, lat=12.0)]
    rows += [ping(7.5, lat=10.9), ping(13, light=0, lat=11.0)]
    actual = sorted(
        points.resample_tracks(make_df(spark, "probe_data", rows)).collect()
    )
    assert [row.minute_time for row in actual] == [
        at(n) for n in (1, 2, 3, 4, 5, 6, 7, 13)
    ]
    assert [row.for_hire_light for row in actual] == [
        1,
        1,
        None,
        None,
        None,
        None,
        None,
        0,
    ]
    expected = [10.1, 10.3, 10.45, 10.55, 10.65, 10.75, 10.85, 11]
    assert [row.lat for row in actual] == pytest.approx(expected)


def test_passenger_search_spans_consecutive_rides_on_same_day(spark):
    vacant_move = move(720, PATH, passenger=0, total_distance=2.5)
    rows = [
        move(0, PATH),
        stay(120, 720),
        vacant_move,
        vacant_move,
        move(840, PATH),
        move(960, PATH),
    ]
    trips_df = make_df(
        spark, "trip_archive", [*rows, move(0, PATH, trip_date=NEXT_DAY)]
    )
    assert sorted(moves.passenger_search(trips_df).collect()) == [
        ("a", DAY, 2, "00:02:00", "00:14:00", 2.5, 2, 1, 10),
        ("a", DAY, 3, "00:16:00", "00:16:00", 0, 0, 0, 0),
    ]


def test_utilisation_counts_duplicates_and_excludes_single_step_moves(spark):
    occupied = move(0, PATH, total_distance=3.0)
    vacant = move(0, PATH, passenger=0, total_distance=2.0)
    rows = [
        occupied,
        occupied,
        vacant,
        move(0, PATH[:2]),
        stay(0, 600, trip_date=DAY - timedelta(1)),
    ]
    trips_df = make_df(spark, "trip_archive", [*rows, stay(0, 900, id="b")])
    assert sorted(moves.vehicle_utilisation(trips_df).collect()) == [
        ("202301", "a", 2, 2, 1, 6, 2, 4, 2, 10, 0.75),
        ("202301", "b", 1, 0, 0, 0, 0, 0, 0, 15, None),
    ]


def test_stays_merge_across_midnight_within_eight_minutes_and_150_metres(spark):
    rows = [
        stay(23 * 3600, 86400 - 240, id=vehicle_id)
        for vehicle_id in ("a", "too late", "too far")
    ]
    rows += [
        stay(240, 86399, lat=13.7013, trip_date=NEXT_DAY),
        stay(0, 3600, lat=13.7026, trip_date=DAY + timedelta(2)),
        stay(241, 3600, id="too late", trip_date=NEXT_DAY),
        stay(0, 3600, lat=13.7014, id="too far", trip_date=NEXT_DAY),
    ]
    actual = standing.overnight_stays(make_df(spark, "trip_archive", rows)).collect()
    assert actual == [("a", at(23 * 60), at(49 * 60), 3, 26 * 60, LAT, LON)]


def test_peak_does_not_count_adjacent_stays_as_overlapping(spark):
    intervals = {
        "a": (0, 600),
        "b": (600, 1200),
        "c": (900, 1500),
        "d": (1200, 1300),
        "e": (950, 950),
    }
    rows = [
        stay(*interval, id=vehicle_id) for vehicle_id, interval in intervals.items()
    ]
    rows += [rows[0], stay(0, 2000, id="f", province="", district="")]
    actual = standing.peak_standing_taxis(
        make_df(spark, "trip_archive", rows)
    ).collect()
    assert actual == [(DAY, CAPITAL, "Centre", 4, 2, "00:15:00")]


def test_top_destinations_break_ties_by_byte_order(spark):
    origin = {"origin_province": CAPITAL, "origin_district": "Centre", "origin_hour": 8}
    destinations = [
        (CAPITAL, name) for name in ("Centre", "Centre", "Été", "east", "West")
    ] + [("", "")]
    rows = [
        origin | {"destination_province": p, "destination_district": d}
        for p, d in destinations
    ]
    actual = flows.top_destinations(make_df(spark, "od_archive", rows)).collect()
    assert sorted(row[3:] for row in actual) == [
        (1, CAPITAL, "Centre", 2, 0.4),
        (2, CAPITAL, "West", 1, 0.2),
        (3, CAPITAL, "east", 1, 0.2),
    ]
