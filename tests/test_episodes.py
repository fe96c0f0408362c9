"""Tests for stay detection and episodes on small vehicle-days with hand-computed results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.functions.kinematics_numpy import Positions
from cabflow.operators.packed_tracks import PieceBatch
from cabflow.operators.regions import AreaIndex
from cabflow.operators.stays import StayRule, find_segments
from cabflow.operators.trips import build_trips
from cabflow.plans.trips.segments import episode_bounds
from tests.made_up import AREAS, make_df, ping


def move(start, end, list_from, step_from, passenger=0):
    return ("MOVE", passenger, start, end, list_from, step_from)


def stay(start, end):
    return ("STAY", 0, start, end, None, None)


# Each case pairs a day's pings, as (minute, km north, hire light), with the expected episodes.
DAY_CASES = {
    "one ping": ([(0, 0, 1)], []),
    "two pings": ([(0, 0, 1), (1, 1, 1)], [move(1, 2, 1, 2)]),
    "one stay all day": ([(0, 0, 1), (5, 0, 1), (9, 0, 1)], [stay(1, 3)]),
    "last segment of exactly the duration": (
        [(0, 0, 1), (4, 0, 1), (8, 0, 1)],
        [move(1, 3, 1, 2)],
    ),
    "exactly the duration and distance, then an exit": (
        [(0, 0, 1), (4, 0.154, 1), (8, 0, 1), (9, 1, 1)],
        [stay(1, 3), move(3, 4, 3, 3)],
    ),
    "just beyond the distance": (
        [(0, 0, 1), (4, 0.156, 1), (8, 0, 1), (9, 1, 1)],
        [move(1, 4, 1, 2)],
    ),
    "a ride, with an unknown light as occupied": (
        [(0, 0, 1), (1, 1, 0), (2, 2, None), (3, 3, 1), (4, 4, 1)],
        [move(1, 2, 1, 2), move(2, 4, 2, 3, passenger=1), move(4, 5, 4, 5)],
    ),
    "two stays in a row": (
        [(0, 0, 1), (5, 0, 1), (10, 0, 1), (11, 1, 1), (15, 1, 1), (20, 1, 1)],
        [stay(1, 3), move(3, 4, 3, 3), stay(4, 6)],
    ),
    "a light change delays the entry": (
        [(0, 0, 0), (1, 1, 1), (5, 1, 1), (10, 1, 1), (11, 2, 1), (12, 3, 1)],
        [move(1, 2, 1, 2, passenger=1), move(2, 3, 2, 3), stay(2, 4), move(5, 6, 5, 5)],
    ),
    "a stay that is never entered hides the later ones": (
        [(0, 0, 0), (1, 1, 1), (10, 1, 1), (11, 2, 1), (15, 2, 1), (25, 2, 1)],
        [move(1, 2, 1, 2, passenger=1), move(2, 6, 2, 3)],
    ),
    "the list goes on after a stay of two pings": (
        [(0, 0, 1), (1, 1, 1), (10, 1, 1), (11, 2, 1)],
        [move(1, 2, 1, 2), stay(2, 3), move(3, 4, 1, 2)],
    ),
    "a shared second enters the last stay twice": (
        [(0, -1, 1), (0, 0, 1), (5, 0, 1), (10, 0, 1)],
        [stay(2, 4), stay(2, 4)],
    ),
}


@pytest.fixture(scope="module")
def episodes(spark):
    rows = [
        ping(*args, vehicle_id=name)
        for name, (pings, _) in DAY_CASES.items()
        for args in pings
    ]
    return sorted(episode_bounds(make_df(spark, "probe_data", rows[::-1])).collect())


@pytest.mark.parametrize("name", DAY_CASES)
def test_episode_bounds(episodes, name):
    expected = [
        (sequence, *episode)
        for sequence, episode in enumerate(DAY_CASES[name][1], start=1)
    ]
    assert [row[2:] for row in episodes if row.id == name] == expected


def test_metrics_for_stay_and_following_move(spark):
    pings_df = make_df(
        spark, "probe_data", [ping(0), ping(1, 0.1), ping(3, 0.4), ping(4, 2.4)]
    )
    areas = AreaIndex.of(make_df(spark, "admin_areas", AREAS))
    stay_row, move_row = sorted(
        build_trips(pings_df, areas, StayRule(0.5, 3)).collect()
    )

    # The 120 km/h step leaving the stay is included, raising the median of 6 and 9 km/h to 9.
    assert stay_row[3:12] == ("STAY", 0, 0.4, 3, 8, 9, "00:00:00", "00:03:00", 3)
    assert (stay_row.district, stay_row.point_list[0].time) == ("Centre", None)
    assert stay_row.point_list[0].lat == pytest.approx(13.7015)
    # The move's distance also includes the stay's last 0.3 km.
    assert move_row[3:15] == (
        "MOVE",
        0,
        2.3,
        1,
        138,
        64.5,
        "00:03:00",
        "00:04:00",
        2,
        "",
        "",
        "",
    )
    assert [point.time for point in move_row.point_list] == ["00:03:00", "00:04:00"]


@pytest.mark.parametrize("thresholds", [(-0.1, 8), (0.15, 0), (float("nan"), 8)])
def test_invalid_thresholds_are_rejected(thresholds):
    with pytest.raises(ValueError):
        StayRule(*thresholds)


_nearby_positions = st.tuples(st.integers(0, 40), st.integers(0, 40)).map(
    lambda offsets: (13.7 + offsets[0] / 10_000, 100.6 + offsets[1] / 10_000)
)
_tracks = st.lists(
    st.lists(_nearby_positions | st.just((-13.7, -79.4)), min_size=1, max_size=30),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(_tracks, st.sampled_from([0, 0.1, 0.15, 0.3]))
def test_segments_cover_each_track_and_split_at_first_ping_beyond_max_distance(
    tracks, max_distance
):
    full_day_metadata = {"first_index": 1, "borrowed": 0, "ends_day": True}
    days = [
        [{"second": 0, "lat": lat, "lon": lon} for lat, lon in track]
        for track in tracks
    ]
    batch = pa.RecordBatch.from_pylist(
        [{"pings": day, **full_day_metadata} for day in days]
    )
    segments = find_segments(PieceBatch(batch), max_distance)

    covered = [[] for _ in tracks]
    for track_idx, start, end in zip(
        *(segments[f] for f in ("owner", "start_index", "end_index"))
    ):
        anchor_distances = Positions(*np.transpose(tracks[track_idx])).km(
            start - 1, slice(None)
        )
        assert (anchor_distances[start:end] <= max_distance).all()
        assert (anchor_distances[end : end + 1] > max_distance).all()
        covered[track_idx] += range(start - 1, end)
    assert covered == [list(range(len(track))) for track in tracks]
