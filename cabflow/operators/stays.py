"""Stay detection: split a track into runs of pings that remain near the run's first ping.

A day's first ping is an *anchor*. The first later ping farther than ``max_distance`` from it
closes the anchor's *segment* and becomes the next anchor. A long enough segment is a *stay*.
Each anchor depends on the previous one, so this step cannot be written as a window function.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql.functions import collect_list, sort_array, struct

from cabflow.functions.geo import EARTH_RADIUS_KM
from cabflow.functions.kinematics_numpy import Positions, minutes
from cabflow.functions.vectorized import Records, expand_ranges, select_records
from cabflow.operators.packed_tracks import PackedTracks, PieceBatch, map_pieces
from cabflow.operators.tracks import VEHICLE_DAY_KEYS
from cabflow.runtime import materialize

# The exit is the ping that closes the segment. A day's last segment has none, so exit equals end.
SEGMENT_FIELDS = {
    "start_index": "int",
    "end_index": "int",
    "exit_index": "int",
    "start_second": "int",
    "end_second": "int",
    "exit_second": "int",
}

_ANCHOR_FIELDS = {"index": "int", "second": "int", "lat": "double", "lon": "double"}


@dataclass(frozen=True)
class StayRule:
    """Stay thresholds: a vehicle remains within ``max_distance`` km for ``max_duration`` minutes."""

    max_distance: float = 0.15
    max_duration: float = 8.0

    def __post_init__(self) -> None:
        if not (self.max_distance >= 0 and self.max_duration > 0):
            raise ValueError(
                f"Expected a distance of 0 or more and a positive duration: {self}"
            )


def with_anchors(tracks: PackedTracks, max_distance: float) -> PackedTracks:
    """Attach the incoming anchor to each piece of a split track, for :func:`find_segments`."""

    def get_boundary_anchors(pieces: PieceBatch) -> tuple[Records, Records]:
        anchor_offsets, anchors = _find_anchors(pieces, max_distance)
        start, stop = np.searchsorted(anchor_offsets, [pieces.starts, pieces.stops])
        return select_records(anchors, start), select_records(anchors, stop - 1)

    return tracks.settle(
        _anchor_context_name(max_distance), get_boundary_anchors, _ANCHOR_FIELDS
    )


def with_day_stays(tracks: PackedTracks, rule: StayRule) -> PackedTracks:
    """Attach the whole day's stays to each piece of a split track, for :func:`day_stays`.

    Stays do not overlap in time, so a day has at most 1440 / ``max_duration`` of them.
    """
    if tracks.cut is None:
        return tracks
    anchored_pieces = with_anchors(tracks, rule.max_distance).cut
    stays = materialize(
        map_pieces(anchored_pieces, lambda p: find_stays(p, rule), SEGMENT_FIELDS)
    )
    sorted_stays = sort_array(collect_list(struct(*SEGMENT_FIELDS)))
    stays_by_day = stays.groupBy(*VEHICLE_DAY_KEYS).agg(sorted_stays.alias("day_stays"))
    return tracks.attach(stays_by_day, stays.count())


def find_segments(pieces: PieceBatch, max_distance: float) -> Records:
    """Return the :data:`SEGMENT_FIELDS` of each segment that closes in a piece or ends its day."""
    anchor_offsets, anchors = _find_anchors(pieces, max_distance)
    piece_idx, pings = anchors["owner"], pieces.pings
    end = np.append(anchor_offsets[1:], pieces.stops[-1]) - 1
    is_closed = end + 1 < pieces.stops[piece_idx]
    segments = {"owner": piece_idx}
    for field in ("index", "second"):
        segments[f"start_{field}"] = anchors[field]
        segments[f"end_{field}"] = pings[field][end]
        segments[f"exit_{field}"] = pings[field][end + is_closed]
    return select_records(segments, is_closed | pieces.ends_day[piece_idx])


def filter_by_duration(segments: Records, max_duration: float) -> Records:
    """Keep segments that last at least ``max_duration`` minutes and exit strictly after that."""
    start = segments["start_second"]
    duration = minutes(segments["end_second"] - start)
    time_to_exit = minutes(segments["exit_second"] - start)
    return select_records(
        segments, (duration >= max_duration) & (time_to_exit > max_duration)
    )


def find_stays(pieces: PieceBatch, rule: StayRule) -> Records:
    """Return the segments from :func:`find_segments` that qualify as stays."""
    return filter_by_duration(
        find_segments(pieces, rule.max_distance), rule.max_duration
    )


def day_stays(pieces: PieceBatch, rule: StayRule) -> Records:
    """Return the whole day's stays for each piece, in time order."""
    return pieces.context("day_stays") or find_stays(pieces, rule)


def _anchor_context_name(max_distance: float) -> str:
    return f"anchor_{max_distance}".replace(".", "_")


def _find_anchors(
    pieces: PieceBatch, max_distance: float
) -> tuple[np.ndarray, Records]:
    """Return the anchors' batch offsets and records. Each piece starts with its incoming anchor."""
    pings = dict(pieces.pings)
    for field, values in (
        pieces.context(_anchor_context_name(max_distance)) or {}
    ).items():
        pings[field] = pings[field].copy()
        pings[field][pieces.starts] = values
    positions = Positions(pings["lat"], pings["lon"])

    # A step longer than the stay circle's diameter always starts a new segment, wherever the anchor
    # is. The margin covers three rounding errors. Near-antipodal steps are excluded because the
    # distance between antipodes can evaluate to 0 km.
    diameter = 2 * max_distance + 0.02
    step_km = positions.steps_km()
    is_anchor = np.append(
        True, (step_km > diameter) & (step_km < math.pi * EARTH_RADIUS_KM - diameter)
    )
    is_anchor[pieces.starts] = True

    # The runs between these known anchors are independent, so they are scanned in one vectorized
    # loop. The lookahead equals the segment's current length (galloping search), so a long stay
    # takes few iterations.
    anchor = np.flatnonzero(is_anchor)
    cursor = anchor + 1
    stop = np.append(anchor[1:], len(is_anchor))
    while (is_active := cursor < stop).any():
        anchor = anchor[is_active]
        cursor = cursor[is_active]
        stop = stop[is_active]
        lookahead_stop = np.minimum(2 * cursor - anchor, stop)
        run_idx, candidates = expand_ranges(cursor, lookahead_stop)
        is_outside = positions.km(anchor[run_idx], candidates) > max_distance
        first_outside = lookahead_stop.copy()
        np.minimum.at(first_outside, run_idx[is_outside], candidates[is_outside])
        is_closed = first_outside < lookahead_stop
        is_anchor[first_outside[is_closed]] = True
        anchor = np.where(is_closed, first_outside, anchor)
        cursor = first_outside + is_closed

    anchor_offsets = np.flatnonzero(is_anchor)
    return anchor_offsets, select_records(pings, anchor_offsets)
