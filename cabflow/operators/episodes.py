"""Segment a vehicle-day into numbered STAY and MOVE episodes, represented as ping ranges.

A move ends either at a *cut* (a ping where the hire light changes, or the day's last ping) or at
the ping where the next stay is *entered*. The next move starts where the previous one ended.

A stay is entered at the first non-cut ping in its time span, and the scan then skips ahead by the
stay's ping count. The resulting quirks are preserved for compatibility with stored trip tables:

* A light change on a stay's first ping delays both the entry and the skip by one ping.
* Stays are entered strictly in order. If one is never entered, neither are the day's later stays.
* Pings in the same second as a stay's start can trigger an early entry, or a duplicate entry for
  the day's last stay.
* The move after a stay also counts the step into its own first ping.
* After a two-ping stay, the next move also includes the points and steps of the preceding move.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import chain

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from cabflow.functions.arrays import record
from cabflow.functions.clock import SECONDS_PER_DAY
from cabflow.functions.vectorized import Records, concat_records, select_records
from cabflow.operators.packed_tracks import (
    PIECE_KEYS,
    PackedTracks,
    PieceBatch,
    vehicle_day_window,
    map_pieces,
)
from cabflow.operators.sequences import earlier_rows
from cabflow.operators.stays import (
    StayRule,
    day_stays,
    find_segments,
    filter_by_duration,
    with_day_stays,
)
from cabflow.runtime import materialize

# An episode covers pings list_from to end_index, and the steps ending at step_from to step_to.
EPISODE_FIELDS = {
    "trip_sequence": "int",
    "is_stay": "boolean",
    "passenger": "int",
    "start_index": "int",
    "end_index": "int",
    "start_second": "int",
    "end_second": "int",
    "list_from": "int",
    "step_from": "int",
    "step_to": "int",
}

# is_final: whether any restart point follows the episode. If one follows immediately,
# restart_second is the time from which the day's remaining episodes can be recomputed, and
# settled_second is the time of the last ping that this depends on. Otherwise both are -1.
RESTART_FIELDS = {
    "is_final": "boolean",
    "restart_second": "int",
    "settled_second": "int",
}

# State of the move in progress: where its duration, point list and steps start, and the next stay.
_OPEN_MOVE_FIELDS = ("start_index", "list_from", "step_from", "next_stay")
_ENTER_STAY_EVENT = 0


def with_open_moves(tracks: PackedTracks, rule: StayRule) -> PackedTracks:
    """Attach to each piece of a split day the preceding state that :func:`find_episodes` needs."""
    if tracks.cut is None:
        return tracks
    state_fields = dict.fromkeys((*_OPEN_MOVE_FIELDS, "start_second"), "int")
    tracks = with_day_stays(tracks, rule).settle(
        "open_move",
        lambda pieces: _scan_piece_events(pieces, day_stays(pieces, rule))[1:],
        state_fields,
    )

    def count_episodes(pieces: PieceBatch) -> Records:
        num_episodes = np.bincount(
            find_episodes(pieces, rule)["owner"], minlength=len(pieces)
        )
        return {"owner": np.arange(len(num_episodes)), "episodes": num_episodes}

    offset = coalesce(
        F.sum("episodes").over(earlier_rows(vehicle_day_window())), lit(0)
    )
    counts = map_pieces(tracks.cut, count_episodes, {"episodes": "bigint"})
    return tracks.attach(
        materialize(counts.select(*PIECE_KEYS, record(n=offset).alias("earlier")))
    )


def find_episodes(pieces: PieceBatch, rule: StayRule) -> Records:
    """Return :data:`EPISODE_FIELDS` for each move that ends and each stay entered in a piece."""
    stays = day_stays(pieces, rule)
    events, _, _ = _scan_piece_events(pieces, stays)
    owner = events["owner"]
    prior_counts = pieces.context("earlier")
    sequence = np.arange(len(owner)) - np.searchsorted(owner, owner) + 1
    events["trip_sequence"] = (
        sequence + prior_counts["n"][owner] if prior_counts else sequence
    )

    entries = select_records(events, events["end_index"] == _ENTER_STAY_EVENT)
    entered_stays = select_records(
        stays, np.searchsorted(stays["owner"], entries["owner"]) + entries["next_stay"]
    )
    moves = select_records(events, events["end_index"] != _ENTER_STAY_EVENT)
    end_pos = pieces.place(moves["owner"], moves["end_index"])
    moves.update(
        is_stay=np.zeros(len(end_pos), dtype=bool),
        passenger=(pieces.pings["for_hire_light"][end_pos - 1] != 1).astype(int),
        end_second=pieces.pings["second"][end_pos],
        step_to=moves["end_index"],
    )
    return concat_records(
        [
            stays_to_episodes(entered_stays)
            | {"trip_sequence": entries["trip_sequence"]},
            moves,
        ]
    )


def find_episodes_with_restarts(pieces: PieceBatch, rule: StayRule) -> Records:
    """Run :func:`find_episodes` and add :data:`RESTART_FIELDS`. Split days have no restart points.

    Processing the pings from a restart point onward as a separate day yields the remaining
    episodes. This holds where a move ends on an anchor that is the only ping in its second, every
    earlier stay was entered exactly once, and the next episode is either a stay of more than two
    pings or a new move that left the anchor without staying. These conditions depend on nothing
    after the anchor's segment and its exit ping, so a restart point remains valid when pings are
    added after ``settled_second``.
    """
    episodes = find_episodes(pieces, rule)
    restart_second, settled_second = np.full((2, len(episodes["owner"])), -1)
    restart_columns = {
        "restart_second": restart_second,
        "settled_second": settled_second,
    }
    if pieces.context("earlier"):
        return episodes | restart_columns | {"is_final": restart_second >= 0}

    segments = find_segments(pieces, rule.max_distance)
    episodes = select_records(
        episodes, np.lexsort((episodes["trip_sequence"], episodes["owner"]))
    )
    owner, start, is_stay = (
        episodes[field] for field in ("owner", "start_index", "is_stay")
    )

    def get_anchors(records: Records) -> np.ndarray:
        return pieces.place(records["owner"], records["start_index"])

    anchors = get_anchors(episodes)
    stay_anchors = get_anchors(filter_by_duration(segments, rule.max_duration))
    exited_anchors = get_anchors(
        select_records(segments, segments["exit_index"] > segments["end_index"])
    )
    seconds = pieces.pings["second"]
    prev_second, start_second, next_second = (
        seconds[pieces.place(owner, start + n)] for n in (-1, 0, 1)
    )
    follows_move = ~np.roll(is_stay, 1) & (np.roll(episodes["end_index"], 1) == start)
    num_entered = np.cumsum(is_stay) - is_stay
    num_entered -= num_entered[np.searchsorted(owner, owner)]
    num_prior_stays = np.searchsorted(stay_anchors, anchors) - np.searchsorted(
        stay_anchors, pieces.starts[owner]
    )
    is_new_move = (
        (episodes["list_from"] == start)
        & np.isin(anchors, exited_anchors)
        & ~np.isin(anchors, stay_anchors)
    )
    is_clean_start = np.where(is_stay, episodes["end_index"] - start > 1, is_new_move)

    restarts = np.flatnonzero(
        follows_move
        & (prev_second < start_second)
        & (start_second < next_second)
        & (num_entered == num_prior_stays)
        & is_clean_start
    )
    exit_seconds = np.zeros_like(seconds)
    max_final_sequence = np.zeros(len(pieces), dtype=int)
    exit_seconds[get_anchors(segments)] = segments["exit_second"]
    restart_second[restarts - 1], settled_second[restarts - 1] = (
        start_second[restarts],
        exit_seconds[anchors[restarts]],
    )
    np.maximum.at(
        max_final_sequence, owner[restarts], episodes["trip_sequence"][restarts] - 1
    )
    return (
        episodes
        | restart_columns
        | {"is_final": episodes["trip_sequence"] <= max_final_sequence[owner]}
    )


def stays_to_episodes(stays: Records) -> Records:
    """Convert stays to unnumbered episodes, whose steps include the one into the exit ping."""
    copied_fields = ("owner", "start_index", "end_index", "start_second", "end_second")
    zeros = np.zeros(len(stays["owner"]), dtype=int)
    return {field: stays[field] for field in copied_fields} | {
        "trip_sequence": zeros,
        "is_stay": zeros == 0,
        "passenger": zeros,
        "list_from": stays["start_index"],
        "step_from": stays["start_index"] + 1,
        "step_to": stays["exit_index"],
    }


def _scan_piece_events(
    pieces: PieceBatch, stays: Records
) -> tuple[Records, Records, Records]:
    """Run :func:`_walk` on each piece; return the events and the initial and final open moves."""
    initial_state = pieces.context("open_move") or _initial_open_move(pieces, stays)
    moves = zip(*(initial_state[field].tolist() for field in _OPEN_MOVE_FIELDS))
    results = map(
        _walk,
        moves,
        pieces.own_from.tolist(),
        _get_cut_indexes(pieces),
        _get_stay_spans(pieces, stays),
    )
    events, final_state = zip(*results)

    def to_records(
        rows: Sequence[tuple], owner: np.ndarray, fields: Sequence[str]
    ) -> Records:
        """Build records with each move's start time, which may carry over from an earlier piece."""
        columns = dict(
            zip(fields, np.array(rows, dtype=int).reshape(-1, len(fields)).T)
        )
        start = columns["start_index"]
        local_second = pieces.pings["second"][pieces.place(owner, start)]
        second = np.where(
            start < pieces.first_index[owner],
            initial_state["start_second"][owner],
            local_second,
        )
        return columns | {"owner": owner, "start_second": second}

    piece_ids = np.arange(len(pieces))
    owner = piece_ids.repeat([len(piece_events) for piece_events in events])
    event_records = to_records(
        list(chain(*events)), owner, (*_OPEN_MOVE_FIELDS, "end_index")
    )
    return (
        event_records,
        initial_state,
        to_records(final_state, piece_ids, _OPEN_MOVE_FIELDS),
    )


def _get_cut_indexes(pieces: PieceBatch) -> list[list[int]]:
    """Return the ping indexes of the cuts in each piece."""
    pings = pieces.pings
    is_cut = np.append(False, np.diff(pings["for_hire_light"] == 1))
    is_cut[pieces.starts] = False
    is_cut[pieces.stops[pieces.ends_day] - 1] = True
    return _group_by_piece(pings["index"][is_cut], pings["owner"][is_cut], len(pieces))


def _get_stay_spans(pieces: PieceBatch, stays: Records) -> list[list[list[int]]]:
    """Return, per piece and stay, the ping range within the stay's time span and the skip count."""
    owner, pings = stays["owner"], pieces.pings
    timeline = pings["owner"] * SECONDS_PER_DAY + pings["second"]
    span = owner * SECONDS_PER_DAY + np.stack(
        [stays["start_second"], stays["end_second"]]
    )
    starts, ends = (
        np.searchsorted(timeline, span) + (pieces.first_index - pieces.starts)[owner]
    )
    skips = stays["end_index"] - stays["start_index"]
    return _group_by_piece(np.column_stack([starts, ends, skips]), owner, len(pieces))


def _walk(
    move: tuple, scan_from: int, cuts: list[int], stays: list[list[int]]
) -> tuple[list, tuple]:
    """Scan one piece stay by stay from ping ``scan_from``; return its events and final open move.

    Each event is the open move's state, followed by its end index or :data:`_ENTER_STAY_EVENT`.
    """
    start, list_from, step_from, next_stay = move
    cut_set, events = set(cuts), []
    while True:
        # A move cannot be cut at the first ping of its point list.
        first_cut = max(scan_from, start, list_from + 1)
        stay_start, stay_end, skip = stays[next_stay] if stays else (0, 0, 0)
        entry = max(stay_start, scan_from, start)
        while entry >= first_cut and entry in cut_set:
            entry += 1

        cuts_end = bisect_left(cuts, entry) if entry < stay_end else len(cuts)
        for cut in cuts[bisect_left(cuts, first_cut) : cuts_end]:
            events.append((start, list_from, step_from, next_stay, cut))
            start, list_from, step_from = cut, cut, cut + 1
        if entry >= stay_end:
            return events, (start, list_from, step_from, next_stay)

        if entry > start:
            events.append((start, list_from, step_from, next_stay, entry))
        events.append((start, list_from, step_from, next_stay, _ENTER_STAY_EVENT))
        start = entry + skip
        next_stay = min(next_stay + 1, len(stays) - 1)
        if skip > 1:
            list_from = step_from = start


def _initial_open_move(pieces: PieceBatch, stays: Records) -> Records:
    """Return an open move starting at each piece's first ping, skipping all earlier stays."""
    first_index = pieces.first_index
    owner = stays["owner"]
    num_prior_stays = np.bincount(
        owner[stays["start_index"] < first_index[owner]], minlength=len(first_index)
    )
    return {
        "start_index": first_index,
        "list_from": first_index,
        "step_from": first_index + 1,
        "next_stay": np.minimum(
            num_prior_stays, np.bincount(owner, minlength=len(first_index)) - 1
        ),
        "start_second": pieces.pings["second"][pieces.starts],
    }


def _group_by_piece(
    values: np.ndarray, owner: np.ndarray, num_pieces: int
) -> list[list]:
    values, bounds = (
        values.tolist(),
        np.searchsorted(owner, np.arange(num_pieces + 1)).tolist(),
    )
    return [values[start:stop] for start, stop in zip(bounds, bounds[1:])]
