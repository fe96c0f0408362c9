"""Build stays and moves from pings, with their metrics and area names.

Vehicle-days that are not oversized are shuffled once: sorting, stay detection, episode splitting,
metric computation and the area lookup all run in the stage after that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    get,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from cabflow.functions import kinematics_numpy
from cabflow.functions.clock import format_time_of_day, format_month
from cabflow.functions.kinematics import minutes, round2, speed_kmh
from cabflow.functions.point_lists import point
from cabflow.functions.vectorized import (
    Fields,
    Records,
    pack_list_array,
    select_records,
)
from cabflow.operators.episodes import (
    EPISODE_FIELDS,
    RESTART_FIELDS,
    stays_to_episodes,
    find_episodes,
    find_episodes_with_restarts,
    with_open_moves,
)
from cabflow.operators.packed_tracks import (
    PIECE_KEYS,
    PackedTracks,
    PieceBatch,
    map_pieces,
)
from cabflow.operators.regions import AreaIndex
from cabflow.operators.sequences import PIECE
from cabflow.operators.stays import StayRule, find_stays, with_anchors
from cabflow.operators.tracks import VEHICLE_DAY_KEYS
from cabflow.runtime import materialize, max_group_rows
from cabflow.sources import schemas

# The episode fields, plus partial aggregates that can be merged across pieces.
_PARTIAL_SUM_FIELDS = {
    **EPISODE_FIELDS,
    "km": "double",
    "speeds": "array<double>",
    "lat_sum": "double",
    "lon_sum": "double",
    "route": schemas.POINT_LIST,
}


def build_trips(
    pings: DataFrame, areas: AreaIndex, rule: StayRule = StayRule()
) -> DataFrame:
    """Build the trip table from pings: one row per STAY or MOVE episode of each vehicle-day."""
    tracks = with_open_moves(PackedTracks.of(pings), rule)
    episodes = _compute_episode_metrics(
        tracks, lambda pieces: find_episodes(pieces, rule)
    )
    return _episodes_to_trips(areas.locate(episodes)).select(*schemas.TRIPS)


class DailyTripBuilder:
    """Build the same trips as :func:`build_trips`, one day at a time.

    Splitting oversized vehicle-days and propagating state across their pieces takes many small
    sequential jobs, so it is done once for all days. The result is written to a new ``folder``,
    which must exist until the last day is built.
    """

    def __init__(
        self, pings: DataFrame, areas: AreaIndex, rule: StayRule, folder: str
    ) -> None:
        self._areas = areas
        self._find = partial(find_episodes, rule=rule)
        tracks = with_open_moves(PackedTracks.of(pings), rule)
        self._tracks = _with_crossing_episodes(tracks, self._find).filed_by_day(folder)

    def build(self, day: date, pings: DataFrame) -> DataFrame:
        """Build the trips for ``day``, given that day's subset of the original pings."""
        episodes = _compute_episode_metrics(self._tracks.of_day(day, pings), self._find)
        return _episodes_to_trips(self._areas.locate(episodes)).select(*schemas.TRIPS)


def build_trips_with_restarts(
    pings: DataFrame, areas: AreaIndex, rule: StayRule
) -> DataFrame:
    """Like :func:`build_trips`, but add :data:`RESTART_FIELDS` in the same pass, with -1 as null."""
    tracks = with_open_moves(PackedTracks.of(pings), rule)
    episodes = _compute_episode_metrics(
        tracks, lambda pieces: find_episodes_with_restarts(pieces, rule), RESTART_FIELDS
    )
    time_cols = (
        nullif(name, lit(-1)).alias(name)
        for name in ("restart_second", "settled_second")
    )
    return _episodes_to_trips(areas.locate(episodes)).select(
        *schemas.TRIPS, "is_final", *time_cols
    )


def build_stays(
    pings: DataFrame, areas: AreaIndex, rule: StayRule = StayRule()
) -> DataFrame:
    """Return every stay with its metrics, its centroid as ``lat`` and ``lon``, and its area."""
    tracks = with_anchors(PackedTracks.of(pings), rule.max_distance)
    return areas.locate(
        _compute_episode_metrics(
            tracks, lambda pieces: stays_to_episodes(find_stays(pieces, rule))
        )
    )


def mobility_type() -> Column:
    """Return ``STAY`` or ``MOVE`` based on an episode's ``is_stay`` column."""
    return when(col("is_stay"), "STAY").otherwise("MOVE")


def _episodes_to_trips(episodes: DataFrame) -> DataFrame:
    centroid = array(point(lit(None), col("lat"), col("lon")))
    return episodes.withColumns(
        {
            "mobility_type": mobility_type(),
            "point_list": when(col("is_stay"), centroid).otherwise(col("route")),
            "partition_month": format_month(col("trip_date")),
        }
    )


def _compute_episode_metrics(
    tracks: PackedTracks,
    episode_fn: Callable[[PieceBatch], Records],
    extra_fields: Fields | None = None,
) -> DataFrame:
    """Return one row per episode with its totals, plus a move's ``route`` or a stay's centroid.

    Args:
        extra_fields: other fields returned by ``episode_fn``. Null for episodes that span pieces.
    """

    def aggregate_within_piece(pieces: PieceBatch) -> Records:
        episodes = episode_fn(pieces)
        return _compute_partial_sums(
            pieces, select_records(episodes, _is_within_piece(pieces, episodes))
        )

    sums = tracks.flat_map(
        aggregate_within_piece, _PARTIAL_SUM_FIELDS | (extra_fields or {})
    )
    if tracks.cut is not None:
        sums = sums.unionByName(
            _aggregate_across_pieces(tracks, episode_fn), allowMissingColumns=True
        )

    num_pings = col("end_index") - col("list_from") + 1
    num_steps = col("step_to") - col("step_from") + 1
    distance = round2(col("km"))
    duration = minutes(col("end_second") - col("start_second"))
    return sums.withColumns(
        {
            "total_distance": distance,
            "total_time": duration,
            "overall_speed": speed_kmh(distance, duration),
            "average_speed": _median_speed(sort_array("speeds"), num_steps),
            "start_time": format_time_of_day(col("start_second")),
            "end_time": format_time_of_day(col("end_second")),
            "total_points": num_pings,
            "lat": when(col("is_stay"), col("lat_sum") / num_pings),
            "lon": when(col("is_stay"), col("lon_sum") / num_pings),
        }
    )


def _is_within_piece(pieces: PieceBatch, episodes: Records) -> np.ndarray:
    piece_idx = episodes["owner"]
    starts_in_piece = episodes["step_from"] > pieces.own_from[piece_idx]
    return starts_in_piece & (episodes["step_to"] <= pieces.last_index[piece_idx])


def _compute_partial_sums(pieces: PieceBatch, episodes: Records) -> Records:
    """Compute each piece's partial aggregates for the episodes assigned to it."""
    pings = pieces.pings
    piece_idx = episodes["owner"]
    num_episodes = len(episodes["owner"])
    step_episode_idx, step_ends = pieces.own_pings(
        piece_idx, episodes["step_from"], episodes["step_to"]
    )
    km = kinematics_numpy.Positions(pings["lat"], pings["lon"]).steps_km()[
        step_ends - 1
    ]
    duration = kinematics_numpy.minutes(np.diff(pings["second"])[step_ends - 1])
    speed = kinematics_numpy.speed_kmh(km, duration)
    # A stay's exit step counts toward its median speed but not its distance.
    inner_km = km * (
        pings["index"][step_ends] <= episodes["end_index"][step_episode_idx]
    )

    ping_episode_idx, ping_offsets = pieces.own_pings(
        piece_idx, episodes["list_from"], episodes["end_index"]
    )
    is_move = ~episodes["is_stay"][ping_episode_idx]
    second, lat, lon = (
        pings[field][ping_offsets[is_move]] for field in ("second", "lat", "lon")
    )
    time = pa.array(second, pa.time32("s")).cast(pa.string())
    route = pa.StructArray.from_arrays([time, lat, lon], ["time", "lat", "lon"])
    return episodes | {
        "km": np.bincount(step_episode_idx, inner_km, num_episodes),
        "speeds": pack_list_array(
            speed[speed > 0], step_episode_idx[speed > 0], num_episodes
        ),
        "lat_sum": np.bincount(
            ping_episode_idx, pings["lat"][ping_offsets], num_episodes
        ),
        "lon_sum": np.bincount(
            ping_episode_idx, pings["lon"][ping_offsets], num_episodes
        ),
        "route": pack_list_array(route, ping_episode_idx[is_move], num_episodes),
    }


def _with_crossing_episodes(
    tracks: PackedTracks, episode_fn: Callable[[PieceBatch], Records]
) -> PackedTracks:
    """Attach each episode that spans pieces to every piece it overlaps. No-op if already attached."""
    if tracks.cut is None or "wanted" in tracks.cut.columns:
        return tracks
    block_size = max_group_rows(tracks.cut.sparkSession)

    def find_crossing_episodes(pieces: PieceBatch) -> Records:
        episodes = episode_fn(pieces)
        return select_records(episodes, ~_is_within_piece(pieces, episodes))

    def explode_blocks(ranges: DataFrame, low: Column, high: Column) -> DataFrame:
        blocks = sequence(floor(low / block_size), floor(high / block_size))
        return ranges.withColumn("block", explode(blocks))

    crossing_episodes = map_pieces(
        tracks.cut, find_crossing_episodes, EPISODE_FIELDS
    ).drop(PIECE)
    piece_start = col("first_index")
    piece_end = col("last_index")
    last_index = (piece_start + size("pings") - 1).alias("last_index")
    piece_ranges = tracks.cut.select(*PIECE_KEYS, piece_start, last_index)
    episode_start = col("step_from") - 1
    episode_end = col("step_to")
    overlaps = materialize(
        explode_blocks(crossing_episodes, episode_start, episode_end)
        .join(
            explode_blocks(piece_ranges, piece_start, piece_end),
            [*VEHICLE_DAY_KEYS, "block"],
        )
        .where((episode_start <= piece_end) & (episode_end >= piece_start))
    )
    episodes_by_piece = overlaps.groupBy(*PIECE_KEYS).agg(
        collect_set(struct(*EPISODE_FIELDS)).alias("wanted")
    )
    return tracks.attach(episodes_by_piece, overlaps.count())


def _aggregate_across_pieces(
    tracks: PackedTracks, episode_fn: Callable[[PieceBatch], Records]
) -> DataFrame:
    """Merge the partial aggregates of each episode that spans pieces."""
    pieces_with_episodes = _with_crossing_episodes(tracks, episode_fn).cut
    partial_sums = map_pieces(
        pieces_with_episodes,
        lambda pieces: _compute_partial_sums(pieces, pieces.context("wanted")),
        _PARTIAL_SUM_FIELDS,
    )
    sorted_routes = sort_array(collect_list(struct(PIECE, "route")))["route"]
    return partial_sums.groupBy(*VEHICLE_DAY_KEYS, *EPISODE_FIELDS).agg(
        *(F.sum(name).alias(name) for name in ("km", "lat_sum", "lon_sum")),
        flatten(collect_list("speeds")).alias("speeds"),
        flatten(sorted_routes).alias("route"),
    )


def _median_speed(positive_speeds: Column, num_steps: Column) -> Column:
    """Return the median of ``num_steps`` speeds, given the sorted positive ones; the rest are 0.

    Only steps between distinct seconds have a speed, so the array never exceeds 86,400 values.
    """
    num_zeros = num_steps - size(positive_speeds)
    middle_ranks = (floor((num_steps - 1) / 2), floor(num_steps / 2))
    low, high = (
        get(positive_speeds, (rank - num_zeros).cast("int")) for rank in middle_ranks
    )
    return (coalesce(low, lit(0.0)) + coalesce(high, lit(0.0))) / 2
