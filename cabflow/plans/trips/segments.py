"""Intermediate stages of the ping-to-trip pipeline, each exposed as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    median,
    when,
)

from cabflow.functions.arrays import record
from cabflow.functions.clock import format_time_of_day
from cabflow.functions.kinematics import minutes
from cabflow.functions.vectorized import Records, concat_records, select_records
from cabflow.operators import stays
from cabflow.operators.episodes import EPISODE_FIELDS, find_episodes, with_open_moves
from cabflow.operators.packed_tracks import PackedTracks, PieceBatch
from cabflow.operators.regions import AREA_NAME_COLUMNS, AreaIndex
from cabflow.operators.stays import SEGMENT_FIELDS, StayRule
from cabflow.operators.tracks import VEHICLE_DAY_KEYS
from cabflow.operators.trips import build_stays, mobility_type


def anchor_segments(
    pings: DataFrame, max_distance: float = StayRule.max_distance
) -> DataFrame:
    """Return each segment of consecutive pings near its anchor (first) ping.

    Durations are in minutes from the anchor to the last ping and to the exit ping, if any.
    """
    tracks = stays.with_anchors(PackedTracks.of(pings), max_distance)
    start = col("start_second")
    is_closed = col("exit_index") > col("end_index")
    segments = tracks.flat_map(
        lambda batch: stays.find_segments(batch, max_distance), SEGMENT_FIELDS
    )
    return segments.select(
        *VEHICLE_DAY_KEYS,
        "start_index",
        "end_index",
        minutes(col("end_second") - start).alias("minutes"),
        when(is_closed, minutes(col("exit_second") - start)).alias("exit_minutes"),
    )


def stay_points(
    pings: DataFrame, areas: AreaIndex, rule: StayRule = StayRule()
) -> DataFrame:
    """Return the location, duration and movement metrics of each vehicle's stays."""
    time_cols = ["start_index", "start_time", "end_time", "total_time", "total_points"]
    movement_cols = ["total_distance", "overall_speed", "average_speed"]
    stays_df = build_stays(pings, areas, rule)
    return stays_df.select(
        *VEHICLE_DAY_KEYS, *time_cols, *movement_cols, "lat", "lon", *AREA_NAME_COLUMNS
    )


def episode_bounds(pings: DataFrame, rule: StayRule = StayRule()) -> DataFrame:
    """Return each vehicle-day's numbered episodes as ranges of point indexes.

    For a move, the point list starts at ``list_from`` and the counted steps at ``step_from``.
    """
    tracks = with_open_moves(PackedTracks.of(pings), rule)
    return tracks.flat_map(
        lambda batch: find_episodes(batch, rule), EPISODE_FIELDS
    ).select(
        *VEHICLE_DAY_KEYS,
        "trip_sequence",
        mobility_type().alias("mobility_type"),
        "passenger",
        "start_index",
        "end_index",
        when(~col("is_stay"), col("list_from")).alias("list_from"),
        when(~col("is_stay"), col("step_from")).alias("step_from"),
    )


def ping_stay_labels(pings: DataFrame, rule: StayRule = StayRule()) -> DataFrame:
    """Label each indexed ping with its stay number within the day and the seconds into that stay.

    Pings are labelled in the task that detects the stays, which avoids a join and another shuffle.
    """

    def label_pings(batch: PieceBatch) -> Records:
        day_stays = stays.day_stays(batch, rule)
        track = batch.pings
        owner = day_stays["owner"]
        stay_idx, ping_idx = batch.own_pings(
            owner, day_stays["start_index"], day_stays["end_index"]
        )
        stay_number, stay_start = np.zeros((2, len(track["owner"])), dtype=int)
        stay_number[ping_idx] = stay_idx - np.searchsorted(owner, owner)[stay_idx] + 1
        stay_start[ping_idx] = day_stays["start_second"][stay_idx]
        is_owned = track["index"] >= batch.own_from[track["owner"]]
        return select_records(
            track | {"number": stay_number, "since": stay_start}, is_owned
        )

    tracks = stays.with_day_stays(PackedTracks.of(pings), rule)
    labelled = tracks.flat_map(
        label_pings, dict.fromkeys(("index", "second", "number", "since"), "int")
    )
    in_stay = col("number") > 0
    return labelled.select(
        *VEHICLE_DAY_KEYS,
        col("index").alias("point_index"),
        format_time_of_day(col("second")).alias("point_time"),
        when(in_stay, col("number")).alias("stay_number"),
        when(in_stay, col("second") - col("since")).alias("seconds_into_stay"),
    )


def stay_threshold_sweep(
    pings: DataFrame, max_distances: Sequence[float], max_durations: Sequence[int]
) -> DataFrame:
    """Aggregate stays for every combination of thresholds, shuffling the pings only once."""
    threshold_pairs = list(product(max_distances, max_durations))

    def find_all_stays(batch: PieceBatch) -> Records:
        segments = {km: stays.find_segments(batch, km) for km in max_distances}
        results = (
            stays.filter_by_duration(segments[km], duration)
            for km, duration in threshold_pairs
        )
        return concat_records(
            r | {"pair": np.full_like(r["owner"], i)} for i, r in enumerate(results)
        )

    tracks = reduce(stays.with_anchors, set(max_distances), PackedTracks.of(pings))
    stay_minutes = minutes(col("end_second") - col("start_second"))
    totals = (
        tracks.flat_map(find_all_stays, {"pair": "int", **SEGMENT_FIELDS})
        .groupBy("pair")
        .agg(
            count("*").alias("stays"),
            count_distinct(*VEHICLE_DAY_KEYS).alias("vehicle_days"),
            F.sum(col("end_index") - col("start_index") + 1).alias("stay_pings"),
            F.sum(stay_minutes).alias("total_minutes"),
            # At most 86,400 distinct durations exist, which bounds the median's aggregation buffer.
            median(stay_minutes).alias("median_minutes"),
        )
    )
    threshold_structs = [
        record(pair=pair_id, max_distance=float(km), max_duration=duration)
        for pair_id, (km, duration) in enumerate(threshold_pairs)
    ]
    thresholds_df = pings.sparkSession.range(1).select(
        inline(array(*threshold_structs))
    )
    total_cols = ["stays", "vehicle_days", "stay_pings", "total_minutes"]
    return thresholds_df.join(totals, "pair", "left").fillna(0, total_cols).drop("pair")
