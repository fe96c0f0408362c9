"""Queue length at the start of each stay.

Stays with different vehicle ids can be counted directly. Stays with the same id can overlap in time
if the id is shared or reruns disagree, and must then be counted only once. Small, compact groups of
overlapping stays are merged. The rest are assigned to a layer keyed by the id, which is counted
separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from cabflow.functions.arrays import record
from cabflow.functions.boxes import cell_size_for_radius
from cabflow.functions.clock import parse_second_of_day
from cabflow.functions.geo import arc_to_chord_metres, to_ecef, is_valid_coordinate
from cabflow.operators import sequences
from cabflow.operators.proximity import HOME_RADIUS_RATIO, SPACE, count_active_stops
from cabflow.operators.sequences import PIECE, Sequences
from cabflow.operators.stored_trips import is_stay
from cabflow.operators.tracks import VEHICLE_DAY_KEYS
from cabflow.plans.indicators.standing import STAY_KEY, distinct_stays
from cabflow.runtime import materialize

_STAY_SORT_COLUMNS = ["start", "end", "lat", "lon"]
_MAX_MERGED_STAYS = 100


def stay_queue_lengths(trips: DataFrame, radius_metres: float = 150) -> DataFrame:
    """Count the other vehicles stopped nearby when each distinct stay starts (``taxis_ahead``)."""
    radius = arc_to_chord_metres(radius_metres)
    stays = _stays_to_stops(trips)
    has_overlap = col("owner").isNotNull()
    if not stays.where(has_overlap).isEmpty():
        merged = _merge_close_overlaps(stays.where(has_overlap), radius)
        stays = materialize(stays.where(~has_overlap).union(merged))

    has_duration = col("start") < col("end")
    stay_key = struct(*STAY_KEY).alias("stay")
    probe = struct(
        *SPACE, col("start").alias("second"), has_duration.alias("lasts"), stay_key
    )
    stop = struct(*SPACE, "start", "end", "owner", "layer", "home", "adds_from")
    counts = count_active_stops(
        stays.select("trip_date", probe.alias("probe")),
        stays.select("trip_date", stop.alias("stop")),
        ["trip_date"],
        radius,
    )

    # A stay with non-zero duration matches its own id exactly once, so subtract that self-match.
    owner = col("owner")
    active_count = col("present")
    should_count_owner = (active_count > 0) & (
        col("probe.lasts") | (owner != col("probe.stay.id"))
    )
    taxi_count = when(owner.isNull(), active_count).otherwise(
        should_count_owner.cast("int")
    )
    self_match_offsets = stays.select(
        *STAY_KEY, (-has_duration.cast("int")).alias("taxis")
    )
    partial_counts = self_match_offsets.union(counts.select("probe.stay.*", taxi_count))
    return partial_counts.groupBy(*STAY_KEY).agg(F.sum("taxis").alias("taxis_ahead"))


def _stays_to_stops(trips: DataFrame) -> DataFrame:
    """Convert distinct stays to stops, setting ``owner`` where stays of the same id overlap."""
    lat = col("lat")
    lon = col("lon")
    start = col("start")
    end = col("end")
    time_cols = {
        name: parse_second_of_day(col(f"{name}_time")) for name in ("start", "end")
    }
    valid_stays = (
        distinct_stays(trips)
        .where(is_valid_coordinate(lat, lon))
        .withColumns(time_cols)
    )
    vehicle_days = Sequences.of(
        valid_stays,
        VEHICLE_DAY_KEYS,
        _STAY_SORT_COLUMNS,
        sized_by=trips.where(is_stay()),
    ).scan(busy_until=sequences.max_before(end), after=sequences.next_row("start"))
    owner = when((col("busy_until") >= start) | (col("after.start") <= end), col("id"))
    ecef_cols = to_ecef(lat, lon)
    stop_cols = {
        **ecef_cols,
        "owner": owner,
        "layer": owner,
        "home": record(**ecef_cols),
        "adds_from": start,
    }
    return materialize(
        vehicle_days.rows.withColumns(stop_cols).select(
            *STAY_KEY, *time_cols, *stop_cols
        )
    )


def _merge_close_overlaps(stays: DataFrame, radius: float) -> DataFrame:
    """Merge small, compact groups of same-id stays by clearing ``layer`` and sharing one ``home``.

    Groups are split at gaps wider than the search diameter, so no probe can match two groups with
    the same id.
    """
    grouped = stays
    group_keys = list(VEHICLE_DAY_KEYS)
    for axis in SPACE:
        sorted_by_axis = Sequences.of(grouped, group_keys, [axis]).numbered(
            "n", before=sequences.previous_row(axis)
        )
        is_gap = col(axis) - col("before")[axis] > cell_size_for_radius(radius)
        segmented = sorted_by_axis.scan(
            **{f"part_{axis}": sequences.running_count(is_gap)}
        )
        grouped = materialize(segmented.rows.drop(PIECE))
        group_keys = [*group_keys, f"part_{axis}"]

    start, end = col("start"), col("end")
    with_group_stats = Sequences.of(grouped, group_keys, _STAY_SORT_COLUMNS).scan(
        size=sequences.group_sum(lit(1)),
        has_instant=sequences.group_max(start == end),
        busy_until=sequences.max_before(end),
        **{f"high_{axis}": sequences.group_max(col(axis)) for axis in SPACE},
        **{f"negated_low_{axis}": sequences.group_max(-col(axis)) for axis in SPACE},
    )
    extent = greatest(
        *(col(f"high_{axis}") + col(f"negated_low_{axis}") for axis in SPACE)
    )
    # A zero-duration stay excludes its own vehicle by matching on id, so its group is not merged.
    can_merge = (col("size") <= _MAX_MERGED_STAYS) & ~col("has_instant")
    can_merge &= extent <= radius * HOME_RADIUS_RATIO
    merged_cols = {
        "layer": lit(None),
        "home": record(**{axis: col(f"high_{axis}") for axis in SPACE}),
        "adds_from": least(greatest(start, col("busy_until")), end),
    }
    updated_cols = {
        name: when(can_merge, value).otherwise(col(name))
        for name, value in merged_cols.items()
    }
    return with_group_stats.rows.withColumns(updated_cols).select(*stays.columns)
