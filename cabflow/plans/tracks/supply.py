"""Compare taxi supply (vacant vehicles) with demand (pickups)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from cabflow.functions.arrays import record
from cabflow.functions.clock import SECONDS_PER_DAY
from cabflow.functions.geo import (
    chord_to_arc_metres,
    arc_to_chord_metres,
    to_ecef,
    is_valid_coordinate,
)
from cabflow.operators import tracks
from cabflow.operators.proximity import SPACE, nearest, choose_search_radii
from cabflow.operators.regions import AreaIndex
from cabflow.runtime import materialize

_TIE_TOLERANCE_METRES = 1e-6

# Coordinates have five decimal places, so points within this distance share the same position.
_SAME_POSITION_METRES = 1.0


def supply_and_demand(pings: DataFrame, areas: AreaIndex) -> DataFrame:
    """Count distinct vacant taxis, pickups and drop-offs per district, date and hour."""
    vacant_count = count_distinct(
        when(tracks.is_vacant(col("for_hire_light")), col("id"))
    )
    pickup_count = count_if(tracks.is_pickup())
    hour = (col("second") / 3600).cast("int").alias("hour")
    return (
        areas.locate(tracks.build_tracks_with_steps(pings).rows)
        .where(col("region_idx").isNotNull())
        .groupBy("province", "district", "trip_date", hour)
        .agg(
            vacant_count.alias("vacant_vehicles"),
            pickup_count.alias("pickups"),
            count_if(tracks.is_dropoff()).alias("dropoffs"),
            try_divide(pickup_count, vacant_count).alias("pickups_per_vacant"),
        )
    )


def nearest_vacant_taxi(
    pings: DataFrame, metres: float = 1000, seconds: int = 120
) -> DataFrame:
    """For each pickup, find the nearest other taxi that was vacant in the preceding ``seconds``.

    The ``nearest_id`` and ``metres`` columns are null if no taxi was within the search radius.
    Ties, within a tolerance of one micrometre, are broken by the smallest id.
    """
    lat = col("lat")
    lon = col("lon")
    pickup_keys = [*tracks.VEHICLE_DAY_KEYS, "point_index"]
    epoch_seconds = unix_date("trip_date").cast("bigint") * SECONDS_PER_DAY + col(
        "second"
    )
    pickup_pings = tracks.build_tracks_with_steps(pings).rows.where(tracks.is_pickup())
    pickups = materialize(pickup_pings.select(*pickup_keys, "second", lat, lon))
    probe = record(
        pickup=struct(*pickup_keys), time=epoch_seconds, **to_ecef(lat, lon)
    ).alias("probe")
    time_bucket = floor(epoch_seconds / seconds).alias("slot")
    candidate_buckets = explode(array(time_bucket - 1, time_bucket)).alias("slot")
    probes = pickups.where(is_valid_coordinate(lat, lon)).select(
        candidate_buckets, probe
    )

    target = record(id=col("id"), time=epoch_seconds, **to_ecef(lat, lon)).alias(
        "target"
    )
    vacant_pings = tracks.select_usable_pings(pings).where(
        (col("for_hire_light") == 1) & is_valid_coordinate(lat, lon)
    )
    targets = vacant_pings.select(time_bucket, target)
    radii = choose_search_radii(
        probes,
        targets,
        ["slot"],
        SPACE,
        arc_to_chord_metres(metres),
        _SAME_POSITION_METRES,
    )
    if radii[0] <= _SAME_POSITION_METRES:
        targets = materialize(
            _keep_two_ids_per_position(vacant_pings).select(time_bucket, target)
        )
    is_eligible = partial(_is_recent_other_vehicle, seconds=seconds)
    matches = nearest(
        probes, targets, ["slot"], SPACE, radii, is_eligible, _TIE_TOLERANCE_METRES
    )
    nearest_taxis = matches.select(
        "probe.pickup.*", "target.id", chord_to_arc_metres(col("distance"))
    )
    return pickups.select(*pickup_keys).join(
        nearest_taxis.toDF(*pickup_keys, "nearest_id", "metres"), pickup_keys, "left"
    )


def _is_recent_other_vehicle(
    probes: pa.StructArray, targets: pa.StructArray, seconds: int
) -> np.ndarray:
    elapsed = probes.field("time").to_numpy() - targets.field("time").to_numpy()
    is_other_vehicle = pc.not_equal(
        probes.field("pickup").field("id"), targets.field("id")
    )
    return (
        (elapsed >= 0)
        & (elapsed <= seconds)
        & is_other_vehicle.to_numpy(zero_copy_only=False)
    )


def _keep_two_ids_per_position(vacant_pings: DataFrame) -> DataFrame:
    """Keep the two smallest ids for each position and second.

    Ties go to the smallest id; the second is needed when the first is the pickup's own vehicle.
    """
    position_window = Window.partitionBy("trip_date", "second", "lat", "lon").orderBy(
        "id"
    )
    ranked = vacant_pings.distinct().withColumn(
        "rank", row_number().over(position_window)
    )
    return ranked.where(col("rank") <= 2)
