"""Hourly density clusters (zones) of pickups, drop-offs and stays.

A zone table has one row per distinct clustered position, with its ``points`` count, its
``cluster`` id, a ``weight`` that decreases as the cluster id increases, and a ``feature_id`` used
as the join key to the zone's outline on a map. Radii are in Web Mercator metres.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    explode,
    format_string,
    inline,
    lit,
    min_by,
    shiftleft,
    struct,
)

from cabflow.functions.arrays import record
from cabflow.functions.clock import hours_spanned
from cabflow.functions.geo import mercator_x, mercator_y
from cabflow.functions.ranges import matching_bands
from cabflow.operators.components import connected_components
from cabflow.operators.dbscan import NOISE_CLUSTER, dbscan
from cabflow.operators.proximity import find_set_pairs_within_radius
from cabflow.operators.sampling import repeat_rows
from cabflow.operators.stored_trips import RIDE_ENDS, stays_with_centroid
from cabflow.runtime import materialize

ANY_DURATION = ">=0"


class Density(NamedTuple):
    """DBSCAN parameters: a core point has at least ``min_samples`` points within ``eps``."""

    eps: float
    min_samples: int


def ride_zones(
    rides: DataFrame, province: str, density: Density, ends: Sequence[str] = RIDE_ENDS
) -> DataFrame:
    """Cluster inter-district rides to or from a province, per month, ``layer`` and hour.

    Args:
        ends: the layers to build, ``origin`` for pickups and ``destination`` for drop-offs.
    """
    layers = [end.lower() for end in ends]
    if not layers or not set(layers) <= set(RIDE_ENDS):
        raise ValueError(f"Expected some of {RIDE_ENDS}, got {ends}")
    has_end_in_province = (col("origin_province") == province) | (
        col("destination_province") == province
    )
    filtered_rides = rides.where(
        has_end_in_province & (col("origin_district") != col("destination_district"))
    )
    endpoint_structs = (
        record(
            layer=end, **{name: col(f"{end}_{name}") for name in ("hour", "lat", "lon")}
        )
        for end in layers
    )
    points = filtered_rides.select("partition_month", inline(array(*endpoint_structs)))
    labelled = dbscan(points, ["partition_month", "layer", "hour"], *density)
    return _clusters_to_zones(labelled, ranks=col("clusters"))


def stay_zones(
    trips: DataFrame, province: str, bands: Mapping[str, Density]
) -> DataFrame:
    """Cluster a province's stays into zones per month, duration ``band`` and hour.

    A stay is counted in every hour it overlaps. When computing weights, noise takes the last rank.

    Args:
        bands: DBSCAN parameters keyed by band expression, such as ``15-200``.
    """
    stays = explode_stays_by_hour(trips.where(col("province") == province))
    points = stays.withColumn("band", explode(matching_bands(col("total_time"), bands)))
    band_index = array_position(lit(list(bands)), col("band")).cast("int")
    eps, min_samples = (
        element_at(lit(list(v)), band_index) for v in zip(*bands.values())
    )
    labelled = dbscan(points, ["partition_month", "band", "hour"], eps, min_samples)
    return _clusters_to_zones(
        labelled, ranks=col("clusters") + col("has_noise").cast("int")
    )


def explode_stays_by_hour(trips: DataFrame) -> DataFrame:
    """Return each parseable stay with its centroid, with one row per ``hour`` it overlaps."""
    hours = hours_spanned(col("start_time"), col("end_time"))
    return stays_with_centroid(trips).withColumn("hour", explode(hours))


def explode_zone_points(zones: DataFrame) -> DataFrame:
    """Expand a zone table from one row per position to one row per point."""
    return repeat_rows(zones, "points").drop("copy")


def zone_lifetimes(zones: DataFrame, link_metres: float) -> DataFrame:
    """Track the zones of a single layer across the hours of the day.

    Zones in consecutive hours within ``link_metres`` of each other form one *spot*, identified by
    its first zone. ``peak_hour`` is the hour with the most points; ties go to the earliest hour.
    """
    month_col, hour = "partition_month", col("hour")
    zones = materialize(
        zones.withColumns(
            {
                "member": shiftleft(hour.cast("bigint"), 32) + col("cluster"),
                "point": record(x=mercator_x(col("lon")), y=mercator_y(col("lat"))),
            }
        )
    )
    zone_pairs = find_set_pairs_within_radius(
        zones, zones.withColumn("hour", hour - 1), [month_col, "hour"], link_metres
    )
    edges = zone_pairs.select(month_col, "left_member", "right_member").toDF(
        month_col, "a", "b"
    )
    components = connected_components(
        materialize(edges), [month_col]
    ).withColumnRenamed("node", "member")
    hourly_stats = (
        zones.groupBy(month_col, "hour", "member", "feature_id")
        .agg(F.sum("points").alias("points"))
        .join(components, [month_col, "member"], "left")
        .groupBy(month_col, coalesce("component", "member").alias("spot"), "hour")
        .agg(
            min_by("feature_id", "member").alias("first_zone"),
            count("*").alias("clusters"),
            F.sum("points").alias("points"),
        )
    )
    lifetimes = hourly_stats.groupBy(month_col, "spot").agg(
        min_by("first_zone", "hour").alias("spot_id"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.sum("clusters").cast("int").alias("clusters"),
        F.sum("points").alias("points"),
        min_by("hour", struct(-col("points"), "hour")).alias("peak_hour"),
    )
    return lifetimes.drop("spot")


def _clusters_to_zones(labelled: DataFrame, ranks: Column) -> DataFrame:
    cluster = col("cluster")
    return (
        labelled.where(cluster != NOISE_CLUSTER)
        .withColumn("weight", 1 - cluster / ranks)
        .withColumn("feature_id", format_string("%02d-%03d", "hour", cluster))
        .drop("role", "clusters", "has_noise")
    )
