"""Spatial reports on pings, by administrative area and by metric grid cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    struct,
)

from cabflow.functions.clock import format_time_of_day
from cabflow.functions.geo import grid_cell, has_gps_fix, is_projectable_position
from cabflow.operators.regions import AreaIndex
from cabflow.operators.sequences import previous_row, running_count
from cabflow.operators.tracks import (
    VEHICLE_DAY_KEYS,
    build_day_tracks,
    is_usable,
    is_vacant,
    with_steps,
)


def region_tag(pings: DataFrame, areas: AreaIndex) -> DataFrame:
    """Tag each ping that has a GPS fix with the id and names of the area that contains it."""
    pings_with_fix = pings.where(has_gps_fix(col("lat"), col("lon")))
    return areas.locate(pings_with_fix.select("vehicle_id", "date_time", "lat", "lon"))


def mercator_grid_counts(pings: DataFrame, cell_metres: float = 500) -> DataFrame:
    """Count pings, vacant pings and distinct vehicles per hour of day and Web Mercator cell."""
    lat, lon = col("lat"), col("lon")
    return (
        pings.where(is_usable() & is_projectable_position(lat, lon))
        .groupBy(hour("date_time").alias("hour"), *grid_cell(lat, lon, cell_metres))
        .agg(
            count("*").alias("pings"),
            count_if(is_vacant(col("for_hire_light"))).alias("vacant_pings"),
            count_distinct("vehicle_id").alias("vehicles"),
        )
    )


def district_visits(pings: DataFrame, areas: AreaIndex) -> DataFrame:
    """Sessionize each vehicle-day into numbered visits of consecutive pings in one district.

    Pings outside all areas are treated as a single district with empty names. A visit's distance
    is the sum of the steps that end at its pings.
    """
    is_new_visit = ~col("came_from").eqNullSafe(struct("province", "district"))
    geocoded_tracks = build_day_tracks(pings).transform(areas.locate)
    tracks_with_steps = with_steps(
        geocoded_tracks, came_from=previous_row("province", "district")
    )
    tracks = tracks_with_steps.scan(visit=running_count(is_new_visit))
    visit_number = col("visit").cast("int").alias("visit_number")
    return tracks.rows.groupBy(
        *VEHICLE_DAY_KEYS, visit_number, "province", "district"
    ).agg(
        format_time_of_day(F.min("second")).alias("enter_time"),
        format_time_of_day(F.max("second")).alias("leave_time"),
        count("*").alias("pings"),
        coalesce(F.sum("distance"), lit(0.0)).alias("distance"),
    )
