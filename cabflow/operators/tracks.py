"""Time-ordered pings per vehicle-day, and the steps between consecutive pings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from cabflow.functions.clock import second_of_day
from cabflow.functions.geo import has_gps_fix
from cabflow.functions.kinematics import distance_km, minutes, speed_kmh
from cabflow.operators.sequences import Scan, Sequences, previous_row

VEHICLE_DAY_KEYS = ["id", "trip_date"]

# Break ties within a second by value, so the sort is deterministic regardless of arrival order.
PING_ORDER = ["second", "lat", "lon", "for_hire_light"]


def is_usable() -> Column:
    """Whether a stored ping has a vehicle ID and a GPS fix."""
    return col("vehicle_id").isNotNull() & has_gps_fix(col("lat"), col("lon"))


def is_vacant(for_hire_light: Column) -> Column:
    """Whether the for-hire light is on; null counts as occupied."""
    return for_hire_light.eqNullSafe(1)


def vehicle_day_columns() -> list[Column]:
    """Return the expressions that derive :data:`VEHICLE_DAY_KEYS` from a stored ping."""
    return [
        col("vehicle_id").alias("id"),
        col("date_time").cast("date").alias("trip_date"),
    ]


def select_usable_pings(pings: DataFrame) -> DataFrame:
    """Select the :data:`VEHICLE_DAY_KEYS` and :data:`PING_ORDER` columns of the usable pings."""
    second = second_of_day(col("date_time")).alias("second")
    return pings.where(is_usable()).select(
        *vehicle_day_columns(), second, "lat", "lon", "for_hire_light"
    )


def build_day_tracks(pings: DataFrame) -> Sequences:
    """Group the usable pings into one sequence per vehicle-day. Duplicate pings are kept."""
    return Sequences.of(
        select_usable_pings(pings),
        VEHICLE_DAY_KEYS,
        PING_ORDER,
        pings.select(*vehicle_day_columns()),
    )


def build_tracks_with_steps(pings: DataFrame, **scans: Scan) -> Sequences:
    """Build tracks with :func:`build_day_tracks` and apply :func:`with_steps`."""
    return with_steps(build_day_tracks(pings), **scans)


def with_steps(tracks: Sequences, **scans: Scan) -> Sequences:
    """Add each ping's ``point_index`` and the step from the previous ping.

    The step columns are ``before`` (the previous ping), ``distance``, ``duration`` and ``speed``;
    all four are null for a day's first ping. Additional ``scans`` share the same window.
    """
    prev_ping = col("before")
    return (
        tracks.numbered("point_index", before=previous_row(*PING_ORDER), **scans)
        .with_columns(
            distance=distance_km(prev_ping, struct("lat", "lon")),
            duration=minutes(col("second") - prev_ping["second"]),
        )
        .with_columns(speed=speed_kmh(col("distance"), col("duration")))
    )


def is_pickup() -> Column:
    """Whether a ping from :func:`build_tracks_with_steps` changes from vacant to occupied."""
    return is_vacant(col("before.for_hire_light")) & ~is_vacant(col("for_hire_light"))


def is_dropoff() -> Column:
    """Whether a ping from :func:`build_tracks_with_steps` changes from occupied to vacant."""
    was_occupied = col("before").isNotNull() & ~is_vacant(col("before.for_hire_light"))
    return was_occupied & is_vacant(col("for_hire_light"))
