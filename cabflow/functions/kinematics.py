"""Distance, duration, speed and acceleration between pings.

Distance, duration and speed are each rounded to two decimals before further use, so that totals
are consistent with their per-segment values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    cos,
    lit,
    nanvl,
    radians,
    rint,
    sin,
    when,
    zip_with,
)

from cabflow.functions.arrays import array_drop_first, array_drop_last
from cabflow.functions.geo import EARTH_RADIUS_KM

# Conversion factor: 1 m/s^2 expressed in km/h per hour.
KMH_PER_HOUR_IN_MS2 = 12960

# A higher speed is implausible for a taxi and indicates a bad position or reading.
MAX_PLAUSIBLE_KMH = 200


def round2(value: Column) -> Column:
    """Round half to even at two decimals, in double arithmetic (``bround`` is decimal-based)."""
    return rint(value * 100) / 100


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance in km between two structs with ``lat`` and ``lon``.

    Uses the spherical law of cosines. For identical positions, floating-point error can push the
    cosine slightly above 1; this is treated as zero distance.
    """
    lat_a = radians(a["lat"])
    lat_b = radians(b["lat"])
    cos_dlon = cos(radians(b["lon"]) - radians(a["lon"]))
    angle = acos(sin(lat_a) * sin(lat_b) + cos(lat_a) * cos(lat_b) * cos_dlon)
    return round2(nanvl(angle, lit(0.0)) * EARTH_RADIUS_KM)


def minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounded to two decimals."""
    return round2(seconds / 60)


def speed_kmh(km: Column, duration_minutes: Column) -> Column:
    """Return the speed in km/h, or 0 if the duration is zero."""
    return when(duration_minutes == 0, 0.0).otherwise(
        round2(km * 60 / duration_minutes)
    )


def acceleration_ms2(
    prev_speed: Column, speed: Column, duration_minutes: Column
) -> Column:
    """Return the unrounded acceleration in m/s^2 from km/h speeds, or 0 if the duration is zero."""
    acceleration = (speed - prev_speed) / (duration_minutes / 60) / KMH_PER_HOUR_IN_MS2
    return when(duration_minutes == 0, 0.0).otherwise(acceleration)


def speed_between(a: Column, b: Column) -> Column:
    """Return the speed in km/h between two structs with ``second``, ``lat`` and ``lon``."""
    return speed_kmh(distance_km(a, b), minutes(b["second"] - a["second"]))


def segment_speeds(points: Column) -> Column:
    """Return the speeds between consecutive points in an array."""
    return zip_with(array_drop_last(points), array_drop_first(points), speed_between)
