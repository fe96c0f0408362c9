"""Tests of a number against a range: tolerant comparisons, outlier fences and duration bands."""

import operator
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when

# Interpolated quantiles have floating-point error, so values within this tolerance are equal.
TOLERANCE = 1e-9

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

_MINUTES = r"\s*([0-9]+(?:\.[0-9]+)?)\s*"
_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}


def exceeds(left: Column, right: Column) -> Column:
    """Check that ``left`` exceeds ``right`` by more than ``TOLERANCE``."""
    return left - right > TOLERANCE


def upper_fence(q1: Column, q3: Column) -> Column:
    """Return the upper Tukey fence; values at or above it are outliers."""
    return q3 + (q3 - q1) * IQR_MULTIPLIER


def is_within_fences(value: Column, q1: Column, q3: Column) -> Column:
    """Check that the value is strictly between the Tukey fences. No value passes if the IQR is 0."""
    return exceeds(value, q1 - (q3 - q1) * IQR_MULTIPLIER) & exceeds(
        upper_fence(q1, q3), value
    )


def in_band(duration: Column, band: str) -> Column:
    """Check that a duration falls within a band given as a string.

    ``15-200`` means ``15 < duration <= 200``. ``<15``, ``<=15``, ``=15``, ``>=200`` and ``>200``
    are plain comparisons. Any other format raises ``ValueError``.
    """
    if range_match := re.fullmatch(f"{_MINUTES}-{_MINUTES}", band):
        low = float(range_match[1])
        high = float(range_match[2])
        if low < high:
            return (duration > low) & (duration <= high)
    if comparison_match := re.fullmatch(rf"\s*([<>]=?|=){_MINUTES}", band):
        return _COMPARISONS[comparison_match[1]](duration, float(comparison_match[2]))
    raise ValueError(
        f"Expected a duration band such as '<15' or '15-200', got {band!r}"
    )


def matching_bands(duration: Column, bands: Iterable[str]) -> Column:
    """Return an array of the band strings that match a duration."""
    return array_compact(
        array(*(when(in_band(duration, band), band) for band in bands))
    )
