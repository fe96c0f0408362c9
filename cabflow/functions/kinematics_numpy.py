"""Bit-identical NumPy versions of the formulas in :mod:`cabflow.functions.kinematics`."""

from __future__ import annotations

import numpy as np

from cabflow.functions.geo import EARTH_RADIUS_KM


def round2(values: np.ndarray) -> np.ndarray:
    """Round half to even at two decimals."""
    return np.rint(values * 100) / 100


def minutes(seconds: np.ndarray) -> np.ndarray:
    """Convert seconds to minutes, rounded to two decimals."""
    return round2(seconds / 60)


def speed_kmh(km: np.ndarray, duration_minutes: np.ndarray) -> np.ndarray:
    """Return speeds in km/h, with 0 where the duration is zero."""
    return round2(km * 60 / np.where(duration_minutes == 0, np.inf, duration_minutes))


class Positions:
    """Positions with precomputed trigonometric terms for repeated distance calculations."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray) -> None:
        self._sin = np.sin(np.radians(lat))
        self._cos = np.cos(np.radians(lat))
        self._lon = np.radians(lon)

    def km(self, a: np.ndarray | slice, b: np.ndarray | slice) -> np.ndarray:
        """Return element-wise distances in km between the positions at indices ``a`` and ``b``."""
        cos_dlon = np.cos(self._lon[b] - self._lon[a])
        cosine = self._sin[a] * self._sin[b] + self._cos[a] * self._cos[b] * cos_dlon
        return round2(
            np.arccos(np.where(np.abs(cosine) > 1, 1, cosine)) * EARTH_RADIUS_KM
        )

    def steps_km(self) -> np.ndarray:
        """Return the distances in km between consecutive positions."""
        return self.km(slice(None, -1), slice(1, None))
