"""Reference geometry implementations used to verify the library."""

import math

import numpy as np


def mercator(lat, lon):
    return 6378137 * math.radians(lon), 6378137 * math.log(
        math.tan(math.radians(45 + lat / 2))
    )


def distance_to_segment(point, a, b):
    offset = complex(*point) - complex(*a)
    segment = complex(*b) - complex(*a)
    fraction = min(max((offset / segment).real, 0), 1) if segment else 0
    return abs(offset - fraction * segment)


def density_clusters(positions, weights, eps, min_samples):
    """Return the adjacency matrix and DBSCAN cluster labels, with -1 for non-core points."""
    points = np.array([complex(*mercator(*position)) for position in positions])
    adjacency = np.abs(points[:, None] - points) <= eps
    is_core = adjacency @ np.array(weights) >= min_samples
    labels = np.arange(len(points))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency & is_core, labels, len(points)).min(axis=1),
            labels,
        )
    return adjacency, np.where(is_core, labels, -1)


def assert_is_hull(hull, positions):
    """Assert ``hull`` is the convex hull of ``positions``, counterclockwise from the smallest."""
    assert (
        len(set(hull)) == len(hull)
        and set(hull) <= set(positions)
        and hull[0] == min(positions)
    )
    if len(hull) <= 2:
        assert all(distance_to_segment(p, hull[0], hull[-1]) < 1e-9 for p in positions)
        return
    vertices, points = (
        np.array([complex(*p) for p in coords]) for coords in (hull, positions)
    )
    edges = np.roll(vertices, -1) - vertices
    assert (((points[:, None] - vertices) / edges).imag * np.abs(edges) > -1e-9).all()
    assert ((np.roll(edges, -1) / edges).imag > 0).all()
