"""Deterministic weighted k-means that never produces empty clusters.

Initialization follows Bahmani et al., "Scalable K-Means++" (2012). Sampling is based on a hash of
the vectors, so the result does not depend on partitioning or configuration.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cabflow.runtime import materialize, working_data

Centroids = list[list[float]]

# Number of sampling rounds for initialization, and candidates sampled per centroid in each round.
_LOTS, _CANDIDATES_PER_CENTRE = 3, 4


def fit_centroids(
    points: DataFrame, k: int, tolerance: float, n_init: int = 20
) -> Centroids:
    """Fit ``k`` centroids to rows with a ``vector`` array and a ``weight``, and return them sorted.

    Fewer are returned only if there are fewer than ``k`` distinct vectors. Every centroid has at
    least one assigned point and lies within ``tolerance`` of the mean of its points.

    Args:
        n_init: number of initializations to try; the one with the lowest cost is used.
    """
    with working_data():
        distinct_points = materialize(
            points.groupBy("vector").agg(F.sum("weight").alias("weight"))
        )
        candidates = _sample_candidates(distinct_points, k * _CANDIDATES_PER_CENTRE)
        if len(candidates) <= k:
            return sorted(candidates)
        clusters = _compute_cluster_stats(distinct_points, candidates)
        means, weights = (
            np.array([cluster[name] for cluster in clusters])
            for name in ("mean", "weight")
        )
        initial_centroids = min(
            _cluster_candidates(means, weights, k, seed) for seed in range(n_init)
        )[1]
        return _run_lloyd_iterations(distinct_points, initial_centroids, k, tolerance)


def centroids_to_literal(centroids: Centroids) -> Column:
    """Return the centroids as a single literal column."""
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")


def assign(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's index (``centre``, lowest on ties) and ``squared_distance``."""

    @arrow_udf("centre int, squared_distance double")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        sq_distances = _squared_distances(matrix, np.array(centroids))
        arrays = [
            sq_distances.argmin(axis=1).astype(np.int32),
            sq_distances.min(axis=1),
        ]
        return pa.StructArray.from_arrays(arrays, ["centre", "squared_distance"])

    return points.select("*", find_nearest_centroid("vector").alias("found")).select(
        *points.columns, "found.*"
    )


def _sample_candidates(points: DataFrame, sample_size: int) -> Centroids:
    """Sample distinct vectors by weight times squared distance to earlier rounds' candidates."""
    candidates: Centroids = []
    for round_index in range(_LOTS):
        with_distance = (
            assign(points, candidates)
            if candidates
            else points.withColumn("squared_distance", lit(1))
        )
        uniform = (
            shiftrightunsigned(xxhash64(lit(round_index), "vector"), 12) + 0.5
        ) / 2.0**52
        sampling_key = -log(uniform) / (col("weight") * col("squared_distance"))
        sampled = (
            with_distance.where("squared_distance > 0")
            .orderBy(sampling_key, "vector")
            .limit(sample_size)
        )
        candidates = candidates + [row.vector for row in sampled.collect()]
    return candidates


def _cluster_candidates(
    means: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, Centroids]:
    """Run k-means++ once on the candidates' cluster means and return the cost and centroids."""
    rng = np.random.default_rng(seed)
    sq_distances = np.ones((len(means), 1))
    chosen_indexes = []
    for _ in range(k):
        sampling_weights = weights * sq_distances.min(axis=1)
        chosen_indexes.append(
            (sampling_weights / rng.exponential(size=len(means))).argmax()
        )
        sq_distances = _squared_distances(means, means[chosen_indexes])
    centroids, cost = means[chosen_indexes], math.inf
    while (new_cost := weights @ sq_distances.min(axis=1)) < cost:
        cost = new_cost
        labels = sq_distances.argmin(axis=1)
        for label in np.unique(labels):
            centroids[label] = np.average(
                means[labels == label], 0, weights[labels == label]
            )
        sq_distances = _squared_distances(means, centroids)
    return cost, sorted(centroids.tolist())


def _run_lloyd_iterations(
    points: DataFrame, centroids: Centroids, k: int, tolerance: float
) -> Centroids:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters with the farthest point."""
    while True:
        clusters = _compute_cluster_stats(points, centroids)
        means = [cluster.mean for cluster in clusters]
        if len(means) < k:
            means.append(max(cluster.worst for cluster in clusters).vector)
        elif max(map(math.dist, centroids, means)) <= tolerance:
            return centroids
        centroids = sorted(means)


def _compute_cluster_stats(points: DataFrame, centroids: Centroids) -> list[Row]:
    """Return the ``mean``, ``weight`` and farthest point (``worst``) of each non-empty cluster."""
    weight, vector = col("weight"), col("vector")
    mean = array(
        *(F.sum(vector[i] * weight) / F.sum(weight) for i in range(len(centroids[0])))
    )
    farthest = F.max(struct("squared_distance", "vector")).alias("worst")
    by_cluster = assign(points, centroids).groupBy("centre")
    return sorted(
        by_cluster.agg(
            mean.alias("mean"), F.sum(weight).alias("weight"), farthest
        ).collect()
    )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (vector_dim[:, None] - centroid_dim) ** 2
        for vector_dim, centroid_dim in zip(vectors.T, centroids.T)
    )
