"""Test clustering, cluster polygons and taxi stands using brute-force references and invariants."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabflow.operators.dbscan import dbscan
from cabflow.plans.hotspots import maps, places, queries
from cabflow.plans.indicators.queries import stay_queue_lengths
from cabflow.plans.inputs import CAPITAL
from tests import made_up
from tests.compare import assert_same_rows, run_sql_definition, run_sql
from tests.geometry import assert_is_hull, density_clusters, mercator

DEGREES_PER_METRE = 1 / 111_319.49


def borderline_cluster_points() -> list[tuple[int, float, float]]:
    """Generate pairs of dense rotated strips about 100 m apart with outliers, plus one long line."""
    rng, rows = random.Random(3), []
    for group in range(24):
        origin = complex(rng.uniform(-2000, 2000), rng.uniform(-2000, 2000))
        rotation = 1j ** rng.uniform(0, 4)
        gap = rng.uniform(99, 103)
        shape = [
            complex(rng.uniform(0, 90), rng.uniform(0, 1) + gap * (n % 2))
            for n in range(400)
        ]
        shape += [
            complex(rng.uniform(-150, 250), rng.uniform(-150, 250))
            for _ in range(group % 4)
        ]
        shape += [complex(45, -99 - rng.uniform(0, 1))]
        rows += [(group, origin + rotation * point) for point in shape]
    rows += [(24, complex(n * 13.0, n * -7.0)) for n in range(-300, 300)]
    return [
        (group, point.imag * DEGREES_PER_METRE, point.real * DEGREES_PER_METRE)
        for group, point in rows
    ]


@pytest.mark.parametrize("thinned", [False, True])
def test_dbscan_matches_brute_force_near_eps_boundary(spark, request, thinned):
    if thinned:
        request.getfixturevalue("tight_limits")
    points_df = spark.createDataFrame(
        borderline_cluster_points(), "g int, lat double, lon double"
    )
    groups = defaultdict(list)
    for row in sorted(dbscan(points_df, ["g"], eps=100, min_samples=12).collect()):
        groups[row.g].append(row)

    assert sum(map(len, groups.values())) == len(borderline_cluster_points())
    for rows in groups.values():
        adjacency, core_labels = density_clusters(
            [(r.lat, r.lon) for r in rows], [1] * len(rows), 100, 12
        )
        cluster_ids = sorted(set(core_labels) - {-1})
        for row, core_label, neighbours in zip(rows, core_labels, adjacency):
            cluster = min(
                map(cluster_ids.index, set(core_labels[neighbours]) - {-1}), default=-1
            )
            role = "core" if core_label >= 0 else "border" if cluster >= 0 else "noise"
            assert (row.role, row.cluster, row.clusters) == (
                role,
                cluster,
                len(cluster_ids),
            )
    assert {rows[0].clusters for rows in groups.values()} == {1, 2}


def test_dbscan_handles_extreme_longitudes(spark):
    rows = [(0, 13.7, lon) for lon in (1e300, 1e300, 2e300, -1e300)]
    labels_df = dbscan(
        spark.createDataFrame(rows, "g int, lat double, lon double"), ["g"], 100, 2
    )
    assert dict(labels_df.select("lon", "cluster").collect()) == {
        1e300: 0,
        2e300: -1,
        -1e300: -1,
    }


def test_degenerate_and_oversized_zones_are_exported_by_month(
    spark, tmp_path, tight_limits
):
    shapes = [
        [(100.6, 13.7)],
        [(round(100.6 + n * 1e-5, 5), round(13.7 + n * 3e-5, 5)) for n in range(9)],
        [(100 + x / 16, 13 + y / 16) for x in range(17) for y in range(17)],
    ]
    months = ["202301", "202301", "202302"]
    zones_df = spark.createDataFrame(
        [
            (months[n], 7, n, f"07-{n:03d}", 1.0, *coords, 1)
            for n in range(3)
            for coords in shapes[n]
        ],
        "partition_month string, hour int, cluster int, feature_id string, weight double, "
        "lon double, lat double, points bigint",
    )
    features = sorted(maps.export_zones(zones_df, str(tmp_path)).collect())
    square = [[100, 13], [101, 13], [101, 14], [100, 14], [100, 13]]
    assert [json.loads(row.feature)["geometry"] for row in features] == [
        {"type": "Point", "coordinates": [100.6, 13.7]},
        {"type": "LineString", "coordinates": [[100.6, 13.7], [100.60008, 13.70024]]},
        {"type": "Polygon", "coordinates": [square]},
    ]
    for month in months:
        (file,) = (tmp_path / "outlines" / f"partition_month={month}").glob("part-*")
        expected = [
            json.loads(row.feature) for row in features if row.partition_month == month
        ]
        assert json.loads(file.read_text()) == {
            "type": "FeatureCollection",
            "features": expected,
        }


def test_features_are_convex_hulls_of_exported_points(spark, awkward, tmp_path):
    rows = sorted(queries.stay_cluster_geojson(spark, awkward, str(tmp_path)).collect())
    points = spark.read.parquet(str(tmp_path / "points")).collect()
    assert sum(row.points for row in rows) == len(points) > 0
    for row in rows:
        zone_key = (int(row.partition_month), row.feature_id)
        positions = [
            (p.lon, p.lat)
            for p in points
            if (p.partition_month, p.feature_id) == zone_key
        ]
        (ring,) = json.loads(row.feature)["geometry"]["coordinates"]
        assert (ring[0], row.points) == (ring[-1], len(positions))
        assert_is_hull(list(map(tuple, ring[:-1])), positions)


def test_approximate_clusters_are_bounded_by_exact_clusters_at_both_radii(spark, small):
    rows = queries.approx_standing_clusters(spark, small).collect()
    stationary_pings = run_sql(
        small,
        """SELECT lat, lon FROM probe_data WHERE speed = 0 AND engine_acc = 1
           AND lat <> 0 AND lon <> 0 AND abs(lat) < 90 AND abs(lon) <= 180""",
    )
    weights = {(row.lat, row.lon): row.pings for row in rows}
    assert weights == Counter(zip(*stationary_pings.to_pydict().values())) and len(
        weights
    ) == len(rows)

    labels = np.array([row.cluster for row in rows])
    adjacency, inner_labels = density_clusters(weights, list(weights.values()), 500, 50)
    assert (
        inner_labels.max() >= 0
        and (labels[adjacency[:, inner_labels >= 0].any(axis=1)] >= 0).all()
    )
    assert all(
        len(set(labels[inner_labels == cluster])) == 1
        for cluster in set(inner_labels) - {-1}
    )
    adjacency, outer_labels = density_clusters(weights, list(weights.values()), 550, 50)
    reachable_masks = [
        adjacency[:, outer_labels == cluster].any(axis=1)
        for cluster in set(outer_labels) - {-1}
    ]
    assert all(
        any(mask[labels == cluster].all() for mask in reachable_masks)
        for cluster in set(labels) - {-1}
    )


def test_stands_are_centroids_of_assigned_pickups(spark, medium, request):
    stands = sorted(queries.plan_taxi_stands(spark, medium).collect())
    sites = [(stand.lat, stand.lon) for stand in stands]
    assert [stand.stand for stand in stands] == list(range(20)) and sites == sorted(
        set(sites)
    )

    origins = run_sql(
        medium,
        f"SELECT origin_lat, origin_lon FROM od_archive WHERE origin_province = '{CAPITAL}'",
    )
    points = np.array(
        [complex(*mercator(*coords)) for coords in zip(*origins.to_pydict().values())]
    )
    offsets = points[:, None] - np.array([complex(*mercator(*site)) for site in sites])
    nearest = np.abs(offsets).argmin(axis=1)
    for stand in stands:
        residuals = offsets[nearest == stand.stand, stand.stand]
        assert stand.pickups == len(residuals) and abs(residuals.mean()) <= 50
        assert stand.rms_metres == pytest.approx(
            np.sqrt(np.mean(np.abs(residuals) ** 2)), abs=1e-3
        )
    assert np.mean(np.abs(offsets).min(axis=1) ** 2) <= 0.12 * points.var()

    request.getfixturevalue("tight_limits")
    repartitioned_df = spark.read.parquet(f"{medium}/od_archive.parquet").repartition(7)
    rerun_stands = sorted(places.plan_taxi_stands(repartitioned_df, CAPITAL).collect())
    np.testing.assert_allclose(rerun_stands, stands, rtol=1e-9, atol=1e-6)


def test_queue_length_includes_merged_stays_near_radius_boundary(spark, tmp_path):
    stays = []
    for i in range(60):
        lat = 13.7 + i * 0.0101
        stays += [made_up.stay(60, 600, lat, id=f"joining{i}")]
        stays += [
            made_up.stay(0, 900, lat + m * DEGREES_PER_METRE, id=f"twice{i}")
            for m in (145, 210)
        ]
    dataset = made_up.write_dataset(tmp_path, trip_archive=stays)
    expected = run_sql_definition(dataset, "stay_queue_lengths")
    assert sum(expected["taxis_ahead"].to_pylist()) == 60
    assert_same_rows(stay_queue_lengths(spark, dataset).toArrow(), expected)


def test_few_pickups_yield_one_stand_per_distinct_location(spark):
    origins = [(13.8, 100.5), (13.7, 100.6), (13.7, 100.6)]
    rides = [
        {"origin_lat": lat, "origin_lon": lon, "origin_province": CAPITAL}
        for lat, lon in origins
    ]
    stands_df = places.plan_taxi_stands(
        made_up.make_df(spark, "od_archive", rides), CAPITAL
    )
    expected = [(0, 13.7, 100.6, 2, 0), (1, 13.8, 100.5, 1, 0)]
    np.testing.assert_allclose(sorted(stands_df.collect()), expected)
