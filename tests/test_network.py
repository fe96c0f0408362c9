"""Test PageRank, communities, routes and track splitting against dense-matrix references and ground truth."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_set, count, expr, lit

from cabflow.operators.communities import detect_communities
from cabflow.operators.graphs import find_roots, pagerank
from cabflow.operators.stored_trips import is_move, with_points
from cabflow.plans.inputs import pings, rides, trips
from cabflow.plans.network import queries, routes, structure
from cabflow.plans.tracks import quality, shared_ids
from tests.compare import run_sql_definition, run_sql
from tests.made_up import LAT, LON, make_df, move, ping


def exact_pagerank(weights: dict) -> dict:
    node_index = {
        node: n
        for n, node in enumerate({endpoint for edge in weights for endpoint in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def test_cell_ranks_approximate_exact_pagerank(spark, small):
    cells = np.floor(
        run_sql_definition(small, "ride_metres").to_pandas().to_numpy() / 500
    ).astype(int)
    edges = [((x0, y0), (x1, y1)) for x0, y0, x1, y1 in cells.tolist()]
    rows_by_cell = {
        row[:2]: row for row in queries.cell_flow_rank(spark, small).collect()
    }
    scores = {cell: row.score for cell, row in rows_by_cell.items()}
    assert scores == pytest.approx(exact_pagerank(Counter(edges)), rel=1e-3)
    departures, arrivals = map(Counter, zip(*edges))
    assert all(
        row[2:4] == (departures[cell], arrivals[cell])
        for cell, row in rows_by_cell.items()
    )


@pytest.mark.parametrize(
    "weights", [{(1, 2): 3, (1, 3): 1, (3, 3): 1, (3, 1): 2, (4, 4): 1}, {(5, 5): 1}]
)
def test_pagerank_handles_dangling_nodes_and_self_loops(spark, weights):
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = pagerank(
        spark.createDataFrame(edges, "source int, target int, weight int")
    )
    assert dict(ranks_df.collect()) == pytest.approx(exact_pagerank(weights), rel=1e-3)


def test_find_roots_resolves_long_parent_chains(spark):
    chain_df = spark.range(70).selectExpr("id AS node", "greatest(id - 1, 0) AS parent")
    assert sorted(find_roots(chain_df).collect()) == [(n, 0, n) for n in range(70)]


def checked_modularity(weights: Counter, zones: dict) -> float:
    """Return the modularity, asserting that no single node move or community merge increases it."""
    node_index = {node: n for n, node in enumerate(zones)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in weights.items():
        adjacency[node_index[a], node_index[b]] += weight
    adjacency = (adjacency + adjacency.T) / (2 * adjacency.sum())
    modularity_matrix = adjacency - np.outer(
        adjacency.sum(axis=0), adjacency.sum(axis=0)
    )
    membership = np.array(
        [[zone == z for z in {*zones.values(), None}] for zone in zones.values()]
    )

    node_gains = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert (node_gains.max(axis=1) - node_gains[membership] < 1e-9).all()
    community_matrix = membership.T @ modularity_matrix @ membership
    assert (community_matrix - np.diag(np.diag(community_matrix)) < 1e-9).all()
    return np.trace(community_matrix)


def test_flow_communities_are_deterministic_and_locally_optimal(spark, medium, request):
    pairs = run_sql(
        medium,
        """SELECT [origin_province, origin_district, origin_sub_district] AS a,
                  [destination_province, destination_district, destination_sub_district] AS b
           FROM od_archive WHERE a[3] <> '' AND b[3] <> '' AND a <> b""",
    )
    edges = [(tuple(row["a"]), tuple(row["b"])) for row in pairs.to_pylist()]
    result = sorted(queries.flow_communities(spark, medium).collect())
    assert {row[:3]: row.rides for row in result} == Counter(
        endpoint for edge in edges for endpoint in edge
    )
    assert (
        checked_modularity(Counter(edges), {row[:3]: row.zone for row in result})
        >= 0.08
    )
    request.getfixturevalue("tight_limits")
    repartitioned_df = rides(spark, medium).repartition(5)
    assert sorted(structure.flow_communities(repartitioned_df).collect()) == result


def test_three_connected_cliques_form_three_communities(spark, tight_limits):
    weights = Counter(
        (a, b) for a in range(21) for b in range(a) if a // 7 == b // 7 or a == b + 7
    )
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in weights], "a long, b long, weight long"
    )
    zones = dict(detect_communities(edges_df).select("node", "zone").collect())
    checked_modularity(weights, zones)
    assert (
        len({(node // 7, zone) for node, zone in zones.items()})
        == len(set(zones.values()))
        == 3
    )


def test_moves_are_grouped_by_path_and_direction_regardless_of_speed(spark):
    rng = random.Random(2)
    north_first = [(0, 0), (1, 0), (2, 0), (2, 1), (2, 2)]
    paths = {
        "north first": north_first,
        "east first": [(east, north) for north, east in north_first],
        "back": north_first[::-1],
    }
    moves = [move(0, [(LAT, LON), (13.8, LON), (13.8, 100.7)], step=600, id="alone")]
    for name, path in paths.items():
        for i in range(6):
            path_with_pause = path[:i] + path[max(i - 1, 0) :]
            noisy_path = [
                (rng.gauss(LAT + north / 100, 3e-5), rng.gauss(LON + east / 100, 3e-5))
                for north, east in path_with_pause
            ]
            moves.append(move(i * 1000, noisy_path, step=60 + 10 * i, id=name))

    result = routes.common_routes(
        make_df(spark, "trip_archive", moves + moves[1:3])
    ).collect()
    assert Counter((row.id, row.status) for row in result) == {
        ("alone", routes.ALONE): 1,
        **{(name, routes.ON_ROUTE): 6 for name in paths},
    }
    assert len({(row.id, row.route_id) for row in result}) == 4
    representatives = [row for row in result if row.is_representative]
    assert sorted(
        (row.id, row.route_moves, row.route_vehicles) for row in representatives
    ) == [(name, 6, 1) for name in sorted(paths)]
    assert all(
        row.route_spread_metres < 30 and len(row.route_points) >= 5
        for row in representatives
    )


def test_short_moves_in_different_directions_get_distinct_routes(spark):
    endpoints = {"north": (LAT + 0.002, LON), "east": (LAT, LON + 0.002)}
    moves = [
        move(n, [(LAT, LON), end], id=name)
        for name, end in endpoints.items()
        for n in (0, 100)
    ]
    moves.append(move(0, [(LAT, LON), (95.0, LON)], id="lost"))
    moves.append(move(0, [(LAT, LON)] * 2, step=0, id="idle"))
    result = routes.assign_routes(make_df(spark, "trip_archive", moves)).collect()
    assert len({row.route_id for row in result if row.id in endpoints} - {None}) == 2
    assert {(row.id, row.status) for row in result if row.route_id is None} == {
        ("lost", routes.OFF_MAP),
        ("idle", routes.IMPLAUSIBLE),
    }


def test_every_parseable_move_is_assigned_a_shared_route_or_flagged(spark, small):
    result = queries.common_routes(spark, small).collect()
    parsed_moves_df = with_points(trips(spark, small).where(is_move()))
    assert sum(row.copies for row in result) == parsed_moves_df.count()
    assert all(
        (row.route_id is None) == (row.status != routes.ON_ROUTE) for row in result
    )
    route_sizes = Counter(row.route_id for row in result if row.route_id is not None)
    assert route_sizes == {
        row.route_id: row.route_moves for row in result if row.is_representative
    }
    assert min(route_sizes.values()) == 2


def cars_with_shared_id(spark, dataset):
    pings_df = pings(spark, dataset).where(~col("vehicle_id").rlike("^A+$"))
    return pings_df.withColumn("car", col("vehicle_id")).withColumn(
        "vehicle_id", lit("shared")
    )


def test_many_cars_sharing_an_id_yield_about_one_track_per_car_day(spark, medium):
    split_pdf = (
        shared_ids.split_tracks(cars_with_shared_id(spark, medium))
        .toArrow()
        .to_pandas()
    )
    num_car_days = split_pdf.groupby(["car", split_pdf["date_time"].dt.date]).ngroups
    track_stats = split_pdf.groupby("track_id")["car"].agg(["size", "nunique"])
    dominant_car_counts = (
        split_pdf.groupby(["track_id", "car"]).size().groupby("track_id").max()
    )
    assert (track_stats["size"] > 1).sum() <= 1.3 * num_car_days and len(
        track_stats
    ) <= 1.9 * num_car_days
    assert track_stats["size"][track_stats["nunique"] > 1].sum() <= 0.2 * len(split_pdf)
    assert dominant_car_counts.sum() >= 0.93 * len(split_pdf)


def test_cars_sharing_an_id_are_split_into_separate_tracks(spark, small):
    merged_df = cars_with_shared_id(spark, small)
    split_df = shared_ids.split_shared_tracks(merged_df)
    rows = sorted(split_df.select("track_id", "date_time", "car").collect())

    has_valid_position = expr("lat <> 0 AND lon <> 0 AND NOT isnan(lat + lon)")
    assert len(rows) == merged_df.where(has_valid_position).count()
    same_car_flags = [
        a.car == b.car for a, b in zip(rows, rows[1:]) if a.track_id == b.track_id
    ]
    assert len(same_car_flags) >= 0.93 * len(rows) and np.mean(same_car_flags) >= 0.98
    report_df = quality.shared_id_report(
        split_df.withColumn("vehicle_id", col("track_id"))
    )
    assert report_df.where("impossible_steps > 0").isEmpty()


def test_track_tolerates_duplicates_gps_spike_and_missing_ping(spark):
    parked = [ping(n, 9 * (n == 4), heading=1) for n in (0, 1, 1, 2, 3, 4, 5, 7, 8)]
    driving = [ping(n + 0.5, 3 + n * 0.5, speed=30.0) for n in range(9)]
    split_df = shared_ids.split_tracks(make_df(spark, "probe_data", parked + driving))
    track_stats = (
        split_df.groupBy("track_id").agg(count("*"), collect_set("heading")).collect()
    )
    assert sorted(row[1:] for row in track_stats) == [(1, [1]), (8, [1]), (9, [0])]
