"""Tests for near-duplicate embedding detection, checked against brute force."""

import math
from dataclasses import replace

import numpy as np

from cabflow.llm import crowds, queries
from cabflow.llm.descent import NNDescentConfig, NeighbourSearch
from cabflow.llm.embeddings import RecallAuditConfig, group_similar_vectors
from cabflow.runtime import store
from tests.llm.made_up import sort_rows, write_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.95
    labels = np.arange(len(vectors))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    rows = zip((adjacency.sum(axis=1) - 1).tolist(), labels.tolist())
    return [
        (n, degree, component, n == component)
        for n, (degree, component) in enumerate(rows)
    ]


def random_cluster(rng, count: int, noise: float, size: int = 16) -> np.ndarray:
    return rng.normal(size=size) + noise * rng.normal(size=(count, size))


def unit_vectors_at_angle(angle: float, directions: np.ndarray) -> np.ndarray:
    """Return one unit vector per direction, each at ``angle`` radians from the first axis."""
    normalized = directions / np.linalg.norm(directions, axis=1, keepdims=True)
    return np.column_stack(
        [np.full(len(normalized), math.cos(angle)), math.sin(angle) * normalized]
    )


def test_pairs_chains_dense_clusters_and_edge_cases_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(1)
    chain = np.zeros((10, 16))
    chain[:, 0], chain[:, 1] = np.cos(0.3 * np.arange(10)), np.sin(0.3 * np.arange(10))
    cluster_specs = [(2, 0.1), (3, 0.2), (12, 0.05), (40, 0), (300, 0.01), (200, 0.2)]
    clusters = [random_cluster(rng, count, noise) for count, noise in cluster_specs]
    vectors = np.vstack([rng.normal(size=(300, 16)), chain, *clusters])
    vectors = rng.permutation(np.vstack([vectors, vectors[-5:], 3 * vectors[:5]]))

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    edge_cases = [(2000 + n, vector) for n, vector in enumerate(2 * invalid_vectors)]
    expected = brute_force(vectors) + [(n, 0, n, True) for n, _ in edge_cases]
    edge_cases += [
        (3000, [1e200, 1e200]),
        (3000, [1e200, 1e200]),
        (None, [1e-200, 1e-200]),
    ]
    expected += [(3000, 2, 3000, True), (3000, 2, 3000, True), (None, 2, 3000, False)]

    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())) + edge_cases, VECTOR_SCHEMA
    )
    dataset = write_table(
        df.selectExpr("*", "1 vector", "2 node"), tmp_path, "embeddings"
    )
    actual = queries.embedding_duplicates(spark, dataset).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)


def test_comparisons_scale_subquadratically_with_dense_cluster_count(
    spark, monkeypatch
):
    def count_comparisons(n_clusters: int) -> int:
        def counting_in_reach(balls, others):
            counter.add(len(balls) * len(others))
            return original_in_reach(balls, others)

        rng = np.random.default_rng(n_clusters)
        counter = spark.sparkContext.accumulator(0)
        monkeypatch.setattr(crowds, "_in_reach", counting_in_reach)
        clusters = [random_cluster(rng, 60, 0.02, size=64) for _ in range(n_clusters)]
        vectors = np.vstack([*clusters, rng.normal(size=(140 * n_clusters, 64))])
        df = spark.createDataFrame(
            list(enumerate(vectors.tolist())), VECTOR_SCHEMA, verifySchema=False
        )
        component = (
            f"if(vec_id < {60 * n_clusters}, vec_id - vec_id % 60, vec_id) component"
        )
        nodes = store(
            df.selectExpr("vec_id node", "embedding vector", "node lottery", component)
        )
        leaves = NeighbourSearch(nodes, len(vectors), 0.95, NNDescentConfig()).leaves(0)
        dense_nodes = nodes.where(f"node < {60 * n_clusters}").select("node")
        crowds.expand_dense_components(nodes, dense_nodes, leaves, 0.95, tile=1024)
        return counter.value

    original_in_reach = crowds._in_reach
    baseline = count_comparisons(20)
    scaled = count_comparisons(80)
    assert 0 < scaled < 8 * baseline


def test_nn_descent_finds_links_missed_by_seeding(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 3))
    nodes = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    ).toDF("node", "vector")
    nodes = nodes.withColumn("lottery", nodes.node).cache()
    search = NeighbourSearch(
        nodes, 300, 0.95, NNDescentConfig(circle_size=16, seed_recall=0.8)
    )
    seeded = search.seed(None, forest=0)
    true_links = sum(row[1] for row in brute_force(vectors))
    assert (
        seeded.links
        < 0.8 * true_links
        < 0.97 * true_links
        < search.descend(seeded).links
        <= true_links
    )


def test_repaired_split_leaves_match_unsplit_leaves(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 3))
    nodes = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    ).toDF("node", "vector")
    nodes = nodes.withColumn("lottery", nodes.node).cache()
    split, unsplit = (
        NeighbourSearch(nodes, 2 * size, 0.95, NNDescentConfig(circle_size=size))
        for size in (16, 300)
    )
    seeded = split.seed(None, forest=0)
    assert (
        seeded.links
        < split.mend(seeded, forest=0).links
        == unsplit.seed(None, forest=0).links
    )


def test_single_links_into_large_cluster_match_brute_force(spark):
    rng = np.random.default_rng(4)
    directions = rng.normal(size=(1500, 63))
    step = math.acos(0.95) - 0.001
    outliers = unit_vectors_at_angle(0.1 + step, directions[:12])
    second_cluster = unit_vectors_at_angle(
        0.15 + step, directions[0] + 0.02 * rng.normal(size=(200, 63))
    )
    below_threshold = unit_vectors_at_angle(0.102 + step, directions[12:15])
    vectors = np.vstack(
        [
            unit_vectors_at_angle(0.1, directions),
            outliers,
            second_cluster,
            below_threshold,
        ]
    )
    expected = brute_force(vectors)
    assert [row[1] for row in expected[1501:1512]] == 11 * [1]
    assert sum(row[3] for row in expected) == 1 + len(below_threshold)

    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    actual = sorted(
        group_similar_vectors(
            df, descent=NNDescentConfig(circle_size=64)
        ).rows.collect()
    )
    assert (
        sum(
            row != expected_row
            for row, expected_row in zip(actual, expected, strict=True)
        )
        == 0
    )


def test_recall_is_reported_when_links_are_rare(spark):
    rng = np.random.default_rng(6)
    vectors = np.vstack(
        [rng.normal(size=(500, 64)), random_cluster(rng, 2, 0.01, size=64)]
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    assert group_similar_vectors(df, audit=RecallAuditConfig(probes=64)).recall == 1


def test_failed_recall_audit_reseeds_search(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack([random_cluster(rng, 2, 0.1, size=64) for _ in range(100)])
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    low_recall_config = NNDescentConfig(neighbours=1, circle_size=128, seed_recall=0.1)
    groups = group_similar_vectors(
        df, descent=low_recall_config, audit=RecallAuditConfig(recall=1)
    )
    assert groups.recall == 1 and sorted(groups.rows.collect()) == brute_force(vectors)


def test_recall_audit_detects_missed_pairs_despite_large_cluster(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = np.vstack([random_cluster(rng, count, 0.01) for count in (400, 2, 2, 2)])

    def drop_pairs_once(search, graph):
        monkeypatch.setattr(NeighbourSearch, "descend", lambda search, graph: graph)
        return replace(graph, lists=graph.lists.where("links != 1"))

    monkeypatch.setattr(NeighbourSearch, "descend", drop_pairs_once)
    groups = group_similar_vectors(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    assert groups.recall == 1 and sorted(groups.rows.collect()) == brute_force(vectors)


def test_recall_is_null_if_no_link_was_measured(spark, small):
    result = queries.embedding_duplicates(spark, small).select(
        "n_links", "audited_recall"
    )
    assert result.distinct().collect() == [(0, None)]
    assert dict(result.dtypes)["audited_recall"] == "double"
