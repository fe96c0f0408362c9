"""Tests for ball trees and top-k inner product search, checked against brute force."""

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import queries
from cabflow.llm.ball_tree import MAX_SCORE, NO_MATCH, BallTree, TopKMatches
from cabflow.llm.top_k import IndexConfig, VectorIndex
from cabflow.runtime import working_data
from tests.llm.made_up import write_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(rows, is_query, k):
    """Return each query's top k matches, excluding its own row, using arbitrary-precision ints."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    matches = []
    for query_idx, (query_id, query) in enumerate(valid_rows):
        if is_query(query_id):
            candidates = valid_rows[:query_idx] + valid_rows[query_idx + 1 :]
            scores = [
                (sum(a * b for a, b in zip(query, v)), vec_id)
                for vec_id, v in candidates
            ]
            ranked = sorted(
                (-max(min(s, MAX_SCORE), -MAX_SCORE), vec_id) for s, vec_id in scores
            )
            matches += [
                (query_id, n + 1, vec_id, -s)
                for n, (s, vec_id) in enumerate(ranked[:k])
            ]
    return sorted(matches)


def make_leaders(vectors, k):
    return TopKMatches(
        vectors, k, *(np.full(len(vectors), value) for value in NO_MATCH)
    )


def clustered(count, seed):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(16, 24))
    return np.floor(
        100 * centroids[rng.integers(16, size=count)] + rng.normal(0, 3, (count, 24))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=60
    ),
    st.integers(1, 6),
    st.integers(1, 5),
    st.sampled_from([1, 2**27 + 1]),
)
def test_ball_tree_finds_top_scores_and_breaks_ties_by_smallest_id(
    points, k, leaf_size, scale
):
    vectors = np.array(points) * scale + 1
    ids = np.arange(len(points))[::-1] // 2
    matches = make_leaders(vectors.astype(float), k)
    for shard in filter(len, np.array_split(np.arange(len(ids)), 3)):
        tree = BallTree.build(ids[shard], vectors[shard].astype(float), leaf_size)
        BallTree.load(bytes(tree)).search(matches)
    query_indices, match_ids, scores = matches.found()
    for query_idx, exact_scores in enumerate(vectors @ vectors.T):
        actual = zip(
            -scores[query_indices == query_idx], match_ids[query_indices == query_idx]
        )
        assert list(actual) == sorted(zip(-exact_scores, ids))[:k]


def test_bounds_and_shared_threshold_prune_most_comparisons():
    query_vectors = clustered(50, seed=1)
    ids = np.arange(8000)
    near_tree, far_tree = (
        BallTree.build(ids, clustered(8000, 2) // divisor, 64) for divisor in (1, 8)
    )
    matches = make_leaders(query_vectors, 5)
    near_tree.search(matches)
    num_comparisons = matches.compared
    assert num_comparisons < 0.25 * 50 * 8000
    far_tree.search(matches)
    assert matches.compared == num_comparisons


def test_duplicate_vectors_are_pruned_by_id():
    duplicates = np.tile([5.0, -7.0, 11.0], (5000, 1))
    matches = make_leaders(duplicates[:1], 5)
    BallTree.build(np.arange(5000)[::-1], duplicates, 32).search(matches)
    assert matches.found()[1].tolist() == [0, 1, 2, 3, 4] and matches.compared <= 32


def test_search_matches_brute_force_on_edge_cases(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [
        (10 * n - 200, rng.normal(size=6).astype("f4").tolist()) for n in range(200)
    ]
    rows += [(5000 + 25 * n, [2.0] * 6) for n in range(100)] + [
        rows[20],
        (0, rows[30][1]),
    ]
    rows += [(9000, None), (9050, [1.0, None]), (9100, [math.nan]), (9150, [-math.inf])]
    rows += [(9200, []), (9250, [0.0] * 6), (9300, [-0.001] * 9), (None, [9.0] * 6)]
    rows += [(9350, [2.0**22 + 0.5, 2.0**-8]), (9400, [-(2.0**100)])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 score", "2 serial", "3 rank"
    )
    dataset = write_table(vectors_df, tmp_path, "embeddings")
    result_df = queries.best_inner_products(spark, dataset)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 50 == 0, 5
    )


def test_search_matches_brute_force_with_many_regions_and_shards(spark):
    rows = list(enumerate((clustered(600, seed=4) / 256).tolist()))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    index = VectorIndex.build(
        vectors_df, IndexConfig(leaf_size=4, shard_values=300, task_values=800)
    )
    assert 16 < len(index.regions) < index.shards.count()
    result_df = index.search(vectors_df.where("vec_id % 10 = 0"), k=40, skip_own=True)
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 10 == 0, 40
    )


def test_persisted_index_accepts_new_batch_without_rebuild(spark, tmp_path):
    def round_trip_index(rows, name):
        VectorIndex.build(spark.createDataFrame(rows, VECTOR_SCHEMA)).write(
            f"{tmp_path}/{name}"
        )
        return VectorIndex.read(spark, f"{tmp_path}/{name}")

    rows = list(enumerate((clustered(120, seed=5) / 256).tolist()))
    old_rows = rows[:80]
    new_rows = rows[80:] + rows[:11]
    with working_data():
        index = round_trip_index([], "none").union(round_trip_index(old_rows, "old"))
    index = index.union(
        VectorIndex.build(spark.createDataFrame(new_rows, VECTOR_SCHEMA))
    )
    query_df = spark.createDataFrame(old_rows + new_rows, VECTOR_SCHEMA).where(
        "vec_id % 10 = 0"
    )
    result_df = index.search(query_df, k=5, skip_own=True)
    assert sorted(result_df.collect()) == brute_force_top_k(
        old_rows + new_rows, lambda vec_id: vec_id % 10 == 0, 5
    )
    with pytest.raises(ValueError):
        index.union(replace(index, shape=IndexConfig(scale=128)))


def test_search_handles_few_candidates_external_queries_and_empty_tables(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [-0.5, 1.0])], VECTOR_SCHEMA
    )
    index = VectorIndex.build(vectors_df)
    query_df = spark.createDataFrame([(1, [0.5, 0.0])], VECTOR_SCHEMA)
    assert sorted(index.search(query_df, k=5).collect()) == [
        (1, 1, 1, 32768),
        (1, 2, 2, -16384),
    ]
    assert index.search(query_df.limit(0), k=5).isEmpty()
    assert (
        VectorIndex.build(vectors_df.limit(0))
        .search(query_df, k=5, skip_own=True)
        .isEmpty()
    )
    with pytest.raises(ValueError):
        index.search(query_df, k=0)
