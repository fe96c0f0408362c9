"""Tests for windows, quantiles and connected components when skewed keys are split into chunks."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from cabflow.operators import sequences
from cabflow.operators.components import connected_components
from cabflow.operators.quantiles import Distribution
from cabflow.operators.sampling import repeat_rows
from cabflow.operators.sequences import PIECE, Sequences

pytestmark = pytest.mark.usefixtures("tight_limits")

_rng = random.Random(0)
VALUES_BY_KEY = {
    "hot": [_rng.randrange(400) for _ in range(600)],
    "copies": [7] * 450,
    None: list(range(150)),
    "small": [3, 1, 2],
    "single": [5],
}


@pytest.fixture
def rows(spark):
    records = [
        (key, value) for key, values in VALUES_BY_KEY.items() for value in values
    ]
    return spark.createDataFrame(records, "key string, n int")


def test_chunk_size_does_not_exceed_limit(rows):
    chunks = (
        Sequences.of(rows, ["key"], ["n"]).rows.groupBy("key", PIECE).count().collect()
    )
    assert max(chunk["count"] for chunk in chunks) <= 100
    assert {chunk.key for chunk in chunks if chunk[PIECE] == 0} == {"small", "single"}


def test_window_functions_span_chunk_boundaries(rows):
    n = col("n")
    result_df = (
        Sequences.of(rows, ["key"], ["n"])
        .numbered(
            "place", before=sequences.previous_row("n"), after=sequences.next_row("n")
        )
        .scan(
            so_far=sequences.running_sum(n),
            record=sequences.max_before(n % 97),
            total=sequences.group_sum(n),
        )
        .rows.select("key", "place", "before.n", "after.n", "so_far", "record", "total")
    )
    expected = []
    for key, values in VALUES_BY_KEY.items():
        ordered = sorted(values)
        padded = [None, *ordered, None]
        for i in range(len(ordered)):
            preceding_max = max((value % 97 for value in ordered[:i]), default=None)
            aggregates = (sum(ordered[: i + 1]), preceding_max, sum(ordered))
            expected.append((key, i + 1, padded[i], padded[i + 2], *aggregates))
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_quantiles_interpolate_linearly(rows):
    probabilities = {"least": 0.0, "low": 0.05, "middle": 0.5, "high": 0.9, "most": 1.0}
    actual = Distribution.of(rows, ["key"], "n").quantiles(**probabilities).collect()
    assert {row.key: row.size for row in actual} == {
        key: len(v) for key, v in VALUES_BY_KEY.items()
    }
    for row in actual:
        assert row[2:] == pytest.approx(
            np.quantile(VALUES_BY_KEY[row.key], list(probabilities.values()))
        )


def test_connected_components_on_long_chains_with_random_ids(spark):
    nodes = random.Random(1).sample(range(-300, 300), 600)
    chains = [nodes[:450], nodes[450:]]
    edges = [(0, a, b) for chain in chains for a, b in zip(chain, chain[1:])] + [
        (1, 9, 8)
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "g int, a int, b int"), ["g"]
    )
    expected = [(0, node, min(chain)) for chain in chains for node in chain]
    assert sorted(result_df.collect()) == sorted([*expected, (1, 8, 8), (1, 9, 8)])


def test_repeat_rows_emits_all_copies_for_large_counts(spark):
    counts = {"one": 1, "exact": 100, "over": 101, "many": 345}
    repeated_df = repeat_rows(
        spark.createDataFrame(counts.items(), "name string, n bigint"), "n"
    )
    expected = [(name, i + 1) for name, n in counts.items() for i in range(n)]
    assert sorted(repeated_df.collect()) == sorted(expected)
