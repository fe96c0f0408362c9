"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute force."""

import random

import pytest
import xxhash

from cabflow.llm import queries
from cabflow.llm.rows import add_connected_components
from cabflow.llm.simhash import find_hamming_edges, drop_near_duplicates
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    split_words,
    write_table,
)


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: set[int], radius: int) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for a in fingerprints:
        for b in fingerprints:
            if ((a ^ b) % 2**64).bit_count() <= radius and groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def test_groups_match_brute_force(spark, tmp_path):
    rows = [
        (n, random_text(n % 4, 600) + " " + random_text(n, n // 4)) for n in range(48)
    ] + EDGE_CASE_ROWS
    rows += [(100 + n, "hot text of many rows") for n in range(30)] + [
        (99, "long one " * 9000)
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({value for _, value in fingerprints}, 2)
    assert max(map(len, groups.values())) > 2

    def get_canonical_id(value):
        ids = [
            n for n, other in fingerprints if other in groups[value] and n is not None
        ]
        return min(ids, default=None)

    result_df = queries.simhash_duplicates(
        spark, write_table(documents(spark, rows), tmp_path)
    )
    expected = [
        (doc_id, f"{value:016x}", get_canonical_id(value))
        for doc_id, value in fingerprints
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("radius", [2, 3])
def test_small_tiles_and_skewed_buckets_preserve_connected_components(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(30)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)]) ^ flip_mask
        )
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    nodes_df = spark.createDataFrame([(value,) for value in signed], "node bigint")
    components_df = add_connected_components(
        nodes_df, find_hamming_edges(nodes_df, radius, tile_size=4)
    )
    assert dict(components_df.collect()) == {
        v: min(g) for v, g in reference_groups(signed, radius).items()
    }


def test_drop_near_duplicates_keeps_first_row_per_group(spark):
    text = random_text(1, 5000)
    rows = [(3, text), (3, text), (4, text.upper().replace("É", "é").replace("Ü", "ü"))]
    rows += [(5, text + " end"), (None, text), (6, random_text(2, 50))]
    actual = drop_near_duplicates(documents(spark, rows)).collect()
    assert sort_rows(actual) == [
        (*rows[0], *COLLIDING_COLUMN_NAMES),
        (*rows[-1], *COLLIDING_COLUMN_NAMES),
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
