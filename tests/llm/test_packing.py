"""Tests for tokenization, genetic bin packing and packed sequences."""

import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabflow.llm import queries
from cabflow.llm.genetic import Island
from cabflow.llm.packing import (
    EvolutionConfig,
    _make_epoch_fn,
    build_sequences,
    pack_pieces,
)
from cabflow.llm.pieces import CachingTokenizer, tokenize_into_pieces
from cabflow.llm.vocabularies import resolve_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    write_table,
)

WORD_BPE_FILE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [*"Ja.,' s\n1Σİé̌ \x1cक़가", "<|endoftext|>", "<|Endoftext|>"]


@cache
def tokenizers_of(name: str) -> tuple[CachingTokenizer, Tokenizer]:
    path = resolve_tokenizer_path(name)
    return CachingTokenizer(path, cached_words=200), Tokenizer.from_file(path)


def checked_sequence_count(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, sizes = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(sizes[:-1], initial=0))
            and sum(sizes) <= capacity
        )
    return len(sequences)


def fewest_bins(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by bitmask DP, minimizing (bins, last bin load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        ]
        best.append(
            min(
                (b, load + s) if load + s <= capacity else (b + 1, s)
                for b, load, s in candidates
            )
        )
    return best[-1][0]


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
)
def test_caching_tokenizer_matches_reference_tokenizer(name, texts):
    tokenizer, reference = tokenizers_of(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 20), min_size=1).map(sorted).map(np.array),
    st.integers(0, 9),
)
def test_offspring_assign_every_item_within_capacity(sizes, seed):
    island = Island(sizes, 20, [seed])
    child = island.repair(
        island.mutate(island.cross(*island.founders(2, with_greedy=True)))
    )
    loads = np.bincount(child, sizes)
    assert loads.min() > 0 and loads.max() <= 20


def test_evolution_beats_best_fit_decreasing():
    island = Island(
        np.sort(np.random.default_rng(0).integers(250, 500, 300)), 1000, [0]
    )
    population = island.founders(3, with_greedy=True)
    best = island.evolve(population, 3, generations=100)[0]
    assert island.cost(best)[0] <= island.cost(population[0])[0] - 4


def test_evolution_reaches_optimum_in_99_of_100_small_cases():
    greedy_gaps, evolved_gaps = Counter(), Counter()
    for seed in range(100):
        sizes = np.sort(np.random.default_rng(seed).integers(18, 55, 11))
        island = Island(sizes, 100, [seed])
        optimum = fewest_bins(sizes.tolist(), 100)
        population = island.founders(6, with_greedy=True)
        greedy_gaps[island.cost(population[0])[0] - optimum] += 1
        evolved_gaps[
            island.cost(island.evolve(population, 6, generations=300)[0])[0] - optimum
        ] += 1
    assert (
        set(evolved_gaps) <= {0, 1} and evolved_gaps[0] >= 99 and greedy_gaps[0] == 88
    )


def test_best_packing_migrates_to_every_island():
    # With zero generations there are no offspring, so an island can only improve through migration.
    config = EvolutionConfig(islands=3, population=2, generations=0)
    sizes = np.sort(np.random.default_rng(0).integers(250, 500, 300)).tolist()
    population, best_costs = [
        {"pool": 0, "island": island_id, "sizes": sizes} for island_id in range(3)
    ], []
    for epoch in range(3):
        islands = [
            pa.Table.from_pylist([p for p in population if p["island"] == n])
            for n in range(3)
        ]
        evolved = [
            _make_epoch_fn(epoch, 1000, config)(island).to_pylist()
            for island in islands
        ]
        best_costs.append({tuple(packings[0]["cost"]) for packings in evolved})
        population = [packing for packings in evolved for packing in packings]
    assert len(best_costs[0]) == 3 and best_costs[-1] == {min(best_costs[0])}


def test_pack_pieces_finds_optimum_missed_by_best_fit_and_replaces_colliding_columns(
    spark,
):
    sizes = [45, 45, 35, 35, 20, 20]
    pieces = spark.createDataFrame([(size,) for size in sizes], "length int")
    packed = pack_pieces(
        pieces.selectExpr("*", "'x' sequence_id", "'y' offset", "7 size"), 100
    )
    assert packed.columns == ["length", "sequence_id", "offset", "size"]
    assert checked_sequence_count(packed.collect(), 100) == fewest_bins(sizes, 100) == 2


def test_pieces_cover_documents_and_pack_into_minimum_sequences(spark, tmp_path):
    rows = [(n, random_text(n, 3 * n)) for n in range(150)] + EDGE_CASE_ROWS
    rows += [(200, "a " * 4095), (201, "a " * 4096), (202, random_text(0, 9000))]
    rows += [(203, random_text(1, 20_000).replace(" ", ""))]
    expected = []
    for doc_id, text in rows:
        ids = tokenizers_of(WORD_BPE_FILE)[1].encode(
            text or "", add_special_tokens=False
        ).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, piece, start, len(chunk), checksum))
    actual = queries.packed_sequences(
        spark, write_table(documents(spark, rows), tmp_path)
    ).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert checked_sequence_count(actual, 4096) == -(
        -sum(row.length for row in actual) // 4096
    )


def test_multi_pool_packing_is_independent_of_partitioning(spark):
    rows = [(n, random_text(n, n % 30)) for n in range(200)] + [(7, "a hot row")] * 100
    pieces = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(WORD_BPE_FILE), 64, end_id=1
    ).cache()
    config = EvolutionConfig(pool_pieces=100, epochs=2)
    packed, repacked = (pack_pieces(pieces.repartition(n), 64, config) for n in (1, 5))
    assert sort_rows(packed.collect()) == sort_rows(repacked.collect())
    total_tokens = sum(row.length for row in pieces.collect())
    assert checked_sequence_count(packed.collect(), 64) < 1.05 * total_tokens / 64

    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed, 64).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {64}
    for row in packed.collect():
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        )
