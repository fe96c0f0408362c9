"""Tests for induced suffix sorting and repeated passage removal, checked against brute force."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import queries
from cabflow.llm.excerpts import ALONE, COPY, cut_excerpts
from cabflow.llm.induced_sort import sort_suffixes
from cabflow.llm.repeats import RepeatSearchConfig, cut_repeats, remove_repeats
from cabflow.llm.shard_search import search_shard
from cabflow.llm.spill import SpillConfig
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    write_table,
)

SPILL_CONFIGS = st.builds(
    SpillConfig, st.sampled_from([64, 1 << 20]), st.sampled_from([3, 16, 4096])
)


def reference_removal_masks(texts: list[bytes], window: int) -> list[np.ndarray]:
    """Return a mask per text of the bytes covered by a window seen earlier in corpus order."""
    seen = set()
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - window + 1):
            mask[start : start + window] |= text[start : start + window] in seen
            seen.add(text[start : start + window])
    return masks


def kept_bytes(text: bytes, mask: np.ndarray) -> bytes:
    return np.frombuffer(text, np.uint8)[~mask].tobytes()


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, chars = random.Random(seed), list(text)
    for _ in range(num_edits):
        chars[rng.randrange(len(chars))] = rng.choice(["", "x", "éé", "\x00"])
    return "".join(chars)


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4), SPILL_CONFIGS)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repetitions, spill_config):
    text = symbols * repetitions + [0]
    result = sort_suffixes(np.array(text, np.int32), 4, spill_config)
    order = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert (result.positions.tolist(), result.common.tolist()) == (order, [0, *lcp])


@pytest.mark.parametrize("longest_run", [1, 3, 30])
def test_suffix_sort_handles_short_and_long_lms_substrings(longest_run):
    rng = random.Random(longest_run)
    runs = [[rng.randint(1, 3)] * rng.randint(1, longest_run) for _ in range(12)]
    text = [
        symbol for run in rng.choices(runs, k=20) * 3 for symbol in [*run, 4, 1]
    ] + [0]
    result = sort_suffixes(
        np.array(text, np.int32), 5, SpillConfig(memory_bytes=64, block=16)
    )
    assert result.positions.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_suffix_sort_handles_text_larger_than_memory_budget():
    text = np.append(np.random.default_rng(0).integers(1, 4, 200_000), 0).astype(
        np.int32
    )
    tracemalloc.start()
    result = sort_suffixes(text, 4, SpillConfig(memory_bytes=4096, block=1024))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < text.nbytes / 2
    data = text.astype(np.uint8).tobytes()
    assert result.positions.tolist() == sorted(
        range(len(data)), key=lambda i: data[i : i + 64]
    )


@settings(deadline=None, max_examples=250)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0" * 9, b"abc" * 4, b"a", b"qrstuvwxyz"])),
        min_size=1,
    ),
    st.sampled_from(
        [(16, 4), (21, 10), (24, 24), (32, 8), (50, 25), (64, 16), (100, 25)]
    ),
    SPILL_CONFIGS,
    st.sampled_from([1, 3, 64]),
)
def test_duplicate_excerpts_and_shard_search_cover_all_repeats(
    parts, sizes, spill_config, sorted_copies
):
    window, anchor_bytes = sizes
    texts = [b"".join(part * (window // 16) for part in text) for text in parts]
    ids = np.arange(len(texts))
    columns = ["doc_id", "variant", "offset", "text"]
    batch = pa.record_batch([ids, ids, 0 * ids, texts], columns)
    excerpts = cut_excerpts(batch, window, anchor_bytes, sorted_copies)
    fields = (
        excerpts[name].tolist() for name in ("owner", "start", "size", "anchor", "role")
    )
    rows = []
    masks = [np.zeros(len(text), bool) for text in texts]
    for doc_id, start, size, anchor, role in sorted(zip(*fields)):
        masks[doc_id][start : start + size] |= role == COPY
        if role not in (ALONE, COPY):
            rows.append(
                (doc_id, doc_id, start, texts[doc_id][start : start + size], anchor)
            )
    shard = [pa.record_batch(list(zip(*rows)), [*columns, "anchor"])] if rows else []
    for spans in search_shard(iter(shard), window, anchor_bytes, spill_config):
        for span in spans.to_pylist():
            masks[span["doc_id"]][span["start"] : span["end"]] = True
    assert all(map(np.array_equal, masks, reference_removal_masks(texts, window)))


def test_digests_match_brute_force(spark, medium, tmp_path):
    passage = random_text(0, 200).encode()[:100].decode(errors="ignore")
    passage += "#" * (100 - len(passage.encode()))
    rows = [(n, edited(random_text(n % 3, 200), n, n % 9)) for n in range(30)]
    rows += [
        (40, f"<{passage}>"),
        (41, passage[1:]),
        (42, random_text(7, 30) * 3),
        (43, random_text(8, 99)),
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 906] + [
        (None, random_text(1, 200))
    ]
    rows += [(44, "only here " * 12)]
    corpus = queries.read_corpus_table(spark, medium).collect()
    rows += [(10_000 + row.doc_id, row.text) for row in corpus]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, mask in zip(
        rows, texts, reference_removal_masks(texts, 100)
    ):
        num_spans = int((np.diff(mask.astype(int), prepend=0) == 1).sum())
        digest = hashlib.sha256(kept_bytes(text, mask)).hexdigest()
        expected += [(doc_id, len(text), int(mask.sum()), num_spans, digest)] * 2
    assert [row[2] for row in expected[::2] if row[0] in (40, 41, 43)] == [100, 0, 0]

    dataset = write_table(documents(spark, rows[::-1] + rows), tmp_path)
    assert sort_rows(queries.repeated_passages(spark, dataset).collect()) == sort_rows(
        expected
    )


def test_boilerplate_in_every_document_is_split_to_fit_shards(spark):
    footer = "a footer that all of them have"
    rows = [
        (n, f"{random_text(n % 70, 3)}{footer}{random_text(n % 50, 3)}")
        for n in range(150)
    ]
    config = RepeatSearchConfig(
        window=40, shard_bytes=3000, spill=SpillConfig(memory_bytes=256, block=64)
    )
    actual = (
        cut_repeats(documents(spark, rows), config).select("doc_id", "kept").collect()
    )
    texts = [text.encode() for _, text in rows]
    assert sorted(actual) == list(
        enumerate(map(kept_bytes, texts, reference_removal_masks(texts, 40)))
    )


def test_only_duplicates_beyond_sorted_copies_limit_bypass_suffix_array(
    spark, monkeypatch
):
    docs_df = documents(
        spark, [(n, random_text(0, 40)) for n in range(12)], partitions=1
    )
    monkeypatch.setattr(
        "cabflow.llm.repeats.search_shard", lambda batches, **_: iter(())
    )
    duplicates_df = cut_repeats(docs_df, RepeatSearchConfig(sorted_copies=9)).where(
        "size(spans) > 0"
    )
    assert sorted(row.doc_id for row in duplicates_df.collect()) == [9, 10, 11]


def test_remove_repeats_preserves_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = random_text(3, 40)
    rows = [
        (1, f"ä{passage}é"),
        (2, f"xĤ{passage}èy"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    actual = remove_repeats(documents(spark, rows)).collect()
    assert sort_rows(actual) == [
        (*row, *COLLIDING_COLUMN_NAMES) for row in [rows[0], (2, "xy"), *rows[3:]]
    ]
    with pytest.raises(ValueError):
        RepeatSearchConfig(window=3)
