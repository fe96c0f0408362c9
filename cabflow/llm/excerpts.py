"""Split texts into excerpts so that identical byte windows are partitioned to the same shard.

The *anchor* of a window is its minimizer: the smallest hash among its fixed-length substrings.
Identical windows therefore have the same anchor. An *excerpt* is a run of consecutive windows that
share an anchor. Every window of a text belongs to exactly one excerpt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from cabflow.functions.vectorized import Records, expand_ranges, select_records
from cabflow.llm.batches import iter_byte_ranges, flatten_to_bytes

EXCERPT_FIELDS = {
    "start": "bigint",
    "size": "int",
    "anchor": "bigint",
    "digest_high": "bigint",
    "digest_low": "bigint",
    "role": "tinyint",
}

# An excerpt's role within its slice: the only one with its anchor (ALONE), the first of several
# with that anchor (WITNESS), a later one (RIVAL), or a duplicate of at least `copies` earlier ones
# (COPY). An excerpt that may contain duplicate windows is never ALONE.
ALONE, WITNESS, RIVAL, COPY = range(4)

_BLOCK_BYTES = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cut_excerpts(
    batch: pa.RecordBatch, window: int, anchor_bytes: int, copies: int = 1
) -> Records:
    """Split texts, each at ``offset`` in its document, into excerpts, skipping duplicate rows.

    An excerpt is a :data:`COPY` if at least ``copies`` identical excerpts precede it.
    """
    keys = zip(*(batch[name].to_pylist() for name in ("doc_id", "variant", "offset")))
    row_by_key = {
        (doc_id is None, doc_id or 0, *rest): row
        for row, (doc_id, *rest) in enumerate(keys)
    }
    rows = np.array([row_by_key[key] for key in sorted(row_by_key)])
    data, bounds = flatten_to_bytes(batch["text"].take(rows))

    text_ids, starts, stops, anchors, periodic = _find_excerpt_ranges(
        data, bounds, window, anchor_bytes
    )
    digests = b"".join(
        map(xxhash.xxh3_128_digest, iter_byte_ranges(data, starts, stops))
    )
    digest_high, digest_low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    excerpts = {
        "owner": rows[text_ids],
        "start": batch["offset"].to_numpy()[rows[text_ids]] + starts - bounds[text_ids],
        "size": stops - starts,
        "anchor": anchors,
        "digest_high": digest_high,
        "digest_low": digest_low,
        "periodic": periodic,
    }
    excerpts = select_records(excerpts, np.lexsort((digest_high, anchors)))
    return {**excerpts, "role": _assign_roles(excerpts, copies)}


def _assign_roles(sorted_excerpts: Records, copies: int) -> np.ndarray:
    def equals_previous(name: str) -> np.ndarray:
        return np.append(
            False, sorted_excerpts[name][1:] == sorted_excerpts[name][:-1]
        )[: len(sorted_excerpts[name])]

    same_anchor = equals_previous("anchor")
    roles = np.select(
        [same_anchor, sorted_excerpts["periodic"]], [RIVAL, WITNESS], ALONE
    ).astype(np.int8)
    new_digest = ~(equals_previous("digest_high") & equals_previous("digest_low"))
    first_of_digest = np.flatnonzero(new_digest)[np.cumsum(new_digest) - 1]
    roles[np.arange(len(roles)) - first_of_digest >= copies] = COPY
    first_of_anchor = np.flatnonzero(~same_anchor)[np.cumsum(~same_anchor) - 1]
    roles[first_of_anchor[roles == RIVAL]] = WITNESS
    return roles


def _find_excerpt_ranges(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor_bytes: int
) -> tuple:
    """Return each excerpt's text index, start, stop and anchor, and whether it may be periodic.

    An excerpt has at most ``window`` windows. Two of them can be identical only if, between them,
    the anchor slides out of one window and its hash is still the anchor of the next.
    """
    run_starts, anchors, anchor_repeats = ([np.zeros(0, np.int64)] for _ in range(3))
    for block_start in range(0, len(data) - window + 1, _BLOCK_BYTES):
        hashes = substring_hashes(
            data[block_start : block_start + _BLOCK_BYTES + window], anchor_bytes
        )
        minimizers = _sliding_window_min(hashes, window - anchor_bytes + 1)
        changed = np.flatnonzero(
            np.append(block_start == 0, minimizers[1:] != minimizers[:-1])
        )
        run_starts.append(block_start + changed)
        anchors.append(minimizers[changed])
        anchor_repeats.append(
            block_start
            + np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[1:])
        )
    run_starts, anchors, anchor_repeats = map(
        np.concatenate, (run_starts, anchors, anchor_repeats)
    )

    after_last_window = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits = np.unique(
        np.concatenate([run_starts, bounds, after_last_window]), return_index=True
    )[0]
    text_ids = np.searchsorted(bounds, splits[:-1], "right") - 1
    excerpt_counts = np.where(
        splits[:-1] < after_last_window[text_ids], -(-np.diff(splits) // window), 0
    )
    run, index_in_run = expand_ranges(np.zeros_like(excerpt_counts), excerpt_counts)
    starts = splits[run] + index_in_run * window
    stops = np.minimum(starts + window, splits[run + 1]) + window - 1
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    periodic = np.searchsorted(anchor_repeats, starts) < np.searchsorted(
        anchor_repeats, stops - window
    )
    return text_ids[run], starts, stops, anchors, periodic


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every ``size``-byte substring, reading eight bytes at a time."""
    count = len(data) - size + 1
    words = np.ndarray(len(data), "<u8", data.tobytes() + bytes(7), strides=1)
    words = words << np.uint64(8 * max(8 - size, 0))
    words ^= words >> np.uint64(29)
    hashes = words[max(size - 8, 0) :][:count] * _ODD_MULTIPLIER
    for offset in range(0, size - 8, 8):
        hashes ^= words[offset : offset + count]
        hashes *= _ODD_MULTIPLIER
    return hashes.view(np.int64)


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
