"""Find duplicate byte windows in one shard of excerpts using a sparse suffix array.

Identical windows contain their anchor at the same offset. Each excerpt is therefore padded to align
its anchor to a *word* boundary (a word is up to 32 bytes), and only word-aligned suffixes need to
be sorted. A window then consists of an unaligned *head*, shorter than a word, followed by a prefix
of an aligned suffix. Suffixes sharing that prefix are adjacent in the suffix array, and among those
with the same head, all but the first occurrence are duplicates.

A shard may be much larger than memory: excerpts are spooled to a file, and all arrays can spill.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa

from cabflow.llm.batches import (
    slice_by_size,
    sizes_to_offsets,
    value_lengths,
    offsets_to_parent_indices,
    flatten_to_bytes,
)
from cabflow.llm.excerpts import substring_hashes
from cabflow.llm.induced_sort import SortedSuffixes, index_dtype, sort_suffixes
from cabflow.llm.rows import KEY_COLUMNS
from cabflow.llm.spill import SpillConfig

SPAN_SCHEMA = "doc_id bigint, variant bigint, start bigint, end bigint"

# A window must fit two words, and a word's head bitmask must fill a whole number of bytes.
MIN_WINDOW_BYTES = 16
_MAX_WORD_BYTES = 32


class _ExcerptLayout(NamedTuple):
    """Word-aligned layout of a batch of excerpts.

    An excerpt whose anchor occurs more than once is laid out once for each distinct alignment of
    the first anchor in any of its windows. Each copy ends with a sentinel word.

    Attributes:
        excerpts: The excerpt records.
        row: Index into ``excerpts`` for each aligned copy.
        lead: Number of zero bytes of padding before each copy.
        bounds: Word offsets delimiting the copies.
        first_byte: Total size in bytes of all preceding excerpts in the shard.
    """

    excerpts: pa.RecordBatch
    row: np.ndarray
    lead: np.ndarray
    bounds: np.ndarray
    first_byte: np.ndarray


class _ShardWords(NamedTuple):
    """Per-word arrays for a shard.

    Attributes:
        place: Byte offset of the word within the shard, in corpus order.
        heads: Bitmask in which bit ``h``, counting from the last, is set if a window of the excerpt
            starts ``h`` bytes before the word.
        symbols: Integer symbol encoding the word.
    """

    place: np.ndarray
    heads: np.ndarray
    symbols: np.ndarray


class _SuffixGroups(NamedTuple):
    """Sorted suffixes, partitioned into groups that may contain identical windows.

    Attributes:
        group: Group ID of each suffix.
        common: Length in bytes of the longest common prefix (LCP) with the previous suffix.
        place: Byte offset of the suffix within the shard, in corpus order.
        begins: Bitmask of the head lengths at which a window starts.
        before: The word preceding the suffix, with its bytes reversed.
    """

    group: np.ndarray
    common: np.ndarray
    place: np.ndarray
    begins: np.ndarray
    before: np.ndarray


def search_shard(
    batches: Iterator[pa.RecordBatch],
    window: int,
    anchor_bytes: int,
    spill: SpillConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by duplicate windows. Excerpts must arrive in corpus order."""
    word_bytes = min(8 * (window // MIN_WINDOW_BYTES), _MAX_WORD_BYTES)
    with spill.file() as file:
        num_words = num_rows = 0
        for layout in _build_layouts(
            batches, window, anchor_bytes, word_bytes, spill.block
        ):
            pickle.dump(tuple(layout), file)
            num_words, num_rows = num_words + int(layout.bounds[-1]), num_rows + len(
                layout.lead
            )
        if not num_rows:
            return
        heads, duplicate_mask = (
            _allocate_byte_matrix(num_words, word_bytes // 8, spill) for _ in range(2)
        )
        offsets, symbols = (
            spill.zeros(num_words, dtype)
            for dtype in (np.int64, index_dtype(num_rows + num_words))
        )
        words = _ShardWords(offsets, heads, symbols)
        entries = _encode_words(
            _read_spilled_layouts(file), num_rows, window, word_bytes, words
        )
        alphabet = _rank_entries(
            spill.joined(entries, num_words - num_rows, _entry_dtype(word_bytes)),
            symbols,
            spill,
        )
        suffixes = sort_suffixes(symbols, len(alphabet), spill)
        for positions, lcp in _iter_complete_groups(
            suffixes, words, alphabet, window, spill
        ):
            _mark_repeated_windows(
                positions, lcp, words, alphabet, window, duplicate_mask
            )
        for layout in _read_spilled_layouts(file):
            yield _build_span_batch(
                layout, duplicate_mask[: layout.bounds[-1]], window, word_bytes
            )
            duplicate_mask = duplicate_mask[layout.bounds[-1] :]


def _build_layouts(
    batches: Iterator[pa.RecordBatch],
    window: int,
    anchor_bytes: int,
    word_bytes: int,
    block_size: int,
) -> Iterator[_ExcerptLayout]:
    bytes_read = 0
    for batch in batches:
        for chunk in slice_by_size(value_lengths(batch["text"]), block_size):
            # Copy the rows: pickling a zero-copy slice would serialize the whole parent batch.
            excerpts = batch.take(np.arange(chunk.start, chunk.stop))
            data, offsets = flatten_to_bytes(excerpts["text"])
            hashes = substring_hashes(data, anchor_bytes)
            anchors = np.repeat(excerpts["anchor"].to_numpy(), np.diff(offsets))
            anchor_pos = np.flatnonzero(hashes == anchors[: len(hashes)])
            excerpt_idx = np.searchsorted(offsets, anchor_pos, "right") - 1
            is_first = (
                np.append(-1, anchor_pos[:-1]) < offsets[excerpt_idx + 1] - window
            )
            alignments = (
                excerpt_idx * word_bytes
                + (offsets[excerpt_idx] - anchor_pos) % word_bytes
            )
            row, padding = np.divmod(np.unique(alignments[is_first]), word_bytes)
            word_counts = (padding + np.diff(offsets)[row] - 1) // word_bytes + 2
            yield _ExcerptLayout(
                excerpts,
                row,
                padding,
                sizes_to_offsets(word_counts),
                bytes_read + offsets[row],
            )
            bytes_read += len(data)


def _read_spilled_layouts(file: IO[bytes]) -> Iterator[_ExcerptLayout]:
    end = file.tell()
    file.seek(0)
    while file.tell() < end:
        yield _ExcerptLayout(*pickle.load(file))


def _allocate_byte_matrix(num_rows: int, width: int, spill: SpillConfig) -> np.ndarray:
    return spill.zeros(num_rows * width, np.uint8).reshape(num_rows, width)


def _entry_dtype(word_bytes: int) -> np.dtype:
    return np.dtype([("value", np.uint64, (word_bytes // 8,)), ("position", np.int64)])


def _encode_words(
    layouts: Iterator[_ExcerptLayout],
    num_rows: int,
    window: int,
    word_bytes: int,
    words: _ShardWords,
) -> Iterator[np.ndarray]:
    """Populate ``words`` and yield a (value, position) entry for each non-sentinel word.

    Sentinels get the symbols below ``num_rows``, with 0 for the last one. Their symbols are
    permuted because sequential ones would form a chain that induced sorting has to process one
    suffix at a time.
    """
    stride = next(
        n
        for n in range(int(0.618 * num_rows), num_rows + 1)
        if math.gcd(n, num_rows) == 1
    )
    chunk, remaining_rows = slice(0, 0), num_rows
    for layout in layouts:
        chunk = slice(chunk.stop, chunk.stop + int(layout.bounds[-1]))
        data, offsets = flatten_to_bytes(layout.excerpts["text"].take(layout.row))
        starts = word_bytes * layout.bounds[:-1] + layout.lead
        sizes = np.diff(offsets)
        padded = np.zeros(word_bytes * layout.bounds[-1], np.uint8)
        padded[_coverage_mask(starts, sizes, len(padded))] = data
        start_mask = _coverage_mask(
            starts + word_bytes - 1, sizes - window + 1, len(padded)
        )
        words.heads[chunk] = np.packbits(start_mask).reshape(-1, word_bytes // 8)
        shift = (layout.first_byte - starts)[offsets_to_parent_indices(layout.bounds)]
        words.place[chunk] = word_bytes * np.arange(len(shift)) + shift
        remaining_rows -= len(starts)
        sentinels = (
            remaining_rows * stride % num_rows + np.arange(len(starts))[::-1] * stride
        )
        words.symbols[chunk][layout.bounds[1:] - 1] = sentinels % num_rows
        data_idx = np.delete(np.arange(len(shift)), layout.bounds[1:] - 1)
        values = padded.view(np.uint64).reshape(len(shift), -1).take(data_idx, axis=0)
        yield np.rec.fromarrays(
            [values, chunk.start + data_idx], _entry_dtype(word_bytes)
        )


def _coverage_mask(starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of ``length`` elements that is true inside the sorted, disjoint ranges."""
    run_lengths = np.diff(
        np.column_stack([starts, starts + sizes]).ravel(), prepend=0, append=length
    )
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)


def _rank_entries(
    entries: np.ndarray, symbols: np.ndarray, spill: SpillConfig
) -> np.ndarray:
    """Assign non-sentinel symbols by dense rank in byte order and return each symbol's bytes."""
    entries.view(f"S{entries.itemsize}").sort()
    values = entries["value"]
    next_symbol = len(symbols) - len(entries)
    is_new = spill.zeros(len(entries), bool)
    is_new[0] = True
    for chunk in spill.blocks(len(entries), 1):
        for column in values[chunk.start - 1 : chunk.stop].T:
            is_new[chunk] |= column[1:] != column[:-1]

    alphabet = _allocate_byte_matrix(
        next_symbol + np.count_nonzero(is_new), 8 * values.shape[1], spill
    )
    for chunk in spill.blocks(len(entries)):
        ranks = next_symbol - 1 + np.cumsum(is_new[chunk])
        alphabet.view(np.uint64)[next_symbol : ranks[-1] + 1] = values[chunk].compress(
            is_new[chunk], 0
        )
        symbols[entries["position"][chunk]], next_symbol = ranks, ranks[-1] + 1
    return alphabet


def _iter_complete_groups(
    suffixes: SortedSuffixes,
    words: _ShardWords,
    alphabet: np.ndarray,
    window: int,
    spill: SpillConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of sorted suffix positions and their LCPs in bytes, never splitting a group.

    A group ends where the LCP is too short for any head to extend it to a full window. At these
    boundaries the LCP may be rounded down to whole words.
    """
    positions = suffixes.positions[:1]
    lcp = np.zeros(1, np.int64)
    word_bytes = alphabet.shape[1]
    for chunk in spill.blocks(len(suffixes.positions), 1):
        lcp_words, pairs = (
            suffixes.common[chunk],
            suffixes.positions[chunk.start - 1 : chunk.stop],
        )
        lcp_bytes = word_bytes * lcp_words.astype(np.int64)
        candidates = np.flatnonzero(lcp_bytes > window - 2 * word_bytes)
        mismatches = (
            words.symbols[pairs[candidates + n] + lcp_words[candidates]] for n in (0, 1)
        )
        lcp_bytes[candidates] += _common_prefix_lengths(
            *(alphabet.take(symbols, axis=0) for symbols in mismatches)
        )
        positions = np.append(positions, pairs[1:])
        lcp = np.append(lcp, lcp_bytes)
        last_group_start = np.flatnonzero(lcp <= window - word_bytes)[-1]
        yield positions[:last_group_start], lcp[:last_group_start]
        positions = positions[last_group_start:]
        lcp = lcp[last_group_start:]
    yield positions, lcp


def _common_prefix_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of words."""
    differs = a != b
    first_mismatch = differs.argmax(axis=1)
    return np.where((first_mismatch > 0) | differs[:, 0], first_mismatch, a.shape[1])


def _mark_repeated_windows(
    positions: np.ndarray,
    lcp: np.ndarray,
    words: _ShardWords,
    alphabet: np.ndarray,
    window: int,
    duplicate_mask: np.ndarray,
) -> None:
    """Flag every window that duplicates an earlier one, using the bit layout of ``words.heads``.

    Most duplicates match the earliest suffix of their group, and a single pass finds those for all
    head lengths at once. None of them is a first occurrence, so the remaining windows only need to
    be compared with each other.
    """
    lcp_threshold = window - alphabet.shape[1]
    start_mask = words.heads.take(positions, axis=0)
    for find_repeats in (_find_repeats_of_earliest, _find_repeats_of_any):
        candidates, lcp = _filter_grouped_suffixes(
            lcp, start_mask.any(axis=1), lcp_threshold
        )
        if not len(candidates):
            return
        positions = positions[candidates]
        start_mask = start_mask.take(candidates, axis=0)
        prev_words = alphabet.take(words.symbols[positions - 1], axis=0)[:, ::-1].copy()
        group_ids = np.cumsum(lcp <= lcp_threshold) - 1
        duplicates = find_repeats(
            _SuffixGroups(
                group_ids, lcp, words.place[positions], start_mask, prev_words
            ),
            window,
        )
        duplicate_mask[positions] |= duplicates
        start_mask = start_mask & ~duplicates


def _filter_grouped_suffixes(
    lcp: np.ndarray, is_selected: np.ndarray, lcp_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the selected suffixes that share over ``lcp_threshold`` bytes with another selected one.

    Returns:
        Their indices and recomputed LCPs.
    """
    indices = np.flatnonzero(is_selected)
    lcp = np.minimum.reduceat(np.append(lcp, 0), np.append(0, indices + 1))[:-1]
    matches_prev = lcp > lcp_threshold
    in_group = matches_prev | np.roll(matches_prev, -1)
    return indices[in_group], lcp[in_group]


def _find_repeats_of_earliest(groups: _SuffixGroups, window: int) -> np.ndarray:
    """Return a bitmask per suffix of the heads whose window matches the group's earliest suffix."""
    group_ids, lcp, offsets, start_mask, prev_words = groups
    indices = np.arange(len(group_ids))
    word_bytes = prev_words.shape[1]
    min_offsets = np.minimum.reduceat(
        offsets, np.flatnonzero(np.diff(group_ids, prepend=-1))
    )
    earliest = np.flatnonzero(offsets == min_offsets[group_ids])[group_ids]

    # Running minimum of the LCP, outward from the earliest suffix; ``bias`` resets it per group.
    bias = group_ids * (window + 1)
    forward_lcp = (
        np.minimum.accumulate(np.where(indices > earliest, lcp, window) - bias) + bias
    )
    backward_lcp = np.where(indices < earliest, np.roll(lcp, -1), window) + bias
    earliest_lcp = np.minimum(
        forward_lcp, np.minimum.accumulate(backward_lcp[::-1])[::-1] - bias
    )

    min_head = np.where(indices == earliest, word_bytes, window - earliest_lcp)
    max_head = _common_prefix_lengths(prev_words, prev_words.take(earliest, axis=0))
    low_bit_masks = np.packbits(
        np.arange(word_bytes)[::-1] < np.arange(word_bytes + 2)[:, None], axis=1
    )
    matching_heads = low_bit_masks.take(max_head + 1, axis=0) & ~low_bit_masks.take(
        min_head, axis=0
    )
    return matching_heads & start_mask & start_mask.take(earliest, axis=0)


def _find_repeats_of_any(groups: _SuffixGroups, window: int) -> np.ndarray:
    """Return a bitmask per suffix of the heads whose window matches any earlier suffix.

    Sorting by the reversed preceding word makes identical heads adjacent. Two windows are therefore
    identical if they share a run both in that order and in the suffix array.
    """
    group_ids, lcp, offsets, start_mask, prev_words = groups
    word_bytes = prev_words.shape[1]
    head_order = np.argsort(prev_words.view(f"S{word_bytes}").ravel())
    head_lcp = _common_prefix_lengths(
        prev_words[head_order], prev_words[np.roll(head_order, 1)]
    )

    offset_order = np.lexsort((offsets, group_ids))
    head_ranks = np.argsort(head_order)[offset_order]
    start_mask, duplicates = start_mask[offset_order].T.copy(), np.zeros_like(
        start_mask
    )
    for head_len in range(word_bytes):
        byte, bit = -1 - head_len // 8, 1 << head_len % 8
        members = np.flatnonzero(start_mask[byte] & bit != 0)
        suffix_run_ids = np.cumsum(lcp < window - head_len)[offset_order[members]]
        window_keys = (
            suffix_run_ids * len(group_ids)
            + np.cumsum(head_lcp < head_len)[head_ranks[members]]
        )
        order = np.argsort(window_keys, kind="stable")
        duplicates[
            offset_order[members[order[1:].compress(np.diff(window_keys[order]) == 0)]],
            byte,
        ] |= bit
    return duplicates


def _build_span_batch(
    layout: _ExcerptLayout, duplicate_mask: np.ndarray, window: int, word_bytes: int
) -> pa.RecordBatch:
    start_mask = np.unpackbits(duplicate_mask)[word_bytes - 1 :].view(bool)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(start_mask, prepend=False)).reshape(-1, 2).T
    )
    layout_idx = np.searchsorted(word_bytes * layout.bounds, run_starts, "right") - 1
    *keys, offsets = (
        layout.excerpts.select([*KEY_COLUMNS, "offset"])
        .take(layout.row[layout_idx])
        .columns
    )
    shift = (
        offsets.to_numpy() - (word_bytes * layout.bounds[:-1] + layout.lead)[layout_idx]
    )
    spans = [run_starts + shift, run_ends + shift + window - 1]
    return pa.record_batch([*keys, *spans], [*KEY_COLUMNS, "start", "end"])
