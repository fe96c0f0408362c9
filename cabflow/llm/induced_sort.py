"""Build a shard's suffix array and LCP array by induced sorting (SA-IS) in external memory.

A suffix is *L-type* (``falling``) if it is larger than the next suffix, otherwise *S-type*
(``rising``). An *LMS* suffix (``valleys``) is an S-type suffix preceded by an L-type one. Once the
LMS suffixes are sorted, an ascending scan induces the order of all L-type suffixes, and a
descending scan that of all S-type suffixes. Each scan pops suffixes from a priority queue and
pushes their predecessors, each with the length of its longest common prefix (LCP) with its
neighbour. The order and LCPs of the LMS suffixes come from recursing on a reduced text of at most
half the length.

All steps work on bounded blocks, and queues and arrays spill to disk as configured by
:class:`~cabflow.llm.spill.SpillConfig`.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009),
and Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cabflow.llm.spill import SpillConfig, SuffixQueue

# Maximum length of an LMS substring that is sorted directly as a tuple of symbols.
_MAX_TUPLE_WIDTH = 16


class SortedSuffixes(NamedTuple):
    """Sorted suffix ``positions`` and each suffix's LCP with the previous one (``common``)."""

    positions: np.ndarray
    common: np.ndarray | None


def index_dtype(size: int) -> type:
    """Return the integer dtype for positions in a text of the given size."""
    return np.int32 if size < 2**31 else np.int64


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, spill: SpillConfig
) -> SortedSuffixes:
    """Sort all suffixes of a text with symbols below ``alphabet_size`` and a unique final 0."""
    if len(text) == 1:
        return SortedSuffixes(np.zeros(1, np.int32), np.zeros(1, np.int32))
    level = _RecursionLevel(text, alphabet_size, spill)
    return level.induce(level.sorted_valleys())


class _RecursionLevel:
    """One SA-IS recursion level: a text with its suffix types and per-symbol bucket sizes."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, spill: SpillConfig
    ) -> None:
        self.text = text
        self.alphabet = alphabet_size
        self.spill = spill
        self.index = index_dtype(len(text) + 2)
        self.slope = self._slopes()
        self.falling, self.rising, self.dips = (
            self._zeros(alphabet_size) for _ in range(3)
        )
        one = self.index(1)
        for block in spill.blocks(len(text)):
            np.add.at(self.falling, text[block].compress(self.slope[block] < 0), one)
            np.add.at(self.rising, text[block].compress(self.slope[block] > 0), one)
            np.add.at(self.dips, text[self._valleys_in(block)], one)
        lms_blocks = map(self._valleys_in, spill.blocks(len(text)))
        self.valleys = spill.joined(lms_blocks, int(self.dips.sum()), self.index)

    def sorted_valleys(self) -> SortedSuffixes:
        """Sort the LMS suffixes by suffix-sorting the reduced text of LMS substring ranks."""
        reduced_text, num_distinct = self._name_stretches()
        if num_distinct < len(reduced_text):
            order, reduced_lcp = sort_suffixes(reduced_text, num_distinct, self.spill)
        else:
            order = self._zeros(len(reduced_text))
            reduced_lcp = self._zeros(len(reduced_text))
            for block in self.spill.blocks(len(reduced_text)):
                order[reduced_text[block]] = np.arange(block.start, block.stop)
        positions = self._zeros(len(reduced_text))
        lcp = self._zeros(len(reduced_text))
        positions[0] = len(self.text) - 1
        for block in self.spill.blocks(len(reduced_text), 1):
            positions[block] = self.valleys[order[block]]
            known_lcp = (
                self.valleys[order[block] + reduced_lcp[block]] - positions[block]
            )
            lcp[block] = self._match(
                positions[block], positions[_before(block)], known_lcp
            )
        return SortedSuffixes(positions, lcp)

    def induce(self, lms_suffixes: SortedSuffixes) -> SortedSuffixes:
        """Induce the order of all suffixes from the LMS suffixes, with LCPs if they are given."""
        l_suffixes = self._falling_downwards(self._scan(lms_suffixes, upwards=True))
        positions, lcp = self._scan(l_suffixes, upwards=False)
        # The scan's trailing padding slot, which comes first after reversal, holds the sentinel.
        positions[-1] = len(self.text) - 1
        return SortedSuffixes(positions[:0:-1], None if lcp is None else lcp[:1:-1])

    def _slopes(self) -> np.ndarray:
        """Return the run length from each position: negative if L-type, 0 for the sentinel."""
        text = self.text
        signed_runs = self._zeros(len(self.text))
        for block in reversed(self.spill.blocks(len(text) - 1)):
            signs = np.sign(text[block.start + 1 : block.stop + 1] - text[block])
            signs = np.append(signs, signed_runs[block.stop])
            offsets = np.arange(len(signs))
            run_ends = np.minimum.accumulate(
                np.where(signs != 0, offsets, offsets[-1])[::-1]
            )[::-1]
            signed_runs[block] = (
                signs[run_ends] + np.sign(signs[run_ends]) * (run_ends - offsets)
            )[:-1]
        return signed_runs

    def _valleys_in(self, block: slice) -> np.ndarray:
        start = max(block.start, 1)
        is_l_type = self.slope[start - 1 : block.stop] < 0
        return start + np.flatnonzero(is_l_type[:-1] & ~is_l_type[1:])

    def _only_valleys(self, positions: np.ndarray) -> np.ndarray:
        s_positions = positions.compress(self.slope.take(positions) >= 0)
        return s_positions.compress(self.slope.take(s_positions - 1) < 0)

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        count = len(self.valleys)
        blocks = self.spill.blocks
        sorted_lms = self.spill.joined(self._valleys_by_stretch(), count, self.index)
        # LMS positions are never adjacent, so position // 2 is a unique key.
        lms_lookup = self._zeros(len(self.text) // 2 + 1)
        reduced_text = self._zeros(count)
        last_rank = 0
        for block in blocks(count):
            lms_lookup[self.valleys[block] // 2] = np.arange(block.start, block.stop)
        for block in blocks(count, 1):
            positions = sorted_lms[block.start - 1 : block.stop]
            lms_indices = lms_lookup[positions // 2]
            lengths = (
                self.valleys[np.minimum(lms_indices + 1, count - 1)] - positions + 1
            )
            lcp = self._match(
                positions[1:], positions[:-1], np.zeros_like(lengths[1:]), lengths[1:]
            )
            ranks = last_rank + np.cumsum(
                (lcp < lengths[1:]) | (lengths[1:] != lengths[:-1])
            )
            reduced_text[lms_indices[1:]], last_rank = ranks, int(ranks[-1])
        return reduced_text, last_rank + 1

    def _valleys_by_stretch(self) -> Iterator[np.ndarray]:
        """Sort LMS positions by LMS substring; if one is a prefix of another, the longer is first.

        If all substrings are short, they are sorted as tuples. Long ones would make the tuples too
        wide, so induced sorting is used instead.
        """
        lms = self.valleys
        count = len(self.valleys)
        blocks = self.spill.blocks
        gaps = ((lms[block] - lms[_before(block)]).max() for block in blocks(count, 1))
        width = int(max(gaps, default=0)) + 1
        if width > _MAX_TUPLE_WIDTH:
            partially_sorted = self.induce(SortedSuffixes(lms, None)).positions
            return (
                self._only_valleys(partially_sorted[block])
                for block in blocks(len(partially_sorted))
            )

        big_endian = np.dtype(self.index).newbyteorder(">")
        tuples = self.spill.zeros(count * (width + 1), big_endian).reshape(
            count, width + 1
        )
        for block in blocks(count):
            ends = lms.take(np.arange(block.start, block.stop) + 1, mode="clip")
            for offset in range(width):
                symbols = self.text.take(lms[block] + offset, mode="clip")
                tuples[block, offset] = np.where(
                    ends - lms[block] < offset, self.alphabet, symbols
                )
            tuples[block, width] = lms[block]
        tuples.ravel().view(f"S{tuples.strides[0]}").sort()
        return (tuples[block, width] for block in blocks(count))

    def _match(
        self,
        a: np.ndarray,
        b: np.ndarray,
        lcp: np.ndarray,
        limit: np.ndarray | None = None,
    ) -> np.ndarray:
        """Extend the known ``lcp`` of each suffix pair in place, up to ``limit``, and return it."""
        active = np.arange(len(a))
        while len(active):
            active = active[
                self.text[a[active] + lcp[active]] == self.text[b[active] + lcp[active]]
            ]
            lcp[active] += 1
            if limit is not None:
                active = active[lcp[active] < limit[active]]
        return lcp

    def _falling_downwards(self, scanned: SortedSuffixes) -> SortedSuffixes:
        """Return the L-type suffixes from an ascending scan, in descending order."""
        count, filled = int(self.falling.sum()), 0
        positions = self._zeros(count)
        lcp = None if scanned.common is None else self._zeros(count + 1)
        for block in self.spill.blocks(len(scanned.positions) - 1, 1):
            is_l_type = self.slope.take(scanned.positions[block]) < 0
            dest = slice(filled, filled := filled + np.count_nonzero(is_l_type))
            positions[dest] = scanned.positions[block].compress(is_l_type)
            if lcp is not None:
                lcp[dest] = scanned.common[block].compress(is_l_type)
        return SortedSuffixes(positions[::-1], None if lcp is None else lcp[:0:-1])

    def _scan(self, seeds: SortedSuffixes, upwards: bool) -> SortedSuffixes:
        """Return the seeds and induced suffixes in scan order from index 1, padded at both ends."""
        text = self.text
        signed_runs = self.slope
        track_lcp = seeds.common is not None
        next_induced, next_seed, total = self._first_ranks(upwards)
        out = SortedSuffixes(
            self._zeros(total + 2), self._zeros(total + 3) if track_lcp else None
        )
        out.positions[0] = len(text) - 1
        lcp_tracker = _InducedLcp(self._zeros(self.alphabet)) if track_lcp else None
        with self.spill.file() as file:
            queue = SuffixQueue(file, min(self.spill.block, total), self.index)
            for block in self.spill.blocks(len(seeds.positions)):
                allocation = _RankAllocation.of(text[seeds.positions[block]], next_seed)
                lcp = (
                    seeds.common[block][allocation.order]
                    if track_lcp
                    else np.zeros_like(allocation.ranks)
                )
                queue.push(
                    allocation.ranks, seeds.positions[block][allocation.order], lcp
                )
            dest = slice(1, 1)
            while dest.stop <= total:
                positions, lcp = queue.pop()
                dest = slice(dest.stop, dest.stop + len(positions))
                out.positions[dest] = positions
                predecessors = positions - 1
                predecessor_runs = signed_runs.take(predecessors)
                sources = (
                    predecessor_runs < 0 if upwards else predecessor_runs > 0
                ).nonzero()[0]
                allocation = _RankAllocation.of(
                    text.take(predecessors[sources]), next_induced
                )
                sources = sources[allocation.order]
                if track_lcp:
                    self._close_seams(positions, out.positions[_before(dest)], lcp)
                    out.common[dest] = lcp
                    lcp = lcp_tracker.induced(dest.start, lcp, sources, allocation)
                queue.push(allocation.ranks, predecessors[sources], lcp[: len(sources)])
        return out

    def _first_ranks(self, upwards: bool) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each bucket's first induced rank and first seed rank, and the total count.

        Within a bucket, the seeds follow the induced suffixes.
        """
        direction = slice(None, None, 1 if upwards else -1)
        induced_counts, seed_counts = (
            (self.falling, self.dips) if upwards else (self.rising, self.falling)
        )
        first_induced = self._zeros(self.alphabet)
        first_seed = self._zeros(self.alphabet)
        total = 0
        for block in self.spill.blocks(self.alphabet):
            bucket_ends = total + np.cumsum(
                induced_counts[direction][block] + seed_counts[direction][block]
            )
            first_seed[direction][block] = bucket_ends - seed_counts[direction][block]
            first_induced[direction][block] = (
                first_seed[direction][block] - induced_counts[direction][block]
            )
            total = int(bucket_ends[-1])
        return first_induced, first_seed, total

    def _close_seams(
        self, positions: np.ndarray, previous: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Set the LCP at each L/S boundary within a bucket to the shorter of the two runs."""
        unknown = (lcp == 0).nonzero()[0]
        boundaries = unknown[
            self.text.take(positions[unknown]) == self.text.take(previous[unknown])
        ]
        if len(boundaries):
            run_lengths = (
                abs(self.slope[side[boundaries]]) for side in (positions, previous)
            )
            lcp[boundaries] = np.minimum(*run_lengths)

    def _zeros(self, size: int) -> np.ndarray:
        return self.spill.zeros(size, self.index)


class _RankAllocation(NamedTuple):
    """The ranks assigned to a batch of suffixes, where ``order`` sorts the batch by first symbol.

    ``symbols`` holds the distinct first symbols, and ``bounds`` delimits each symbol's suffixes.
    """

    order: np.ndarray
    ranks: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, next_rank: np.ndarray) -> _RankAllocation:
        """Assign each suffix the next free rank in its bucket, advancing ``next_rank`` in place."""
        indices = np.arange(len(symbols))
        index_bits = len(symbols).bit_length()
        keys = symbols.astype(np.int64) << index_bits | indices
        keys.sort()
        symbols = keys >> index_bits
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = symbols[1:] != symbols[:-1]
        bounds = is_boundary.nonzero()[0]
        symbols = symbols[bounds[:-1]]
        sizes = bounds[1:] - bounds[:-1]
        first_ranks = next_rank[symbols]
        next_rank[symbols] = first_ranks + sizes
        ranks = (first_ranks - bounds[:-1]).repeat(sizes) + indices
        return cls(keys & ((1 << index_bits) - 1), ranks, symbols, bounds)


class _InducedLcp:
    """Computes LCP values for the suffixes induced by a scan.

    The LCP of two suffixes in the same bucket is 1 plus the LCP of their source suffixes, which is
    the minimum value scanned between those sources. Only a value smaller than all later ones can be
    such a minimum, so only a small monotonic stack is kept.
    """

    def __init__(self, last_source: np.ndarray) -> None:
        self._last_source = last_source
        self._places = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.int32)

    def induced(
        self,
        start: int,
        lcp: np.ndarray,
        sources: np.ndarray,
        allocation: _RankAllocation,
    ) -> np.ndarray:
        """Consume ``lcp`` at scan index ``start`` and return the LCPs induced by ``sources``."""
        stack_size = len(self._values)
        bucket_starts = allocation.bounds[:-1]
        values = np.concatenate([self._values, lcp])
        prev_sources = self._last_source[allocation.symbols]
        self._last_source[allocation.symbols] = (
            start + sources[allocation.bounds[1:] - 1]
        )
        stops = sources + (stack_size + 1)
        starts = np.empty_like(stops)
        starts[1:], starts[bucket_starts] = stops[:-1], self._places.searchsorted(
            prev_sources, "right"
        )
        induced_lcp = _range_min_query(values, starts, stops) + 1
        induced_lcp[bucket_starts[prev_sources == 0]] = 0

        on_stack = np.ones(len(values), bool)
        on_stack[:-1] = values[:-1] < np.minimum.accumulate(values[:0:-1])[::-1]
        scan_indices = [
            self._places[on_stack[:stack_size]],
            on_stack[stack_size:].nonzero()[0] + start,
        ]
        self._places, self._values = np.concatenate(scan_indices), values[on_stack]
        return induced_lcp


def _range_min_query(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each half-open range, using a sparse table."""
    level = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = row = values
    for height in range(1, len(table)):
        half = 1 << height - 1
        row = np.minimum(row[:-half], row[half:], out=table[height, : len(row) - half])
    base, flat = level * len(values), table.ravel()
    return np.minimum(flat[base + starts], flat[base + stops - (1 << level)])


def _before(block: slice) -> slice:
    return slice(block.start - 1, block.stop - 1)
