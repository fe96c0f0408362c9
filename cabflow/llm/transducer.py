"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair of tokens is the
encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This
gives a nondeterministic transducer that guesses where the current token starts and validates it
against the previous token. A deterministic state represents all remaining candidates. Reading a
byte emits the tokens they all share, so a state is identified by its pending bytes. The maximum
number of pending bytes depends on the merges, not on the input.

Only the states and arcs reached by the input are built.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

import numpy as np

from cabflow.functions.vectorized import expand_ranges
from cabflow.llm.batches import sizes_to_offsets

# Sentinel appended after the last byte of a piece. It flushes all pending bytes.
END_SYMBOL = 256

_NUM_SYMBOLS = 257
_INFINITY = 1 << 62

# At or below this many pieces, NumPy's per-step overhead makes a plain Python loop faster.
_SMALL_BATCH_PIECES = 16


class Transducer:
    """Encodes text pieces to token ids, equivalent to applying BPE merges in ascending rank order.

    The cache is reset once it exceeds ``max_arcs`` arcs, which costs time but does not affect output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 1_500_000) -> None:
        self._ranks = dict(ranks)
        self._max_arcs = max_arcs
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token")
        if any(len(token) > 255 or len(self._merge(token)) > 1 for token in ranks):
            raise ValueError(
                "Every token must be the merge of its own, at most 255, bytes"
            )
        self._unfinished = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._forget()

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._states)) // 2

    def run(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces concatenated in ``data``, returning token ids and per-piece offsets.

        All pieces advance in lockstep, one symbol at a time. The longest few finish sequentially.
        """
        if len(self._arcs) > self._max_arcs:
            self._forget()
        symbols = np.insert(data.astype(np.int32), offsets[1:], END_SYMBOL)
        offsets = offsets + np.arange(len(offsets))
        out_start, out_stop = np.empty((2, len(symbols)), np.int32)
        pos = offsets[:-1]
        states = np.zeros(len(offsets) - 1, np.int64)
        while len(pos) > _SMALL_BATCH_PIECES:
            states, out_start[pos], out_stop[pos] = self._follow(
                states * _NUM_SYMBOLS + symbols[pos]
            ).T
            is_active = symbols[pos] != END_SYMBOL
            pos = pos[is_active] + 1
            states = states[is_active].astype(np.int64)
        for start, state in zip(pos.tolist(), states.tolist()):
            tail = slice(start, offsets[np.searchsorted(offsets, start, "right")])
            _, out_start[tail], out_stop[tail] = self._follow(
                self._walk(state, symbols[tail])
            ).T
        emitting = np.flatnonzero(out_stop > out_start)
        ids = self._output[expand_ranges(out_start[emitting], out_stop[emitting])[1]]
        return ids, sizes_to_offsets(out_stop - out_start)[offsets]

    def _forget(self) -> None:
        # A state is encoded as its pending bytes, followed by the size of the token ending at each.
        self._states, self._number_of = [b""], {b"": 0}
        self._arcs, self._pairs = _ArcTable(), {}
        self._output, self._output_size = np.empty(1024, np.int32), 0

    def _walk(self, state: int, symbols: np.ndarray) -> np.ndarray:
        """Return the keys of the arcs traversed when reading ``symbols`` from ``state``."""
        keys = np.empty(len(symbols), np.int64)
        targets = {}
        for i, symbol in enumerate(memoryview(symbols)):
            keys[i] = key = state * _NUM_SYMBOLS + symbol
            if key not in targets:
                targets[key] = self._step(state, symbol)[0]
            state = targets[key]
        return keys

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        """Return each arc's target state and output range, building any arcs not yet cached."""
        arcs, is_cached = self._arcs.get(keys)
        if not is_cached.all():
            new_keys, inverse = np.unique(keys[~is_cached], return_inverse=True)
            targets, outputs = zip(
                *(self._step(*divmod(key, _NUM_SYMBOLS)) for key in new_keys.tolist())
            )
            offsets = self._output_size + sizes_to_offsets(
                np.fromiter(map(len, outputs), np.int64)
            )
            if offsets[-1] > len(self._output):
                self._output = np.resize(self._output, 2 * offsets[-1])
            self._output[offsets[0] : offsets[-1]], self._output_size = (
                list(chain(*outputs)),
                offsets[-1],
            )
            new_arcs = np.column_stack([targets, offsets[:-1], offsets[1:]])
            self._arcs.add(new_keys, new_arcs)
            arcs[~is_cached] = new_arcs[inverse]
        return arcs

    def _step(self, state_id: int, symbol: int) -> tuple[int, list[int]]:
        """Return the next state for a symbol and the token ids emitted by that transition."""
        state = self._states[state_id]
        pending, sizes = state[: len(state) // 2], state[len(state) // 2 :]
        emit_end = len(pending)
        if symbol != END_SYMBOL:
            pending += bytes([symbol])
            sizes += bytes([self._last_token_size(pending, sizes)])
            candidates = {
                i for i in range(len(pending) + 1) if pending[i:] in self._unfinished
            }
            while len(candidates) > 1:
                candidates.remove(latest := max(candidates))
                candidates.add(latest - sizes[latest - 1])
            emit_end = candidates.pop()

        state = pending[emit_end:] + sizes[emit_end:]
        target = self._number_of.setdefault(state, len(self._states))
        if target == len(self._states):
            self._states.append(state)
        ids = []
        while emit_end:
            ids.append(self._ranks[pending[emit_end - sizes[emit_end - 1] : emit_end]])
            emit_end -= sizes[emit_end - 1]
        return target, ids[::-1]

    def _last_token_size(self, pending: bytes, sizes: bytes) -> int:
        """Return the size of the token that ends at the new byte.

        Exactly one such token is compatible with the preceding encoding.
        """
        if pending in self._ranks:
            return len(pending)
        for i in range(1, len(pending) - 1):
            if pending[i:] in self._ranks:
                pair = pending[i - sizes[i - 1] :]
                if pair not in self._pairs:
                    parts = self._merge(pair)
                    self._pairs[pair] = len(parts[0]) if len(parts) == 2 else 0
                if self._pairs[pair] == sizes[i - 1]:
                    return len(pending) - i
        return 1

    def _merge(self, data: bytes) -> list[bytes]:
        """Apply the naive BPE merge algorithm to the bytes of one or two tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        get_rank = self._ranks.get
        while len(parts) > 1:
            ranks = [get_rank(a + b, _INFINITY) for a, b in zip(parts, parts[1:])]
            if (min_rank := min(ranks)) == _INFINITY:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


class _ArcTable:
    """An open-addressing hash table from keys to three integers, with vectorized get and add."""

    def __init__(self, bits: int = 10) -> None:
        self._bits, self._size = bits, 0
        self._keys = np.full(1 << bits, -1)
        self._values = np.empty((1 << bits, 3), np.int32)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for ``keys`` and a mask of the keys that were found."""
        slots = self._slots(keys)
        return self._values.take(slots, axis=0), self._keys[slots] == keys

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. The keys must be distinct and not already in the table."""
        if (min_capacity := (self._size + len(keys)) * 4 // 3) >= len(self._keys):
            occupied = self._keys >= 0
            keys = np.append(self._keys[occupied], keys)
            values = np.vstack([self._values[occupied], values])
            self.__init__(min_capacity.bit_length())
        self._size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence."""
        mask = len(self._keys) - 1
        slots = keys * 0x2545F4914F6CDD1D >> 64 - self._bits & mask
        probing, stride = np.arange(len(keys)), 0
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            stride = stride + 1
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
            slots[probing] = slots[probing] + stride & mask
        return slots
