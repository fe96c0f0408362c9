"""Fuzzy matching of words against a lexicon.

Each word is compiled to a bit-parallel Levenshtein automaton with one bitmask per edit count. Bit
``j`` is set if the characters read so far can be edited into the word's first ``j`` characters. The
automata for a batch of words traverse the lexicon's trie together, and a branch is pruned once its
automaton has no active states.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabflow.functions.vectorized import expand_ranges
from cabflow.llm.batches import sizes_to_offsets, flatten_to_bytes
from cabflow.llm.words import is_unspaced

# A term with this suffix is an exact prefix match: no edits are allowed.
WILDCARD = "*"

# A bitmask needs one bit per character of the longest word that can still match a term.
MAX_TERM_LETTERS = 28

NO_MATCH = 127

_WORD_BATCH_SIZE = 4096

# Terms learned from a script without spaces are truncated to this many characters.
_RUN_LETTERS = 8


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms get less to limit false positives."""
    return 0 if term.endswith(WILDCARD) else (len(term) >= 5) + (len(term) >= 9)


class Lexicon:
    """A trie of terms, with an allowlist of similar ``harmless`` words that never match.

    ``inflections`` are the full word forms of a stem, and are fuzzy-matched like any other term.
    Terms in a script without spaces match as prefixes, and ``run_letters`` characters are enough
    to contain any such term.
    """

    def __init__(
        self,
        terms: Iterable[str],
        harmless: Iterable[str] = (),
        inflections: Iterable[str] = (),
    ) -> None:
        self.terms = sorted(set(terms))
        self.harmless = frozenset(harmless)
        self.inflections = sorted(set(inflections).difference(self.terms))
        entries = self.terms + self.inflections
        literals = [term.removesuffix(WILDCARD) for term in entries]
        if not all(0 < len(literal) <= MAX_TERM_LETTERS for literal in literals):
            raise ValueError(f"A term must have 1 to {MAX_TERM_LETTERS} letters")
        self.run_letters = max([_RUN_LETTERS, *map(len, filter(is_unspaced, literals))])
        prefixes = {
            literal[:n] for literal in literals for n in range(1, len(literal) + 1)
        }
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]]
        self._first_child = np.searchsorted(parents, np.arange(len(prefixes) + 1)) + 1
        last_letters = [0, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        alphabet, self._letter = np.unique(last_letters, return_inverse=True)
        self._letter_of = np.zeros(alphabet[-1] + 2, np.int32)
        self._letter_of[alphabet] = np.arange(len(alphabet))

        self._stem = np.zeros(len(prefixes), bool)
        self._accepts = np.full(len(prefixes), -1)
        self._budget = np.zeros(len(prefixes), np.int8)
        for term, literal in zip(entries, literals):
            path = [node_by_prefix[literal[:n]] for n in range(len(literal) + 1)]
            self._stem[path[-1]] |= term != literal or is_unspaced(term)
            self._accepts[path[-1]] = max(
                self._accepts[path[-1]], max_edit_distance(term)
            )
            self._budget[path] = np.maximum(self._budget[path], max_edit_distance(term))

    def edits(self, words: pa.Array) -> np.ndarray:
        """Return each word's edit distance to the closest matching term, or :data:`NO_MATCH`."""
        batch_starts = range(0, len(words), _WORD_BATCH_SIZE)
        batch_distances = [
            self._intersect(words[start : start + _WORD_BATCH_SIZE])
            for start in batch_starts
        ]
        distances = np.concatenate([np.zeros(0, np.int8), *batch_distances])
        matches = np.flatnonzero(distances != NO_MATCH)
        is_allowlisted = [
            word in self.harmless for word in words.take(matches).to_pylist()
        ]
        distances[matches[is_allowlisted]] = NO_MATCH
        return distances

    def _intersect(self, words: pa.Array) -> np.ndarray:
        letter_masks, accept_masks = self._masks(words)
        min_distances = np.full(len(words), NO_MATCH, np.int8)
        word_idx, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << n) - 1, np.uint32)
            for n in range(self._budget[0] + 1)
        ]
        while len(word_idx):
            parent, node = expand_ranges(
                self._first_child[node], self._first_child[node + 1]
            )
            word_idx = word_idx[parent]
            states = _advance_states(
                [s[parent] for s in states], letter_masks[word_idx, self._letter[node]]
            )
            active = np.flatnonzero(
                sum(state == 0 for state in states) <= self._budget[node]
            )
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [state[active] for state in states],
            )

            min_distances[word_idx[self._stem[node] & (states[0] != 0)]] = 0
            terminals = np.flatnonzero(self._accepts[node] >= 0)
            distances = sum(
                state[terminals] & accept_masks[word_idx[terminals]] == 0
                for state in states
            )
            is_match = distances <= self._accepts[node[terminals]]
            np.minimum.at(
                min_distances,
                word_idx[terminals[is_match]],
                distances[is_match].astype(np.int8),
            )
        return min_distances

    def _masks(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's position bitmask per trie letter, and its accepting-state bit."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        text = flatten_to_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        word_idx, char_idx = expand_ranges(
            np.zeros_like(lengths), np.minimum(lengths, 31)
        )
        letters = self._letter_of.take(
            code_points[sizes_to_offsets(lengths)[word_idx] + char_idx], mode="clip"
        )
        letter_masks = np.zeros((len(words), self._letter.max() + 1), np.uint32)
        np.add.at(
            letter_masks.ravel(),
            word_idx * letter_masks.shape[1] + letters,
            (2 << char_idx).astype(np.uint32),
        )
        return letter_masks, (1 << np.minimum(lengths, 32)).astype(np.uint32)


def _advance_states(
    states: list[np.ndarray], letter_masks: np.ndarray
) -> list[np.ndarray]:
    """Consume one letter via a match, or via an insertion, substitution or deletion at one edit."""
    next_states = [states[0] << 1 & letter_masks]
    for lower_state, state in zip(states, states[1:]):
        next_states.append(
            state << 1 & letter_masks
            | lower_state
            | (lower_state | next_states[-1]) << 1
        )
    return next_states
