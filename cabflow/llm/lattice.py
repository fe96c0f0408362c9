"""Subword segmentation lattices and the forward-backward algorithm over them.

A word is encoded as a leading space followed by its UTF-8 bytes. Every single byte is a vocabulary
piece, so each word has at least one segmentation. Computation is in log space and vectorized over
all words in a slice, one byte position at a time. The rare very long word is finished in a scalar
loop over its remaining arcs.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from cabflow.llm.batches import (
    slice_by_size,
    value_lengths,
    offsets_to_parent_indices,
    flatten_to_bytes,
)

_LATTICE_BYTES = 1 << 15

# Past this byte offset in a word, there are too few arcs per position for vectorization to pay off.
_COMMON_DEPTH = 256


@dataclass(frozen=True)
class SubwordVocabulary:
    """Subword pieces and their natural log-probabilities."""

    pieces: list[bytes]
    scores: np.ndarray

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> SubwordVocabulary:
        """Load the pieces of a SentencePiece model that can occur in an ASCII-lowercased word.

        Unigram models store log-probabilities. If the model stores ranks instead, as BPE models do,
        they are converted using Zipf's law. Single bytes get the lowest probability of any piece.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        raw_scores = np.array([model.get_score(i) for i in ids])
        is_ranked = (raw_scores == raw_scores.round()).all()
        weights = (
            1 / (1 + np.minimum(-raw_scores, len(ids)))
            if is_ranked
            else np.exp(raw_scores)
        )
        piece_weights = Counter({bytes([byte]): weights.min() for byte in range(256)})
        for piece_id, weight in zip(ids, weights):
            piece = model.id_to_piece(piece_id).replace("▁", " ").encode()
            if piece == piece.lower() and b" " not in piece[1:]:
                piece_weights[piece] += weight
        return cls(
            list(piece_weights),
            np.log(np.array(list(piece_weights.values())) / piece_weights.total()),
        )


class Segmenter:
    """Computes word probabilities and expected piece counts over all subword segmentations."""

    def __init__(self, subwords: SubwordVocabulary) -> None:
        self._subwords = subwords
        self._trie: tuple[np.ndarray, np.ndarray] | None = None

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log-probability, marginalized over its segmentations."""
        slices = slice_by_size(value_lengths(words) + 1, _LATTICE_BYTES)
        lattices = (self._lattice(words[word_slice]) for word_slice in slices)
        return np.concatenate(
            [[], *(lattice.forward()[lattice.last] for lattice in lattices)]
        )

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``counts``."""
        expected = np.zeros(len(self._subwords.pieces))
        for word_slice in slice_by_size(value_lengths(words) + 1, _LATTICE_BYTES):
            lattice = self._lattice(words[word_slice])
            alpha = lattice.forward()
            beta = lattice.backward()
            alpha += (np.log(counts[word_slice]) - alpha[lattice.last])[lattice.word]
            arc_counts = np.exp(
                alpha[lattice.source] + lattice.score + beta[lattice.target]
            )
            expected += np.bincount(lattice.piece, arc_counts, len(expected))
        return expected

    def _lattice(self, words: pa.Array) -> _Lattice:
        children, piece_ids = self._trie = self._trie or _build_trie(
            self._subwords.pieces
        )
        data, offsets = flatten_to_bytes(words)
        # No piece has an inner space, so trie traversal stops at each word boundary.
        data = np.insert(data, offsets, ord(" "))
        offsets = offsets + np.arange(len(offsets))
        start = np.arange(offsets[-1])
        node = np.zeros(offsets[-1], np.int64)
        length = 0
        arcs = []
        while len(start):
            node = children[node * 256 + data[start + length]].astype(np.int64)
            length = length + 1
            start, node = start[node > 0], node[node > 0]
            matches = np.flatnonzero(piece_ids[node] >= 0)
            arcs.append(
                (start[matches], start[matches] + length, piece_ids[node[matches]])
            )
        start, stop, piece = map(np.concatenate, zip(*arcs))
        word_idx = offsets_to_parent_indices(offsets)[start]
        node_offsets = offsets + np.arange(len(offsets))
        score = self._subwords.scores[piece]
        first = node_offsets[:-1]
        last = node_offsets[1:] - 1
        return _Lattice(
            start + word_idx,
            stop + word_idx,
            piece,
            score,
            offsets_to_parent_indices(node_offsets),
            first,
            last,
        )


@dataclass(frozen=True)
class _Lattice:
    """Scored arcs, each node's ``word`` index, and each word's ``first`` and ``last`` node."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    word: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def forward(self) -> np.ndarray:
        """Return the total log-probability of all paths from the word's start to each node."""
        return self._sum_paths(self.source, self.target, self.first)

    def backward(self) -> np.ndarray:
        """Return the total log-probability of all paths from each node to the word's end."""
        return self._sum_paths(self.target, self.source, self.last)

    def _sum_paths(
        self, tails: np.ndarray, heads: np.ndarray, origin: np.ndarray
    ) -> np.ndarray:
        depth = abs(np.arange(len(self.word)) - origin[self.word])
        depth = depth.astype(np.min_scalar_type(depth.max()))[heads]
        order = np.argsort(depth, kind="stable")
        log_probs = np.full(len(self.word), -np.inf)
        exp_sums = np.zeros(len(self.word))
        log_probs[origin] = 0
        depth_offsets = np.cumsum(np.bincount(depth)[: _COMMON_DEPTH + 1]).tolist()
        for start, stop in pairwise(depth_offsets):
            arcs = order[start:stop]
            targets = heads[arcs]
            path_scores = log_probs[tails[arcs]] + self.score[arcs]
            np.maximum.at(log_probs, targets, path_scores)
            max_scores = log_probs[targets]
            np.add.at(exp_sums, targets, np.exp(path_scores - max_scores))
            log_probs[targets] = max_scores + np.log(exp_sums[targets])

        log_probs_view = memoryview(log_probs)
        deep_arcs = order[depth_offsets[-1] :]
        for tail, head, score in zip(
            *(memoryview(arr[deep_arcs]) for arr in (tails, heads, self.score))
        ):
            current = log_probs_view[head]
            path_score = log_probs_view[tail] + score
            log_probs_view[head] = max(current, path_score) + math.log1p(
                math.exp(-abs(current - path_score))
            )
        return log_probs


def _build_trie(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the child for each (node, byte), or 0, and the piece ID ending at each node, or -1."""
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
    )
    node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
    children = np.zeros(256 * len(prefixes), np.min_scalar_type(len(prefixes)))
    children[
        [node_by_prefix[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
    ] = np.arange(1, len(prefixes))
    piece_ids = np.full(len(prefixes), -1)
    piece_ids[[node_by_prefix[piece] for piece in pieces]] = np.arange(len(pieces))
    return children, piece_ids
