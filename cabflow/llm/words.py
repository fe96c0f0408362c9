"""Tokenize text in any script into words for lexicon lookup.

Most words are delimited by whitespace or simple separators and stripped of leading and trailing
punctuation. A *compound* is a token that still contains non-alphanumeric characters. It is emitted
both whole, to match ``id!ot``, and as subwords, to match ``idiot!go``. In scripts written without
spaces, a word may start at any position, so every character of such a run starts a token.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cabflow.functions.vectorized import expand_ranges
from cabflow.llm.batches import (
    sizes_to_offsets,
    distinct,
    from_bytes,
    offsets_to_parent_indices,
    flatten_to_bytes,
    split_words,
)

# Scripts written without spaces, plus the Japanese prolonged sound mark.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}ー"
)
_WORD_CHARS = r"\p{L}\p{N}\p{M}"

# Java regular expressions require the "Is" prefix on script names.
UNSPACED_PREFIX_PATTERN = f"^[{_UNSPACED_SCRIPTS}]".replace("{", "{Is")

# Quotation marks. Apostrophes are treated as quotes only at word boundaries.
OPENING_QUOTES = "\"'“‘„«»「"
CLOSING_QUOTES = "\"'”’“«»」"

_SEPARATORS = b",;:.?/|()[]{}<>-_=+"
_TRIM_CHARS = string.punctuation + "“”‘’„«»「」¿¡…"

_SUBWORD_PATTERN = (
    rf"((?:(?!(?<=[{_WORD_CHARS}])')[{OPENING_QUOTES}])?)"
    rf"(?:([{_UNSPACED_SCRIPTS}]++)|((?:(?![{_UNSPACED_SCRIPTS}])[{_WORD_CHARS}])++))"
    rf"((?:[”」]|[{CLOSING_QUOTES}](?![{_WORD_CHARS}]))?)"
)


def is_unspaced(word: str) -> bool:
    """Return whether a word starts with a character from a script written without spaces."""
    return bool(regex.match(UNSPACED_PREFIX_PATTERN, word))


class EncodedWords(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``index`` maps each token to its raw text in ``written`` and its normalized form in ``forms``.
    """

    written: pa.Array
    forms: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, run_letters: int) -> EncodedWords:
        """Tokenize texts. Tokens in an unspaced run span up to ``run_letters`` characters."""
        data, offsets = flatten_to_bytes(texts)
        spaced = data.tobytes().translate(
            bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
        )
        words, offsets = split_words(from_bytes(spaced, offsets, pa.string()))
        raw_words, index = distinct(words)
        normalized = _normalize_words(raw_words)
        is_compound = pc.match_substring_regex(
            normalized, f"[^{_WORD_CHARS}]|[{_UNSPACED_SCRIPTS}]"
        )
        compounds = np.flatnonzero(is_compound.to_numpy(zero_copy_only=False))
        if not len(compounds):
            return cls(raw_words, normalized, index, offsets)

        splits = [
            _split_compound(word, run_letters)
            for word in raw_words.take(compounds).to_pylist()
        ]
        subwords = pa.array([part for parts in splits for part in parts], pa.string())
        starts = np.arange(len(raw_words))
        sizes = np.ones(len(raw_words), np.int64)
        sizes[compounds] = list(map(len, splits))
        starts[compounds] = len(raw_words) + sizes_to_offsets(sizes[compounds])[:-1]
        starts, sizes = starts[index], sizes[index]
        return cls(
            pa.concat_arrays([raw_words, subwords]),
            pa.concat_arrays([normalized, _normalize_words(subwords)]),
            expand_ranges(starts, starts + sizes)[1],
            sizes_to_offsets(sizes)[offsets],
        )

    def where(self, mask: pa.Array) -> np.ndarray:
        """Return the positions of tokens whose ``written`` entry is selected by ``mask``."""
        return np.flatnonzero(mask.to_numpy(zero_copy_only=False)[self.index])

    def once_per_text(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct forms, and the form and text index of each unique form-text pair."""
        forms, form_indices = distinct(self.forms)
        pairs = np.sort(
            offsets_to_parent_indices(self.bounds) << 32 | form_indices[self.index]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return forms, pairs & 0xFFFFFFFF, pairs >> 32


def _normalize_words(raw_words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(raw_words, _TRIM_CHARS))


def _split_compound(compound: str, run_letters: int) -> list[str]:
    """Split a compound into words, keeping quotation marks on the word they open or close."""
    words = []
    for token in compound.split():
        matches, first_index = regex.findall(_SUBWORD_PATTERN, token), len(words)
        for opening, run, word, closing in matches:
            subwords = [run[i : i + run_letters] for i in range(len(run))] or [word]
            subwords[0] = opening + subwords[0]
            subwords[-1] += closing
            words += subwords
        if len(matches) != 1 and not any(run for _, run, _, _ in matches):
            words.insert(first_index + 1, token.strip(_TRIM_CHARS))
    return words
