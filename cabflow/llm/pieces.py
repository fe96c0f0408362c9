"""Tokenise documents with the ``tokenizers`` library and split them to fit the sequence length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cabflow.functions.vectorized import Records, expand_ranges
from cabflow.llm.batches import (
    to_list_array,
    slice_by_size,
    sizes_to_offsets,
    iter_byte_ranges,
    distinct,
    from_bytes,
    concat_lists,
    value_lengths,
    map_slices,
    flatten_to_bytes,
    share,
    split_words,
)
from cabflow.llm.rows import valid_utf8_text

_PROBE_TEXT = "It's  Two\tlines,\n42 Words... And more. "
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word and calls the library only on cache misses.

    Caching requires a tokenizer that uses an end-of-word suffix, ignores case and whitespace, and
    splits off punctuation. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str, cached_words: int = 2_000_000) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cached_words = cached_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array(
            [bool(suffix and token.endswith(suffix)) for token in tokens]
        )
        probe = pa.array([_PROBE_TEXT])
        per_word_ids = self._ask(_normalize_words(probe)[0]).flatten()
        self._by_word = bool(suffix) and per_word_ids.equals(self._ask(probe).flatten())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self._by_word:
            return self._ask(texts)
        words, offsets = _normalize_words(texts)
        unique_words, inverse = distinct(words)
        return concat_lists(self._look_up(unique_words).take(inverse), offsets)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cache_to_word = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_index = np.full(len(words) + 1, -1)
        cache_index[cache_to_word] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_index[:-1] < 0)
        is_alpha = pc.utf8_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False)
        encoded = [
            *self._ask_joined(words.take(misses[is_alpha])),
            self._ask(words.take(misses[~is_alpha])),
        ]
        misses = np.append(misses[is_alpha], misses[~is_alpha])
        ids = pa.concat_arrays([self._ids, *encoded])
        cache_index[misses] = len(self._words) + np.arange(len(misses))
        if len(ids) <= self._cached_words:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_index[:-1])

    def _ask_joined(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode alphabetic words in space-joined chunks, which is much faster than one by one."""
        for chunk in slice_by_size(value_lengths(words), 1 << 11):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [" ".join(words[chunk].to_numpy(zero_copy_only=False))],
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, np.int32)
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            is_aligned = len(word_ends) == chunk.stop - chunk.start
            yield (
                to_list_array(ids, np.append(0, word_ends))
                if is_aligned
                else self._ask(words[chunk])
            )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in slice_by_size(value_lengths(texts) + 1, 1 << 11):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)


def _normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, lowercasing initial capitals and detaching trailing commas and periods.

    Only ASCII letters adjacent to ASCII are affected, as Unicode normalisation does not alter them.
    """
    data, offsets = flatten_to_bytes(texts)
    data = data.copy()
    capitals = np.flatnonzero(data[1:-1] - ord("A") < 26) + 1
    data[capitals[(data[capitals - 1] <= ord(" ")) & (data[capitals + 1] < 128)]] += 32
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    punctuation = punctuation[data[punctuation - 1] - ord("a") < 26]
    spaced = np.insert(data, punctuation, ord(" ")).tobytes()
    return split_words(
        from_bytes(spaced, offsets + np.searchsorted(punctuation, offsets), pa.string())
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split the result into pieces of ``max_tokens``.

    The last piece may be shorter. A null or empty text yields one piece with only the end token.

    Returns:
        ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``,
        ``ids_crc32`` over the ids as little-endian 32-bit words, and ``ids`` if ``with_ids`` is set.
    """
    tokenizer = share(docs.sparkSession, CachingTokenizer(tokenizer_path))

    def tokenize_batch(batch: pa.RecordBatch) -> Records:
        # Each task has one core, so the library's thread pool would only add contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoded = tokenizer.value.encode(batch["text"])
        token_counts = value_lengths(encoded)
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id)
        row_index, piece_index = expand_ranges(
            np.zeros_like(token_counts), token_counts // max_tokens + 1
        )
        lengths = np.minimum(
            token_counts[row_index] + 1 - piece_index * max_tokens, max_tokens
        )
        offsets = sizes_to_offsets(lengths)
        piece_bytes = iter_byte_ranges(
            ids.astype("<u4"), 4 * offsets[:-1], 4 * offsets[1:]
        )
        return {
            "owner": row_index,
            "piece": piece_index,
            "start": piece_index * max_tokens,
            "length": lengths,
            "ids_crc32": np.fromiter(map(zlib.crc32, piece_bytes), np.int64),
            "ids": to_list_array(ids, offsets),
        }

    fields = {
        "piece": "int",
        "start": "bigint",
        "length": "bigint",
        "ids_crc32": "bigint",
    }
    fields |= {"ids": "array<int>"} if with_ids else {}
    return map_slices(
        docs.select("doc_id", valid_utf8_text()),
        ["doc_id"],
        tokenize_batch,
        fields,
        limit=6 << 20,
    )
