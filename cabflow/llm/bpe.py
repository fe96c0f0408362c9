"""Byte-level BPE with a finite-state transducer for encoding and a streaming decoder.

Both run without a shuffle and match the output of ``tiktoken`` without special tokens. A null text
encodes to no ids, and null ids decode to an empty string.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cabflow.functions.vectorized import Records
from cabflow.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    distinct,
    concat_lists,
    map_slices,
    flatten_to_bytes,
    share,
)
from cabflow.llm.rows import valid_utf8_text
from cabflow.llm.transducer import Transducer

# GPT-2 pre-tokenization pattern. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, which tiktoken still treats as unassigned.
_RECENT_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

# Well-formed UTF-8 per the Unicode Standard, as (state, lowest byte, highest byte, next state).
# States 0 to 3 expect that many more bytes; states 4 to 7 expect a restricted second byte.
_UTF8_RANGES = [
    (0, 0x00, 0x7F, 0),
    (0, 0xC2, 0xDF, 1),
    (0, 0xE0, 0xE0, 4),
    (0, 0xE1, 0xEC, 2),
    (0, 0xED, 0xED, 5),
    (0, 0xEE, 0xEF, 2),
    (0, 0xF0, 0xF0, 6),
    (0, 0xF1, 0xF3, 3),
    (0, 0xF4, 0xF4, 7),
    (1, 0x80, 0xBF, 0),
    (2, 0x80, 0xBF, 1),
    (3, 0x80, 0xBF, 2),
    (4, 0xA0, 0xBF, 1),
    (5, 0x80, 0x9F, 1),
    (6, 0x90, 0xBF, 2),
    (7, 0x80, 0x8F, 2),
]
_UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, low, high, next_state in _UTF8_RANGES
    for byte in range(low, high + 1)
}

_IDS_PER_FEED = 8192


class StreamDecoder:
    """Incremental token decoder that buffers a partial character until it is complete.

    Invalid UTF-8 is replaced with U+FFFD, exactly as if all ids had been decoded at once.
    """

    def __init__(self, tokens: pa.BinaryArray) -> None:
        self._tokens, self._held = tokens, b""

    def feed(self, ids: Sequence[int] | pa.Array) -> str:
        """Decode ids and return the newly completed text. Raise on a null or unknown id."""
        token_bytes = self._tokens.take(pa.array(ids, pa.int32()))
        if token_bytes.null_count:
            raise IndexError("An id is null or has no token")
        data = self._held + flatten_to_bytes(token_bytes)[0].tobytes()
        # A partial character has at most three bytes, so only the last three need to be scanned.
        state, char_start = 0, len(data)
        for pos in range(max(len(data) - 3, 0), len(data)):
            if not state or (state, data[pos]) not in _UTF8_TRANSITIONS:
                state, char_start = 0, pos
            state = _UTF8_TRANSITIONS.get((state, data[pos]), 0)
        complete_len = char_start if state else len(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


class ByteBpe:
    """BPE tokenizer loaded from a ``.tiktoken`` file with a Base64 token and its rank per line."""

    def __init__(self, ranks_file: str, pattern: str = SPLIT_PATTERN) -> None:
        lines = map(
            bytes.split, filter(None, Path(ranks_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._splitter = regex.compile(pattern)
        self._transducer = Transducer(ranks)
        ranges = (
            "-".join(chr(int(n, 16)) for n in part.split("-"))
            for part in _RECENT_UNICODE_RANGES
        )
        self._recent = f"[{''.join(ranges)}]"

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pieces are deduplicated so each is transduced once."""
        has_recent = pc.match_substring_regex(texts, self._recent)
        matches = list(map(self._split, texts.to_pylist(), has_recent.to_pylist()))
        offsets = sizes_to_offsets(np.fromiter(map(len, matches), np.int64))
        pieces, indices = distinct(pa.array(chain.from_iterable(matches), pa.string()))
        return concat_lists(
            to_list_array(*self._transducer.run(*flatten_to_bytes(pieces))).take(
                indices
            ),
            offsets,
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        decoder, texts = self.stream_decoder(), []
        for row in encoded:
            ids = row.values or []
            starts = range(0, len(ids), _IDS_PER_FEED)
            chunks = [
                decoder.feed(ids[start : start + _IDS_PER_FEED]) for start in starts
            ]
            texts.append("".join(chunks) + decoder.finish())
        return pa.array(texts, pa.string())

    def stream_decoder(self) -> StreamDecoder:
        """Create an incremental decoder for this vocabulary."""
        return StreamDecoder(self._tokens)

    def _split(self, text: str, has_recent: bool) -> list[str]:
        if not has_recent:
            return self._splitter.findall(text, concurrent=False)
        masked = regex.sub(self._recent, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._splitter.finditer(masked)
        ]


def encode_documents(
    docs_df: DataFrame, bpe: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``ids``, plus ``decoded`` if ``round_trip`` is set."""
    bpe_broadcast = share(docs_df.sparkSession, bpe)

    def encode_batch(batch: pa.RecordBatch) -> Records:
        ids = bpe_broadcast.value.encode(batch["text"])
        return {"ids": ids} | (
            {"decoded": bpe_broadcast.value.decode(ids)} if round_trip else {}
        )

    fields = {"ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})
    texts_df = docs_df.select("doc_id", valid_utf8_text())
    return map_slices(texts_df, ["doc_id"], encode_batch, fields, limit=1 << 20)


def decode_documents(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``."""
    bpe_broadcast = share(encoded_df.sparkSession, bpe)

    def decode_batch(batch: pa.RecordBatch) -> Records:
        return {"text": bpe_broadcast.value.decode(batch["ids"])}

    ids_df = encoded_df.select("doc_id", "ids")
    return map_slices(
        ids_df,
        ["doc_id"],
        decode_batch,
        {"text": "string"},
        sized_by="ids",
        limit=1 << 20,
    )
