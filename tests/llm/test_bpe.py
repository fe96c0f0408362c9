"""Tests for the BPE transducer, checked against tiktoken, and for streaming decoding."""

import base64
import hashlib
import sys
import time
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import queries
from cabflow.llm.batches import to_list_array, flatten_to_bytes
from cabflow.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents
from cabflow.llm.transducer import Transducer
from cabflow.llm.vocabularies import resolve_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    random_text,
    write_table,
)

ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"


@cache
def ranks_of(name: str) -> dict[bytes, int]:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def codecs(name: str) -> tuple[ByteBpe, tiktoken.Encoding]:
    ranks = ranks_of(name)
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(resolve_tokenizer_path(name)), reference


@pytest.mark.parametrize("name", [ENGLISH, MULTILINGUAL])
@settings(deadline=None)
@given(st.lists(st.text() | st.text("aabenst' \n=-0é")))
def test_token_ids_match_tiktoken(name, texts):
    bpe, reference = codecs(name)
    encoded = bpe.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert bpe.decode(encoded).to_pylist() == texts


def test_pretokenization_matches_tiktoken_across_code_points(tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)}
    pairs = [
        prefix + bytes([byte]) for prefix in (b"a", b"1", b"!") for byte in range(256)
    ]
    ranks |= {pair: 256 + rank for rank, pair in enumerate(pairs)}
    path = tmp_path / "ranks"
    path.write_bytes(
        b"\n".join(b"%s %d" % (base64.b64encode(t), r) for t, r in ranks.items())
    )
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    texts = [
        "".join(f"{prefix}{chr(code)}\n" for code in code_points) for prefix in "a1!"
    ]
    actual = ByteBpe(str(path)).encode(pa.array(texts))
    assert actual.equals(pa.array(map(reference.encode_ordinary, texts), actual.type))


def test_lookahead_is_bounded_and_cache_eviction_preserves_output():
    transducer = Transducer(ranks_of(ENGLISH), max_arcs=50)
    reference = codecs(ENGLISH)[1]
    for piece in ["a" * 3001, "=" * 3001, random_text(1, 500).replace(" ", ""), "the"]:
        ids = to_list_array(*transducer.run(*flatten_to_bytes(pa.array([piece]))))
        assert ids.to_pylist() == [reference.encode_ordinary(piece)]
        assert transducer.lookahead < 300


def test_encodes_megabyte_word_among_short_words_within_time_limit():
    bpe, reference = codecs(ENGLISH)
    texts = [random_text(1, 500), random_text(2, 160_000).replace(" ", "")]
    start_time = time.process_time()
    encoded = bpe.encode(pa.array(texts))
    assert time.process_time() - start_time < 10
    assert encoded.to_pylist() == [reference.encode_ordinary(text) for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=2) | st.text(max_size=2).map(str.encode)).map(b"".join)
)
def test_streaming_decode_matches_batch_decode(data):
    decoder = codecs(ENGLISH)[0].stream_decoder()
    chunks = [decoder.feed([ranks_of(ENGLISH)[bytes([byte])]]) for byte in data]
    assert "".join(chunks) + decoder.finish() == data.decode(errors="replace")


def test_stream_decoder_buffers_incomplete_characters():
    decoder = codecs(ENGLISH)[0].stream_decoder()
    ids = [ranks_of(ENGLISH)[bytes([byte])] for byte in "a🙂é".encode()]
    assert [decoder.feed([token_id]) for token_id in ids] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]
    with pytest.raises(IndexError):
        decoder.feed([60_000])


def test_round_trip_digests_for_edge_case_rows(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(1, random_text(1, 200_000)), (2, "<|endoftext|>")]
    expected = []
    for doc_id, text in rows:
        ids = codecs(ENGLISH)[1].encode_ordinary(text or "")
        digests = (
            hashlib.sha256(t.encode()) for t in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    result = queries.bpe_round_trip(
        spark, write_table(documents(spark, rows), tmp_path)
    )
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_dataframes_round_trip_without_shuffle(spark):
    bpe = codecs(ENGLISH)[0]
    encoded = encode_documents(documents(spark, EDGE_CASE_ROWS), bpe)
    decoded = decode_documents(encoded.union(spark.sql("SELECT 1, NULL")), bpe)
    assert "Exchange" not in get_physical_plan(decoded)
    expected = [(1, ""), *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)]
    assert sort_rows(decoded.collect()) == sort_rows(expected)
