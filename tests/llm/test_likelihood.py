"""Tests for lattice marginals and document scores, checked against exhaustive enumeration."""

import math
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import queries
from cabflow.llm.lattice import Segmenter, SubwordVocabulary
from cabflow.llm.likelihood import fit_language_model, score_documents
from cabflow.llm.vocabularies import resolve_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    split_words,
    write_table,
)

PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"aba",
    b"bb",
    b" abab",
    b"\xc3",
    b"\xa9",
    b"\xc3\xa9",
]
TOY_SUBWORDS = SubwordVocabulary(PIECES, np.log(np.linspace(0.01, 0.15, len(PIECES))))


def segmentations(data: bytes) -> list[list[int]]:
    prefixes = [(n, piece) for n, piece in enumerate(PIECES) if data.startswith(piece)]
    paths = [
        [n, *rest]
        for n, piece in prefixes
        for rest in segmentations(data[len(piece) :])
    ]
    return paths if data else [[]]


def log10_marginal(data: bytes, subwords: SubwordVocabulary) -> float:
    scores = dict(zip(subwords.pieces, subwords.scores))
    forward = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            pos for pos in range(max(end - 50, 0), end) if data[pos:end] in scores
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[pos] + scores[data[pos:end]] for pos in starts]
            )
        )
    return forward[-1] / math.log(10)


@settings(deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=8), max_size=5))
def test_lattice_marginals_match_enumeration(words):
    marginals = []
    piece_counts = np.zeros(len(PIECES))
    for count, word in enumerate(words, 1):
        paths = segmentations(f" {word}".encode())
        probs = np.array([np.exp(TOY_SUBWORDS.scores[path].sum()) for path in paths])
        marginals.append(probs.sum())
        for path, prob in zip(paths, probs):
            np.add.at(piece_counts, path, count * prob / probs.sum())
    words = pa.array(words, pa.string())
    segmenter = Segmenter(TOY_SUBWORDS)
    assert segmenter.log_probabilities(words) == pytest.approx(np.log(marginals))
    assert segmenter.expected_counts(words, np.arange(len(words)) + 1) == pytest.approx(
        piece_counts
    )


def test_scores_megabyte_word_in_full_within_time_limit():
    # No piece extends past an é, so each repetition scales the probability by the same factor.
    pattern = "ababbabé"
    segmenter = Segmenter(TOY_SUBWORDS)
    logp1, logp2 = (
        math.log(10) * log10_marginal(f" {pattern * n}".encode(), TOY_SUBWORDS)
        for n in (1, 2)
    )
    words = pa.array([pattern * 120_000, pattern])
    start_time = time.process_time()
    assert segmenter.log_probabilities(words) == pytest.approx(
        [logp1 + 119_999 * (logp2 - logp1), logp1]
    )
    piece_counts = segmenter.expected_counts(words, np.ones(2))
    assert piece_counts @ list(map(len, PIECES)) == pytest.approx(
        120_001 * 9 + 2, rel=1e-4
    )
    assert time.process_time() - start_time < 10


def test_scores_match_document_marginals_for_any_lookup_strategy(spark):
    subwords = SubwordVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    rows = [(n, random_text(n, 40)) for n in range(30)] + EDGE_CASE_ROWS
    model = fit_language_model(documents(spark, rows[:20]), subwords)
    assert np.exp(model.subwords.scores).sum() + model.end_probability == pytest.approx(
        1
    )
    unseen = f" {random_text(99, 40)}".encode()
    assert log10_marginal(unseen, model.subwords) > 0.8 * log10_marginal(
        unseen, subwords
    )

    expected = []
    for doc_id, text in rows:
        data = "".join(f" {word}" for word in split_words(text)).encode()
        score = log10_marginal(data, model.subwords) + math.log10(model.end_probability)
        expected.append((doc_id, round(float(score), 5)))
    for frequent_words in (0, 60):
        scores = score_documents(
            documents(spark, rows), model, frequent_words
        ).collect()
        assert sort_rows(
            (row.doc_id, round(row.score, 5)) for row in scores
        ) == sort_rows(expected)


def test_scores_long_or_unseen_hot_words_excluded_from_broadcast(spark, tight_limits):
    long_word = "ab" * 40
    model = fit_language_model(
        documents(spark, [(0, f"{long_word} a")]), TOY_SUBWORDS, iterations=0
    )
    rows = [(n, f"{long_word} bb a {'b' * (n + 3)}") for n in range(150)]
    for row in score_documents(documents(spark, rows), model).collect():
        text_score = log10_marginal(f" {rows[row.doc_id][1]}".encode(), model.subwords)
        assert (row.n_tokens, row.n_known) == (5, 3)
        assert row.score == pytest.approx(
            text_score + math.log10(model.end_probability)
        )


def test_token_counts_and_unigram_baseline_for_edge_case_rows(spark, tmp_path):
    rows = (
        [(n, random_text(n, 5 * n)) for n in range(40)]
        + EDGE_CASE_ROWS
        + [(50, "The end. " * 100_000)]
    )
    holdout_mask = [n is None or zlib.crc32(str(n).encode()) % 10 == 0 for n, _ in rows]
    tokens = [[*split_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for doc, held_out in zip(tokens, holdout_mask)
        if not held_out
        for token in doc
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(doc),
            sum(token in counts for token in doc),
            counts.total(),
        )
        + (
            round(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total) for token in doc
                ),
                3,
            ),
        )
        for (doc_id, _), doc, held_out in zip(rows, tokens, holdout_mask)
    ]
    result = queries.document_likelihoods(
        spark, write_table(documents(spark, rows), tmp_path)
    )
    assert sort_rows(
        (*row[:5], round(row[5], 3)) for row in result.collect()
    ) == sort_rows(expected)
