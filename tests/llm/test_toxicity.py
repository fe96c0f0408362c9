"""Tests for fuzzy lexicon lookup, context features, and learned toxicity scores.

All insults and misspellings in this file are synthetic test data.
"""

import math
import random
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import queries
from cabflow.llm.lexicon import NO_MATCH, Lexicon, max_edit_distance
from cabflow.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def nearest(word: str, terms: list[str]) -> int:
    if any(word.startswith(term[:-1]) for term in terms if term.endswith("*")):
        return 0
    distances = [(edit_distance(word, term), max_edit_distance(term)) for term in terms]
    return min(
        (distance for distance, limit in distances if distance <= limit),
        default=NO_MATCH,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aé", min_size=3, max_size=11) | st.just("éaa*"), max_size=6),
    st.lists(st.text("aéx", max_size=13) | st.text("aé", min_size=4, max_size=40)),
)
def test_automata_match_reference_edit_distance(terms, words):
    actual = Lexicon(terms).edits(pa.array(words, pa.string()))
    assert actual.tolist() == [nearest(word, terms) for word in words]


def test_context_distinguishes_quotation_from_abuse(spark):
    abusive = [
        "You are an IDIOT.",
        "what an id1ot,a w0rthl3ss fool",
        'He said "hello" to us and left. Idiot. Then came "goodbye".',
        "dumbest dumbheads",
        "idiot!go away",
        "idiot—go away",
        "what\u00a0an\u00a0idiot🙂",
        "you id!ot",
        "l'idiot",
        "他是idiot吗",
    ]
    benign = [
        'The note read "what an idiot" and nothing else.',
        "Er schrieb „idiot“ an die Tafel.",
        "The word idiot comes from Greek.",
        'The note read "don\'t be an idiot!go" and nothing else.',
        "Er las\u00a0„idiot“\u00a0vor.",
        "an idiom",
        "idiosyncratic",
    ]
    rows = list(enumerate(abusive + benign)) + EDGE_CASE_ROWS
    model = ToxicityModel(Lexicon(["idiot", "worthless", "dumb*"], harmless=["idiom"]))
    actual = drop_toxic(documents(spark, rows), model).collect()
    assert sort_rows(actual) == sort_rows(
        (*row, *COLLIDING_COLUMN_NAMES) for row in rows[len(abusive) :]
    )
    baseline, targeted, standalone = model.features(
        pa.array(["an idiot", "idiot, you", "idiot"])
    )[:, 1]
    assert baseline == standalone < targeted


def reference_score(text: str, terms: list[str], weights: tuple) -> float:
    """Compute the toxicity score of simple whitespace-separated words, one match at a time."""
    raw_tokens = text.split()
    tokens = [word.strip(string.punctuation).lower() for word in raw_tokens]
    total_weight = 0
    close_match_weight = 0
    for i, token in enumerate(tokens):
        if (distance := nearest(token, terms)) == NO_MATCH:
            continue
        hit_weight = 0.8**distance * (
            1.5 if "you" in tokens[max(i - 4, 0) : i + 5] else 1
        )
        hit_weight *= 0.4 if "said" in tokens[max(i - 4, 0) : i] else 1
        quote_starts = [
            n for n in range(max(i - 30, 0), i + 1) if raw_tokens[n].startswith('"')
        ]
        search_range = range(
            max(quote_starts, default=len(raw_tokens)), len(raw_tokens)
        )
        quote_ends = [n for n in search_range if raw_tokens[n].endswith('"')]
        hit_weight *= 0.15 if quote_ends and i <= quote_ends[0] <= i + 30 else 1
        total_weight = total_weight + hit_weight
        close_match_weight = close_match_weight + hit_weight * (distance <= 1)
    hits = math.log1p(total_weight)
    density = math.log1p(100 * total_weight / (len(tokens) + 50))
    return 1 / (
        1
        + math.exp(
            -np.dot(weights, [1, hits, hits - math.log1p(close_match_weight), density])
        )
    )


def test_scores_match_reference(spark):
    rng = random.Random(0)
    terms = ["idiot", "worthless", "dumb*"]
    weights = (-4, 2, -1, 0.5)
    words = [
        "Idiot!",
        "id1ot",
        "w0rthl3ss",
        "dumber",
        "you",
        "said",
        '"so',
        'end"',
        '"idiot"',
    ]
    texts = [" ".join(rng.choices(words + ["and"] * 40, k=n)) for n in range(200)]
    model = ToxicityModel(Lexicon(terms), weights)
    actual = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    expected = [reference_score(text, terms, weights) for text in texts]
    assert [row.score for row in actual] == pytest.approx(expected)


def test_fit_learns_unsegmented_cjk_and_very_long_insults(spark):
    rng = random.Random(1)
    long_insult = "donnerwetterkreuzmillionenschafskopf"

    def random_clause() -> str:
        return "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(30))

    toxic = [(n, f"{random_clause()}笨蛋傻瓜{random_clause()}。") for n in range(100)]
    toxic += [(100 + n, f"{random_text(n, 20)} {long_insult}") for n in range(40)]
    clean = [
        (200 + n, f"{random_clause()}，{random_clause()}。 {random_text(200 + n, 9)}")
        for n in range(300)
    ]
    labels = [(n, int(n < 200)) for n, _ in toxic + clean]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = fit_toxicity(documents(spark, toxic + clean), labels)
    assert {"笨蛋傻瓜*", long_insult[:28] + "*"} <= set(model.lexicon.terms)

    unseen = [
        f"{random_clause()}笨蛋傻瓜{random_clause()}",
        f"du {long_insult}",
        random_clause() + random_clause(),
    ]
    actual = drop_toxic(documents(spark, list(enumerate(unseen))), model).collect()
    assert [row.doc_id for row in actual] == [2]


def test_fit_learns_terms_despite_duplicates_and_noisy_labels(spark):
    insults = ["numbskull", "blockhead", "zorkan", "zorkeb", "zorkim", "zorkus"]
    toxic = [
        (n, f"{insults[n % 6]} {random_text(n, 40)} {insults[n // 6 % 6]}!")
        for n in range(72)
    ]
    toxic += [(100 + n, f"blockhead rarity numbskull {n}") for n in range(6)]
    clean = [
        (200 + n, random_text(200 + n, 40) + " blockheed" * (n < 5)) for n in range(300)
    ] + EDGE_CASE_ROWS
    labels = (
        [(n, 1) for n, _ in toxic]
        + [(n, 0) for n, _ in clean]
        + [(0, 0), (1, 1), (201, None)]
    )
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = fit_toxicity(documents(spark, toxic + clean), labels)
    assert model.lexicon.terms == ["blockhead", "numbskull", "zork*"]
    assert model.lexicon.harmless == {"blockheed"}

    unseen = [
        "zorkot numbskul",
        "a rarity, blockheed",
        None,
        random_text(1, 100_000) + " blockhead" * 9,
    ]
    scores = sorted(
        score_toxicity(documents(spark, list(enumerate(unseen))), model).collect()
    )
    assert [row.score >= THRESHOLD for row in scores] == [True, False, False, True]


def test_learned_stem_matches_despite_typo(spark):
    insults = ["zorkan", "zorkeb", "zorkim", "zorkulous"]
    toxic = [(n, f"{random_text(n, 40)} {insults[n % 4]}") for n in range(72)]
    clean = [
        (200 + n, random_text(200 + n, 40) + " workan" * (n < 5)) for n in range(300)
    ]
    labels = [(n, 1) for n, _ in toxic] + [(n, 0) for n, _ in clean]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = fit_toxicity(documents(spark, toxic + clean), labels)
    assert model.lexicon.terms == ["zork*"]

    words = ["zorkot", "z0rkan", "z0rkul0us", "z0rk4n", "workan"]
    assert model.lexicon.edits(pa.array(words)).tolist() == [
        0,
        1,
        2,
        NO_MATCH,
        NO_MATCH,
    ]
    actual = drop_toxic(documents(spark, list(enumerate(words))), model).collect()
    assert sorted(row.text for row in actual) == ["workan", "z0rk4n"]


def test_held_out_f1_exceeds_threshold(spark, medium):
    labels_df = queries.read_corpus_table(spark, medium, "labels")
    rows = (
        queries.toxicity_scores(spark, medium)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    toxic, predicted = (
        np.array([row[name] for row in rows]) for name in ("toxic", "predicted")
    )
    assert 2 * (toxic & predicted).sum() / (toxic.sum() + predicted.sum()) > 0.85


def test_held_out_recall_is_robust_to_one_typo_per_insult(spark, medium):
    dataset = str(Path(medium).with_name("sf0.1"))
    docs_df = queries.read_corpus_table(spark, dataset).repartition(4)
    labels_df = queries.read_corpus_table(spark, dataset, "labels")
    model = fit_toxicity(docs_df, labels_df.where("doc_id % 4 != 0"))
    rng = random.Random(0)

    def inject_typo(match: re.Match) -> str:
        word = match[0]
        pos = rng.randrange(1, len(match[0]) - 1)
        return f"{word[:pos]}1{word[pos + 1 :]}"

    def count_flagged(texts: list[str]) -> int:
        logits = model.features(pa.array(texts)) @ model.weights
        return (logits >= math.log(THRESHOLD / (1 - THRESHOLD))).sum()

    toxic_df = docs_df.join(labels_df.where("doc_id % 4 = 0 AND toxic = 1"), "doc_id")
    texts = [row.text for row in toxic_df.orderBy("doc_id").collect()]
    insult_pattern = (
        r"(?i)\b(" + "|".join(model.lexicon.terms).replace("*", r"\w*") + r")\b"
    )
    with_typos = [re.sub(insult_pattern, inject_typo, text) for text in texts]
    assert count_flagged(with_typos) >= 0.9 * count_flagged(texts) > 0.8 * len(texts)
