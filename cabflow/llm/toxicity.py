"""Toxicity scoring by fuzzy lexicon matching, with each match weighted by its context.

A match is weighted up near a second-person word, and heavily down inside quotation marks or after
a reported-speech word. A logistic regression model turns a document's matches into a score.

:func:`fit_toxicity` learns the terms and the model from labelled documents in any language. Scores
depend only on the text. Null or empty text has no matches and scores the same as any clean text.
Texts and words are never truncated; a word too long for the lexicon is matched by its stem.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    log,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabflow.functions.vectorized import Records
from cabflow.llm.batches import (
    to_list_array,
    slice_by_size,
    value_lengths,
    map_slices,
    share,
)
from cabflow.llm.lexicon import MAX_TERM_LETTERS, NO_MATCH, WILDCARD, Lexicon
from cabflow.llm.rows import valid_utf8_text
from cabflow.llm.words import (
    UNSPACED_PREFIX_PATTERN,
    CLOSING_QUOTES,
    OPENING_QUOTES,
    EncodedWords,
)
from cabflow.operators.joins import broadcast_if_small, measured
from cabflow.runtime import store, working_data

THRESHOLD = 0.3

# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your you're yourself du dich dir dein deine tu toi vous tú eres usted".split()
)

# Words in the same languages that introduce reported speech or mention a term without using it.
REPORTED_SPEECH_WORDS = (
    "said says called wrote quoted word words term slur sagte nannte schrieb wort begriff "
    "dit traité écrit mot terme dijo llamó escribió palabra término"
).split()

# Minimum stem length for scripts written with and without spaces.
_SHORTEST_STEM, _SHORTEST_UNSPACED_STEM = 3, 2

# Log-likelihood ratio thresholds for a term to be a candidate, and to be statistically significant.
_SUSPECT, _CERTAIN = 6, 15

_MOSTLY_CLEAN_FILTER = "clean >= 2 AND clean > toxic"


@dataclass(frozen=True)
class ContextWeights:
    """Match weight multipliers for each context, and window sizes in words on either side."""

    addressed: float = 1.5
    quoted: float = 0.15
    reported: float = 0.4
    per_edit: float = 0.8
    cue_words: int = 4
    quote_words: int = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the weights for :meth:`features`. The defaults suit a hand-curated lexicon."""

    lexicon: Lexicon
    weights: Sequence[float] = (-4.0, 5.0, 0.0, 0.0)
    context: ContextWeights = ContextWeights()

    def score(self, spark: SparkSession) -> Column:
        """Return the toxicity score of the ``text`` column, between 0 and 1."""
        broadcast_model = share(spark, self)

        def score_texts(texts: pa.Array) -> pa.Array:
            chunks = [
                texts[span] for span in slice_by_size(value_lengths(texts), 4 << 20)
            ] or [texts]
            features = np.vstack(
                [broadcast_model.value.features(chunk) for chunk in chunks]
            )
            return pa.array(_sigmoid(features @ broadcast_model.value.weights))

        return arrow_udf(score_texts, "double")(valid_utf8_text())

    def features(self, texts: pa.Array) -> np.ndarray:
        """Compute the feature matrix, with one row per text.

        The columns are an intercept and three log-scaled features: the weighted match count, the
        contribution of matches at edit distance 2, and the match density.

        Edit distance 1 has no feature of its own. Labelled texts rarely contain deliberate
        misspellings, so training would use it to cancel the very matches that evade an exact lexicon.
        """
        words = EncodedWords.of(texts, self.lexicon.run_letters)
        distances = self.lexicon.edits(words.forms)[words.index]
        matches = np.flatnonzero(distances != NO_MATCH)
        text_idx = np.searchsorted(words.bounds, matches, "right") - 1
        weights = (
            self._in_context(words, matches, text_idx)
            * self.context.per_edit ** distances[matches]
        )
        total = np.bincount(text_idx, weights, len(texts))
        within_one_edit = np.bincount(
            text_idx, weights * (distances[matches] <= 1), len(texts)
        )
        density = 100 * total / (np.diff(words.bounds) + 50)
        logs = np.log1p([total, within_one_edit, density])
        return np.column_stack(
            [np.ones(len(texts)), logs[0], logs[0] - logs[1], logs[2]]
        )

    def _in_context(
        self, words: EncodedWords, matches: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        context = self.context
        text_start = words.bounds[text_idx]
        text_stop = words.bounds[text_idx + 1]

        def get_window(radius: int) -> tuple[np.ndarray, np.ndarray]:
            return np.maximum(matches - radius, text_start), np.minimum(
                matches + radius + 1, text_stop
            )

        def contains_any(
            cues: list[str], starts: np.ndarray, stops: np.ndarray
        ) -> np.ndarray:
            positions = words.where(pc.is_in(words.forms, pa.array(cues)))
            return np.searchsorted(positions, starts) < np.searchsorted(
                positions, stops
            )

        starts, stops = get_window(context.cue_words)
        weights = np.where(
            contains_any(SECOND_PERSON_WORDS, starts, stops), context.addressed, 1.0
        )
        weights[
            contains_any(REPORTED_SPEECH_WORDS, starts, matches)
        ] *= context.reported

        starts, stops = get_window(context.quote_words)
        opening = words.where(
            pc.match_substring_regex(words.written, f"^[{OPENING_QUOTES}]")
        )
        closing = words.where(
            pc.match_substring_regex(words.written, f"[{CLOSING_QUOTES}]$")
        )
        quote_start = np.append(-1, opening)[np.searchsorted(opening, matches, "right")]
        quote_end = np.append(closing, len(words.index))[
            np.searchsorted(closing, quote_start)
        ]
        weights[
            (starts <= quote_start) & (matches <= quote_end) & (quote_end < stops)
        ] *= context.quoted
        return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of every row."""
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score below the threshold."""
    return docs.where(model.score(docs.sparkSession) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Learn a lexicon and feature weights from labelled documents.

    Args:
        labels: ``doc_id`` and ``toxic`` columns. Nulls are ignored, and an id with conflicting
            labels is toxic. Without labels, the model uses ``known_terms`` and default weights.
        known_terms: lower-case terms to include in the lexicon regardless of the labels.
        max_examples: maximum number of labelled ids to train on, sampled by hash.
            This is the only limit on the model size.
    """
    toxic = F.max((col("toxic") != 0).cast("int")).alias("toxic")
    deduped_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(toxic)
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    with working_data():
        texts = docs.select("doc_id", valid_utf8_text())
        examples = store(
            texts.join(broadcast_if_small(sampled_labels, max_examples), "doc_id")
        )
        count_schema = {"word": "string", "toxic": "bigint", "clean": "bigint"}
        run_letters = Lexicon(known_terms).run_letters
        count_words = partial(_count_words, run_letters=run_letters)
        counts = store(
            _sum_label_counts(
                map_slices(examples, [], count_words, count_schema), "word"
            )
        )
        terms = [*known_terms, *_select_terms(examples, counts, run_letters)]
        inflections = _find_inflections(counts, terms)
        allowlist = _find_harmless_words(
            counts, Lexicon(terms, inflections=inflections)
        )
        model = ToxicityModel(Lexicon(terms, allowlist, inflections))
        return replace(model, weights=_fit_weights(examples, model))


def _count_words(batch: pa.RecordBatch, run_letters: int) -> Records:
    vocab, word_idx, text_idx = EncodedWords.of(
        batch["text"], run_letters
    ).once_per_text()
    counts = np.bincount(
        2 * word_idx + batch["toxic"].to_numpy()[text_idx], minlength=2 * len(vocab)
    )
    seen = np.flatnonzero(counts[1::2] + counts[::2])
    return {
        "word": vocab.take(seen),
        "toxic": counts[2 * seen + 1],
        "clean": counts[2 * seen],
    }


def _list_words(batch: pa.RecordBatch, run_letters: int) -> Records:
    vocab, word_idx, text_idx = EncodedWords.of(
        batch["text"], run_letters
    ).once_per_text()
    return {"owner": text_idx, "word": vocab.take(word_idx)}


def _sum_label_counts(counts: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    return counts.groupBy(key).agg(
        *(F.sum(n).alias(n) for n in ("toxic", "clean")), *extra_aggs
    )


def _select_terms(
    examples: DataFrame, counts: DataFrame, run_letters: int
) -> list[str]:
    """Select the words and stems that best predict the toxic label.

    Duplicates of a toxic text make all its rare words correlate with the label. A term must
    therefore be ``leading``, with at least a third of the example's strongest evidence, in two
    examples. A weaker term is accepted only if it is statistically significant and its examples
    mostly differ in their leading words. A stem is rejected if most of its words have a better term.
    """
    list_words = partial(_list_words, run_letters=run_letters)
    words = map_slices(
        examples.where("toxic = 1"), ["doc_id"], list_words, {"word": "string"}
    )
    doc_window = Window.partitionBy("doc_id")
    leading_words_hash = bit_xor(when(col("leading"), xxhash64("word"))).over(
        doc_window
    )
    is_diverse = 2 * count_distinct("company") > F.count("*")
    is_accepted = (count_if("leading") >= 2) | (
        is_diverse & (col("evidence") >= _CERTAIN)
    )
    selected_df = (
        words.join(measured(_find_candidate_terms(counts)), "word")
        .withColumn(
            "leading", 3 * col("evidence") >= F.max("evidence").over(doc_window)
        )
        .withColumn("company", leading_words_hash)
        .groupBy("term", "evidence", "support")
        .agg((is_accepted & (2 * F.count("*") > col("support"))).alias("accepted"))
        .where("accepted")
    )
    return [row.term for row in selected_df.collect()]


def _find_candidate_terms(counts: DataFrame) -> DataFrame:
    """Map each ``word`` associated with toxic examples to its highest-``evidence`` ``term``.

    The term is the word itself or a stem shared with other words. ``evidence`` is a log-likelihood
    ratio, and ``support`` counts the term's occurrences in toxic examples.
    """
    total_toxic, total_clean = (
        n or 0 for n in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    is_unspaced = word.rlike(UNSPACED_PREFIX_PATTERN)
    is_whole_word = col("size") < col("shortest")
    stem_lengths = sequence(
        col("shortest") - 1, least(length(word), lit(MAX_TERM_LETTERS))
    )
    stem = concat(left(word, "size"), lit(WILDCARD))
    is_too_long = length(word) > MAX_TERM_LETTERS
    terms = (
        counts.where(length(word) > 1)
        .withColumn(
            "shortest",
            when(is_unspaced, _SHORTEST_UNSPACED_STEM).otherwise(_SHORTEST_STEM),
        )
        .withColumn("size", explode(stem_lengths))
        .where(~(is_whole_word & is_too_long))
        .withColumn("term", when(is_whole_word, word).otherwise(stem))
    )
    precision = toxic / (toxic + clean)
    evidence = toxic * (log(precision) - math.log(base_rate)) + coalesce(
        clean * (log(1 - precision) - math.log(1 - base_rate)), lit(0)
    )
    is_inflected = (count_if(toxic > 0) >= 3) & (F.sum(toxic) >= 1.5 * F.max(toxic))
    is_inflected |= bool_or(is_too_long & (col("size") == MAX_TERM_LETTERS))
    candidates = (
        _sum_label_counts(terms, "term", is_inflected.alias("inflected"))
        .where(col("inflected") | ~col("term").endswith(WILDCARD))
        .where((precision >= (1 + base_rate) / 2) & (evidence >= _SUSPECT))
        .select("term", evidence.alias("evidence"), toxic.alias("support"))
    )
    best_term = F.max(
        struct("evidence", length("term").alias("size"), "term", "support")
    )
    matched_df = terms.where(toxic > 0).join(measured(candidates), "term")
    return (
        matched_df.groupBy("word").agg(best_term.alias("best")).select("word", "best.*")
    )


def _find_inflections(counts: DataFrame, terms: Sequence[str]) -> list[str]:
    """Return the words in toxic examples that start with a stem, excluding mostly clean words."""
    stems = [term for term in terms if term.endswith(WILDCARD)]
    if not stems:
        return []
    broadcast_lexicon = share(counts.sparkSession, Lexicon(stems))

    def find_matches(batch: pa.RecordBatch) -> Records:
        return {
            "owner": np.flatnonzero(broadcast_lexicon.value.edits(batch["word"]) == 0)
        }

    candidates = counts.where(f"toxic > 0 AND NOT ({_MOSTLY_CLEAN_FILTER})")
    candidates = candidates.where(length("word") <= MAX_TERM_LETTERS)
    return [
        row.word
        for row in map_slices(candidates, ["word"], find_matches, {}, "word").collect()
    ]


def _find_harmless_words(counts: DataFrame, lexicon: Lexicon) -> list[str]:
    """Return false positives: mostly clean words that match a term but are not terms themselves."""
    broadcast_lexicon = share(counts.sparkSession, lexicon)

    def find_matches(batch: pa.RecordBatch) -> Records:
        return {
            "owner": np.flatnonzero(
                broadcast_lexicon.value.edits(batch["word"]) != NO_MATCH
            )
        }

    matched_df = map_slices(
        counts.where(_MOSTLY_CLEAN_FILTER), ["word"], find_matches, {}, sized_by="word"
    )
    return sorted({row.word for row in matched_df.collect()}.difference(lexicon.terms))


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit logistic regression by damped Newton steps, with a Gaussian prior at the current weights."""
    broadcast_model = share(examples.sparkSession, model)
    prior = np.array(model.weights)

    def extract_features(batch: pa.RecordBatch) -> Records:
        features = broadcast_model.value.features(batch["text"])
        return {
            "features": to_list_array(
                features.ravel(), len(prior) * np.arange(len(batch) + 1)
            )
        }

    features_df = map_slices(
        examples, ["doc_id", "toxic"], extract_features, {"features": "array<double>"}
    )
    deduped_df = features_df.groupBy("doc_id", "toxic").agg(
        F.max("features").alias("features")
    )
    rows = sorted(deduped_df.groupBy("toxic", "features").count().collect())
    features = np.array([row.features for row in rows]).reshape(-1, len(prior))
    toxic, count = (
        np.array([row[name] for row in rows], float) for name in ("toxic", "count")
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            count @ (np.logaddexp(0, logits) - toxic * logits)
            + sum((weights - prior) ** 2) / 2
        )

    weights, step = prior, np.ones_like(prior)
    while abs(step).max() > 1e-7:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (count * (probs - toxic)) + weights - prior
        hessian = features.T * (count * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
