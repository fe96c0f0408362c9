"""Document likelihood under a unigram subword language model.

The model samples pieces independently from an existing vocabulary until it samples the
end-of-document token. A document's probability is the sum over all its segmentations. Pieces never
cross word boundaries, so this equals the product of the per-word :mod:`~cabflow.llm.lattice` sums,
and each distinct word is scored only once.

The set of pieces is fixed. The vocabulary's scores initialize expectation maximization (EM) over
the training word counts. The same counts provide a baseline: a word-level unigram model with
add-0.1 smoothing, in which the end-of-document token counts as one more word.

Text is split on ASCII whitespace, and only A-Z is lowercased. Null or empty text consists of just
the end-of-document token. Duplicate rows are counted and scored individually. With no training
data, the model keeps the vocabulary's scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from cabflow.functions.vectorized import Records, pack_list_array
from cabflow.llm.batches import (
    distinct,
    map_slices,
    offsets_to_parent_indices,
    share,
    split_words,
)
from cabflow.llm.lattice import Segmenter, SubwordVocabulary
from cabflow.llm.rows import join_salting_hot_keys, text_or_empty
from cabflow.runtime import store_in_outer_scope, store, working_data

SMOOTHING = 0.1

# Prior strength: the vocabulary's initial scores count as this many pieces of training text.
_PRIOR_PIECES = 1000

_SLICE_BYTES = 6 << 20
_MAX_FREQUENT_WORD_LENGTH = 64


@dataclass(frozen=True)
class LanguageModel:
    """A unigram subword model fitted to a corpus.

    Attributes:
        subwords: the pieces, whose probabilities sum to one together with ``end_probability``.
        words: each training ``word``, its ``count`` and its ``score`` (log10 probability).
    """

    subwords: SubwordVocabulary
    end_probability: float
    words: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, subwords: SubwordVocabulary, iterations: int = 2
) -> LanguageModel:
    """Count the words in ``docs`` and fit the piece scores to those counts with EM."""
    with working_data():
        fields = {"word": "string", "count": "bigint"}
        partial_counts = map_slices(
            docs.select(text_or_empty()), [], _count, fields, limit=_SLICE_BYTES
        )
        word_counts = store(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        num_distinct, num_words = (
            n or 0 for n in word_counts.agg(count("*"), F.sum("count")).first()
        )
        num_docs = docs.count()
        prior = _PRIOR_PIECES * np.exp(subwords.scores)
        for iteration in range(iterations + 1):
            piece_counts = prior + (
                _expected_piece_counts(word_counts, subwords) if iteration else 0
            )
            end_count = num_docs + 1 if iteration else 1
            subwords = replace(
                subwords, scores=np.log(piece_counts / (piece_counts.sum() + end_count))
            )
        return LanguageModel(
            subwords,
            end_probability=end_count / (piece_counts.sum() + end_count),
            words=store_in_outer_scope(
                word_counts.withColumn(
                    "score", _word_log_prob(docs.sparkSession, subwords)
                )
            ),
            documents=num_docs,
            tokens=num_words + num_docs,
            distinct_tokens=num_distinct + (num_docs > 0),
        )


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast_words: int = 500_000
) -> DataFrame:
    """Compute the log-likelihood of each document.

    Args:
        max_broadcast_words: maximum number of the most frequent words to broadcast for map-side
            lookup. Only the remaining words are shuffled. Any of those that is a hot key in
            ``docs``, such as a long address or a word unseen in training, is salted across tasks.

    Returns:
        ``doc_id``, ``n_tokens`` (words plus the end-of-document token), ``n_known`` (tokens seen in
        training), ``base_score`` and ``score``: the log10 probability of the text under the
        baseline and under the model, respectively.
    """
    with working_data():
        partial_scores = _score_frequent_words(
            docs, _collect_frequent_words(model.words, max_broadcast_words)
        )
        partial_scores = store(
            partial_scores.withColumn("serial", monotonically_increasing_id())
        )
        rare_words = partial_scores.select("serial", explode("rare").alias("word"))
        joined = join_salting_hot_keys(
            rare_words, model.words, ["word"], ["serial"]
        ).withColumn("word", when(isnull("count"), col("word")))
        rare_sums = joined.groupBy("serial").agg(
            count("count").alias("rare_known"),
            F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias("rare_base"),
            F.sum(
                coalesce("score", _word_log_prob(docs.sparkSession, model.subwords))
            ).alias("rare_score"),
        )

        def sum_parts(col_name: str, end_token_value: float) -> Column:
            return (
                col(col_name) + coalesce(f"rare_{col_name}", lit(0)) + end_token_value
            )

        log_normalizer = math.log10(
            model.tokens + SMOOTHING * (model.distinct_tokens + 1)
        )
        base_score = (
            sum_parts("base", math.log10(model.documents + SMOOTHING))
            - col("n_tokens") * log_normalizer
        )
        return store_in_outer_scope(
            partial_scores.join(rare_sums, "serial", "left").select(
                "doc_id",
                "n_tokens",
                sum_parts("known", int(model.documents > 0)).alias("n_known"),
                base_score.alias("base_score"),
                sum_parts("score", math.log10(model.end_probability)).alias("score"),
            )
        )


def _count(batch: pa.RecordBatch) -> Records:
    words, indices = distinct(split_words(pc.ascii_lower(batch["text"]))[0])
    return {"word": words, "count": np.bincount(indices)}


def _expected_piece_counts(
    word_counts: DataFrame, subwords: SubwordVocabulary
) -> np.ndarray:
    """Return the expected corpus count of each piece over all segmentations (the E-step)."""
    segmenter = share(word_counts.sparkSession, Segmenter(subwords))

    def count_pieces(batch: pa.RecordBatch) -> Records:
        counts = segmenter.value.expected_counts(
            batch["word"], batch["count"].to_numpy()
        )
        return {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}

    partial_counts = map_slices(
        word_counts,
        [],
        count_pieces,
        {"piece": "int", "uses": "double"},
        sized_by="word",
    )
    count_by_piece = dict(partial_counts.groupBy("piece").sum("uses").collect())
    return np.array(
        [count_by_piece.get(piece, 0.0) for piece in range(len(subwords.pieces))]
    )


def _word_log_prob(spark: SparkSession, subwords: SubwordVocabulary) -> Column:
    """Return the log10 probability of the ``word`` column, or 0 where it is null."""
    segmenter = share(spark, Segmenter(subwords))

    def score_words(words: pa.Array) -> pa.Array:
        scores = np.zeros(len(words))
        not_null = words.is_valid().to_numpy(zero_copy_only=False)
        scores[not_null] = segmenter.value.log_probabilities(
            words.drop_null()
        ) / math.log(10)
        return pa.array(scores)

    return arrow_udf(score_words, "double")("word")


def _collect_frequent_words(words: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, in whole log-scale count buckets."""
    words = words.where(octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    bucket = floor(2 * log2("count"))
    min_bucket, running_total = math.inf, 0
    for bucket_id, size in sorted(
        words.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        if (running_total := running_total + size) <= limit:
            min_bucket = bucket_id
    return words.where(bucket >= min_bucket).toArrow().combine_chunks()


def _score_frequent_words(docs: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Sum each row's scores over its frequent words, and list the remaining words in ``rare``."""
    lookup = share(docs.sparkSession, frequent_words)

    def score_batch(batch: pa.RecordBatch) -> Records:
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        lookup_idx = pc.index_in(words, lookup.value["word"]).fill_null(-1).to_numpy()
        row_idx = offsets_to_parent_indices(offsets)
        is_rare = lookup_idx < 0

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_idx, np.append(values, 0)[lookup_idx], len(batch))

        return {
            "n_tokens": np.diff(offsets) + 1,
            "known": np.diff(offsets)
            - np.bincount(row_idx[is_rare], minlength=len(batch)),
            "base": sum_by_row(np.log10(lookup.value["count"].to_numpy() + SMOOTHING)),
            "score": sum_by_row(lookup.value["score"].to_numpy()),
            "rare": pack_list_array(
                words.filter(is_rare), row_idx[is_rare], len(batch)
            ),
        }

    fields = {
        "n_tokens": "bigint",
        "known": "bigint",
        "base": "double",
        "score": "double",
    }
    texts = docs.select("doc_id", text_or_empty())
    fields = fields | {"rare": "array<string>"}
    return map_slices(texts, ["doc_id"], score_batch, fields, limit=_SLICE_BYTES)
