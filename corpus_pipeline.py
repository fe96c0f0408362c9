"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the dataset directory. All but the last
return documents with the same columns. :func:`run` checkpoints each result as Parquet in the shared
directory and reads it back, so losing an executor recomputes at most part of one stage.

Null text is treated as empty, so only one such row is kept. Duplicate rows are deduplicated. Every
stage reads texts of any length without truncation, and the last splits them into chunks. Other
columns pass through regardless of their names, and an empty table produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cabflow.llm import exact, queries, repeats, simhash, toxicity
from cabflow.runtime import store_in_outer_scope, working_data
from cabflow.sources.datasets import repartition_if_small


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels."""
    docs = repartition_if_small(docs)
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the largest ID."""
    return exact.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes and recompute ``n_chars``."""
    deduplicated_docs = repeats.remove_repeats(
        docs, repeats.RepeatSearchConfig(window=100)
    )
    if "n_chars" not in docs.columns:
        return deduplicated_docs
    return deduplicated_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 4096 tokens."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeats),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. Only the final result is kept on disk."""
    docs = queries.read_corpus_table(spark, sf_dir)
    with working_data():
        for _, stage in STAGES:
            with working_data():
                docs = store_in_outer_scope(stage(spark, docs, sf_dir))
        return store_in_outer_scope(docs)
