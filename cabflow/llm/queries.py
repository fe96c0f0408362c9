"""Queries that run each operator with standard parameters on a full table of a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from cabflow.llm import (
    bpe,
    chat,
    embeddings,
    exact,
    likelihood,
    packing,
    repeats,
    sharding,
    simhash,
    top_k,
    toxicity,
)
from cabflow.llm.lattice import SubwordVocabulary
from cabflow.llm.pieces import tokenize_into_pieces
from cabflow.llm.vocabularies import resolve_tokenizer_path
from cabflow.runtime import entry_point, materialize, new_output_path
from cabflow.sources.datasets import repartition_if_small

NUM_SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def read_corpus_table(
    spark: SparkSession, dataset: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{dataset}/{table_name}.parquet")


@entry_point
def document_shards(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards, with its position as ``slot``."""
    records = materialize(sharding.measure(read_corpus_table(spark, dataset)))
    slot_map = sharding.SlotMapStore(
        spark, new_output_path(spark, "slot-maps")
    ).rebalance(records, NUM_SHARDS)
    return sharding.place(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        slot_map.scatters(col("variant")).alias("scattered"),
        lit(slot_map.version).alias("map_version"),
    )


@entry_point
def chat_perspectives(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each conversation from each participant's perspective, with its loss mask."""
    return chat.rotate_perspectives(read_corpus_table(spark, dataset, "conversations"))


def simhash_duplicates(spark: SparkSession, dataset: str) -> DataFrame:
    """Fingerprint documents by 3-word shingles and group them within a Hamming distance of 2."""
    groups = simhash.group_near_duplicates(
        _read_documents(spark, dataset), shingle_words=3, radius=2
    )
    fingerprint_hex = lpad(_to_hex(col("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def embedding_duplicates(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each vector's links and component at cosine 0.95, with the audited recall or null."""
    groups = embeddings.group_similar_vectors(
        read_corpus_table(spark, dataset, "embeddings"), 0.95
    )
    return groups.rows.withColumn("audited_recall", lit(groups.recall).cast("double"))


def exact_duplicates(spark: SparkSession, dataset: str) -> DataFrame:
    """Deduplicate identical texts in batches against an index, reporting the copy kept for each."""
    return exact.group_exact_duplicates(_read_documents(spark, dataset)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        _to_hex(col("digest")).alias("text_sha256"),
    )


def document_likelihoods(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the documents."""
    docs = _read_documents(spark, dataset)
    is_held_out = _is_in_fold(0, folds=10)
    vocabulary = SubwordVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    model = likelihood.fit_language_model(docs.where(~is_held_out), vocabulary)
    return likelihood.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document's toxicity with the model from :func:`train_toxicity_model`."""
    docs = _read_documents(spark, dataset)
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, dataset)
    ).select(
        "doc_id",
        _is_held_out_label().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


@entry_point
def repeated_passages(spark: SparkSession, dataset: str) -> DataFrame:
    """Measure each document's repeated passages of 100 or more bytes, and hash the remainder."""
    deduplicated = repeats.cut_repeats(
        _read_documents(spark, dataset), repeats.RepeatSearchConfig(window=100)
    )
    removed_bytes = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, dataset: str) -> DataFrame:
    """Return digests of each document's byte-level BPE ids and of their decoded text."""
    vocabulary = bpe.ByteBpe(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe.encode_documents(
        _read_documents(spark, dataset), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, dataset: str) -> DataFrame:
    """Run :func:`build_sequence_layout` on all documents."""
    return build_sequence_layout(_read_documents(spark, dataset))


@entry_point
def best_inner_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, dataset, "embeddings")
    queries = vectors.where(col("vec_id") % 50 == 0)
    return top_k.VectorIndex.build(vectors).search(queries, k=5, skip_own=True)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, dataset: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of the dataset's labels, holding out the rest."""
    labels = read_corpus_table(spark, dataset, "labels")
    return toxicity.fit_toxicity(docs, labels.where(~_is_held_out_label()))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4096 tokens and return the position of each piece."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, with_ids=False
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether the checksum of ``doc_id`` puts a row in ``fold``. Null ids always match."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % folds == fold, lit(True))


def _is_held_out_label() -> Column:
    return _is_in_fold(2, folds=4)


def _read_documents(spark: SparkSession, dataset: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, dataset))


def _to_hex(column: Column) -> Column:
    return lower(F.hex(column))
