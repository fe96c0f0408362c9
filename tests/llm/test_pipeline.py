"""End-to-end tests for the five pipeline stages, and for every entry point on empty tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from cabflow.llm import queries
from cabflow.runtime import get_shared_folder, store
from tests.llm.made_up import EDGE_CASE_ROWS, documents, random_text, write_table

LABEL_SCHEMA = "doc_id bigint, toxic int"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("empty")
    write_table(spark.createDataFrame([], LABEL_SCHEMA), dataset_dir, "labels")
    write_table(spark.createDataFrame([], VECTOR_SCHEMA), dataset_dir, "embeddings")
    return write_table(documents(spark, []), dataset_dir)


def test_each_stage_removes_its_injected_content(spark, tmp_path):
    clean = [(n, random_text(n, 60)) for n in range(60)] + [(60, random_text(60, 4000))]
    # These insults are synthetic test data.
    toxic = [
        (100 + n, f"numbskull {random_text(100 + n, 30)} numbskull") for n in range(10)
    ]
    duplicates = [
        (200, clean[0][1]),
        (201, clean[60][1] + " more"),
        (202, f"<{clean[2][1]}>"),
    ]
    labels = spark.createDataFrame(
        [(n, int(n >= 100)) for n, _ in clean + toxic], LABEL_SCHEMA
    )
    dataset = write_table(labels, tmp_path, "labels")
    docs = documents(spark, clean + toxic + duplicates + EDGE_CASE_ROWS).selectExpr(
        "*", "0L AS n_chars"
    )

    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, store(stage(spark, docs, dataset))
        assert docs.dtypes == before.dtypes
        removed = before.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_by_stage.append({row.doc_id for row in removed.collect()})
    assert removed_by_stage == [
        set(range(100, 110)),
        {0, 900, 906, None},
        {201, 902},
        set(),
    ]
    texts = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert texts[202] == ("<>", 2) and all(texts[n][0] == text for n, text in clean[1:])
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, dataset)
    assert pieces.where("piece = 0").count() == docs.count()


def test_empty_input_produces_no_sequences(spark, empty):
    packed = corpus_pipeline.run(spark, empty)
    assert packed.isEmpty() and packed.columns[-2:] == ["sequence_id", "offset"]


def test_run_packs_most_documents_and_cleans_up_intermediate_data(spark, small):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = set(shared_dir.rglob("part-*"))
    tables_before = spark.catalog.listTables()
    packed = corpus_pipeline.run(spark, small)
    assert {
        path.as_uri() for path in set(shared_dir.rglob("part-*")) - files_before
    } == set(packed.inputFiles())
    assert spark.catalog.listTables() == tables_before
    input_ids = {
        row.doc_id for row in queries.read_corpus_table(spark, small).collect()
    }
    output_ids = {row.doc_id for row in packed.collect()}
    assert output_ids < input_ids and len(output_ids) > 0.6 * len(input_ids)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.document_likelihoods,
        queries.bpe_round_trip,
        queries.toxicity_scores,
        queries.repeated_passages,
    ],
)
def test_queries_handle_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []
