"""Tests for exact deduplication and its persistent digest index."""

import duckdb

from cabflow.llm import queries
from cabflow.llm.exact import DigestIndex, drop_exact_duplicates
from cabflow.sql_definitions import load_sql_definition
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    lower_ascii,
    get_physical_plan,
    write_table,
)


def test_exact_duplicates_match_sql_definition(spark, tmp_path):
    rows = [(1, "Élan"), (2, "élan"), (3, "ÉLAN"), (4, "Élan "), (None, "ONE")]
    rows += (
        EDGE_CASE_ROWS
        + [(100 + n, "hot text") for n in range(300)]
        + [(7, "long " * 200_000)]
    )
    dataset = write_table(documents(spark, rows), tmp_path)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{dataset}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(load_sql_definition("exact_duplicates")).to_arrow_table()
    result = queries.exact_duplicates(spark, dataset)
    assert_same_rows(result.toArrow(), expected)
    accented = result.where("doc_id BETWEEN 1 AND 4").select(
        "doc_id", "keep_id", "group_size"
    )
    assert sorted(accented.collect()) == [(1, 3, 2), (2, 2, 1), (3, 3, 2), (4, 4, 1)]


def test_anti_join_drops_digests_indexed_by_earlier_sub_batches(spark, tmp_path):
    rows = [
        (n, ("text ", "TEXT ")[n % 2] + str(n % 7 if n % 3 else n)) for n in range(90)
    ]
    index = DigestIndex(spark, str(tmp_path), buckets=1)
    decisions = index.admit(documents(spark, rows), "all", lots=3)
    assert "Python" not in get_physical_plan(
        decisions
    ) and "Bucketed: true" in get_physical_plan(decisions)

    groups = [
        [m for m, other in rows if lower_ascii(other) == lower_ascii(t)]
        for _, t in rows
    ]
    expected = [(n, max(ids), len(ids), n == max(ids)) for n, ids in enumerate(groups)]
    assert (
        sorted(decisions.select("doc_id", "keep_id", "group_size", "kept").collect())
        == expected
    )
    assert len(index.entries().inputFiles()) == 3
    assert index.entries().count() == len(set(map(max, groups)))


def test_index_persists_across_batches_and_reruns_are_idempotent(spark, tmp_path):
    def admit(index, rows, batch):
        decisions = index.admit(documents(spark, rows), batch)
        return sorted(decisions.select("doc_id", "keep_id", "kept").collect())

    index_dir = str(tmp_path / "it's an index")
    first = admit(
        DigestIndex(spark, index_dir, buckets=3),
        [(1, "a"), (2, "A"), (3, "b")],
        "monday",
    )
    assert first == [(1, 2, False), (2, 2, True), (3, 3, True)]
    for _ in range(2):
        second = admit(
            DigestIndex(spark, index_dir), [(3, "b"), (8, "a"), (9, "c")], "tuesday"
        )
        assert second == [(3, 3, False), (8, 2, False), (9, 9, True)]
    assert DigestIndex(spark, index_dir).entries().count() == 3

    compacted = DigestIndex(spark, index_dir).compact_into(
        str(tmp_path / "compact"), buckets=1
    )
    (file,) = (tmp_path / "compact").rglob("*.parquet")
    digests = [row.digest for row in spark.read.parquet(str(file)).collect()]
    assert digests == sorted(digests) and len(digests) == 3
    assert admit(compacted, [(20, "C")], "wednesday") == [(20, 9, False)]


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, "c"), (5, None), (4, "")]
    docs = documents(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, "A"), (2, "b"), (None, "c"), (5, None)]
    assert sort_rows(deduplicated.collect()) == sort_rows(
        (*row, *COLLIDING_COLUMN_NAMES) for row in expected
    )
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
