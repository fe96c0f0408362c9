"""Tests for joins that mitigate hot-key skew and avoid shuffling document text."""

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from cabflow.llm.rows import (
    join_salting_hot_keys,
    filter_kept_documents,
    key_columns,
    salted_join,
)
from cabflow.runtime import MAX_GROUP_ROWS
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
)

STATIC_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture
def plain_shuffles(spark):
    """Return a session where all joins shuffle and partitions are never coalesced or split."""
    session = spark.newSession()
    for name, value in {**STATIC_SHUFFLE_SETTINGS, MAX_GROUP_ROWS: "100"}.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize("join", [salted_join, join_salting_hot_keys])
def test_salting_spreads_matched_and_unmatched_hot_keys(plain_shuffles, join):
    skewed_df = plain_shuffles.range(3000).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS key", "id"
    )
    lookup_df = plain_shuffles.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join(skewed_df, lookup_df, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    actual = joined_df.select("key", "id", "value", "task").collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert max(Counter(row.task for row in actual).values()) < 400


def drop_odd_ids(docs_df):
    is_even = coalesce(col("doc_id") % 2 == 0, lit(True))
    return filter_kept_documents(
        docs_df, docs_df.select(*key_columns(), is_even.alias("kept"))
    )


def test_dropping_few_documents_does_not_shuffle_text(spark):
    filtered_df = drop_odd_ids(documents(spark, [(n, f"text {n}") for n in range(6)]))
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert sorted(filtered_df.collect()) == [
        (n, f"text {n}", *COLLIDING_COLUMN_NAMES) for n in (0, 2, 4)
    ]


def test_filter_deduplicates_when_keys_exceed_broadcast_limit(spark, tight_limits):
    rows = EDGE_CASE_ROWS + [(2, "hot"), (3, "hot"), (None, None)] * 200
    filtered_df = drop_odd_ids(documents(spark, rows))
    assert "Broadcast" not in get_physical_plan(filtered_df)
    expected = {
        (doc_id, text, *COLLIDING_COLUMN_NAMES)
        for doc_id, text in rows
        if (doc_id or 0) % 2 == 0
    }
    assert sort_rows(filtered_df.collect()) == sort_rows(expected)
