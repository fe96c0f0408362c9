"""Tests for virtual slots, the versioned slot map, and row positions within shards."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabflow.llm import queries
from cabflow.llm.sharding import (
    SlotMapStore,
    balance_slots,
    measure,
    moves,
    place,
    write_shards,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    random_text,
    write_table,
)

ROWS = [(n, random_text(n, 5 + n % 40)) for n in range(800)]


def compute_shard_loads(rows) -> Counter:
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size
    return loads


def test_rows_get_contiguous_positions_in_balanced_shards(spark, tmp_path):
    rows = ROWS + EDGE_CASE_ROWS + [(1000 + n, ROWS[7][1]) for n in range(5)]
    result_df = queries.document_shards(
        spark, write_table(documents(spark, rows), tmp_path)
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    assignments = result_df.collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_rows
    ]
    assert sort_rows(row[:4] for row in assignments) == sort_rows(expected)

    slots_by_shard = defaultdict(list)
    shards_by_crc = defaultdict(set)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_crc[row.text_crc32].add(row.shard)
    assert sorted(slots_by_shard) == list(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_crc.values())
    assert max(compute_shard_loads(assignments).values()) < 1.02 * min(
        compute_shard_loads(assignments).values()
    )


def test_hot_text_is_spread_across_shards(spark, tmp_path):
    records_df = measure(
        documents(spark, ROWS + [(1000 + n, ROWS[30][1]) for n in range(400)])
    )
    slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(records_df, 8)
    loads = compute_shard_loads(place(records_df, slot_map).collect()).values()
    assert len(slot_map.scattered) == 1 and max(loads) < 1.02 * min(loads)


def test_groups_just_below_shard_size_are_spread_and_flagged(spark, tmp_path):
    rows = [(n, f"{n % 30:0100d}") for n in range(3000)]
    assignments = queries.document_shards(
        spark, write_table(documents(spark, rows), tmp_path)
    ).collect()
    loads = compute_shard_loads(assignments).values()
    assert len(loads) == 24 and max(loads) < 1.02 * min(loads)
    assert all(row.scattered for row in assignments)


def test_groups_stay_colocated_when_spreading_would_not_reduce_skew(spark, tmp_path):
    rows = ROWS + [(1000 + n, ROWS[30][1]) for n in range(20)] + [(2000, "x" * 100_000)]
    store = SlotMapStore(spark, str(tmp_path))
    assert store.rebalance(measure(documents(spark, rows)), 8).scattered == []


def test_adding_shard_versions_slot_map_and_limits_data_movement(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    records_df = measure(docs_df).cache()
    store_path = str(tmp_path / "maps")
    old_map = SlotMapStore(spark, store_path, slots=2048).rebalance(
        records_df, 8, tolerance=0.02
    )
    assert (
        SlotMapStore(spark, store_path).rebalance(records_df, 8, tolerance=0.02)
        == old_map
    )
    new_map = SlotMapStore(spark, store_path).rebalance(records_df, 9, tolerance=0.02)
    assert (
        SlotMapStore(spark, store_path).versions() == [1, 2]
        and len(new_map.owners) == 2048
    )
    assert SlotMapStore(spark, store_path).load(1) == old_map

    assignments = place(records_df, new_map).collect()
    total_size = sum(row.size for row in assignments)
    assert (
        sum(row.size for row in moves(records_df, old_map, new_map).collect())
        < 1.1 * total_size / 9
    )
    assert max(compute_shard_loads(assignments).values()) < 1.03 * total_size / 9
    write_shards(
        docs_df.selectExpr("*", "-1 AS shard"), new_map, str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert sort_rows(written_df.collect()) == sort_rows(
        (row.doc_id, row.shard) for row in assignments
    )


def test_handles_empty_table_and_rejects_more_shards_than_slots(spark, tmp_path):
    records_df = measure(documents(spark, []))
    store = SlotMapStore(spark, str(tmp_path), slots=6)
    assert store.rebalance(records_df, 3).owners == [0, 1, 2, 0, 1, 2]
    assert place(records_df, store.load()).isEmpty()
    with pytest.raises(ValueError):
        store.rebalance(records_df, 7)


@given(
    st.lists(st.tuples(st.integers(-1, 7), st.integers(0, 50)), min_size=1),
    st.integers(1, 6),
)
def test_shard_loads_differ_by_at_most_largest_slot_size(slots, num_shards):
    old_owners, sizes = zip(*slots)
    new_owners = balance_slots(old_owners, sizes, num_shards, tolerance=0)
    loads = [
        sum(size for size, owner in zip(sizes, new_owners) if owner == shard)
        for shard in range(num_shards)
    ]
    assert sum(loads) == sum(sizes) and max(loads) - min(loads) <= max(sizes)
    assert balance_slots(new_owners, sizes, num_shards, tolerance=0) == new_owners
