"""Partition documents into size-balanced shards using a fixed number of virtual slots.

Each document is assigned to a slot by the hash of its text, so exact duplicates are co-located. A
:class:`SlotMap` maps slots to shards. Rebalancing never rehashes: it reassigns as few slots as it
can and saves the updated map as a new version. The largest duplicate groups (hot keys) are salted
by ``doc_id`` across all slots, but only if keeping them together leaves the shards skewed.

A null text counts as zero bytes. Texts are never split, even if that makes one shard larger than
the others. Duplicate rows get consecutive positions, and an empty table produces a map with slots
assigned round-robin.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    crc32,
    from_json,
    get,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from cabflow.llm.rows import key_columns, text_or_empty
from cabflow.operators.sequences import earlier_rows
from cabflow.sources.files import Location

# Bytes per record in addition to its text, for the ID.
RECORD_OVERHEAD = 8

# Number of buckets per shard in which row numbers are computed independently.
_LANES = 512


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment.

    Attributes:
        owners: Shard ID for each slot.
        scattered: Text hashes of the hot keys, whose duplicates are salted across slots. There are
            fewer of these than slots.
    """

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    def scatters(self, variant: Column) -> Column:
        """Return whether a text hash is salted, meaning its duplicates may span shards."""
        return array_contains(_array_literal(self.scattered, "bigint"), variant)

    def slot(self, doc_id: Column, variant: Column) -> Column:
        """Return the virtual slot of a document."""
        salted_key = when(self.scatters(variant), xxhash64(variant, doc_id)).otherwise(
            variant
        )
        return pmod(salted_key, len(self.owners)).cast("int")

    def shard(self, slot: Column) -> Column:
        """Return the shard that owns a slot."""
        return get(_array_literal(self.owners, "int"), slot)


class SlotMapStore:
    """Append-only store that keeps each slot map version as a small, immutable file in a folder."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = 8192) -> None:
        """``slots`` applies only to the first version; the slot count is fixed after that."""
        self._folder = Location(spark, folder)
        self._slots = slots

    def versions(self) -> list[int]:
        """Return the stored version numbers, oldest first."""
        names = self._folder.children()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def load(self, version: int | None = None) -> SlotMap:
        """Load a version, defaulting to the latest, or an unassigned map if the store is empty."""
        version = version or max(self.versions(), default=0)
        if not version:
            return SlotMap(0, 0, [-1] * self._slots, [])
        return SlotMap(**json.loads(self._file(version).read_text()))

    def rebalance(
        self,
        records_df: DataFrame,
        shards: int,
        tolerance: float = 0.005,
        salting_margin: float = 0.015,
    ) -> SlotMap:
        """Rebalance the latest map for ``records_df`` and save a new version if it changed.

        Args:
            records_df: Output of :func:`measure`. Scanned three times, plus once per additional set
                of hot keys tried.
            tolerance: Allowed size difference between the largest and smallest shard before slots
                are moved, as a fraction of the mean.
            salting_margin: Additional imbalance accepted in order to salt fewer duplicate groups.
        """
        latest = self.load()
        if not 0 < shards <= len(latest.owners):
            raise ValueError(
                f"shards must be from 1 to {len(latest.owners)}, not {shards}"
            )
        candidates = []
        for hot_keys in _iter_hot_key_sets(records_df, shards, len(latest.owners)):
            updated = replace(latest, shards=shards, scattered=hot_keys)
            slot = updated.slot(col("doc_id"), col("variant"))
            size_by_slot = dict(
                records_df.groupBy(slot.alias("slot")).sum("size").collect()
            )
            sizes = [
                size_by_slot.get(slot_id, 0) for slot_id in range(len(latest.owners))
            ]
            owners = balance_slots(latest.owners, sizes, shards, tolerance)
            candidates.append(
                (
                    _shard_imbalance(owners, sizes, shards),
                    replace(updated, owners=owners),
                )
            )
            if candidates[-1][0] <= tolerance + salting_margin:
                break
        max_imbalance = (
            max(min(imbalance for imbalance, _ in candidates), tolerance)
            + salting_margin
        )
        updated = next(
            candidate
            for imbalance, candidate in candidates
            if imbalance <= max_imbalance
        )
        return latest if updated == latest else self._add(updated)

    def _add(self, slot_map: SlotMap) -> SlotMap:
        new_map = replace(slot_map, version=slot_map.version + 1)
        temp_file = self._folder / f"{uuid.uuid4().hex}.draft"
        temp_file.write_text(json.dumps(asdict(new_map)))
        temp_file.rename(self._file(new_map.version))
        return new_map

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:06d}.json"


def measure(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``size`` in bytes and the ``text_crc32`` checksum per row."""
    text_bytes = text_or_empty().cast("binary")
    size = length(text_bytes).cast("bigint") + RECORD_OVERHEAD
    return docs_df.select(
        *key_columns(), size.alias("size"), crc32(text_bytes).alias("text_crc32")
    )


def place(records_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, zero-based ``position`` within each shard.

    Rows are ordered by hash so that duplicate texts are spread out. Scans ``records_df`` twice.
    """
    slot = slot_map.slot(col("doc_id"), col("variant"))
    row_hash = xxhash64("doc_id", "variant")
    assigned_df = records_df.withColumn("virtual_slot", slot).withColumns(
        {"shard": slot_map.shard(col("virtual_slot")), "_lane": pmod(row_hash, _LANES)}
    )
    preceding_count = F.sum("count").over(
        earlier_rows(Window.partitionBy("shard").orderBy("_lane"))
    )
    bucket_counts_df = assigned_df.groupBy("shard", "_lane").count()
    offsets_df = bucket_counts_df.select(
        "shard", "_lane", coalesce(preceding_count, lit(0)).alias("_start")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "_lane").orderBy(row_hash)
    )
    return assigned_df.join(offsets_df.hint("shuffle_hash"), ["shard", "_lane"]).select(
        *records_df.columns,
        "virtual_slot",
        "shard",
        (col("_start") + row_number - 1).alias("position"),
    )


def write_shards(docs_df: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write documents to a new folder as evenly sized Parquet files, partitioned by ``shard``.

    An existing ``shard`` column is replaced.
    """
    sharded_df = docs_df.withColumn(
        "shard", slot_map.shard(slot_map.slot(*key_columns()))
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def moves(records_df: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Return the records that change shard between two maps, with ``source`` and ``target``."""
    source, target = (
        m.shard(m.slot(col("doc_id"), col("variant"))) for m in (old_map, new_map)
    )
    return records_df.withColumns({"source": source, "target": target}).where(
        "source != target"
    )


def balance_slots(
    owners: Sequence[int], sizes: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    """Return a balanced slot-to-shard assignment, keeping existing owners where possible.

    Slots without a valid owner go to the least loaded shard, largest first. Slots then move from
    the most loaded shard to the least loaded while that narrows a gap exceeding the tolerance.
    """
    owners, loads = list(owners), [0] * shards
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]

    def assign_slot(slot: int, shard: int) -> None:
        owners[slot] = shard
        loads[shard] += sizes[slot]
        if sizes[slot]:
            insort(slots_by_shard[shard], (sizes[slot], slot))

    unassigned = [slot for slot, shard in enumerate(owners) if not 0 <= shard < shards]
    for slot in set(range(len(owners))).difference(unassigned):
        assign_slot(slot, owners[slot])
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        assign_slot(slot, loads.index(min(loads)) if sizes[slot] else slot % shards)

    mean_load = sum(sizes) / shards
    while True:
        target = loads.index(min(loads))
        overloaded = [
            shard
            for shard, slots in enumerate(slots_by_shard)
            if slots
            and loads[shard] - loads[target] > max(slots[0][0], tolerance * mean_load)
        ]
        if not overloaded:
            return owners
        source = max(overloaded, key=loads.__getitem__)
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        size, slot = slots_by_shard[source].pop(
            max(bisect_right(slots_by_shard[source], (ideal_size, len(owners))) - 1, 0)
        )
        loads[source] -= size
        assign_slot(slot, target)


def _iter_hot_key_sets(
    records_df: DataFrame, shards: int, slots: int
) -> Iterator[list[int]]:
    """Yield growing sets of hot keys, halving the group size threshold from a shard to a slot."""
    total_size = records_df.agg(F.sum("size")).first()[0] or 0
    groups_df = records_df.groupBy("variant").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    large_groups = groups_df.where(
        (col("size") > total_size / slots) & (col("rows") > 1)
    ).collect()
    previous_keys = None
    for halvings in range((slots // shards).bit_length() + 1):
        hot_keys = sorted(
            row.variant
            for row in large_groups
            if row.size > total_size / (shards << halvings)
        )
        if hot_keys != previous_keys:
            yield hot_keys
        previous_keys = hot_keys


def _shard_imbalance(owners: Sequence[int], sizes: Sequence[int], shards: int) -> float:
    """Return the size gap between the largest and smallest shard as a fraction of the mean."""
    loads = [0] * shards
    for owner, size in zip(owners, sizes):
        loads[owner] += size
    return (max(loads) - min(loads)) * shards / max(sum(loads), 1)


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
