"""Merkle manifests: a root digest for a dataset, and a short inclusion proof for each document.

Each row is a leaf. A source's leaves, ordered by ``doc_id``, form a tree whose root is that
source's *subroot*. The subroots, ordered by source, form the tree of the dataset *root*. While a
level has more than one node, each group of 16 consecutive nodes is hashed into a parent. A final
partial group is hashed too, even if it has only one node.

Trees are stored as *blocks*: aligned subtrees a few levels high, each stored as one row in van Emde
Boas layout. The roots of one tier of blocks are the leaves of the next, and proofs recurse the same
way. A source of any size is thus distributed across the cluster, and only the root is collected to
the driver.

Nulls are hashed as ``-``, which distinguishes them from empty strings. Null sources and IDs sort
first. Rows with the same ID are ordered by leaf digest, and each duplicate row gets its own leaf.
Text of any length is hashed in full and never shuffled. Other columns are ignored regardless of
their names. An empty table has no root, and no document verifies against it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabflow.functions.vectorized import Records
from cabflow.llm.batches import map_slices, flatten_to_bytes
from cabflow.llm.rows import join_salting_hot_keys
from cabflow.llm.veb import DIGEST_BYTES, VebBlock, VebLayout
from cabflow.operators.joins import measured
from cabflow.operators.sequences import Sequences, all_rows, earlier_rows
from cabflow.runtime import materialize, store
from cabflow.sources.files import Location

# For each level from the leaf up, the hex digests of the siblings on either side of the path.
PROOF_TYPE = "array<struct<left: string, right: string>>"

_BLOCK_FIELDS = {"leaves": "int", "height": "int", "nodes": "binary"}
_PROOF_BATCH_SIZE = 512


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The columns hashed into a leaf and the tree's fan-out. ``block_height`` affects no digest."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 16
    block_height: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_height < 1:
            raise ValueError(
                f"A node needs two children, and a block one level: {self}"
            )

    @property
    def block_leaves(self) -> int:
        """The number of leaves in a full block."""
        return self.fan_out**self.block_height

    def leaf(self) -> Column:
        """Return a row's hex digest, with each field encoded as ``<byte length>:<value>``."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(v).cast("string"), lit(":"), v) for v in values
        )
        return sha2(
            concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and a :data:`PROOF_TYPE` proof, without the manifest."""
    return aggregate(
        proof, leaf, lambda acc, level: sha2(concat(level.left, acc, level.right), 256)
    )


def concat_proof_siblings(proof: Column) -> Column:
    """Concatenate the siblings of a :data:`PROOF_TYPE` proof, level by level and left to right."""
    return array_join(
        transform(proof, lambda level: concat(level.left, level.right)), ""
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset.

    Attributes:
        entries: the ``tree``, ``doc_id``, ``digest`` and ``position`` of each leaf.
        tiers: the blocks of each tier, from the documents up to the root. ``parent_tree`` and
            ``parent_position`` locate a block's root in the next tier.
        source_tiers: the number of tiers that belong to the per-source trees.
    """

    root: str | None
    shape: MerkleTreeConfig
    source_tiers: int
    entries: DataFrame
    tiers: Sequence[DataFrame]

    @classmethod
    def build(
        cls, docs: DataFrame, shape: MerkleTreeConfig = MerkleTreeConfig()
    ) -> Manifest:
        """Build the manifest for ``docs``, scanning them only once."""
        leaves = docs.select(
            *_document_key_columns(), unhex(shape.leaf()).alias("digest")
        )
        entries = store(_add_leaf_positions(leaves, "tree", ["doc_id", "digest"]))
        *lower_tiers, subroot_blocks = _build_tiers(entries, shape)

        positioned = _add_leaf_positions(
            subroot_blocks.withColumn("parent_tree", lit("")), "parent_tree", ["tree"]
        )
        subroot_blocks = store(
            positioned.withColumn("parent_position", col("position")).drop("position")
        )
        upper_tiers = _build_tiers(_roots_as_leaves(subroot_blocks), shape)
        root_row = _roots_as_leaves(upper_tiers[-1]).first()
        root = root_row.digest.hex() if root_row else None
        return cls(
            root,
            shape,
            len(lower_tiers) + 1,
            entries,
            [*lower_tiers, subroot_blocks, *upper_tiers],
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest saved by :meth:`write`."""
        metadata = json.loads(Location(spark, f"{folder}/manifest.json").read_text())
        tiers = [
            spark.read.parquet(f"{folder}/tier-{n}") for n in range(metadata["tiers"])
        ]
        entries = spark.read.parquet(f"{folder}/entries")
        return cls(
            metadata["root"],
            MerkleTreeConfig(**metadata["shape"]),
            metadata["source_tiers"],
            entries,
            tiers,
        )

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. It is not readable until the write completes."""
        self.entries.write.parquet(f"{folder}/entries")
        for tier, blocks in enumerate(self.tiers):
            blocks.write.parquet(f"{folder}/tier-{tier}")
        metadata = {
            "root": self.root,
            "shape": asdict(self.shape),
            "source_tiers": self.source_tiers,
        }
        metadata_file = Location(self.entries.sparkSession, f"{folder}/manifest.json")
        metadata_file.write_text(json.dumps(metadata | {"tiers": len(self.tiers)}))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify documents against the manifest entries with the same source and ID.

        If several entries share that key, a row is compared with the first one that has the same
        digest, falling back to the first entry. A row with no entry fails verification and has a
        null leaf and proof.

        Returns:
            For each row: ``doc_id``, ``source``, the recorded ``leaf``, ``subroot``, ``root`` and
            ``proof``, the ``folded_root`` recomputed from its current content, and ``verified``.
        """
        claims = self._locate(
            docs.select(
                *_document_key_columns(), "source", self.shape.leaf().alias("claimed")
            )
        )
        request = struct("doc_id", "source", "claimed").alias("request")
        matched = claims.where(isnotnull("position")).select(
            "tree", "position", request
        )
        unmatched = claims.where(isnull("position")).select(request)
        proofs = self._prove(matched, tier=0).unionByName(
            unmatched, allowMissingColumns=True
        )
        return proofs.select(
            *("request.doc_id", "request.source", "leaf", "subroot"),
            lit(self.root).cast("string").alias("root"),
            "proof",
            compute_root_from_proof(col("request.claimed"), col("proof")).alias(
                "folded_root"
            ),
        ).withColumn(
            "verified", coalesce(col("folded_root") == col("root"), lit(False))
        )

    def differences(self, newer: Manifest) -> DataFrame:
        """Diff this manifest against a newer one, without reading any document text.

        Unlike :meth:`verify`, this also detects deleted documents. Nothing is read if the roots are
        equal, and entries are compared only in blocks whose roots differ. Inserting or deleting a
        document shifts the subsequent leaves of its source, so all their blocks are compared.

        Returns:
            For each changed ``doc_id`` and ``source``, the number of rows ``added`` and
            ``removed``. A modified row counts as both, and duplicate rows are counted individually.
        """
        if tuple(self.shape.fields) != tuple(newer.shape.fields):
            raise ValueError(
                f"The leaves cover different fields: {self.shape}, {newer.shape}"
            )
        if self.root == newer.root:
            old = new = self.entries.limit(0)
        else:
            old = self._entries_outside(newer)
            new = newer._entries_outside(self)
        deltas = old.withColumn("net", lit(-1)).unionByName(
            new.withColumn("net", lit(1))
        )
        net = col("net")
        leaf_deltas = deltas.groupBy("tree", "doc_id", "digest").agg(
            F.sum(net).alias("net")
        )
        source = when(col("tree") != "", substr("tree", lit(2))).alias("source")
        return (
            leaf_deltas.where(net != 0)
            .groupBy("doc_id", source)
            .agg(
                F.sum(greatest(net, lit(0))).alias("added"),
                F.sum(greatest(-net, lit(0))).alias("removed"),
            )
        )

    def _entries_outside(self, other: Manifest) -> DataFrame:
        """Return the entries in tier-0 blocks that have no identical block in ``other``."""
        own_roots, other_roots = (
            _roots_as_leaves(manifest.tiers[0]).drop("total")
            for manifest in (self, other)
        )
        changed_blocks = own_roots.join(
            other_roots, own_roots.columns, "anti"
        ).selectExpr("tree", "position AS block")
        block = expr(f"position DIV {self.shape.block_leaves}").alias("block")
        return self.entries.select("*", block).join(
            measured(changed_blocks), ["tree", "block"], "semi"
        )

    def _locate(self, claims: DataFrame) -> DataFrame:
        """Add the ``position`` of the entry to verify each claim against, or null if none."""
        doc_key = struct("tree", "doc_id").alias("name")
        min_position = F.min("position")
        positions_by_key = self.entries.groupBy(doc_key).agg(
            min_position.alias("position"), (count("*") > 1).alias("ambiguous")
        )
        row_id = monotonically_increasing_id().alias("serial")
        claims = store(claims.select("*", row_id)).select("*", doc_key)
        claims = store(
            join_salting_hot_keys(claims, positions_by_key, ["name"], ["serial"]).drop(
                "name"
            )
        )
        if claims.where("ambiguous").isEmpty():
            return claims
        leaf = lower(F.hex("digest")).alias("claimed")
        positions_by_leaf = self.entries.groupBy(doc_key, leaf).agg(
            min_position.alias("equal")
        )
        keyed_claims = claims.select("*", doc_key)
        joined = join_salting_hot_keys(
            keyed_claims, positions_by_leaf, ["name", "claimed"], ["serial"]
        )
        return store(joined.withColumn("position", coalesce("equal", "position")))

    def _prove(self, requests: DataFrame, tier: int) -> DataFrame:
        """Return ``leaf``, ``subroot`` and ``proof`` for each ``request`` for a tree position."""
        block_size = self.shape.block_leaves
        join_keys = ["tree", "block"]
        requests = requests.withColumn("block", expr(f"position DIV {block_size}"))
        if tier == 0:
            request_groups = Sequences.of(requests, join_keys, ["position"])
        else:
            request_groups = Sequences(requests, join_keys, ["position"])
        request_list = collect_list(
            struct((col("position") % block_size).alias("slot"), "request")
        )
        blocks = request_groups.rows.groupBy(*request_groups.piece_keys).agg(
            request_list.alias("asked")
        )
        blocks = blocks.join(self.tiers[tier], join_keys)

        if tier + 1 < len(self.tiers):
            parent_requests = self.tiers[tier].join(
                requests.select(*join_keys).distinct(), join_keys, "semi"
            )
            parent_requests = parent_requests.select(
                *_parent(), struct(*join_keys).alias("request")
            )
            parent_proofs = self._prove(store(parent_requests), tier + 1).select(
                "request.*", "subroot", "proof"
            )
            blocks = blocks.join(parent_proofs, join_keys)
        else:
            root_columns = {
                "subroot": lit(None).cast("string"),
                "proof": array().cast(PROOF_TYPE),
            }
            blocks = blocks.withColumns(root_columns)

        proof_fields = StructType.fromDDL(
            f"leaf string, inside {PROOF_TYPE}, subroot string, proof {PROOF_TYPE}"
        )
        schema = StructType([requests.schema["request"], *proof_fields]).toNullable()
        extract_proofs = partial(
            _extract_block_proofs,
            fan_out=self.shape.fan_out,
            schema=to_arrow_schema(schema),
        )
        proofs = blocks.select("asked", *_BLOCK_FIELDS, "subroot", "proof").mapInArrow(
            extract_proofs, schema
        )
        subroot = col("leaf" if tier == self.source_tiers else "subroot").alias(
            "subroot"
        )
        return proofs.select(
            "request", "leaf", subroot, concat("inside", "proof").alias("proof")
        )


def _document_key_columns() -> list[Column]:
    """Return a document's key columns. ``tree`` is never null and sorts like ``source``."""
    tree = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
    return [tree.alias("tree"), col("doc_id")]


def _parent() -> list[Column]:
    return [col("parent_tree").alias("tree"), col("parent_position").alias("position")]


def _roots_as_leaves(blocks: DataFrame) -> DataFrame:
    """Return the root of each block as a leaf of the next tier."""
    return blocks.select(
        *_parent(), "total", substring("nodes", 1, DIGEST_BYTES).alias("digest")
    )


def _add_leaf_positions(
    df: DataFrame, tree_col: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its tree, and the tree's ``total`` row count.

    Rows are range-partitioned evenly, so a large tree causes no skew. The window runs only over
    the per-partition row counts.
    """
    df = df.drop("total")
    sort_cols = [tree_col, *sort_cols, "serial"]
    row_id = monotonically_increasing_id()
    partitioned = store(df.withColumn("serial", row_id)).repartitionByRange(*sort_cols)
    id_columns = {"serial": row_id, "range": spark_partition_id()}
    sorted_df = materialize(
        partitioned.sortWithinPartitions(*sort_cols).withColumns(id_columns)
    )

    window = Window.partitionBy(tree_col).orderBy("range")
    partition_sizes = sorted_df.groupBy(tree_col, "range").agg(
        F.min("serial").alias("first"), count("*").alias("n")
    )
    preceding_count = coalesce(F.sum("n").over(earlier_rows(window)), lit(0))
    total = F.sum("n").over(all_rows(window))
    offsets = partition_sizes.withColumns(
        {"shift": preceding_count - col("first"), "total": total}
    )
    position = (col("serial") + col("shift")).alias("position")
    return sorted_df.join(measured(offsets), [tree_col, "range"]).select(
        *df.columns, position, "total"
    )


def _build_tiers(leaves: DataFrame, shape: MerkleTreeConfig) -> list[DataFrame]:
    """Build blocks over the leaves, then recursively over their roots, until each tree has one.

    A tree that finishes before the others is carried up in single-node blocks, with no further
    hashing. ``total`` is a tree's leaf count in ``leaves``, and its block count in a returned tier.
    """
    block_size = shape.block_leaves
    digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    block = expr(f"position DIV {block_size}").alias("block")
    grouped = leaves.groupBy("tree", block, "total").agg(digests.alias("digests"))
    kernel = partial(_hash_blocks, shape=shape)
    hashed = map_slices(
        grouped, ["tree", "block", "total"], kernel, _BLOCK_FIELDS, "digests", 1 << 16
    )
    parent_columns = {"parent_tree": col("tree"), "parent_position": col("block")}
    blocks = store(
        hashed.withColumns(
            parent_columns | {"total": expr(f"(total - 1) DIV {block_size} + 1")}
        )
    )
    if blocks.where("total > 1").isEmpty():
        return [blocks]
    return [blocks, *_build_tiers(_roots_as_leaves(blocks), shape)]


def _hash_blocks(batch: pa.RecordBatch, shape: MerkleTreeConfig) -> Records:
    blocks = {name: [] for name in _BLOCK_FIELDS}
    for digests, total in zip(batch["digests"], batch["total"].to_pylist()):
        height = sum(
            shape.fan_out**level < total for level in range(shape.block_height)
        )
        layout = VebLayout(len(digests), height, shape.fan_out)
        nodes = bytes(
            VebBlock.build(layout, flatten_to_bytes(digests.values)[0].tobytes())
        )
        for column, value in zip(blocks.values(), (len(digests), height, nodes)):
            column.append(value)
    return blocks


def _extract_block_proofs(
    batches: Iterator[pa.RecordBatch], fan_out: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Emit one row per requested leaf, with its sibling digests within the block."""
    for batch in batches:
        for row_idx, block_requests in enumerate(batch["asked"]):
            num_leaves, height, nodes = (
                batch[name][row_idx].as_py() for name in _BLOCK_FIELDS
            )
            block = VebBlock(VebLayout(num_leaves, height, fan_out), nodes)
            for start in range(0, len(block_requests), _PROOF_BATCH_SIZE):
                slots, requests = block_requests.values[
                    start : start + _PROOF_BATCH_SIZE
                ].flatten()
                slots = slots.to_numpy()
                parent_proofs = batch.select(["subroot", "proof"]).take(
                    np.full(len(slots), row_idx)
                )
                columns = [
                    requests,
                    block.leaves(slots),
                    block.siblings(slots),
                    *parent_proofs.columns,
                ]
                yield pa.record_batch(columns, schema=schema)
