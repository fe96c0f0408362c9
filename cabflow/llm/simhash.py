"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparison.

Documents with the same fingerprint are first collapsed into a single node. The distinct
fingerprints are then packed into *tiles*, each with a single population count (popcount). Two tiles
are compared, using XOR and bit count, only if their popcounts differ by at most the radius.

To keep the work proportional to the corpus size, tiles are built within buckets called *cells*. The
64 bits are split into ``radius + 1`` bands, so fingerprints within the radius match exactly in at
least one band. A cell holds the fingerprints that share some bits of one band, so every matching
pair shares a cell. A skewed cell just has more tiles, whose pairs are distributed across all tasks.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    isnull,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cabflow.functions.vectorized import Records, expand_ranges
from cabflow.llm.batches import (
    iter_byte_ranges,
    map_slices,
    flatten_to_bytes,
    split_words,
)
from cabflow.llm.rows import (
    KEY_COLUMNS,
    filter_kept_documents,
    select_keyed_texts,
    salted_join,
    spanning_forest,
    add_connected_components,
)
from cabflow.operators.joins import measured
from cabflow.runtime import store_in_outer_scope, materialize, working_data

SHINGLE_SEED = 42

_TILES_PER_CELL = 16
_BLOCK_ROWS = 32


def compute_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``variant`` and the 64-bit SimHash ``fingerprint`` for every row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the shingles. A text shorter than one shingle is
    treated as a single shingle. Null texts and texts without words have a fingerprint of zero.
    """
    kernel = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_slices(
        select_keyed_texts(docs_df),
        KEY_COLUMNS,
        kernel,
        {"fingerprint": "bigint"},
        limit=1 << 20,
    )


def group_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Returns:
        One row per input row, with the columns of :func:`compute_fingerprints`, ``component_id``
        (the group's smallest ``doc_id``, null only if all are null) and ``kept``, which is true for
        one representative document per group and for exact duplicates of that row.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"radius must be from 0 to 63, not {radius}")
    with working_data():
        fingerprints_df = materialize(
            compute_fingerprints(docs_df, shingle_words).toDF(*KEY_COLUMNS, "node")
        )
        sort_key = struct(isnull("doc_id").alias("anonymous"), *KEY_COLUMNS)
        nodes_df = materialize(
            fingerprints_df.groupBy("node").agg(F.min(sort_key).alias("first"))
        )
        nodes_df = materialize(
            add_connected_components(
                nodes_df, find_hamming_edges(nodes_df, radius, tile_size)
            )
        )
        leaders_df = nodes_df.groupBy("component").agg(F.min("first").alias("leader"))
        node_leaders_df = salted_join(
            nodes_df, leaders_df, ["component"], ["node"]
        ).select("node", "leader")
        return store_in_outer_scope(
            salted_join(fingerprints_df, node_leaders_df, ["node"], KEY_COLUMNS).select(
                *KEY_COLUMNS,
                col("node").alias("fingerprint"),
                col("leader.doc_id").alias("component_id"),
                (sort_key == col("leader")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` per :func:`group_near_duplicates` group."""
    return filter_kept_documents(
        docs_df, group_near_duplicates(docs_df, shingle_words, radius)
    )


def find_hamming_edges(nodes_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return edges (``a``, ``b``) between ``node`` values within Hamming distance ``radius``.

    Redundant edges may be omitted, but the connected components match those of the full graph.
    """
    tiles_df = materialize(_tiles(nodes_df, radius, tile_size))
    tile_keys_df = tiles_df.select("tile", "tile.cell", "tile.ones")
    candidate_popcount = explode(sequence("ones", col("ones") + radius))
    tile_pairs_df = (
        tile_keys_df.select(
            col("tile").alias("left"), "cell", candidate_popcount.alias("ones")
        )
        .join(tile_keys_df.withColumnRenamed("tile", "right"), ["cell", "ones"])
        .where(col("left") <= col("right"))
        .join(tiles_df.toDF("left", "left_prints"), "left")
        .join(tiles_df.toDF("right", "right_prints").hint("merge"), "right")
        .select("left_prints", "right_prints")
    )
    kernel = partial(_compare_tiles, radius=radius)
    edge_schema = {"a": "bigint", "b": "bigint"}
    return map_slices(
        tile_pairs_df,
        [],
        kernel,
        edge_schema,
        sized_by="left_prints",
        limit=16 * tile_size,
    )


def _tiles(nodes_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Pack fingerprints into tiles of about ``tile_size``, keyed by cell, popcount and salt."""
    band_width = 64 // (radius + 1)
    num_cells = max(nodes_df.count() / (_TILES_PER_CELL * tile_size), radius + 1)
    cell_bits = min(math.ceil(math.log2(num_cells)), band_width)
    cell_ids = [
        shiftrightunsigned("node", band * band_width).bitwiseAND((1 << cell_bits) - 1)
        + (band << cell_bits)
        for band in range(radius + 1)
    ]
    members_df = nodes_df.select(
        "node", bit_count("node").alias("ones"), explode(array(*cell_ids)).alias("cell")
    )
    counts_df = measured(members_df.groupBy("cell", "ones").count())
    salt = pmod(xxhash64("node"), ceil(col("count") / tile_size)).alias("stripe")
    return (
        members_df.join(counts_df, ["cell", "ones"])
        .groupBy(struct("cell", "ones", salt).alias("tile"))
        .agg(collect_list("node").alias("prints"))
    )


def _compare_tiles(batch: pa.RecordBatch, radius: int) -> Records:
    left_matches, right_matches = [], []
    for left, right in zip(batch["left_prints"], batch["right_prints"]):
        left = left.values.to_numpy()
        right = right.values.to_numpy()
        for start in range(0, len(left), _BLOCK_ROWS):
            block = left[start : start + _BLOCK_ROWS]
            distance = np.bitwise_count((block[:, None] ^ right).view(np.uint64))
            row, column = np.divmod(np.flatnonzero(distance <= radius), len(right))
            left_matches.append(block[row])
            right_matches.append(right[column])
    return spanning_forest(np.concatenate(left_matches), np.concatenate(right_matches))


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> Records:
    words, doc_offsets = split_words(pc.ascii_lower(batch["text"]))
    text_bytes, word_offsets = flatten_to_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    word_counts = np.diff(doc_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    doc_idx, starts = expand_ranges(doc_offsets[:-1], doc_offsets[:-1] + shingle_counts)
    ends = np.minimum(starts + shingle_words, doc_offsets[1:][doc_idx])
    shingles = iter_byte_ranges(
        text_bytes, word_offsets[starts], word_offsets[ends] - 1
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"fingerprint": majority_bits.view("<i8").ravel()}
