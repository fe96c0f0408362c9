"""Remove repeated passages using suffix arrays over shards of the corpus.

A byte is removed if it is covered by a fixed-length *window* of bytes that also occurs earlier: in
a document with a smaller ``doc_id``, or earlier in the same one. Windows are matched against the
original input, may overlap, and never cross documents. The result is equivalent to using a single
suffix array over the whole corpus:

1. Texts are split into :mod:`~cabflow.llm.excerpts` such that equal windows share an anchor.
2. Only excerpts with very many copies are deduplicated up front, by a 128-bit digest, so that they
   cannot skew a shard. This step shuffles no text.
3. If an anchor has multiple excerpts (equal or not) or a periodic one, they are sent to that
   anchor's shard. If there are too many for one shard, they are first re-split with longer anchors.
4. :mod:`~cabflow.llm.shard_search` builds each shard's suffix array by external induced sorting,
   and derives the repeated windows from its longest common prefixes.

A null text is treated as empty. Rows with a null id sort last. Different texts with the same id are
ordered by hash, and rows with the same id and text count as one document, whose result is returned
for each row. Texts are searched in full regardless of length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lag,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cabflow.functions.vectorized import Records, pack_list_array, unpack
from cabflow.llm.batches import iter_byte_ranges, map_slices, flatten_to_bytes
from cabflow.llm.excerpts import ALONE, COPY, EXCERPT_FIELDS, RIVAL, cut_excerpts
from cabflow.llm.rows import KEY_COLUMNS, first_row_per_key, key_columns, text_or_empty
from cabflow.llm.shard_search import MIN_WINDOW_BYTES, SPAN_SCHEMA, search_shard
from cabflow.llm.spill import SpillConfig
from cabflow.operators.joins import broadcast_if_small
from cabflow.operators.sequences import all_rows
from cabflow.runtime import store_in_outer_scope, store, working_data

# Columns that locate a text, which is either a whole document or an excerpt being re-split.
_POSITION_COLUMNS = (*KEY_COLUMNS, "offset")

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeat search. Only ``window`` affects the result.

    Attributes:
        window: the minimum length of a repeat, in bytes.
        shard_bytes: the target size of a shard.
        spill: how much of a shard a task keeps in memory.
        sorted_copies: how many copies of one excerpt are suffix-sorted. The actual number can be
            up to twice this.
    """

    window: int = 100
    shard_bytes: int = 12 << 20
    spill: SpillConfig = SpillConfig()
    sorted_copies: int = 64

    def __post_init__(self) -> None:
        if self.window < MIN_WINDOW_BYTES:
            raise ValueError(
                f"window must be at least {MIN_WINDOW_BYTES} bytes, not {self.window}"
            )
        if self.sorted_copies < 1:
            raise ValueError(
                f"sorted_copies must be at least 1, not {self.sorted_copies}"
            )


def find_repeated_spans(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``spans`` for each document that has repeats.

    The spans are the maximal byte ranges to remove, as sorted ``[start, end)`` intervals.
    """
    offset = lit(0).cast("bigint").alias("offset")
    texts = docs.select(
        *key_columns(), offset, text_or_empty().cast("binary").alias("text")
    )
    span_dfs = []
    with working_data():
        for quarters in (1, 2, 3, 4):
            anchor_bytes = config.window * quarters // 4
            classified = store(_classify_excerpts(texts, anchor_bytes, config))
            end = (col("start") + col("size")).alias("end")
            span_dfs.append(classified.where("copy").select(*KEY_COLUMNS, "start", end))
            candidates = store(
                _attach_excerpt_text(classified.where("NOT copy"), texts)
            )
            searchable, texts = (
                _split_skewed_anchors(candidates, config)
                if quarters < 4
                else (candidates, None)
            )
            span_dfs.append(_search_in_shards(searchable, anchor_bytes, config))
            if texts is None:
                break
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        spans = (
            reduce(DataFrame.union, span_dfs).groupBy(*KEY_COLUMNS).agg(sorted_spans)
        )
        return store_in_outer_scope(
            map_slices(
                spans,
                KEY_COLUMNS,
                _merge_spans,
                {"spans": _SPANS_TYPE},
                "spans",
                1 << 20,
            )
        )


def cut_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row."""
    text_bytes = coalesce(col("row.text").cast("binary"), lit(b""))
    return _with_spans(docs, config).select(
        "key.doc_id",
        length(text_bytes).cast("bigint").alias("n_bytes"),
        "spans",
        arrow_udf(_remove_spans_from_bytes, "binary")(text_bytes, "spans").alias(
            "kept"
        ),
    )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` with repeated passages removed from ``text``.

    A multi-byte character split by a span boundary is removed entirely. Documents that consist only
    of repeats are dropped, while null or empty ones are returned unchanged.
    """
    text = arrow_udf(_remove_spans_from_text, "string")(
        col("row.text").cast("binary"), "spans"
    )
    first_span = get("spans", 0)
    is_fully_repeated = coalesce(
        first_span.end - first_span.start == octet_length("row.text"), lit(False)
    )
    rows = _with_spans(docs, config).where(~is_fully_repeated)
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _with_spans(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    spans = find_repeated_spans(docs, config).select(
        struct(*KEY_COLUMNS).alias("key"), "spans"
    )
    rows = docs.select(struct(*key_columns()).alias("key"), struct("*").alias("row"))
    joined = rows.join(spans, "key", "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))


def _classify_excerpts(
    texts: DataFrame, anchor_bytes: int, config: RepeatSearchConfig
) -> DataFrame:
    """Return the excerpts that are a ``copy`` of many earlier ones, or whose anchor recurs.

    To avoid skew, each input slice sends only one excerpt to a given anchor's task. The others are
    already known to qualify, and are partitioned by digest or by position.
    """
    copies = config.sorted_copies
    kernel = partial(
        cut_excerpts, window=config.window, anchor_bytes=anchor_bytes, copies=copies
    )
    excerpts = map_slices(texts, _POSITION_COLUMNS, kernel, EXCERPT_FIELDS)
    role = col("role")
    digest_cols = ("digest_high", "digest_low")
    partition_key = (
        when(role == COPY, xxhash64(*KEY_COLUMNS, "start"))
        .when(role == RIVAL, col("digest_high"))
        .otherwise(col("anchor"))
    )
    window_spec = Window.partitionBy(partition_key).orderBy(
        *digest_cols, asc_nulls_last("doc_id"), "variant", "start"
    )
    digest = struct(*digest_cols)
    position = struct(*KEY_COLUMNS, "start")
    classified = excerpts.withColumns(
        {
            "copy": (role == COPY)
            | lag(digest, copies).over(window_spec).eqNullSafe(digest),
            "rivalled": (role > ALONE) | (count("*").over(all_rows(window_spec)) > 1),
            "repeated_row": lag(position).over(window_spec).eqNullSafe(position),
        }
    )
    selected = classified.where("(copy OR rivalled) AND NOT repeated_row")
    return selected.select(*_POSITION_COLUMNS, "start", "size", "anchor", "copy")


def _attach_excerpt_text(excerpts: DataFrame, texts: DataFrame) -> DataFrame:
    """Join excerpts to their source texts and return each as its own text, with its ``anchor``."""
    join_key = struct(*_POSITION_COLUMNS).alias("place")
    ranges = collect_set(struct("start", "size", "anchor")).alias("wanted")
    unique_texts = first_row_per_key(
        texts.select(join_key, "text"), "place", col("place.offset")
    )
    joined = unique_texts.join(excerpts.groupBy(join_key).agg(ranges), "place")
    fields = {"offset": "bigint", "text": "binary", "size": "int", "anchor": "bigint"}
    return map_slices(
        joined.select("place.*", "text", "wanted"),
        KEY_COLUMNS,
        _extract_excerpts,
        fields,
    )


def _extract_excerpts(batch: pa.RecordBatch) -> Records:
    ranges, _ = unpack(batch["wanted"])
    data, offsets = flatten_to_bytes(batch["text"])
    starts = (offsets[:-1] - batch["offset"].to_numpy())[ranges["owner"]] + ranges[
        "start"
    ]
    texts = pa.array(
        iter_byte_ranges(data, starts, starts + ranges["size"]), pa.binary()
    )
    return {**ranges, "offset": ranges["start"], "text": texts}


def _split_skewed_anchors(
    candidates: DataFrame, config: RepeatSearchConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Split excerpts into those whose anchor fits in a quarter of a shard, and the rest or None."""
    anchor_sizes = candidates.groupBy("anchor").agg(F.sum("size").alias("volume"))
    hot_anchors = store(
        anchor_sizes.where(col("volume") > config.shard_bytes // 4).select("anchor")
    )
    if not (num_hot := hot_anchors.count()):
        return candidates, None
    hot_anchors = broadcast_if_small(hot_anchors, num_hot)
    skewed = candidates.join(hot_anchors, "anchor", "semi").select(
        *_POSITION_COLUMNS, "text"
    )
    return candidates.join(hot_anchors, "anchor", "anti"), skewed


def _search_in_shards(
    excerpts: DataFrame, anchor_bytes: int, config: RepeatSearchConfig
) -> DataFrame:
    total_bytes = excerpts.agg(F.sum("size")).first()[0] or 0
    parallelism = excerpts.sparkSession.sparkContext.defaultParallelism
    shards = excerpts.repartition(
        max(math.ceil(total_bytes / config.shard_bytes), parallelism), "anchor"
    )
    sorted_shards = shards.sortWithinPartitions(
        asc_nulls_last("doc_id"), "variant", "offset"
    )
    search_kwargs = {
        "window": config.window,
        "anchor_bytes": anchor_bytes,
        "spill": config.spill,
    }
    return sorted_shards.mapInArrow(partial(search_shard, **search_kwargs), SPAN_SCHEMA)


def _merge_spans(batch: pa.RecordBatch) -> Records:
    spans, _ = unpack(batch["spans"])
    row_offsets = spans["owner"] * (spans["end"].max() + 1)
    running_max_end = np.maximum.accumulate(spans["end"] + row_offsets)
    group_starts = np.flatnonzero(
        spans["start"] + row_offsets > np.append(-1, running_max_end[:-1])
    )
    merged = [
        spans["start"][group_starts],
        np.maximum.reduceat(spans["end"], group_starts),
    ]
    structs = pa.StructArray.from_arrays(merged, ["start", "end"])
    return {"spans": pack_list_array(structs, spans["owner"][group_starts], len(batch))}


def _bytes_outside_spans(text: pa.Scalar, spans: pa.Scalar) -> list[bytes]:
    data = text.as_py()
    bounds = [
        0,
        *(bound for span in spans.as_py() for bound in span.values()),
        len(data),
    ]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, map(_bytes_outside_spans, texts, spans)), pa.binary())


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: pa.Scalar, row_spans: pa.Scalar) -> str | None:
        if not text.is_valid:
            return None
        return "".join(
            part.decode(errors="ignore")
            for part in _bytes_outside_spans(text, row_spans)
        )

    return pa.array(map(remove_spans, texts, spans), pa.string())
