"""Run NumPy kernels on array columns, for the few steps that are awkward or slow in Spark SQL.

Spark partitions, shuffles and sorts the data and packs it into arrays of bounded length. A *kernel*
then processes a batch of these rows at once, with their arrays flattened into contiguous buffers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Records in columnar form. The "owner" column holds each record's parent row index in the batch.
Records = dict[str, np.ndarray]

# Maps each column name to its Spark DDL type.
Fields = dict[str, str]

# Input size limit per kernel call, because a kernel needs many times its input size in memory.
# A single row is never split, even if it exceeds the limit.
_MAX_KERNEL_BYTES = 1 << 20

# Spark sends 10,000 rows per Arrow batch, so long arrays are split into rows of this many elements.
_SLICE_LENGTH = 8


def struct_type_ddl(fields: Fields) -> str:
    """Return the DDL string for a struct with the given fields."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {dtype}" for name, dtype in fields.items())
        + ">"
    )


def flat_map(
    df: DataFrame,
    keep: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Records],
    fields: Fields,
    long_array: str | None = None,
) -> DataFrame:
    """Apply a kernel to Arrow batches and return one row per output record.

    Each row has the ``keep`` columns of its parent input row, followed by the record's ``fields``.

    Args:
        long_array: the array column that dominates row size. It is sent to the worker in slices so
            that worker memory does not grow with task size. The kernel still receives whole rows.
    """
    kernel_schema = StructType.fromDDL(struct_type_ddl(fields))
    schema = StructType(
        [*(df.schema[name] for name in keep), *kernel_schema]
    ).toNullable()
    arrow_schema, keep, names = to_arrow_schema(schema), list(keep), kernel_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        for batch in _reassemble_rows(batches, long_array) if long_array else batches:
            for chunk in _split_batch_by_size(batch):
                records = kernel(chunk)
                parent_cols = chunk.select(keep).take(records["owner"]).columns
                yield pa.record_batch(
                    [*parent_cols, *(records[n] for n in names)], schema=arrow_schema
                )

    return (_split_array_rows(df, long_array) if long_array else df).mapInArrow(
        apply_kernel, schema
    )


def unpack_struct(structs: pa.StructArray) -> Records:
    """Convert a struct column to one NumPy array per field."""
    columns = (column.to_numpy(zero_copy_only=False) for column in structs.flatten())
    return dict(zip(structs.type.names, columns))


def unpack(list_array: pa.ListArray) -> tuple[Records, np.ndarray]:
    """Flatten an array-of-structs column and return its records and zero-based list offsets."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    row_idx = np.repeat(np.arange(len(list_array)), np.diff(offsets))
    return {"owner": row_idx, **unpack_struct(list_array.flatten())}, offsets - offsets[
        0
    ]


def pack_list_array(
    values: np.ndarray | pa.Array, row_idx: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build an array column with ``num_rows`` rows from values sorted by parent row index."""
    offsets = np.searchsorted(row_idx, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def select_records(records: Records, selector: np.ndarray) -> Records:
    """Select records by boolean mask or index array."""
    return {name: values[selector] for name, values in records.items()}


def concat_records(parts: Iterable[Records]) -> Records:
    """Concatenate sets of records that have the same columns."""
    parts = list(parts)
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into ``(range indices, values)``, with one entry per value."""
    sizes = np.maximum(stops - starts, 0)
    range_idx = np.repeat(np.arange(len(starts)), sizes)
    return range_idx, np.arange(len(range_idx)) + np.repeat(
        starts - np.cumsum(sizes) + sizes, sizes
    )


def _split_array_rows(df: DataFrame, column: str) -> DataFrame:
    """Explode an array column into one row per slice, in order.

    Only the first slice (``_offset`` 0) keeps the values of the other columns.
    """
    sliced = df.withColumn("_offset", lit(0))
    offset = col("_offset")
    start = col("_start")
    # Without codegen, the array is copied for every slice. Slicing in two passes limits that cost.
    for length in (128 * _SLICE_LENGTH, _SLICE_LENGTH):
        starts = sequence(lit(0), greatest(size(column) - 1, lit(0)), lit(length))
        updates = {
            column: F.slice(column, start + 1, length),
            "_offset": offset + start,
        }
        sliced = (
            sliced.withColumn("_start", explode(starts))
            .withColumns(updates)
            .drop("_start")
        )

    def keep_on_first_slice(name: str, dtype: str) -> Column:
        # Use empty arrays because Arrow is slow to write long runs of null arrays.
        placeholder = (
            array().cast(df.schema[name].dataType)
            if dtype.startswith("array")
            else None
        )
        return when(offset == 0, col(name)).otherwise(placeholder)

    return sliced.withColumns(
        {n: keep_on_first_slice(n, t) for n, t in df.dtypes if n != column}
    )


def _reassemble_rows(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Reassemble the rows split by :func:`_split_array_rows`.

    The last row of each batch is buffered because its slices may continue in the next batch.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts = _find_row_starts(batch)
        if len(starts) and (pending or starts[-1]):
            yield _merge_slices([*pending, batch[: starts[-1]]], column)
            pending = [batch[starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        yield _merge_slices(pending, column)


def _find_row_starts(slices: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(slices["_offset"].to_numpy() == 0)


def _merge_slices(batches: list[pa.RecordBatch], column: str) -> pa.RecordBatch:
    (slices,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    starts = _find_row_starts(slices)
    list_array = slices[column]
    offsets = list_array.offsets.take(np.append(starts, len(slices)))
    rows = slices.drop_columns(["_offset", column]).take(starts)
    return rows.append_column(
        column, pa.ListArray.from_arrays(offsets, list_array.values)
    )


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) == 1 or batch.nbytes <= _MAX_KERNEL_BYTES:
        yield batch
    else:
        yield from _split_batch_by_size(batch[: len(batch) // 2])
        yield from _split_batch_by_size(batch[len(batch) // 2 :])
