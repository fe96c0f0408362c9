"""Arrow and NumPy helpers for processing text in size-bounded batches on executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabflow.functions.vectorized import Fields, Records, struct_type_ddl


def map_slices(
    df: DataFrame,
    keep: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Records],
    fields: Fields,
    sized_by: str = "text",
    limit: int = 4 << 20,
) -> DataFrame:
    """Apply a kernel to batch slices of about ``limit`` bytes or elements of column ``sized_by``.

    A row that exceeds the limit is never split. The kernel either returns one record per input row
    or gives each record's source row index in ``owner``. The result contains the source row's
    ``keep`` columns and the record's ``fields``.
    """
    kernel_schema = StructType.fromDDL(struct_type_ddl(fields))
    schema = StructType(
        [*(df.schema[name] for name in keep), *kernel_schema]
    ).toNullable()
    arrow_schema, keep, field_names = (
        to_arrow_schema(schema),
        list(keep),
        kernel_schema.names,
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(value_lengths(batch[sized_by]), limit):
                records, passthrough = kernel(batch[row_slice]), batch[
                    row_slice
                ].select(keep)
                if keep and "owner" in records:
                    passthrough = passthrough.take(records["owner"])
                columns = [
                    *passthrough.columns,
                    *(records[name] for name in field_names),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each smaller than ``limit`` excluding its last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return to_list_array(
        lists.flatten(), sizes_to_offsets(value_lengths(lists))[offsets]
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    offsets = sizes_to_offsets(value_lengths(texts))
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data = texts.buffers()
    start = int(np.frombuffer(offsets_buffer, np.int32, 1, 4 * texts.offset)[0])
    return np.frombuffer(data, np.uint8, offsets[-1], start), offsets


def from_bytes(data: bytes, offsets: np.ndarray, data_type: pa.DataType) -> pa.Array:
    """Build a string or binary array from bytes and offsets; inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def iter_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    """Iterate over the bytes of each half-open range."""
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist()))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's offsets."""
    words = pc.ascii_split_whitespace(texts)
    non_empty = value_lengths(words.flatten()) > 0
    return (
        words.flatten().filter(non_empty),
        sizes_to_offsets(non_empty)[sizes_to_offsets(value_lengths(words))],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and the index of each input value among them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with the code of its class.

    Each Python worker reuses one copy across its tasks in a stage, so the object's caches stay warm.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
