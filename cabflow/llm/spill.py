"""Arrays and a priority queue that spill to disk when they exceed a task's memory limit.

Like Spark's own spill files, these files live in the executor's local directories and belong to a
single task attempt. They are anonymous temporary files, so they are removed when the attempt ends
and nothing else ever reads them.
"""

from __future__ import annotations

import os
import random
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import IO

import numpy as np


@dataclass(frozen=True)
class SpillConfig:
    """Per-task memory limits.

    Attributes:
        memory_bytes: Size above which an individual array spills to disk.
        block: Number of array elements processed at a time, and of tuples per queue page.
    """

    memory_bytes: int = 24 << 20
    block: int = 1 << 17

    def file(self) -> IO[bytes]:
        """Open an empty temporary file in a spill directory."""
        return tempfile.TemporaryFile(dir=_get_spill_directory())

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds ``memory_bytes``."""
        if size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=_get_spill_directory()) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, stop: int, start: int = 0) -> list[slice]:
        """Split ``[start, stop)`` into consecutive slices of at most ``block`` elements."""
        return [
            slice(offset, min(offset + self.block, stop))
            for offset in range(start, stop, self.block)
        ]

    def joined(
        self, chunks: Iterator[np.ndarray], size: int, dtype: type
    ) -> np.ndarray:
        """Concatenate chunks totaling ``size`` elements into one array, spilling if needed."""
        result, offset = self.zeros(size, dtype), 0
        for chunk in chunks:
            result[offset : offset + len(chunk)] = chunk
            offset += len(chunk)
        return result


class SuffixQueue:
    """Disk-backed priority queue of (rank, position, LCP) tuples with consecutive ranks from 0.

    LCP is the length of the longest common prefix. Only the page containing the minimum rank is
    held in memory. Tuples for later pages are buffered and then appended to a file, in which the
    chunks of each page form a linked list.
    """

    def __init__(self, file: IO[bytes], page_size: int, dtype: type) -> None:
        self._file = file
        self._page_size = page_size
        self._dtype = dtype
        self._positions = np.full(page_size, -1, np.int64)
        self._common = np.zeros(page_size, np.int32)
        self._first_rank = self._cursor = self._buffered = 0
        self._buffer: list[np.ndarray] = []
        self._last_parts: dict[int, tuple[int, int]] = {}
        self._reach = 64

    def push(self, ranks: np.ndarray, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Add tuples to the queue. Their ranks must not have been popped yet."""
        page_offsets = ranks - self._first_rank
        in_page = page_offsets < self._page_size
        if not in_page.all():
            overflow = np.array([ranks, positions, lcp], self._dtype).compress(
                ~in_page, axis=1
            )
            self._buffer.append(overflow)
            self._buffered += overflow.shape[1]
            if self._buffered >= self._page_size:
                self._write_buffer()
            page_offsets = page_offsets[in_page]
            positions = positions[in_page]
            lcp = lcp[in_page]
        self._positions[page_offsets], self._common[page_offsets] = positions, lcp

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop a run of consecutive ranks from the minimum and return their positions and LCPs."""
        if self._cursor == self._page_size:
            self._turn_page()
        missing = self._positions[self._cursor : self._cursor + self._reach] < 0
        if missing[0]:
            raise LookupError(
                f"Rank {self._first_rank + self._cursor} was never pushed"
            )
        run = slice(
            self._cursor, self._cursor + (int(missing.argmax()) or len(missing))
        )
        self._cursor, self._reach = run.stop, 4 * (run.stop - run.start) + 4096
        return self._positions[run].copy(), self._common[run].copy()

    def _write_buffer(self) -> None:
        if not self._buffer:
            return
        tuples = np.hstack(self._buffer)
        self._buffer, self._buffered = [], 0
        pages = tuples[0] // self._page_size
        order = np.argsort(pages.astype(np.min_scalar_type(pages.max())), kind="stable")
        tuples = tuples.take(order, axis=1)
        pages = pages[order]
        self._file.seek(0, os.SEEK_END)
        for start, stop in pairwise(
            np.flatnonzero(np.diff(pages, prepend=-1, append=-1)).tolist()
        ):
            page = int(pages[start])
            payload = tuples[:, start:stop].tobytes()
            prev_pointer = np.array(self._last_parts.get(page, (0, 0)), np.int64)
            self._last_parts[page] = self._file.tell(), len(payload)
            self._file.write(prev_pointer.tobytes() + payload)

    def _turn_page(self) -> None:
        self._write_buffer()
        self._first_rank, self._cursor = self._first_rank + self._page_size, 0
        self._positions.fill(-1)
        offset, size = self._last_parts.pop(self._first_rank // self._page_size, (0, 0))
        while size:
            self._file.seek(offset)
            prev_pointer = self._file.read(16)
            payload = self._file.read(size)
            self.push(*np.frombuffer(payload, self._dtype).reshape(3, -1))
            offset, size = np.frombuffer(prev_pointer, np.int64).tolist()


def _get_spill_directory() -> str | None:
    """Return a random Spark local directory for this executor, or None if none is configured."""
    return random.choice(os.environ.get("SPARK_LOCAL_DIRS", "").split(",")) or None
