"""Memory-bounded arrays and a priority queue that spill to disk.

Spill files are created in the executor's local directories. They are unlinked immediately after
opening, so they are private to one task attempt and are cleaned up when it ends. A retried task
rebuilds them from its input.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO
from uuid import uuid4

import numpy as np
from numpy.typing import DTypeLike

# Process arrays in blocks of this many items so that temporaries fit in the CPU cache.
_BLOCK = 1 << 15


def index_type(size: int) -> type:
    """Return int32 if it can safely index ``size`` items, else int64, to minimize spill I/O."""
    return np.int32 if size < 1 << 30 else np.int64


@dataclass(frozen=True)
class Workspace:
    """A spill directory and the maximum number of in-memory items per array or queue."""

    folder: str
    memory_items: int

    @classmethod
    def of_task(cls, memory_items: int) -> Workspace:
        """Create a workspace for the current Spark task."""
        local_dirs = os.environ["SPARK_LOCAL_DIRS"].split(",")
        return cls(local_dirs[os.getpid() % len(local_dirs)], memory_items)

    def spill_file(self) -> BinaryIO:
        """Open a new anonymous temporary file."""
        path = os.path.join(self.folder, f"suffixes-{uuid4().hex}")
        file = open(path, "x+b")
        os.unlink(path)
        return file

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds ``memory_items``."""
        if size <= self.memory_items:
            return np.zeros(size, dtype)
        with self.spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> list[slice]:
        """Split ``size`` items into consecutive slices that each fit in memory."""
        return _chunk_slices(size, min(self.memory_items, _BLOCK))


class SuffixQueue:
    """A monotone priority queue of ``(rank, position, lcp)`` tuples, one per rank.

    Ranks are partitioned into pages, and only the lowest unfinished page is held in memory. Tuples
    for later pages are buffered and spilled to disk, grouped by page, whenever the buffer fills.
    Each tuple is therefore written and read at most once, always in bulk.
    """

    def __init__(self, size: int, position_dtype: DTypeLike, workspace: Workspace):
        self._size = size
        self._workspace = workspace
        self._types = (index_type(size), position_dtype, np.uint16)
        page_size = min(size, workspace.memory_items)
        self._page = slice(0, page_size)
        self._present = np.zeros(page_size + 1, bool)
        self._positions, self._common = (
            np.empty(page_size, dtype) for dtype in self._types[1:]
        )
        self._buffer: list[tuple[np.ndarray, ...]] = []
        self._buffered = 0
        self._file = workspace.spill_file()
        # File offset of each page's last extent. On disk, each extent points to the previous one.
        self._last_extent: dict[int, int] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Push a batch of tuples. Their ranks must not have been popped yet."""
        if self._page.stop < self._size and len(
            deferred := (ranks >= self._page.stop).nonzero()[0]
        ):
            self._buffer.append((ranks[deferred], positions[deferred], lcp[deferred]))
            self._buffered += len(deferred)
            if self._buffered >= self._workspace.memory_items // 16:
                self._spill()
            in_page = (ranks < self._page.stop).nonzero()[0]
            ranks = ranks[in_page]
            positions = positions[in_page]
            lcp = lcp[in_page]
        self._place(ranks, positions, lcp)

    def push_one(self, rank: int, position: int, lcp: int) -> None:
        """Like :meth:`push`, for a single tuple."""
        if rank < self._page.stop:
            slot = rank - self._page.start
            self._present[slot], self._positions[slot], self._common[slot] = (
                True,
                position,
                lcp,
            )
        else:
            self.push(*np.array([[rank], [position], [lcp]]))

    def drain(self, batch_size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pop all tuples in rank order, yielding ``(first_rank, positions, lcp)`` batches.

        A batch stops at the first missing rank, which must be pushed before the next batch is
        requested. The yielded arrays are only valid until that request.
        """
        with self._file:
            for page_id, page in enumerate(
                _chunk_slices(self._size, self._workspace.memory_items)
            ):
                if page_id:
                    self._load(page_id, page)
                start = 0
                while page.start + start < page.stop:
                    present = self._present[start : start + batch_size]
                    if not present[0]:
                        raise LookupError(f"rank {page.start + start} was never pushed")
                    stop = start + (int(present.argmin()) or len(present))
                    yield page.start + start, self._positions[start:stop], self._common[
                        start:stop
                    ]
                    start = stop

    def _place(self, ranks: np.ndarray, positions: np.ndarray, lcp: np.ndarray) -> None:
        slots = ranks - np.intp(self._page.start)
        self._present[slots] = True
        self._positions[slots] = positions
        self._common[slots] = lcp

    def _load(self, page_id: int, page: slice) -> None:
        self._spill()
        self._page = page
        self._present[:] = False
        offset = self._last_extent.pop(page_id, -1)
        while offset >= 0:
            self._file.seek(offset)
            offset, count = self._read(np.int64, 2).tolist()
            self._place(*(self._read(dtype, count) for dtype in self._types))

    def _read(self, dtype: DTypeLike, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read(count * np.dtype(dtype).itemsize), dtype)

    def _spill(self) -> None:
        if not self._buffer:
            return
        columns = [np.concatenate(chunks) for chunks in zip(*self._buffer)]
        self._buffer, self._buffered = [], 0
        page_ids = columns[0] // self._workspace.memory_items
        order = np.argsort(
            page_ids.astype(np.min_scalar_type(page_ids.max())), kind="stable"
        )
        self._file.seek(0, os.SEEK_END)
        for indices in np.split(order, np.flatnonzero(np.diff(page_ids[order])) + 1):
            page_id = int(page_ids[indices[0]])
            header = np.array(
                [self._last_extent.get(page_id, -1), len(indices)], np.int64
            )
            self._last_extent[page_id] = self._file.tell()
            self._file.write(header)
            for column, dtype in zip(columns, self._types):
                self._file.write(column[indices].astype(dtype, copy=False))


def _chunk_slices(size: int, chunk_size: int) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise([*range(0, size, chunk_size), size])]
