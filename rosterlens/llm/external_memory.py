"""Arrays and a priority queue that spill to files when they exceed their share of a task's memory."""

import uuid
import weakref
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from rosterlens.sources import storage

# Maximum number of sorted runs that a queue reads from at once.
FAN_IN = 16


class SpillConfig(NamedTuple):
    """A spill directory on shared storage and the approximate memory budget for all structures combined."""

    folder: str
    memory_bytes: int

    @property
    def batch_rows(self) -> int:
        """The number of rows processed per batch."""
        return max(self.memory_bytes // 4096, 4)


class SpillableArray:
    """An append-then-read array that spills to its own file once it exceeds ``1 / share`` of the memory budget."""

    def __init__(
        self, config: SpillConfig, batches: Iterable[np.ndarray] = (), share: int = 8
    ) -> None:
        self._space = config
        self._limit = config.memory_bytes // share
        self._pending = []
        self._length = 0
        self._like = np.empty(0, np.int64)
        self._writer = self._reader = None
        for batch in batches:
            self.append(batch)

    def __len__(self) -> int:
        return self._length

    def append(self, rows: np.ndarray) -> None:
        """Append rows, which must match the dtype and width of the existing rows."""
        self._pending.append(np.ascontiguousarray(rows))
        self._length += len(rows)
        self._like = np.empty((1, *rows.shape[1:]), rows.dtype)
        if self._length * self._like.nbytes > self._limit:
            self._writer = self._writer or self._create_file()
            while self._pending:
                self._writer.write(self._pending.pop(0).tobytes())

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the rows in ``[start, stop)``, clipped to the end of the array."""
        if self._writer is None:
            if len(self._pending) != 1:
                self._pending = [np.concatenate([self._like[:0], *self._pending])]
            return self._pending[0][start:stop]
        self._reader = self._reader or self._open_file()
        self._reader.seek(start * self._like.nbytes)
        data = self._reader.read_buffer(
            (min(stop, self._length) - start) * self._like.nbytes
        )
        return np.frombuffer(data, self._like.dtype).reshape(-1, *self._like.shape[1:])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the rows at arbitrary positions. A spill file is read one page at a time."""
        if self._writer is None:
            return self.read(0, self._length).take(positions, axis=0)
        page_rows = max(self._limit // self._like.nbytes, 1)
        pages, offsets = np.divmod(positions, page_rows)
        rows = np.empty((*positions.shape, *self._like.shape[1:]), self._like.dtype)
        for page in np.flatnonzero(np.bincount(pages.ravel())).tolist():
            in_page = pages == page
            rows[in_page] = self.read(page * page_rows, (page + 1) * page_rows)[
                offsets[in_page]
            ]
        return rows

    def batches(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield all rows in batches, in reverse order if ``backwards`` is set."""
        step = -1 if backwards else 1
        for start in range(0, self._length, self._space.batch_rows)[::step]:
            yield self.read(start, start + self._space.batch_rows)[::step]

    def _create_file(self) -> pa.NativeFile:
        self._filesystem, self._path = storage.resolve_filesystem(
            f"{self._space.folder}/{uuid.uuid4().hex}.spill"
        )
        writer = self._filesystem.open_output_stream(self._path, compression=None)
        weakref.finalize(self, _delete_spill_file, writer, self._filesystem, self._path)
        return writer

    def _open_file(self) -> pa.NativeFile:
        self._writer.close()
        is_local = isinstance(self._filesystem, fs.LocalFileSystem)
        return (
            pa.memory_map(self._path)
            if is_local
            else self._filesystem.open_input_file(self._path)
        )


def _delete_spill_file(
    writer: pa.NativeFile, filesystem: fs.FileSystem, path: str
) -> None:
    writer.close()
    filesystem.delete_file(path)


class _SortedRun:
    """A cursor over the remaining rows of a sorted array. The next rows are buffered in ``head``."""

    def __init__(self, sorted_rows: SpillableArray, batch_rows: int) -> None:
        self._batches = sorted_rows.batches()
        self._batch_rows = batch_rows
        self.left = len(sorted_rows)
        self.head = next(self._batches)

    def through(self, key: int) -> np.ndarray:
        return self.head[: self.head[:, 0].searchsorted(key, "right")]

    def skip(self, count: int) -> None:
        self.head, self.left = self.head[count:], self.left - count
        if len(self.head) < min(self._batch_rows, self.left):
            self.head = np.concatenate([self.head, next(self._batches)])


class PriorityQueue:
    """A batched min-priority queue of integer rows, keyed by their first column, which must be unique.

    Rows are stored in spillable sorted runs. Whenever there are more than ``FAN_IN`` runs, the shorter half is merged.
    """

    def __init__(self, config: SpillConfig) -> None:
        self._space, self._runs = config, []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, rows: np.ndarray) -> None:
        """Add a batch of rows in any order."""
        self.push_sorted([rows.take(np.argsort(rows[:, 0]), axis=0)])

    def push_sorted(self, batches: Iterable[np.ndarray]) -> None:
        """Add any number of rows that are already sorted by key."""
        sorted_rows = SpillableArray(self._space, batches, share=4 * FAN_IN)
        if len(sorted_rows):
            self._runs.append(_SortedRun(sorted_rows, self._space.batch_rows))
        if len(self._runs) > FAN_IN:
            self._runs.sort(key=lambda run: run.left)
            merge_queue = PriorityQueue(self._space)
            merge_queue._runs, self._runs = (
                self._runs[: FAN_IN // 2],
                self._runs[FAN_IN // 2 :],
            )
            self.push_sorted(merge_queue.drain())

    def peek(self, count: int) -> np.ndarray:
        """Return the ``count`` smallest rows in order, capped at one batch, without removing them."""
        count = min(count, self._space.batch_rows)
        max_key = min(
            (run.head[count - 1, 0] for run in self._runs if run.left >= count),
            default=2**63 - 1,
        )
        rows = np.concatenate([run.through(max_key) for run in self._runs])
        return rows.take(np.argsort(rows[:, 0], kind="stable")[:count], axis=0)

    def pop_through(self, key: int) -> None:
        """Remove all rows up to and including ``key``, which must have just been returned by :meth:`peek`."""
        for run in self._runs:
            run.skip(len(run.through(key)))
        self._runs = [run for run in self._runs if run.left]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all rows in key order, one batch at a time."""
        while self:
            rows = self.peek(self._space.batch_rows)
            self.pop_through(rows[-1, 0])
            yield rows
