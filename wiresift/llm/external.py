"""Task-local arrays and priority queues that stay in memory while small and spill to disk beyond a limit.

The spill files are anonymous temporary files in Spark's local directories. They are deleted when the task ends and
contain nothing that a retried task cannot recompute.
"""

import os
import tempfile
import weakref
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import BinaryIO

import numpy as np

# Maximum number of items that an array or queue holds in memory before spilling.
MAX_IN_MEMORY_ITEMS = 1 << 21


class _SpillFile:
    @cached_property
    def _file(self) -> BinaryIO:
        file = tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )
        weakref.finalize(self, file.close)
        return file

    def _write(self, block: np.ndarray) -> int:
        offset = self._file.seek(0, os.SEEK_END)
        self._file.write(np.ascontiguousarray(block))
        return offset


class DiskBackedArray(_SpillFile):
    """An array built by appending blocks, then read from memory, or through a memory map if it has spilled."""

    def __init__(
        self, dtype: np.dtype, memory_items: int, blocks: Iterable[np.ndarray] = ()
    ) -> None:
        self._dtype = np.dtype(dtype)
        self._memory_items = memory_items
        self._held: list[np.ndarray] = []
        self._length = 0
        for block in blocks:
            self.append(block)

    def __len__(self) -> int:
        return self._length

    def append(self, block: np.ndarray) -> None:
        self._held.append(np.array(block, self._dtype.base))
        self._length += len(block)
        while self._length > self._memory_items and self._held:
            self._write(self._held.pop(0))

    def finish(self) -> np.ndarray:
        buffered, self._held = self._held, []
        if self._length <= self._memory_items:
            return np.concatenate([np.empty(0, self._dtype), *buffered])
        self._file.flush()
        return np.asarray(np.memmap(self._file, self._dtype, "r+", shape=self._length))


def iter_blocks(array: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (array[start : start + size] for start in range(0, len(array), size))


class RadixQueue(_SpillFile):
    """A monotone priority queue of tuples, stored as the columns of integer arrays with the key in row 0.

    Bin `b` holds the keys in `[bounds[b], bounds[b + 1])` in insertion order. A bin that spans several keys must fit
    in memory; a single-key bin can be any size.
    """

    def __init__(self, bounds: np.ndarray, memory_items: int) -> None:
        self._bounds = bounds
        self._memory_items = memory_items
        self._on_disk: list[deque[tuple[int, tuple, np.dtype]]] = [
            deque() for _ in bounds[1:]
        ]
        self._in_memory: list[deque[np.ndarray]] = [deque() for _ in bounds[1:]]
        self._pushed_since_spill = 0

    def push(self, tuples: np.ndarray) -> None:
        one_key_per_bin = self._bounds[-1] == len(self._in_memory)
        bins = (
            tuples[0]
            if one_key_per_bin
            else np.searchsorted(self._bounds[1:], tuples[0], "right")
        )
        if (bins[1:] < bins[:-1]).any():
            tuples = tuples.take(
                np.argsort(
                    bins.astype(np.min_scalar_type(len(self._bounds))), kind="stable"
                ),
                axis=1,
            )
        counts, offset = np.bincount(bins), 0
        for bin_idx, count in zip(
            np.flatnonzero(counts).tolist(), counts[counts > 0].tolist(), strict=True
        ):
            self._in_memory[bin_idx].append(tuples[:, offset : offset + count])
            offset += count
        self._pushed_since_spill += offset
        if self._pushed_since_spill > self._memory_items:
            self._spill()

    def drain(self, block_items: int) -> Iterator[tuple[np.ndarray, range, bool]]:
        """Yield (block, bin key range, whether the bin is now empty), lowest bin first. Pushes may be interleaved."""
        for bin_idx, (on_disk, in_memory) in enumerate(
            zip(self._on_disk, self._in_memory, strict=True)
        ):
            while on_disk or in_memory:
                key_range = range(*self._bounds[bin_idx : bin_idx + 2])
                chunks = []
                size = 0
                while (on_disk or in_memory) and (
                    size < block_items or len(key_range) > 1
                ):
                    chunks.append(
                        self._read(*on_disk.popleft())
                        if on_disk
                        else in_memory.popleft()
                    )
                    size += chunks[-1].shape[1]
                yield np.concatenate(chunks, axis=1), key_range, not (
                    on_disk or in_memory
                )

    def _spill(self) -> None:
        for on_disk, in_memory in zip(self._on_disk, self._in_memory, strict=True):
            if in_memory:
                tuples = np.concatenate(in_memory, axis=1)
                on_disk.append((self._write(tuples), tuples.shape, tuples.dtype))
                in_memory.clear()
        self._pushed_since_spill = 0

    def _read(self, offset: int, shape: tuple, dtype: np.dtype) -> np.ndarray:
        tuples = np.empty(shape, dtype)
        self._file.seek(offset)
        self._file.readinto(tuples)
        return tuples
