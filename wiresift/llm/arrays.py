"""NumPy helpers for ragged arrays, stored as a flat array of values plus the start offset of each sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of values."""
    return mix64(first * GOLDEN_GAMMA + second.astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` values, combining the hashes of overlapping halves."""
    hashes = values.astype(np.uint64, copy=False)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in `sorted_keys`, and their positions in it."""
    positions = np.searchsorted(sorted_keys, values)
    found = np.flatnonzero(positions < len(sorted_keys))
    found = found[sorted_keys[positions[found]] == values[found]]
    return found, positions[found]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield the start and length of consecutive slices whose total size, excluding the last item, is within `limit`."""
    starts, lengths = find_runs(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return zip(starts.tolist(), lengths.tolist(), strict=True)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's data as a flat array of `dtype`, along with its row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with the bytes of one sequence per row; the inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
