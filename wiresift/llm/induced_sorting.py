"""Suffix array and longest common prefix (LCP) array construction by external-memory induced sorting.

A suffix is S-type if it is smaller than the next suffix and L-type otherwise. An LMS (leftmost S-type) suffix, called a
valley in attribute and method names, is an S-type suffix that follows an L-type one. Given the sorted LMS suffixes, one
pass through a priority queue induces the order of the L-type suffixes and a second pass that of the S-type suffixes.
The LMS substrings are first sorted and named, and the LMS suffixes are then sorted by recursing on the reduced text of
those names (Nong, Zhang and Chan, 2009; Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory", 2013). If the LMS substrings fit in memory, they are deduplicated and sorted as strings. Otherwise the same
two induction passes sort them.

Tuples of (key, position, LCP, preceding keys) move through the queues in blocks. An induced tuple inherits the
preceding keys of its source, so a pass only reads the text when those keys are exhausted or a run begins. Queues and
arrays larger than `memory_items` spill to disk, where the arrays are memory-mapped, so the memory that a task allocates
does not grow with the text.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow.compute as pc

from wiresift.llm.arrays import (
    bounded_slices,
    run_start_mask,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack,
    concat_ranges,
    find_runs,
)
from wiresift.llm.external import (
    MAX_IN_MEMORY_ITEMS,
    RadixQueue,
    DiskBackedArray,
    iter_blocks,
)

_KEY, _POSITION, _COMMON, _BEFORE, _TARGET = range(5)
_UNKNOWN = -1
# `_BEFORE` packs as many preceding keys as fit in this many bits, nearest key lowest, below a sentinel 1 bit.
_CARRIED_BITS = 62
# A bucket that spans several keys holds at most this many suffixes, so its keys can be radix-sorted as 16-bit integers.
_BLOCK_ITEMS = 1 << 15
# A key is much smaller than a tuple, so this many times `memory_items` keys fit in memory.
_KEYS_PER_ITEM = 4

# (LMS substring names, distinct name count, splitters, sorted LMS positions). The last requires unique names.
_NamingResult = tuple[np.ndarray, int, np.ndarray, np.ndarray | None]


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a row of `width` values per start. Rows are copied as single items, which is faster than element-wise."""
    windows = np.ndarray(
        len(values) - width + 1,
        f"V{width * values.itemsize}",
        values,
        strides=values.strides,
    )
    return windows[starts].view(values.dtype).reshape(-1, width)


class _LcpIndex:
    """Computes LCP lengths between suffixes, capped at `limit`."""

    def __init__(self, text: np.ndarray, limit: int, memory_items: int) -> None:
        padded = DiskBackedArray(
            np.uint8,
            memory_items,
            chain(iter_blocks(text, memory_items), [np.zeros(limit + 1)]),
        ).finish()
        self.padded = padded
        self.length = len(text)
        self.limit = limit

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = _gather_windows(
            self.padded, left, self.limit + 1
        ) != _gather_windows(self.padded, right, self.limit + 1)
        mismatches[:, self.limit] = True
        return np.minimum(
            mismatches.argmax(axis=1), self.length - np.maximum(left, right)
        )

    def induce(
        self, lcp: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Induce the LCP of adjacent suffixes in a queue as one plus the minimum LCP between their sources."""
        min_lcp = np.minimum.reduceat(
            np.append(lcp, 0).astype(np.min_scalar_type(self.limit + 1)), sources + 1
        )
        return np.where(
            run_start_mask(targets),
            _UNKNOWN,
            np.minimum(np.roll(min_lcp, 1) + 1, self.limit).astype(np.int32),
        )


class _RecursionLevel:
    """One recursion level. `splitters` are symbols that partition the sorted text into buckets of at most one block."""

    def __init__(
        self, text: np.ndarray, n_symbols: int, splitters: np.ndarray, memory_items: int
    ) -> None:
        self.text = text
        self.n_keys = 2 * n_symbols
        self.memory_items = memory_items
        self.block_items = min(_BLOCK_ITEMS, memory_items)
        self.integer = np.int32 if len(text) < 1 << 30 else np.int64
        self.bounds = np.union1d(
            [0, self.n_keys], 2 * splitters[:, None] + np.arange(3)
        ).astype(self.integer)
        reversed_keys = self._tape(
            self._keys_from_the_end(), np.min_scalar_type(self.n_keys)
        )
        self.key_bits = (self.n_keys - 1).bit_length()
        n_carried = _CARRIED_BITS // self.key_bits
        padded = self._tape(
            chain(
                [np.zeros(n_carried)],
                iter_blocks(reversed_keys[::-1], self.block_items),
            ),
            reversed_keys.dtype,
        )
        self.keys = padded[n_carried:]
        self.padded_keys = padded
        self.n_carried = n_carried
        self.place_values = 1 << self.key_bits * np.arange(n_carried, -1, -1)
        self.run_before = self._tape(self._run_lengths())
        self.valleys = self._tape(
            start
            + 1
            + np.flatnonzero(
                np.diff(self.keys[start : start + self.block_items + 1] & 1) == 1
            )
            for start in self._block_starts()
        )

    def sort(self, lcp_index: _LcpIndex | None = None) -> Iterator[np.ndarray]:
        """Yield blocks of tuples for all suffixes in descending order."""
        return self._induce(
            self._sorted_valleys() if len(self.valleys) > 1 else self.valleys, lcp_index
        )

    def _tape(
        self, blocks: Iterable[np.ndarray], dtype: np.dtype | None = None
    ) -> np.ndarray:
        return DiskBackedArray(
            self.integer if dtype is None else dtype, self.memory_items, blocks
        ).finish()

    def _block_starts(self) -> range:
        return range(0, len(self.text), self.block_items)

    def _keys_from_the_end(self) -> Iterator[np.ndarray]:
        """Yield suffix keys in reverse: twice the first symbol, plus one if S-type. The last suffix is L-type."""
        next_key = -2
        for start in reversed(self._block_starts()):
            symbols = self.text[start : start + self.block_items]
            run_starts, lengths = find_runs(run_start_mask(symbols))
            keys = 2 * symbols[run_starts].astype(self.integer)
            keys += keys < np.append(keys[1:], next_key)
            next_key = keys[0]
            yield np.repeat(keys, lengths)[::-1]

    def _run_lengths(self) -> Iterator[np.ndarray]:
        """Yield each position's offset within its run of equal symbols."""
        run_start = 0
        for start in self._block_starts():
            is_run_start = run_start_mask(
                self.text[max(start - 1, 0) : start + self.block_items]
            )[min(start, 1) :]
            positions = np.arange(start, start + len(is_run_start), dtype=self.integer)
            run_starts = np.maximum(
                np.maximum.accumulate(positions * is_run_start), run_start
            )
            run_start = run_starts[-1]
            yield positions - run_starts

    def _sorted_valleys(self) -> np.ndarray:
        fits_in_memory = len(self.text) <= _KEYS_PER_ITEM * self.memory_items
        names, n_names, splitters, sorted_lms = (
            self._name_as_strings() if fits_in_memory else self._name_by_induction()
        )
        if n_names == len(self.valleys):
            return sorted_lms
        reduced = _RecursionLevel(names, n_names, splitters, self.memory_items)
        return self._tape(self.valleys[block[_POSITION]] for block in reduced.sort())[
            ::-1
        ]

    def _name_as_strings(self) -> _NamingResult:
        # An LMS position ends one substring and starts the next. Big-endian keys sort bytewise in numeric order.
        boundaries = self.valleys[1:]
        keys = np.insert(self.keys, boundaries, self.keys[boundaries]).astype(
            self.keys.dtype.newbyteorder(">")
        )
        offsets = np.append(self.valleys + np.arange(len(self.valleys)), len(keys))
        lms_substrings = pc.dictionary_encode(
            pack(keys.view(np.uint8), offsets * keys.itemsize)
        )
        ranks = pc.rank(lms_substrings.dictionary).to_numpy().astype(self.integer) - 1
        names = ranks[lms_substrings.indices.to_numpy()]
        block_starts = np.arange(0, len(names), self.block_items)
        splitters = np.searchsorted(
            np.cumsum(np.bincount(names)), block_starts, "right"
        )
        return (
            names,
            len(ranks),
            splitters,
            self.valleys[np.argsort(names)] if len(ranks) == len(names) else None,
        )

    def _name_by_induction(self) -> _NamingResult:
        # LMS positions are never adjacent, so position // 2 is a unique slot for a substring's length, then its name.
        slots = self._tape(
            np.zeros(self.block_items // 2 + 1, self.integer)
            for _ in self._block_starts()
        )
        for start in range(0, len(self.valleys), self.block_items):
            lms_positions = self.valleys[start : start + self.block_items + 1]
            slots[lms_positions[:-1] >> 1] = np.diff(lms_positions) + 1
        descending_lms = self._tape(
            position.compress(((key | preceding_keys) & 1 == 0) & (position > 0))
            for key, position, _, preceding_keys in self._induce(self.valleys)
        )

        n_names, splitters, prev_position, prev_length = 0, [], 0, 0
        for lms_positions in iter_blocks(descending_lms, self.block_items):
            lengths = slots[lms_positions >> 1]
            differs = self._differs_from_previous(
                np.append(prev_position, lms_positions), np.append(prev_length, lengths)
            )
            slots[lms_positions >> 1] = n_names + np.cumsum(differs)
            n_names, prev_position, prev_length = (
                n_names + int(differs.sum()),
                lms_positions[-1],
                lengths[-1],
            )
            splitters.append(n_names)
        names = self._tape(
            n_names - slots[lms_positions >> 1]
            for lms_positions in iter_blocks(self.valleys, self.block_items)
        )
        return names, n_names, n_names - np.array(splitters), descending_lms[::-1]

    def _differs_from_previous(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether each LMS substring after the first differs from the previous one.

        The substring that extends to the end of the text is given length 0 and never equals another.
        """
        differs = lengths[1:] != lengths[:-1]
        candidates = np.flatnonzero(~differs & (lengths[1:] > 0))
        for offset, count in bounded_slices(lengths[candidates], 8 * self.block_items):
            batch = candidates[offset : offset + count]
            positions = concat_ranges(starts[batch], lengths[batch])
            mismatches = (
                self.text[positions]
                != self.text[
                    positions
                    + np.repeat(starts[batch + 1] - starts[batch], lengths[batch])
                ]
            )
            differs[
                batch[
                    np.searchsorted(
                        lengths_to_offsets(lengths[batch]),
                        np.flatnonzero(mismatches),
                        "right",
                    )
                    - 1
                ]
            ] = True
        return differs | (lengths[1:] == 0)

    def _induce(
        self, lms_positions: np.ndarray, lcp_index: _LcpIndex | None = None
    ) -> Iterator[np.ndarray]:
        """Induce L-type suffixes from the LMS suffixes in an ascending pass, then S-type ones in a descending pass."""
        seeds = (
            np.array(
                [
                    self.keys.take(positions),
                    positions,
                    np.full(len(positions), _UNKNOWN),
                    self._read_before(positions),
                ],
                np.int64,
            )
            for positions in chain(
                [np.array([len(self.text) - 1])],
                iter_blocks(lms_positions, self.block_items),
            )
        )
        ascending_blocks = self._sweep(seeds, False, lcp_index)
        l_suffixes = self._tape(
            (
                block.compress(block[_KEY] & 1 == 0, axis=1).T
                for block in ascending_blocks
            ),
            (np.int64, 4),
        )
        seeds = (
            np.array(
                [
                    self.n_keys - 1 - key,
                    position,
                    np.append(_UNKNOWN, lcp[:-1]),
                    preceding_keys,
                ]
            )
            for key, position, lcp, preceding_keys in map(
                np.transpose, iter_blocks(l_suffixes[::-1], self.block_items)
            )
        )
        return self._sweep(seeds, True, lcp_index)

    def _sweep(
        self, seeds: Iterable[np.ndarray], descending: bool, lcp_index: _LcpIndex | None
    ) -> Iterator[np.ndarray]:
        """Pop suffixes from the queue in order, pushing each one's predecessor if it has the type being induced.

        Keys are inverted in the descending pass, so in both passes seeds have odd keys and induced suffixes even keys.
        """
        queue = RadixQueue(
            self.n_keys - self.bounds[::-1] if descending else self.bounds,
            self.memory_items,
        )
        for block in seeds:
            queue.push(block)
        prev_position = len(self.text)
        for block, key_range, is_drained in queue.drain(2 * self.block_items):
            if len(key_range) > 1:
                block = self._with_runs(
                    self._with_chains(block, key_range, descending), descending
                )
                block = block.take(
                    np.argsort(
                        (block[_KEY] - key_range.start).astype(np.uint16), kind="stable"
                    ),
                    axis=1,
                )
                block[_TARGET, block[_TARGET] < key_range.stop] = self.n_keys
            else:
                block = self._with_runs(
                    block, descending, room=2 * self.block_items * is_drained
                )
            _, position, lcp, _, target = block
            sources = np.flatnonzero(target < self.n_keys)
            induced_lcp = _UNKNOWN
            if lcp_index:
                lcp[0] = _UNKNOWN
                unknown = np.flatnonzero(lcp == _UNKNOWN)
                lcp[unknown] = lcp_index.compare(
                    np.append(prev_position, position)[unknown], position[unknown]
                )
                sources = sources[
                    np.argsort(target[sources].astype(np.uint16), kind="stable")
                ]
                induced_lcp = lcp_index.induce(lcp, sources, target[sources])
                prev_position = position[-1]
            induced = self._moved_back(block, sources, 1)
            induced[_KEY], induced[_COMMON] = target[sources], induced_lcp
            queue.push(induced)
            yield block[:_TARGET]

    def _read_before(self, positions: np.ndarray) -> np.ndarray:
        """Read the keys preceding each position from the text and pack them into `_BEFORE` values."""
        return (
            _gather_windows(self.padded_keys, positions, self.n_carried)
            @ self.place_values[1:]
            + self.place_values[0]
        )

    def _moved_back(
        self, block: np.ndarray, indices: np.ndarray, steps: np.ndarray | int
    ) -> np.ndarray:
        """Copy the tuples at `indices`, shifted back by `steps`. Only those with no packed keys left read the text."""
        shifted = block[:_TARGET].take(indices, axis=1)
        shifted[_POSITION] -= steps
        shifted[_BEFORE] >>= np.minimum(steps * self.key_bits, _CARRIED_BITS)
        if len(exhausted := np.flatnonzero(shifted[_BEFORE] <= 1)):
            shifted[_BEFORE, exhausted] = self._read_before(
                shifted[_POSITION, exhausted]
            )
        return shifted

    def _key_before(self, block: np.ndarray, descending: bool) -> np.ndarray:
        """Return the key of each tuple's preceding suffix, or `n_keys` if this pass does not induce it."""
        keys = block[_BEFORE] & (1 << self.key_bits) - 1
        keys = self.n_keys - 1 - keys if descending else keys
        return np.maximum(keys, (keys & 1 | (block[_POSITION] == 0)) * self.n_keys)

    def _with_runs(
        self, block: np.ndarray, descending: bool, room: int | None = None
    ) -> np.ndarray:
        """Append the tuples induced by runs of equal symbols, in queue order, and a row of the keys induced next.

        The queue would advance a run by one position per iteration, which is slow for long runs. `room` is an
        approximate limit on the number of tuples added.
        """
        block = np.vstack([block, self._key_before(block, descending)])
        if not len(run_indices := np.flatnonzero(block[_TARGET] == block[_KEY])):
            return block
        lengths = self.run_before.take(block[_POSITION, run_indices])
        if room is not None and lengths.sum() > room:
            lengths = np.minimum(lengths, room // len(run_indices))
        steps = concat_ranges(np.ones_like(run_indices), lengths)
        step_order = np.argsort(steps, kind="stable")
        run_ids = offsets_to_parent_indices(lengths_to_offsets(lengths))[step_order]
        steps = steps[step_order]
        induced = self._moved_back(block, run_indices[run_ids], steps)
        induced[_COMMON], block[_TARGET, run_indices[lengths > 0]] = (
            _UNKNOWN,
            self.n_keys,
        )
        targets = np.where(
            steps == lengths[run_ids],
            self._key_before(induced, descending),
            self.n_keys,
        )
        return np.hstack([block, np.vstack([induced, targets])])

    def _with_chains(
        self, block: np.ndarray, key_range: range, descending: bool
    ) -> np.ndarray:
        """Append, in insertion order, the tuples that a bucket transitively induces into its own later keys."""
        seeds = block.compress(
            self._key_before(block, descending) < key_range.stop, axis=1
        )
        induced, prev_count = block[:, :0], -1
        while seeds.size and induced.shape[1] > prev_count:
            sources = np.hstack([seeds, induced])
            prev_count = induced.shape[1]
            in_run = self._key_before(sources, descending) == sources[_KEY]
            lengths = self.run_before.take(sources[_POSITION] * in_run).astype(np.int64)
            order = np.lexsort((lengths, sources[_KEY]))
            run_ends = self._moved_back(sources, order, lengths[order])
            run_ends[_KEY] = self._key_before(run_ends, descending)
            induced = self._moved_back(
                run_ends, np.flatnonzero(run_ends[_KEY] < key_range.stop), 1
            )
        return np.hstack([block, induced]) if induced.size else block


def iter_suffix_array(
    text: np.ndarray, prefix_limit: int, memory_items: int = MAX_IN_MEMORY_ITEMS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of a byte array as blocks of (positions, LCP lengths), in descending suffix order.

    Each LCP length is measured against the previously yielded suffix and capped at `prefix_limit`.
    """
    if len(text):
        lcp_index = _LcpIndex(text, prefix_limit, memory_items)
        for block in _RecursionLevel(text, 256, np.arange(256), memory_items).sort(
            lcp_index
        ):
            yield block[_POSITION], block[_COMMON]
