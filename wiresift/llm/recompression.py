"""Deduplicate passages across documents using recompression (Jeż, "Recompression", 2016).

Compression alternates two steps. Run compression replaces each run of one symbol with a new symbol. Pair compression
partitions the symbols into left and right sets and replaces each left-right pair with a new symbol. Symbol ids (names)
and sides are content hashes, so all tasks agree on them without a shared dictionary, and identical passages compress
to identical symbols except at their boundaries. The longest symbols that documents share identify candidate
duplicates. The few symbols trimmed from a window's boundaries at each level identify it uniquely, and their hash is
its signature. Windows with equal signatures are then verified word by word, so a symbol hash collision never removes
text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wiresift.errors import InputError
from wiresift.llm.arrays import GOLDEN_GAMMA, run_start_mask, combine
from wiresift.llm.corpus import map_slices
from wiresift.llm.external import iter_blocks
from wiresift.llm.repeats import find_repeats, compute_removed_spans
from wiresift.llm.words import split_words

MIN_WORDS = 50
SHARD_WORDS = 1 << 19

_WINDOW_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 10


class CompressionStep(NamedTuple):
    """A step in which new symbol `i` replaces `names[bounds[i]:bounds[i + 1]]`. `is_left` is None for run compression."""

    names: np.ndarray
    bounds: np.ndarray
    is_left: np.ndarray | None
    new_names: np.ndarray


def compress(names: np.ndarray) -> Iterator[CompressionStep]:
    """Yield alternating run and pair compression steps indefinitely."""
    for level in count(1):
        bounds = np.flatnonzero(np.append(run_start_mask(names), True))
        run_names = names[bounds[:-1]]
        long_runs = np.flatnonzero(np.diff(bounds) > 1)
        run_names[long_runs] = combine(
            run_names[long_runs], bounds[long_runs + 1] - bounds[long_runs]
        )
        yield CompressionStep(names, bounds, None, run_names)

        is_left = (run_names * np.uint64(pow(int(GOLDEN_GAMMA), level, 1 << 64))).view(
            np.int64
        ) < 0
        is_pair_start = is_left[:-1] > is_left[1:]
        bounds = np.flatnonzero(np.concatenate([[True], ~is_pair_start, [True]]))
        pair_starts = np.flatnonzero(is_pair_start)
        names = run_names[bounds[:-1]]
        names[pair_starts - np.arange(len(pair_starts))] = combine(
            run_names[pair_starts], run_names[pair_starts + 1]
        )
        yield CompressionStep(run_names, bounds, is_left, names)


def longest_symbols(words: np.ndarray, context: int) -> np.ndarray:
    """For each position, return the longest symbol determined by at most `context` words starting there.

    Such a symbol is produced wherever that word sequence occurs. Each value packs the symbol's length into the top
    16 bits and its hash into the rest.
    """
    longest = np.uint64(1 << 48) | words >> np.uint64(16)
    # Symbol i covers the words from offsets[i] to offsets[i + 1], and depends on those from low[i] to high[i].
    offsets = np.arange(len(words) + 1, dtype=np.int32)
    low = offsets[:-1]
    high = offsets[1:]
    sentinel = np.int32(len(words) + context + 1)
    for step in compress(words):
        start = step.bounds[:-1]
        end = step.bounds[1:]
        offsets = offsets[step.bounds]
        # A run depends on both neighbours. An unpaired right symbol depends on the previous one, a left on the next.
        lookbehind, lookahead = (
            (1, 1)
            if step.is_left is None
            else (~step.is_left[start], step.is_left[end - 1])
        )
        low = np.append(low, -sentinel)[start - lookbehind]
        high = np.append(high, sentinel)[end - 1 + lookahead]
        if not (within_context := high - low <= context).any():
            return longest
        merged = np.flatnonzero(within_context & (end - start > 1))
        lengths = (offsets[merged + 1] - offsets[merged]).astype(np.uint64)
        np.maximum.at(
            longest,
            low[merged],
            lengths << np.uint64(48) | step.new_names[merged] >> np.uint64(16),
        )


def window_signatures(words: np.ndarray, width: int) -> np.ndarray:
    """For each window, hash the symbols trimmed before each step: those that could merge across its boundaries."""
    signatures = np.zeros(len(words) - width + 1, np.uint64)
    window_ids = np.arange(len(signatures))
    first = window_ids
    last = window_ids + width - 1
    hashes = signatures.copy()
    for step in compress(words):
        parent = np.repeat(np.arange(len(step.new_names)), np.diff(step.bounds))
        new_first, new_last = parent[first], parent[last]
        if step.is_left is None:
            n_prefix = np.minimum(step.bounds[new_first + 1], last + 1) - first
            n_suffix = last + 1 - np.maximum(step.bounds[new_last], first)
        else:
            n_prefix = ~step.is_left[first]
            n_suffix = step.is_left[last]
        for boundary, n_trimmed in ((first, n_prefix), (last, n_suffix)):
            hashes = combine(hashes, step.names[boundary] * n_trimmed.astype(np.uint64))
        first = new_first + (n_prefix > 0)
        last = new_last - (n_suffix > 0)
        if (is_empty := first > last).any():
            signatures[window_ids] = hashes
            active = np.flatnonzero(~is_empty)
            window_ids = window_ids[active]
            first = first[active]
            last = last[active]
            hashes = hashes[active]
        if not len(window_ids):
            return signatures


@dataclass(frozen=True)
class RecompressionSearch:
    """A word-level `RepeatSearch` that anchors each window at its longest symbol and compares windows by signature."""

    width: int
    shard_size: int
    dtype = np.uint64
    within_documents = False

    @property
    def anchor_width(self) -> int:
        return self.width // 2

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return words.names(), words.offsets

    def anchor_ranks(self, symbols: np.ndarray) -> np.ndarray:
        return ~longest_symbols(symbols, self.anchor_width)

    def equal_windows(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_starts = range(0, len(symbols) - self.width + 1, _WINDOW_BATCH_SIZE)
        signatures = np.concatenate(
            [
                window_signatures(
                    symbols[i : i + _WINDOW_BATCH_SIZE + self.width - 1], self.width
                )
                for i in batch_starts
            ]
        )
        starts, windows = np.argsort(signatures), sliding_window_view(
            symbols, self.width
        )
        is_group_start = run_start_mask(signatures[starts])
        candidate_batches = iter_blocks(
            np.flatnonzero(~is_group_start), _COMPARISON_BATCH_SIZE
        )
        if any(
            (windows[starts[idx]] != windows[starts[idx - 1]]).any()
            for idx in candidate_batches
        ):
            # Signature collision: fall back to sorting by the words themselves so that equal windows are adjacent.
            starts = np.lexsort(windows.T)
            is_group_start = reduce(
                np.logical_or, (run_start_mask(column[starts]) for column in windows.T)
            )
        yield starts, is_group_start


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also occurs in an earlier document.

    Returns `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` (start, end) as word offsets, and the `kept`
    words joined by single spaces. Words are split on ASCII whitespace and compared by 64-bit hash, without
    normalization. Windows are matched against the original input, and repeats within a single document are kept.
    `shard_words` controls the work per task and never affects the result.

    Null text is treated as empty. Null ids sort last and ties on id are broken by a hash of the text, so one row in
    each set of duplicates keeps its text. Other columns are ignored, and an empty input returns no rows.
    """
    if min_words < 2:
        raise InputError("Repeats must be at least 2 words long.")

    def remove_spans(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        spans, n_removed, keep_mask = compute_removed_spans(
            batch["repeats"], words.offsets
        )
        return [
            batch["doc_id"],
            words.counts,
            n_removed,
            spans,
            words.joined(keep_mask),
        ]

    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept string"
    return map_slices(
        find_repeats(docs, RecompressionSearch(min_words, shard_words)),
        remove_spans,
        schema,
    )
