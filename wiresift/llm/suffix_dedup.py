"""Exact substring deduplication using suffix arrays built by external-memory induced sorting."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wiresift.errors import InputError
from wiresift.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, pack, unpack
from wiresift.llm.corpus import map_slices
from wiresift.llm.external import MAX_IN_MEMORY_ITEMS
from wiresift.llm.induced_sorting import iter_suffix_array
from wiresift.llm.repeats import find_repeats, compute_removed_spans

MIN_BYTES = 100
SHARD_BYTES = 1 << 21


@dataclass(frozen=True)
class SuffixArraySearch:
    """A byte-level `RepeatSearch`: duplicate windows are adjacent suffixes with a common prefix of `width` bytes."""

    width: int
    shard_size: int
    memory_items: int
    dtype = np.uint8
    within_documents = True

    @property
    def anchor_width(self) -> int:
        return 8 * max(1, self.width // 24)

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return unpack(texts)

    def anchor_ranks(self, symbols: np.ndarray) -> np.ndarray:
        return np.ndarray(len(symbols) - 7, "<u8", symbols, strides=(1,)) * GOLDEN_GAMMA

    def equal_windows(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for starts, lcp in iter_suffix_array(symbols, self.width, self.memory_items):
            yield starts, lcp < self.width


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    memory_items: int = MAX_IN_MEMORY_ITEMS,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also starts earlier in the same or a preceding document.

    The result has `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (start, end) and the `kept` bytes,
    which may end inside a multi-byte character. Substrings are matched against the original input, may overlap, and
    never cross document boundaries. `shard_bytes` and `memory_items` control task size and do not affect the result.

    Null text is treated as empty. Null ids sort last and duplicate ids are ordered by a hash of the text, so one of
    each group of duplicate rows keeps its text. Other columns are ignored, and empty input produces no rows.
    """
    if min_bytes < 8:
        raise InputError("Repeats must be at least 8 bytes long.")

    def remove_spans(batch: pa.RecordBatch) -> list:
        data, offsets = unpack(batch["text"])
        spans, n_removed, kept = compute_removed_spans(batch["repeats"], offsets)
        return [
            batch["doc_id"],
            np.diff(offsets),
            n_removed,
            spans,
            pack(data[kept], offsets - lengths_to_offsets(n_removed)),
        ]

    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return map_slices(
        find_repeats(docs, SuffixArraySearch(min_bytes, shard_bytes, memory_items)),
        remove_spans,
        schema,
    )
