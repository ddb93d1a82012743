"""Spark job for passage deduplication: co-locate equal windows and mark all but the first occurrence.

1. Each window selects a content-defined anchor within itself. Adjacent windows usually select the same one, so anchors
   are sparse, and equal windows have equal anchors regardless of position.
2. Anchors are counted across the corpus. Windows with a unique anchor cannot be duplicates and are pruned.
3. The remaining windows are sharded by their anchor's leader: the text range in which the anchor first occurs. A copied
   passage has one leader throughout, so it is shuffled as one chunk, while a long one is split across shards by range.
4. Each shard is searched for equal windows. Anchors are only used for routing, so collisions cannot affect the result.

To handle skew, a leader whose copies exceed the shard size is salted by document into several parts. The first
occurrences from each of those shards then go through the same four steps again, on their own and with wider anchors.
By then at most one copy per shard remains, and windows that only share a common phrase get different anchors.
Regardless of corpus size, a window is marked only after a shard search has found it equal to an earlier one.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import as_arrow_schema
from wiresift.llm import arrays
from wiresift.llm.arrays import run_start_mask, lengths_to_offsets, find_runs
from wiresift.llm.corpus import (
    SLICE_BYTES,
    to_record_batch,
    broadcast_if_small,
    map_slices,
    index_documents,
    compute_work_unit_size,
    store,
    materialize_text_job,
    stored_briefly,
)
from wiresift.llm.external import MAX_IN_MEMORY_ITEMS, DiskBackedArray
from wiresift.sizing import bounded_tasks, repartition_by_row_count

# Chunks and matches both represent `n` windows of a document starting at `first`. Matches with null `symbols` are
# confirmed duplicates; the rest are first occurrences within one part of a salted leader and are still unresolved.
_CHUNK_SCHEMA = "shard long, doc long, first long, n long, n_parts long, symbols binary"
_MATCH_SCHEMA = "doc long, first long, n long, symbols binary"
_SEGMENT_SCHEMA = "anchor long, doc long, origin int, first int, n int, n_places int"
_CHUNK_NUMERIC_COLUMNS = ("doc", "first", "n", "n_parts")
_ANCHOR_BLOCK_SIZE = 1 << 16
_MAX_SEARCH_TASKS = 100_000
_NO_WINDOW = -1
_RANGES_PER_SHARD = 64
# Each pass divides the slack (window width minus anchor width) by this factor or, once that is 0, the number of parts.
_NARROWING_FACTOR = 4
# Bytes of text that count as one row when sizing tasks.
_ROW_BYTES = 128


class RepeatSearch(Protocol):
    """Strategy for tokenizing text into windows and finding equal ones."""

    width: int
    anchor_width: int
    dtype: np.dtype
    within_documents: bool
    shard_size: int

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of all texts, and the offset of each text."""

    def anchor_ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Return a 64-bit rank per position, based only on `anchor_width` symbols from there. The lowest is selected."""

    def equal_windows(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of window starts with equal windows adjacent, and a mask of those differing from the previous."""


@dataclass(frozen=True)
class _SearchPass:
    """One pass over rows of `doc`, `text` and `origin` (document offset). In later passes, `text` is packed symbols."""

    search: RepeatSearch
    number: int

    @property
    def slack(self) -> int:
        return (
            self.search.width - self.search.anchor_width
        ) // _NARROWING_FACTOR**self.number

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            arrays.unpack(texts, self.search.dtype)
            if self.number
            else self.search.symbols(texts)
        )

    def segments(self, rows: pa.RecordBatch) -> list:
        """Return `_SEGMENT_SCHEMA` columns for runs of windows sharing an anchor. `n_places` exceeds 1 in periodic text."""
        symbols, offsets = self.symbols(rows["text"])
        first, end, anchor_pos, anchor_hash = np.concatenate(
            [np.empty((4, 0), np.int64), *self._anchored(symbols)], axis=1
        )
        row = np.searchsorted(offsets, anchor_pos, "right") - 1
        first, end = np.maximum(first, offsets[row]), np.minimum(
            end, offsets[row + 1] - self.search.width + 1
        )
        row, first, end, anchor_hash = (
            column[first < end] for column in (row, first, end, anchor_hash)
        )
        run_starts, n_positions = find_runs(run_start_mask(row, anchor_hash))
        row, n = row[run_starts], end[run_starts + n_positions - 1] - first[run_starts]
        return [
            anchor_hash[run_starts],
            rows["doc"].take(row),
            rows["origin"].take(row),
            first[run_starts] - offsets[row],
            n,
            n_positions,
        ]

    def _anchored(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield stacked arrays of first window, end, anchor position and anchor hash for runs sharing an anchor."""
        width = self.search.width
        anchor_width = self.search.width - self.slack
        position_mask = np.uint64((1 << 24) - 1)
        for start in range(0, len(symbols) - width + 1, _ANCHOR_BLOCK_SIZE):
            block = symbols[start : start + _ANCHOR_BLOCK_SIZE + width - 1]
            ranks = (
                arrays.hash_windows(block, anchor_width)
                if self.number
                else self.search.anchor_ranks(block)
            )
            n_positions = len(block) - anchor_width + 1
            min_ranks = ranks[:n_positions] & ~position_mask | np.arange(
                n_positions, dtype=np.uint64
            )
            covered = 1
            while step := min(covered, self.slack + 1 - covered):
                min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
                covered = covered + step
            run_starts, run_lengths = find_runs(run_start_mask(min_ranks))
            positions = (min_ranks[run_starts] & position_mask).view(np.int64)
            hashes = (
                ranks[positions]
                if self.number
                else _hash_anchors(sliding_window_view(block, anchor_width)[positions])
            )
            yield np.stack(
                [
                    start + run_starts,
                    start + run_starts + run_lengths,
                    start + positions,
                    hashes.view(np.int64),
                ]
            )


def _hash_anchors(anchors: np.ndarray) -> np.ndarray:
    values = anchors.view(np.uint64)
    return arrays.combine(np.arange(values.shape[1], dtype=np.uint64), values).sum(
        axis=1
    )


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group the rows of a sorted partition by shard."""
    shard_batches = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(
            *find_runs(run_start_mask(batch["shard"].to_numpy())), strict=True
        )
    )
    return groupby(shard_batches, lambda batch: batch["shard"][0].as_py())


@dataclass(frozen=True)
class _ShardedSearch:
    """Distributes the chunks of a pass across `count` shards and searches each. `schema` is the output match schema."""

    current: _SearchPass
    count: int
    schema: pa.Schema

    @property
    def search(self) -> RepeatSearch:
        return self.current.search

    def cut_pieces(self, rows: pa.RecordBatch) -> list:
        """Build one chunk for each contiguous run of a text's sorted `segments` that share a leader."""
        symbols, offsets = self.current.symbols(rows["text"])
        row = rows["segments"].value_parent_indices().to_numpy()
        first, n, leader, n_parts = (
            field.to_numpy() for field in rows["segments"].flatten().flatten()
        )
        run_starts, run_lengths = find_runs(
            run_start_mask(row, leader, first - lengths_to_offsets(n)[:-1])
        )
        row, first, n = (
            row[run_starts],
            first[run_starts],
            (first + n)[run_starts + run_lengths - 1] - first[run_starts],
        )
        doc, origin = (rows[name].to_numpy()[row] for name in ("doc", "origin"))
        salt = arrays.mix64(doc.astype(np.uint64)) % n_parts[run_starts].astype(
            np.uint64
        )
        shard = arrays.combine(leader[run_starts].astype(np.uint64), salt) % np.uint64(
            self.count
        )
        ranges = zip(
            (offsets[row] + first).tolist(),
            (n + self.search.width - 1).tolist(),
            strict=True,
        )
        payloads = [symbols[start : start + size].tobytes() for start, size in ranges]
        return [shard, doc, origin + first, n, n_parts[run_starts], payloads]

    def search_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search a partition of chunks that is sorted by shard and document."""
        for _, chunks in _group_by_shard(batches):
            yield from self._search(chunks)

    def _search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata, symbols, window_ranks, is_duplicate = self._lay_out(batches)
        carryover = np.empty(0, np.int64)
        for starts, is_group_start in self.search.equal_windows(symbols):
            group = np.cumsum(np.append(np.zeros(len(carryover), bool), is_group_start))
            starts = np.append(carryover, starts)
            rank = window_ranks[starts]
            starts, rank, group, last_group = (
                *(x[rank != _NO_WINDOW] for x in (starts, rank, group)),
                group[-1],
            )
            group_starts, group_sizes = find_runs(run_start_mask(group))
            is_later = rank > np.repeat(
                np.minimum.reduceat(rank, group_starts), group_sizes
            )
            is_duplicate[starts[is_later]] = True
            carryover = starts[~is_later & (group == last_group)]
        offsets = lengths_to_offsets(metadata[:, 2] + self.search.width - 1)
        for start, length in arrays.bounded_slices(np.diff(offsets), SLICE_BYTES):
            symbol_slice = slice(offsets[start], offsets[start + length])
            yield from self._report(
                metadata[start : start + length],
                symbols[symbol_slice],
                is_duplicate[symbol_slice],
            )

    def _lay_out(self, batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
        """Return chunk metadata and per-symbol arrays of values, corpus-order window ranks and unset duplicate flags."""
        buffers = [
            DiskBackedArray(dtype, MAX_IN_MEMORY_ITEMS)
            for dtype in ((np.int64, 4), self.search.dtype, np.int64, bool)
        ]
        last_doc, n_docs = 0, 0
        for batch in batches:
            for start, length in arrays.bounded_slices(
                batch["n"].to_numpy() + self.search.width, SLICE_BYTES
            ):
                metadata = np.column_stack(
                    [
                        batch[name].slice(start, length)
                        for name in _CHUNK_NUMERIC_COLUMNS
                    ]
                )
                symbols, offsets = arrays.unpack(
                    batch["symbols"].slice(start, length), self.search.dtype
                )
                doc, first, n = metadata.T[:3]
                doc_rank = n_docs + np.cumsum(doc != np.append(last_doc, doc[:-1]))
                last_doc, n_docs = doc[-1], doc_rank[-1]
                ranks = arrays.concat_ranges(doc_rank << 32 | first, n)
                window_ranks = np.full(len(symbols), _NO_WINDOW)
                window_ranks[arrays.concat_ranges(offsets[:-1], n)] = (
                    ranks if self.search.within_documents else ranks >> 32
                )
                for buffer, block in zip(
                    buffers,
                    (metadata, symbols, window_ranks, np.zeros(len(symbols), bool)),
                    strict=True,
                ):
                    buffer.append(block)
        return [buffer.finish() for buffer in buffers]

    def _report(
        self, metadata: np.ndarray, symbols: np.ndarray, is_duplicate: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield runs of duplicate windows, then runs of unresolved windows from salted leaders with their symbols."""
        doc, first, n, n_parts = metadata.T
        offsets = lengths_to_offsets(n + self.search.width - 1)
        is_salted = np.zeros(len(is_duplicate), bool)
        is_salted[arrays.concat_ranges(offsets[:-1], n * (n_parts > 1))] = True
        for mask in (is_duplicate, is_salted & ~is_duplicate):
            starts, ends = (
                np.flatnonzero(np.diff(mask, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            chunk = np.searchsorted(offsets, starts, "right") - 1
            ranges = zip(
                starts.tolist(), (ends + self.search.width - 1).tolist(), strict=True
            )
            payloads = [
                None if mask is is_duplicate else symbols[start:end].tobytes()
                for start, end in ranges
            ]
            yield to_record_batch(
                [
                    doc[chunk],
                    first[chunk] + starts - offsets[chunk],
                    ends - starts,
                    payloads,
                ],
                self.schema,
            )


def _route_segments(
    segments: DataFrame, search_pass: _SearchPass, max_parts: int
) -> tuple[DataFrame, int, int]:
    """Return each text's sorted `segments` with a repeated anchor, the shard count, and the maximum parts per leader."""
    search = search_pass.search
    is_repeated = (
        F.sum("n_places") > 1
        if search.within_documents
        else F.max("doc") > F.min("doc")
    )
    range_id = F.expr(
        f"min_by(origin + first, doc) DIV {search.shard_size // _RANGES_PER_SHARD + 1}"
    )
    agg_exprs = (
        F.xxhash64(F.min("doc"), range_id).alias("leader"),
        F.sum("n").alias("n"),
        F.count("*").alias("n_segments"),
    )
    anchor_stats = segments.groupBy("anchor").agg(
        *agg_exprs, is_repeated.alias("recurs")
    )
    anchors = store(anchor_stats.filter("recurs").drop("recurs"), "anchors")
    # A leader has at least as many chunks as its most frequent anchor has segments, and each ends with a full window.
    leaders = anchors.groupBy("leader").agg(
        (F.sum("n") + search.width * F.max("n_segments")).alias("size")
    )
    n_symbols, max_leader_size = leaders.selectExpr(
        "coalesce(sum(size), 1)", "coalesce(max(size), 1)"
    ).first()
    # Later passes process little data, and smaller shards would only require more passes.
    shard_size = (
        search.shard_size
        if search_pass.number
        else compute_work_unit_size(segments.sparkSession, n_symbols, search.shard_size)
    )
    n_parts = F.least(F.ceil(F.col("size") / shard_size), F.lit(max_parts))
    skewed_leaders = leaders.select("leader", n_parts.alias("n_parts")).filter(
        "n_parts > 1"
    )
    routes = (
        anchors.select("anchor", "leader")
        .join(store(skewed_leaders, "leaders"), "leader", "left")
        .fillna({"n_parts": 1})
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("first", "n", "leader", "n_parts"))
    ).alias("segments")
    candidates = store(
        segments.join(routes, "anchor").groupBy("doc", "origin").agg(sorted_segments),
        "candidates",
    )
    return (
        candidates,
        math.ceil(n_symbols / shard_size),
        min(math.ceil(max_leader_size / shard_size), max_parts),
    )


def _search_shards(chunks: DataFrame, sharded_search: _ShardedSearch) -> DataFrame:
    # Repeated text compresses so well that sizing partitions by shuffle bytes would put far too many shards in a task.
    partitioned_df = chunks.repartition(
        min(sharded_search.count, _MAX_SEARCH_TASKS), "shard"
    ).sortWithinPartitions("shard", "doc")
    return store(
        partitioned_df.mapInArrow(sharded_search.search_all, _MATCH_SCHEMA), "findings"
    )


def _find_repeated_windows(
    texts: DataFrame, search: RepeatSearch
) -> Iterator[DataFrame]:
    """Yield the confirmed duplicates (matches with null `symbols`) from each pass."""
    search_pass = _SearchPass(search, 0)
    max_parts = 1 << 40
    schema = as_arrow_schema(_MATCH_SCHEMA)
    while True:
        with stored_briefly(
            map_slices(texts, search_pass.segments, _SEGMENT_SCHEMA), "segments"
        ) as segments:
            with bounded_tasks(texts.sparkSession, n_segments := segments.count()):
                candidates, n_shards, max_leader_parts = _route_segments(
                    segments, search_pass, max_parts
                )
        sharded_search = _ShardedSearch(search_pass, n_shards, schema)
        chunks = map_slices(
            texts.join(candidates, ["doc", "origin"]),
            sharded_search.cut_pieces,
            _CHUNK_SCHEMA,
        )
        with bounded_tasks(texts.sparkSession, n_segments):
            matches = _search_shards(chunks, sharded_search)
        yield matches.filter("symbols IS NULL")
        if max_leader_parts == 1:
            return
        unresolved = matches.filter("symbols IS NOT NULL")
        if (
            unresolved.selectExpr(f"coalesce(sum(n + {search.width}), 0)").first()[0]
            <= search.shard_size
        ):
            # The remaining windows fit in a single shard, so skip routing.
            yield _search_shards(
                unresolved.selectExpr("*", "0L AS shard", "1L AS n_parts"),
                _ShardedSearch(search_pass, 1, schema),
            )
            return
        texts = unresolved.selectExpr("doc", "int(first) AS origin", "symbols AS text")
        # Once anchors span whole windows, the remaining duplicates can only be co-located by using fewer parts.
        max_parts = (
            max_parts
            if search_pass.slack
            else math.ceil(max_leader_parts / _NARROWING_FACTOR)
        )
        search_pass = _SearchPass(search, search_pass.number + 1)


def find_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return `doc_id`, `text` and `repeats`: sorted (start, end) symbol ranges of duplicate windows, or null if none."""
    texts = index_documents(docs).select("doc", "doc_id", "text")

    def compute_ranges() -> DataFrame:
        matches = reduce(
            DataFrame.union,
            _find_repeated_windows(
                texts.selectExpr("doc", "0 AS origin", "text"), search
            ),
        )
        return matches.selectExpr(
            "doc",
            f"struct(first AS start, first + n + {search.width - 1} AS end) AS range",
        )

    ranges = materialize_text_job(docs.sparkSession, compute_ranges, "repeats")
    repeats = ranges.groupBy("doc").agg(
        F.sort_array(F.collect_list("range")).alias("repeats")
    )
    # A range is about the size of two keys. If there are too many to broadcast, the texts are shuffled a second time.
    if (lookup_df := broadcast_if_small(repeats, 2 * ranges.count())) is repeats:
        texts = repartition_by_row_count(
            texts,
            (texts.selectExpr("sum(octet_length(text))").first()[0] or 0) // _ROW_BYTES,
            "doc",
        )
    return texts.join(lookup_df, "doc", "left").drop("doc")


def compute_removed_spans(
    repeats: pa.ListArray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """For the texts at `offsets`, return the merged `repeats` spans, their total length per text, and a keep mask."""
    row = repeats.value_parent_indices().to_numpy()
    starts, ends = (
        field.to_numpy() + offsets[row] for field in repeats.flatten().flatten()
    )
    running_max_end = np.maximum.accumulate(ends)
    run_starts, run_lengths = find_runs(
        run_start_mask(row) | (starts > np.roll(running_max_end, 1))
    )
    row, starts, ends = (
        row[run_starts],
        starts[run_starts],
        running_max_end[run_starts + run_lengths - 1],
    )
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row], ends - offsets[row]], ["start", "end"]
    )
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return (
        pa.ListArray.from_arrays(span_offsets, spans),
        np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        keep_mask,
    )
