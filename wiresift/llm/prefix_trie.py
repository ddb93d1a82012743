"""A prefix trie of conversations, used to measure the savings from prefix caching or shared-prefix batching.

1. Each conversation is encoded as a path of fixed-width turn keys. Sorting the paths gives depth-first order.
2. Splitters for range partitioning are sampled from the paths. They include the conversation id, so a heavily
   duplicated conversation is split across shards instead of causing skew.
3. A node can span shards only if it is a prefix of a splitter. The splitter trie is broadcast, and each sorted shard
   computes all its other nodes locally.
4. Shards emit partial aggregates for splitter trie nodes, which one reduction merges from a few rows per shard.

A node's conversations are never collected in one place, and the paths are shuffled once regardless of trie depth.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.errors import require_columns
from wiresift.frames import rows_to_record_batch, as_arrow_schema, aliased_columns
from wiresift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_runs,
    unpack,
)
from wiresift.llm.corpus import (
    to_record_batch,
    broadcast_if_small,
    broadcast_model,
    store,
)
from wiresift.llm.words import WHITESPACE_WORD_PATTERN
from wiresift.storage import materialize_result

TURNS_PER_SHARD = 1 << 19
MAX_SAMPLE_TURNS = 1 << 23

# Turn key layout: the first 128 bits of the SHA-256 of the role and text, followed by the word count.
_TURN_DTYPE = np.dtype([("digest", "S16"), ("n_words", ">u4")])
_TURN_KEY_EXPR = f"""unhex(concat(substr(sha2(concat(octet_length(role), ':', role, text), 256), 1, 32),
                             lpad(hex(regexp_count(text, r'{WHITESPACE_WORD_PATTERN}')), 8, '0')))"""
_SAMPLES_PER_SHARD = 8
_MAX_SHARDS = 100_000

# Per-shard node aggregates. `bone` and `parent_bone` are the splitter trie ids of the node and its parent, or null.
_PARTIAL_NODES_SCHEMA = (
    "bone long, parent_bone long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, saved_tokens long, n_words long, ends array<long>"
)
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_KEY_COLUMNS = ["conv_id", "depth"]
_NODE_COLUMNS = (*_NODE_KEY_COLUMNS, "parent_conv_id", *_SUM_COLUMNS, "n_words")


@dataclass(frozen=True)
class _SortedTrie:
    """An array-backed trie of sorted paths. Nodes are numbered depth first, and each covers paths `[first, end)`.

    Each path has one cell for the root and one per turn. The cells of path `i` start at `offsets[i]`, and `node_at`
    maps each cell to its node.
    """

    offsets: np.ndarray
    node_at: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    end: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, paths: pa.Array | pa.ChunkedArray) -> _SortedTrie:
        turns, starts = unpack(paths, _TURN_DTYPE)
        lengths = np.diff(starts) + 1
        cells = np.insert(turns, starts[:-1], np.zeros((), _TURN_DTYPE))
        offsets = lengths_to_offsets(lengths)
        path = offsets_to_parent_indices(offsets)
        depth = np.arange(len(cells)) - offsets[path]
        comparable = np.flatnonzero(depth < np.append(0, lengths)[path])
        differs = np.ones(len(cells), bool)
        differs[comparable] = (
            cells["digest"][comparable]
            != cells["digest"][comparable - lengths[path[comparable] - 1]]
        )
        # Once a path diverges from the previous path, each of its remaining cells creates a new node.
        n_differing = lengths_to_offsets(differs)
        is_new = n_differing[1:] > n_differing[offsets[path]]
        by_depth = np.argsort(depth, kind="stable")
        run_starts, n_paths = find_runs(is_new[by_depth])
        node_at = np.empty(len(cells), np.int64)
        node_at[by_depth] = np.repeat(
            lengths_to_offsets(is_new)[by_depth[run_starts]], n_paths
        )
        first = path[is_new]
        return cls(
            offsets,
            node_at,
            depth[is_new],
            first,
            first + np.bincount(node_at),
            cells["n_words"][is_new],
        )

    def nodes_on(self, path_index: int) -> np.ndarray:
        return self.node_at[self.offsets[path_index] : self.offsets[path_index + 1]]


def _count_shared_nodes(left: bytes, right: bytes) -> int:
    """Return the number of nodes in the common prefix of two paths, including the root."""
    n_turns = min(len(left), len(right)) // _TURN_DTYPE.itemsize
    differs = np.frombuffer(left, _TURN_DTYPE, n_turns) != np.frombuffer(
        right, _TURN_DTYPE, n_turns
    )
    return 1 + int(np.append(differs, True).argmax())


@dataclass(frozen=True)
class _SplitterTrie:
    """Sorted `(path, conv_id)` partition boundaries and their trie. Shard `i + 1` starts at `splitters[i]`."""

    splitters: list[tuple[bytes, int]]
    trie: _SortedTrie

    @classmethod
    def sample(
        cls, paths: DataFrame, shard_turns: int, max_sample_turns: int
    ) -> _SplitterTrie:
        """Sample splitters weighted by path length, truncating the paths if they are too long to broadcast."""
        n_cells_expr = f"(length(path) DIV {_TURN_DTYPE.itemsize} + 1)"
        total_cells = paths.selectExpr(f"coalesce(sum({n_cells_expr}), 1)").first()[0]
        n_cores = paths.sparkSession.sparkContext.defaultParallelism
        n_samples = _SAMPLES_PER_SHARD * min(
            max(math.ceil(total_cells / shard_turns), n_cores), _MAX_SHARDS
        )
        sampled = paths.filter(
            f"pmod(xxhash64(conv_id), {total_cells}) < {n_samples} * {n_cells_expr}"
        )
        n_rows, sampled_cells = sampled.selectExpr(
            "count(1)", f"coalesce(sum({n_cells_expr}), 0)"
        ).first()
        if sampled_cells > max_sample_turns:
            sampled = sampled.withColumn(
                "path",
                F.substring(
                    "path", 1, max_sample_turns // n_rows * _TURN_DTYPE.itemsize
                ),
            )
        sorted_keys = sorted(
            zip(
                *sampled.select("path", "conv_id").toArrow().to_pydict().values(),
                strict=True,
            )
        )
        splitters = sorted_keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]
        return cls(
            splitters,
            _SortedTrie.of(pa.array([path for path, _ in splitters], pa.binary())),
        )

    def route(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
        return batch.append_column(
            "shard",
            pa.array([bisect_right(self.splitters, key) for key in keys], pa.int32()),
        )

    def finish(self, shard: pa.Table) -> list:
        """Compute the `_PARTIAL_NODES_SCHEMA` columns for every node with conversations in a sorted shard.

        Once-per-node contributions, such as counting as a child or the cost of the node's own text, are attributed to
        the node's last shard. The partial aggregates of a splitter trie node can then simply be summed.
        """
        trie = _SortedTrie.of(shard["path"])
        ids = shard["conv_id"].to_numpy()
        splitter_node, is_last = self._place(trie, shard)
        nodes = np.arange(len(splitter_node))
        is_root = trie.depth == 0
        parent = trie.node_at[trie.offsets[trie.first] + trie.depth - 1]
        subtree_end = np.searchsorted(trie.first, trie.end)

        def sum_subtrees(values: np.ndarray) -> np.ndarray:
            prefix_sums = lengths_to_offsets(values)
            return prefix_sums[subtree_end] - prefix_sums[:-1]

        min_conv_ids = np.full(len(nodes), ids.max())
        np.minimum.at(
            min_conv_ids, trie.node_at, ids[offsets_to_parent_indices(trie.offsets)]
        )
        n_convs = trie.end - trie.first
        terminal_nodes = trie.node_at[trie.offsets[1:] - 1]
        return [
            pa.array(splitter_node, mask=splitter_node < 0),
            pa.array(splitter_node[parent], mask=is_root | (splitter_node[parent] < 0)),
            min_conv_ids,
            trie.depth,
            pa.array(min_conv_ids[parent], mask=is_root),
            n_convs,
            np.bincount(parent[is_last & ~is_root], minlength=len(nodes)),
            sum_subtrees(is_last & (subtree_end == nodes + 1)),
            sum_subtrees((n_convs - is_last) * trie.n_words),
            trie.n_words.astype(np.int64),
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(terminal_nodes, minlength=len(nodes))),
                ids,
            ),
        ]

    def _place(
        self, trie: _SortedTrie, shard: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's splitter trie id (-1 if none) and whether this is the last shard containing the node."""
        splitter_node = np.full(len(trie.depth), -1)
        is_last = np.ones(len(trie.depth), bool)
        shard_id = shard["shard"][0].as_py()
        for splitter, row in ((shard_id - 1, 0), (shard_id, len(shard) - 1)):
            if 0 <= splitter < len(self.splitters):
                shared = trie.nodes_on(row)[
                    : _count_shared_nodes(
                        self.splitters[splitter][0], shard["path"][row].as_py()
                    )
                ]
                splitter_node[shared], is_last[shared] = (
                    self.trie.nodes_on(splitter)[: len(shared)],
                    splitter < shard_id,
                )
        return splitter_node, is_last


def _add_turn_keys(turns: DataFrame) -> DataFrame:
    require_columns(
        turns.columns, ["conv_id", "turn", "role", "text"], "A table of conversations"
    )
    fill_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    valid_turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", *fill_exprs
    ).filter("conv_id IS NOT NULL")
    return valid_turns.withColumn("key", F.expr(_TURN_KEY_EXPR))


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return the `conv_id` and `path` of each conversation, without shuffling the turn text."""
    steps = _add_turn_keys(turns).selectExpr("conv_id", "struct(turn, key) AS step")
    if conv_ids is not None:
        steps = steps.union(
            conv_ids.selectExpr("bigint(conv_id)", "NULL").filter("conv_id IS NOT NULL")
        )
    path_expr = "unhex(array_join(transform(sort_array(collect_list(step)), step -> hex(step.key)), ''))"
    return steps.groupBy("conv_id").agg(*aliased_columns({"path": path_expr}))


def _build_partial_nodes(paths: DataFrame, splitter_trie: _SplitterTrie) -> DataFrame:
    broadcast_trie = broadcast_model(paths.sparkSession, splitter_trie)
    schema = as_arrow_schema(_PARTIAL_NODES_SCHEMA)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(broadcast_trie.value.route, batches)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(batches):
            yield to_record_batch(
                broadcast_trie.value.finish(pa.Table.from_batches(shard)), schema
            )

    routed = paths.mapInArrow(assign_shards, "conv_id long, path binary, shard int")
    shards = routed.repartitionById(
        len(splitter_trie.splitters) + 1, "shard"
    ).sortWithinPartitions("path", "conv_id")
    return shards.mapInArrow(aggregate_shard, _PARTIAL_NODES_SCHEMA)


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie. Each node is keyed by its `depth` and the minimum `conv_id` of its conversations.

    `nodes` holds the key, `parent_conv_id`, the conversation count `n_convs`, `n_children`, the node's own `n_words`,
    and two subtree totals: `n_leaves` and `saved_tokens`, the saving from processing each node's words once instead of
    once per conversation. In `endings`, `ends` holds the ascending ids of the conversations that end at a node. A node
    flagged as `divided` may span shards and have several such rows, with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn. `turns` must be the trie's source table."""
        depth_expr = "bigint(row_number() OVER (PARTITION BY conv_id ORDER BY turn, key)) AS depth"
        numbered_turns = _add_turn_keys(turns).selectExpr(
            "conv_id", depth_expr, "role", "text"
        )
        return self.nodes.join(numbered_turns, _NODE_KEY_COLUMNS, "left")

    def ending_digests(self) -> DataFrame:
        """Return `ends_sha256` per terminal node: the hash of the sorted, comma-separated conversation ids ending there.

        SHA-256 digests cannot be merged, so the rows of a `divided` node are streamed in order through a single hash.
        """
        id_lists = self.endings.selectExpr(
            "*",
            "ends[0] AS first",
            "array_join(CAST(ends AS array<string>), ',') AS ids",
        )
        schema_ddl = "conv_id long, depth long, ends_sha256 string"
        schema = as_arrow_schema(schema_ddl)

        def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(*batch.to_pydict().values(), strict=True)
            )
            for node_key, node_rows in groupby(rows, lambda row: row[:2]):
                digest = hashlib.sha256(next(node_rows)[2].encode())
                for *_, ids in node_rows:
                    digest.update(f",{ids}".encode())
                yield rows_to_record_batch([(*node_key, digest.hexdigest())], schema)

        ordered = (
            id_lists.filter("divided")
            .repartition(*_NODE_KEY_COLUMNS)
            .sortWithinPartitions(*_NODE_KEY_COLUMNS, "first")
        )
        streamed_digests = ordered.select(*_NODE_KEY_COLUMNS, "ids").mapInArrow(
            hash_ids, schema_ddl
        )
        return streamed_digests.union(
            id_lists.filter("NOT divided").select(
                *_NODE_KEY_COLUMNS, F.sha2("ids", 256)
            )
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    shard_turns: int = TURNS_PER_SHARD,
    max_sample_turns: int = MAX_SAMPLE_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from `conv_id`, `turn`, `role` and `text`. `conv_ids` can add conversations without turns.

    Every distinct prefix of turns is a node covering the conversations that start with it; the root is the empty
    prefix. Tokens are words delimited by ASCII whitespace. Turns are compared by a SHA-256 truncated to 128 bits, and
    each conversation is stored in one row at 20 bytes per turn. `shard_turns` sets the task size and
    `max_sample_turns` limits the size of the splitter trie; neither affects the result.

    A null role or text is treated as empty, and text is never truncated. A null `turn` sorts first, ties are broken by
    hash, and duplicate rows count as separate turns. Rows with a null `conv_id` are dropped, and other columns are
    ignored. If there are no conversations, the trie has no nodes, not even a root.
    """

    def compute_partials() -> DataFrame:
        paths = store(_build_paths(turns, conv_ids), "paths")
        return _build_partial_nodes(
            paths, _SplitterTrie.sample(paths, shard_turns, max_sample_turns)
        )

    partials = materialize_result(turns.sparkSession, compute_partials, "trie-parts")
    agg_exprs = {
        name: f"{'sum' if name in _SUM_COLUMNS else 'min'}({name})"
        for name in ("parent_bone", *_NODE_COLUMNS)
    }
    merged = store(
        partials.filter("bone IS NOT NULL")
        .groupBy("bone")
        .agg(*aliased_columns(agg_exprs)),
        "skeleton",
    )
    min_conv_ids = broadcast_if_small(
        merged.selectExpr("bone AS of_bone", "conv_id AS smallest")
    )

    def with_global_min_id(df: DataFrame, join_key: str, id_column: str) -> DataFrame:
        """Replace the shard-local minimum `conv_id` of each splitter trie node with the global minimum."""
        joined = df.join(min_conv_ids, F.col(join_key) == F.col("of_bone"), "left")
        return joined.withColumn(id_column, F.coalesce("smallest", id_column))

    nodes = partials.filter("bone IS NULL").select(merged.columns).union(merged)
    endings = with_global_min_id(partials.filter("size(ends) > 0"), "bone", "conv_id")
    return PrefixTrie(
        with_global_min_id(nodes, "parent_bone", "parent_conv_id").select(
            *_NODE_COLUMNS
        ),
        endings.selectExpr("conv_id", "depth", "ends", "bone IS NOT NULL AS divided"),
    )
