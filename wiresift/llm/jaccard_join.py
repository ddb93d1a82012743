"""Exact Jaccard self-join of shingle sets using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

Similar documents are partitioned into small groups, and each group stores the union of its members' shingles. A
document's overlap with that union is an upper bound on its overlap with any member, so members are only compared with
documents whose bound reaches the threshold. The matrix is used for two filters. Spark first joins on the rarest
shingles, at least one of which a match must share (prefix filtering). The task that verifies a pair of groups then
applies the bound from the full union.

Shingles that occur in the same members, such as those of a shared passage, are dictionary-encoded as one matrix column.
Groups are shuffled and multiplied in that form, so the cost of templated text scales with passages rather than words.

Documents are grouped by key. A key with too many documents for one group is split into partitions, each of which is
compared with the key's most representative document, the pivot. Documents linked to the pivot form a family of groups
that are already connected and are never compared with each other, so large sets of near-duplicates take linear time.
Every other group is its own family. Only links that merge separate components are kept.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.errors import InputError
from wiresift.frames import rows_to_record_batch, as_arrow_schema
from wiresift.llm.arrays import find_sorted, offsets_to_parent_indices, unpack
from wiresift.llm.components import connected_components, label_components
from wiresift.llm.corpus import (
    broadcast_if_small,
    index_documents,
    release_memory,
    store,
    exclude_documents,
)
from wiresift.llm.shingles import build_shingle_profiles
from wiresift.storage import materialize_result

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
DOCUMENTS_PER_GROUP = 256

_SHINGLES_PER_GROUPED_DOCUMENT = 1024
_COLUMNS_AT_ONCE = 1 << 13
_BAND_BYTES = 16 << 20
_MAX_TILE_TASKS = 100_000
# `family` is the `id` of the family's leader group.
_GROUPS_SCHEMA = (
    "family long, id long, docs array<long>, labels array<long>, sizes array<long>, shingles binary,"
    " column_of binary, columns binary, probes array<long>, entries array<long>"
)
_MATRIX_COLUMNS = ("shingles", "column_of", "columns")
_LINKS_SCHEMA = (
    "query_group long, target_group long, left long, right long, settles boolean"
)


def _pack_membership_matrix(
    shingles: np.ndarray, membership: np.ndarray
) -> tuple[bytes, bytes, bytes]:
    """Encode sorted shingles as `_MATRIX_COLUMNS`. `membership[i, j]` is true if shingle `i` is in document `j`."""
    bits = np.packbits(membership, axis=1)
    columns = pa.Array.from_buffers(
        pa.binary(bits.shape[1]), len(bits), [None, pa.py_buffer(bits.tobytes())]
    )
    encoded = columns.dictionary_encode()
    return (
        shingles.tobytes(),
        encoded.indices.to_numpy().tobytes(),
        unpack(encoded.dictionary)[0].tobytes(),
    )


@dataclass(frozen=True)
class _Group:
    """A group of documents and its shingle membership matrix.

    `columns[column_of[i]]` is a bitmap of the members that contain `shingles[i]`. Members with the same label are in
    the same connected component.
    """

    labels: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    column_of: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(
        cls,
        labels: Sequence,
        sizes: Sequence,
        shingles: bytes,
        column_of: bytes,
        columns: bytes,
    ) -> "_Group":
        union = np.frombuffer(shingles, np.int64)
        bitmaps = np.frombuffer(columns, np.uint8)
        column_bitmaps = bitmaps.reshape(-1, math.ceil(len(sizes) / 8))
        return cls(
            np.array(labels),
            np.array(sizes),
            union,
            np.frombuffer(column_of, np.int32),
            column_bitmaps,
        )

    def links(
        self, target: "_Group", min_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the member indices, in this group and in `target`, of pairs that meet the Jaccard threshold."""
        common_columns = list(self._common_columns(target))
        max_overlap = sum(
            (weights @ self._members(query_cols)).astype(np.int64)
            for query_cols, _, weights in common_columns
        )
        min_union = self.sizes + np.maximum(target.sizes.min() - max_overlap, 0)
        if not len(
            candidates := np.flatnonzero(100 * max_overlap >= min_percent * min_union)
        ):
            return candidates, candidates
        overlaps = sum(
            (self._members(query_cols).T[candidates] * weights)
            @ target._members(target_cols).astype(weights.dtype)
            for query_cols, target_cols, weights in common_columns
        )
        # A union is at least as large as the query set, which prunes most pairs before their exact union is computed.
        query_idx, target_idx = np.nonzero(
            overlaps
            >= (min_percent * self.sizes[candidates, None] // 100).astype(
                overlaps.dtype
            )
        )
        query_idx, overlap = candidates[query_idx], overlaps[
            query_idx, target_idx
        ].astype(np.int64)
        is_linked = 100 * overlap >= min_percent * (
            self.sizes[query_idx] + target.sizes[target_idx] - overlap
        )
        return query_idx[is_linked], target_idx[is_linked]

    def _common_columns(
        self, target: "_Group"
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query column, target column, shared shingle count). Counts use a dtype with exact sums."""
        query_idx, target_idx = find_sorted(target.shingles, self.shingles)
        pair_keys = (
            self.column_of[query_idx].astype(np.int64) * len(target.columns)
            + target.column_of[target_idx]
        )
        pairs, counts = np.unique(pair_keys, return_counts=True)
        weights = counts.astype(np.float32 if self.sizes.max() < 2**24 else np.float64)
        for batch in (
            slice(start, start + _COLUMNS_AT_ONCE)
            for start in range(0, len(pairs), _COLUMNS_AT_ONCE)
        ):
            yield *np.divmod(pairs[batch], len(target.columns)), weights[batch]

    def _members(self, columns: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.columns[columns], axis=1, count=len(self.sizes))


def _build_groups(partition: pa.Table, min_percent: int) -> Iterator[tuple]:
    """Cluster the documents of one partition and yield its group rows.

    If the key has several partitions, documents that are not connected to the pivot go into a separate group.
    """
    partition = partition.sort_by("doc")
    docs, sizes, is_pivot_replica = (
        partition[name].to_numpy() for name in ("doc", "n_shingles", "is_guest")
    )
    pivot = partition["pivot"][0].as_py()
    n_parts = partition["n_parts"][0].as_py()
    shared_shingles, offsets = unpack(partition["shared"], np.int64)
    doc_idx, (shingles, shingle_idx) = offsets_to_parent_indices(offsets), np.unique(
        shared_shingles, return_inverse=True
    )
    membership = np.zeros((len(shingles), len(docs)), bool)
    membership[shingle_idx, doc_idx] = True
    matrix = _pack_membership_matrix(shingles, membership)
    full_group = _Group.of(docs, sizes, *matrix)
    labels = docs[
        label_components(len(docs), *full_group.links(full_group, min_percent))
    ]
    labels[labels == labels[docs == pivot]] = pivot

    # Prefix filter: a linked pair's entire overlap lies at or after its rarest common shingle. For threshold t, that
    # overlap is at least a fraction t of the larger set and 2t / (1 + t) of the smaller.
    remaining = offsets[doc_idx + 1] - np.arange(len(shared_shingles))
    in_probe_prefix = 100 * remaining >= min_percent * sizes[doc_idx]
    in_index_prefix = (100 + min_percent) * remaining >= 2 * min_percent * sizes[
        doc_idx
    ]
    in_pivot_family = (labels == pivot) | (n_parts == 1)
    for doc_mask in (in_pivot_family & ~is_pivot_replica, ~in_pivot_family):
        if doc_mask.any():
            used_idx = np.flatnonzero(np.bincount(shingle_idx[doc_mask[doc_idx]]))
            group_id = pivot if pivot in docs[doc_mask] else docs[doc_mask][0]
            yield (
                *(pivot if in_pivot_family[doc_mask][0] else group_id, group_id),
                *(docs[doc_mask], labels[doc_mask], sizes[doc_mask]),
                *(
                    matrix
                    if doc_mask.all()
                    else _pack_membership_matrix(
                        shingles[used_idx],
                        membership[used_idx].compress(doc_mask, axis=1),
                    )
                ),
                *(
                    np.unique(shared_shingles[doc_mask[doc_idx] & prefix_mask])
                    for prefix_mask in (in_probe_prefix, in_index_prefix)
                ),
            )


def _partition_into_groups(
    profiles: DataFrame,
    distinct_sets: DataFrame,
    min_percent: int,
    group_documents: int,
) -> DataFrame:
    """Partition the distinct shingle sets into groups.

    Each pivot is replicated to all partitions of its key, and `is_guest` marks the replicas outside its own partition.
    """
    weight = F.greatest(
        F.count("*"), F.sum("n_shingles") / _SHINGLES_PER_GROUPED_DOCUMENT
    )
    pivots = distinct_sets.groupBy("key").agg(
        F.max(F.struct("typicality", "doc"))["doc"].alias("pivot"),
        F.least(F.ceil(weight / group_documents), F.count("*")).alias("n_parts"),
    )
    hash_partition = F.pmod(F.xxhash64("doc", "key"), "n_parts")
    partition_ids = F.when(
        F.col("doc") == F.col("pivot"), F.expr("sequence(0, n_parts - 1)")
    ).otherwise(F.array(hash_partition))
    partitioned = profiles.select("doc", "shared").join(
        distinct_sets.join(store(pivots, "pivots"), "key"), "doc"
    )
    partitioned = partitioned.withColumn("part", F.explode(partition_ids)).withColumn(
        "is_guest", F.col("part") != hash_partition
    )
    schema = as_arrow_schema(_GROUPS_SCHEMA)
    return partitioned.groupBy("pivot", "part").applyInArrow(
        lambda partition: pa.table(
            rows_to_record_batch(_build_groups(partition, min_percent), schema)
        ),
        _GROUPS_SCHEMA,
    )


def _find_candidate_family_pairs(groups: DataFrame) -> DataFrame:
    """Return the (`query`, `target`) family pairs that share a prefix shingle and may therefore be linked."""

    def explode_shingles(shingles_col: str, family_alias: str) -> DataFrame:
        return groups.select(
            F.col("family").alias(family_alias),
            F.explode(shingles_col).alias("shingle"),
        ).distinct()

    candidates = (
        explode_shingles("probes", "a")
        .join(explode_shingles("entries", "b"), "shingle")
        .filter("a != b")
    )
    return candidates.select(
        F.least("a", "b").alias("query"), F.greatest("a", "b").alias("target")
    ).distinct()


def _verify_group_pairs(
    pairs: DataFrame, groups: DataFrame, min_percent: int
) -> DataFrame:
    """Return a spanning forest of links between labels for each materialized (`query_group`, `target_group`) pair.

    Groups are hashed into bands, and each task handles the pairs between two bands. A group that appears in many pairs,
    as is common in templated text, is therefore shuffled once per band instead of once per pair.
    """
    schema = as_arrow_schema(_LINKS_SCHEMA)

    def iter_spanning_links(
        tile_pairs: pa.Table, tile_groups: pa.Table
    ) -> Iterator[tuple]:
        index_by_id = {
            group_id: idx for idx, group_id in enumerate(tile_groups["id"].to_pylist())
        }
        packed_groups = tile_groups.drop_columns(["held_in", "id"])
        load_group = cache(
            lambda group_id: _Group.of(
                **packed_groups.slice(index_by_id[group_id], 1).to_pylist()[0]
            )
        )
        for pair in sorted(
            zip(
                tile_pairs["query_group"].to_pylist(),
                tile_pairs["target_group"].to_pylist(),
                strict=True,
            )
        ):
            query, target = map(load_group, pair)
            query_idx, target_idx = query.links(target, min_percent)
            if not len(query_idx):
                continue
            labels, node_ids = np.unique(
                np.append(query.labels, target.labels), return_inverse=True
            )
            roots = labels[
                label_components(
                    len(labels),
                    node_ids[query_idx],
                    node_ids[len(query.labels) + target_idx],
                )
            ]
            for label, root in zip(
                labels[labels != roots].tolist(),
                roots[labels != roots].tolist(),
                strict=True,
            ):
                yield *pair, label, root, bool((roots == root).all())

    def verify_tile(tile_pairs: pa.Table, tile_groups: pa.Table) -> pa.Table:
        links = [
            rows_to_record_batch(batch, schema)
            for batch in batched(iter_spanning_links(tile_pairs, tile_groups), 10_000)
        ]
        release_memory()
        return pa.Table.from_batches(links, schema)

    group_ids = F.explode(F.array("query_group", "target_group")).alias("id")
    referenced_groups = groups.join(
        broadcast_if_small(pairs.select(group_ids)), "id", "left_semi"
    )
    n_bytes = (
        referenced_groups.select(F.sum(sum(map(F.length, _MATRIX_COLUMNS)))).first()[0]
        or 0
    )
    n_bands = max(
        n_bytes // _BAND_BYTES + 1,
        math.isqrt(2 * pairs.sparkSession.sparkContext.defaultParallelism),
    )
    bands = [
        F.pmod(F.xxhash64(side), F.lit(n_bands))
        for side in ("query_group", "target_group")
    ]
    tiled_pairs = pairs.withColumn(
        "tile", F.least(*bands) * n_bands + F.greatest(*bands)
    )
    tile_assignments = tiled_pairs.select(
        F.col("tile").alias("held_in"), group_ids
    ).distinct()
    tiled_groups = tile_assignments.join(referenced_groups, "id").select(
        "held_in", "id", "labels", "sizes", *_MATRIX_COLUMNS
    )
    # A tile's cost depends on its pair count rather than its size, so repartition explicitly to prevent coalescing.
    n_tasks = min(n_bands**2, _MAX_TILE_TASKS)
    by_tile = [
        side.repartition(n_tasks, key).groupBy(key)
        for side, key in ((tiled_pairs, "tile"), (tiled_groups, "held_in"))
    ]
    return by_tile[0].cogroup(by_tile[1]).applyInArrow(verify_tile, _LINKS_SCHEMA)


def _find_cross_group_links(groups: DataFrame, min_percent: int) -> DataFrame:
    """Find links between families, comparing leader groups first and skipping the rest if those fully connect."""
    family_pairs = store(_find_candidate_family_pairs(groups), "family-pairs")
    leader_links = store(
        _verify_group_pairs(
            family_pairs.toDF("query_group", "target_group"), groups, min_percent
        ),
        "links",
    )
    connected_pairs = leader_links.filter("settles").selectExpr(
        "query_group AS query", "target_group AS target"
    )
    remaining_pairs = (
        family_pairs.join(connected_pairs, ["query", "target"], "left_anti")
        .join(groups.selectExpr("family AS query", "id AS query_group"), "query")
        .join(groups.selectExpr("family AS target", "id AS target_group"), "target")
        .filter("query_group != query OR target_group != target")
        .drop("query", "target")
    )
    return leader_links.union(
        _verify_group_pairs(store(remaining_pairs, "group-pairs"), groups, min_percent)
    )


def _classes(
    numbered: DataFrame, shingle_words: int, min_percent: int, group_documents: int
) -> DataFrame:
    """Return `doc`, `doc_id`, `n_shingles` and `first`, the (`doc`, `doc_id`) of the cluster's first document."""
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise InputError(
            "A similarity join needs a threshold of 1 to 100 percent and at least one word per shingle."
        )
    profiles = store(
        build_shingle_profiles(
            numbered.select("doc", "doc_id", "text"), shingle_words, min_percent
        ),
        "profiles",
    )
    candidates = profiles.filter("key IS NOT NULL")
    distinct_sets = candidates.groupBy("digest", "key", "n_shingles", "typicality").agg(
        F.min("doc").alias("doc")
    )
    distinct_sets = store(distinct_sets, "sets")
    groups = store(
        _partition_into_groups(candidates, distinct_sets, min_percent, group_documents),
        "groups",
    )
    roots = connected_components(_find_cross_group_links(groups, min_percent))

    labels = groups.select(F.inline(F.arrays_zip("docs", "labels"))).toDF("doc", "node")
    clusters = (
        distinct_sets.join(labels, "doc")
        .join(roots, "node", "left")
        .selectExpr("digest", "coalesce(root, node) AS root")
    )
    columns = ["doc", "doc_id", "n_shingles"]
    doc_struct = F.struct("doc", "doc_id")
    clustered_docs = store(
        candidates.join(clusters, "digest").select(*columns, "root"), "classes"
    )
    representatives = store(
        clustered_docs.groupBy("root").agg(F.min(doc_struct).alias("first")), "firsts"
    )
    singletons = profiles.filter("key IS NULL").select(
        *columns, doc_struct.alias("first")
    )
    return singletons.union(clustered_docs.join(representatives, "root").drop("root"))


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    group_documents: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `n_shingles` and `component_id`.

    `component_id` is the smallest id in the document's connected component. Two documents are linked when the Jaccard
    similarity of their shingle sets is at least `min_percent` percent. Text is split on ASCII whitespace, A to Z are
    lowercased, and shingles are compared by 64-bit hash. A text with fewer than `shingle_words` words is one shingle.
    `group_documents` controls the amount of work per task and does not affect the result.

    A null, empty or blank text has no shingles and is never linked. Duplicate rows are linked like any other copies and
    are all returned. Null ids sort last. Other columns are ignored, and an empty input gives an empty result.
    """

    def build_clusters() -> DataFrame:
        clusters = _classes(
            index_documents(docs), shingle_words, min_percent, group_documents
        )
        return clusters.select(
            "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
        )

    return materialize_result(docs.sparkSession, build_clusters, "classes")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster (see `similarity_classes`), with all columns unchanged."""
    indexed_docs = index_documents(docs)
    clusters = _classes(indexed_docs, shingle_words, min_percent, DOCUMENTS_PER_GROUP)
    return exclude_documents(indexed_docs, clusters.filter("doc != first.doc"))
