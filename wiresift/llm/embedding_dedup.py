"""Near-duplicate detection for embeddings: join vectors on shared spherical caps, then verify by exact cosine.

1. List-decode each vector to all the filters it passes. Vectors that share no filter need no further work.
2. Assign each remaining vector to the group of its largest filter bucket, so a cluster of any size spans few groups.
3. Join on filters to find the larger groups that each vector collides with. The vector probes each such group once,
   however many filters they share, so candidate pairs are never materialized and no link is counted twice.
4. Split each group into blocks. A task holds one block in memory and streams the probe vectors ("visitors") against
   it, returning link counts and a spanning forest.

By the triangle inequality, the members of a large group within half the threshold angle of its centroid are all
linked. They form a core whose links are counted without pairwise comparison, so heavily duplicated vectors take linear
time. Looser clusters are compared block by block, in parallel but in quadratic time, because link counts are exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.errors import InputError
from wiresift.frames import as_arrow_schema, aliased_columns
from wiresift.llm.arrays import run_start_mask, find_runs
from wiresift.llm.cap_filters import SphericalCapFilters
from wiresift.llm.components import connected_components, label_components
from wiresift.llm.corpus import (
    to_record_batch,
    broadcast_if_small,
    broadcast_model,
    store,
)
from wiresift.llm.vectors import (
    IS_VALID_VECTOR,
    VECTOR_BATCH_SIZE,
    as_matrix,
    map_vector_batches,
    assign_vector_row_ids,
    unit_rows,
)
from wiresift.storage import materialize_result

MIN_COSINE = 0.9
TARGET_RECALL = 0.99
BLOCK_ROWS = 2048

# A link record: a row id, a partial count of its links, and a row in the same connected component.
_LINKS_SCHEMA = "row long, n_links long, linked long"
# Safety margin so that rounding error cannot leave two core members just below the similarity threshold.
_CORE_MARGIN = 1e-9


class _VectorBlock:
    """The in-memory vectors of one block, with their running link counts and connected components."""

    def __init__(self, rows: np.ndarray, unit_vectors: np.ndarray, min_cosine: float):
        self._rows = rows
        self._units = unit_vectors
        self._min_cosine = min_cosine
        self._n_links = np.zeros(len(rows), np.int64)
        self._roots = np.arange(len(rows))

    def link_residents(self) -> None:
        for start in range(0, len(self._rows), VECTOR_BATCH_SIZE):
            chunk = slice(start, start + VECTOR_BATCH_SIZE)
            n_links, first_match = self._link(self._rows[chunk], self._units[chunk])
            self._connect(start + np.flatnonzero(n_links), first_match[n_links > 0])

    def meet(self, rows: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
        """Compare probe vectors against the block and return their link records."""
        n_links, first_match = self._link(rows, unit_vectors)
        return np.stack([rows, n_links, self._rows[self._roots[first_match]]])

    def findings(self) -> np.ndarray:
        return np.stack([self._rows, self._n_links, self._rows[self._roots]])

    def _link(
        self, rows: np.ndarray, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's link count and first match in the block, and merge its matches into one component."""
        links = (unit_vectors @ self._units.T >= self._min_cosine) & (
            rows[:, None] != self._rows
        )
        first_match = links.argmax(axis=1)
        self._n_links += links.sum(axis=0)
        probe_idx, member_idx = np.nonzero(
            links & (self._roots != self._roots[first_match, None])
        )
        self._connect(first_match[probe_idx], member_idx)
        return links.sum(axis=1), first_match

    def _connect(self, left: np.ndarray, right: np.ndarray) -> None:
        self._roots = label_components(
            len(self._rows), self._roots[left], self._roots[right]
        )[self._roots]


@dataclass(frozen=True)
class _CosineVerifier:
    """Verifies candidates by exact cosine similarity in double precision. `schema` is the link record schema."""

    width: int
    min_cosine: float
    schema: pa.Schema

    def units(self, vectors: pa.Array) -> np.ndarray:
        return unit_rows(as_matrix(vectors, self.width))

    def find_core(self, members: pa.RecordBatch) -> list:
        """Return the rows within half the threshold angle of their group's centroid, given in `centre`."""
        cosines = (
            self.units(members["embedding"]) * self.units(members["centre"])
        ).sum(axis=1)
        return [
            members["row"].filter(
                cosines >= math.sqrt((1 + self.min_cosine) / 2) + _CORE_MARGIN
            )
        ]

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the link records of a partition. It must be sorted by block, with members before probe vectors."""
        for chunk in batched(self._findings(batches), 1000):
            link_records = np.concatenate(chunk, axis=1)
            yield to_record_batch(link_records[:, link_records[1] > 0], self.schema)

    def _findings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for (group, _), block_runs in groupby(
            self._pieces(batches), lambda run: run[:2]
        ):
            block = None
            for is_probe, runs in groupby(block_runs, lambda run: run[2]):
                if not is_probe:
                    members = [run[3:] for run in runs]
                    block = _VectorBlock(
                        *map(np.concatenate, zip(*members, strict=True)),
                        self.min_cosine,
                    )
                    if not _is_core_group(group):
                        block.link_residents()
                elif block:
                    yield from (block.meet(*run[3:]) for run in runs)
            if block:
                yield block.findings()

    def _pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield (group, block, is_visitor, row ids, unit vectors) per bounded run of rows sharing the first three."""
        for chunk in (
            batch.slice(i, VECTOR_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), VECTOR_BATCH_SIZE)
        ):
            keys = [
                chunk[name].to_numpy(zero_copy_only=False)
                for name in ("group", "block", "is_visitor")
            ]
            rows = chunk["row"].to_numpy()
            unit_vectors = self.units(chunk["embedding"])
            for start, length in zip(*find_runs(run_start_mask(*keys)), strict=True):
                yield *(key[start] for key in keys), rows[
                    start : start + length
                ], unit_vectors[start : start + length]


def _is_core_group(group: int | Column) -> bool | Column:
    """Check whether a group id denotes a core. A filter's group has id `2 * filter` and its core `2 * filter + 1`."""
    return group % 2 == 1


def _find_shared_filters(
    points: DataFrame, filters: SphericalCapFilters, verifier: _CosineVerifier
) -> DataFrame:
    """Return `row`, `filter` and the bucket size `crowd` for filters that more than one vector passes."""
    broadcast_filters = broadcast_model(points.sparkSession, filters)

    def decode(batch: pa.RecordBatch) -> list:
        row_indices, filter_ids = broadcast_filters.value.decode(
            verifier.units(batch["embedding"])
        )
        return [batch["row"].take(row_indices), filter_ids]

    postings = store(
        map_vector_batches(points, decode, "row long, filter long"), "postings"
    )
    bucket_sizes = store(
        postings.groupBy("filter").agg(F.count("*").alias("crowd")).filter("crowd > 1"),
        "crowds",
    )
    return store(
        postings.join(broadcast_if_small(bucket_sizes), "filter"), "shared-filters"
    )


def _members(
    points: DataFrame, shared: DataFrame, verifier: _CosineVerifier, min_crowd: int
) -> DataFrame:
    """Assign a group to each vector that shares a filter, returning `row`, `embedding` and `group`.

    Only filters with a bucket size of at least `min_crowd` get a core.
    """
    largest_buckets = (
        shared.groupBy("row")
        .agg(F.max(F.struct("crowd", "filter")).alias("home"))
        .select("row", "home.*")
    )
    assigned = store(points.join(largest_buckets, "row"), "housed")
    dense_points = assigned.filter(F.col("crowd") >= min_crowd)
    sums = (
        dense_points.select("filter", F.posexplode("embedding"))
        .groupBy("filter", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("filter").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    core_rows = map_vector_batches(
        dense_points.join(store(centroids, "centres"), "filter"),
        verifier.find_core,
        "row long",
    )
    flagged = assigned.join(core_rows.withColumn("in_core", F.lit(1)), "row", "left")
    return store(
        flagged.selectExpr(
            "row", "embedding", "2 * filter + coalesce(in_core, 0) AS `group`"
        ),
        "members",
    )


def _blocks(members: DataFrame, shared: DataFrame, block_rows: int) -> DataFrame:
    """Assign each vector to one block and replicate it as a probe to the other blocks it must be compared with.

    These are the later blocks of its own group, unless that is a core, and all blocks of larger colliding groups.
    """
    members = members.withColumn("n_blocks", F.ceil(F.col("size") / block_rows))
    members = members.withColumn("block", F.pmod(F.xxhash64("row"), "n_blocks"))
    postings = shared.join(
        members.select("row", F.struct("size", "group", "n_blocks").alias("own")), "row"
    )
    filter_groups = store(
        postings.select("filter", F.col("own").alias("met")).distinct(), "filter-groups"
    )
    collisions = (
        postings.join(filter_groups, "filter")
        .filter("own < met")
        .select("row", "met.*")
        .distinct()
    )
    cross_group = collisions.join(
        members.select("row", "embedding", F.lit(-1).alias("block")), "row"
    )
    within_group = members.filter(
        ~_is_core_group(F.col("group")) & (F.col("block") + 1 < F.col("n_blocks"))
    )
    probes = cross_group.unionByName(
        within_group.select(cross_group.columns)
    ).selectExpr(
        "`group`",
        "explode(sequence(block + 1, n_blocks - 1)) AS block",
        "true AS is_visitor",
        "row",
        "embedding",
    )
    return probes.union(
        members.select("group", "block", F.lit(False), "row", "embedding")
    )


def _findings(
    points: DataFrame, min_cosine: float, recall: float, block_rows: int, seed: int
) -> DataFrame:
    n_points, dim = points.selectExpr(
        "count(1)", "coalesce(max(size(embedding)), 1)"
    ).first()
    verifier = _CosineVerifier(dim, min_cosine, as_arrow_schema(_LINKS_SCHEMA))
    shared = _find_shared_filters(
        points,
        SphericalCapFilters.design(dim, n_points, min_cosine, recall, seed),
        verifier,
    )
    members = _members(points, shared, verifier, min_crowd=block_rows // 8)
    groups = store(
        members.groupBy("group").agg(
            *aliased_columns({"size": "count(1)", "first_row": "min(row)"})
        ),
        "groups",
    )
    members = members.join(broadcast_if_small(groups), "group")
    blocks = _blocks(members, shared, block_rows).repartition("group", "block")
    verified_links = blocks.sortWithinPartitions(
        "group", "block", "is_visitor", "row"
    ).mapInArrow(verifier.verify, _LINKS_SCHEMA)
    core_links = members.filter(_is_core_group(F.col("group"))).selectExpr(
        "row", "size - 1", "first_row"
    )
    return store(verified_links.union(core_links), "findings")


def embedding_classes(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and a `kept` flag per row.

    `embeddings` must have `vec_id` and `embedding`. Two vectors are linked if they share a filter and their cosine
    similarity is at least `min_cosine`. A pair exactly at the threshold shares a filter with probability `recall`, and
    more similar pairs almost always do. The lowest id in each connected component is its `component_id` and marks the
    row that is kept. `block_rows` controls the work per task, and `seed` seeds the random filters.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Shorter vectors are
    zero-padded. Every input row produces an output row: duplicate rows link to each other and one is kept, and null
    ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise InputError("The cosine and the recall must each lie between 0 and 1.")

    def build_result() -> DataFrame:
        indexed = assign_vector_row_ids(embeddings)
        points = indexed.filter(
            f"{IS_VALID_VECTOR} AND exists(embedding, x -> x != 0)"
        ).select("row", "embedding")
        link_records = _findings(points, min_cosine, recall, block_rows, seed)
        link_counts = link_records.groupBy("row").agg(F.sum("n_links").alias("n_links"))
        roots = connected_components(
            link_records.selectExpr("row AS left", "linked AS right")
        ).toDF("row", "root")
        root_ids = roots.join(
            indexed.selectExpr("row AS root", "vec_id AS root_id"), "root"
        )
        joined = (
            indexed.select("row", "vec_id")
            .join(link_counts, "row", "left")
            .join(root_ids, "row", "left")
        )
        return joined.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "if(root IS NULL, vec_id, root_id) AS component_id",
            "root IS NULL AS kept",
        )

    return materialize_result(
        embeddings.sparkSession, build_result, "embedding-classes"
    )
