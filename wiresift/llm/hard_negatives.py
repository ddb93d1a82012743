"""Hard negative mining for contrastive training: rows with a different label that score almost as high as a positive.

Rows are hash-partitioned into blocks and anchors into batches. Each (block, batch) pair is a tile that one task
searches with a vertical scan. The first pass over the tiles finds the positives, whose scores define the score windows
that the second pass searches for negatives. Each tile returns its local top k per anchor, and Spark merges the results.

Tiles are not partitioned by label, so a dominant label causes no skew. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wiresift.errors import InputError, require_columns
from wiresift.frames import as_arrow_schema
from wiresift.llm.corpus import to_record_batch, store
from wiresift.llm.vectors import IS_VALID_VECTOR, as_matrix, assign_vector_row_ids
from wiresift.llm.vertical_scan import ColumnBlock, select_exact_dtype
from wiresift.storage import materialize_result

QUANTIZATION_SCALE = 256
BLOCK_CELLS = 1 << 21

# `score` is the inner product of `row` and `anchor`, and `window_no` is the anchor's score window that contains it.
_MATCHES_SCHEMA = "anchor long, window_no int, row long, vec_id long, score long"
# The inner product of two vectors fits in a long if both squared norms are below this limit.
_MAX_SQUARED_NORM = 2.0**62


@dataclass(frozen=True)
class _TopKSearch:
    """Finds the top `k` rows per anchor and score window, among rows with either the same or a different label."""

    width: int
    same_label: bool
    k: int
    windows: Callable[[list[int]], list[tuple[float, float]]]
    schema: pa.Schema

    def in_tile(self, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        batches = (
            self._matches(rows.sort_by("row"), anchors)
            if len(rows) and len(anchors)
            else []
        )
        return pa.Table.from_batches(batches, self.schema).combine_chunks()

    def _matches(self, rows: pa.Table, anchors: pa.Table) -> Iterator[pa.RecordBatch]:
        matrix, queries = (
            as_matrix(side["embedding"], self.width, np.int64)
            for side in (rows, anchors)
        )
        dtype = select_exact_dtype(matrix, queries)
        block = ColumnBlock(matrix.astype(dtype))
        row_ids = rows["row"].to_numpy()
        vec_ids = rows["vec_id"]
        distinct_labels = pc.unique(rows["label"])
        labels, anchor_labels = (
            pc.index_in(side["label"], distinct_labels).fill_null(-1).to_numpy()
            for side in (rows, anchors)
        )
        anchor_columns = (
            anchors["row"].to_pylist(),
            queries.astype(dtype),
            anchor_labels,
            anchors["positives"].to_pylist(),
        )
        for anchor, query, label, positive_scores in zip(*anchor_columns, strict=True):
            candidate_mask = (
                (labels == label) & (row_ids != anchor)
                if self.same_label
                else labels != label
            )
            top_k = block.best_within(
                query, candidate_mask, self.windows(positive_scores), self.k
            )
            if matches := [
                (window_no, *match)
                for window_no, window_matches in enumerate(top_k)
                for match in window_matches
            ]:
                window_no, indices, score = np.array(matches).T
                yield to_record_batch(
                    [
                        [anchor] * len(indices),
                        window_no,
                        row_ids[indices],
                        vec_ids.take(indices),
                        score,
                    ],
                    self.schema,
                )


@dataclass(frozen=True)
class _TilePartitioner:
    n_blocks: int
    n_batches: int

    def best(
        self, points: DataFrame, anchors: DataFrame, search: _TopKSearch
    ) -> DataFrame:
        """Return the top k matches per anchor and score window across all tiles, with their `rank`."""
        tiles = self._dealt(points, "block", "batch").cogroup(
            self._dealt(anchors, "batch", "block")
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor", "window_no").orderBy(F.desc("score"), "row")
        )
        matches = tiles.applyInArrow(
            lambda rows, queries: search.in_tile(rows, queries), _MATCHES_SCHEMA
        )
        return matches.withColumn("rank", rank).filter(F.col("rank") <= search.k)

    def _dealt(
        self, df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> GroupedData:
        """Replicate each row to every tile of its block or batch. Tiles are expensive, so each task gets only a few."""
        counts = {"block": self.n_blocks, "batch": self.n_batches}
        hash_expr = f"pmod(xxhash64(row), {counts[hashed_axis]})"
        explode_expr = f"explode(sequence(0, {counts[replicated_axis] - 1}))"
        replicated = df.selectExpr(
            "*", f"{hash_expr} AS {hashed_axis}", f"{explode_expr} AS {replicated_axis}"
        )
        # Both sides of the cogroup derive from one table. Renaming assigns new attribute IDs, avoiding ambiguity.
        tiled = replicated.selectExpr(
            *df.columns, f"block * {self.n_batches} + batch"
        ).toDF(*df.columns, "tile")
        return tiled.repartition(
            min(4 * self.n_blocks * self.n_batches, 1 << 20), "tile"
        ).groupBy("tile")


def _quantize_embeddings(indexed_df: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows and quantize `embedding` to integers."""
    squared_norm = (
        f"aggregate(embedding, 0D, (so_far, x) -> so_far + pow({scale} * double(x), 2))"
    )
    valid_df = indexed_df.filter(
        f"label IS NOT NULL AND {IS_VALID_VECTOR} AND {squared_norm} < {_MAX_SQUARED_NORM}D"
    )
    return valid_df.withColumn(
        "embedding",
        F.expr(f"transform(embedding, x -> int(floor({scale} * double(x))))"),
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = QUANTIZATION_SCALE,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return triplets as `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `embeddings` must have `vec_id`, `embedding` and `label`. Components are multiplied by `scale` and floored, and a
    row's score is its exact inner product with the anchor. Rows are ranked by descending score, with ties broken by id.
    An anchor's positives are the top `n_positives` other rows with the same label. For each positive, the negatives are
    the top `n_negatives` rows with a different label whose score is within `percent_range` of the positive's score;
    rows above that range are often mislabelled. `block_cells` sets the number of vector components per task and does
    not affect the result.

    A row is excluded if its label or vector is null, a component is null or non-finite, or its norm is so large that
    a score could overflow a long. Shorter vectors are zero-padded. Duplicate rows are treated as distinct, and null ids
    sort last. Other columns are only used to evaluate `is_anchor`. The result is empty if there are no anchors.
    """
    require_columns(embeddings.columns, ["label"], "Mining negatives")
    if min(n_positives, n_negatives) < 1:
        raise InputError("Ask for at least one positive and one negative.")
    spark, schema, (low, high) = (
        embeddings.sparkSession,
        as_arrow_schema(_MATCHES_SCHEMA),
        percent_range,
    )

    def get_unbounded_window(_: list[int]) -> list[tuple[float, float]]:
        return [(-math.inf, math.inf)]

    def get_negative_windows(positive_scores: list[int]) -> list[tuple[int, int]]:
        return [
            (-(-low * score // 100), high * score // 100) for score in positive_scores
        ]

    def build_triplets() -> DataFrame:
        points = store(
            _quantize_embeddings(
                assign_vector_row_ids(
                    embeddings, "label", is_anchor.alias("is_anchor")
                ),
                scale,
            ),
            "points",
        )
        n_rows, n_anchors, width = points.selectExpr(
            "count(1)", "count_if(is_anchor)", "greatest(max(size(embedding)), 1)"
        ).first()
        n_blocks, n_batches = (
            max(1, math.ceil(count * width / block_cells))
            for count in (n_rows, n_anchors)
        )
        partitioner = _TilePartitioner(
            n_blocks,
            max(n_batches, math.ceil(spark.sparkContext.defaultParallelism / n_blocks)),
        )

        anchors = points.filter("is_anchor").withColumn(
            "positives", F.array().cast("array<long>")
        )
        top_matches = partitioner.best(
            points,
            anchors,
            _TopKSearch(width, True, n_positives, get_unbounded_window, schema),
        )
        positives = store(
            top_matches.selectExpr(
                "anchor", "rank - 1 AS window_no", "vec_id", "score"
            ),
            "positives",
        )
        sorted_scores = F.sort_array(F.collect_list("score"), asc=False).alias(
            "positives"
        )
        anchors = anchors.drop("positives").join(
            positives.groupBy(F.col("anchor").alias("row")).agg(sorted_scores), "row"
        )
        negatives = partitioner.best(
            points,
            anchors,
            _TopKSearch(width, False, n_negatives, get_negative_windows, schema),
        )
        return (
            negatives.selectExpr(
                "anchor",
                "window_no",
                "rank",
                "vec_id AS negative_id",
                "score AS negative_score",
            )
            .join(
                positives.toDF("anchor", "window_no", "positive_id", "positive_score"),
                ["anchor", "window_no"],
            )
            .join(
                points.filter("is_anchor").selectExpr(
                    "row AS anchor", "vec_id AS anchor_id"
                ),
                "anchor",
            )
            .select(
                "anchor_id",
                "positive_id",
                "rank",
                "negative_id",
                "positive_score",
                "negative_score",
            )
        )

    return materialize_result(spark, build_triplets, "hard-negatives")
