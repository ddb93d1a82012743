"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008): rows isolated by few random splits are anomalies.

Each tree is built in a Spark task from a small random sample, so the model size is independent of the table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.frames import collect_bounded, local_frame
from wiresift.models.matrices import feature_array, apply_matrix_udf, to_matrix
from wiresift.operators.splitting import sample_rows

_TREE_SCHEMA = "feature array<bigint>, cut array<double>, isolation array<double>"
_FOREST_SCHEMA = (
    f"features array<string>, threshold double, trees array<struct<{_TREE_SCHEMA}>>"
)
# The anomaly score of a row with an average path length.
_NEUTRAL_SCORE = 0.5


class Tree(NamedTuple):
    """A complete binary tree: node i has children 2i + 1 and 2i + 2, and rows above its split value `cut` go right.

    `isolation` is each leaf's path length divided by the average path length. Branches that terminate early route
    every row left.
    """

    feature: list[int]
    cut: list[float]
    isolation: list[float]


@dataclass(frozen=True)
class IsolationForest:
    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    # Rows scoring above this threshold are anomalies. None until a threshold has been chosen.
    threshold: float | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        id_cols: Sequence[str],
        n_trees: int = 100,
        sample_size: int = 256,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit a forest on rows with finite features. `id_cols` identify each row and make sampling reproducible."""
        n_rows = df.count()
        rng = np.random.default_rng(seed)
        if n_rows < 2 or not features:
            return cls(tuple(features), ())
        # Each tree samples its own row numbers from the whole table. Rows are numbered randomly, so the distinct
        # sampled numbers correspond to a uniform sample of that size, and only those rows need to be fetched.
        row_numbers = np.array(
            [
                rng.choice(n_rows, min(sample_size, n_rows), replace=False)
                for _ in range(n_trees)
            ]
        )
        distinct_row_numbers, sample_indices = np.unique(
            row_numbers, return_inverse=True
        )
        points_df = df.select(*id_cols, feature_array(features).alias("point"))
        sample_df = sample_rows(
            points_df, id_cols, len(distinct_row_numbers), seed
        ).select("draw_no", "point")
        sample_indices = enumerate(sample_indices.reshape(row_numbers.shape).tolist())
        assignments_df = local_frame(
            df.sparkSession, sample_indices, "tree_no int, draws array<int>"
        )

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_no = sample["tree_no"][0].as_py()
            tree = _build_tree(
                to_matrix(sample["point"].combine_chunks()),
                np.random.default_rng([seed, tree_no]),
            )
            return pa.Table.from_pylist([{"tree_no": tree_no, **tree._asdict()}])

        trees_df = (
            sample_df.join(
                F.broadcast(
                    assignments_df.selectExpr("tree_no", "explode(draws) AS draw_no")
                ),
                "draw_no",
            )
            .repartition(
                min(n_trees, df.sparkSession.sparkContext.defaultParallelism), "tree_no"
            )
            .groupBy("tree_no")
            .applyInArrow(fit_tree, f"tree_no bigint, {_TREE_SCHEMA}")
        )
        return cls(
            tuple(features),
            tuple(Tree(*tree) for _, *tree in sorted(trees_df.collect())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsolationForest:
        model_df = spark.read.schema(_FOREST_SCHEMA).parquet(path)
        [(features, threshold, trees)] = collect_bounded(model_df, 1, "forests")
        return cls(tuple(features), tuple(Tree(*tree) for tree in trees), threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        model_df = local_frame(
            spark, [(self.features, self.threshold, self.trees)], _FOREST_SCHEMA
        )
        model_df.write.parquet(path, mode="overwrite")

    def score(self) -> Column:
        """Return the anomaly score in (0, 1], higher for more easily isolated rows. Supports streaming DataFrames."""
        if not self.trees:
            return F.lit(_NEUTRAL_SCORE)
        trees = [tuple(map(np.array, tree)) for tree in self.trees]
        return apply_matrix_udf(self.features, lambda points: _score(points, trees))


def _average_path_length(n_rows: int) -> float:
    """Return the average path length of an unsuccessful search in a binary search tree with `n_rows` entries."""
    return (
        2 * (math.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)
        if n_rows > 2
        else max(n_rows - 1, 0)
    )


def _build_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    height = math.ceil(math.log2(len(sample)))
    n_internal = 2**height - 1
    tree = Tree([0] * n_internal, [math.inf] * n_internal, [0.0] * (n_internal + 1))
    stack = [(0, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == height or not len(splittable_features):
            leftmost_leaf = (node + 1) * 2 ** (height - depth) - 1 - n_internal
            path_length = depth + _average_path_length(len(points))
            tree.isolation[leftmost_leaf] = path_length / _average_path_length(
                len(sample)
            )
            continue
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        split_value = min(
            rng.uniform(low[feature], high[feature]),
            math.nextafter(high[feature], -math.inf),
        )
        tree.feature[node], tree.cut[node] = feature, split_value
        right_mask = points[:, feature] > split_value
        stack += [
            (2 * node + 1, depth + 1, points[~right_mask]),
            (2 * node + 2, depth + 1, points[right_mask]),
        ]
    return tree


def _score(points: np.ndarray, trees: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    values = points.ravel()
    row_starts = np.arange(len(points)) * points.shape[1]
    total_path_length = np.zeros(len(points))
    for split_features, split_values, path_lengths in trees:
        node = np.zeros(len(points), np.int64)
        for _ in range(len(split_values).bit_length()):
            node += (
                node
                + 1
                + (
                    values.take(row_starts + split_features.take(node))
                    > split_values.take(node)
                )
            )
        total_path_length += path_lengths.take(node - len(split_values))
    return np.exp2(-total_path_length / len(trees))
