"""K-means with configurable initial centroids, using the distance to the nearest centroid as an anomaly score."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.frames import collect_bounded, local_frame
from wiresift.models.matrices import feature_array, apply_matrix_udf, sum_over_batches
from wiresift.operators.splitting import DEFAULT_SEED, seeded_hash

_CENTROIDS_SCHEMA = "cluster_no int, features array<string>, centre array<double>"
_MAX_CENTROIDS = 10_000


class LloydStep(NamedTuple):
    """Result of one Lloyd iteration: the updated centroids, and the cost and reassignment count before the update."""

    moved: Centroids
    cost: float
    n_reassigned: int


@dataclass(frozen=True, eq=False)
class Centroids:
    features: tuple[str, ...]
    positions: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Centroids:
        rows = sorted(
            collect_bounded(
                spark.read.schema(_CENTROIDS_SCHEMA).parquet(path),
                _MAX_CENTROIDS,
                "centres",
            )
        )
        return cls(
            tuple(rows[0]["features"]), np.array([row["centre"] for row in rows])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (cluster_no, self.features, centroid)
            for cluster_no, centroid in enumerate(self.positions.tolist())
        ]
        local_frame(spark, rows, _CENTROIDS_SCHEMA).coalesce(1).write.parquet(
            path, mode="overwrite"
        )

    def nearest(self) -> Column:
        """Return the index of the nearest centroid. Ties go to the lowest index."""
        positions = self.positions
        return apply_matrix_udf(
            self.features,
            lambda points: _squared_distances(points, positions).argmin(axis=0),
        ).cast("int")

    def distance(self, assigned_by: Centroids | None = None) -> Column:
        """Return the Euclidean distance to the nearest centroid.

        If `assigned_by` is given, its centroids determine each row's cluster index instead.
        """
        positions = self.positions
        assignment_positions = (assigned_by or self).positions

        def compute_distances(points: np.ndarray) -> np.ndarray:
            return np.linalg.norm(
                points
                - positions[
                    _squared_distances(points, assignment_positions).argmin(axis=0)
                ],
                axis=1,
            )

        return apply_matrix_udf(self.features, compute_distances)

    def step(self, df: DataFrame, previous: Centroids | None = None) -> LloydStep:
        """Assign each row to a cluster and move each centroid to its cluster's mean. Empty clusters keep their centroid."""
        positions = self.positions
        previous_positions = previous and previous.positions
        n_clusters, n_features = positions.shape

        def sum_by_cluster(points: np.ndarray) -> np.ndarray:
            distances = _squared_distances(points, positions)
            labels = distances.argmin(axis=0)
            previous_labels = (
                -1
                if previous_positions is None
                else _squared_distances(points, previous_positions).argmin(axis=0)
            )
            offsets = points - positions[labels]
            terms = np.column_stack(
                [
                    np.ones(len(points)),
                    distances.min(axis=0),
                    labels != previous_labels,
                    offsets,
                ]
            )
            return np.stack(
                [
                    terms[labels == cluster_no].sum(axis=0)
                    for cluster_no in range(n_clusters)
                ]
            )

        totals = sum_over_batches(
            df, self.features, sum_by_cluster, (n_clusters, 3 + n_features)
        )
        sizes, costs, reassigned_counts, offset_sums = np.split(
            totals, [1, 2, 3], axis=1
        )
        new_positions = positions + offset_sums / np.maximum(sizes, 1)
        return LloydStep(
            Centroids(self.features, new_positions),
            float(costs.sum()),
            int(reassigned_counts.sum()),
        )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances as an array of shape (n_centroids, n_points)."""
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str],
    k: int = 5,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.002,
    max_passes: int = 100,
) -> Centroids:
    """Fit centroids, stopping when another iteration would give a relative cost reduction of at most `tolerance`.

    Warns if the fit does not converge within `max_passes`. The initial centroids are sampled from all rows and do not
    depend on partitioning.
    """
    centroids = _init_centroids(df, tuple(features), id_columns, k, seed)
    step = centroids.step(df)
    for _ in range(max_passes):
        next_step = step.moved.step(df)
        if step.cost - next_step.cost <= tolerance * step.cost:
            return centroids
        centroids, step = step.moved, next_step
    warnings.warn(
        f"K-means has not converged after {max_passes} passes.",
        RuntimeWarning,
        stacklevel=2,
    )
    return centroids


def _init_centroids(
    df: DataFrame,
    features: tuple[str, ...],
    id_columns: Sequence[str],
    k: int,
    seed: int,
) -> Centroids:
    """Choose initial centroids with k-means++, weighting rows by squared distance to the nearest chosen centroid.

    Weighted sampling divides an exponential variate by each row's weight and takes the row with the smallest result.
    Returns fewer than `k` centroids if there are fewer than `k` distinct rows.
    """
    positions: list[list[float]] = []
    for centroid_no in range(k):
        weight = (
            Centroids(features, np.array(positions)).distance() ** 2
            if positions
            else F.lit(1.0)
        )
        exp_variate = F.expr(
            f"-ln((shiftrightunsigned({seeded_hash(id_columns, seed, centroid_no)}, 12) + 0.5D) / {2**52})"
        )
        candidates = df.select(
            feature_array(features).alias("point"),
            F.try_divide(exp_variate, weight).alias("wait"),
        )
        sampled_row = candidates.orderBy(F.asc_nulls_last("wait"), "point").first()
        if sampled_row is None or sampled_row.wait is None:
            break
        positions.append(sampled_row.point)
    return Centroids(features, np.array(positions or [[0.0] * len(features)]))


def cluster_until_converged(
    df: DataFrame, initial_centroids: Centroids, max_passes: int = 20
) -> DataFrame:
    """Iterate until no row is reassigned or `max_passes` is reached, then add `cluster_no` and `distance`.

    `distance` is measured to the final centroid of the row's cluster.
    """
    previous, current = None, initial_centroids
    for _ in range(max_passes):
        step = current.step(df, previous=previous)
        previous, current = current, step.moved
        if not step.n_reassigned:
            break
    return df.withColumns(
        {
            "cluster_no": (previous or current).nearest(),
            "distance": current.distance(previous),
        }
    )
