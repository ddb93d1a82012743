"""PCA on standardised features, using the reconstruction error as an anomaly score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from wiresift.frames import local_frame
from wiresift.models.matrices import feature_array, apply_matrix_udf, sum_over_batches

COMPONENTS_SCHEMA = "component_no int, column_name string, loading double, eigenvalue double, explained_share double"
_STORED_SCHEMA = (
    "features array<string>, mean array<double>, sd array<double>, components array<array<double>>,"
    " eigenvalues array<double>"
)
# Loadings this close in magnitude are treated as tied when choosing a component's sign.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    features: tuple[str, ...]
    mean: np.ndarray
    sd: np.ndarray
    # One unit vector per row, in descending order of eigenvalue.
    components: np.ndarray
    eigenvalues: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], k: int = 5
    ) -> PrincipalComponents:
        """Fit the top `k` components. Features must have no missing values; fewer than two rows give an empty model."""
        features = tuple(sorted(features))
        first_rows = df.select(feature_array(features)).take(2)
        if len(first_rows) < 2 or not features:
            return cls((), np.zeros(0), np.ones(0), np.zeros((0, 0)), np.zeros(0))
        mean, covariance = _mean_and_covariance(
            df, features, origin=np.array(first_rows[0][0])
        )
        sd = np.sqrt(np.where(np.diag(covariance) > 0, np.diag(covariance), 1))
        eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(sd, sd))
        components = np.array(
            [_normalize_sign(vector) for vector in eigenvectors.T[::-1][:k]]
        )
        return cls(features, mean, sd, components, np.maximum(eigenvalues[::-1][:k], 0))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrincipalComponents:
        features, *arrays = spark.read.schema(_STORED_SCHEMA).parquet(path).first()
        return cls(tuple(features), *map(np.array, arrays))

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = (
            array.tolist()
            for array in (self.mean, self.sd, self.components, self.eigenvalues)
        )
        local_frame(spark, [(self.features, *arrays)], _STORED_SCHEMA).write.parquet(
            path, mode="overwrite"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the loadings with one row per component and feature. Components are numbered from 1."""
        rows = [
            (
                component_no,
                feature,
                loading,
                eigenvalue,
                eigenvalue / len(self.features),
            )
            for component_no, (component, eigenvalue) in enumerate(
                zip(self.components, self.eigenvalues), start=1
            )
            for feature, loading in zip(self.features, component)
        ]
        return local_frame(spark, rows, COMPONENTS_SCHEMA)

    def reconstruction_error(self) -> Column:
        """Return the squared distance between a row's standardised features and their projection onto the components."""
        mean = self.mean
        sd = self.sd
        components = self.components

        def compute_error(points: np.ndarray) -> np.ndarray:
            # Use row-wise operations, because a matrix product's rounding depends on a row's position in its batch.
            residual = (points - mean) / sd
            for component in components:
                residual -= (residual * component).sum(
                    axis=1, keepdims=True
                ) * component
            return np.square(residual).sum(axis=1)

        return apply_matrix_udf(self.features, compute_error)


def _mean_and_covariance(
    df: DataFrame, features: Sequence[str], origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and sample covariance in one pass, with each task emitting only a square matrix.

    Shifting the data by `origin`, an actual row, keeps the sums numerically stable.
    """

    def compute_gram_matrix(points: np.ndarray) -> np.ndarray:
        terms = np.column_stack([np.ones(len(points)), points - origin])
        return terms.T @ terms

    gram_matrix = sum_over_batches(
        df, features, compute_gram_matrix, (len(features) + 1,) * 2
    )
    n_rows = gram_matrix[0, 0]
    offset = gram_matrix[0, 1:] / gram_matrix[0, 0]
    return origin + offset, (
        gram_matrix[1:, 1:] - n_rows * np.outer(offset, offset)
    ) / (n_rows - 1)


def _normalize_sign(component: np.ndarray) -> np.ndarray:
    """Orient the component so that its largest-magnitude loading is positive. Ties go to the first such loading."""
    magnitude = np.abs(component)
    return component * np.sign(
        component[np.argmax(magnitude >= magnitude.max() - _TIE_TOLERANCE)]
    )
