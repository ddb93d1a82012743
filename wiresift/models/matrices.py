"""Apply NumPy functions to the feature columns of a DataFrame, one Arrow batch at a time.

Dense arithmetic over dozens of columns would make Spark generate methods too large for the JIT compiler.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.sql import quoted


def feature_array(features: Sequence[str]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(f'double({quoted(name)})' for name in features)}) AS ARRAY<DOUBLE>)"
    )


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list. Nulls become NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def apply_matrix_udf(
    features: Sequence[str], func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return a double column computed by applying `func` to each batch's feature matrix."""

    def compute_batch(arrays: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(arrays)), pa.float64())

    return F.arrow_udf(compute_batch, "double")(feature_array(features))


def sum_over_batches(
    df: DataFrame,
    features: Sequence[str],
    func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `func` to each batch's feature matrix and sum the results. `func` must return an array of `shape`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (func(to_matrix(batch.column(0))) for batch in batches), np.zeros(shape)
        ).ravel()
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(partial_sum.size), "partial": partial_sum}
        )

    points = df.select(feature_array(features).alias("point"))
    partial_sums = points.mapInArrow(sum_partition, "cell long, partial double")
    totals = np.zeros(shape)
    for flat_index, value in partial_sums.groupBy("cell").sum("partial").collect():
        totals.flat[flat_index] = value
    return totals
