"""Shared helpers for embedding operators: assigning row ids and converting Arrow lists to matrices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.errors import require_columns
from wiresift.frames import as_arrow_schema
from wiresift.llm.corpus import to_record_batch, store

# True for a non-null vector whose components are all finite.
IS_VALID_VECTOR = (
    "coalesce(forall(embedding, x -> abs(double(x)) < double('inf')), false)"
)
VECTOR_BATCH_SIZE = 1024


def assign_vector_row_ids(embeddings_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return `vec_id`, `embedding`, `extra_cols` and a unique `row` id that follows `vec_id` order, nulls last.

    `vec_id` is reused as the row id when it is unique and non-null. Otherwise the generated ids are materialized, so
    that they stay stable across later passes and task retries.
    """
    require_columns(
        embeddings_df.columns, ["vec_id", "embedding"], "A table of embeddings"
    )
    df = embeddings_df.select(F.col("vec_id").cast("long"), "embedding", *extra_cols)
    if df.groupBy("vec_id").count().filter("vec_id IS NULL OR count > 1").isEmpty():
        return df.withColumn("row", F.col("vec_id"))
    # The input partition id is the last sort key so that many identical rows do not skew a single task.
    keyed_df = df.withColumns(
        {"digest": F.xxhash64(*df.columns), "origin": F.spark_partition_id()}
    )
    sorted_df = keyed_df.orderBy(F.asc_nulls_last("vec_id"), "digest", "origin")
    return store(
        sorted_df.select(*df.columns, F.monotonically_increasing_id().alias("row")),
        "numbered",
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack valid vectors as the rows of a matrix, zero-padding those shorter than `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy(
        zero_copy_only=False
    )
    return matrix


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow at extreme magnitudes. All-zero rows stay zero."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def map_vector_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func`, which returns the columns of `schema`, to up to `VECTOR_BATCH_SIZE` rows at a time.

    This does not trigger a shuffle.
    """
    arrow_schema = as_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), VECTOR_BATCH_SIZE):
                yield to_record_batch(
                    func(batch.slice(start, VECTOR_BATCH_SIZE)), arrow_schema
                )

    return df.mapInArrow(process_partition, schema)
