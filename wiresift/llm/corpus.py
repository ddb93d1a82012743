"""Shared Spark helpers for corpus operators: reading documents, mapping over text and materializing DataFrames."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.errors import require_columns
from wiresift.frames import as_arrow_schema, session_setting
from wiresift.llm.arrays import bounded_slices
from wiresift.sources.tables import read_table
from wiresift.storage import ScratchFolder, materialize, materialize_result

# Process text in slices of about this size so that the intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
# With a few numeric columns per row, this caps a broadcast at about 100 MB.
MAX_BROADCAST_KEYS = 4_000_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 9 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`, repartitioning it if it is too small to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) >= n_cores
        or docs.select(F.spark_partition_id()).distinct().count() >= n_cores
    ):
        return docs
    return docs.repartition(n_cores)


def clean_text_column() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text` column."""
    require_columns(docs.columns, ["doc_id", "text"], "A corpus")
    return docs.select(F.col("doc_id").cast("long"), clean_text_column().alias("text"))


def index_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, a non-null `text`, the input `row` as a struct, and a unique index `doc` in document order.

    If the ids are unique and non-null, they are used as the index. Otherwise the rows are sorted, indexed and
    materialized, so that later passes and retried tasks see the same index values.
    """
    id_counts = select_texts(docs).groupBy("doc_id").count()
    rows = docs.select(
        F.col("doc_id").cast("long"),
        clean_text_column().alias("text"),
        F.struct("*").alias("row"),
    )
    if not id_counts.filter("doc_id IS NULL OR count > 1").count():
        # Inner joins add no null filter on a non-nullable key, so they can reuse the shuffle of outer joins.
        return rows.withColumn("doc", F.coalesce("doc_id", F.lit(0)))
    # Use the input partition id as the last sort key so that heavily duplicated rows still spread across tasks.
    sorted_rows = rows.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    ).orderBy(F.asc_nulls_last("doc_id"), "digest", "origin")
    return store(
        sorted_rows.select(*rows.columns, F.monotonically_increasing_id().alias("doc")),
        "numbered",
    )


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and clean up its shuffle files.

    Aggregates are also materialized before being joined back to their rows: only then can Spark split a skewed key.
    """
    with session_setting(
        frame.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(frame, purpose)


@contextmanager
def stored_briefly(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large intermediate DataFrame and delete it when the context exits."""
    folder = ScratchFolder(frame.sparkSession, purpose)
    try:
        yield folder.store(frame)
    finally:
        folder.remove()


def broadcast_if_small(keys: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow, fixed-width rows if it is small. Larger ones shuffle."""
    return (
        F.broadcast(keys)
        if (keys.count() if n_rows is None else n_rows) <= MAX_BROADCAST_KEYS
        else keys
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size object together with its code using cloudpickle. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def exclude_documents(numbered: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the original rows from the output of `index_documents` whose `doc` is not in `excluded`."""
    return numbered.join(
        broadcast_if_small(store(excluded.select("doc"), "dropped")), "doc", "left_anti"
    ).select("row.*")


def compute_work_unit_size(spark: SparkSession, total: int, most: int) -> int:
    """Return a work unit size capped at `most`, reduced to as little as an eighth of it to keep all partitions busy."""
    return min(
        most,
        max(total // int(spark.conf.get("spark.sql.shuffle.partitions")), most // 8, 1),
    )


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting them to the types in `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slice_by_bytes(
    rows: pa.RecordBatch | pa.Table, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices with about `limit` bytes in `column`. Oversized values are never split."""
    sizes = pc.binary_length(rows[column]).fill_null(0).to_numpy() + 16
    return (rows.slice(start, length) for start, length in bounded_slices(sizes, limit))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    A task holds several off-heap copies of a batch, which take hundreds of megabytes at Spark's default size.
    No operator calls this. It is for applications that evaluate the operators' lazy results themselves.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply the `use_small_batches` limit only to jobs that run inside the context."""
    with session_setting(
        spark,
        _BATCH_BYTES_SETTING,
        spark.conf.get(_BATCH_BYTES_SETTING, None) or _BATCH_BYTES,
    ):
        yield


def materialize_text_job(
    spark: SparkSession, job: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Run a text job in small batches and materialize its result, leaving no intermediate tables or config changes."""
    with small_batches(spark):
        return materialize_result(spark, job, purpose)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark keeps idle Python workers alive, which would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    frame: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `work` to size-bounded slices of rows without a shuffle. `work` must return the columns of `schema`."""
    arrow_schema = as_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch, column, limit):
                yield to_record_batch(work(rows), arrow_schema)
        release_memory()

    return frame.mapInArrow(map_partition, schema)
