"""Partition sizing helpers that keep task size bounded as tables grow.

A Spark session has a fixed number of shuffle partitions, which adaptive query execution coalesces but never splits.
Without tuning, each task's sort buffers and hash tables grow with the input until they spill.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from wiresift.frames import session_setting

# Target rows per task. Sorting this many packets uses about 75 MB.
TASK_ROWS = 300_000
# Target compressed scan or shuffle bytes per task. The rows are 5-20x larger in memory.
_TARGET_TASK_BYTES = 16 << 20
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def repartition_by_row_count(
    rows: DataFrame, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition by `keys` to about `TASK_ROWS` rows per task. For small tables, Spark picks the partition count."""
    n_tasks = n_rows // TASK_ROWS + 1
    is_small = n_tasks <= min(
        _get_shuffle_partitions(rows.sparkSession),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(*keys) if is_small else rows.repartition(n_tasks, *keys)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that gives at most about `TASK_ROWS` rows per task and at least one task per core."""
    return max(n_rows // TASK_ROWS + 1, spark.sparkContext.defaultParallelism)


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Limit task size for jobs in the block that process about `n_rows` rows. Stricter existing settings are kept."""
    n_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or _get_shuffle_partitions(spark)
    )
    with ExitStack() as stack:
        stack.enter_context(
            session_setting(
                spark,
                _INITIAL_PARTITIONS_SETTING,
                max(n_partitions, n_rows // TASK_ROWS + 1),
            )
        )
        for key in _PARTITION_SIZE_SETTINGS:
            stack.enter_context(
                session_setting(
                    spark,
                    key,
                    min(_parse_byte_size(spark.conf.get(key)), _TARGET_TASK_BYTES),
                )
            )
        yield


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string such as `64MB`, `8m` or `1024b` into bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) << 10 * ("kmgtp".index(size[-1]) + 1)
    )
