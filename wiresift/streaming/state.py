"""Helpers for unbounded streaming state, stored in Spark's RocksDB state store and accessed by point lookups."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wiresift.frames import session_setting

_STATE_STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each batch uploads only its changelog. Snapshots for recovering from executor loss are taken in the background.
    "rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup on every write.
    "rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, keeping their state on executor disks instead of the heap."""
    with ExitStack() as stack:
        for name, value in _STATE_STORE_SETTINGS.items():
            stack.enter_context(
                session_setting(spark, f"spark.sql.streaming.stateStore.{name}", value)
            )
        yield


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, however late it arrives.

    Spark shuffles every row to deduplicate a stream, which skews all of a flood's rows onto one task. To limit this,
    each task deduplicates its Arrow batches locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
