"""Base classes and helpers for streaming jobs, each of which stores its tables and checkpoint in one directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wiresift.sizing import TASK_ROWS, bounded_tasks
from wiresift.storage import job_scope, materialize

DEFAULT_FILES_PER_BATCH = 10_000
# Approximate number of rows that one scan task outputs after partially aggregating its packets.
_ROWS_PER_SCAN_TASK = 4 * TASK_ROWS


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that arrive in a directory tree as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def materialize_aggregate(batch_df: DataFrame, aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of `batch_df`, sizing tasks by partition count as a row count would scan it twice."""
    with bounded_tasks(
        batch_df.sparkSession, batch_df.rdd.getNumPartitions() * _ROWS_PER_SCAN_TASK
    ):
        return materialize(aggregated_df, "batch")


class StreamJob(ABC):
    """Maintains a table in `output_dir` from a stream. Restarting on the same directory resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.folder = spark, output_dir

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Run a micro-batch every `trigger_interval`, such as `1 minute`; if None, process available data and stop."""
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return self.attach_sink(writer).start()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""

    @abstractmethod
    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared rows."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the job's current output table."""


class MergeStreamJob(StreamJob):
    """Merges each micro-batch into the job's tables. State stored in tables scales without a watermark."""

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with job_scope(self.spark):
                self.merge(batch_df, batch_id)

        return writer.foreachBatch(process_batch)

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of prepared rows. Must be idempotent, as Spark may replay the last batch on restart."""
