"""Monitor a directory tree and append the contents of each new capture or flow file to a table, exactly once."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wiresift.frames import derive, aliased_columns, run_concurrently
from wiresift.functions.sql import sum_or_zero
from wiresift.operators.flows import REJECTION_REASON
from wiresift.sinks.batch_tables import AppendTable, KeyedTable, hash_buckets
from wiresift.sources import flow_csv
from wiresift.sources.captures import (
    APPLICATION_FIELDS,
    CAPTURE_SUFFIXES,
    HEADER_FIELDS,
    read_captures,
)
from wiresift.sources.files import FileSet, resolve_folder_tree
from wiresift.storage import materialize, qualify_path
from wiresift.streaming.jobs import DEFAULT_FILES_PER_BATCH, MergeStreamJob


class FileIngest(MergeStreamJob):
    """Base class for incremental ingestion: each micro-batch claims new files and reads them as the batch jobs do.

    Spark's file source skips names that start with `_`, which captures may have, so the stream only triggers batches
    and each batch lists the directory tree itself. Claims are written before the data, so a retried batch reads the
    same files. Files must appear atomically, for example by being renamed from a hidden name.
    """

    suffixes: tuple[str, ...]

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, output_dir)
        self.watched = input_dir
        self._files_per_batch = DEFAULT_FILES_PER_BATCH
        self._caught_up = False
        schema = "file_path string, size bigint, chosen boolean"
        single_bucket = hash_buckets("file_path", 1)
        self._claims = KeyedTable(
            spark, f"{output_dir}/claims", schema, ["file_path"], single_bucket
        )

    def watch(
        self,
        trigger_interval: str | None = "1 minute",
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Poll for new files every `trigger_interval`, or run a single batch if it is None."""
        self._files_per_batch = files_per_batch
        trigger_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return self.start(trigger_df, trigger_interval)

    def catch_up(self, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> None:
        """Ingest all files that have arrived since the last run, then stop."""
        self._caught_up = False
        while not self._caught_up:
            self.watch(None, files_per_batch).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._claims.written_by(batch_id).isEmpty():
            listing_df = FileSet.find(
                self.spark, self.watched, self.suffixes
            ).listing.filter("chosen")
            unclaimed_df = listing_df.join(
                self._claims.versions(batch_id), "file_path", "left_anti"
            )
            claimed_df = materialize(
                unclaimed_df.orderBy("file_path").limit(self._files_per_batch), "claims"
            )
            claimed_count = claimed_df.count()
            self._caught_up = claimed_count < self._files_per_batch
            if not claimed_count:
                return
            self._claims.write(batch_id, claimed_df)
        input_tree = resolve_folder_tree(qualify_path(self.spark, self.watched))
        self.append(
            FileSet.listed(input_tree, self._claims.written_by(batch_id)), batch_id
        )

    @abstractmethod
    def append(self, files: FileSet, batch_id: int) -> None:
        """Append the contents of a batch's files to the output tables."""


class CaptureIngest(FileIngest):
    """Decodes new capture files into the `packets` table."""

    suffixes = CAPTURE_SUFFIXES

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        fields = ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in (HEADER_FIELDS | APPLICATION_FIELDS).items()
        )
        schema = f"file_path string, frame_no bigint, source_file string, ts_us bigint, frame_len int, {fields}"
        self._packets = AppendTable(spark, f"{output_dir}/packets", schema)

    def append(self, files: FileSet, batch_id: int) -> None:
        self._packets.write(batch_id, read_captures(files))

    def table(self) -> DataFrame:
        return self._packets.read()

    def file_summary(self) -> DataFrame:
        """Return the packet, IPv4 packet and byte counts and the first and last timestamps of each ingested capture."""
        agg_exprs = {
            "n_packets": "count(1)",
            "n_ipv4": "count(ip_src)",
            "byte_count": sum_or_zero("frame_len"),
            "first_us": "min(ts_us)",
            "last_us": "max(ts_us)",
        }
        return self.table().groupBy("file_path").agg(*aliased_columns(agg_exprs))


class FlowCsvIngest(FileIngest):
    """Loads new flow files, writing valid rows to the `flows` table and invalid rows, with a `reason`, to `rejects`.

    The tables' columns and types depend on all ingested files. The schema is resolved at read time from the recorded
    column names and inferred types, so it does not depend on how the files were batched.
    """

    suffixes = flow_csv.FLOW_CSV_SUFFIXES

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        schema = f"file_path string, {flow_csv.FLOW_SCHEMA}, {flow_csv.OTHER_COLUMNS} map<string, string>"
        self._flows = AppendTable(spark, f"{output_dir}/flows", schema)
        self._rejects = AppendTable(
            spark, f"{output_dir}/rejects", f"{schema}, reason string"
        )
        self._columns = AppendTable(
            spark, f"{output_dir}/columns", f"{flow_csv.COLUMN_NAMES_SCHEMA}, kind int"
        )

    def append(self, files: FileSet, batch_id: int) -> None:
        flow_files = flow_csv.as_flow_csv(files)
        lines_df = materialize(flow_csv.read_flow_lines(flow_files), "batch")
        validated_df = derive(lines_df, {"reason": REJECTION_REASON})
        column_metadata_df = flow_csv.column_names(flow_files).unionByName(
            flow_csv.infer_column_types(lines_df), allowMissingColumns=True
        )
        run_concurrently(
            self.spark,
            lambda: self._flows.write(batch_id, validated_df.filter("reason IS NULL")),
            lambda: self._rejects.write(
                batch_id, validated_df.filter("reason IS NOT NULL")
            ),
            lambda: self._columns.write(batch_id, column_metadata_df),
        )

    def table(self) -> DataFrame:
        return self._widened(self._flows)

    def rejects(self) -> DataFrame:
        return self._widened(self._rejects)

    def _widened(self, table: AppendTable) -> DataFrame:
        column_metadata_df = self._columns.read()
        return flow_csv.expand_other_columns(
            table.read(),
            names=column_metadata_df,
            kinds=column_metadata_df.filter("kind IS NOT NULL"),
        )

    def file_summary(self) -> DataFrame:
        """Return each ingested file's valid and rejected row counts, and the attack and byte counts of valid rows."""
        agg_exprs = {
            "n_valid": "count_if(reason IS NULL)",
            "n_rejected": "count(reason)",
            "n_attack": "count_if(reason IS NULL AND is_attack = 1)",
            "byte_count": sum_or_zero("if(reason IS NULL, byte_count, 0)"),
        }
        all_rows_df = self._flows.read().unionByName(
            self._rejects.read(), allowMissingColumns=True
        )
        return all_rows_df.groupBy("file_path").agg(*aliased_columns(agg_exprs))
