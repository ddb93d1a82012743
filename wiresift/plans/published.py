"""Load the artifacts of a published ETL run for downstream jobs, using only its output directory and no refitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wiresift.errors import InputError
from wiresift.frames import local_frame
from wiresift.operators.reports import REPORT_SCHEMA
from wiresift.operators.scaling import SCALER_SCHEMA, Scaler
from wiresift.operators.statistics import describe
from wiresift.sinks.datasets import read_csv
from wiresift.sinks.runs import PublishedRun, RunStore

# Names of the artifacts that an ETL run writes alongside its dataset.
SCALER = "scaler"
REPORT = "etl_report.csv"
CLEANING_AUDIT = "cleaning_audit"
INGEST_AUDIT = "ingest_audit"

PUBLISHED_SCALER_SCHEMA = f"{SCALER_SCHEMA}, scaled_min double, scaled_max double, n_rows bigint, n_reported bigint"


@dataclass(frozen=True)
class PublishedDataset:
    """A reader pinned to the ETL run that was current when it was opened, even if a newer run is published."""

    spark: SparkSession
    run: PublishedRun

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str) -> PublishedDataset:
        """Open the current run. Raises `NoPublishedRunError` if `output_dir` has no completed run."""
        run = RunStore(spark, output_dir).current()
        if "dataset" not in run.manifest.facts:
            raise InputError(
                f"The current run in {output_dir} is not that of an ETL job."
            )
        return cls(spark, run)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.run.manifest.facts["schema"])

    def rows(self, split: str | None = None) -> DataFrame:
        """Read the Parquet dataset. If `split` is given, the other splits are skipped by partition pruning."""
        return self._chosen(
            self.spark.read.schema(self.schema).parquet(self._location("parquet")),
            split,
        )

    def csv_rows(self, split: str | None = None) -> DataFrame:
        """Read the CSV copy of the dataset, with the same rows and schema as `rows`."""
        return self._chosen(
            read_csv(self.spark, self._location("csv.gz"), self.schema), split
        )

    def scaler(self) -> Scaler:
        return Scaler.load(self.spark, self.run.output(SCALER))

    def report(self) -> DataFrame:
        return read_csv(self.spark, self.run.output(REPORT), REPORT_SCHEMA)

    def cleaning_audit(self) -> DataFrame:
        return self.spark.read.parquet(self.run.output(CLEANING_AUDIT))

    def handover_check(self) -> DataFrame:
        """Return each scaler entry with its column's min and max and two row counts, to check artifact consistency.

        `n_rows` is the dataset's actual row count, and `n_reported` is the count recorded in the report.
        """
        df, entries = self.rows(), self.scaler().entries
        column_stats = describe(df, [entry.column_name for entry in entries])
        row_counts = df.count(), self.report().first()["n_records"]
        check_rows = [
            (*entry, stats.low, stats.high, *row_counts)
            for entry, stats in zip(entries, column_stats.values())
        ]
        return local_frame(self.spark, check_rows, PUBLISHED_SCALER_SCHEMA)

    def _location(self, suffix: str) -> str:
        return self.run.output(f"{self.run.manifest.facts['dataset']}.{suffix}")

    def _chosen(self, df: DataFrame, split: str | None) -> DataFrame:
        if split is not None and split not in self.run.manifest.facts["splits"]:
            raise InputError(
                f"The dataset in {self.run.location} has no set {split!r}."
            )
        return df if split is None else df.filter(F.col("split") == split)
