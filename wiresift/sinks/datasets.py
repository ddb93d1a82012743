"""Write tables as Parquet and CSV. Each write overwrites any existing output at the same path."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from wiresift.frames import as_schema, run_concurrently, session_setting
from wiresift.functions.sql import quoted
from wiresift.storage import Folder

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Higher compression levels take several times as long and only reduce the size by another 20%.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# A task with more distinct partition values than this falls back to sorting its remaining rows by partition.
_MAX_OPEN_FILES = 4


def write_parquet(
    frame: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Write Snappy Parquet and read it back. Concurrent writers avoid a sort when there are few partition values."""
    with session_setting(
        frame.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    ):
        frame.write.parquet(
            location, mode="overwrite", partitionBy=partition_by, compression="snappy"
        )
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def write_dataset(
    frame: DataFrame, base_path: str, splits: Collection[str] = ()
) -> DataFrame:
    """Write `<base_path>.parquet` and `<base_path>.csv.gz` in one pass each, and return the Parquet output.

    If `splits` lists the values of the `split` column, both outputs get a partition directory per split, such as
    `split=train`, even for empty splits. Each task keeps one file open per split, which avoids a sort. Map columns are
    serialised as JSON in the CSV output.
    """
    spark = frame.sparkSession
    partition_by = "split" if splits else None
    csv_df = frame.withColumns(
        {
            field.name: F.to_json(quoted(field.name))
            for field in _get_map_fields(frame.schema)
        }
    )
    with session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", len(splits) + 1
    ):
        parquet_df, _ = run_concurrently(
            spark,
            lambda: write_parquet(frame, f"{base_path}.parquet", partition_by),
            lambda: csv_df.write.save(
                f"{base_path}.csv.gz",
                "csv",
                "overwrite",
                partition_by,
                **_FAST_GZIP_OPTIONS | _CSV_OPTIONS,
            ),
        )
    for split in splits:
        for suffix in ("parquet", "csv.gz"):
            Folder(spark, f"{base_path}.{suffix}").make(f"split={split}")
    return parquet_df


def write_report(report: DataFrame, location: str) -> DataFrame:
    """Write a small report as a single uncompressed CSV file and read it back."""
    report.coalesce(1).write.csv(location, mode="overwrite", **_CSV_OPTIONS)
    return read_csv(report.sparkSession, location, report.schema)


def read_csv(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame:
    """Read CSV output written by `write_dataset` or `write_report`."""
    map_fields = _get_map_fields(fields := as_schema(schema))
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if field in map_fields else field
            for field in fields
        ]
    )
    # Spark reads quoted empty strings as null unless `nullValue` is overridden. Unquoted empty fields remain null.
    df = spark.read.csv(
        location, csv_schema, multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )
    return df.withColumns(
        {
            field.name: F.from_json(quoted(field.name), field.dataType)
            for field in map_fields
        }
    )


def _get_map_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, MapType)]
