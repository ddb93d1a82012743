"""ETL jobs that turn captures, packets or flow records into a cleaned, scaled dataset with a scaler and report.

Each run is published atomically to the output directory, and `PublishedDataset` loads the current one. A run contains:

    flows.parquet, flows.csv.gz   the dataset; with `split`, each is partitioned into split=train, =val and =test
    scaler                        the scaling parameters
    cleaning_audit                row counts before and after cleaning, and the dropped columns
    ingest_audit                  per-file ingestion status (captures and flow files); retained even if the run fails
    etl_report.csv                the one-row summary
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError, require_columns
from wiresift.frames import derive, run_concurrently
from wiresift.functions.sql import quoted
from wiresift.operators.accounting import audit_captures
from wiresift.operators.cleaning import Cleaner, fit_cleaner
from wiresift.operators.flows import require_connection_columns
from wiresift.operators.packets import standardize_packets
from wiresift.operators.reports import build_run_report
from wiresift.operators.round_trips import add_round_trips
from wiresift.operators.scaling import (
    MIN_MAX,
    NON_FEATURE_COLUMNS,
    Scaler,
    validate_scaling_method,
    scaled_schema,
    scaler_from_statistics,
)
from wiresift.operators.session_features import (
    SESSION_SCHEMA,
    IatScope,
    pool_flag_entropy,
    build_session_table,
)
from wiresift.operators.slices import number_duplicates
from wiresift.operators.spans import DEFAULT_TIMEOUT, timeout_micros
from wiresift.operators.splitting import DEFAULT_SEED, TRAIN_VAL_TEST, assign_splits
from wiresift.plans.published import (
    CLEANING_AUDIT,
    INGEST_AUDIT,
    REPORT,
    SCALER,
    PublishedDataset,
)
from wiresift.sinks.datasets import write_dataset, write_parquet, write_report
from wiresift.sinks.runs import ActiveRun, RunStore, publishing
from wiresift.sources.captures import find_captures, drop_status_rows, scan_captures
from wiresift.sources.files import resolve_folder_tree
from wiresift.sources.flow_csv import (
    FLOW_SCHEMA,
    MAX_OTHER_COLUMNS,
    audit_flow_csv,
    find_flow_csv,
    read_flow_csv,
)
from wiresift.sources.packet_exports import (
    find_packet_exports,
    read_packet_exports,
    require_flow_key_fields,
)
from wiresift.storage import job_scope, materialize, qualify_path

logger = logging.getLogger(__name__)

# Constant columns are dropped from the output. For a fixed schema, call `conform_to_schema` with one of these.
SESSION_DATASET_SCHEMA = scaled_schema(f"{SESSION_SCHEMA}, label string, is_attack int")
FLOW_DATASET_SCHEMA = scaled_schema(FLOW_SCHEMA)


def _log_output(name: str) -> None:
    logger.info("Writing %s", name)


@dataclass(frozen=True)
class EtlSettings:
    """ETL run configuration. `timeout`, `labelled`, `iat_scope` and `entropy_scope` apply to packet input only."""

    method: str = MIN_MAX
    timeout: float = DEFAULT_TIMEOUT
    labelled: bool = True
    iat_scope: IatScope = "flow"
    entropy_scope: Literal["session", "table"] = "session"
    never_fill: tuple[str, ...] = ()
    never_drop: tuple[str, ...] = ()
    never_scale: tuple[str, ...] = NON_FEATURE_COLUMNS
    # Write a 70/15/15 train/validation/test split, stratified by label, instead of a single table.
    split: bool = False
    seed: int = DEFAULT_SEED
    dataset_name: str = "flows"
    # Unrecognized flow file columns beyond this limit are kept as strings in a single map column.
    max_other_columns: int = MAX_OTHER_COLUMNS
    # Called with the name of each output before it is written. It may raise to abort the run.
    on_output: Callable[[str], None] = _log_output

    def __post_init__(self) -> None:
        validate_scaling_method(self.method)
        timeout_micros(self.timeout)
        if self.entropy_scope not in ("session", "table"):
            raise InputError(
                f"Unknown entropy scope {self.entropy_scope!r}; use 'session' or 'table'."
            )


DEFAULT_SETTINGS = EtlSettings()


@dataclass(frozen=True)
class Dataset:
    """Cleaned, scaled rows with the fitted cleaner and scaler that produced them."""

    rows: DataFrame
    cleaner: Cleaner
    scaler: Scaler


def materialize_sessions(
    packets: DataFrame,
    settings: EtlSettings = DEFAULT_SETTINGS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sessionize the standardized packets that have a timestamp, and materialize the result for downstream reuse."""
    pool_entropy = settings.entropy_scope == "table"
    sessions = build_session_table(
        packets,
        settings.timeout,
        settings.iat_scope,
        settings.labelled,
        pool_entropy,
        keep,
    )
    sessions = materialize(sessions, "sessions")
    return (
        pool_flag_entropy(sessions).filter("flow_start IS NOT NULL")
        if pool_entropy
        else sessions
    )


def count_untimed_sessions(cleaner: Cleaner, packets: DataFrame) -> Cleaner:
    """Add packets without a timestamp to the cleaning audit as rejected sessions.

    `materialize_sessions` excludes them, but each is a single-packet session that cleaning would have dropped.
    """
    return cleaner.also_rejecting("no_time", packets.filter("ts_us IS NULL").count())


def prepare_dataset(
    flows: DataFrame,
    settings: EtlSettings = DEFAULT_SETTINGS,
    all_medians: bool = False,
) -> Dataset:
    """Clean and scale a flow or session table. The resulting rows are a lazy projection of the input."""
    cleaner = fit_cleaner(flows, settings.never_fill, settings.never_drop, all_medians)
    scaler = scaler_from_statistics(
        cleaner.cleaned_statistics, settings.method, settings.never_scale
    )
    return Dataset(scaler.transform_finite(cleaner.transform(flows)), cleaner, scaler)


def split_by_label(
    rows: DataFrame, seed: int = DEFAULT_SEED, unique_ids: bool = True
) -> DataFrame:
    """Add a 70/15/15 `split` column, stratified by label. An existing `split` column is renamed to `split_2`.

    If `unique_ids` is false, rows are keyed by all their columns plus a duplicate number instead of `session_id`.
    """
    require_columns(rows.columns, ["label"], "A split by label")
    rows = rows.withColumnRenamed("split", "split_2")
    if unique_ids:
        return assign_splits(rows, ["session_id"], TRAIN_VAL_TEST, "label", seed)
    # Spark cannot hash or compare map columns, so use their JSON representation in the key.
    map_cols = [name for name, dtype in rows.dtypes if dtype.startswith("map<")]
    keyed_df = derive(
        rows,
        {f"_text_{i}": f"to_json({quoted(name)})" for i, name in enumerate(map_cols)},
    )
    key_cols = keyed_df.drop(*map_cols).columns
    numbered_df = materialize(
        number_duplicates(keyed_df, key_cols, "_copy_no"), "copies"
    )
    split_df = assign_splits(
        numbered_df, [*key_cols, "_copy_no"], TRAIN_VAL_TEST, "label", seed
    )
    return split_df.select(*map(quoted, rows.columns), "split")


def _publish_dataset(
    dataset: Dataset, run: ActiveRun, settings: EtlSettings, unique_ids: bool
) -> Dataset:
    """Write the dataset, report, scaler and cleaning audit, and return the dataset read back from storage."""
    spark = dataset.rows.sparkSession
    cleaner = dataset.cleaner
    splits = list(TRAIN_VAL_TEST) if settings.split else []
    logger.info(
        "Cleaning keeps %d of %d rows and drops %s",
        cleaner.n_valid,
        cleaner.n_rows,
        cleaner.dropped_columns,
    )

    def notify_and_get_path(name: str) -> str:
        settings.on_output(name)
        return run.child(name)

    def write_rows() -> DataFrame:
        rows = (
            split_by_label(dataset.rows, settings.seed, unique_ids)
            if splits
            else dataset.rows
        )
        return write_dataset(rows, notify_and_get_path(settings.dataset_name), splits)

    written_df, *_ = run_concurrently(
        spark,
        write_rows,
        lambda: write_report(
            build_run_report(dataset.rows, settings.method), notify_and_get_path(REPORT)
        ),
        lambda: dataset.scaler.save(spark, notify_and_get_path(SCALER)),
        lambda: write_parquet(
            cleaner.audit(spark), notify_and_get_path(CLEANING_AUDIT)
        ),
    )
    serializable_settings = {
        name: value for name, value in vars(settings).items() if not callable(value)
    }
    run.facts.update(
        dataset=settings.dataset_name,
        splits=splits,
        settings=serializable_settings,
        schema=written_df.schema.jsonValue(),
    )
    logger.info(
        "Wrote %d rows, the scaler and the report to %s", cleaner.n_valid, run.location
    )
    return Dataset(written_df, cleaner, dataset.scaler)


def _publish_session_dataset(
    packets: DataFrame, sessions: DataFrame, run: ActiveRun, settings: EtlSettings
) -> Dataset:
    dataset = prepare_dataset(sessions, settings)
    dataset = replace(dataset, cleaner=count_untimed_sessions(dataset.cleaner, packets))
    if not dataset.cleaner.n_rows:
        raise InputError("The input holds no packets.")
    return _publish_dataset(dataset, run, settings, unique_ids=True)


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report of the current run."""
    return PublishedDataset.open(spark, output_dir).report()


def read_ingest_audit(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-file ingestion status of the latest run, even if that run failed."""
    return spark.read.parquet(f"{RunStore(spark, output_dir).latest()}/{INGEST_AUDIT}")


def run_packet_etl(
    decoded: DataFrame, output_dir: str, settings: EtlSettings = DEFAULT_SETTINGS
) -> Dataset:
    """Build a session dataset from decoded packets. Raises if the input is empty or lacks the flow key columns."""
    packets = standardize_packets(decoded)
    with publishing(decoded.sparkSession, output_dir) as run:
        return _publish_session_dataset(
            packets, materialize_sessions(packets, settings), run, settings
        )


def run_capture_etl(
    spark: SparkSession,
    location: str,
    output_dir: str,
    settings: EtlSettings = DEFAULT_SETTINGS,
) -> Dataset:
    """Build a session dataset from a directory tree of captures, skipping empty and unreadable files."""
    with publishing(spark, output_dir, evidence=[INGEST_AUDIT]) as run:
        captures = find_captures(spark, location)
        logger.info("Found %d captures in %s", captures.n_files, location)
        scanned_df = materialize(scan_captures(captures), "frames")
        packets = standardize_packets(add_round_trips(drop_status_rows(scanned_df)))
        sessions = materialize_sessions(packets, settings, keep=["file_path"])

        def publish_sessions() -> Dataset:
            if not captures.n_files:
                raise InputError(
                    f"There is no capture (.pcap, .pcapng or .cap) in {location}."
                )
            return _publish_session_dataset(
                packets, sessions.drop("file_path"), run, settings
            )

        audit_df = audit_captures(captures.listing, scanned_df, sessions)
        dataset, _ = run_concurrently(
            spark,
            publish_sessions,
            lambda: write_parquet(audit_df, run.child(INGEST_AUDIT)),
        )
        return dataset


def run_packet_export_etl(
    spark: SparkSession,
    location: str,
    output_dir: str,
    settings: EtlSettings = DEFAULT_SETTINGS,
) -> Dataset:
    """Build a session dataset from a directory tree of CSV files exported by a packet decoder."""
    with job_scope(spark):
        exports = find_packet_exports(spark, location)
        if not exports.files.n_files:
            raise InputError(f"There is no packet export (.csv) in {location}.")
        require_flow_key_fields(exports)
        return run_packet_etl(
            materialize(read_packet_exports(exports), "packets"), output_dir, settings
        )


def run_flow_etl(
    flows: DataFrame, output_dir: str, settings: EtlSettings = DEFAULT_SETTINGS
) -> Dataset:
    """Clean and scale standardized flow records. No further features are derived."""
    with publishing(flows.sparkSession, output_dir) as run:
        return _publish_dataset(
            prepare_dataset(flows, settings), run, settings, unique_ids=False
        )


def run_flow_csv_etl(
    spark: SparkSession,
    location: str,
    output_dir: str,
    settings: EtlSettings = DEFAULT_SETTINGS,
) -> Dataset:
    """Build a dataset from the flow CSV files in a directory tree or matching a glob pattern."""
    with publishing(spark, output_dir, evidence=[INGEST_AUDIT]) as run:
        csv_files = find_flow_csv(spark, location)
        if not csv_files.files.n_files:
            raise InputError(f"There is no flow file (.csv or .csv.gz) in {location}.")
        logger.info("Found %d flow files in %s", csv_files.files.n_files, location)
        flows, _ = run_concurrently(
            spark,
            lambda: read_flow_csv(csv_files, settings.max_other_columns),
            lambda: write_parquet(audit_flow_csv(csv_files), run.child(INGEST_AUDIT)),
        )
        require_connection_columns(flows)
        return _publish_dataset(
            prepare_dataset(materialize(flows, "flows"), settings),
            run,
            settings,
            unique_ids=False,
        )


def detect_input_type(
    spark: SparkSession, capture_dir: str | None, csv_dir: str | None
) -> Literal["captures", "csv"]:
    """Return "captures" if the capture directory exists, even if it is empty; otherwise fall back to "csv"."""
    for input_type, location in (("captures", capture_dir), ("csv", csv_dir)):
        if location and resolve_folder_tree(qualify_path(spark, location)).exists():
            return input_type
    raise InputError(
        f"Neither the capture folder ({capture_dir}) nor the CSV folder ({csv_dir}) exists."
    )


def run_etl(
    spark: SparkSession,
    capture_dir: str | None,
    csv_dir: str | None,
    output_dir: str,
    settings: EtlSettings = DEFAULT_SETTINGS,
) -> Dataset:
    """Run the capture or flow CSV job, as determined by `detect_input_type`."""
    if detect_input_type(spark, capture_dir, csv_dir) == "captures":
        return run_capture_etl(spark, capture_dir, output_dir, settings)
    return run_flow_csv_etl(spark, csv_dir, output_dir, settings)
