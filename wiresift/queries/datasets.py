"""Entry points for the ETL jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.frames import conform_to_schema
from wiresift.operators.cleaning import clean
from wiresift.operators.reports import build_run_report
from wiresift.operators.scaling import Z_SCORE
from wiresift.plans import etl
from wiresift.plans.packet_features import run_packet_feature_job
from wiresift.sinks.datasets import write_report
from wiresift.sources.tables import read_flow_records, read_packets, read_table
from wiresift.storage import generate_folder_path


def packet_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled, cleaned, min-max scaled session dataset. Dropped columns are returned as all null."""
    dataset = etl.run_packet_etl(
        read_table(spark, data_dir, "packets"), generate_folder_path(spark, "dataset")
    )
    return conform_to_schema(dataset.rows, etl.SESSION_DATASET_SCHEMA)


def flow_record_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned, z-score scaled flow record dataset. Dropped columns are returned as all null."""
    flows = read_flow_records(spark, data_dir)
    dataset = etl.run_flow_etl(
        flows, generate_folder_path(spark, "dataset"), etl.EtlSettings(method=Z_SCORE)
    )
    return conform_to_schema(dataset.rows, etl.FLOW_DATASET_SCHEMA)


def etl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run report for `flow_record_etl`. Only cleaning runs, since scaling does not affect the report."""
    return write_report(
        build_run_report(clean(read_flow_records(spark, data_dir)), Z_SCORE),
        generate_folder_path(spark, "report"),
    )


def stratified_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session dataset as train, validation and test splits, and return each session's split assignment."""
    packets = read_table(spark, data_dir, "packets")
    dataset = etl.run_packet_etl(
        packets, generate_folder_path(spark, "dataset"), etl.EtlSettings(split=True)
    )
    return dataset.rows.select("session_id", "label", "split")


def enhanced_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-packet features as train and test splits, both standardised using the training set's statistics."""
    return run_packet_feature_job(
        read_packets(spark, data_dir), generate_folder_path(spark, "packet-features")
    ).rows
