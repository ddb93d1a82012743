"""Queries on router and log server data: NetFlow records, system log events and logins."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators.logins import profile_users
from wiresift.operators.threats import collect_alerts, merge_episodes
from wiresift.plans.connections import (
    attribute_device_traffic,
    corroborate_with_devices,
    ingest_device_records,
)
from wiresift.sources.netflow import decode_netflow
from wiresift.sources.system_logs import extract_login_attempts, parse_system_log
from wiresift.sources.tables import read_packets, read_table
from wiresift.sizing import bounded_tasks
from wiresift.storage import materialize_result, generate_folder_path


def netflow_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw NetFlow v5 datagrams into flow records with absolute timestamps and sampling-adjusted counts."""
    return decode_netflow(read_table(spark, data_dir, "netflow_datagrams"))


def system_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into typed events, extracting the fields of firewall and login messages."""
    return parse_system_log(read_table(spark, data_dir, "system_logs"))


def user_login_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise logins, failures, addresses, hosts and brute-force indicators per user."""
    return profile_users(extract_login_attempts(system_log_parse(spark, data_dir)))


def netflow_and_system_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest traffic from NetFlow exports and firewall logs into a connection table."""
    return ingest_device_records(
        *_read_device_tables(spark, data_dir),
        generate_folder_path(spark, "connections")
    )


def user_traffic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each router and firewall connection to the user logged in from its source address at its start time."""
    return attribute_device_traffic(*_read_device_tables(spark, data_dir)).drop(
        "start_us", "end_us"
    )


def episode_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each captured attack episode with router, firewall and login records for its hosts and time range."""
    packets = read_packets(spark, data_dir)
    device_tables = _read_device_tables(spark, data_dir)
    with bounded_tasks(
        spark, sum(table.count() for table in (packets, *device_tables))
    ):
        return materialize_result(
            spark,
            lambda: corroborate_with_devices(
                merge_episodes(collect_alerts(packets)), *device_tables
            ),
            "evidence",
        )


def _read_device_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("netflow_datagrams", "system_logs")
    ]
