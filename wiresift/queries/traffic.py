"""Network-wide traffic queries for charts and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators import traffic
from wiresift.operators.session_features import valid_sessions
from wiresift.plans.connections import write_connections
from wiresift.sinks.datasets import write_parquet
from wiresift.sources.tables import read_flow_records, read_packets, read_table
from wiresift.storage import generate_folder_path


def traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic volume per minute, including minutes with no traffic."""
    return traffic.volume_series(read_packets(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the minutes whose byte count far exceeds the trailing 30-minute baseline."""
    return traffic.find_spikes(read_packets(spark, data_dir))


def spike_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five host pairs by bytes sent for each spike."""
    return traffic.explain_spikes(read_packets(spark, data_dir))


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of connection volume with 30 equal-width bins."""
    return traffic.connection_volume_histogram(read_flow_records(spark, data_dir))


def traffic_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by protocol and destination port class, with subtotals and a grand total."""
    return traffic.protocol_overview(read_flow_records(spark, data_dir))


def time_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the packets from all captures in timestamp order, and return each packet's global row number."""
    timeline = write_parquet(
        traffic.build_timeline(read_table(spark, data_dir, "packets")),
        generate_folder_path(spark, "timeline"),
    )
    return timeline.select("row_no", "ts_us", "source_file", "frame_no")


def unified_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write captured sessions and exporter records to a single connection table."""
    sources = {
        "capture": valid_sessions(read_packets(spark, data_dir)),
        "exporter": read_flow_records(spark, data_dir),
    }
    return write_connections(sources, generate_folder_path(spark, "connections"))
