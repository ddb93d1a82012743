"""Queries on per-host behaviour."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators import hosts, sketches
from wiresift.plans.packet_features import build_packet_features
from wiresift.sources.tables import read_flow_records, read_packets


def host_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packet, destination and TCP port counts and mean packet size per source and minute."""
    return hosts.window_behaviour(read_packets(spark, data_dir))


def source_inter_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each packet's inter-arrival time within its source, and that source's coefficient of variation."""
    packets_with_timing = hosts.add_source_timing(read_packets(spark, data_dir))
    return packets_with_timing.select(
        "ip_src", "source_pos", "source_file", "frame_no", "iat", "iat_cv"
    )


def enhanced_packet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each packet with unscaled session direction totals and source behaviour and timing features."""
    return build_packet_features(read_packets(spark, data_dir)).drop("source_pos")


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise connections, volume, duration, peers, ports and request rate per source."""
    return hosts.summarize_hosts(read_flow_records(spark, data_dir))


def resource_access_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each host accesses each service."""
    return hosts.service_usage(read_flow_records(spark, data_dir))


def host_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the minutes in which a host's outbound traffic far exceeds its historical baseline."""
    return hosts.detect_baseline_deviations(read_packets(spark, data_dir))


def approx_host_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct peers and ports per source, hourly and overall, to detect slow scans cheaply."""
    return sketches.estimate_fanout(read_packets(spark, data_dir))


def approx_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts that send or receive at least 0.5% of all packets, with approximate counts."""
    return sketches.estimate_top_talkers(read_packets(spark, data_dir))
