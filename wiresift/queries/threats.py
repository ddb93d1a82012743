"""Queries for rule-based threat detection and rule evaluation."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators import reports, threats
from wiresift.operators.beacons import detect_beacons
from wiresift.operators.incidents import group_incidents
from wiresift.operators.session_features import label_sessions, valid_sessions
from wiresift.plans.detection import store_alerts
from wiresift.sources.tables import read_flow_records, read_packets
from wiresift.storage import materialize_result, generate_folder_path


def indicators_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions with scan, flood or exfiltration indicators for each traffic label."""
    return reports.count_indicators(
        label_sessions(valid_sessions(read_packets(spark, data_dir), with_ids=False))
    )


def indicator_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the three attack indicators against the exporter's labels."""
    return reports.evaluate_indicators(read_flow_records(spark, data_dir))


def port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that probe many ports on one host within a minute."""
    return threats.detect_port_scans(read_packets(spark, data_dir))


def network_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that probe one service on many hosts within a minute, a pattern that `port_scans` misses."""
    return threats.detect_sweeps(read_packets(spark, data_dir))


def ddos_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts flooded by many sources within a minute."""
    return threats.detect_ddos(read_packets(spark, data_dir))


def suspicious_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions flagged for analyst review, with the reasons."""
    flagged = threats.flag_sessions(valid_sessions(read_packets(spark, data_dir)))
    return flagged.select(
        "session_id",
        "src_ip",
        "dst_ip",
        "dst_port",
        "start_us",
        "pkt_count",
        "byte_count",
        "reasons",
    )


def suspicious_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watch list of the 20 sources with the most flagged sessions."""
    return threats.build_watch_list(
        valid_sessions(read_packets(spark, data_dir), with_ids=False)
    )


def threat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write port scans, DDoS attacks, traffic spikes and suspicious connections to a single alert table."""
    return store_alerts(
        read_packets(spark, data_dir), generate_folder_path(spark, "alerts")
    )


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge alerts from consecutive minutes into episodes, so that each attack is reported once."""
    return threats.merge_episodes(threats.collect_alerts(read_packets(spark, data_dir)))


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group episodes into incidents by shared hosts and time, so that analysts can investigate them as one case."""
    return materialize_result(
        spark, lambda: group_incidents(attack_episodes(spark, data_dir)), "incidents"
    )


def beaconing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how regularly each host contacts each service, and flag beaconing typical of bots or keyloggers."""
    return detect_beacons(read_packets(spark, data_dir))
