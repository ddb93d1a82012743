"""Flow and session queries on the `packets` table."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators.packets import summarize_flows
from wiresift.operators.round_trips import match_acknowledgements
from wiresift.operators.session_features import (
    INDICATORS,
    label_sessions,
    compute_session_features,
    build_session_table,
)
from wiresift.operators.sessions import (
    assign_sessions,
    compare_timeouts,
    direction_totals,
)
from wiresift.sources.tables import read_packets, read_table


def _select_session_columns(
    spark: SparkSession, data_dir: str, columns: str
) -> DataFrame:
    return compute_session_features(read_packets(spark, data_dir)).selectExpr(
        "session_id", *columns.split()
    )


def flow_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group packets into flows by bidirectional five-tuple."""
    return summarize_flows(read_packets(spark, data_dir))


def packet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packet's position in its flow, time since the previous packet, and session ID."""
    sessionized = assign_sessions(read_packets(spark, data_dir))
    return sessionized.select(
        "flow_id", "flow_pos", "source_file", "frame_no", "gap_us", "session_id"
    )


def session_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's endpoints, timing, totals, packet length statistics and rates."""
    columns = """src_ip dst_ip src_port dst_port proto source_file flow_start flow_end duration pkt_count byte_count
                 mean_pkt_len min_pkt_len max_pkt_len std_pkt_len pkt_rate byte_rate"""
    return _select_session_columns(spark, data_dir, columns)


def session_protocol_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's TTL, TCP window size, RTT, flags, most frequent ICMP type and application protocols."""
    columns = """mean_ttl min_ttl mean_win_size mean_ack_rtt tcp_flags_agg has_syn has_fin has_rst has_psh has_ack
                 icmp_type_mode has_dns has_http has_mqtt"""
    return _select_session_columns(spark, data_dir, columns)


def session_inter_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packet inter-arrival time statistics for each session."""
    sessions = compute_session_features(read_packets(spark, data_dir), iat_scope="flow")
    return sessions.select(
        "session_id", "n_gaps", "mean_iat", "std_iat", "min_iat", "max_iat", "iat_cv"
    )


def session_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's model features: log rates, flag entropy, handshake indicator, port classes and protocol."""
    columns = """pkt_per_byte byte_per_sec_log pkt_per_sec_log duration_log is_bidirectional tcp_flag_entropy
                 port_class_src port_class_dst proto_name is_iot_proto"""
    return _select_session_columns(spark, data_dir, columns)


def session_labels_and_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's label, derived from its capture file name, and scan, flood and exfiltration indicators."""
    sessions = label_sessions(compute_session_features(read_packets(spark, data_dir)))
    return sessions.select("session_id", "label", "is_attack", *INDICATORS)


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full labelled session table, before cleaning and scaling."""
    return build_session_table(read_packets(spark, data_dir))


def session_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward and backward traffic totals per session. Unidirectional sessions suggest floods or scans."""
    return direction_totals(read_packets(spark, data_dir))


def session_timeout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sessions produced by timeouts of 30, 60 and 120 seconds, to help tune the timeout."""
    return compare_timeouts(read_packets(spark, data_dir))


def tcp_ack_rtt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the round-trip time of each acknowledged segment in `tcp_segments`."""
    return match_acknowledgements(read_table(spark, data_dir, "tcp_segments"))
