"""The session table: one row of timing, volume, protocol and attack features per session."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from wiresift.errors import InputError
from wiresift.frames import derive
from wiresift.functions import attacks, network
from wiresift.functions.sql import (
    exact_square,
    stddev_from_sums,
    micros_to_seconds,
    sum_or_zero,
)
from wiresift.operators import spans
from wiresift.operators.packets import HAS_ADDRESSES
from wiresift.operators.slices import SLICE_COLUMN
from wiresift.operators.spans import DEFAULT_TIMEOUT, Measure

# Whether a session's inter-arrival times include the idle gap before it ("flow") or not ("session").
IatScope = Literal["flow", "session"]

# The session table schema, in the column order of the output datasets.
SESSION_SCHEMA = """
    session_id string, src_ip string, dst_ip string, src_port int, dst_port int, proto int,
    flow_start double, flow_end double, duration double, pkt_count bigint, byte_count bigint,
    mean_pkt_len double, min_pkt_len double, max_pkt_len double, std_pkt_len double, pkt_rate double, byte_rate double,
    mean_ttl double, min_ttl double, mean_win_size double, mean_ack_rtt double,
    tcp_flags_agg int, has_syn int, has_fin int, has_rst int, has_psh int, has_ack int, icmp_type_mode int,
    mean_iat double, std_iat double, min_iat double, max_iat double, has_dns int, has_http int, has_mqtt int,
    source_file string, pkt_per_byte double, byte_per_sec_log double, pkt_per_sec_log double, duration_log double,
    is_bidirectional int, tcp_flag_entropy double, iat_cv double, port_class_src string, port_class_dst string,
    proto_name string, is_iot_proto int, scan_indicator int, flood_indicator int, exfil_indicator int
"""
SESSION_COLUMNS = tuple(field.split()[0] for field in SESSION_SCHEMA.split(","))

_FLAG_COLUMNS = {
    "has_syn": network.SYN,
    "has_fin": network.FIN,
    "has_rst": network.RST,
    "has_psh": network.PSH,
    "has_ack": network.ACK,
}
_DISTINCT_FLAG_COUNT = (
    f"bit_count(coalesce(tcp_flags_agg, 0) & {sum(_FLAG_COLUMNS.values())})"
)

_MEASURES = {
    **spans.VOLUME_AND_FLAG_MEASURES,
    "n_lengths": Measure("bigint(frame_len IS NOT NULL)", "sum"),
    # Sum the high and low bits of each square separately: exact and overflow-safe without slow decimal arithmetic.
    "length_squares_high": Measure("bigint(frame_len) * frame_len >> 24", "sum"),
    "length_squares_low": Measure(
        f"bigint(frame_len) * frame_len & {2**24 - 1}", "sum"
    ),
    "min_pkt_len": Measure("double(frame_len)", "min"),
    "max_pkt_len": Measure("double(frame_len)", "max"),
    "n_ttls": Measure("bigint(ip_ttl IS NOT NULL)", "sum"),
    "ttl_sum": Measure("bigint(ip_ttl)", "sum"),
    "min_ttl": Measure("double(ip_ttl)", "min"),
    "n_windows": Measure("bigint(tcp_window_size_value IS NOT NULL)", "sum"),
    "window_sum": Measure("bigint(tcp_window_size_value)", "sum"),
    "n_round_trips": Measure("bigint(tcp_analysis_ack_rtt IS NOT NULL)", "sum"),
    "round_trip_sum": Measure("tcp_analysis_ack_rtt", "sum"),
    **{name: Measure(name, "max") for name in ("has_dns", "has_http", "has_mqtt")},
}
_GAP_MEASURES = {
    "n_gaps": Measure("bigint(gap_us IS NOT NULL)", "sum"),
    "gap_sum": Measure("coalesce(gap_us, 0)", "sum"),
    "gap_squares": Measure("coalesce(gap_us * gap_us, 0)", "sum"),
    "min_gap": Measure("gap_us", "min"),
    "max_gap": Measure("gap_us", "max"),
}
# Only the presence of application fields matters, so reduce them to flags to avoid shuffling their text.
_APPLICATION_FLAGS = {
    "has_dns": "int(dns_qry_name IS NOT NULL)",
    "has_http": "int(http_request_method IS NOT NULL)",
    "has_mqtt": "int(mqtt_msgtype IS NOT NULL)",
}

_DURATION = micros_to_seconds("end_us - start_us")

# These depend only on `start_us`, `end_us`, `pkt_count` and `byte_count`, so they also apply to streaming sessions.
INDICATORS = {
    "scan_indicator": f"int({attacks.is_scan('pkt_count', _DURATION)})",
    "flood_indicator": f"int({attacks.is_flood_exact('pkt_count', 'end_us - start_us')})",
    "exfil_indicator": f"int({attacks.is_exfiltration('byte_count', _DURATION)})",
}

_RATES = {
    "duration": _DURATION,
    "pkt_rate": attacks.rate_per_second("pkt_count", _DURATION),
    "byte_rate": attacks.rate_per_second("byte_count", _DURATION),
}
_LENGTH_SQUARES = {
    "length_squares": f"CAST(length_squares_high AS DECIMAL(20, 0)) * {2**24} + length_squares_low"
}
_DERIVED_COLUMNS = {
    "session_id": spans.SESSION_ID,
    "flow_start": micros_to_seconds("start_us"),
    "flow_end": micros_to_seconds("end_us"),
    "duration_log": "log1p(duration)",
    "pkt_per_sec_log": "log1p(pkt_rate)",
    "byte_per_sec_log": "log1p(byte_rate)",
    "pkt_per_byte": "pkt_count / greatest(byte_count, 1)",
    "mean_pkt_len": "try_divide(byte_count, n_lengths)",
    "std_pkt_len": stddev_from_sums("n_lengths", "byte_count", "length_squares"),
    "mean_ttl": "try_divide(ttl_sum, n_ttls)",
    "mean_win_size": "try_divide(window_sum, n_windows)",
    "mean_ack_rtt": "try_divide(round_trip_sum, n_round_trips)",
    **{
        name: f"int({network.has_flag('tcp_flags_agg', flag)})"
        for name, flag in _FLAG_COLUMNS.items()
    },
    "is_bidirectional": (
        f"int({network.has_flag('tcp_flags_agg', network.SYN)} AND {network.has_flag('tcp_flags_agg', network.ACK)})"
    ),
    # The entropy of k equally likely flags is log2(k).
    "tcp_flag_entropy": f"log2(greatest({_DISTINCT_FLAG_COUNT}, 1))",
    "port_class_src": network.port_class("src_port"),
    "port_class_dst": network.port_class("dst_port"),
    "proto_name": network.protocol_name("proto"),
    "is_iot_proto": f"int({network.is_iot_port('dst_port')})",
    **INDICATORS,
}
_INTER_ARRIVAL = {
    "mean_iat": micros_to_seconds("try_divide(gap_sum, n_gaps)"),
    "std_iat": micros_to_seconds(stddev_from_sums("n_gaps", "gap_sum", "gap_squares")),
    "min_iat": micros_to_seconds("min_gap"),
    "max_iat": micros_to_seconds("max_gap"),
}


def compute_session_features(
    packets: DataFrame,
    timeout: float = DEFAULT_TIMEOUT,
    iat_scope: IatScope | None = None,
    untimed: bool = True,
    addressed: bool = False,
) -> DataFrame:
    """Aggregate standardized packets into one row per session, with `SESSION_COLUMNS` and exact `start_us` and `end_us`.

    Endpoints, `source_file` and `file_path` (if present) come from the session's first packet. Only the inter-arrival
    columns and `n_gaps` require shuffling and sorting the packets, so they are omitted unless `iat_scope` is given.
    If `untimed` is false, single-packet sessions with a null timestamp are excluded. Set `addressed` if every packet
    has both IP addresses, to skip a step. Select only the columns you need: Spark prunes the work for the rest.
    """
    if iat_scope not in ("flow", "session", None):
        raise InputError(
            f"Unknown inter-arrival scope {iat_scope!r}; use 'flow' or 'session'."
        )
    packets = derive(packets, _APPLICATION_FLAGS)
    measures = _MEASURES | _GAP_MEASURES if iat_scope else _MEASURES
    if iat_scope:
        chained_spans = _chain_with_gaps(packets, timeout, iat_scope)
    else:
        spans_df = spans.packet_spans(packets, measures, timeout, ["icmp_type"])
        spans_df = (
            spans_df
            if addressed
            else spans.combine_single_address_spans(
                spans_df, measures, timeout, ["icmp_type"]
            )
        )
        chained_spans = spans.chain_spans(spans_df, timeout)
    sessions = _merge_with_icmp_mode(chained_spans, measures)
    if untimed:
        untimed_df = derive(
            packets.filter("ts_us IS NULL"),
            {"gap_us": "bigint(NULL)", "icmp_type_mode": "icmp_type"},
        )
        untimed_df = spans.single_packet_spans(
            untimed_df, measures, keep=["icmp_type_mode"]
        )
        sessions = sessions.unionByName(spans.number_sessions(untimed_df))
    sessions = derive(derive(sessions, _RATES | _LENGTH_SQUARES), _DERIVED_COLUMNS)
    if iat_scope:
        sessions = derive(
            derive(sessions, _INTER_ARRIVAL),
            {"iat_cv": attacks.rate_per_second("std_iat", "mean_iat")},
        )
    output_columns = (*SESSION_COLUMNS, "start_us", "end_us", "n_gaps", "file_path")
    available_columns = set(sessions.columns)
    return sessions.selectExpr(
        *(name for name in output_columns if name in available_columns)
    )


def valid_sessions(
    packets: DataFrame, timeout: float = DEFAULT_TIMEOUT, with_ids: bool = True
) -> DataFrame:
    """Run `compute_session_features` and return the sessions that have a timestamp and both IP addresses.

    Packets with a missing address are filtered out in the scan, unless they share flows with traffic between two hosts
    named `NA`. Packets with a null timestamp affect session numbering, so they are prefiltered only if `with_ids` is
    false.
    """
    if addressed := not packets.filter("ip_src = 'NA' AND ip_dst = 'NA'").count():
        packets = packets.filter(HAS_ADDRESSES)
    input_packets = packets if with_ids else packets.filter("ts_us IS NOT NULL")
    sessions = compute_session_features(
        input_packets, timeout, untimed=False, addressed=addressed
    )
    valid_df = sessions.filter("src_ip IS NOT NULL AND dst_ip IS NOT NULL")
    return valid_df if with_ids else valid_df.drop("session_id")


def _chain_with_gaps(
    packets: DataFrame, timeout: float, iat_scope: IatScope
) -> DataFrame:
    """Return chained spans whose `_GAP_MEASURES` cover the gaps within each span and the gap before its first packet."""
    spans_df = spans.sorted_packet_spans(
        packets, _MEASURES | _GAP_MEASURES, timeout, apart_by=["icmp_type"]
    )
    spans_df = derive(spans_df, {"lacks_a_gap": "n_gaps < pkt_count"})
    chained_spans = spans.chain_spans(
        spans_df, timeout, tie_breakers=[SLICE_COLUMN, "lacks_a_gap DESC"]
    )
    include_lead_gap = (
        "true"
        if iat_scope == "flow"
        else f"NOT {spans.starts_session('lead_gap_us', timeout)}"
    )
    return derive(
        derive(
            chained_spans,
            {"gap_us": f"if(lacks_a_gap AND {include_lead_gap}, lead_gap_us, NULL)"},
        ),
        {
            "n_gaps": "n_gaps + int(gap_us IS NOT NULL)",
            "gap_sum": "gap_sum + coalesce(gap_us, 0)",
            "gap_squares": f"gap_squares + coalesce({exact_square('gap_us')}, 0)",
            "min_gap": "least(min_gap, gap_us)",
            "max_gap": "greatest(max_gap, gap_us)",
        },
    )


def _merge_with_icmp_mode(
    chained_spans: DataFrame, measures: dict[str, Measure]
) -> DataFrame:
    """Merge per-ICMP-type spans into sessions. The mode is the type with the most packets; ties go to the lowest type."""
    type_packet_count = f"sum(pkt_count) OVER (PARTITION BY {', '.join(spans.FLOW_GROUP_KEY)}, session_no, icmp_type)"
    mode_sort_key = f"if(icmp_type IS NULL, NULL, CAST(packets_of_type AS DECIMAL(20, 0)) * {2**32} - icmp_type)"
    aggregates = {
        **spans.measure_aggregates(measures),
        "icmp_type_mode": f"max_by(icmp_type, {mode_sort_key})",
    }
    return spans.aggregate_chained_spans(
        derive(chained_spans, {"packets_of_type": type_packet_count}), aggregates
    )


def label_sessions(sessions: DataFrame) -> DataFrame:
    """Add `label`, derived from the capture file name, and `is_attack`, which is 1 for every label except `Normal`."""
    labelled = derive(sessions, {"label": attacks.label_from_file_name("source_file")})
    return derive(labelled, {"is_attack": attacks.is_attack("label")})


def pool_flag_entropy(sessions: DataFrame) -> DataFrame:
    """Replace each session's `tcp_flag_entropy` with a single value computed over all flags in the table.

    This reproduces datasets in which the entropy was computed over the whole table. The table is read twice.
    """
    total_flag_count = sessions.selectExpr(sum_or_zero(_DISTINCT_FLAG_COUNT)).first()[0]
    return derive(sessions, {"tcp_flag_entropy": f"log2({max(total_flag_count, 1)})"})


def build_session_table(
    packets: DataFrame,
    timeout: float = DEFAULT_TIMEOUT,
    iat_scope: IatScope = "flow",
    labelled: bool = True,
    untimed: bool = True,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the session table in the dataset schema, before cleaning and scaling: 50 columns, or 52 with labels.

    `extra_columns` lists additional columns to select from `compute_session_features`.
    """
    sessions = compute_session_features(packets, timeout, iat_scope, untimed).select(
        *SESSION_COLUMNS, *extra_columns
    )
    return label_sessions(sessions) if labelled else sessions
