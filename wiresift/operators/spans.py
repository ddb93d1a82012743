"""Sessionization by pre-aggregation.

A span summarises packets of one flow that are known to belong to the same session. This holds for all packets within a
period no longer than the timeout, so packets are aggregated into spans before any shuffle, and even a flood yields only
one span per flow, period and capture. Consecutive spans within the timeout are then merged into sessions. A session is
itself a span, so stored sessions can be updated incrementally without reprocessing old packets.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wiresift.errors import InputError
from wiresift.frames import derive, aliased_columns
from wiresift.functions.network import flow_key
from wiresift.functions.sql import MICROS_PER_SECOND, floor_div
from wiresift.operators.packets import HAS_ADDRESSES, packet_order
from wiresift.operators.slices import GROUP_HASH_COLUMN, SLICE_COLUMN, SlicedGroups

# Idle time in seconds after which a flow's next packet starts a new session.
DEFAULT_TIMEOUT = 120
# Cap on the period length, so that the sum of squared gaps within a period cannot overflow a long.
_MAX_PERIOD_US = 2**31
# Number of low frame-number bits that fit in a long alongside the time offset and two direction codes.
_FRAME_BITS = 28

SESSION_ID = "concat(flow_id, '_', session_no)"
# Partition key of `chain_spans`. It matches the one `SlicedGroups` uses for flows, so the two can share a shuffle.
FLOW_GROUP_KEY = (GROUP_HASH_COLUMN, "flow_id")


class Measure(NamedTuple):
    """A per-packet SQL expression and the aggregate function that combines its values across packets or spans."""

    of_packet: str
    combine: str


VOLUME_MEASURES = {
    "end_us": Measure("ts_us", "max"),
    "pkt_count": Measure("1L", "sum"),
    "byte_count": Measure("bigint(coalesce(frame_len, 0))", "sum"),
}
VOLUME_AND_FLAG_MEASURES = {
    **VOLUME_MEASURES,
    "tcp_flags_agg": Measure("tcp_flags", "bit_or"),
}

# Schema of stored spans: the first-packet fields followed by `VOLUME_AND_FLAG_MEASURES`.
SPAN_SCHEMA = (
    "flow_id string, start_us bigint, source_file string, frame_no bigint, src_ip string, dst_ip string, src_port int,"
    " dst_port int, proto int, end_us bigint, pkt_count bigint, byte_count bigint, tcp_flags_agg int"
)

# Span column -> source column in its first packet. The columns through `frame_no` are the packet and span sort key.
_FIRST_PACKET_FIELDS = {
    "start_us": "ts_us",
    "file_path": "file_path",
    "source_file": "source_file",
    "frame_no": "frame_no",
    "src_ip": "ip_src",
    "dst_ip": "ip_dst",
    "src_port": "src_port",
    "dst_port": "dst_port",
    "proto": "ip_proto",
}


def timeout_micros(timeout: float) -> int:
    if not 0 <= timeout < float("inf"):
        raise InputError(
            f"The session timeout must be a number of seconds from 0 up, not {timeout}."
        )
    return round(timeout * MICROS_PER_SECOND)


def period_index(ts_us: str, timeout: float) -> str:
    """Return SQL for a timestamp's period index. Periods are too short to contain a gap that exceeds the timeout."""
    return floor_div(ts_us, _period_micros(timeout))


def _period_micros(timeout: float) -> int:
    return min(timeout_micros(timeout) + 1, _MAX_PERIOD_US)


def starts_session(gap_us: str, timeout: float) -> str:
    """Return a SQL predicate for the start of a session: the gap is strictly greater than the timeout, or null."""
    return f"coalesce({gap_us} > {timeout_micros(timeout)}, true)"


def single_packet_spans(
    packets: DataFrame, measures: Mapping[str, Measure], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each standard packet to its own span."""
    measure_exprs = {name: measure.of_packet for name, measure in measures.items()}
    return packets.select(
        *dict.fromkeys([*keep, "flow_id"]),
        *aliased_columns(_first_packet_sources(packets) | measure_exprs),
    )


def packet_spans(
    packets: DataFrame,
    measures: Mapping[str, Measure],
    timeout: float = DEFAULT_TIMEOUT,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate standard packets into spans by flow, period, capture and `apart_by`. Null timestamps form one period.

    Spark uses hash aggregation only if every aggregate is fixed-width, so selecting the first packet as a struct would
    sort all packets. Instead, each packet's time offset in its period, frame number and direction are packed into one
    long. The first packet is decoded from the minimum, and the flow ID string is built only once per span.
    """
    period_us = _period_micros(timeout)
    file_keys = [
        name for name in ("file_path", "source_file") if name in packets.columns
    ]
    undirected_keys = {
        "_low_ip": "least(ip_src, ip_dst)",
        "_high_ip": f"if({HAS_ADDRESSES}, greatest(ip_src, ip_dst), NULL)",
        "_low_port": "least(src_port, dst_port)",
        "_high_port": "greatest(src_port, dst_port)",
        "proto": "ip_proto",
        "_period": period_index("ts_us", timeout),
        "_frames": f"bigint(frame_no) >> {_FRAME_BITS}",
    }
    packed_sort_key = f"""coalesce(pmod(ts_us, {period_us}L), 0) << 32 | (coalesce(frame_no, 0L) & {2**_FRAME_BITS - 1}) << 4
                | {_encode_direction("ip_src", "ip_dst")} << 2 | {_encode_direction("src_port", "dst_port")}"""
    aggregates = {
        name: f"{measure.combine}({measure.of_packet})"
        for name, measure in measures.items()
    }
    grouped = packets.groupBy(
        *dict.fromkeys([*file_keys, *apart_by]), *aliased_columns(undirected_keys)
    )
    first_packet = {
        "start_us": f"_period * {period_us} + (_place >> 32)",
        "frame_no": f"_frames << {_FRAME_BITS} | _place >> 4 & {2**_FRAME_BITS - 1}",
        **_decode_endpoints("ip", "_place >> 2 & 3"),
        **_decode_endpoints("port", "_place & 3"),
    }
    spans = derive(
        grouped.agg(
            *aliased_columns({"_place": f"min({packed_sort_key})", **aggregates})
        ),
        first_packet,
    )
    flow_id = flow_key("src_ip", "dst_ip", "src_port", "dst_port", "proto")
    return spans.selectExpr(
        *apart_by, f"{flow_id} AS flow_id", *_first_packet_columns(spans), *measures
    )


def _encode_direction(src: str, dst: str) -> str:
    """Return SQL for a 2-bit code identifying which value is the source. Codes sort like the pair, nulls first."""
    return f"CASE WHEN {src} IS NULL THEN 0 WHEN {dst} IS NULL THEN 1 WHEN {src} <= {dst} THEN 2 ELSE 3 END"


def _decode_endpoints(field: str, direction: str) -> dict[str, str]:
    """Return SQL that recovers the source and destination from the low and high values and their direction code."""
    low, high = f"_low_{field}", f"_high_{field}"
    return {
        f"src_{field}": f"CASE {direction} WHEN 0 THEN NULL WHEN 3 THEN {high} ELSE {low} END",
        f"dst_{field}": f"CASE {direction} WHEN 1 THEN NULL WHEN 2 THEN {high} ELSE {low} END",
    }


def combine_single_address_spans(
    spans: DataFrame,
    measures: Mapping[str, Measure],
    timeout: float = DEFAULT_TIMEOUT,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Combine `packet_spans` with only one address. They share a flow, which would otherwise have a span per address."""
    has_single_address = "isnull(src_ip) != isnull(dst_ip)"
    return spans.filter(f"NOT ({has_single_address})").unionByName(
        combine_spans_by_period(
            spans.filter(has_single_address), measures, timeout, apart_by
        )
    )


def sorted_packet_spans(
    packets: DataFrame,
    measures: Mapping[str, Measure],
    timeout: float = DEFAULT_TIMEOUT,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Like `packet_spans`, but shuffle and sort the packets first, so that measures can use `gap_us`.

    `gap_us` is the time since the previous packet in the same period and `SLICE_COLUMN`, or null for the first packet.
    Spans that differ only in `apart_by` all start at that first packet.
    """
    flows = SlicedGroups.of(packets, ["flow_id"], packet_order(packets)).shuffled()
    period_window = flows.window("_period")
    packet_fields = ", ".join(
        f"{source} AS {name}" for name, source in _first_packet_sources(packets).items()
    )
    with_gaps = flows.derive({"_period": period_index("ts_us", timeout)}).derive(
        {
            "gap_us": f"ts_us - lag(ts_us) OVER ({period_window})",
            "first_packet": f"nth_value(struct({packet_fields}), 1) OVER ({period_window} ROWS UNBOUNDED PRECEDING)",
        }
    )
    return (
        with_gaps.rows.groupBy(
            *dict.fromkeys(
                [
                    *flows.partition_columns,
                    SLICE_COLUMN,
                    "_period",
                    "first_packet",
                    *apart_by,
                ]
            )
        )
        .agg(
            *aliased_columns(
                {
                    name: f"{measure.combine}({measure.of_packet})"
                    for name, measure in measures.items()
                }
            )
        )
        .selectExpr(
            *FLOW_GROUP_KEY, SLICE_COLUMN, *apart_by, "first_packet.*", *measures
        )
    )


def combine_spans_by_period(
    spans: DataFrame,
    measures: Mapping[str, Measure],
    timeout: float = DEFAULT_TIMEOUT,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Combine a flow's spans that start in the same period."""
    group_keys = list(dict.fromkeys([*FLOW_GROUP_KEY, *apart_by]))
    first_packet = f"min(struct({', '.join(_first_packet_columns(spans))}))"
    return (
        derive(_with_flow_hash(spans), {"_period": period_index("start_us", timeout)})
        .groupBy(*group_keys, "_period")
        .agg(
            *aliased_columns(
                {"first_packet": first_packet, **measure_aggregates(measures)}
            )
        )
        .selectExpr(*dict.fromkeys([*apart_by, "flow_id"]), "first_packet.*", *measures)
    )


def measure_aggregates(measures: Mapping[str, Measure]) -> dict[str, str]:
    return {name: f"{measure.combine}({name})" for name, measure in measures.items()}


def chain_spans(
    spans: DataFrame, timeout: float = DEFAULT_TIMEOUT, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Assign spans to sessions by adding `lead_gap_us`, `session_no` and `opener`.

    `lead_gap_us` is the time since the flow's earlier spans ended, and `opener` is the session's first packet.
    Each packet with a null timestamp counts as its own session, and these are numbered first.
    """
    order_by = ", ".join([*_span_order(spans), *tie_breakers])
    window_prefix = f"PARTITION BY {', '.join(FLOW_GROUP_KEY)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    with_gaps = derive(
        _with_flow_hash(spans),
        {"lead_gap_us": f"start_us - max(end_us) OVER ({window_prefix} 1 PRECEDING)"},
    )
    is_session_start = starts_session("lead_gap_us", timeout)
    first_packet = f"struct({', '.join(_first_packet_columns(spans))})"
    return derive(
        with_gaps,
        {
            "session_no": f"sum(if(start_us IS NULL, pkt_count, int({is_session_start}))) OVER ({window_prefix} CURRENT ROW)",
            "opener": f"last(if({is_session_start}, {first_packet}, NULL), true) OVER ({window_prefix} CURRENT ROW)",
        },
    )


def aggregate_chained_spans(
    chained_spans: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row per timestamped session, with its `session_no`, first packet and aggregates over its spans."""
    return (
        chained_spans.filter("start_us IS NOT NULL")
        .groupBy(*FLOW_GROUP_KEY, "session_no", "opener")
        .agg(*aliased_columns(aggregates))
        .selectExpr("flow_id", "session_no", "opener.*", *aggregates)
    )


def merge_spans(
    spans: DataFrame, measures: Mapping[str, Measure], timeout: float = DEFAULT_TIMEOUT
) -> DataFrame:
    """Merge timestamped spans, which may overlap, into sessions."""
    return aggregate_chained_spans(
        chain_spans(spans, timeout), measure_aggregates(measures)
    )


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add `session_no` to spans that are complete sessions. Handles skewed flows; the input must be cheap to re-read."""
    return (
        SlicedGroups.of(sessions, ["flow_id"], _span_order(sessions))
        .with_position("session_no")
        .result()
    )


def _with_flow_hash(spans: DataFrame) -> DataFrame:
    return (
        spans
        if GROUP_HASH_COLUMN in spans.columns
        else derive(spans, {GROUP_HASH_COLUMN: "xxhash64(flow_id)"})
    )


def _first_packet_sources(packets: DataFrame) -> dict[str, str]:
    available_columns = set(packets.columns)
    return {
        name: source
        for name, source in _FIRST_PACKET_FIELDS.items()
        if source in available_columns
    }


def _first_packet_columns(spans: DataFrame) -> list[str]:
    available_columns = set(spans.columns)
    return [name for name in _FIRST_PACKET_FIELDS if name in available_columns]


def _span_order(spans: DataFrame) -> list[str]:
    columns = _first_packet_columns(spans)
    return columns[: columns.index("frame_no") + 1]
