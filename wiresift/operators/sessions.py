"""Packet sessionization, forward and backward traffic totals, and idle timeout comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wiresift.frames import derive, join_null_safe, local_frame, aliased_columns
from wiresift.functions.sql import micros_to_seconds
from wiresift.operators.packets import IS_USABLE_PACKET, packet_order
from wiresift.operators.slices import SLICE_COLUMN, SlicedGroups
from wiresift.operators.spans import (
    DEFAULT_TIMEOUT,
    SESSION_ID,
    VOLUME_MEASURES,
    Measure,
    chain_spans,
    combine_spans_by_period,
    period_index,
    number_sessions,
    packet_spans,
    single_packet_spans,
    starts_session,
)

# Forward traffic is what the session initiator sent in a period; backward traffic is the rest of the period's total.
_DIRECTION_TOTALS = {
    "packets_fwd": "coalesce(packets_sent, 0)",
    "packets_bwd": "pkt_count - coalesce(packets_sent, 0)",
    "bytes_fwd": "coalesce(bytes_sent, 0)",
    "bytes_bwd": "byte_count - coalesce(bytes_sent, 0)",
}
# A packet with a null timestamp forms its own session.
SINGLE_PACKET_DIRECTION_TOTALS = {
    "packets_fwd": "1L",
    "packets_bwd": "0L",
    "bytes_fwd": "bigint(coalesce(frame_len, 0))",
    "bytes_bwd": "0L",
}


def assign_sessions(packets: DataFrame, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Order each flow's packets and add `flow_pos`, `gap_us`, `session_no` and `session_id`.

    Gaps are computed before flows are split into sessions, so a later session's first packet keeps the idle gap
    before it. A packet with a null timestamp forms its own session.
    """
    flows = SlicedGroups.of(packets, ["flow_id"], packet_order(packets))
    slice_window, session_offset = flows.window(), "0"
    flows = flows.derive(
        {
            "flow_pos": f"bigint(row_number() OVER ({slice_window}))",
            "gap_us": f"ts_us - lag(ts_us) OVER ({slice_window})",
        }
    )
    if flows.heavy_rows is not None:
        session_offset = "coalesce(sessions_before, 0)"
        flows = flows.with_carry(
            _state_at_slice_starts(flows.heavy_rows, timeout)
        ).derive(
            {
                "flow_pos": "flow_pos + coalesce(packets_before, 0)",
                "gap_us": "coalesce(gap_us, ts_us - previous_us)",
            }
        )
    running_session_count = f"count_if({starts_session('gap_us', timeout)}) OVER ({slice_window} ROWS UNBOUNDED PRECEDING)"
    sessionized = flows.derive(
        {"session_no": f"{running_session_count} + {session_offset}"}
    ).derive({"session_id": SESSION_ID})
    return sessionized.drop("previous_us", "packets_before", "sessions_before").result()


def _state_at_slice_starts(hot_packets: DataFrame, timeout: float) -> DataFrame:
    """Return the last timestamp, packet count and session count before each hot-flow slice, using period aggregates."""
    flow_window = f"PARTITION BY flow_id ORDER BY {SLICE_COLUMN}, first_us"
    preceding_window = f"{flow_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    new_session_count = f"if(first_us IS NULL, packets, int({starts_session('first_us - previous_us', timeout)}))"
    return (
        _aggregate_periods(hot_packets, timeout, SLICE_COLUMN)
        .selectExpr("*", f"lag(last_us) OVER ({flow_window}) AS previous_us")
        .selectExpr(
            SLICE_COLUMN,
            "previous_us",
            f"sum(packets) OVER ({preceding_window}) AS packets_before",
            f"sum({new_session_count}) OVER ({preceding_window}) AS sessions_before",
            f"{SLICE_COLUMN} <=> lag({SLICE_COLUMN}) OVER ({flow_window}) AS continues_slice",
        )
        .filter("NOT continues_slice")
        .drop("continues_slice")
    )


def _aggregate_periods(
    packets: DataFrame, timeout: float, *extra_keys: str
) -> DataFrame:
    return packets.groupBy(
        "flow_id",
        *extra_keys,
        *aliased_columns({"period": period_index("ts_us", timeout)}),
    ).agg(
        *aliased_columns(
            {"first_us": "min(ts_us)", "last_us": "max(ts_us)", "packets": "count(1)"}
        )
    )


def sender_spans(
    packets: DataFrame,
    timeout: float,
    measures: Mapping[str, Measure] = VOLUME_MEASURES,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Return `packet_spans` additionally grouped by source address and port."""
    return packet_spans(
        derive(packets, {"_port": "src_port"}),
        measures,
        timeout,
        ["ip_src", "_port", *apart_by],
    )


def _period_direction_totals(spans: DataFrame, timeout: float) -> DataFrame:
    """Aggregate `sender_spans` into one row per flow and `_period`, with its `session_no` and direction totals.

    Packets with a missing address share a flow regardless of sender. Sessions are therefore chained without grouping
    by sender, and each initiator's traffic is then looked up with a join whose key includes the sender, which avoids
    skew. Packets with a null timestamp share a null period.
    """
    # A span starts and ends in the same period. Using `end_us` makes both sides of the join read the same measures, so
    # Spark aggregates the packets once and reuses the result.
    period = {"_period": period_index("end_us", timeout)}
    periods = chain_spans(
        combine_spans_by_period(spans, VOLUME_MEASURES, timeout), timeout
    )
    period_totals = periods.select(
        "flow_id",
        *aliased_columns(period),
        "opener.src_ip",
        "opener.src_port",
        "session_no",
        *VOLUME_MEASURES,
    )
    sender_totals = spans.groupBy(
        "flow_id", *aliased_columns(period), "src_ip", "src_port"
    ).agg(
        *aliased_columns(
            {"packets_sent": "sum(pkt_count)", "bytes_sent": "sum(byte_count)"}
        )
    )
    joined = join_null_safe(
        period_totals,
        sender_totals,
        ["flow_id", "_period", "src_ip", "src_port"],
        "left",
    )
    return joined.select(
        "flow_id", "_period", "session_no", *aliased_columns(_DIRECTION_TOTALS)
    )


def _sender_index(address: str, address_pair: str, src_port: str, dst_port: str) -> str:
    """Return SQL for an index from 0 to 3 identifying which of the flow's two addresses and two ports sent a packet."""
    address_offset = f"CASE {address} WHEN least({address_pair}) THEN 0 WHEN greatest({address_pair}) THEN 2 END"
    return f"({address_offset} + int(coalesce({src_port} > {dst_port}, {src_port} IS NULL)))"


def _pair_period_direction_totals(packets: DataFrame, timeout: float) -> DataFrame:
    """Compute the same result as `_period_direction_totals` for packets that have both addresses.

    These flows have at most four senders, so one span holds counters for all of them and replies add no shuffle rows.
    """
    measure_by_alias = {"packets_sent": "pkt_count", "bytes_sent": "byte_count"}
    sender_index = _sender_index("ip_src", "ip_src, ip_dst", "src_port", "dst_port")
    initiator_index = _sender_index(
        "opener.src_ip", "src_ip, dst_ip", "opener.src_port", "opener.dst_port"
    )
    sender_columns = {
        name: [f"_{name}_{index}" for index in range(4)]
        for name in measure_by_alias.values()
    }
    sender_measures = {
        column: Measure(
            f"if({sender_index} = {index}, {VOLUME_MEASURES[name].of_packet}, 0)", "sum"
        )
        for name in sender_columns
        for index, column in enumerate(sender_columns[name])
    }
    spans = packet_spans(
        packets, {"end_us": VOLUME_MEASURES["end_us"], **sender_measures}, timeout
    ).drop("proto")
    spans_with_totals = derive(
        spans.repartition("flow_id"),
        {name: " + ".join(sender_columns[name]) for name in sender_columns},
    )
    chained_spans = chain_spans(
        spans_with_totals, timeout, tie_breakers=["src_ip", "src_port"]
    )
    total_aggs = {name: f"sum({name})" for name in sender_columns}
    sent_aggs = {
        alias: f"sum(get(array({', '.join(sender_columns[name])}), {initiator_index}))"
        for alias, name in measure_by_alias.items()
    }
    periods = chained_spans.groupBy(
        "flow_id",
        "session_no",
        *aliased_columns({"_period": period_index("start_us", timeout)}),
    )
    return periods.agg(*aliased_columns(total_aggs | sent_aggs)).select(
        "flow_id", "_period", "session_no", *aliased_columns(_DIRECTION_TOTALS)
    )


def add_direction_ratios(rows: DataFrame) -> DataFrame:
    """Add `bytes_ratio` and `packets_ratio`, each computed as forward / (backward + 1)."""
    return derive(
        rows,
        {
            f"{unit}_ratio": f"try_divide({unit}_fwd, {unit}_bwd + 1)"
            for unit in ("bytes", "packets")
        },
    )


def direction_totals(packets: DataFrame, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Return one row per session with the packet and byte counts in each direction and their ratios."""
    periods = _period_direction_totals(sender_spans(packets, timeout), timeout).filter(
        "_period IS NOT NULL"
    )
    timed_sessions = periods.groupBy("flow_id", "session_no").agg(
        *aliased_columns({name: f"sum({name})" for name in _DIRECTION_TOTALS})
    )
    untimed_spans = single_packet_spans(
        packets.filter("ts_us IS NULL"), {}, keep=["frame_len"]
    )
    untimed_sessions = derive(
        number_sessions(untimed_spans), SINGLE_PACKET_DIRECTION_TOTALS
    )
    columns = (f"{SESSION_ID} AS session_id", *_DIRECTION_TOTALS)
    return add_direction_ratios(
        timed_sessions.selectExpr(*columns).union(untimed_sessions.selectExpr(*columns))
    )


def directions_by_period(packets: DataFrame, timeout: float) -> DataFrame:
    """Return one row per flow and `_period` with its `n_packets` and the direction totals of its whole session.

    Packets with a null timestamp share a null period, whose totals are null.
    """
    # Traffic between two hosts named `NA` shares flows with packets that have a missing address.
    is_timed_pair = f"{IS_USABLE_PACKET} AND (ip_src != 'NA' OR ip_dst != 'NA')"
    period_dfs = (
        _pair_period_direction_totals(packets.filter(is_timed_pair), timeout),
        _period_direction_totals(
            sender_spans(packets.filter(f"NOT ({is_timed_pair})"), timeout), timeout
        ),
    )
    session_window = "OVER (PARTITION BY flow_id, session_no)"
    totals = {
        name: f"if(_period IS NULL, NULL, sum({name}) {session_window})"
        for name in _DIRECTION_TOTALS
    }
    columns = aliased_columns({"n_packets": "packets_fwd + packets_bwd", **totals})
    pair_periods, other_periods = (
        periods.select("flow_id", "_period", *columns) for periods in period_dfs
    )
    return pair_periods.union(other_periods)


def compare_timeouts(
    packets: DataFrame, timeouts: Sequence[int] = (30, 60, DEFAULT_TIMEOUT)
) -> DataFrame:
    """Return one row per idle timeout with the count, size and duration of the resulting sessions.

    Packets are never sorted: periods built for the shortest timeout contain no session boundary under any of the
    timeouts, so they are reused for all of them.
    """
    timeouts = sorted(set(timeouts))
    flow_window = "PARTITION BY flow_id ORDER BY first_us"
    running_window = f"{flow_window} ROWS UNBOUNDED PRECEDING"
    session_numbers = {
        f"session_{timeout}": f"count_if({starts_session('gap_us', timeout)}) OVER ({running_window})"
        for timeout in timeouts
    }
    periods = _aggregate_periods(packets.filter(IS_USABLE_PACKET), timeouts[0])
    sessionized = derive(
        derive(periods, {"gap_us": f"first_us - lag(last_us) OVER ({flow_window})"}),
        session_numbers,
    )
    stack_args = ", ".join(f"{timeout}, session_{timeout}" for timeout in timeouts)
    summary = (
        sessionized.selectExpr(
            "*", f"stack({len(timeouts)}, {stack_args}) AS (timeout_sec, session_no)"
        )
        .groupBy("flow_id", "timeout_sec", "session_no")
        .agg(
            *aliased_columns(
                {
                    "packets": "sum(packets)",
                    "duration_us": "max(last_us) - min(first_us)",
                }
            )
        )
        .groupBy("timeout_sec")
        .agg(
            *aliased_columns(
                {
                    "n_sessions": "count(1)",
                    "n_single": "count_if(packets = 1)",
                    "n_split_flows": "count_if(session_no = 2)",
                    "max_pkt_count": "max(packets)",
                    "mean_duration": micros_to_seconds("avg(duration_us)"),
                }
            )
        )
    )
    timeouts_df = local_frame(
        packets.sparkSession, [(timeout,) for timeout in timeouts], "timeout_sec int"
    )
    return timeouts_df.join(summary, "timeout_sec", "left").fillna(
        0, ["n_sessions", "n_single", "n_split_flows"]
    )
