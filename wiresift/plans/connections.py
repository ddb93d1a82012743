"""Jobs that normalize traffic from all source types into a connection table with a common schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import conform_to_schema, derive, aliased_columns
from wiresift.functions.sql import micros_to_seconds, sum_or_zero
from wiresift.operators.flows import valid_flows
from wiresift.operators.incidents import corroborate_episodes
from wiresift.operators.intervals import with_run_start
from wiresift.operators.logins import attribute_traffic
from wiresift.operators.spans import DEFAULT_TIMEOUT, period_index, timeout_micros
from wiresift.sinks.datasets import write_parquet
from wiresift.sources.netflow import decode_netflow
from wiresift.sources.system_logs import (
    IS_FIREWALL_EVENT,
    IS_USER_ACTION,
    extract_firewall_traffic,
    extract_login_attempts,
    extract_logouts,
    parse_system_log,
)
from wiresift.storage import materialize

CONNECTION_SCHEMA = (
    "origin string, connection_id string, src_ip string, dst_ip string, flow_start double, duration double,"
    " pkt_count bigint, byte_count bigint"
)
# A unidirectional flow report from one device, identified by its message number and record number.
_REPORT_SCHEMA = (
    "origin string, device string, message_no bigint, record_no int, src_ip string, dst_ip string, src_port bigint,"
    " dst_port bigint, proto string, start_us bigint, end_us bigint, pkt_count bigint, byte_count bigint"
)
_UNORDERED_ENDPOINTS = {
    f"{func}_{field}": f"{func}(src_{field}, dst_{field})"
    for field in ("ip", "port")
    for func in ("least", "greatest")
}


def write_connections(sources: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Union the valid flows or sessions of each origin and write one table, without deduplicating across origins."""
    tagged_dfs = (
        valid_flows(flows).withColumns(
            {"origin": F.lit(origin), "connection_id": F.col("session_id")}
        )
        for origin, flows in sources.items()
    )
    return write_parquet(
        reduce(
            DataFrame.union,
            (conform_to_schema(flows, CONNECTION_SCHEMA) for flows in tagged_dfs),
        ),
        location,
    )


def stitch_flow_reports(
    reports: DataFrame, timeout: float = DEFAULT_TIMEOUT
) -> DataFrame:
    """Merge each device's flow reports into connections, which end after `timeout` seconds of inactivity.

    Routers report each direction separately and split long connections across reports; firewalls may log every packet.
    A connection takes its direction and `connection_id` from its first report. Reports that are missing an address or
    end before they start are dropped. Reports that start in the same period are pre-aggregated before the shuffle,
    which reduces a flood to one row per period.
    """
    flow_key = ["origin", "device", "proto", *_UNORDERED_ENDPOINTS]
    valid_reports = reports.filter(
        "src_ip IS NOT NULL AND dst_ip IS NOT NULL AND start_us <= end_us"
    )
    key_exprs = {
        "first": "struct(start_us, message_no, record_no, src_ip, dst_ip)",
        **_UNORDERED_ENDPOINTS,
    }
    agg_exprs = {
        "first": "min(first)",
        "start_us": "min(start_us)",
        "end_us": "max(end_us)",
    }
    agg_exprs |= {name: sum_or_zero(name) for name in ("pkt_count", "byte_count")}
    periods = (
        derive(valid_reports, key_exprs)
        .groupBy(*flow_key, F.expr(period_index("start_us", timeout)))
        .agg(*aliased_columns(agg_exprs))
    )
    runs = with_run_start(
        periods, flow_key, "start_us", "end_us", timeout_micros(timeout)
    )
    connection_id = "concat_ws('_', string(first.message_no), string(first.record_no)) AS connection_id"
    connections = runs.groupBy(*flow_key, "run_start").agg(*aliased_columns(agg_exprs))
    return connections.selectExpr(
        "origin", connection_id, "first.src_ip", "first.dst_ip", *list(agg_exprs)[1:]
    )


def device_connections(
    netflow_datagrams: DataFrame, log_events: DataFrame
) -> DataFrame:
    """Build per-device connections with microsecond timestamps from raw NetFlow exports and parsed system logs."""
    netflow_exprs = {
        "origin": "'netflow'",
        "device": "exporter",
        "message_no": "datagram_id",
    }
    firewall_exprs = {"origin": "'syslog'", "device": "host", "message_no": "line_id"}
    sources = derive(decode_netflow(netflow_datagrams), netflow_exprs), derive(
        extract_firewall_traffic(log_events), firewall_exprs
    )
    return stitch_flow_reports(
        reduce(
            DataFrame.union,
            (conform_to_schema(reports, _REPORT_SCHEMA) for reports in sources),
        )
    )


def ingest_device_records(
    netflow_datagrams: DataFrame, log_lines: DataFrame, location: str
) -> DataFrame:
    """Extract connections from raw NetFlow exports and system logs, and write them to Parquet."""
    connections = device_connections(netflow_datagrams, parse_system_log(log_lines))
    time_exprs = {
        "flow_start": micros_to_seconds("start_us"),
        "duration": micros_to_seconds("end_us - start_us"),
    }
    return write_parquet(
        conform_to_schema(derive(connections, time_exprs), CONNECTION_SCHEMA), location
    )


def attribute_device_traffic(
    netflow_datagrams: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Attribute each connection to the user who was logged in from its source address at its start time."""
    events = _materialize_log_events(log_lines)
    return attribute_traffic(
        device_connections(netflow_datagrams, events),
        extract_login_attempts(events),
        extract_logouts(events),
    )


def corroborate_with_devices(
    episodes: DataFrame, netflow_datagrams: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Correlate each attack episode with router, firewall and login records."""
    events = _materialize_log_events(log_lines)
    return corroborate_episodes(
        episodes,
        device_connections(netflow_datagrams, events),
        extract_login_attempts(events),
    )


def _materialize_log_events(log_lines: DataFrame) -> DataFrame:
    """Parse and materialize firewall and user events, so that parsing, the most expensive step, runs only once."""
    return materialize(
        parse_system_log(log_lines).filter(f"{IS_FIREWALL_EVENT} OR {IS_USER_ACTION}"),
        "events",
    )
