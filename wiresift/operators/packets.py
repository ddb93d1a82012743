"""Normalize packet sources to a standard schema and aggregate packets into flows."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from wiresift.errors import require_columns
from wiresift.frames import derive, aliased_columns, nullify_non_finite
from wiresift.functions.network import TCP, flow_key
from wiresift.functions.parsing import parse_tcp_flags

FLOW_KEY_COLUMNS = ("ip_src", "ip_dst", "src_port", "dst_port", "ip_proto")
FLOW_ID = flow_key(*FLOW_KEY_COLUMNS)

# Fields that a packet source may omit; missing ones are added as null columns.
OPTIONAL_FIELDS = {
    "source_file": "string",
    "frame_no": "bigint",
    "ts_us": "bigint",
    "frame_len": "int",
    "ip_ttl": "int",
    "tcp_flags": "int",
    "tcp_window_size_value": "int",
    "tcp_analysis_ack_rtt": "double",
    "icmp_type": "int",
    "dns_qry_name": "string",
    "http_request_method": "string",
    "mqtt_msgtype": "int",
}

# Predicates for packets that have both IP addresses, and for those that also have a timestamp.
HAS_ADDRESSES = "ip_src IS NOT NULL AND ip_dst IS NOT NULL"
IS_USABLE_PACKET = f"ts_us IS NOT NULL AND {HAS_ADDRESSES}"


def standardize_names(df: DataFrame) -> DataFrame:
    """Replace the dots in a decoder's field names, such as `ip.src`, with underscores."""
    return df.toDF(*(name.replace(".", "_") for name in df.columns))


def coalesce_ports(packets: DataFrame) -> DataFrame:
    """Add `src_port` and `dst_port` from the TCP port, falling back to the UDP port when it is null."""
    existing_cols = set(packets.columns)
    port_exprs = {}
    for side in ("src", "dst"):
        port_cols = [
            name
            for name in (f"tcp_{side}port", f"udp_{side}port")
            if name in existing_cols
        ]
        if port_cols and f"{side}_port" not in existing_cols:
            port_exprs[f"{side}_port"] = f"coalesce({', '.join(port_cols)})"
    return derive(packets, port_exprs)


def standardize_packets(decoded_df: DataFrame) -> DataFrame:
    """Normalize typed decoder output to the standard schema: one pair of ports, numeric flags, and a `flow_id`.

    Supports streaming DataFrames. Raises an error listing any missing flow key columns.
    """
    packets = coalesce_ports(nullify_non_finite(standardize_names(decoded_df)))
    existing_cols = set(packets.columns)
    require_columns(existing_cols, FLOW_KEY_COLUMNS, "The flow key")
    exprs = {
        name: f"CAST(NULL AS {sql_type})"
        for name, sql_type in OPTIONAL_FIELDS.items()
        if name not in existing_cols
    }
    if "tcp_flags" in existing_cols and isinstance(
        packets.schema["tcp_flags"].dataType, StringType
    ):
        exprs["tcp_flags"] = parse_tcp_flags("tcp_flags")
    if "tcp_dstport" not in existing_cols:
        exprs["tcp_dstport"] = f"if(ip_proto = {TCP}, dst_port, NULL)"
    return derive(packets, {**exprs, "flow_id": FLOW_ID})


def packet_order(packets: DataFrame) -> tuple[str, ...]:
    """Return the sort columns: timestamp, file, frame number. Prefers the full path, as base names are not unique."""
    return (
        "ts_us",
        "file_path" if "file_path" in packets.columns else "source_file",
        "frame_no",
    )


def summarize_flows(packets: DataFrame) -> DataFrame:
    """Return one row per flow with its packet count, capture file count, and first and last timestamps."""
    return packets.groupBy("flow_id").agg(
        *aliased_columns(
            {
                "pkt_count": "count(1)",
                "n_files": "count(DISTINCT source_file)",
                "first_us": "min(ts_us)",
                "last_us": "max(ts_us)",
            }
        )
    )
