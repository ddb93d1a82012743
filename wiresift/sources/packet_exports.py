"""Read packet fields exported as CSV by a protocol decoder, one line per frame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.errors import require_columns
from wiresift.frames import derive, aliased_columns
from wiresift.functions.parsing import (
    parse_double,
    parse_epoch_micros,
    parse_hex,
    parse_integer,
    parse_port,
)
from wiresift.operators.packets import standardize_names, coalesce_ports
from wiresift.sources.csv_files import CsvFiles
from wiresift.sources.files import BASE_NAME_EXPR, FileSet

# Maps each decoder field to its numeric parser, or to None if it stays a string.
DECODER_FIELD_PARSERS = {
    "frame.time_epoch": parse_epoch_micros,
    "ip.src": None,
    "ip.dst": None,
    "tcp.srcport": parse_port,
    "tcp.dstport": parse_port,
    "udp.srcport": parse_port,
    "udp.dstport": parse_port,
    "ip.proto": parse_integer,
    "frame.len": parse_integer,
    "ip.ttl": parse_integer,
    "tcp.flags": parse_hex,
    "tcp.window_size_value": parse_integer,
    "tcp.analysis.ack_rtt": parse_double,
    "icmp.type": parse_integer,
    "dns.qry.name": None,
    "http.request.method": None,
    "mqtt.msgtype": parse_integer,
}
_PORT_FIELDS = tuple(field for field in DECODER_FIELD_PARSERS if field.endswith("port"))
_FLOW_KEY_FIELDS = ("ip.src", "ip.dst", "ip.proto", *_PORT_FIELDS)
_PARSE_EXPRS = {
    field.replace(".", "_"): parse(field.replace(".", "_"))
    for field, parse in DECODER_FIELD_PARSERS.items()
    if parse
}

_TYPED_COLUMNS = """
    file_path frame_no source_file ts_us ip_src ip_dst src_port dst_port ip_proto frame_len ip_ttl tcp_flags
    tcp_window_size_value tcp_analysis_ack_rtt icmp_type dns_qry_name http_request_method mqtt_msgtype
""".split()


def find_packet_exports(spark: SparkSession, location: str) -> CsvFiles:
    """Find the `.csv` files under a directory tree or glob pattern."""
    return CsvFiles(FileSet.find(spark, location, (".csv",)))


def require_flow_key_fields(exports: CsvFiles) -> None:
    """Raise an error listing any flow key fields missing from every file. Ports may come from either TCP or UDP."""
    port_labels = {
        field: f"tcp.{field[4:]} or udp.{field[4:]}" for field in _PORT_FIELDS
    }
    required = dict.fromkeys(
        port_labels.get(field, field) for field in _FLOW_KEY_FIELDS
    )
    present = exports.last_positions(_FLOW_KEY_FIELDS)
    require_columns(
        (port_labels.get(field, field) for field in present), required, "The flow key"
    )


def read_packet_text(exports: CsvFiles) -> DataFrame:
    """Read one row per data line, with its file, its `frame_no` within that file and the raw decoder fields."""
    lines = standardize_names(exports.read(list(DECODER_FIELD_PARSERS), numbered=True))
    fields = lines.columns[2:]
    return lines.withColumnsRenamed(
        {"_file_path": "file_path", "_line_no": "frame_no"}
    ).selectExpr("file_path", "frame_no", f"{BASE_NAME_EXPR} AS source_file", *fields)


def parse_packet_text(raw_df: DataFrame) -> DataFrame:
    """Parse raw fields into exact timestamps, coalesced ports, numbers and flag masks. Invalid values become null."""
    return (
        coalesce_ports(derive(raw_df, _PARSE_EXPRS))
        .withColumnRenamed("frame_time_epoch", "ts_us")
        .selectExpr(*_TYPED_COLUMNS)
    )


def read_packet_exports(exports: CsvFiles) -> DataFrame:
    return parse_packet_text(read_packet_text(exports))


def audit_packet_exports(exports: CsvFiles) -> DataFrame:
    """Report each file's missing flow key fields and its counts of packets, unparseable values and unusable packets."""
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in _PARSE_EXPRS)
    count_exprs = {
        "n_packets": "count(1)",
        "n_bad_values": f"sum(n_written - ({non_null_count}))",
        "n_unusable": "count_if(frame_time_epoch IS NULL OR ip_src IS NULL OR ip_dst IS NULL)",
    }
    parsed_df = derive(
        derive(read_packet_text(exports), {"n_written": non_null_count}), _PARSE_EXPRS
    )
    return (
        exports.headers.withColumn(
            "missing_fields", F.array_except(F.lit(sorted(_FLOW_KEY_FIELDS)), "header")
        )
        .join(
            parsed_df.groupBy("file_path").agg(*aliased_columns(count_exprs)),
            "file_path",
            "left",
        )
        .fillna(0, list(count_exprs))
        .select(
            "file_path", "n_packets", "missing_fields", "n_bad_values", "n_unusable"
        )
    )
