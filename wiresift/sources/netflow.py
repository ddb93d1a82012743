"""Decode NetFlow version 5 export datagrams with Spark's binary functions."""

from pyspark.sql import DataFrame

from wiresift.frames import aliased_columns
from wiresift.functions.network import wrapped_difference

_HEADER_BYTES = 24
_RECORD_BYTES = 48
_MAX_RECORDS = 30
# Byte offset and width of each header and record field that is decoded.
_HEADER_LAYOUT = {
    "version": (0, 2),
    "count": (2, 2),
    "uptime_ms": (4, 4),
    "seconds": (8, 4),
    "nanos": (12, 4),
    "sampling": (22, 2),
}
_RECORD_LAYOUT = {
    "packets": (16, 4),
    "octets": (20, 4),
    "first_ms": (24, 4),
    "last_ms": (28, 4),
    "src_port": (32, 2),
    "dst_port": (34, 2),
    "tcp_flags": (37, 1),
    "proto": (38, 1),
}


def _unsigned_int_expr(column: str, offset: int, width: int) -> str:
    return f"bigint(conv(hex(substr({column}, {offset + 1}, {width})), 16, 10))"


def _ipv4_address_expr(offset: int) -> str:
    octets = (
        f"conv(hex(substr(record, {offset + index}, 1)), 16, 10)"
        for index in (1, 2, 3, 4)
    )
    return f"concat_ws('.', {', '.join(octets)})"


def _epoch_micros_expr(uptime_ms: str) -> str:
    """Convert a record's device uptime, which wraps after 49 days, to epoch microseconds using the header timestamp."""
    return f"seconds * 1000000 + nanos DIV 1000 - {wrapped_difference('uptime_ms', uptime_ms)} * 1000"


def decode_netflow(datagrams: DataFrame) -> DataFrame:
    """Decode a DataFrame of `datagram_id`, `exporter` and raw `payload` into one row per flow record.

    Counts are multiplied by the exporter's sampling interval. Payloads are deduplicated per exporter, keeping the
    lowest ID. Datagrams of another version, or whose length does not match their record count, are skipped.
    """
    version, count = (
        _unsigned_int_expr("payload", *_HEADER_LAYOUT[name])
        for name in ("version", "count")
    )
    has_valid_length = f"length(payload) = {_HEADER_BYTES} + {_RECORD_BYTES} * {count}"
    record_expr = (
        f"substr(payload, {_HEADER_BYTES + 1} + no * {_RECORD_BYTES}, {_RECORD_BYTES})"
    )
    sampling_interval = "greatest(sampling & 16383, 1)"
    return (
        datagrams.filter(
            f"{version} = 5 AND {count} BETWEEN 1 AND {_MAX_RECORDS} AND {has_valid_length}"
        )
        .groupBy("exporter", "payload")
        .agg(*aliased_columns({"datagram_id": "min(datagram_id)"}))
        .select(
            "*",
            *aliased_columns(
                {
                    name: _unsigned_int_expr("payload", *layout)
                    for name, layout in _HEADER_LAYOUT.items()
                }
            ),
        )
        .selectExpr(
            "*",
            f"posexplode(transform(sequence(0, int(count) - 1), no -> {record_expr})) AS (index, record)",
        )
        .select(
            "*",
            *aliased_columns(
                {
                    name: _unsigned_int_expr("record", *layout)
                    for name, layout in _RECORD_LAYOUT.items()
                }
            ),
        )
        .selectExpr(
            "datagram_id",
            "index + 1 AS record_no",
            "exporter",
            f"{_ipv4_address_expr(0)} AS src_ip",
            f"{_ipv4_address_expr(4)} AS dst_ip",
            *(
                f"int({name}) AS {name}"
                for name in ("src_port", "dst_port", "proto", "tcp_flags")
            ),
            f"{_epoch_micros_expr('first_ms')} AS start_us",
            f"{_epoch_micros_expr('last_ms')} AS end_us",
            f"packets * {sampling_interval} AS pkt_count",
            f"octets * {sampling_interval} AS byte_count",
        )
    )
