"""Builders for small test inputs. All network traffic is synthetic."""

import socket
import struct
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wiresift.frames import as_schema, local_frame
from wiresift.operators.packets import standardize_packets
from wiresift.sources.tables import PACKETS_SCHEMA


def make_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing columns with null."""
    column_names = as_schema(schema).names
    return local_frame(
        spark, [[row.get(name) for name in column_names] for row in rows], schema
    )


def make_packet_row(
    seconds: float | None, source: str, target: str, **fields: object
) -> dict:
    """Create a row for a TCP packet between two `address:port` endpoints."""
    (ip_src, src_port), (ip_dst, dst_port) = source.split(":"), target.split(":")
    endpoints = {
        "ip_src": ip_src,
        "ip_dst": ip_dst,
        "tcp_srcport": int(src_port),
        "tcp_dstport": int(dst_port),
    }
    return (
        {
            "ts_us": None if seconds is None else round(seconds * 1e6),
            "ip_proto": 6,
            "frame_len": 60,
        }
        | endpoints
        | fields
    )


def make_decoded_packets_df(
    spark: SparkSession, rows: Sequence[Mapping], source_file: str = "normal.pcap"
) -> DataFrame:
    numbered_rows = (
        {"source_file": source_file, "frame_no": frame_no, **row}
        for frame_no, row in enumerate(rows, start=1)
    )
    return make_df(spark, PACKETS_SCHEMA, numbered_rows)


def make_standardized_packets_df(
    spark: SparkSession, rows: Sequence[Mapping], source_file: str = "normal.pcap"
) -> DataFrame:
    return standardize_packets(make_decoded_packets_df(spark, rows, source_file))


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_sample_files(data_dir: str, table: str) -> dict[str, bytes]:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["file_path"], columns["file_bytes"]))


def is_input_file(path: str, suffixes: tuple[str, ...]) -> bool:
    return path.endswith(suffixes) and "/." not in f"/{path}"


def build_tcp_segment(
    src_port: int,
    dst_port: int,
    payload: bytes = b"",
    seq: int = 1,
    ack: int = 0,
    flags: int = 0x18,
) -> bytes:
    return (
        struct.pack(
            ">HHIIHHHH",
            src_port,
            dst_port,
            seq % 2**32,
            ack,
            0x5000 | flags,
            4096,
            0,
            0,
        )
        + payload
    )


def build_udp_datagram(src_port: int, dst_port: int, payload: bytes = b"") -> bytes:
    return struct.pack(">4H", src_port, dst_port, 8 + len(payload), 0) + payload


def build_dns_query(name: str) -> bytes:
    labels = b"".join(
        bytes([len(label)]) + label for label in name.encode().split(b".") if label
    )
    return struct.pack(">6H", 7, 0, 1, 0, 0, 0) + labels + b"\0\0\1\0\1"


def build_ip_frame(
    body: bytes,
    protocol: int = 6,
    src: str = "10.0.0.1",
    dst: str = "10.0.0.2",
    fragment: int = 0,
    options: bytes = b"",
    vlans: Sequence[int] = (),
) -> bytes:
    header_len = 20 + len(options)
    header = struct.pack(
        ">BBHHHBBH",
        0x40 | header_len // 4,
        0,
        header_len + len(body),
        77,
        fragment,
        64,
        protocol,
        0,
    )
    vlan_tags = b"".join(struct.pack(">HH", tag, 5) for tag in vlans)
    return (
        bytes(12)
        + vlan_tags
        + b"\x08\x00"
        + header
        + socket.inet_aton(src)
        + socket.inet_aton(dst)
        + options
        + body
    )


def build_pcap(
    frames: Iterable[bytes],
    byte_order: str = "<",
    nanos: bool = False,
    link: int = 1,
    snap: int = 65535,
) -> bytes:
    """Build a classic pcap file in which frame i (zero-based) has a timestamp of 1000 + i + 0.25 seconds."""
    parts = [
        struct.pack(
            f"{byte_order}IHHiIII",
            0xA1B23C4D if nanos else 0xA1B2C3D4,
            2,
            4,
            0,
            0,
            snap,
            link,
        )
    ]
    for i, frame in enumerate(frames):
        ticks = 250_000_999 if nanos else 250_000
        parts += [
            struct.pack(
                f"{byte_order}4I", 1000 + i, ticks, len(frame[:snap]), len(frame)
            ),
            frame[:snap],
        ]
    return b"".join(parts)


def build_pcapng_block(block_type: int, body: bytes, byte_order: str = "<") -> bytes:
    body += bytes(-len(body) % 4)
    return (
        struct.pack(f"{byte_order}II", block_type, len(body) + 12)
        + body
        + struct.pack(f"{byte_order}I", len(body) + 12)
    )


def build_section_header_block(byte_order: str = "<") -> bytes:
    return build_pcapng_block(
        0x0A0D0D0A, struct.pack(f"{byte_order}IHHq", 0x1A2B3C4D, 1, 0, -1), byte_order
    )


def build_interface_block(
    byte_order: str = "<", link: int = 1, resolution: int = 6, offset: int = 0
) -> bytes:
    return build_pcapng_block(
        1,
        struct.pack(
            f"{byte_order}HHI HHB3x HHq I",
            link,
            0,
            0,
            9,
            1,
            resolution,
            14,
            8,
            offset,
            0,
        ),
        byte_order,
    )


def build_enhanced_packet_block(
    frame: bytes, ticks: int, byte_order: str = "<", interface_no: int = 0
) -> bytes:
    header = struct.pack(
        f"{byte_order}5I",
        interface_no,
        ticks >> 32,
        ticks % 2**32,
        len(frame),
        len(frame),
    )
    return build_pcapng_block(6, header + frame, byte_order)


def build_netflow_record(
    source: tuple, target: tuple, first_ms: int, last_ms: int, packets: int, octets: int
) -> bytes:
    """Build a NetFlow record for TCP traffic between two (address, port) endpoints."""
    addresses = socket.inet_aton(source[0]) + socket.inet_aton(target[0])
    return addresses + struct.pack(
        ">8x4I2H2xB9x", packets, octets, first_ms, last_ms, source[1], target[1], 6
    )


def build_netflow_datagram(
    *records: bytes, uptime_ms: int = 900_000, sampling: int = 0, version: int = 5
) -> bytes:
    """Build a NetFlow datagram with an export timestamp of 1000.0005 seconds."""
    return struct.pack(
        ">2H3I6xH", version, len(records), uptime_ms, 1000, 500_000, sampling
    ) + b"".join(records)
