"""Synthetic edge-case tables for tests: hot keys, heavy duplication, ties, boundary values and nulls."""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import build_netflow_datagram, build_netflow_record
from wiresift.frames import as_arrow_schema
from wiresift.operators.scaling import SCALER_SCHEMA
from wiresift.sources.tables import (
    FLOW_RECORDS_SCHEMA,
    NEW_FLOWS_SCHEMA,
    PACKETS_SCHEMA,
)

SEGMENTS_SCHEMA = (
    "source_file string, frame_no bigint, ts_us bigint, ip_src string, ip_dst string, src_port int, dst_port int,"
    " tcp_flags int, tcp_seq bigint, tcp_ack bigint, tcp_len int"
)
SCHEMAS = {
    "packets": PACKETS_SCHEMA,
    "tcp_segments": SEGMENTS_SCHEMA,
    "flow_records": FLOW_RECORDS_SCHEMA,
    "new_flows": NEW_FLOWS_SCHEMA,
    "saved_scalers": f"scaler_name string, {SCALER_SCHEMA}",
    "netflow_datagrams": "datagram_id bigint, exporter string, payload binary",
    "system_logs": "line_id bigint, line string",
}

_SOURCE_FILES = [
    "DDoS_a.pcap",
    "dos b.pcap",
    "normal_scan.pcap",
    "Benign_ü.pcap",
    "Keylog.cap",
    "Zone.pcap",
    "éxfil.pcap",
]
_HOSTS = ["10.0.0.1", "10.0.0.10", "10.0.0.2", "9.9.9.9", "", "NA"]
_MICROS_PER_SECOND = 1_000_000


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    table = pa.Table.from_pylist(rows, as_arrow_schema(SCHEMAS[name]))
    pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    flow_records = _generate_flow_records(rng)
    write_table(folder, "packets", _packets(rng))
    write_table(folder, "tcp_segments", _generate_segments(rng))
    write_table(folder, "flow_records", flow_records)
    write_table(folder, "new_flows", _generate_new_flows(rng))
    write_table(folder, "saved_scalers", _build_scaler_rows())
    write_table(folder, "netflow_datagrams", _generate_datagrams(rng))
    write_table(folder, "system_logs", _generate_log_lines(rng))


def _add_nulls_and_duplicates(
    rows: list[dict], key_columns: tuple[str, ...], rng: random.Random
) -> list[dict]:
    """Null out random non-key values, duplicate some rows, replicate the first row to create skew, and shuffle."""
    hot_row = rows[0]
    rows = [
        {
            k: v if k in key_columns or rng.random() > 0.03 else None
            for k, v in row.items()
        }
        for row in rows[1:]
    ]
    rows += rng.choices(rows, k=len(rows) // 10) + [hot_row] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _packets(rng: random.Random) -> list[dict]:
    rows = []

    def add_packet(
        ts_us: int | None,
        src: str | None,
        dst: str | None,
        sport: int,
        dport: int,
        proto: int = 6,
        **overrides,
    ):
        transport = {6: "tcp", 17: "udp"}.get(proto)
        rows.append(
            {
                "source_file": rng.choice(_SOURCE_FILES),
                "frame_no": len(rows) + 1,
                "ts_us": ts_us,
                "ip_src": src,
                "ip_dst": dst,
                **(
                    {f"{transport}_srcport": sport, f"{transport}_dstport": dport}
                    if transport
                    else {}
                ),
                "ip_proto": proto,
                "frame_len": rng.choice([60, 60, 61, 1500]),
                "ip_ttl": rng.choice([63, 64, 255]),
                "tcp_flags": rng.choice(
                    [
                        "0x0002",
                        "0X012",
                        " 18 ",
                        "",
                        "0x",
                        "1z",
                        "80000000",
                        "0x000000004",
                        None,
                    ]
                ),
                "tcp_window_size_value": rng.randrange(65536),
                "tcp_analysis_ack_rtt": rng.choice(
                    [None, rng.random(), math.nan, math.inf]
                ),
                "icmp_type": rng.choice([0, 3, 8]) if proto == 1 else None,
                "dns_qry_name": (
                    rng.choice([None, None, "", "a.example"]) if proto == 17 else None
                ),
                "http_request_method": rng.choice([None] * 9 + ["GET"]),
                "mqtt_msgtype": None,
                **overrides,
            }
        )

    # One long conversation that starts before the Unix epoch, with packet gaps at and around the timeout boundaries.
    current_ts_us = -3000 * _MICROS_PER_SECOND
    for _ in range(600):
        current_ts_us += rng.choice(
            [
                0,
                0,
                1,
                1000,
                1000,
                _MICROS_PER_SECOND,
                30 * _MICROS_PER_SECOND,
                60 * _MICROS_PER_SECOND,
                120 * _MICROS_PER_SECOND,
                120 * _MICROS_PER_SECOND + 1,
            ]
        )
        add_packet(
            current_ts_us,
            *rng.choice(
                [
                    (_HOSTS[0], _HOSTS[1], 49152, 1883),
                    (_HOSTS[1], _HOSTS[0], 1883, 49152),
                ]
            ),
        )
    for _ in range(150):
        add_packet(None, _HOSTS[0], _HOSTS[1], 49152, 1883)
        add_packet(
            rng.randrange(9000) * _MICROS_PER_SECOND,
            None,
            rng.choice([None, _HOSTS[2]]),
            0,
            0,
            proto=58,
        )
    for _ in range(900):
        ports = rng.choices([53, 1023, 1024, 49151], k=2)
        add_packet(
            rng.randrange(600) * 15 * _MICROS_PER_SECOND,
            *rng.choices(_HOSTS, k=2),
            *ports,
            rng.choice([1, 6, 17, 47]),
        )
    for minute in (50, 51, 52, 54):
        for port in range(rng.choice([22, 30])):
            add_packet(
                minute * 60 * _MICROS_PER_SECOND + port,
                "10.6.6.6",
                _HOSTS[2],
                40000,
                port,
                rng.choice([6, 17]),
            )
        for i in range(130):
            add_packet(
                (minute + 40) * 60 * _MICROS_PER_SECOND + i * 1000,
                f"10.7.0.{i % 12}",
                _HOSTS[3],
                7,
                80,
            )
    for i in range(30):
        add_packet(
            8000 * _MICROS_PER_SECOND + i * 999,
            _HOSTS[2],
            "203.0.113.7",
            50000,
            22,
            frame_len=64000,
        )
    return _add_nulls_and_duplicates(rows, ("source_file", "frame_no"), rng)


def _generate_segments(rng: random.Random) -> list[dict]:
    rows = []
    for frame_no in range(1, 900):
        endpoints = rng.choice([("a", "b", 1, 2), ("b", "a", 2, 1), ("a", "b", 2, 1)])
        seq_and_ack = [
            (2**32 - 20 + int(40 * rng.random() ** 3)) % 2**32 for _ in range(2)
        ]
        fields = (
            rng.choice(_SOURCE_FILES[:2]),
            frame_no,
            rng.randrange(10**6),
            *endpoints,
            rng.choice([2, 16, 17, 18, 24]),
        )
        rows.append(
            dict(
                zip(
                    as_arrow_schema(SEGMENTS_SCHEMA).names,
                    (*fields, *seq_and_ack, rng.choice([0, 0, 1, 5])),
                )
            )
        )
    return _add_nulls_and_duplicates(rows, ("source_file", "frame_no"), rng)


def _generate_flow_values(rng: random.Random, flow_id: int) -> list:
    start = (
        rng.choice([rng.uniform(-100, 900)] * 30 + [math.nan, math.inf])
        if flow_id
        else 5.0
    )
    duration = rng.choice(
        [
            0.0,
            0.003,
            1.0,
            60.0,
            -1.0,
            math.nan,
            *(rng.expovariate(0.1) for _ in range(9)),
        ]
    )
    duration = duration if flow_id else 2.5
    endpoints = [
        rng.choice(_HOSTS[:1] * 4 + _HOSTS + [f"10.1.0.{flow_id % 20}"]),
        rng.choice(_HOSTS),
    ]
    ports = [
        rng.randrange(-9, 4),
        rng.choice([80, 1023, 1024, 1883, 49151, 49152, rng.randrange(65536)]),
    ]
    volume = [
        rng.choice([1, 3, 4, rng.randrange(9000)]),
        rng.choice([60, 10**6, 10**6 + 1, rng.randrange(3 * 10**6)]),
    ]
    state = rng.choice(["CON", "RST", ""])
    return [
        flow_id,
        start,
        start + duration,
        duration,
        rng.choice(["tcp", "udp"]),
        *endpoints,
        *ports,
        *volume,
        state,
    ]


def _generate_flow_records(rng: random.Random) -> list[dict]:
    labels = [
        "Normal",
        "NORMAL",
        "Normal ",
        "DDoS",
        "dos",
        "Reconnaissance",
        "Theft",
        "NA",
        'a "b", c',
    ]
    rows = []
    for flow_id in range(700):
        counts = [rng.randrange(50) for _ in range(4)]
        rate = rng.choice([rng.uniform(0, 99), math.nan, -math.inf])
        extra_values = [
            rng.choice(labels),
            rng.choice(["x", "Y"]),
            *counts,
            rate,
            rng.choice([" hall 2, b", "Süd"]),
            3,
            None,
        ]
        rows.append(
            dict(
                zip(
                    as_arrow_schema(FLOW_RECORDS_SCHEMA).names,
                    _generate_flow_values(rng, flow_id) + extra_values,
                )
            )
        )
    return _add_nulls_and_duplicates(rows, ("pkseqid",), rng)


def _generate_new_flows(rng: random.Random) -> list[dict]:
    rows = []
    for flow_id in range(200):
        extra_values = [
            rng.randrange(99),
            rng.randrange(99),
            rng.choice([1.0, 13.0, math.nan]),
            rng.choice([3, 4]),
            20,
        ]
        rows.append(
            dict(
                zip(
                    as_arrow_schema(NEW_FLOWS_SCHEMA).names,
                    _generate_flow_values(rng, flow_id) + extra_values,
                )
            )
        )
    return _add_nulls_and_duplicates(rows, ("session_id",), rng)


def _generate_datagrams(rng: random.Random) -> list[dict]:
    def generate_record() -> bytes:
        endpoints = [
            (rng.choice([*_HOSTS[:4], "10.6.6.6"]), rng.choice([7, 80]))
            for _ in range(2)
        ]
        first_ms = rng.randrange(150) * 60_000 + rng.randrange(2)
        last_ms = (first_ms + rng.choice([0, 0, -1, 60_000, 900_000])) % 2**32
        return build_netflow_record(
            *endpoints, first_ms, last_ms, rng.randrange(9), rng.randrange(2**32)
        )

    payloads = [
        build_netflow_datagram(
            *(generate_record() for _ in range(1 + i % 7)), uptime_ms=10**6
        )
        for i in range(200)
    ]
    rows = [
        {"datagram_id": i, "exporter": rng.choice("rrs"), "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return _add_nulls_and_duplicates(rows, ("datagram_id", "exporter"), rng)


def _generate_log_lines(rng: random.Random) -> list[dict]:
    addresses = [_HOSTS[0]] * 4 + _HOSTS
    field_values_by_app = {
        "auth": {
            "action": ["login_ok", "login_failed", "logout"],
            "user": ["ann", "ann", "Ann", ""],
            "src": addresses,
        },
        "firewall": {
            **dict.fromkeys(["src", "dst"], addresses),
            **dict.fromkeys(["sport", "dport"], [80, "-", 10**11]),
            "proto": ["tcp", "TCP", "6", ""],
            "duration_ms": [0, 1, 60_000, 900_000, "7.0"],
            "bytes": [60, 10**11, ""],
        },
    }
    rows = []
    for line_id in range(1500):
        timestamp, app = datetime.fromtimestamp(
            60 * rng.randrange(-20, 130), UTC
        ), rng.choice(list(field_values_by_app))
        message = " ".join(
            f"{key}={rng.choice(values)}"
            for key, values in field_values_by_app[app].items()
        )
        header = f"<38>1 {timestamp.isoformat()} {rng.choice('ggh')} {app} - - -"
        rows.append({"line_id": line_id, "line": f"{header} {message}"})
    return _add_nulls_and_duplicates(rows, ("line_id",), rng)


def _build_scaler_rows() -> list[dict]:
    entries = [
        ("it's one", "min-max", "duration", 0.0, 60.0, None, None, False),
        ("it's one", "z-score", "rate", None, None, 4.0, 3.0, False),
        ("it's one", "min-max", "export_version", 3.0, 3.0, None, None, False),
        ("it's one", "min-max", "session_id", 0.0, 9.0, None, None, False),
        ("it's one", "min-max", "flow_start", 0.0, 9.0, None, None, False),
        ("it's one", "min-max", "src_ip", 0.0, 9.0, None, None, False),
        ("it's one", "min-max", "SPKTS", 0.0, 9.0, None, None, False),
        ("two", "z-score", "vlan", None, None, 20.0, 0.0, False),
        ("two", "z-score", "dpkts", None, None, None, 2.0, False),
        ("two", "z-score", "spkts", None, None, math.nan, 2.0, False),
        ("two", "robust", "pkt_count", 0.0, 9.0, 1.0, 2.0, False),
        ("unusable", "min-max", "byte_count", 0.0, 9.0, None, None, True),
    ]
    return [
        dict(zip(as_arrow_schema(SCHEMAS["saved_scalers"]).names, entry))
        for entry in entries
    ]
