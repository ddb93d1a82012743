"""Naive row-by-row reference implementations of the file readers, used as test oracles."""

import csv
import gzip
import math
import re
import socket
import struct
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from fractions import Fraction


def number(text: str | None) -> Fraction | None:
    is_valid = text and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return Fraction(text) if is_valid else None


def null_on_overflow(value: int | None, bits: int) -> int | None:
    return (
        value
        if value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def integer(text: str | None, bits: int = 32) -> int | None:
    return (
        None
        if number(text) is None
        else null_on_overflow(math.trunc(number(text)), bits)
    )


def double(text: str | None) -> float | None:
    return (
        float(text) if number(text) is not None and math.isfinite(float(text)) else None
    )


def micros(text: str | None) -> int | None:
    return (
        None
        if number(text) is None
        else null_on_overflow(math.floor(number(text) * 10**6), 64)
    )


def hexadecimal(text: str | None) -> int | None:
    return (
        null_on_overflow(int(text, 16), 32)
        if text and re.fullmatch(r" *(0[xX])?[0-9a-fA-F]+ *", text)
        else None
    )


def port(text: str | None) -> int | None:
    return (
        hexadecimal(text)
        if text and text.strip(" ").lower().startswith("0x")
        else integer(text)
    )


def parse_csv_records(content: bytes) -> tuple[list[str], list[dict]]:
    """Return the header and records of a CSV file, omitting missing values from each record."""
    text = (
        gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    ).decode()
    header, *rows = [
        next(csv.reader([line])) for line in re.split(r"\r?\n", text) if line
    ] or [[]]
    return header, [
        {k: v for k, v in zip(header, row) if v not in ("", "NA")} for row in rows
    ]


def parse_netflow_records(payload: bytes) -> Iterator[tuple]:
    version, count, uptime, seconds, nanos, sampling = struct.unpack_from(
        ">2H3I6xH", payload.ljust(24)
    )
    if version == 5 and 1 <= count <= 30 and len(payload) == 24 + 48 * count:
        for (
            src,
            dst,
            packets,
            octets,
            *times,
            src_port,
            dst_port,
            flags,
            protocol,
        ) in struct.iter_unpack(">4s4s8x4I2Hx2B9x", payload[24:]):
            ages_ms = (
                int.from_bytes(((uptime - time) % 2**32).to_bytes(4), signed=True)
                for time in times
            )
            start, end = (
                seconds * 10**6 + nanos // 1000 - age_ms * 1000 for age_ms in ages_ms
            )
            totals = (
                counter * (sampling % 2**14 or 1) for counter in (packets, octets)
            )
            yield socket.inet_ntoa(src), socket.inet_ntoa(
                dst
            ), src_port, dst_port, protocol, flags, start, end, *totals


def parse_log_event(line: str) -> tuple | None:
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:[0-5]\d)"
    )
    match = re.fullmatch(
        rf"(?as)<(\d{{1,3}})>1 ({timestamp_pattern}) ([^ ]+) ([^ ]+) [^ ]+ [^ ]+ - (.*)",
        line.rstrip("\r\n"),
    )
    try:
        timestamp = datetime.fromisoformat(
            match[2] if match and int(match[1]) <= 191 else ""
        )
    except ValueError:
        return None
    tokens, in_quotes = [""], False
    for character in match[5]:
        if character == '"':
            in_quotes = not in_quotes
        elif character == " " and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += character
    fields = dict(token.split("=", 1) for token in reversed(tokens) if "=" in token)
    string_values = [
        *(fields.get(key) for key in ("action", "user", "src", "dst")),
        fields.get("proto", "").lower(),
    ]
    int_matches = (
        re.fullmatch("[0-9]{1,12}", fields.get(key, ""))
        for key in "sport dport duration_ms pkts bytes".split()
    )
    ts_us = (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    event = (
        ts_us,
        match[3],
        match[4],
        *(text or None for text in string_values),
        *(m and int(m[0]) for m in int_matches),
    )
    return event if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


def parse_capture_frames(content: bytes) -> Iterator[tuple[int | None, int, bytes]]:
    """Yield the timestamp, length and bytes of each frame. Assumes a well-formed or truncated Ethernet capture."""
    if content[:4] == b"\x0a\x0d\x0d\x0a":
        yield from _parse_pcapng_frames(content)
    elif sorted(content[:4]) in (
        sorted(b"\xa1\xb2\xc3\xd4"),
        sorted(b"\xa1\xb2\x3c\x4d"),
    ):
        byte_order = ">" if content[0] == 0xA1 else "<"
        remaining = content[24:]
        while len(remaining) >= 16:
            seconds, ticks, captured_len, original_len = struct.unpack(
                f"{byte_order}4I", remaining[:16]
            )
            if len(remaining) < 16 + captured_len:
                return
            yield seconds * 10**6 + (
                ticks // 1000 if 0x4D in content[:4] else ticks
            ), original_len, remaining[16 : 16 + captured_len]
            remaining = remaining[16 + captured_len :]


def _parse_pcapng_frames(remaining: bytes) -> Iterator[tuple[int | None, int, bytes]]:
    byte_order, ts_resolutions = "<", []
    while len(remaining) >= 12:
        if remaining[:4] == b"\x0a\x0d\x0d\x0a":
            byte_order = ">" if remaining[8] == 0x1A else "<"
            ts_resolutions = []
        block_type, block_len = struct.unpack(f"{byte_order}II", remaining[:8])
        if block_len > len(remaining):
            return
        body = remaining[8 : block_len - 4]
        remaining = remaining[block_len:]
        if block_type == 1:
            _, option_header, option_data = body[8:].partition(
                struct.pack(f"{byte_order}HH", 9, 1)
            )
            ts_resolutions.append(option_data[0] if option_header else 6)
        elif block_type == 3:
            yield None, struct.unpack(f"{byte_order}I", body[:4])[0], body[4:]
        elif block_type == 6:
            interface_id, ts_high, ts_low, captured_len, original_len = struct.unpack(
                f"{byte_order}5I", body[:20]
            )
            yield (ts_high * 2**32 + ts_low) * 10**6 // 10 ** ts_resolutions[
                interface_id
            ], original_len, body[20 : 20 + captured_len]


def parse_frame_fields(frame: bytes) -> dict:
    remaining = frame[12:]
    while remaining[:2] in (b"\x81\x00", b"\x88\xa8"):
        remaining = remaining[4:]
    if remaining[:2] != b"\x08\x00" or len(remaining) < 22:
        return {}
    version_ihl, _, total_len, _, fragment, ttl, protocol, _, src, dst = struct.unpack(
        ">BBHHHBBH4s4s", remaining[2:22]
    )
    fields = {
        "ip_src": socket.inet_ntoa(src),
        "ip_dst": socket.inet_ntoa(dst),
        "ip_proto": protocol,
        "ip_ttl": ttl,
    }
    body = (
        b""
        if fragment % 0x2000
        else remaining[2 + version_ihl % 16 * 4 : 2 + total_len]
    )
    if protocol == 1 and len(body) >= 8:
        fields["icmp_type"] = body[0]
    if protocol == 17 and len(body) >= 8:
        ports = fields["src_port"], fields["dst_port"] = struct.unpack(">HH", body[:4])
        if 53 in ports:
            fields["dns_qry_name"] = _parse_dns_query_name(body[8:])
    if protocol == 6 and len(body) >= 20:
        *ports, seq, ack, offset_flags, window = struct.unpack(">HHIIHH", body[:16])
        payload = body[offset_flags // 4096 * 4 :]
        method = re.match(
            rb"(GET|POST|PUT|HEAD|DELETE|OPTIONS|PATCH|CONNECT|TRACE) ", payload
        )
        fields |= {
            "src_port": ports[0],
            "dst_port": ports[1],
            "tcp_seq": seq,
            "tcp_ack": ack,
            "tcp_flags": offset_flags % 4096,
        }
        fields |= {
            "tcp_window_size_value": window,
            "tcp_len": total_len - version_ihl % 16 * 4 - offset_flags // 4096 * 4,
        }
        fields["http_request_method"] = method and method[1].decode()
        fields["mqtt_msgtype"] = (
            1883 in ports and len(payload) > 1 and payload[0] // 16
        ) or None
    return fields


def _parse_dns_query_name(message: bytes) -> str | None:
    remaining, labels = message[12:], []
    while remaining and 0 < remaining[0] < 64:
        labels.append(remaining[1 : 1 + remaining[0]].decode("latin-1"))
        remaining = remaining[1 + remaining[0] :]
    name = ".".join(labels)
    return (
        name
        if any(message[4:6]) and remaining[:1] == b"\0" and name and name.isascii()
        else None
    )
