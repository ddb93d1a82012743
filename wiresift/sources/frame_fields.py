"""Vectorized NumPy decoding of header and application fields for a batch of Ethernet frames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiresift.functions.network import ICMP, TCP, UDP

# EtherTypes of IPv4 and of the VLAN tags.
_ETHERTYPE_IPV4 = 0x0800
_VLAN_ETHERTYPES = (0x8100, 0x88A8, 0x9100)

DNS_PORT, MQTT_PORT = 53, 1883
HTTP_METHODS = (
    "GET",
    "POST",
    "PUT",
    "HEAD",
    "DELETE",
    "OPTIONS",
    "PATCH",
    "CONNECT",
    "TRACE",
)

# Maps each column name to a lazy decoder, so only the requested columns are built.
FieldDecoders = dict[str, Callable[[], pa.Array]]


class ByteRows(NamedTuple):
    """One byte string per row, stored as start and end offsets into a shared buffer."""

    buffer: bytes
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, byte_strings: Sequence[bytes]) -> ByteRows:
        lengths = np.fromiter(map(len, byte_strings), np.int64, len(byte_strings))
        ends = np.cumsum(lengths)
        return cls(b"".join(byte_strings) or b"\0", ends - lengths, ends)

    @property
    def length(self) -> np.ndarray:
        return self.end - self.start

    def uint(self, offset: int, width: int) -> np.ndarray:
        """Read a big-endian unsigned integer at `offset` in each row. The result is undefined for truncated rows."""
        data = np.frombuffer(self.buffer, np.uint8)
        value = np.zeros(len(self.start), np.int64)
        for index in range(offset, offset + width):
            value = value << 8 | data.take(self.start + index, mode="clip")
        return value

    def skip(self, count: int | np.ndarray) -> ByteRows:
        return self._replace(start=np.minimum(self.start + count, self.end))

    def keep(self, count: np.ndarray) -> ByteRows:
        return self._replace(end=np.clip(self.start + count, self.start, self.end))

    def each(
        self,
        row_mask: np.ndarray,
        convert: Callable[[bytes], object],
        arrow_type: pa.DataType,
    ) -> pa.Array:
        """Apply `convert` to the bytes of each row selected by `row_mask`, returning null for the other rows."""
        ranges = zip(self.start[row_mask].tolist(), self.end[row_mask].tolist())
        values = pa.array(
            [convert(self.buffer[start:end]) for start, end in ranges], arrow_type
        )
        return values.take(pa.array(np.cumsum(row_mask) - 1, mask=~row_mask))


def _to_nullable_int_array(
    values: np.ndarray, is_valid: np.ndarray, dtype: type = np.int32
) -> pa.Array:
    return pa.array(values.astype(dtype), mask=~is_valid)


def _decode_ipv4_addresses(
    header: ByteRows, offset: int, is_valid: np.ndarray
) -> pa.Array:
    octets = (
        _to_nullable_int_array(header.uint(offset + index, 1), is_valid).cast(
            pa.string()
        )
        for index in range(4)
    )
    return pc.binary_join_element_wise(*octets, ".")


def decode_ethernet_fields(frames: ByteRows) -> FieldDecoders:
    """Return decoders for the IPv4, transport and application fields, skipping any VLAN tags."""
    at_ethertype = frames.skip(12)
    while (
        has_vlan_tag := (at_ethertype.length >= 6)
        & np.isin(at_ethertype.uint(0, 2), _VLAN_ETHERTYPES)
    ).any():
        at_ethertype = at_ethertype.skip(4 * has_vlan_tag)
    ip = at_ethertype.skip(2)
    header_length = (ip.uint(0, 1) & 0x0F) * 4
    is_ip = (
        (ip.length >= 20)
        & (at_ethertype.uint(0, 2) == _ETHERTYPE_IPV4)
        & (ip.uint(0, 1) >> 4 == 4)
        & (header_length >= 20)
    )
    protocol = ip.uint(9, 1)
    body_length = ip.uint(2, 2) - header_length
    fragment_offset = (ip.uint(6, 2) & 0x1FFF) * 8
    more_fragments = ip.uint(6, 1) & 0x20 != 0
    is_fragment = is_ip & (more_fragments | (fragment_offset > 0))
    body = ip.skip(header_length)
    return {
        "ip_src": lambda: _decode_ipv4_addresses(ip, 12, is_ip),
        "ip_dst": lambda: _decode_ipv4_addresses(ip, 16, is_ip),
        "ip_proto": lambda: _to_nullable_int_array(protocol, is_ip),
        "ip_ttl": lambda: _to_nullable_int_array(ip.uint(8, 1), is_ip),
        "fragment_id": lambda: _to_nullable_int_array(ip.uint(4, 2), is_fragment),
        "fragment_offset": lambda: _to_nullable_int_array(fragment_offset, is_fragment),
        "fragment_length": lambda: _to_nullable_int_array(body_length, is_fragment),
        "more_fragments": lambda: _to_nullable_int_array(
            more_fragments, is_fragment, np.bool_
        ),
        "fragment_bytes": lambda: body.keep(body_length).each(
            is_fragment, bytes, pa.binary()
        ),
        **decode_transport_fields(
            body, np.where(is_ip & (fragment_offset == 0), protocol, -1), body_length
        ),
    }


def decode_transport_fields(
    body: ByteRows, protocol: np.ndarray, body_length: np.ndarray
) -> FieldDecoders:
    """Return decoders for the transport and application fields of IP bodies. `body_length` is the on-wire length."""
    is_tcp = (protocol == TCP) & (body.length >= 20)
    is_udp = (protocol == UDP) & (body.length >= 8)
    is_icmp = (protocol == ICMP) & (body.length >= 8)
    src_port = body.uint(0, 2)
    dst_port = body.uint(2, 2)
    header_length = np.where(is_tcp, (body.uint(12, 1) >> 4) * 4, 8)
    payload = body.keep(body_length).skip(header_length)
    is_dns = is_udp & ((src_port == DNS_PORT) | (dst_port == DNS_PORT))
    is_mqtt = (
        is_tcp
        & ((src_port == MQTT_PORT) | (dst_port == MQTT_PORT))
        & (payload.length >= 2)
    )
    mqtt_type = payload.uint(0, 1) >> 4
    return {
        "src_port": lambda: _to_nullable_int_array(src_port, is_tcp | is_udp),
        "dst_port": lambda: _to_nullable_int_array(dst_port, is_tcp | is_udp),
        "icmp_type": lambda: _to_nullable_int_array(body.uint(0, 1), is_icmp),
        "tcp_seq": lambda: _to_nullable_int_array(body.uint(4, 4), is_tcp, np.int64),
        "tcp_ack": lambda: _to_nullable_int_array(body.uint(8, 4), is_tcp, np.int64),
        "tcp_flags": lambda: _to_nullable_int_array(body.uint(12, 2) & 0x0FFF, is_tcp),
        "tcp_window_size_value": lambda: _to_nullable_int_array(
            body.uint(14, 2), is_tcp
        ),
        "tcp_len": lambda: _to_nullable_int_array(body_length - header_length, is_tcp),
        "tcp_captured_len": lambda: _to_nullable_int_array(payload.length, is_tcp),
        "dns_qry_name": lambda: payload.each(is_dns, dns_query_name, pa.string()),
        "http_request_method": lambda: _decode_http_methods(payload, is_tcp),
        "mqtt_msgtype": lambda: _to_nullable_int_array(
            mqtt_type, is_mqtt & (mqtt_type > 0)
        ),
    }


def _decode_http_methods(payload: ByteRows, is_tcp: np.ndarray) -> pa.Array:
    """Match an HTTP method and a space at the start of each payload. The longest such prefix is eight bytes."""
    first_bytes = payload.uint(0, 8)
    method_indices = np.full(len(is_tcp), -1)
    for index, method in enumerate(HTTP_METHODS):
        prefix = f"{method} ".encode()
        method_indices[
            (payload.length >= len(prefix))
            & (first_bytes >> 8 * (8 - len(prefix)) == int.from_bytes(prefix))
        ] = index
    return pa.array(HTTP_METHODS).take(
        _to_nullable_int_array(method_indices, is_tcp & (method_indices >= 0))
    )


def dns_query_name(message: bytes) -> str | None:
    """Return the first DNS question's name, or None if it is missing, empty, compressed, truncated or not ASCII."""
    labels, position = [], 12
    while position < len(message) and 0 < message[position] < 64:
        labels.append(message[position + 1 : position + 1 + message[position]])
        position += 1 + message[position]
    name = b".".join(labels)
    is_terminated = message[position : position + 1] == b"\0"
    return (
        name.decode()
        if name and is_terminated and message[4:6] != b"\0\0" and name.isascii()
        else None
    )
