"""Parse the record framing of classic pcap and pcapng files, following the IETF drafts for both formats."""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_LINKTYPE_ETHERNET = 1
# The magic number of a classic pcap file determines its byte order and timestamp resolution (ticks per second).
_PCAP_MAGICS = {
    b"\xa1\xb2\xc3\xd4": (">", 10**6),
    b"\xd4\xc3\xb2\xa1": ("<", 10**6),
    b"\xa1\xb2\x3c\x4d": (">", 10**9),
    b"\x4d\x3c\xb2\xa1": ("<", 10**9),
}
# pcapng byte-order magic numbers, block types and interface option codes.
_PCAPNG_BYTE_ORDERS = {b"\x1a\x2b\x3c\x4d": ">", b"\x4d\x3c\x2b\x1a": "<"}
_SECTION_HEADER_MAGIC = b"\x0a\x0d\x0d\x0a"
_INTERFACE = 1
_SIMPLE_PACKET = 3
_ENHANCED_PACKET = 6
_STANDARD_BLOCK_TYPES = frozenset(
    [*range(1, 11), int.from_bytes(_SECTION_HEADER_MAGIC)]
)
_END_OF_OPTIONS = 0
_TIME_RESOLUTION = 9
_TIME_OFFSET = 14

# An IP packet is at most 64 KB, so the remainder of an oversized record is skipped instead of loaded.
_READ_BUFFER_BYTES = 1 << 20
# Placeholder for interfaces defined before a guessed record boundary.
_PLACEHOLDER_INTERFACE = [0, 0, 1, 0]
# Number of plausible records required after a guessed boundary, and the size of the search window in bytes.
_GUESS_RECORDS, _GUESS_BYTES = 8, 1 << 20

# Timestamp in epoch microseconds, wire length, and captured bytes (empty unless the link type is Ethernet).
Frame = tuple[int | None, int, bytes]


class CaptureLayout(NamedTuple):
    """Format, byte order and interfaces needed to parse the records at a given file offset."""

    pcapng: bool
    byte_order: str
    # Per interface: link type, snap length, ticks per second and time offset in seconds.
    interfaces: list[list[int]]

    @classmethod
    def parse(cls, context: str | None) -> CaptureLayout | None:
        return cls(*json.loads(context)) if context else None

    def __str__(self) -> str:
        return json.dumps(self)


class CaptureCursor:
    """Reads a capture from its start, from a record boundary with an earlier scan's `context`, or from a guessed one.

    After seeking to a guessed boundary in a pcapng file, earlier interfaces are unknown and `inherits` is true until
    the next section header. The cursor can still count frames, and tracks how many inherited interfaces they require.
    """

    def __init__(
        self, stream: BinaryIO, size: int, position: int = 0, context: str | None = None
    ):
        self.stream = stream
        self.size = size
        self.position = position
        self.layout = CaptureLayout.parse(context)
        self.damaged = False
        self.inherits = False
        self.n_inherited_needed = 0

    @property
    def context(self) -> str | None:
        return self.layout and str(self.layout)

    @property
    def status(self) -> str:
        if self.layout is None:
            return "unreadable" if self.size else "empty"
        return "truncated" if self.damaged else "ok"

    def frames(self, stop: int) -> Iterator[Frame]:
        """Yield the frames whose records start before `stop`. A corrupt record ends the scan without raising."""
        self.stream.seek(self.position)
        try:
            if self.position == 0:
                self._read_classic_header()
            is_classic = self.layout and not self.layout.pcapng
            yield from (
                self._classic_frames(stop) if is_classic else self._block_frames(stop)
            )
        except (ValueError, LookupError, struct.error):
            self.damaged = True

    def move_to_guess(self, start: int) -> bool:
        """Seek to a likely record boundary at or after `start`. There are no sync markers, so it must be validated."""
        self.stream.seek(0)
        is_pcapng = self.stream.read(4) == _SECTION_HEADER_MAGIC
        self.stream.seek(0)
        self._read_classic_header()
        layouts = (
            [CaptureLayout(True, order, []) for order in "<>"]
            if is_pcapng
            else [self.layout]
        )
        self.stream.seek(start)
        window = self.stream.read(_GUESS_BYTES) if all(layouts) else b""
        alignment = 4 if is_pcapng else 1
        for candidate in range(-start % alignment, len(window), alignment):
            for layout in layouts:
                self.layout = layout
                if self._starts_records(window, candidate):
                    self.position, self.inherits = start + candidate, is_pcapng
                    return True
        return False

    def _starts_records(self, window: bytes, position: int) -> bool:
        length = 0
        for _ in range(_GUESS_RECORDS):
            if position + 16 > len(window) or not (
                length := self._plausible_length(window, position)
            ):
                break
            position += length
        return length > 0

    def _interface(self, interface_id: int) -> list[int]:
        if not self.inherits:
            return self.layout.interfaces[interface_id]
        self.n_inherited_needed = max(
            self.n_inherited_needed, interface_id + 1 - len(self.layout.interfaces)
        )
        return _PLACEHOLDER_INTERFACE

    def _plausible_length(self, window: bytes, position: int) -> int:
        word0, word1, captured_len, original_len = struct.unpack_from(
            self.layout.byte_order + "4I", window, position
        )
        if self.layout.pcapng:
            lengths_match = (
                window[position + word1 - 4 : position + word1]
                == window[position + 4 : position + 8]
            )
            return (
                word1
                if word0 in _STANDARD_BLOCK_TYPES and word1 >= 12 and lengths_match
                else 0
            )
        ticks_per_second = self.layout.interfaces[0][2]
        return (
            16 + captured_len
            if word1 < ticks_per_second and 0 < captured_len <= original_len <= 1 << 18
            else 0
        )

    def _read_classic_header(self) -> None:
        header = self.stream.read(24)
        if len(header) == 24 and header[:4] in _PCAP_MAGICS:
            byte_order, ticks_per_second = _PCAP_MAGICS[header[:4]]
            snap_length, link_type = struct.unpack_from(byte_order + "II", header, 16)
            self.layout = CaptureLayout(
                False,
                byte_order,
                [[link_type & 0xFFFF, snap_length, ticks_per_second, 0]],
            )
            self.position = 24
        self.stream.seek(self.position)

    def _read_and_skip(self, end: int) -> bytes:
        data = self.stream.read(_READ_BUFFER_BYTES)
        self.stream.seek(end)
        return data

    def _classic_frames(self, stop: int) -> Iterator[Frame]:
        link_type, _, ticks_per_second, _ = self.layout.interfaces[0]
        read = self.stream.read
        unpack = struct.Struct(self.layout.byte_order + "4I").unpack
        ticks_per_micro = ticks_per_second // 10**6
        is_ethernet = link_type == _LINKTYPE_ETHERNET
        while self.position < stop:
            seconds, ticks, captured_len, original_len = unpack(read(16))
            end = self.position + 16 + captured_len
            if end > self.size:
                raise ValueError("incomplete record")
            data, self.position = (
                read(captured_len)
                if captured_len <= _READ_BUFFER_BYTES
                else self._read_and_skip(end)
            ), end
            yield seconds * 10**6 + ticks // ticks_per_micro, original_len, (
                data if is_ethernet else b""
            )

    def _block_frames(self, stop: int) -> Iterator[Frame]:
        read = self.stream.read
        while self.position < stop:
            block = read(12)
            is_section_header = block[:4] == _SECTION_HEADER_MAGIC
            if not (is_section_header or self.layout):
                raise ValueError("no capture")
            byte_order = (
                _PCAPNG_BYTE_ORDERS[block[8:]]
                if is_section_header
                else self.layout.byte_order
            )
            block_type, length = struct.unpack_from(byte_order + "II", block)
            if length % 4 or length < 12 or self.position + length > self.size:
                raise ValueError("incomplete block")
            if length <= 2 * _READ_BUFFER_BYTES:
                block += read(length - 12)
            else:
                block += self._read_and_skip(self.position + length - 4) + read(4)
            if block[-4:] != block[4:8] or (is_section_header and length < 28):
                raise ValueError("unsound block")
            self.position += length
            if block_type == _ENHANCED_PACKET:
                interface_id, ts_high, ts_low, captured_len, original_len = (
                    struct.unpack_from(byte_order + "5I", block, 8)
                )
                link_type, _, ticks_per_second, ts_offset = self._interface(
                    interface_id
                )
                if captured_len > length - 32:
                    raise ValueError("frame longer than its block")
                ts_us = (
                    (ts_high << 32) + ts_low
                ) * 10**6 // ticks_per_second + ts_offset * 10**6
                data = (
                    block[28 : 28 + captured_len]
                    if link_type == _LINKTYPE_ETHERNET
                    else b""
                )
                yield ts_us if abs(ts_us) < 2**63 else None, original_len, data
            elif block_type == _SIMPLE_PACKET:
                (original_len,) = struct.unpack_from(byte_order + "I", block[:-4], 8)
                link_type, snap_length, _, _ = self._interface(0)
                captured_len = min(original_len, snap_length or original_len)
                yield None, original_len, (
                    block[12:-4][:captured_len]
                    if link_type == _LINKTYPE_ETHERNET
                    else b""
                )
            elif block_type == _INTERFACE:
                self.layout.interfaces.append(
                    _parse_interface_block(block[8:-4], byte_order)
                )
            elif is_section_header:
                self.layout, self.inherits = CaptureLayout(True, byte_order, []), False


def _parse_interface_block(body: bytes, byte_order: str) -> list[int]:
    link_type, _, snap_length = struct.unpack_from(byte_order + "HHI", body)
    ticks_per_second = 10**6
    ts_offset = 0
    position = 8
    while position + 4 <= len(body):
        code, length = struct.unpack_from(byte_order + "HH", body, position)
        value = body[position + 4 : position + 4 + length]
        if code == _END_OF_OPTIONS:
            break
        if code == _TIME_RESOLUTION and len(value) == 1:
            ticks_per_second = (
                2 ** (value[0] & 0x7F) if value[0] & 0x80 else 10 ** value[0]
            )
        elif code == _TIME_OFFSET and len(value) == 8:
            (ts_offset,) = struct.unpack(byte_order + "q", value)
        position += 4 + length + -length % 4
    return [link_type, snap_length, ticks_per_second, ts_offset]
