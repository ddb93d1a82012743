"""Test the capture reader on synthetic files (some deliberately corrupt) and on the sample captures."""

import random
import struct

import pytest

from tests import brute_force
from tests.building import (
    build_pcapng_block,
    build_dns_query,
    build_enhanced_packet_block,
    build_interface_block,
    build_ip_frame,
    is_input_file,
    build_pcap,
    read_sample_files,
    build_section_header_block,
    build_tcp_segment,
    build_udp_datagram,
    write_files,
)
from tests.comparing import assert_same_rows
from wiresift.sources import captures
from wiresift.sources.capture_format import CaptureLayout
from wiresift.sources.captures import (
    CAPTURE_SUFFIXES,
    audit_captures,
    find_captures,
    read_application_fields,
    read_captures,
)
from wiresift.sources.files import SPLIT_BYTES_SETTING, FileSplit, resolve_folder_tree

TCP_FRAME = build_ip_frame(build_tcp_segment(1, 2))

# One SYN from 192.168.1.2:50000 to 10.0.0.9:80, written as raw bytes so it is independent of the test builders.
HANDCRAFTED_PCAP = bytes.fromhex(
    "d4c3b2a1 0200 0400 00000000 00000000 ffff0000 01000000"
    "e8030000 07000000 36000000 3c000000"
    "020000000001 020000000002 0800"
    "45 00 0028 0001 4000 3f 06 0000 c0a80102 0a000009"
    "c350 0050 fffffffe 00000005 5102 7210 0000 0000"
)


def scan(spark, directory, files):
    return find_captures(spark, write_files(directory, files))


def test_decodes_handcrafted_pcap(spark, tmp_path):
    row = read_captures(
        scan(spark, tmp_path, {"a b/_x%20.cap": HANDCRAFTED_PCAP})
    ).first()
    assert row[:5] == ("a b/_x%20.cap", 1, "_x%20.cap", 1000_000_007, 60)
    assert row[5:] == (
        "192.168.1.2",
        "10.0.0.9",
        6,
        63,
        50000,
        80,
        None,
        0x102,
        29200,
        2**32 - 2,
        5,
        0,
        None,
        None,
        None,
    )


def test_reads_pcap_in_both_byte_orders_and_timestamp_resolutions(spark, tmp_path):
    files = {
        f"{i}.pcap": build_pcap([TCP_FRAME], "<>"[i % 2], nanos=i > 1) for i in range(4)
    }
    assert_same_rows(
        read_captures(scan(spark, tmp_path, files)).select("ts_us", "dst_port"),
        [(1000_250_000, 2)] * 4,
    )


def test_reads_pcapng_sections_interfaces_and_block_types(spark, tmp_path):
    content = b"".join(
        [
            *(
                build_section_header_block(),
                build_interface_block(),
                build_interface_block(resolution=9),
                build_interface_block(link=101),
                build_pcapng_block(5, b"statistics"),
            ),
            *(
                build_enhanced_packet_block(TCP_FRAME, 5_000_000_999, interface_no=i)
                for i in range(3)
            ),
            *(
                build_section_header_block(">"),
                build_interface_block(">", resolution=0x80 | 10, offset=100),
                build_enhanced_packet_block(TCP_FRAME, 1536, ">"),
            ),
            build_pcapng_block(3, struct.pack(">I", len(TCP_FRAME)) + TCP_FRAME, ">"),
        ]
    )
    assert_same_rows(
        read_captures(scan(spark, tmp_path, {"x.pcap": content})).select(
            "frame_no", "ts_us", "dst_port"
        ),
        [
            (1, 5_000_000_999, 2),
            (2, 5_000_000, 2),
            (3, 5_000_000_999, None),
            (4, 101_500_000, 2),
            (5, None, 2),
        ],
    )


def test_missing_truncated_or_encapsulated_headers_yield_nulls(spark, tmp_path):
    expected_by_frame = {
        build_ip_frame(
            build_udp_datagram(7, 8), 17, options=bytes(8), vlans=[0x88A8, 0x8100]
        ): (17, 8, None),
        build_ip_frame(b"\x03" + bytes(7) + TCP_FRAME[14:], 1): (1, None, 3),
        build_ip_frame(build_udp_datagram(7, 8), 17, fragment=185): (17, None, None),
        build_ip_frame(TCP_FRAME[14:], 4): (4, None, None),
        TCP_FRAME[:-1]: (6, None, None),
        TCP_FRAME[:33]: (None, None, None),
        bytes(12) + b"\x86\xdd" + TCP_FRAME[14:]: (None, None, None),
        bytes(12) + b"\x81\x00": (None, None, None),
        b"": (None, None, None),
    }
    decoded_df = read_captures(
        scan(spark, tmp_path, {"x.pcap": build_pcap(expected_by_frame)})
    ).orderBy("frame_no")
    assert decoded_df.select("ip_proto", "dst_port", "icmp_type").collect() == list(
        expected_by_frame.values()
    )


def test_extracts_application_fields(spark, tmp_path):
    dns_query = build_dns_query("Hub.example")
    matching_frames = [
        build_ip_frame(build_udp_datagram(53, 9, dns_query), 17),
        build_ip_frame(build_tcp_segment(9, 22, b"OPTIONS *")),
        build_ip_frame(build_tcp_segment(1883, 9, b"\xc0\0")),
    ]
    invalid_queries = [
        build_dns_query(""),
        build_dns_query("é.example"),
        dns_query[:24],
        dns_query[:12] + b"\xc0\x0c",
        bytes(12) + dns_query[12:],
    ]
    ignored_frames = [
        build_ip_frame(build_udp_datagram(9, 53, message), 17)
        for message in invalid_queries
    ] + [build_ip_frame(build_udp_datagram(9, 54, dns_query), 17)]
    ignored_frames += [
        build_ip_frame(build_tcp_segment(9, 80, b"get /")),
        build_ip_frame(build_tcp_segment(9, 80, b"GET")) + b" padding",
        build_ip_frame(build_udp_datagram(9, 80, b"GET /"), 17),
    ]
    ignored_frames += [
        build_ip_frame(build_tcp_segment(9, 1883, b"\x30")) + bytes(5),
        build_ip_frame(build_tcp_segment(9, 1883, b"\x0f\0")),
    ]
    fields_df = read_application_fields(
        scan(spark, tmp_path, {"x.pcap": build_pcap(matching_frames + ignored_frames)})
    ).drop("file_path")
    assert_same_rows(
        fields_df,
        [
            (1, "Hub.example", None, None),
            (2, None, "OPTIONS", None),
            (3, None, None, 12),
        ],
    )


def test_audit_reports_status_of_every_capture(spark, tmp_path):
    valid_pcap = build_pcap([TCP_FRAME] * 3)
    valid_pcapng = (
        build_section_header_block()
        + build_interface_block()
        + build_enhanced_packet_block(TCP_FRAME, 1)
    )
    expected = {
        "_good.pcap": (valid_pcap, 3, "ok"),
        "header.cap": (valid_pcap[:24], 0, "ok"),
        "empty.pcapng": (b"", 0, "empty"),
        "short.pcap": (valid_pcap[:23], 0, "unreadable"),
        "text.pcap": (b"not a capture" * 9, 0, "unreadable"),
        "short.pcapng": (build_section_header_block()[:-1], 0, "unreadable"),
        "deep/er/cut.pcap": (valid_pcap[:-1], 2, "truncated"),
        "extra.pcap": (valid_pcap + b"\0", 3, "truncated"),
        "huge.pcap": (valid_pcap + b"\xff" * 40, 3, "truncated"),
        "trailer.pcapng": (
            valid_pcapng
            + build_enhanced_packet_block(TCP_FRAME, 2)[:-1]
            + b"\x01"
            + valid_pcapng,
            1,
            "truncated",
        ),
        "interface.pcapng": (
            valid_pcapng + build_enhanced_packet_block(TCP_FRAME, 2, interface_no=1),
            1,
            "truncated",
        ),
    }
    ignored_files = dict.fromkeys(
        ["upper.PCAP", ".hidden.pcap", ".trash/x.pcap", "x.pcap.txt"], valid_pcap
    )
    files = scan(
        spark,
        tmp_path,
        {name: content for name, (content, *_) in expected.items()} | ignored_files,
    )
    assert_same_rows(
        audit_captures(files).drop("source_file"),
        [(name, len(content), *rest) for name, (content, *rest) in expected.items()],
    )
    assert read_captures(files).count() == sum(
        n_frames for _, n_frames, _ in expected.values()
    )


@pytest.mark.parametrize("split_bytes", [900, 6001])
def test_split_reads_match_unsplit_reads_when_payloads_resemble_records(
    spark, tmp_path, configure, split_bytes
):
    rng = random.Random(4)
    payloads = [
        build_pcap([TCP_FRAME] * 15)[24:],
        build_enhanced_packet_block(TCP_FRAME, 9) * 15,
        bytes(700),
        b"",
    ]
    frames = [
        build_ip_frame(build_tcp_segment(1, port, rng.choice(payloads)))
        for port in range(25)
    ]
    sections = b"".join(
        build_section_header_block(byte_order)
        + build_interface_block(byte_order, resolution=resolution)
        + b"".join(
            build_enhanced_packet_block(frame, 10**9, byte_order)
            for frame in frames[:12]
        )
        for byte_order, resolution in (("<", 6), (">", 9))
    )
    files = {
        "a.pcap": build_pcap(frames),
        "b.pcapng": sections,
        "damaged.pcap": build_pcap(frames[:9])
        + b"\xff" * 16
        + build_pcap(frames[:9])[24:],
    }
    directory = write_files(tmp_path, files | {"noise.pcap": rng.randbytes(7000)})
    unsplit_frames, unsplit_audit = (
        read(find_captures(spark, directory)).collect()
        for read in (read_captures, audit_captures)
    )
    assert len(unsplit_frames) == 25 + 24 + 9

    configure(SPLIT_BYTES_SETTING, split_bytes)
    split_df = read_captures(find_captures(spark, directory))
    assert_same_rows(split_df, unsplit_frames)
    assert_same_rows(audit_captures(find_captures(spark, directory)), unsplit_audit)
    assert (
        split_df.filter("file_path = 'a.pcap'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_reads_frames_after_very_large_record(spark, tmp_path):
    size = 130 << 20
    file_parts = {
        "a.pcap": (
            build_pcap([]) + struct.pack("<4I", 1, 0, size, size),
            build_pcap([TCP_FRAME])[24:],
        ),
        "b.pcapng": (
            build_section_header_block()
            + build_interface_block()
            + struct.pack("<7I", 6, size + 32, 0, 0, 1, size, size),
            struct.pack("<I", size + 32) + build_enhanced_packet_block(TCP_FRAME, 2),
        ),
    }
    for name, (prefix, suffix) in file_parts.items():
        with open(tmp_path / name, "wb") as sparse_file:
            sparse_file.write(prefix + TCP_FRAME)
            sparse_file.seek(len(prefix) + size)
            sparse_file.write(suffix)
    frames_df = read_captures(find_captures(spark, str(tmp_path))).select(
        "frame_no", "frame_len", "dst_port"
    )
    assert_same_rows(frames_df, [(1, size, 2), (2, len(TCP_FRAME), 2)] * 2)


def test_mid_file_sections_and_interfaces_do_not_trigger_rescan(tmp_path, monkeypatch):
    content = (
        build_section_header_block()
        + build_interface_block()
        + build_enhanced_packet_block(TCP_FRAME, 1) * 99
        + build_interface_block(resolution=9)
    )
    content += build_enhanced_packet_block(TCP_FRAME, 1, interface_no=1) * 99
    content += (
        build_section_header_block(">")
        + build_interface_block(">")
        + build_enhanced_packet_block(TCP_FRAME, 1, ">") * 99
    )
    tree = resolve_folder_tree(write_files(tmp_path, {"x.pcapng": content}))
    size = len(content)
    split_scans = [
        captures._walk(
            tree, FileSplit("x.pcapng", size, offset, min(offset + 5000, size))
        )
        for offset in range(0, size, 5000)
    ]
    monkeypatch.delattr(captures, "_walk")
    layouts = [
        CaptureLayout.parse(split.context)
        for split in captures._validate_split_scans(tree, split_scans)
    ][1:]
    assert [(layout.byte_order, len(layout.interfaces)) for layout in layouts] == [
        *zip("<<<>>", (1, 2, 2, 1, 1))
    ]


@pytest.mark.parametrize("split_bytes", [30_000, 10**8])
def test_sample_captures_match_reference_decoder(
    spark, data_dir, tmp_path, configure, split_bytes
):
    configure(SPLIT_BYTES_SETTING, split_bytes)
    files = read_sample_files(data_dir, "capture_files")
    decoded_df = read_captures(scan(spark, tmp_path, files))
    expected = [
        (
            path,
            frame_no,
            path.rsplit("/")[-1],
            ts_us,
            length,
            *map(brute_force.parse_frame_fields(frame).get, decoded_df.columns[5:]),
        )
        for path, content in files.items()
        if is_input_file(path, CAPTURE_SUFFIXES)
        for frame_no, (ts_us, length, frame) in enumerate(
            brute_force.parse_capture_frames(content), start=1
        )
    ]
    assert expected
    assert_same_rows(decoded_df, expected)
