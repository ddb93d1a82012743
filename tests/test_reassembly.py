"""Test IP datagram and TCP stream reassembly against hand-written cases and byte-by-byte reference implementations."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.building import (
    build_ip_frame,
    build_pcap,
    read_sample_files,
    build_tcp_segment,
    write_files,
)
from tests.comparing import assert_same_rows
from wiresift.frames import local_frame
from wiresift.functions.network import ACK, FIN, RST, SYN
from wiresift.operators.tcp_streams import compute_stream_stats
from wiresift.sources.captures import find_captures
from wiresift.sources.reassembly import read_fragmented_datagrams, read_tcp_segments

MORE_FRAGMENTS = 0x2000
SEGMENTS_SCHEMA = (
    "file_path string, frame_no bigint, ip_src string, ip_dst string, src_port int, dst_port int, tcp_flags int,"
    " tcp_seq bigint, tcp_captured_len int"
)


def build_ip_fragments(payload, size, protocol=17):
    return [
        build_ip_frame(
            payload[offset : offset + size],
            protocol,
            fragment=offset // 8 | (offset + size < len(payload)) * MORE_FRAGMENTS,
        )
        for offset in range(0, len(payload), size)
    ]


def brute_force_reassemble_streams(segments):
    streams_by_direction = defaultdict(list)
    for path, frame_no, src, dst, src_port, dst_port, flags, seq, size in sorted(
        segments
    ):
        streams = streams_by_direction[path, src, src_port, dst, dst_port]
        if not streams or flags & SYN and streams[-1]["open_syn"] != seq:
            initial_state = {
                "first": frame_no,
                "open_syn": seq if flags & SYN else None,
                "seq": seq,
            }
            streams.append(
                initial_state | {"position": 0, "n": 0, "sent": 0, "known": set()}
            )
        stream = streams[-1]
        stream["position"] += (seq - stream["seq"] + 2**31) % 2**32 - 2**31
        payload_start = stream["position"] + bool(flags & SYN)
        stream["known"].update(range(payload_start, payload_start + size))
        stream |= {"seq": seq, "n": stream["n"] + 1, "sent": stream["sent"] + size}
        if flags & (FIN | RST):
            stream["open_syn"] = None
    for (path, *endpoints), streams in streams_by_direction.items():
        for stream in streams:
            offsets = stream["known"]
            n_missing = max(offsets) + 1 - min(offsets) - len(offsets) if offsets else 0
            yield path, stream["first"], *endpoints, stream["n"], len(offsets), stream[
                "sent"
            ] - len(offsets), n_missing


def test_fragments_accumulate_until_datagram_is_complete(spark, tmp_path):
    payload = bytes(range(40))
    other_payload = b"x" * 30
    (a, b, c), filler_frames = build_ip_fragments(payload, 16), [b""] * 9000
    captures = {
        "shuffled.pcap": build_pcap([c, a, a, b]),
        "incomplete.pcap": build_pcap([a, c]),
        "endless.pcap": build_pcap([a, b]),
        "far_apart.pcap": build_pcap([a, *filler_frames, b, *filler_frames, c]),
        "reused.pcap": build_pcap(
            [
                a,
                b,
                c,
                *build_ip_fragments(other_payload, 24),
                *filler_frames[:5000],
                a,
                b,
                c,
            ]
        ),
        "overlapping.pcap": build_pcap(
            [build_ip_fragments(other_payload, 24)[0], b, c]
        ),
        "snapped.pcap": build_pcap([a, b, c], snap=49),
    }
    datagrams = read_fragmented_datagrams(
        find_captures(spark, write_files(tmp_path, captures))
    )
    assert_same_rows(
        datagrams.drop("ip_src", "ip_dst", "ip_proto", "ip_id"),
        [
            ("shuffled.pcap", 1, 4, 4, 40, True, zlib.crc32(payload)),
            ("incomplete.pcap", 1, 2, 2, 40, False, None),
            ("endless.pcap", 1, 2, 2, None, False, None),
            ("far_apart.pcap", 1, 18003, 3, 40, True, zlib.crc32(payload)),
            ("reused.pcap", 1, 3, 3, 40, True, zlib.crc32(payload)),
            ("reused.pcap", 4, 5, 2, 30, True, zlib.crc32(other_payload)),
            ("reused.pcap", 5006, 5008, 3, 40, True, zlib.crc32(payload)),
            (
                "overlapping.pcap",
                1,
                3,
                3,
                40,
                True,
                zlib.crc32(other_payload[:24] + payload[24:]),
            ),
            ("snapped.pcap", 1, 3, 3, 40, False, None),
        ],
    )


def test_random_overlaps_and_ip_id_reuse_match_brute_force_reassembly(spark, tmp_path):
    rng, captures, expected = random.Random(5), {}, []
    for name in (f"{i}.pcap" for i in range(150)):
        frames = []
        frame_nos = []
        bytes_by_offset = {}
        size = None
        for frame_no in range(1, rng.choice([2, 3, 4, 20])):
            fragment_offset = rng.randrange(3)
            more_fragments = rng.random() < 0.6
            data = rng.randbytes(rng.choice([0, 5, 8, 16]))
            frames.append(
                build_ip_frame(
                    data,
                    17,
                    fragment=fragment_offset
                    | (more_fragments or not fragment_offset) * MORE_FRAGMENTS,
                )
            )
            frame_nos = [*frame_nos, frame_no]
            bytes_by_offset = (
                dict(enumerate(data, 8 * fragment_offset)) | bytes_by_offset
            )
            size = (
                8 * fragment_offset + len(data)
                if size is None and fragment_offset and not more_fragments
                else size
            )
            if size and bytes_by_offset.keys() >= set(range(size)):
                checksum = zlib.crc32(bytes(map(bytes_by_offset.get, range(size))))
                expected.append(
                    (name, frame_nos[0], frame_no, len(frame_nos), size, True, checksum)
                )
                frame_nos, bytes_by_offset, size = [], {}, None
        expected += (
            [(name, frame_nos[0], frame_nos[-1], len(frame_nos), size, False, None)]
            if frame_nos
            else []
        )
        captures[name] = build_pcap(frames)
    datagrams = read_fragmented_datagrams(
        find_captures(spark, write_files(tmp_path, captures))
    )
    assert_same_rows(datagrams.drop("ip_src", "ip_dst", "ip_proto", "ip_id"), expected)


def test_fragment_flood_on_one_ip_id_does_not_send_payloads_to_single_task(
    spark, tmp_path, monkeypatch
):
    payload = bytes(range(40))
    captured_rows = []
    original_map_in_arrow = DataFrame.mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_rows.extend(
            df.select("file_path").collect() if "extents" in df.columns else []
        )
        assert "fragment_bytes" not in df.columns
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(DataFrame, "mapInArrow", spy_map_in_arrow)
    fragments = build_ip_fragments(payload, 16)
    frames_by_capture = {
        "plain": fragments,
        "endless": fragments[:2] * 9000,
        "replayed": fragments * 4000,
    }
    capture_dir = write_files(
        tmp_path,
        {
            f"{name}.pcap": build_pcap(frames)
            for name, frames in frames_by_capture.items()
        },
    )
    datagrams = read_fragmented_datagrams(find_captures(spark, capture_dir)).groupBy(
        "n_fragments", "payload_crc32"
    )
    assert_same_rows(
        datagrams.count(), [(3, zlib.crc32(payload), 4001), (18000, None, 1)]
    )
    assert captured_rows == [("replayed.pcap",)] * 3


def test_stream_stats_handle_sequence_wraparound_port_reuse_and_fragmented_segments(
    spark, tmp_path
):
    syn = build_ip_frame(build_tcp_segment(1, 2, seq=-5, flags=SYN))
    data = build_ip_frame(build_tcp_segment(1, 2, b"0123456789", seq=-4))
    fragments_after_gap = build_ip_fragments(
        build_tcp_segment(1, 2, b"abcdefgh", seq=9), 16, protocol=6
    )
    frames = [
        syn,
        syn,
        data,
        data,
        *fragments_after_gap,
        build_ip_frame(build_tcp_segment(1, 2, seq=17, flags=FIN)),
        syn,
        data,
    ]
    streams = compute_stream_stats(
        read_tcp_segments(
            find_captures(spark, write_files(tmp_path, {"x.pcap": build_pcap(frames)}))
        )
    )
    assert_same_rows(
        streams.select("first_frame_no", *streams.columns[6:]),
        [(1, 6, 18, 10, 3), (8, 2, 10, 0, 0)],
    )


@pytest.mark.parametrize(
    ("block_frames", "zone_bytes"), [(1, 1000), (23, 16), (10_000, 7)]
)
def test_stream_stats_are_independent_of_partitioning(spark, block_frames, zone_bytes):
    rng = random.Random(3)
    flags = [ACK] * 12 + [SYN] * 4 + [FIN, RST, SYN | FIN]
    sequence_numbers = [5] * 20 + [2**32 - 9, 2**31 + 5, 2**30, *range(0, 200, 20)]
    segments = [
        (
            "x",
            frame_no,
            "a",
            "b",
            rng.randrange(3),
            80,
            *map(rng.choice, (flags, sequence_numbers, (0, 15, 20, 33))),
        )
        for frame_no in range(1, 1500)
    ]
    actual_df = compute_stream_stats(
        local_frame(spark, segments, SEGMENTS_SCHEMA), block_frames, zone_bytes
    )
    assert_same_rows(actual_df, brute_force_reassemble_streams(segments))


def test_stream_stats_match_brute_force_on_sample_captures(spark, data_dir, tmp_path):
    segments = read_tcp_segments(
        find_captures(
            spark,
            write_files(tmp_path, read_sample_files(data_dir, "payload_captures")),
        )
    )
    assert_same_rows(
        compute_stream_stats(segments),
        brute_force_reassemble_streams(segments.collect()),
    )
