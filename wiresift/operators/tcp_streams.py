"""Captured, retransmitted and missing byte counts for each direction of every TCP connection.

A single transfer can fill a capture, so no window spans all segments of a stream. Segments are first aggregated into
runs within blocks of frames, the few runs at block boundaries are chained, and bytes are counted per zone (a fixed-size
byte range of the stream). Blocks and zones only partition the work; their sizes do not affect the result.
"""

from pyspark.sql import DataFrame

from wiresift.frames import derive, aliased_columns
from wiresift.functions.network import FIN, RST, SYN, has_flag, wrapped_difference
from wiresift.functions.sql import floor_div, sum_or_zero

BLOCK_FRAMES = 1 << 14
ZONE_BYTES = 1 << 24

_DIRECTION_KEY = ("file_path", "ip_src", "src_port", "ip_dst", "dst_port")
_SO_FAR = "ROWS UNBOUNDED PRECEDING"
_EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Handshake state after a segment: the sequence number for a SYN, -1 for a FIN or RST, null if unchanged.
_HANDSHAKE_MARKER = f"CASE WHEN {has_flag('tcp_flags', FIN | RST)} THEN -1 WHEN {has_flag('tcp_flags', SYN)} THEN tcp_seq END"


def compute_stream_stats(
    segments: DataFrame, block_frames: int = BLOCK_FRAMES, zone_bytes: int = ZONE_BYTES
) -> DataFrame:
    """Return one row per stream with `first_frame_no`, `n_segments`, and its captured, retransmitted and missing bytes.

    A stream starts at a direction's first segment in a file and at each SYN, except a retransmitted SYN of a stream
    that is still open. Sequence numbers may wrap around. Only gaps between captured bytes count as missing.
    """
    stream_key = ["file_path", "first_frame_no", *_DIRECTION_KEY[1:]]
    zones = f"sequence({floor_div('start', zone_bytes)}, {floor_div('start + size - 1', zone_bytes)})"
    # Prepending a null gives each run one row without a payload, which carries its segment count.
    payloads_by_zone = (
        _chain_runs(_split_into_runs(segments, block_frames))
        .selectExpr("*", "explode(concat(array(NULL), payloads)) AS payload")
        .selectExpr(
            *stream_key,
            "n_segments",
            "n_sent",
            "payload.start + shift AS start",
            "payload.size",
        )
        .selectExpr("*", f"explode_outer({zones}) AS zone")
    )
    zone_start = f"zone * {zone_bytes}"
    clipped_bounds = {
        "start": f"greatest(start, {zone_start})",
        "end": f"least(start + size, {zone_start} + {zone_bytes})",
    }
    max_previous_end = f"max(end) OVER (PARTITION BY file_path, first_frame_no, zone ORDER BY start, end {_EARLIER})"
    aggregates = {
        "n_segments": "sum(if(zone IS NULL, n_segments, 0))",
        "n_bytes": "sum(n_new)",
        "n_repeated": "sum(if(zone IS NULL, n_sent, 0)) - sum(n_new)",
        "n_missing": "coalesce(max(end) - min(start), 0) - sum(n_new)",
    }
    with_new_bytes = derive(
        derive(payloads_by_zone, clipped_bounds),
        {"n_new": f"greatest(end - greatest(start, {max_previous_end}), 0)"},
    )
    return with_new_bytes.groupBy(stream_key).agg(*aliased_columns(aggregates))


def _split_into_runs(segments: DataFrame, block_frames: int) -> DataFrame:
    """Split each block's segments into runs at every SYN not known to be retransmitted. Positions are block-relative."""
    block_window = f"PARTITION BY {', '.join(_DIRECTION_KEY)}, block ORDER BY frame_no"
    with_seq_deltas = derive(
        derive(
            segments,
            {
                "block": f"frame_no DIV {block_frames}",
                "syn": has_flag("tcp_flags", SYN),
            },
        ),
        {
            "step": wrapped_difference(
                "tcp_seq", f"lag(tcp_seq) OVER ({block_window})"
            ),
            "handshake_before": f"last({_HANDSHAKE_MARKER}, true) OVER ({block_window} {_EARLIER})",
            "ends_block": f"lead(frame_no) OVER ({block_window}) IS NULL",
        },
    )
    is_run_start = "step IS NULL OR (syn AND NOT handshake_before <=> tcp_seq)"
    run_exprs = {
        "run_frame_no": f"max(if({is_run_start}, frame_no, NULL)) OVER ({block_window} {_SO_FAR})",
        "handshake": f"coalesce({_HANDSHAKE_MARKER}, handshake_before)",
        "position": f"sum(coalesce(step, 0)) OVER ({block_window} {_SO_FAR})",
    }
    payload = "struct(position + int(syn) AS start, tcp_captured_len AS size)"
    aggregates = {
        "opening": "min_by(struct(syn, syn AND handshake_before IS NOT NULL AS begins, tcp_seq, position), frame_no)",
        "closing": "max_by(struct(tcp_seq, position, ends_block, handshake), frame_no)",
        "n_segments": "count(1)",
        "n_sent": sum_or_zero("tcp_captured_len"),
        "payloads": f"collect_set(if(tcp_captured_len > 0, {payload}, NULL))",
    }
    return (
        derive(with_seq_deltas, run_exprs)
        .groupBy(*_DIRECTION_KEY, "block", "run_frame_no")
        .agg(*aliased_columns(aggregates))
    )


def _chain_runs(runs: DataFrame) -> DataFrame:
    """Add the `first_frame_no` of each run's stream, and the `shift` that aligns its positions with the previous run."""
    # A run known to be a complete stream gets its own window partition, which avoids skew from SYN floods.
    runs = derive(
        runs,
        {"apart": "if(opening.begins AND NOT closing.ends_block, run_frame_no, NULL)"},
    )
    run_window = (
        f"PARTITION BY {', '.join(_DIRECTION_KEY)}, apart ORDER BY run_frame_no"
    )
    previous_run_exprs = {
        "previous": f"lag(closing) OVER ({run_window})",
        "handshake_before": f"last(closing.handshake, true) OVER ({run_window} {_EARLIER})",
    }
    is_stream_start = "previous IS NULL OR opening.begins OR (opening.syn AND NOT handshake_before <=> opening.tcp_seq)"
    offset_delta = f"previous.position + {wrapped_difference('opening.tcp_seq', 'previous.tcp_seq')} - opening.position"
    return derive(
        derive(runs, previous_run_exprs),
        {
            "first_frame_no": f"max(if({is_stream_start}, run_frame_no, NULL)) OVER ({run_window} {_SO_FAR})",
            "shift": f"sum(coalesce({offset_delta}, 0)) OVER ({run_window} {_SO_FAR})",
        },
    )
