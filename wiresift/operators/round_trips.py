"""Round-trip times (RTT) between TCP segments and their acknowledgements."""

from pyspark.sql import DataFrame

from wiresift.frames import aliased_columns
from wiresift.functions.network import ACK, FIN, SYN, has_flag
from wiresift.functions.sql import micros_to_seconds
from wiresift.operators.slices import SlicedGroups

SEQUENCE_SPACE = 2**32

_SEGMENT_FIELDS = "frame_no ts_us ip_src ip_dst src_port dst_port tcp_flags tcp_seq tcp_ack tcp_len".split()
_ACK_JOIN_KEY = (
    "sender_ip",
    "sender_port",
    "receiver_ip",
    "receiver_port",
    "sequence_no",
)


def match_acknowledgements(
    segments: DataFrame, file_column: str = "source_file"
) -> DataFrame:
    """Return one row per acknowledged segment with its frame number, the ACK's frame number, and `ack_rtt` in seconds.

    Retransmissions are ignored. A segment matches the first later frame in the same file that comes from the peer and
    acknowledges exactly its end sequence number. Segments and ACKs are grouped by a shared key rather than joined, so
    a flood of duplicate segments and ACKs has linear cost instead of causing a many-to-many join explosion.
    """
    segment_len = f"bigint(tcp_len) + int({has_flag('tcp_flags', SYN)}) + int({has_flag('tcp_flags', FIN)})"
    stack_expr = f"""stack(2,
        false, {segment_len} > 0, ip_src, src_port, ip_dst, dst_port, pmod(tcp_seq + {segment_len}, {SEQUENCE_SPACE}),
        true, {has_flag("tcp_flags", ACK)}, ip_dst, dst_port, ip_src, src_port, tcp_ack
    ) AS (answers, takes_part, {", ".join(_ACK_JOIN_KEY)})"""
    candidates_df = (
        segments.filter(
            " AND ".join(
                f"{name} IS NOT NULL" for name in (file_column, *_SEGMENT_FIELDS)
            )
        )
        .selectExpr(file_column, "frame_no", "ts_us", stack_expr)
        .filter("takes_part")
    )
    ack_groups = SlicedGroups.of(
        candidates_df, [file_column, *_ACK_JOIN_KEY], ["frame_no"]
    ).with_totals({"sent": "min(if(answers, NULL, struct(frame_no, ts_us)))"})
    first_ack_aggs = {
        "ack_frame_no": "min(frame_no)",
        "segment_frame_no": "min(sent.frame_no)",
        "ack_rtt": micros_to_seconds("min_by(ts_us - sent.ts_us, frame_no)"),
    }
    return (
        ack_groups.rows.filter("answers AND frame_no > sent.frame_no")
        .groupBy(*ack_groups.group_columns)
        .agg(*aliased_columns(first_ack_aggs))
        .select(file_column, *first_ack_aggs)
    )


def add_round_trips(frames: DataFrame) -> DataFrame:
    """Add `tcp_analysis_ack_rtt` to decoded frames: the RTT of the segment that each frame acknowledges.

    Only frames with the ACK flag are joined. The matches are grouped by the join key so that Spark knows the key is
    unique and can eliminate the join from queries that do not read the new column.
    """
    acks_by_frame = match_acknowledgements(frames, "file_path").groupBy(
        "file_path", *aliased_columns({"frame_no": "ack_frame_no"})
    )
    rtt_df = acks_by_frame.agg(
        *aliased_columns({"tcp_analysis_ack_rtt": "min(ack_rtt)"})
    )
    is_ack = has_flag("tcp_flags", ACK)
    joined_df = frames.filter(is_ack).join(rtt_df, ["file_path", "frame_no"], "left")
    return joined_df.unionByName(
        frames.filter(f"NOT {is_ack}"), allowMissingColumns=True
    )
