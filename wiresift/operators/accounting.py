"""Per-file audit of a capture run: how many packets reached the dataset and why the rest were excluded."""

from pyspark.sql import DataFrame

from wiresift.frames import aliased_columns
from wiresift.operators.flows import valid_flows
from wiresift.operators.packets import HAS_ADDRESSES, IS_USABLE_PACKET
from wiresift.sources.captures import FILE_STATUS_EXPR

_FRAME_COUNTS = {
    "n_packets": "count(frame_no)",
    "n_no_time": "count_if(frame_no IS NOT NULL AND ts_us IS NULL)",
    "n_no_address": f"count_if(ts_us IS NOT NULL AND NOT ({HAS_ADDRESSES}))",
    "n_kept": f"count_if({IS_USABLE_PACKET})",
}
_EXCLUSION_REASON = """CASE WHEN n_kept > 0 THEN NULL WHEN status != 'ok' THEN status
                  WHEN n_packets = 0 THEN 'no_frames' ELSE 'no_usable_frames' END"""


def audit_captures(
    file_listing: DataFrame, scan_results: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return one audit row per listed file, given the `scan_captures` output and sessions with a `file_path` column.

    `status` is the read status, or `ignored` for a file that is not a capture. `reason` explains why a file produced
    no usable packets. `n_sessions` counts the valid sessions that started in the file.
    """
    frame_counts = scan_results.groupBy("file_path").agg(
        *aliased_columns({"status": FILE_STATUS_EXPR, **_FRAME_COUNTS})
    )
    session_counts = (
        valid_flows(sessions)
        .groupBy("file_path")
        .agg(*aliased_columns({"n_sessions": "count(1)"}))
    )
    return (
        file_listing.join(frame_counts, "file_path", "left")
        .join(session_counts, "file_path", "left")
        .fillna(
            {"status": "ignored", **dict.fromkeys([*_FRAME_COUNTS, "n_sessions"], 0)}
        )
        .selectExpr(
            "file_path",
            "status",
            f"{_EXCLUSION_REASON} AS reason",
            *_FRAME_COUNTS,
            "n_sessions",
        )
    )
