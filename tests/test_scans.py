"""Tests for input scan counts and edge-case row handling in end-to-end jobs. All traffic is synthetic."""

import pytest

from tests.building import (
    make_decoded_packets_df,
    make_packet_row,
    make_standardized_packets_df,
)
from tests.comparing import assert_same_rows
from wiresift.operators.hosts import add_source_timing, window_behaviour
from wiresift.operators.session_features import compute_session_features
from wiresift.operators.sessions import directions_by_period
from wiresift.plans.packet_features import build_packet_features
from wiresift.plans.session_store import SessionStore
from wiresift.sources.tables import read_packets

pytestmark = pytest.mark.usefixtures("small_slices")

EDGE_CASE_PACKETS = [
    *[make_packet_row(None, "a:1", "b:2", frame_no=7)] * 2,
    make_packet_row(None, "b:2", "a:1", frame_len=None),
    make_packet_row(None, "c:1", "b:2", ip_dst=None),
    make_packet_row(1, "c:1", "b:2", ip_dst=None),
    make_packet_row(2, "d:1", "b:2", ip_dst=None, frame_len=100),
    make_packet_row(3, "a:1", "b:2"),
]


@pytest.fixture
def passes(spark, tmp_path):
    """Return a function that writes packets to Parquet, runs a job on them, and counts the job's full input scans."""

    def count_scans(rows, job):
        make_decoded_packets_df(spark, rows).coalesce(1).write.parquet(
            f"{tmp_path}/packets.parquet"
        )
        packets_df = read_packets(spark, str(tmp_path))
        status_store = spark.sparkContext._jsc.sc().statusStore()
        spark.sparkContext.setJobGroup(str(tmp_path), "counted")
        try:
            job(packets_df)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(str(tmp_path))
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            status_store.lastStageAttempt(stage_id).inputRecords() // len(rows)
            for stage_id in stage_ids
        )

    return count_scans


def test_build_packet_features_scans_input_seven_times(passes):
    flood_rows = [make_packet_row(i / 2, "a:1", f"t:{i % 3}") for i in range(300)]
    assert (
        passes(
            flood_rows + EDGE_CASE_PACKETS,
            lambda packets_df: build_packet_features(packets_df).collect(),
        )
        == 7
    )


def test_null_timestamps_share_one_period_with_null_totals(spark):
    directions_df = directions_by_period(
        make_standardized_packets_df(spark, EDGE_CASE_PACKETS), 120
    )
    expected = [
        ("a_b_1_2_6", None, 3, None, None, None, None),
        ("a_b_1_2_6", 0, 1, 1, 0, 60, 0),
        ("NA_NA_1_2_6", None, 1, None, None, None, None),
        ("NA_NA_1_2_6", 0, 2, 1, 1, 60, 100),
    ]
    assert_same_rows(directions_df, expected)


def test_window_aggregates_are_complete_across_slice_boundaries(spark):
    timestamps = [None] * 130 + [i - 100 for i in range(250)] + [500] * 130
    rows = [
        make_packet_row(ts, "a:1", f"t{i % 70}:{i % 90}", frame_no=i // 200)
        for i, ts in enumerate(timestamps)
    ]
    packets_df = make_standardized_packets_df(
        spark, rows + [row | {"ip_src": None} for row in rows]
    )
    expected_df = window_behaviour(packets_df)
    assert_same_rows(
        add_source_timing(packets_df, 60).select(*expected_df.columns).distinct(),
        expected_df,
    )


def test_merge_scans_input_once_for_captures_and_once_for_sessions(
    spark, passes, tmp_path
):
    rows = [make_packet_row(i / 2, "a:1", f"t:{i % 3}") for i in range(300)]
    assert (
        passes(rows + EDGE_CASE_PACKETS, SessionStore(spark, f"{tmp_path}/store").merge)
        == 2
    )


def test_incremental_merges_match_batch_run_on_edge_case_packets(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    late_df, early_df = (
        make_standardized_packets_df(spark, EDGE_CASE_PACKETS, name)
        for name in ("b.pcap", "a.pcap")
    )
    null_file_df = make_standardized_packets_df(spark, EDGE_CASE_PACKETS, None)
    assert [
        store.merge(batch_df)
        for batch_df in (
            late_df.limit(0),
            late_df,
            early_df.union(null_file_df),
            late_df,
        )
    ] == [0, 1, 2, 0]
    columns = "session_id src_ip dst_ip source_file start_us end_us pkt_count byte_count tcp_flags_agg".split()
    assert_same_rows(
        store.sessions().select(*columns),
        compute_session_features(late_df.union(early_df)).select(*columns),
    )
