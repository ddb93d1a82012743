"""Tests for sessionization and session features, using hand-computed cases."""

import math
import random

import pytest

from tests.awkward_tables import SEGMENTS_SCHEMA
from tests.building import (
    make_decoded_packets_df,
    make_packet_row,
    make_standardized_packets_df,
)
from tests.comparing import assert_same_rows
from wiresift.errors import InputError
from wiresift.frames import local_frame
from wiresift.operators.packets import standardize_packets
from wiresift.operators.round_trips import match_acknowledgements
from wiresift.operators.session_features import (
    compute_session_features,
    pool_flag_entropy,
    build_session_table,
)
from wiresift.operators.sessions import (
    assign_sessions,
    direction_totals,
    directions_by_period,
)
from wiresift.operators.slices import SLICE_ROWS_SETTING
from wiresift.sources.tables import read_packets

CLIENT, BROKER = "10.0.0.1:50000", "10.0.0.2:1883"
CONVERSATIONS = [
    make_packet_row(1000.0, CLIENT, BROKER, tcp_flags="0x0002"),
    make_packet_row(1000.5, BROKER, CLIENT, tcp_flags="0x0012"),
    make_packet_row(1120.5, CLIENT, BROKER, tcp_flags="0x0018", frame_len=120),
    make_packet_row(1241.0, BROKER, CLIENT, tcp_flags="0x0011"),
    {
        "ts_us": 1000_000_000,
        "ip_src": "10.0.0.3",
        "ip_dst": "10.0.0.2",
        "ip_proto": 1,
        "frame_len": 98,
        "icmp_type": 8,
    },
    {
        "ts_us": 1000_250_000,
        "ip_src": "10.0.0.2",
        "ip_dst": "10.0.0.3",
        "ip_proto": 1,
        "frame_len": 98,
        "icmp_type": 0,
    },
    {"ts_us": 1001_000_000, "frame_len": 42},
]


def capture_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_session_table_matches_hand_computed_values(spark):
    columns = """session_id src_ip pkt_count byte_count duration tcp_flags_agg mean_iat icmp_type_mode tcp_flag_entropy
                 is_bidirectional is_iot_proto scan_indicator flood_indicator"""
    assert_same_rows(
        build_session_table(make_standardized_packets_df(spark, CONVERSATIONS)).select(
            *columns.split()
        ),
        [
            (
                "10.0.0.1_10.0.0.2_1883_50000_6_1",
                "10.0.0.1",
                3,
                240,
                120.5,
                26,
                60.25,
                None,
                math.log2(3),
                1,
                1,
                0,
                0,
            ),
            (
                "10.0.0.1_10.0.0.2_1883_50000_6_2",
                "10.0.0.2",
                1,
                60,
                0.0,
                17,
                120.5,
                None,
                1.0,
                0,
                0,
                1,
                1,
            ),
            (
                "10.0.0.2_10.0.0.3_NA_NA_1_1",
                "10.0.0.3",
                2,
                196,
                0.25,
                None,
                0.25,
                0,
                0.0,
                0,
                0,
                1,
                0,
            ),
            ("NA_NA_NA_NA_NA_1", None, 1, 42, 0.0, None, None, None, 0.0, 0, 0, 1, 1),
        ],
    )


def test_pooled_entropy_is_computed_over_all_flags(spark):
    pooled_df = pool_flag_entropy(
        build_session_table(
            make_standardized_packets_df(spark, CONVERSATIONS), labelled=False
        )
    )
    assert len(pooled_df.columns) == 50
    assert_same_rows(pooled_df.select("tcp_flag_entropy"), [(math.log2(5),)] * 4)


def test_indicator_thresholds_are_exclusive(spark):
    scan_boundary_rows = [make_packet_row(ts, "a:1", "b:1") for ts in (0, 1)]
    flood_boundary_rows = [
        make_packet_row(ts, "a:2", "b:2")
        for ts in (0, 0.001, 0.002, 0.005, 0.006, 0.007, 0.007)
    ]
    exfil_boundary_rows = [make_packet_row(0, "a:3", "b:3", frame_len=1_000_000)]
    packets_df = make_standardized_packets_df(
        spark, scan_boundary_rows + flood_boundary_rows + exfil_boundary_rows
    )
    sessions = build_session_table(packets_df).orderBy("src_port").collect()
    assert (
        sessions[0].scan_indicator,
        sessions[1].flood_indicator,
        sessions[2].exfil_indicator,
    ) == (0, 0, 0)


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("timeout", [0, 0.001, 30, 10**6])
def test_session_features_match_sort_based_sessionization(spark, awkward_dir, timeout):
    packets_df = read_packets(spark, awkward_dir)
    intra_session_gap_expr = f"if(gap_us <= {timeout} * 1e6, gap_us / 1e6, NULL) AS gap"
    gaps_df = assign_sessions(packets_df, timeout).selectExpr(
        "session_id", intra_session_gap_expr
    )
    gaps_df.createOrReplaceTempView("gaps")
    assert_same_rows(
        compute_session_features(packets_df, timeout, "session").select(
            "session_id", "pkt_count", "n_gaps", "max_iat", "std_iat"
        ),
        spark.sql(
            "SELECT session_id, count(1), count(gap), max(gap), stddev(gap) FROM gaps GROUP BY session_id"
        ),
    )


def test_session_table_is_invariant_to_row_order_partitioning_and_slicing(
    spark, small_data_dir, configure
):
    packets_df = read_packets(spark, small_data_dir)
    expected = build_session_table(packets_df).collect()
    configure(SLICE_ROWS_SETTING, 7)
    assert_same_rows(
        build_session_table(
            packets_df.repartition(5, "frame_no").sortWithinPartitions("frame_len")
        ),
        expected,
    )


def test_std_iat_preserves_microsecond_beacon_jitter(spark):
    beacon_rows = [
        make_packet_row(60 * i + i % 2 * 1e-6, CLIENT, BROKER) for i in range(101)
    ]
    assert build_session_table(
        make_standardized_packets_df(spark, beacon_rows)
    ).first().std_iat == pytest.approx(1e-6 * math.sqrt(100 / 99), rel=1e-12)


def test_error_lists_missing_key_columns(spark):
    decoded_df = make_decoded_packets_df(spark, CONVERSATIONS).drop(
        "ip_dst", "tcp_srcport", "udp_srcport"
    )
    with pytest.raises(InputError, match="ip_dst, src_port"):
        standardize_packets(decoded_df)


def test_accepts_dotted_column_names_and_missing_optional_fields(spark):
    schema = "ts_us bigint, `ip.src` string, `ip.dst` string, `udp.srcport` int, `udp.dstport` int, `ip.proto` int"
    session = build_session_table(
        standardize_packets(local_frame(spark, [(5, "b", "a", 9, 53, 17)], schema))
    ).first()
    assert session.session_id == "a_b_9_53_17_1"
    assert (session.byte_count, session.mean_ttl, session.label) == (0, None, "Unknown")


def test_session_features_plan_has_one_shuffle_and_no_python_udfs(
    spark, small_data_dir, capsys
):
    plan = capture_explain_output(
        compute_session_features(
            read_packets(spark, small_data_dir), iat_scope="flow", untimed=False
        ),
        capsys,
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_prunes_input_columns_of_unselected_features(
    spark, small_data_dir, capsys, configure
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    plan = capture_explain_output(
        compute_session_features(read_packets(spark, small_data_dir)).select(
            "session_id", "byte_count"
        ),
        capsys,
    )
    assert "frame_len" in plan and "dns_qry_name" not in plan and "ip_ttl" not in plan


def test_segment_matches_only_first_subsequent_ack(spark):
    def make_segment_row(frame_no, flags, seq, size):
        return "f", frame_no, frame_no * 1000, "a", "b", 1, 2, flags, seq, 0, size

    def make_ack_row(frame_no, ack, source_file="f"):
        return source_file, frame_no, frame_no * 1000, "b", "a", 2, 1, 16, 9, ack, 0

    rows = [
        make_ack_row(1, 0),
        make_segment_row(2, 2, 2**32 - 1, 0),
        make_segment_row(3, 2, 2**32 - 1, 0),
        make_ack_row(4, 0),
        make_ack_row(4, 0),
        make_ack_row(5, 0),
    ]
    rows += [
        make_segment_row(6, 17, 0, 10),
        make_ack_row(7, 10),
        make_ack_row(8, 11, "other"),
        make_ack_row(9, 11),
        make_segment_row(10, 16, 11, 5),
    ]
    assert_same_rows(
        match_acknowledgements(local_frame(spark, rows, SEGMENTS_SCHEMA)),
        [("f", 4, 2, 0.002), ("f", 9, 6, 0.003)],
    )


def test_directions_by_period_distinguishes_all_senders_in_a_flow(spark):
    rng = random.Random(3)
    # Synthetic addresses; the last two pairs collide on the same flow ID.
    address_pairs = [("a", "b"), ("a", "a"), ("x_y", "z"), ("x", "y_z")]
    rows = []
    for i in range(1500):
        addresses = dict(
            zip(("ip_src", "ip_dst"), rng.sample(rng.choice(address_pairs), 2))
        )
        ports = {
            name: rng.choice([None, 1, 2]) for name in ("tcp_srcport", "tcp_dstport")
        }
        ts = i % 8 * 1200 + rng.randrange(1, 100)
        size = rng.choice([None, 60, 1500])
        rows.append(
            make_packet_row(ts, "a:1", "b:2", frame_len=size, **addresses, **ports)
        )
    packets_df = make_standardized_packets_df(spark, rows)
    total_columns = ("packets_fwd", "packets_bwd", "bytes_fwd", "bytes_bwd")
    expected_df = direction_totals(packets_df).selectExpr(
        "regexp_replace(session_id, '_[0-9]+$', '')", *total_columns
    )
    assert_same_rows(
        directions_by_period(packets_df, 120).select("flow_id", *total_columns),
        expected_df,
    )
