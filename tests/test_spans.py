"""Tests that a span's first packet is preserved when it is encoded as a single number."""

import random

import pytest

from tests.building import make_standardized_packets_df
from tests.comparing import assert_same_rows
from wiresift.operators.spans import (
    VOLUME_MEASURES,
    combine_single_address_spans,
    combine_spans_by_period,
    packet_spans,
    single_packet_spans,
)


@pytest.mark.parametrize("timeout", [0, 120, 10**6])
def test_hash_and_sort_aggregation_select_same_first_packets(spark, timeout):
    rng = random.Random(timeout)
    values_by_column = {
        "source_file": ["a.pcap", "b.pcap", None],
        "frame_no": [None, -(2**63), -1, 0, 1, 2**28 - 1, 2**28, 2**63 - 1],
        "ts_us": [
            None,
            -(2**31) - 1,
            -1,
            0,
            120_000_000,
            2**31 - 1,
            1_741_975_200_000_000,
        ],
        **dict.fromkeys(["ip_src", "ip_dst"], [None, "", "NA", "x"]),
        **dict.fromkeys(["tcp_srcport", "tcp_dstport"], [None, 1, 2]),
    }
    rows = [
        {name: rng.choice(values) for name, values in values_by_column.items()}
        for _ in range(6000)
    ]
    packets_df = make_standardized_packets_df(spark, rows).coalesce(2)
    hash_agg_df = packet_spans(packets_df, VOLUME_MEASURES, timeout)
    per_packet_df = single_packet_spans(packets_df, VOLUME_MEASURES)
    assert_same_rows(
        combine_spans_by_period(hash_agg_df, VOLUME_MEASURES, timeout),
        combine_spans_by_period(per_packet_df, VOLUME_MEASURES, timeout),
    )


def test_packets_with_null_destination_combine_into_one_span(spark):
    packets_df = make_standardized_packets_df(
        spark, [{"ts_us": i, "ip_src": f"s{i}"} for i in range(500)]
    )
    combined_df = combine_single_address_spans(
        packet_spans(packets_df, VOLUME_MEASURES), VOLUME_MEASURES
    )
    assert combined_df.select("src_ip", "pkt_count").collect() == [("s0", 500)]
