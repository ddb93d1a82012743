"""Tests that sketch estimates stay within their documented error bounds of the exact counts."""

import pytest

from tests.comparing import assert_same_rows
from wiresift.operators.sketches import estimate_fanout, estimate_top_talkers
from wiresift.sources.tables import read_flow_records, read_packets


@pytest.fixture(params=["awkward", "more hosts than the sketches hold"])
def packets(spark, awkward_dir, request):
    if request.param == "awkward":
        return read_packets(spark, awkward_dir)
    return spark.range(400_000).selectExpr(
        "id * 20000 AS ts_us",
        "concat('s', id % 3) AS ip_src",
        "concat('d', if(id % 5 = 0, int(sqrt(id % 1999)), id)) AS ip_dst",
        "int(if(id % 3 = 0, NULL, id % 65536)) AS dst_port",
    )


def test_fanout_estimates_are_within_error_bounds(spark, packets):
    exact_df = spark.sql(
        """SELECT ip_src, hour_no, count(1), count(DISTINCT ip_dst), count(DISTINCT dst_port)
           FROM (SELECT *, floor(ts_us / 3600000000) AS hour_no FROM {packets})
           WHERE ts_us IS NOT NULL AND ip_src IS NOT NULL AND ip_dst IS NOT NULL
           GROUP BY ip_src, ROLLUP (hour_no)""",
        packets=packets,
    )
    exact_counts, estimates = (
        {row[:2]: row[2:] for row in df.collect()}
        for df in (exact_df, estimate_fanout(packets))
    )
    assert estimates.keys() == exact_counts.keys()
    for key, (n_packets, *distinct_counts) in exact_counts.items():
        assert estimates[key][0] == n_packets and list(
            estimates[key][1:]
        ) == pytest.approx(distinct_counts, rel=0.03)
    duplicated_fanout_df = estimate_fanout(packets.union(packets).repartition(5))
    assert_same_rows(
        duplicated_fanout_df.drop("pkt_count"),
        estimate_fanout(packets).drop("pkt_count"),
    )


def test_top_talker_estimates_are_within_error_bounds(packets):
    top_talkers = estimate_top_talkers(packets).collect()
    for direction, column in (("sent", "ip_src"), ("received", "ip_dst")):
        exact_counts = dict(
            packets.dropna(subset=column).groupBy(column).count().collect()
        )
        n_total, reported = sum(exact_counts.values()), [
            row for row in top_talkers if row.direction == direction
        ]
        assert (
            {row.host_ip for row in reported}
            >= {host for host, n in exact_counts.items() if n >= n_total / 200}
            != set()
        )
        for row in reported:
            assert row.n_total == n_total and exact_counts[row.host_ip] >= n_total / 400
            assert abs(row.approx_packets - exact_counts[row.host_ip]) <= n_total / 1000
