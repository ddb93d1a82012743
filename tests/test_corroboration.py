"""Test that corroboration avoids data skew on heavily attacked hosts and minimizes shuffled data."""

from tests.building import make_packet_row, make_standardized_packets_df
from tests.comparing import assert_same_rows
from wiresift.frames import local_frame
from wiresift.operators import incidents
from wiresift.operators.intervals import total_overlapping
from wiresift.operators.threats import collect_alerts


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplicates_lookups_for_episodes_with_same_host_and_period(
    spark, monkeypatch
):
    # Synthetic attack and evidence.
    episodes_df = local_frame(
        spark,
        [("connection", f"bot{i}", "victim", 10, 10 + i % 2) for i in range(200)],
        "threat string, src_ip string, dst_ip string, first_window bigint, last_window bigint",
    )
    connections_df = local_frame(
        spark,
        [("netflow", "victim", "bot0", 600_000_000, 600_000_000, 70)],
        "origin string, src_ip string, dst_ip string, start_us bigint, end_us bigint, byte_count bigint",
    )
    attempts_df = local_frame(
        spark,
        [("victim", 780_000_000, False)],
        "src_ip string, ts_us bigint, succeeded boolean",
    )
    lookup_counts = []
    original_total_overlapping = incidents.total_overlapping

    def total_overlapping_spy(periods_df, *args):
        lookup_counts.extend(
            count for _, count in periods_df.groupBy("subject").count().collect()
        )
        return original_total_overlapping(periods_df, *args)

    monkeypatch.setattr(incidents, "total_overlapping", total_overlapping_spy)
    evidence_df = incidents.corroborate_episodes(
        episodes_df, connections_df, attempts_df
    )
    expected = [(f"bot{i}", 70 * (i == 0), i % 2) for i in range(200)]
    assert_same_rows(
        evidence_df.select("src_ip", "netflow_bytes", "n_failed_logins"), expected
    )
    assert max(lookup_counts) == 2


def test_looks_up_logins_only_for_ips_with_failed_attempts(spark, monkeypatch):
    # Synthetic attacks and logins.
    ip_pairs = [
        ("bot", "victim"),
        ("bot", "victim"),
        ("quiet", "victim"),
        (None, "bot"),
        ("bot", "bot"),
        (None, None),
    ]
    episodes_df = local_frame(
        spark,
        [("connection", *pair, 10, 10) for pair in ip_pairs],
        "threat string, src_ip string, dst_ip string, first_window bigint, last_window bigint",
    )
    connections_df = local_frame(
        spark,
        [],
        "origin string, src_ip string, dst_ip string, start_us bigint, end_us bigint, byte_count bigint",
    )
    attempt_rows = [
        ("bot", 600_000_000, False),
        ("quiet", 600_000_000, True),
        (None, 600_000_000, False),
    ]
    attempts_df = local_frame(
        spark, attempt_rows, "src_ip string, ts_us bigint, succeeded boolean"
    )
    queried_ips = []

    def total_overlapping_spy(periods_df, *args):
        queried_ips.extend(
            row.low
            for row in periods_df.filter("subject.logins")
            .select("subject.low")
            .collect()
        )
        return total_overlapping(periods_df, *args)

    monkeypatch.setattr(incidents, "total_overlapping", total_overlapping_spy)
    evidence_df = incidents.corroborate_episodes(
        episodes_df, connections_df, attempts_df
    )
    expected = [
        ("bot", "victim", 2),
        ("quiet", "victim", 0),
        (None, "bot", 1),
        ("bot", "bot", 1),
    ]
    assert_same_rows(
        evidence_df.select("src_ip", "dst_ip", "n_failed_logins"), expected
    )
    assert queried_ips == ["bot"]


def test_total_overlapping_is_null_safe_and_does_not_duplicate_key_columns(spark):
    intervals_df = local_frame(
        spark,
        [(None, 1, 2, 5), (0, 2, 9, 7)] * 2,
        "key int, first int, last int, size bigint",
    )
    periods_df = local_frame(
        spark,
        [(None, 2, 3), (0, 0, 1), (0, 9, 9), (1, 2, 3)],
        "key int, first int, last int",
    )
    totals_df = total_overlapping(periods_df, intervals_df, ["key"], ["size"])
    assert "struct(" not in get_executed_plan(totals_df)
    assert_same_rows(
        totals_df, [(None, 2, 3, 10), (0, 0, 1, 0), (0, 9, 9, 14), (1, 2, 3, 0)]
    )


def test_port_scan_and_ddos_alerts_handle_duplicates_and_nulls_without_count_distinct(
    spark,
):
    scan_rows = [make_packet_row(1, "a:1", f"b:{port}") for port in range(20)] + [
        make_packet_row(1, "a:1", "b:0", tcp_dstport=None)
    ]
    flood_rows = [make_packet_row(2, f"bot{i % 10}:1", f"c:{i % 3}") for i in range(50)]
    null_src_rows = [row | {"ip_src": None} for row in scan_rows + flood_rows]
    alerts_df = collect_alerts(
        make_standardized_packets_df(
            spark, (scan_rows + flood_rows + null_src_rows) * 2
        )
    ).filter("threat IN ('port_scan', 'ddos')")
    assert "count(distinct" not in get_executed_plan(alerts_df)
    assert_same_rows(
        alerts_df, [("port_scan", 0, "a", "b", 20), ("ddos", 0, None, "c", 10)]
    )
