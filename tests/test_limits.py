"""Boundary tests for the queries, checking synthetic traffic at and around each threshold against hand-computed results."""

import math

import pytest

from tests.awkward_tables import write_table
from tests.building import make_packet_row
from tests.comparing import assert_same_rows
from wiresift.queries import hosts, sessions, threats, traffic


@pytest.fixture
def on_packets(spark, tmp_path):
    def run_query(query, rows):
        numbered_rows = [
            {"source_file": "normal.pcap", "frame_no": frame_no, **row}
            for frame_no, row in enumerate(rows, start=1)
        ]
        write_table(tmp_path, "packets", numbered_rows)
        return query(spark, str(tmp_path))

    return run_query


@pytest.fixture
def on_flows(spark, tmp_path):
    def run_query(query, rows):
        defaults = {"stime": 0.0, "saddr": "a", "daddr": "b", "dur": 1.0}
        write_table(
            tmp_path,
            "flow_records",
            [{"pkseqid": i, **defaults, **row} for i, row in enumerate(rows)],
        )
        return query(spark, str(tmp_path))

    return run_query


def scan(seconds, source, n_ports):
    return [
        make_packet_row(seconds, f"{source}:9", f"t:{port}")
        for port in range(101, 101 + n_ports)
    ]


def test_flow_keys_sort_addresses_lexicographically_and_ports_independently(on_packets):
    rows = [
        make_packet_row(1, "9.0:80", "10.0:100"),
        make_packet_row(2, "9.0:100", "10.0:80", source_file="b"),
    ]
    rows += [
        make_packet_row(
            None, "a:1", "b:2", ip_dst=None, tcp_srcport=None, ip_proto=None
        )
    ]
    assert_same_rows(
        on_packets(sessions.flow_keys, rows),
        [
            ("10.0_9.0_80_100_6", 2, 2, 1_000_000, 2_000_000),
            ("NA_NA_2_2_NA", 1, 1, None, None),
        ],
    )


def test_host_window_stats_count_null_as_distinct_value(on_packets):
    rows = [
        make_packet_row(0, "a:1", "b:80"),
        make_packet_row(1, "a:1", "b:80", frame_len=90),
    ]
    rows += [
        make_packet_row(
            59.999999,
            "a:1",
            "b:80",
            ip_dst=None,
            tcp_dstport=None,
            udp_dstport=80,
            frame_len=30,
        )
    ]
    rows += [
        make_packet_row(60, "a:1", "b:80"),
        make_packet_row(61, "a:1", "b:80", frame_len=None),
        make_packet_row(-0.5, "a:1", "b:80"),
    ]
    assert_same_rows(
        on_packets(hosts.host_window_stats, rows),
        [("a", 0, 3, 2, 2, 60.0), ("a", 1, 2, 1, 1, None), ("a", -1, 1, 1, 1, 60.0)],
    )


def test_source_inter_arrival_times_are_computed_across_flows(on_packets):
    rows = [
        make_packet_row(4, "a:1", "b:2"),
        make_packet_row(0, "a:1", "c:3"),
        make_packet_row(1, "a:5", "b:2"),
        make_packet_row(None, "a:1", "b:2"),
    ]
    rows += [make_packet_row(0, "z:1", "b:2"), make_packet_row(500, "z:1", "b:2")]
    cv = math.sqrt(2) / 2.000001
    assert_same_rows(
        on_packets(hosts.source_inter_arrival, rows).drop("source_file"),
        [
            ("a", 1, 4, None, cv),
            ("a", 2, 2, None, cv),
            ("a", 3, 3, 1.0, cv),
            ("a", 4, 1, 3.0, cv),
        ]
        + [("z", 1, 5, None, None), ("z", 2, 6, 500.0, None)],
    )


def test_forward_direction_matches_initiator_address_and_port(on_packets):
    rows = [
        make_packet_row(0, "a:1", "b:2", frame_len=100),
        make_packet_row(1, "b:2", "a:1", frame_len=49),
    ]
    rows += [
        make_packet_row(121, "a:2", "b:1", frame_len=None),
        make_packet_row(241.000001, "b:2", "a:1"),
    ]
    assert_same_rows(
        on_packets(sessions.session_directions, rows),
        [
            ("a_b_1_2_6_1", 1, 2, 100, 49, 2.0, 1 / 3),
            ("a_b_1_2_6_2", 1, 0, 60, 0, 60.0, 1.0),
        ],
    )


def test_gap_equal_to_timeout_does_not_split_session(on_packets):
    rows = [make_packet_row(seconds, "a:1", "b:2") for seconds in (0, 30, 90, 210)]
    assert_same_rows(
        on_packets(sessions.session_timeout_comparison, rows),
        [(30, 3, 2, 1, 2, 10.0), (60, 2, 1, 1, 3, 45.0), (120, 1, 0, 0, 4, 210.0)],
    )


def test_resource_access_frequency_by_minute(on_flows):
    rows = [{"stime": start, "dport": 80} for start in (0.0, 59.9, 60.0)] + [
        {},
        {"dur": -1.0},
        {"dur": math.nan},
    ]
    assert_same_rows(
        on_flows(hosts.resource_access_frequency, rows),
        [("a", "b", 80, 3, 0.75, 2, 2), ("a", "b", None, 1, 0.25, 1, 1)],
    )


def test_host_deviation_requires_ten_minutes_of_history_and_count_above_threshold(
    on_packets,
):
    # Five 1s, five 3s and one 2 have a mean of 2 and a sample standard deviation of 1.
    history = [1, 3] * 5 + [2]
    counts_by_host = {
        "nine": [1] * 9 + [9],
        "ten": [1] * 10 + [2],
        "equal": [*history, 5],
        "above": [*history, 6],
    }
    packet_steps = [
        (host, step)
        for host in counts_by_host
        for step, n_packets in enumerate(counts_by_host[host])
        for _ in range(n_packets)
    ]
    rows = [
        make_packet_row(120 * step, f"{host}:1", "t:2") for host, step in packet_steps
    ]
    assert_same_rows(
        on_packets(hosts.host_baseline_deviation, rows),
        [("ten", 20, 2, 10, 1.0, 0.0), ("above", 22, 6, 11, 2.0, 1.0)],
    )


def test_indicators_at_threshold_boundaries(on_packets):
    session_times = [
        [0],
        [0, 0.5, 0.999999],
        [0, 0.5, 1],
        [0, 0, 0, 0.004],
        [0, 0, 0, 0.003999],
        [None],
    ]
    rows = [
        make_packet_row(seconds, f"a:{port}", "b:99")
        for port, times in enumerate(session_times)
        for seconds in times
    ]
    for port, (end, size) in enumerate([(59, 500_001), (59, 500_000), (60, 500_001)]):
        rows += [
            make_packet_row(
                seconds, f"c:{port}", "d:99", frame_len=size, source_file="exfil.pcap"
            )
            for seconds in (0, end)
        ]
    assert_same_rows(
        on_packets(threats.indicators_by_label, rows),
        [("Normal", 5, 2, 2, 1, 0), ("Theft", 3, 0, 0, 0, 1)],
    )


def test_indicator_precision_and_recall(on_flows):
    records = [
        ("RECONNAISSANCE", 3, 0.9),
        ("Reconnaissance", 4, 0.9),
        ("Reconnaissance ", 3, 0.9),
    ]
    records += [("DoS", 1001, 1.0), ("DDoS", 1000, 1.0), (None, 1, 0.0)]
    rows = [
        {"category": label, "pkts": n_packets, "dur": duration, "bytes": 1_000_000}
        for label, n_packets, duration in records
    ]
    assert_same_rows(
        on_flows(threats.indicator_quality, rows),
        [
            ("scan", 1, 1, 1, 2, 0.5, 0.5),
            ("flood", 1, 0, 1, 3, 1.0, 0.5),
            ("exfil", 0, 0, 0, 5, None, None),
        ],
    )


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(on_flows):
    rows = [{"bytes": size} for size in (0, 1023, 1024, 29 * 1024, 30 * 1024, None)]
    expected = [
        (bin_no, bin_no - 1.0, float(bin_no), {1: 2, 2: 1, 30: 2}.get(bin_no, 0))
        for bin_no in range(1, 31)
    ]
    assert_same_rows(on_flows(traffic.volume_histogram, rows), expected)


def test_port_classes_and_subtotals(on_flows):
    rows = [
        {"proto": "tcp", "dport": port, "pkts": 2}
        for port in (1023, 1024, 1883, 49151, 49152)
    ]
    assert_same_rows(
        on_flows(
            traffic.traffic_statistics, [*rows, {"saddr": "z", "dur": 7.0, "bytes": 5}]
        ),
        [
            ("detail", "tcp", "well_known", 1, 2, 0, 1, 0, 1.0),
            ("detail", "tcp", "registered", 3, 6, 0, 1, 1, 1.0),
            ("detail", "tcp", "dynamic", 1, 2, 0, 1, 0, 1.0),
            ("detail", None, "unknown", 1, 0, 5, 1, 0, 7.0),
            ("protocol", "tcp", None, 5, 10, 0, 1, 1, 1.0),
            ("protocol", None, None, 1, 0, 5, 1, 0, 7.0),
            ("total", None, None, 6, 10, 5, 2, 1, 2.0),
        ],
    )


@pytest.mark.parametrize(
    ("minute", "size", "expected"),
    [(29, 99, []), (30, 60, []), (30, 61, [(30, 61, 60.0, 0.0)])],
)
def test_spike_requires_thirty_minutes_of_history_and_volume_above_baseline(
    on_packets, minute, size, expected
):
    rows = [
        make_packet_row(60 * i, "a:1", "b:2", frame_len=size if i == minute else 60)
        for i in range(minute + 1)
    ]
    assert_same_rows(on_packets(traffic.traffic_spikes, rows), expected)


def test_spike_contributors_break_ties_by_address_and_include_null_sources_in_total(
    on_packets,
):
    rows = [make_packet_row(60 * minute, "a:1", "b:2") for minute in range(30)]
    rows += [
        make_packet_row(
            1800, f"{source}:1", "t:2", frame_len=200 if source == "f" else 100
        )
        for source in "fedcba"
    ]
    rows += [make_packet_row(1800, "a:1", "t:2", ip_src=None, frame_len=300)]
    assert_same_rows(
        on_packets(traffic.spike_contributors, rows),
        [(30, 1, "f", "t", 1, 200, 0.2)]
        + [(30, rank, host, "t", 1, 100, 0.1) for rank, host in enumerate("abcd", 2)],
    )


def test_port_scan_requires_twenty_distinct_ports_in_one_minute(on_packets):
    rows = (
        scan(0, "twenty", 20)
        + scan(1, "twenty", 1)
        + scan(0, "nineteen", 19)
        + scan(60, "nineteen", 20)[19:]
    )
    rows += [
        make_packet_row(0, "nineteen:9", "t:0", tcp_dstport=None, udp_dstport=port)
        for port in (101, None)
    ]
    assert_same_rows(
        on_packets(threats.port_scans, rows), [("twenty", "t", 0, 20, 101, 120, 21)]
    )


def test_network_sweep_requires_twenty_distinct_hosts_on_one_port(on_packets):
    rows = [
        make_packet_row(0, "a:9", f"t{host}:{port}")
        for port, n_hosts in ((22, 20), (23, 19))
        for host in range(n_hosts)
    ]
    assert_same_rows(
        on_packets(threats.network_sweeps, rows * 2), [("a", 6, 22, 0, 20, 40)]
    )


def test_ddos_requires_ten_sources_and_one_hundred_packets(on_packets):
    floods = {"hit": (10, 100), "few_packets": (10, 99), "few_sources": (9, 100)}
    rows = [
        make_packet_row(0, f"s{i % n_sources}:1", f"{target}:2")
        for target, (n_sources, n_packets) in floods.items()
        for i in range(n_packets)
    ]
    assert_same_rows(
        on_packets(threats.ddos_targets, rows), [("hit", 0, 10, 100, 6000)]
    )


def test_suspicious_hosts_returns_top_twenty_and_breaks_ties_by_address(on_packets):
    rows = [row for host in range(10, 31) for row in scan(0, f"h{host}", 1)] + scan(
        0, "z", 2
    )
    rows += [make_packet_row(seconds, "z:1", "u:2") for seconds in (0, 5)]
    assert_same_rows(
        on_packets(threats.suspicious_hosts, rows),
        [(1, "z", 2, 2, 0, 0, 1, 3)]
        + [(rank, f"h{rank + 8}", 1, 1, 0, 0, 1, 1) for rank in range(2, 21)],
    )


def test_one_minute_gap_ends_attack_episode(on_packets):
    rows = [
        row
        for minute, n_ports in {0: 20, 1: 25, 2: 25, 4: 21}.items()
        for row in scan(60 * minute, "a", n_ports)
    ]
    assert_same_rows(
        on_packets(threats.attack_episodes, rows).filter("threat = 'port_scan'"),
        [
            ("port_scan", "a", "t", 0, 2, 3, 25, 1),
            ("port_scan", "a", "t", 4, 4, 1, 21, 4),
        ],
    )
