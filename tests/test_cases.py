"""Test incidents, corroboration, beacons and attribution against hand-computed results. All data is synthetic."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.building import make_packet_row, make_standardized_packets_df
from tests.comparing import assert_same_rows
from wiresift.frames import local_frame
from wiresift.operators.beacons import detect_beacons
from wiresift.operators.incidents import corroborate_episodes, group_incidents
from wiresift.operators.intervals import join_as_of, total_overlapping
from wiresift.operators.logins import attribute_traffic

MICROS_PER_MINUTE = 60_000_000
EPISODES_SCHEMA = "threat string, src_ip string, dst_ip string, first_window bigint, last_window bigint"
CONNECTIONS_SCHEMA = "origin string, src_ip string, dst_ip string, start_us bigint, end_us bigint, byte_count bigint"
ATTEMPTS_SCHEMA = "user_name string, src_ip string, host string, ts_us bigint, line_id bigint, succeeded boolean"
LOGOUTS_SCHEMA = "user_name string, host string, ts_us bigint, line_id bigint"


def test_groups_overlapping_or_adjacent_episodes_sharing_an_ip(spark):
    shared_incident = (2, 4, 4, 3, 0, 31)
    expected = {
        ("port_scan", "a", "b", 0, 20): shared_incident,
        ("connection", "c", "b", 2, 3): shared_incident,
        ("connection", "b", "d", 21, 30): shared_incident,
        ("ddos", None, "d", 31, 31): shared_incident,
        ("connection", "c", "c", 5, 6): (4, 1, 1, 1, 5, 6),
        ("ddos", None, "e", 0, 0): (1, 1, 1, 1, 0, 0),
        ("spike", None, None, 0, 40): (3, 1, 0, 1, 0, 40),
    }
    incidents_df = group_incidents(local_frame(spark, expected, EPISODES_SCHEMA))
    assert_same_rows(
        incidents_df,
        [(*episode[:4], *incident) for episode, incident in expected.items()],
    )


@pytest.mark.usefixtures("small_slices")
def test_long_host_chain_ending_in_flood_forms_one_incident(spark):
    hosts = random.Random(0).sample(range(1000), 61)
    chain = [
        ("connection", str(source), str(target), 0, 0)
        for source, target in zip(hosts, hosts[1:])
    ]
    flood = [("connection", f"bot{i}", str(hosts[-1]), 1, 1) for i in range(3000)]
    incidents_df = group_incidents(local_frame(spark, chain + flood, EPISODES_SCHEMA))
    assert_same_rows(
        incidents_df.groupBy(incidents_df.columns[4:]).count(),
        [(1, 3060, 3061, 1, 0, 1, 3060)],
    )


def test_evidence_must_match_episode_ips_and_overlap_its_time_range(spark):
    episodes = [
        ("port_scan", "a", "b", 10, 11),
        ("ddos", None, "b", 10, 11),
        ("connection", "b", "b", 10, 11),
    ]
    episodes += [("connection", "x", "y", -5, -5), ("spike", None, None, 10, 11)]
    start_us = 8 * MICROS_PER_MINUTE
    end_us = 14 * MICROS_PER_MINUTE
    connections = [
        ("netflow", "b", "a", 0, start_us, 1),
        ("netflow", "a", "b", 0, start_us - 1, 10),
        ("syslog", "a", "b", end_us - 1, 2 * end_us, 100),
        ("syslog", "a", "b", end_us, end_us, 1000),
        ("netflow", "c", "b", -(10**15), 10**15, 10_000),
        ("netflow", "b", "b", start_us, start_us, 100_000),
        ("syslog", "a", "a", start_us, start_us, 1_000_000),
    ]
    login_events = [
        ("a", start_us, False),
        ("b", end_us - 1, False),
        ("b", end_us, False),
    ]
    login_events += [("b", start_us, True), (None, start_us, False)]
    attempts = [
        ("root", src_ip, "host", ts_us, line_id, succeeded)
        for line_id, (src_ip, ts_us, succeeded) in enumerate(login_events)
    ]
    input_dfs = map(
        local_frame,
        [spark] * 3,
        (episodes, connections, attempts),
        (EPISODES_SCHEMA, CONNECTIONS_SCHEMA, ATTEMPTS_SCHEMA),
    )
    expected_evidence = [
        (1, 1, 1, 100, 2),
        (3, 110_001, 1, 100, 1),
        (3, 110_001, 1, 100, 1),
        (0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        corroborate_episodes(*input_dfs),
        [episode + evidence for episode, evidence in zip(episodes, expected_evidence)],
    )


def test_overlap_totals_are_correct_when_cumulative_sum_overflows_long(spark):
    intervals_df = local_frame(
        spark,
        [(0, i, i, 2**62) for i in range(5)],
        "key int, first int, last int, size bigint",
    )
    periods_df = local_frame(spark, [(0, 4, 9)], "key int, first int, last int")
    assert total_overlapping(periods_df, intervals_df, ["key"], ["size"]).collect() == [
        (0, 4, 9, 2**62)
    ]


def test_beacon_contact_count_median_gap_and_jitter_threshold(spark):
    def make_packets(src_ip, gaps):
        return [
            make_packet_row(time, f"{src_ip}:1", "server:443")
            for time in accumulate(gaps, initial=0)
        ]

    rows = (
        make_packets("steady", [60] * 8 + [9000]) * 2
        + make_packets("few", [60] * 8)
        + make_packets("chatty", [1] * 50)
    )
    rows += make_packets("limit", [6] * 4 + [8] + [10] * 4) + make_packets(
        "beyond", [5.999999] * 4 + [8] + [10.000001] * 4
    )
    rows += make_packets("bursts", [1, 1, 1.000001] * 5 + [1, 4] * 5)
    assert_same_rows(
        detect_beacons(make_standardized_packets_df(spark, rows)).select(
            "ip_src", "n_contacts", "median_gap", "jitter", "is_beacon"
        ),
        [
            ("steady", 10, 60.0, 0.0, 1),
            ("limit", 10, 8.0, 0.25, 1),
            ("beyond", 10, 8.0, 2.000001 / 8, 0),
            ("bursts", 11, 4.0000005, 0.9999995 / 4.0000005, 1),
        ],
    )


def test_attributes_ip_to_user_until_logout_or_next_login(spark):
    attempts = [
        ("ann", "pc", "web", 10, 1, True),
        ("eve", "pc", "web", 15, 2, False),
        ("bob", "pc", "web", 20, 5, True),
        ("cy", "pc", "web", 40, 8, True),
        ("di", "pc", "web", 50, 9, True),
        ("ed", "pc", "web", 50, 10, True),
        ("flo", "pc", "web", 60, 11, True),
    ]
    logouts = [
        ("ann", "mail", 12, 3),
        ("Ann", "web", 13, 4),
        ("bob", "web", 30, 6),
        ("cy", "web", 40, 7),
    ]
    logouts += [("flo", "web", 60, 12)]
    expected_users = {
        9: None,
        10: "ann",
        19: "ann",
        20: "bob",
        29: "bob",
        30: None,
        40: "cy",
        50: "ed",
        60: None,
    }
    connections = [
        ("netflow", src_ip, "x", start_us, start_us, 0)
        for start_us in expected_users
        for src_ip in ("pc", "other")
    ]
    input_dfs = map(
        local_frame,
        [spark] * 3,
        (connections, attempts, logouts),
        (CONNECTIONS_SCHEMA, ATTEMPTS_SCHEMA, LOGOUTS_SCHEMA),
    )
    assert_same_rows(
        attribute_traffic(*input_dfs).select("src_ip", "start_us", "user_name"),
        [
            row
            for start_us, user in expected_users.items()
            for row in (("pc", start_us, user), ("other", start_us, None))
        ],
    )


@pytest.mark.usefixtures("small_slices")
def test_as_of_join_splits_hot_key_and_forward_fills_across_empty_slices(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", False)
    rows = [(None, time) for time in [*range(900), *[450] * 300]] + [
        (key, 500) for key in range(100)
    ]
    events = [(None, 100), (None, 450), (None, 451), (7, 500), (8, 501)]
    input_dfs = (
        local_frame(spark, data, "key int, time int") for data in (rows, events)
    )
    joined_df = join_as_of(*input_dfs, ["key"], ["time"], ["time"], "event")
    expected_times = [
        max(
            (
                event_time
                for event_key, event_time in events
                if event_key == key and event_time <= time
            ),
            default=None,
        )
        for key, time in rows
    ]
    assert_same_rows(
        joined_df.select("key", "time", "event.time"),
        [(*row, event_time) for row, event_time in zip(rows, expected_times)],
    )
    assert (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("event").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 450
    )
