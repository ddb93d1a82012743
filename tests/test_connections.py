"""Test NetFlow and system log parsing, connection ingestion and user login profiles."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests import brute_force
from tests.building import build_netflow_datagram, build_netflow_record
from tests.comparing import assert_same_rows
from wiresift.frames import local_frame
from wiresift.operators.logins import profile_users
from wiresift.plans.connections import ingest_device_records
from wiresift.queries import devices
from wiresift.sources.netflow import decode_netflow
from wiresift.sources.system_logs import extract_login_attempts, parse_system_log

CLIENT = ("10.0.0.1", 50000)
SERVER = ("200.0.0.9", 443)

# Synthetic log lines.
FIREWALL_LOG = [
    "<4>1 1970-01-01T00:16:40.5Z gw firewall - - - src=10.0.0.5 dst=10.0.0.6 proto=UDP sport=4000 dport=53 pkts=1"
    " bytes=70 duration_ms=250",
    "<4>1 1970-01-01T02:16:41+02:00 gw firewall - - - src=10.0.0.6 dst=10.0.0.5 proto=udp sport=53 dport=4000 pkts=1"
    " bytes=90 duration_ms=0\r\n",
    "<4>1 1970-01-01T00:16:41Z gw firewall - - - src=10.0.0.5 dst=10.0.0.6 proto=udp sport=4000 dport=53 pkts=9",
    "<4>1 1970-01-01T00:16:41Z gw2 firewall - - - src=10.0.0.5 dst=10.0.0.6 proto=udp sport=4000 dport=53"
    " duration_ms=0",
]
EDGE_CASE_LOG = [
    '<191>1 1970-01-01T00:00:09-18:00 h a 1 2 - note="x user=no" user="Zoë K" user=second src= src=late pkts=7.0',
    '<007>1 1969-12-31T23:59:59.999999Z h a - - - bytes=1234567890123 pkts=007 "action"=a"b c\nd',
    "<1>1 1970-01-01T00:00:00Z h a - - - ",
    "<1>1 1970-01-01T00:00:00Z h a - - -",
    "<1>1 1970-01-01T00:00:00Z h  a - - - x",
    "<192>1 1970-01-01T00:00:00Z h a - - - x",
    *(
        f"<1>1 {time} h a - - - x"
        for time in (
            "1970-02-30T00:00:00Z",
            "1970-01-01T24:00:00Z",
            "1970-01-01T00:00:60Z",
        )
    ),
    *(
        f"<1>1 1970-01-01T00:00:00{suffix} h a - - - x"
        for suffix in (".1234567Z", "+18:01", "+01:60", "")
    ),
    "",
    None,
]


def make_datagrams_df(spark, payloads):
    rows = [
        (datagram_id, "router", payload) for datagram_id, payload in enumerate(payloads)
    ]
    return local_frame(
        spark, rows, "datagram_id bigint, exporter string, payload binary"
    ).repartition(2)


def make_logs_df(spark, lines):
    return local_frame(
        spark, list(enumerate(lines)) * 2, "line_id bigint, line string"
    ).repartition(2)


def read_table_rows(data_dir, table):
    return list(zip(*pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values()))


def test_netflow_handles_timestamps_sampling_duplicates_and_malformed_datagrams(spark):
    record = build_netflow_record(CLIENT, SERVER, 899_000, 899_500, 3, 2**32 - 1)
    wraparound_datagram = build_netflow_datagram(
        build_netflow_record(CLIENT, SERVER, 2**32 - 1000, 5, 3, 100),
        uptime_ms=1000,
        sampling=0x4000 | 10,
    )
    malformed_datagrams = [
        build_netflow_datagram(record, record)[:-1],
        build_netflow_datagram(record) + b"\0",
        build_netflow_datagram(*[record] * 31),
        build_netflow_datagram(),
    ]
    datagrams = [
        build_netflow_datagram(record),
        wraparound_datagram,
        wraparound_datagram,
        *malformed_datagrams,
        build_netflow_datagram(record, version=9),
        b"\0\5",
        b"",
        None,
    ]
    common_fields = (1, "router", CLIENT[0], SERVER[0], 50000, 443, 6, 0)
    assert_same_rows(
        decode_netflow(make_datagrams_df(spark, datagrams)),
        [
            (0, *common_fields, 999_000_500, 999_500_500, 3, 2**32 - 1),
            (1, *common_fields, 998_000_500, 999_005_500, 30, 1000),
        ],
    )


def test_flow_age_wraps_to_negative_at_half_the_uptime_counter_range(spark):
    datagram = build_netflow_datagram(
        build_netflow_record(CLIENT, SERVER, 0, 1, 1, 1), uptime_ms=2**31
    )
    timestamps_df = decode_netflow(make_datagrams_df(spark, [datagram])).select(
        "start_us", "end_us"
    )
    assert timestamps_df.collect() == [
        (1000_000_500 + 2**31 * 1000, 1000_000_500 - (2**31 - 1) * 1000)
    ]


def test_sample_datagrams_match_reference_decoder(spark, data_dir):
    rows_by_id_desc = sorted(
        read_table_rows(data_dir, "netflow_datagrams"), key=lambda row: -row[0]
    )
    min_datagram_ids = {
        (exporter, payload): datagram_id
        for datagram_id, exporter, payload, _ in rows_by_id_desc
    }
    expected = [
        (datagram_id, record_no, exporter, *fields)
        for (exporter, payload), datagram_id in min_datagram_ids.items()
        for record_no, fields in enumerate(
            brute_force.parse_netflow_records(payload or b""), start=1
        )
    ]
    assert_same_rows(devices.netflow_decode(spark, data_dir), expected)


def test_log_parser_handles_quotes_duplicate_keys_and_malformed_lines(spark):
    events_df = parse_system_log(make_logs_df(spark, EDGE_CASE_LOG))
    assert_same_rows(
        events_df.select(
            "line_id",
            "ts_us",
            "action",
            "user_name",
            "src_ip",
            "pkt_count",
            "byte_count",
        ),
        [
            (0, 64809_000_000, None, "Zoë K", None, None, None),
            (1, -1, "ab c\nd", None, None, 7, None),
        ]
        + [(2, 0, None, None, None, None, None)],
    )


def test_consecutive_login_failures_are_counted_per_ip_across_minutes(spark):
    # Synthetic login attempts.
    attempts = [
        (0, "failed", "a"),
        (1, "failed", "a"),
        (1, "ok", "b"),
        (3, "failed", "a"),
        (3, "ok", "a"),
    ]
    attempts += [(4, "failed", src_ip) for src_ip in ("a", "") for _ in range(4)] + [
        (5, "ok", "")
    ]
    line_template = (
        "<38>1 1970-01-01T00:0{}:00Z host auth - - - action=login_{} user=root src={}"
    )
    assert_same_rows(
        profile_users(
            extract_login_attempts(
                parse_system_log(
                    make_logs_df(
                        spark, [line_template.format(*attempt) for attempt in attempts]
                    )
                )
            )
        ),
        [("root", 3, 11, 0, 300_000_000, 2, 1, 8, "a", 3)],
    )


def test_sample_logs_and_login_profiles_match_reference(spark, data_dir):
    parsed = {
        line_id: brute_force.parse_log_event(line or "")
        for line_id, line, _ in read_table_rows(data_dir, "system_logs")
    }
    events = [(line_id, *event) for line_id, event in parsed.items() if event]
    assert_same_rows(devices.system_log_parse(spark, data_dir), events)

    attempts_by_user, profiles = defaultdict(list), []
    for line_id, ts_us, host, app, action, user, src_ip, *_ in events:
        if app == "auth" and user and action in ("login_ok", "login_failed"):
            attempts_by_user[user].append(
                (ts_us, line_id, host, src_ip, action == "login_ok")
            )
    for user, user_attempts in attempts_by_user.items():
        timestamps, _, hosts, src_ips, outcomes = zip(*sorted(user_attempts))
        successes, failure_streaks, max_streak = Counter(), Counter(), 0
        for src_ip, succeeded in zip(src_ips, outcomes):
            if src_ip and succeeded:
                successes[src_ip], max_streak = successes[src_ip] + 1, max(
                    max_streak, failure_streaks[src_ip]
                )
            failure_streaks[src_ip] = 0 if succeeded else failure_streaks[src_ip] + 1
        most_common_ip = min(
            successes, key=lambda src_ip: (-successes[src_ip], src_ip), default=None
        )
        peak_per_minute = max(
            Counter(ts_us // 60_000_000 for ts_us in timestamps).values()
        )
        distinct_counts = len(set(src_ips) - {None}), len(set(hosts))
        profiles.append(
            (
                user,
                *map(outcomes.count, (True, False)),
                timestamps[0],
                timestamps[-1],
                *distinct_counts,
                peak_per_minute,
                most_common_ip,
                max_streak,
            )
        )
    assert_same_rows(devices.user_login_behaviour(spark, data_dir), profiles)


def test_merges_bidirectional_and_partial_flow_records_into_connections(
    spark, tmp_path
):
    datagrams = [
        build_netflow_datagram(
            build_netflow_record(SERVER, CLIENT, 0, 10_000, 1, 10),
            build_netflow_record(CLIENT, SERVER, 0, 300_000, 2, 20),
        ),
        build_netflow_datagram(
            build_netflow_record(CLIENT, SERVER, 420_000, 430_000, 4, 40),
            build_netflow_record(SERVER, CLIENT, 550_001, 550_001, 8, 80),
        ),
    ]
    input_dfs = make_datagrams_df(spark, datagrams), make_logs_df(spark, FIREWALL_LOG)
    assert_same_rows(
        ingest_device_records(*input_dfs, str(tmp_path / "connections")),
        [
            ("netflow", "0_1", SERVER[0], CLIENT[0], 100.0005, 430.0, 7, 70),
            ("netflow", "1_2", SERVER[0], CLIENT[0], 650.0015, 0.0, 8, 80),
            ("syslog", "0", "10.0.0.5", "10.0.0.6", 1000.25, 0.75, 2, 160),
            ("syslog", "3", "10.0.0.5", "10.0.0.6", 1001.0, 0.0, 0, 0),
        ],
    )
