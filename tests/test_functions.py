"""Tests for the row-level SQL expression builders."""

import random

import pytest

from tests import brute_force
from wiresift.frames import derive, local_frame
from wiresift.functions import attacks, network, parsing, sql
from wiresift.functions.baselines import baseline_sums, baseline_outlier_columns

# Synthetic numeric strings covering malformed input and boundary values.
EDGE_CASE_NUMBERS = [
    *(
        "80",
        "80.0",
        "1e2",
        " 64 ",
        "\t64",
        "64\n",
        "60 bytes",
        "*",
        "",
        " ",
        "NaN",
        "Infinity",
        "1d",
        "1_0",
        "٣",
        None,
    ),
    *("-0.5", "-1.9", "+7", "5.", ".5", ".", "e5", "1e", "1e-400", "0e400", "1e400"),
    *("0." + "9" * 45, "9" * 45 + "e-44"),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "12",
    ),
    *(
        "0x0303",
        "0X012",
        " 0x1f ",
        "0x",
        "1z",
        "-0x1",
        "0x7fffffff",
        "0x80000000",
        "0x" + "0" * 20 + "a",
        "0x0010",
    ),
    *(
        "1741975519.091515999",
        "1741975519.5",
        "1.7419755190915159e9",
        "-0.0000001",
        "-2.000001000",
        "9223372036855",
    ),
]


def evaluate_expr(spark, build_expr, values, sql_type="string"):
    df = local_frame(
        spark, enumerate(values), f"position int, x {sql_type}"
    ).repartition(2)
    return [
        row[1] for row in sorted(df.selectExpr("position", build_expr("x")).collect())
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (parsing.parse_integer, brute_force.integer),
        (parsing.parse_long, lambda text: brute_force.integer(text, 64)),
        (parsing.parse_double, brute_force.double),
        (parsing.parse_epoch_micros, brute_force.micros),
        (parsing.parse_hex, brute_force.hexadecimal),
        (parsing.parse_tcp_flags, brute_force.hexadecimal),
        (parsing.parse_port, brute_force.port),
    ],
)
def test_numbers_parse_exactly_and_malformed_input_is_null(spark, rule, expected):
    rng = random.Random(3)
    inputs = EDGE_CASE_NUMBERS + [
        "".join(rng.choices("0019.-+ex ", k=rng.randint(1, 5))) for _ in range(3000)
    ]
    assert dict(zip(inputs, evaluate_expr(spark, rule, inputs))) == {
        text: expected(text) for text in inputs
    }


def test_port_classes_follow_iana_range_boundaries(spark):
    classes = evaluate_expr(
        spark, network.port_class, [None, 1023, 1024, 49151, 49152], "int"
    )
    assert classes == ["unknown", "well_known", "registered", "registered", "dynamic"]


def test_protocol_names(spark):
    names = evaluate_expr(spark, network.protocol_name, [6, 17, 1, 58, 47, None], "int")
    assert names == ["TCP", "UDP", "ICMP", "ICMPv6", "47", "Unknown"]


def test_label_from_file_name_uses_highest_priority_keyword(spark):
    file_names = [
        "DDoS_1.pcap",
        "dos_scan.pcap",
        "normal_scan.pcap",
        "KEYLOG.cap",
        "Benign.pcap",
        "x.pcap",
        None,
    ]
    labels = ["DDoS", "DoS", "Reconnaissance", "Theft", "Normal", "Unknown", "Unknown"]
    assert evaluate_expr(spark, attacks.label_from_file_name, file_names) == labels


def test_is_attack_is_zero_only_for_case_insensitive_normal(spark):
    assert evaluate_expr(
        spark, attacks.is_attack, ["NORMAL", "Normal ", "Unknown", None]
    ) == [0, 1, 1, None]


def test_window_number_floors_pre_epoch_timestamps(spark):
    timestamps = [-60_000_001, -1, 0, 59_999_999, 2**62 + 1]
    assert evaluate_expr(spark, sql.window_number, timestamps, "bigint") == [
        ts_us // 60_000_000 for ts_us in timestamps
    ]


@pytest.mark.parametrize("scale", [1, 10**14 + 1, 10**17])
def test_count_equal_to_baseline_threshold_is_not_an_outlier(spark, scale):
    def is_outlier(last_count):
        counts_df = local_frame(
            spark,
            enumerate([scale, 2 * scale, 3 * scale, last_count]),
            "step int, n bigint",
        )
        sum_exprs = baseline_sums(
            "n", "ORDER BY step ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING"
        )
        return (
            derive(derive(counts_df, sum_exprs), baseline_outlier_columns("n"))
            .filter("step = 3")
            .first()["stands_out"]
        )

    assert (is_outlier(5 * scale), is_outlier(5 * scale + 1)) == (False, True)
