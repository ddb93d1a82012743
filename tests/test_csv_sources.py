"""Tests for the CSV readers, using handwritten files (some deliberately malformed) and the sample files."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests import brute_force
from tests.building import is_input_file, read_sample_files, write_files
from tests.comparing import assert_same_rows
from wiresift.frames import conform_to_schema
from wiresift.sources import packet_exports
from wiresift.sources.csv_files import CsvFiles
from wiresift.sources.files import SPLIT_BYTES_SETTING, FileSet
from wiresift.sources.flow_csv import (
    FLOW_CSV_SUFFIXES,
    FLOW_SCHEMA,
    audit_flow_csv,
    find_flow_csv,
    read_flow_csv,
)

PORT_FIELDS = ["tcp.srcport", "tcp.dstport", "udp.srcport", "udp.dstport"]
INTEGER_FIELDS = [
    "ip.proto",
    "frame.len",
    "ip.ttl",
    "tcp.window_size_value",
    "icmp.type",
    "mqtt.msgtype",
]
PACKET_PARSERS = {
    "frame.time_epoch": brute_force.micros,
    "tcp.flags": brute_force.hexadecimal,
    "tcp.analysis.ack_rtt": brute_force.double,
    **dict.fromkeys(PORT_FIELDS, brute_force.port),
    **dict.fromkeys(INTEGER_FIELDS, brute_force.integer),
}


def test_columns_are_aligned_by_per_file_header(spark, tmp_path):
    files = {
        "_plain.csv": b"a,b\n1,2\n",
        "swapped.csv.gz": gzip.compress(
            b'\r\n"b",other,a\r\n\r\n" x, ""y"" ",9,\\ \r\n'
        ),
        "ragged.csv": '\ufeffa,b\n#ü\nNA,"NA"\n"",na,surplus\n \n"open,5\nlast,line'.encode(),
        "narrow.csv": b"A,b\n3,4\n",
        "header.csv": b"a,b",
        "empty.csv.gz": b"",
    }
    assert_same_rows(
        CsvFiles(
            FileSet.find(spark, write_files(tmp_path, files), FLOW_CSV_SUFFIXES)
        ).read(["a", "b"], numbered=True),
        [
            ("_plain.csv", 1, "1", "2"),
            ("swapped.csv.gz", 1, "\\ ", ' x, "y" '),
            ("ragged.csv", 1, "#ü", None),
            ("ragged.csv", 2, None, None),
            ("ragged.csv", 3, None, "na"),
            ("ragged.csv", 4, " ", None),
            ("ragged.csv", 5, "open,5", None),
            ("ragged.csv", 6, "last", "line"),
            ("narrow.csv", 1, None, "4"),
        ],
    )


@pytest.mark.parametrize("split_bytes", [7, 64])
def test_file_splits_preserve_lines_and_line_numbers(
    spark, tmp_path, configure, split_bytes
):
    configure(SPLIT_BYTES_SETTING, split_bytes)
    content = (
        b"\n\nnumber,text\n"
        + "".join(
            f"{n},{'é' * (n % 9)}\r\n" + "\n" * (n % 3) for n in range(1, 21)
        ).encode()
    )
    files = {"x.csv": content} | (
        {"y.csv.gz": gzip.compress(content)} if split_bytes > 10 else {}
    )
    lines_df = find_flow_csv(spark, write_files(tmp_path, files)).read(
        ["number", "text"], numbered=True
    )
    assert_same_rows(
        lines_df,
        [
            (name, n, str(n), "é" * (n % 9) or None)
            for name in files
            for n in range(1, 21)
        ],
    )


def test_truncated_gzip_keeps_lines_before_truncation(spark, tmp_path):
    compressed = gzip.compress(
        b"n\n" + b"".join(b"%d\n" % number for number in range(50_000))
    )
    files = find_flow_csv(
        spark,
        write_files(
            tmp_path,
            {
                "cut.csv.gz": compressed[: len(compressed) // 2],
                "stub.csv.gz": compressed[:5],
            },
        ),
    )
    numbers = sorted(int(row.n) for row in files.read(["n"]).collect())
    assert len(numbers) > 10_000 and numbers == list(range(len(numbers)))


@pytest.mark.parametrize(
    ("location", "expected"),
    [
        ("", ["[x]/d.csv", "day1/a.csv", "day1/deep/b.csv", "day2/c.csv.gz"]),
        ("day*/*.csv", ["day1/a.csv"]),
        ("day?", ["day1/a.csv", "day1/deep/b.csv", "day2/c.csv.gz"]),
        ("day1/a.csv", ["a.csv"]),
        ("[x]/", ["d.csv"]),
        ("absent", []),
    ],
)
def test_location_accepts_directory_file_or_glob(spark, tmp_path, location, expected):
    write_files(
        tmp_path,
        dict.fromkeys(
            [
                "day1/a.csv",
                "day1/deep/b.csv",
                "day2/c.csv.gz",
                "[x]/d.csv",
                "day1/e.CSV",
            ],
            b"",
        ),
    )
    files = FileSet.find(spark, f"file://{tmp_path}/{location}", FLOW_CSV_SUFFIXES)
    assert_same_rows(files.whole_files().select("file_path"), zip(expected))


def test_listing_includes_directories_deferred_by_tasks(spark, tmp_path):
    paths = [f"{parent}/{child}/x.csv" for parent in "abc" for child in "de"] + [
        "top.csv"
    ]
    files = FileSet.find(
        spark,
        write_files(tmp_path, dict.fromkeys(paths, b"12")),
        (".csv",),
        folders_per_task=1,
    )
    assert (files.n_files, files.n_bytes, files.largest) == (7, 14, 2)
    assert_same_rows(files.listing.select("file_path"), zip(paths))


def test_colliding_column_names_are_merged_or_suffixed(spark, tmp_path):
    files = {
        "a.csv": b"category,Flgs\nDoS,e\n",
        "b.csv": b"label,FLGS\nNormal,s\n",
        "c.csv": b"label,category,reason\nown,Theft,why\n",
    }
    flows_df = read_flow_csv(find_flow_csv(spark, write_files(tmp_path, files))).drop(
        "source_file"
    )
    assert flows_df.columns == ["label", "Flgs", "label_2", "reason_2", "is_attack"]
    assert_same_rows(
        flows_df,
        [
            ("DoS", "e", None, None, 1),
            ("Normal", "s", None, None, 0),
            ("Theft", None, "own", "why", 1),
        ],
    )


def test_malformed_headers_do_not_fail_the_read(spark, tmp_path):
    malformed_header = b",".join(b"name%d" % i for i in range(10_001))
    files = {
        "good.csv": b"dur,ip.src\n1,a\n",
        "header_only.csv": malformed_header,
        "lost_header.csv": malformed_header + b"\n1,2\n",
    }
    input_dir = write_files(tmp_path, files)
    packets_df = packet_exports.read_packet_text(
        packet_exports.find_packet_exports(spark, input_dir)
    )
    assert_same_rows(
        packets_df.select("file_path", "ip_src"),
        [("good.csv", "a"), ("lost_header.csv", None)],
    )
    flow_files = find_flow_csv(spark, input_dir)
    expected = [
        (1.0, "a", "csv_import", {}),
        (None, None, "csv_import", {"name0": "1", "name1": "2"}),
    ]
    assert_same_rows(read_flow_csv(flow_files), expected)
    status_df = audit_flow_csv(flow_files).select("file_path", "status")
    assert_same_rows(status_df, zip(files, ["ok", "no_lines", "foreign"]))


def test_most_frequent_unknown_fields_become_columns_and_rest_overflow_to_map(
    spark, tmp_path, monkeypatch
):
    # 10,000 synthetic column names, with values that need quoting, and a known column in the last position.
    wide_record = {
        f"name{i}": ['a,"b"', "NA", " 7", '"', ""][i % 5] for i in range(10_000)
    }
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [[*wide_record, "Common", "dur"], [*wide_record.values(), "2", "5"]]
    )
    files = {
        "a.csv": buffer.getvalue().encode(),
        "b.csv": b"common,dur\n3,6\n",
        "c.csv": b"foo,common\nx,4\n",
    }
    collect_sizes = []
    original_collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame,
        "collect",
        lambda df: collect_sizes.append(len(rows := original_collect(df))) or rows,
    )
    flows_df = read_flow_csv(
        find_flow_csv(spark, write_files(tmp_path, files)), max_other_columns=2
    ).drop("source_file")
    assert (
        flows_df.columns == ["duration", "name0", "Common", "other_columns"]
        and max(collect_sizes) < 30
    )
    overflow = {
        name: value
        for name, value in list(wide_record.items())[1:]
        if value not in ("", "NA")
    }
    assert_same_rows(
        flows_df,
        [
            (5.0, 'a,"b"', 2, overflow),
            (6.0, None, 3, {}),
            (None, None, 4, {"foo": "x"}),
        ],
    )


def test_is_attack_is_derived_only_from_label(spark, tmp_path):
    files = {"a.csv": b"category,is_attack\n,1\nNormal,1\nDoS,0\n"}
    flows_df = read_flow_csv(find_flow_csv(spark, write_files(tmp_path, files)))
    assert_same_rows(
        flows_df.select("is_attack", "is_attack_2"), [(None, 1), (0, 1), (1, 0)]
    )


def test_unknown_flow_columns_pass_through_with_inferred_types(spark, tmp_path):
    files = {
        "a.csv": b"dur,seq,mean.rate,flgs,source_file,,DUR\n1,7,2,e s,tap1,0,0\n",
        "b.csv": b"flgs,mean.rate,category\n3,NaN,NORMAL\n",
    }
    flows_df = read_flow_csv(find_flow_csv(spark, write_files(tmp_path, files)))
    assert (
        flows_df.columns
        == "duration label source_file seq mean.rate flgs column_6 duration_2 is_attack".split()
    )
    assert_same_rows(
        flows_df,
        [
            (1.0, None, "tap1", 7, 2.0, "e s", 0, 0, None),
            (None, "NORMAL", None, None, None, "3", None, None, 0),
        ],
    )


def test_sample_packet_exports_match_reference_parser(spark, data_dir, tmp_path):
    files = read_sample_files(data_dir, "packet_exports")
    exports = packet_exports.find_packet_exports(spark, write_files(tmp_path, files))
    typed_df = packet_exports.read_packet_exports(exports)
    expected_text = []
    expected_typed = []
    expected_audit = []
    for path in (path for path in files if is_input_file(path, (".csv",))):
        header, records = brute_force.parse_csv_records(files[path])
        n_invalid_values = n_unusable_rows = 0
        for record_no, record in enumerate(records, start=1):
            lineage = (path, record_no, path.rsplit("/")[-1])
            row = {
                name.replace(".", "_"): PACKET_PARSERS.get(name, str)(value)
                for name, value in record.items()
            }
            n_invalid_values += list(row.values()).count(None)
            row["ts_us"] = row.get("frame_time_epoch")
            for side in ("src", "dst"):
                tcp_port = row.get(f"tcp_{side}port")
                row[f"{side}_port"] = (
                    row.get(f"udp_{side}port") if tcp_port is None else tcp_port
                )
            n_unusable_rows += None in map(row.get, ("ts_us", "ip_src", "ip_dst"))
            expected_text.append(
                (*lineage, *map(record.get, packet_exports.DECODER_FIELD_PARSERS))
            )
            expected_typed.append((*lineage, *map(row.get, typed_df.columns[3:])))
        missing_fields = sorted(
            {"ip.src", "ip.dst", "ip.proto", *PORT_FIELDS} - set(header)
        )
        expected_audit.append(
            (path, len(records), missing_fields, n_invalid_values, n_unusable_rows)
        )
    assert_same_rows(packet_exports.read_packet_text(exports), expected_text)
    assert_same_rows(typed_df, expected_typed)
    assert_same_rows(packet_exports.audit_packet_exports(exports), expected_audit)


def test_sample_flow_files_match_reference_parser(spark, data_dir, tmp_path):
    def parse_string(value):
        return value

    def parse_long(value):
        return brute_force.integer(value, 64)

    parsers = {
        "pkSeqID": parse_long,
        **dict.fromkeys(["stime", "ltime", "dur"], brute_force.double),
    }
    parsers |= dict.fromkeys(["proto", "saddr", "daddr"], parse_string) | dict.fromkeys(
        ["sport", "dport"], brute_force.port
    )
    parsers |= dict.fromkeys(["pkts", "bytes"], parse_long) | dict.fromkeys(
        ["state", "category", "subcategory"], parse_string
    )
    parsers |= dict.fromkeys(["spkts", "dpkts", "sbytes", "dbytes"], parse_long)
    parsers |= {"rate": brute_force.double, "sensor": parse_string}
    parsers |= dict.fromkeys(["export_version", "vlan"], brute_force.integer)
    files = read_sample_files(data_dir, "flow_files")
    expected = [
        (
            *(parse(record.get(name)) for name, parse in parsers.items()),
            (
                int(record["category"].lower() != "normal")
                if "category" in record
                else None
            ),
            "csv_import",
        )
        for path, content in files.items()
        if is_input_file(path, FLOW_CSV_SUFFIXES)
        for record in brute_force.parse_csv_records(content)[1]
    ]
    assert_same_rows(
        conform_to_schema(
            read_flow_csv(find_flow_csv(spark, write_files(tmp_path, files))),
            FLOW_SCHEMA,
        ),
        expected,
    )


def test_quoted_csv_values_round_trip(spark, tmp_path):
    rng, buffer = random.Random(6), io.StringIO()
    rows = [
        ["".join(rng.choices('a,"" \\#\t;é\'', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(4000)
    ]
    for i, row in enumerate([["a", "b", "c"], *rows]):
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL
        ).writerow(row)
    lines_df = find_flow_csv(
        spark, write_files(tmp_path, {"x.csv": buffer.getvalue().encode()})
    ).read("abc", numbered=True)
    assert_same_rows(
        lines_df,
        [
            ("x.csv", line_no, *(value or None for value in row))
            for line_no, row in enumerate(rows, start=1)
        ],
    )
