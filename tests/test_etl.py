"""End-to-end tests for the ETL jobs: outputs, failure modes and the CLI."""

import csv
import gzip
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.awkward_tables import write_table
from tests.building import (
    make_decoded_packets_df,
    build_ip_frame,
    is_input_file,
    make_packet_row,
    build_pcap,
    read_sample_files,
    build_tcp_segment,
    write_files,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_duckdb_sql
from wiresift import cli
from wiresift.errors import InputError
from wiresift.frames import conform_to_schema
from wiresift.operators.cleaning import clean
from wiresift.operators.scaling import Z_SCORE, Scaler
from wiresift.operators.session_features import build_session_table
from wiresift.operators.traffic import build_timeline
from wiresift.plans import etl
from wiresift.plans.packet_features import (
    FEATURES,
    build_packet_features,
    run_packet_feature_job,
)
from wiresift.plans.published import PublishedDataset
from wiresift.queries.definitions import build_query_sql
from wiresift.sinks.datasets import write_parquet
from wiresift.sinks.runs import RunStore
from wiresift.sources.captures import CAPTURE_SUFFIXES
from wiresift.sources.tables import read_flow_records, read_packets, read_table

HANDSHAKE = [
    build_ip_frame(build_tcp_segment(5000, 80, seq=10, flags=0x02)),
    build_ip_frame(build_tcp_segment(6000, 80, seq=20, flags=0x02)),
    build_ip_frame(
        build_tcp_segment(80, 6000, ack=21, flags=0x12), src="10.0.0.2", dst="10.0.0.1"
    ),
    build_ip_frame(
        build_tcp_segment(80, 5000, ack=11, flags=0x12), src="10.0.0.2", dst="10.0.0.1"
    ),
]
FLOW_CSV = b"stime,saddr,daddr,dur,category,extra\n1,a,b,0,Normal,10\n2,a,b,4,DoS,\n3,a,b,1,DoS,30\n4,,b,1,DoS,99\n"


def test_run_writes_dataset_scaler_audit_and_report(spark, small_data_dir, tmp_path):
    dataset = etl.run_packet_etl(
        read_table(spark, small_data_dir, "packets"), str(tmp_path)
    )
    cleaned_df = clean(build_session_table(read_packets(spark, small_data_dir)))
    published = PublishedDataset.open(spark, str(tmp_path))
    run_dir = Path(published.run.location)
    assert_same_rows(published.scaler().transform(cleaned_df), published.rows())
    assert_same_rows(published.csv_rows(), dataset.rows)
    assert list(run_dir.glob("flows.parquet/*.snappy.parquet"))
    with gzip.open(next(run_dir.glob("flows.csv.gz/*.csv.gz")), "rt") as csv_file:
        assert next(csv.reader(csv_file)) == dataset.rows.columns
    report = etl.read_report(spark, str(tmp_path)).first()
    audit = published.cleaning_audit().first()
    assert report.n_records == audit.n_after == dataset.rows.count() < audit.n_before
    assert report.n_features == 52 - len(audit.dropped_columns)


def test_edge_case_strings_round_trip_through_csv_and_rerun_replaces_output(
    spark, small_data_dir, awkward_dir, tmp_path
):
    etl.run_flow_etl(read_flow_records(spark, small_data_dir), str(tmp_path))
    dataset = etl.run_flow_etl(
        read_flow_records(spark, awkward_dir),
        str(tmp_path),
        etl.EtlSettings(method=Z_SCORE),
    )
    assert (
        dataset.rows.count()
        == dataset.cleaner.n_valid
        == etl.read_report(spark, str(tmp_path)).first().n_records
    )
    assert_same_rows(
        PublishedDataset.open(spark, str(tmp_path)).csv_rows(), dataset.rows
    )


def test_current_run_contains_no_stale_outputs(spark, tmp_path, monkeypatch):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": FLOW_CSV, "normal.pcap": build_pcap(HANDSHAKE)}
    )
    output_dir = write_files(tmp_path / "out", {"notes.txt": b"not the job's"})
    run_store = RunStore(spark, output_dir)
    expected_outputs = {
        "flows.parquet",
        "flows.csv.gz",
        "scaler",
        "cleaning_audit",
        "ingest_audit",
        "etl_report.csv",
    }

    def run_and_list_splits(job, **settings):
        job(spark, input_dir, output_dir, etl.EtlSettings(**settings))
        assert set(run_store.current().names()) == {"manifest.json", *expected_outputs}
        return {
            path.name.removeprefix("split=")
            for path in Path(run_store.current().location).glob("flows.*/*/")
        }

    assert run_and_list_splits(etl.run_capture_etl) == set()
    assert run_and_list_splits(etl.run_flow_csv_etl, split=True) == {
        "train",
        "val",
        "test",
    }
    assert etl.read_ingest_audit(spark, output_dir).select("file_path").collect() == [
        ("a.csv",)
    ]
    assert run_and_list_splits(etl.run_flow_csv_etl, method=Z_SCORE) == set()

    def simulate_write_failure(*_):
        raise RuntimeError("planned crash")

    monkeypatch.setattr(etl, "write_dataset", simulate_write_failure)
    with pytest.raises(RuntimeError, match="planned crash"):
        run_and_list_splits(etl.run_flow_csv_etl)
    assert etl.read_report(spark, output_dir).first().normalize_method == Z_SCORE
    assert (
        Scaler.load(spark, run_store.current().output("scaler")).entries[0].scale_method
        == Z_SCORE
    )
    assert sum(status.expired for status in run_store.retention_plan()) == 2
    assert (tmp_path / "out/notes.txt").read_bytes() == b"not the job's"


@pytest.mark.parametrize("source", ["packets", "flows"])
def test_splits_are_disjoint_complete_and_exactly_sized(
    spark, small_data_dir, tmp_path, source
):
    if source == "packets":
        job = etl.run_packet_etl
        input_df = read_table(spark, small_data_dir, "packets")
    else:
        job = etl.run_flow_etl
        input_df = read_flow_records(spark, small_data_dir)
    unsplit_df = job(input_df, f"{tmp_path}/whole").rows
    split_df = job(input_df, f"{tmp_path}/parts", etl.EtlSettings(split=True)).rows
    assert_same_rows(split_df.drop("split"), unsplit_df)
    validation_df = PublishedDataset.open(spark, f"{tmp_path}/parts").csv_rows("val")
    assert_same_rows(validation_df, split_df.filter("split = 'val'"))
    split_sizes = Counter(split_df.select("label", "split").collect())
    for label, n in unsplit_df.groupBy("label").count().collect():
        assert (split_sizes[label, "train"], split_sizes[label, "val"]) == (
            70 * n // 100,
            85 * n // 100 - 70 * n // 100,
        )


def test_capture_etl_adds_rtt_and_labels_and_audits_bad_files(spark, tmp_path):
    files = {
        "ddos/a/z_normal.pcap": build_pcap(HANDSHAKE),
        "ddos/b/a_scan.pcap": build_pcap(HANDSHAKE),
        "empty.cap": b"",
        "bad.pcap": b"?",
        "header.pcap": build_pcap([]),
        "cut.pcap": build_pcap(HANDSHAKE[:1])[:-1],
        "arp.pcap": build_pcap([bytes(42)]),
        ".hidden/x.pcap": build_pcap(HANDSHAKE),
    }
    settings = etl.EtlSettings(
        never_drop=("pkt_count",), never_scale=("pkt_count", "src_port", "mean_ack_rtt")
    )
    dataset = etl.run_capture_etl(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out", settings
    )
    assert_same_rows(
        dataset.rows.select("src_port", "pkt_count", "mean_ack_rtt", "label"),
        [(5000, 4, 3.0, "Normal"), (6000, 4, 1.0, "Normal")],
    )
    audit_rows = [("ok", None, 4, 0, 0, 4, 2), ("ok", None, 4, 0, 0, 4, 0)]
    audit_rows += [
        (status, status, 0, 0, 0, 0, 0) for status in ("empty", "unreadable")
    ]
    audit_rows += [
        ("ok", "no_frames", 0, 0, 0, 0, 0),
        ("truncated", "truncated", 0, 0, 0, 0, 0),
    ]
    audit_rows += [
        ("ok", "no_usable_frames", 1, 0, 1, 0, 0),
        ("ignored", "ignored", 0, 0, 0, 0, 0),
    ]
    expected = [(name, *row) for name, row in zip(files, audit_rows)]
    assert_same_rows(etl.read_ingest_audit(spark, f"{tmp_path}/out"), expected)


def test_run_without_packets_still_writes_ingest_audit(spark, tmp_path):
    with pytest.raises(InputError, match="no packets"):
        etl.run_capture_etl(
            spark, write_files(tmp_path / "in", {"x.pcap": b""}), f"{tmp_path}/out"
        )
    assert etl.read_ingest_audit(spark, f"{tmp_path}/out").first()[:3] == (
        "x.pcap",
        "empty",
        "empty",
    )


def test_sample_captures_match_reference_decoder_and_sql(spark, data_dir, tmp_path):
    files = read_sample_files(data_dir, "capture_files")
    # Prefix each base name with its rank so that names sort in the same order as the full paths.
    frames = [
        {
            "source_file": f"{rank:05}/{path.rsplit('/')[-1]}",
            "frame_no": frame_no,
            "ts_us": ts_us,
            "frame_len": length,
        }
        | brute_force.parse_frame_fields(frame)
        for rank, path in enumerate(
            sorted(path for path in files if is_input_file(path, CAPTURE_SUFFIXES))
        )
        for frame_no, (ts_us, length, frame) in enumerate(
            brute_force.parse_capture_frames(files[path]), start=1
        )
    ]
    write_table(tmp_path, "tcp_segments", frames)
    rtt_by_frame = {
        (file, frame_no): rtt
        for file, frame_no, _, rtt in run_duckdb_sql(
            build_query_sql("tcp_ack_rtt"), str(tmp_path)
        )
    }
    for frame in frames:
        frame["tcp_analysis_ack_rtt"] = rtt_by_frame.get(
            (frame["source_file"], frame["frame_no"])
        )
        frame["tcp_srcport"], frame["tcp_dstport"] = frame.get("src_port"), frame.get(
            "dst_port"
        )
        frame["tcp_flags"] = hex(frame["tcp_flags"]) if "tcp_flags" in frame else None
    write_table(tmp_path, "packets", frames)

    dataset = etl.run_capture_etl(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    expected_sql = f"SELECT * REPLACE (substr(source_file, 7) AS source_file) FROM ({build_query_sql('packet_etl')})"
    assert_matches_sql(
        conform_to_schema(dataset.rows, etl.SESSION_DATASET_SCHEMA),
        expected_sql,
        str(tmp_path),
    )


def test_packet_export_etl_matches_packet_table_etl(spark, small_data_dir, tmp_path):
    decoded_df = read_table(spark, small_data_dir, "packets").selectExpr(
        "* EXCEPT (source_file)", "concat(source_file, '.csv') AS source_file"
    )
    fields = [
        name
        for name in decoded_df.columns
        if name not in ("source_file", "frame_no", "ts_us")
    ]
    header = [
        "frame.time_epoch",
        *(name.replace("_", ".", 1 if "window" in name else 2) for name in fields),
    ]
    lines_by_file = {}
    for row in decoded_df.orderBy("frame_no").collect():
        values = [row.ts_us and f"{row.ts_us}e-6", *(row[name] for name in fields)]
        lines_by_file.setdefault(row.source_file, [",".join(header)]).append(
            ",".join("" if v is None else f'"{v}"' for v in values)
        )
    input_dir = write_files(
        tmp_path / "in",
        {name: "\n".join(lines).encode() for name, lines in lines_by_file.items()},
    )
    settings = etl.EtlSettings(method=Z_SCORE)
    assert_same_rows(
        etl.run_packet_export_etl(
            spark, input_dir, f"{tmp_path}/exported", settings
        ).rows,
        etl.run_packet_etl(decoded_df, f"{tmp_path}/table", settings).rows,
    )


@pytest.mark.parametrize(
    ("job", "files", "cause"),
    [
        (etl.run_capture_etl, {"x.txt": b""}, "no capture"),
        (etl.run_capture_etl, {"x.pcap": build_pcap([]), "y.pcap": b""}, "no packets"),
        (
            etl.run_packet_export_etl,
            {"x.csv": b"ip.src,ip.dst,udp.srcport\na,b,1"},
            "ip.proto, tcp.dstport or udp.dstport",
        ),
        (
            etl.run_packet_export_etl,
            {"x.csv": b"ip.src,ip.dst,ip.proto,udp.srcport,udp.dstport"},
            "no packets",
        ),
        (etl.run_flow_csv_etl, {}, "no flow file"),
        (etl.run_flow_csv_etl, {"x.csv": b""}, "stime"),
        (
            etl.run_flow_csv_etl,
            {"x.csv": b"stime,saddr\n1,a", "y.csv": b"daddr\nb"},
            r"lacks: duration \(dur\)$",
        ),
    ],
)
def test_unusable_input_raises_input_error_with_cause(
    spark, tmp_path, job, files, cause
):
    with pytest.raises(InputError, match=cause):
        job(spark, write_files(tmp_path / "in", files), f"{tmp_path}/out")


def test_unlabelled_dataset_with_table_scoped_entropy(spark, small_data_dir, tmp_path):
    decoded_df = read_table(spark, small_data_dir, "packets")
    dataset = etl.run_packet_etl(
        decoded_df,
        str(tmp_path),
        etl.EtlSettings(labelled=False, entropy_scope="table"),
    )
    assert (
        "tcp_flag_entropy" in dataset.cleaner.dropped_columns
        and "label" not in dataset.rows.columns
    )
    assert (
        dataset.cleaner.n_rows
        == build_session_table(read_packets(spark, small_data_dir)).count()
    )
    assert etl.read_report(spark, str(tmp_path)).first()[3:] == (None,) * 4


def test_all_invalid_packets_produce_empty_dataset(spark, tmp_path):
    dataset = etl.run_packet_etl(
        make_decoded_packets_df(spark, [make_packet_row(None, "a:1", "b:2")]),
        str(tmp_path),
    )
    assert dataset.rows.isEmpty() and etl.read_report(spark, str(tmp_path)).first()[
        :2
    ] == (0, 52)


def test_cli_selects_input_source_and_reports_failures(spark, small_data_dir, tmp_path):
    captures_dir = write_files(
        tmp_path / "captures", read_sample_files(small_data_dir, "capture_files")
    )
    flows_dir = write_files(tmp_path / "flows", {"a.csv": FLOW_CSV})
    empty_dir = write_files(tmp_path / "empty", {})
    missing_dir = f"{tmp_path}/absent"
    output_dir = f"{tmp_path}/new/output"

    def run_cli(*args):
        return cli.run([*args, "--output", output_dir], spark)

    default_result = run_cli(captures_dir, flows_dir)
    assert (
        default_result[:2] == ("captures", 0)
        and run_cli(captures_dir, flows_dir, "--timeout", "0").n_records
        > default_result.n_records
    )
    assert run_cli(missing_dir, f"{flows_dir}/*.csv") == ("csv", 0, 3, None, ())
    output_df = PublishedDataset.open(spark, output_dir).rows()
    assert_same_rows(
        output_df.select("duration", "extra"), [(0.0, 0.0), (1.0, 0.5), (0.25, 1.0)]
    )
    assert run_cli(empty_dir, flows_dir)[:3] == ("captures", 1, None)
    assert run_cli(missing_dir, missing_dir)[:3] == (None, 1, None)
    assert "robust" in run_cli(captures_dir, flows_dir, "--method", "robust").message


@pytest.mark.usefixtures("small_slices")
def test_packet_feature_scaler_is_fitted_on_train_split_only(
    spark, awkward_dir, tmp_path
):
    packets_df = read_packets(spark, awkward_dir)
    result = run_packet_feature_job(packets_df, f"{tmp_path}/first")
    assert (result.train.count(), result.rows.count()) == (
        packets_df.count() * 8 // 10,
        packets_df.count(),
    )
    train_features = np.array(result.train.select(*FEATURES).collect())
    mean, divisor = (
        np.array([getattr(entry, name) for entry in result.scaler.entries])
        for name in ("mean_value", "sd_value")
    )
    assert train_features.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert train_features.std(axis=0, ddof=1) * divisor + 1e-6 == pytest.approx(
        divisor, rel=1e-9
    )
    unscaled = np.array(result.rows.select(*FEATURES).collect()) * divisor + mean
    original = np.array(build_packet_features(packets_df).select(*FEATURES).collect())
    np.testing.assert_allclose(
        np.sort(unscaled, axis=0), np.sort(original, axis=0), atol=1e-6
    )
    assert (
        Scaler.load(
            spark, RunStore(spark, f"{tmp_path}/first").current().output("scaler")
        )
        == result.scaler
    )
    rerun_result = run_packet_feature_job(
        packets_df.repartition(3, "frame_no"), f"{tmp_path}/second"
    )
    assert_same_rows(
        rerun_result.rows.select("frame_no", "split", "iat"),
        result.rows.select("frame_no", "split", "iat"),
    )


@pytest.mark.usefixtures("small_slices")
def test_timeline_part_files_are_globally_sorted_in_file_name_order(
    spark, awkward_dir, tmp_path
):
    packets_df = read_table(spark, awkward_dir, "packets")
    write_parquet(build_timeline(packets_df), str(tmp_path))
    tables = [pq.read_table(path) for path in sorted(tmp_path.glob("*.parquet"))]
    assert len(tables) > 1 and tables[0].column_names == ["row_no", *packets_df.columns]
    assert [
        row_no for table in tables for row_no in table["row_no"].to_pylist()
    ] == list(range(1, packets_df.count() + 1))
