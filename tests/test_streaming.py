"""Tests that each streaming job matches its batch equivalent despite late data, a post-write crash, and a restart."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import SCHEMAS
from tests.building import (
    make_decoded_packets_df,
    make_packet_row,
    read_sample_files,
    write_files,
)
from tests.comparing import assert_same_rows
from wiresift.frames import conform_to_schema
from wiresift.operators import hosts, threats, traffic
from wiresift.operators.flows import valid_flows
from wiresift.operators.packets import IS_USABLE_PACKET
from wiresift.operators.scaling import apply_named_scalers, load_named_scalers
from wiresift.operators.session_features import compute_session_features, valid_sessions
from wiresift.plans.detection import store_alerts
from wiresift.plans.flow_models import fit_flow_forest, score_flows
from wiresift.plans.session_store import SessionStore
from wiresift.sinks import batch_tables
from wiresift.sinks.batch_tables import AppendTable
from wiresift.sources import tables
from wiresift.sources.captures import find_captures, read_captures
from wiresift.sources.flow_csv import find_flow_csv, read_flow_csv
from wiresift.streaming.hosts import HostSummaryStream, HostWindowStream
from wiresift.streaming.inference import AnomalyScoringStream, ScalingStream
from wiresift.streaming.ingest import CaptureIngest, FlowCsvIngest
from wiresift.streaming.jobs import MergeStreamJob, read_parquet_stream
from wiresift.streaming.sessions import SessionStream
from wiresift.streaming.threats import ThreatAlertStream, TrafficSpikeStream


def inject_crash_after_batch_one(job):
    """Patch and return the job so that it fails after writing batch 1 but before Spark commits it to the checkpoint."""
    original_merge = job.merge

    def merge_and_crash(batch_df, batch_id):
        original_merge(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("planned crash")

    job.merge = merge_and_crash
    return job


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Stream a shuffled table to a job as three files plus an empty one, restarting the job after the second file."""

    def run(table_name, job_factory):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        job_dir = f"{tmp_path}/job"
        rows_per_file = table.num_rows // 3 + 1
        input_dir.mkdir()

        def stream_files(job, *file_indices):
            for i in file_indices:
                pq.write_table(
                    table.slice(i * rows_per_file, rows_per_file),
                    input_dir / f"{i}.parquet",
                )
            assert job.start(
                read_parquet_stream(
                    spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
                )
            ).awaitTermination(300)

        if isinstance(initial_job := job_factory(spark, job_dir), MergeStreamJob):
            with pytest.raises(StreamingQueryException, match="planned crash"):
                stream_files(inject_crash_after_batch_one(initial_job), 0, 1)
        else:
            stream_files(initial_job, 0, 1)
        stream_files(restarted_job := job_factory(spark, job_dir), 2, 3)
        return restarted_job.table()

    return run


@pytest.fixture
def packets(spark, awkward_dir):
    return tables.read_packets(spark, awkward_dir)


def test_session_stream_matches_batch(replay, packets):
    streamed_df = replay("packets", SessionStream).drop("flow_id")
    assert_same_rows(
        streamed_df,
        valid_sessions(packets.filter(IS_USABLE_PACKET)).select(*streamed_df.columns),
    )


@pytest.mark.parametrize("few_keys", [0, 1000])
def test_micro_batch_writes_only_changed_sessions(
    spark, tmp_path, monkeypatch, few_keys
):
    monkeypatch.setattr(batch_tables, "_FEW_KEYS", few_keys)
    job = SessionStream(spark, str(tmp_path))
    batches = [
        [("a", 0), ("a", 200), ("a", 600), ("b", 900), ("idle", 50)],
        [("a", 100), ("b", 910)],
        [("a", 310)],
    ]
    for batch_id, events in enumerate(batches):
        job.merge(
            job.prepare(
                make_decoded_packets_df(
                    spark,
                    [make_packet_row(ts, f"{host}:1", "t:2") for host, ts in events],
                )
            ),
            batch_id,
        )
    changes_df = spark.read.parquet(f"{tmp_path}/sessions/batch=1").selectExpr(
        "start_us DIV 1000000", "_deleted"
    )
    assert_same_rows(changes_df, [(0, False), (200, True), (900, False)])
    sessions_df = job.table().selectExpr("src_ip", "start_us DIV 1000000", "pkt_count")
    assert_same_rows(
        sessions_df, [("a", 0, 4), ("a", 600, 1), ("b", 900, 2), ("idle", 50, 1)]
    )


def test_host_window_stream_matches_batch(replay, packets):
    assert_same_rows(
        replay("packets", HostWindowStream),
        hosts.window_behaviour(packets).filter("window_no IS NOT NULL"),
    )


def test_traffic_spike_stream_matches_batch(replay, packets):
    streamed_df = replay("packets", TrafficSpikeStream)
    assert_same_rows(
        streamed_df,
        traffic.mark_spikes(traffic.volume_series(packets)).select(
            *streamed_df.columns
        ),
    )


def test_threat_alert_stream_matches_batch(replay, packets):
    expected = (
        threats.collect_alerts(packets)
        .filter("threat IN ('port_scan', 'ddos')")
        .collect()
    )
    assert {alert.threat for alert in expected} == {"port_scan", "ddos"}
    assert_same_rows(replay("packets", ThreatAlertStream), expected)


def test_host_summary_stream_matches_batch(spark, awkward_dir, replay):
    assert_same_rows(
        replay("flow_records", HostSummaryStream),
        hosts.summarize_hosts(tables.read_flow_records(spark, awkward_dir)),
    )


def test_scaling_stream_matches_batch(spark, awkward_dir, replay):
    scalers = load_named_scalers(tables.read_table(spark, awkward_dir, "saved_scalers"))
    streamed_df = replay("new_flows", lambda *args: ScalingStream(*args, scalers))
    assert_same_rows(
        streamed_df,
        apply_named_scalers(
            tables.read_table(spark, awkward_dir, "new_flows"), scalers
        ),
    )


def test_anomaly_scoring_stream_matches_batch(spark, awkward_dir, replay, tmp_path):
    forest, _ = fit_flow_forest(tables.read_flow_records(spark, awkward_dir))
    forest.save(spark, f"{tmp_path}/model")
    streamed_df = replay(
        "new_flows", lambda *args: AnomalyScoringStream(*args, f"{tmp_path}/model")
    )
    assert_same_rows(
        streamed_df,
        score_flows(tables.read_table(spark, awkward_dir, "new_flows"), forest),
    )
    assert set(streamed_df.select("scored", "prediction").collect()) == {
        (True, 1),
        (True, -1),
        (False, None),
    }


def ingest(spark, job_class, files, base_dir: Path):
    input_dir = write_files(base_dir / "inbox", {})
    file_names = list(files)
    write_files(Path(input_dir), {name: files[name] for name in file_names[:20]})
    with pytest.raises(StreamingQueryException, match="planned crash"):
        inject_crash_after_batch_one(
            job_class(spark, input_dir, f"{base_dir}/job")
        ).catch_up(files_per_batch=6)
    write_files(Path(input_dir), {name: files[name] for name in file_names[20:]})
    job = job_class(spark, input_dir, f"{base_dir}/job")
    job.catch_up()
    return job


def test_capture_ingest_matches_batch(spark, data_dir, tmp_path):
    job = ingest(
        spark, CaptureIngest, read_sample_files(data_dir, "capture_files"), tmp_path
    )
    assert_same_rows(job.table(), read_captures(find_captures(spark, job.watched)))
    assert (
        job.file_summary().selectExpr("sum(n_packets)").first()[0]
        == job.table().count()
    )


def test_flow_csv_ingest_matches_batch(spark, data_dir, tmp_path):
    files = {f"0/{i}.csv": b"" for i in range(6)} | {
        "_no_duration.csv": b"stime,saddr,daddr\n1,a,b"
    }
    job = ingest(
        spark,
        FlowCsvIngest,
        files | read_sample_files(data_dir, "flow_files"),
        tmp_path,
    )
    flows_df = read_flow_csv(find_flow_csv(spark, job.watched))
    assert_same_rows(job.table().drop("file_path"), valid_flows(flows_df))
    assert_same_rows(
        job.rejects().drop("file_path", "reason"),
        flows_df.exceptAll(valid_flows(flows_df)),
    )
    assert_same_rows(
        job.file_summary().filter("file_path = '_no_duration.csv'"),
        [("_no_duration.csv", 0, 1, 0, 0)],
    )


def test_flow_csv_ingest_merges_schemas_across_micro_batches(spark, tmp_path):
    files = {
        "a.csv": b"stime,saddr,daddr,dur,Seq,flgs\n1,a,b,0,7,3\n",
        "b.csv": b"stime,saddr,daddr,dur,seq,flgs,source_file,label\n2,a,b,0,1.5,e,tap,Normal\n",
    }
    job = FlowCsvIngest(
        spark, write_files(tmp_path / "inbox", files), f"{tmp_path}/job"
    )
    job.catch_up(files_per_batch=1)
    flows_df = read_flow_csv(find_flow_csv(spark, job.watched))
    streamed_df = job.table().drop("file_path")
    assert sorted(streamed_df.dtypes) == sorted(flows_df.dtypes)
    assert_same_rows(streamed_df.select(*flows_df.columns), flows_df)


def test_micro_batch_does_not_read_or_rewrite_state_for_other_hours(spark, tmp_path):
    def merge_packet(ts, src_ip, dst_port, batch_id):
        job.merge(
            job.prepare(
                make_decoded_packets_df(
                    spark, [make_packet_row(ts, f"{src_ip}:1", f"target:{dst_port}")]
                )
            ),
            batch_id,
        )

    job = HostWindowStream(spark, str(tmp_path))
    merge_packet(0, "idle", 1, 0)
    idle_state_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for path in idle_state_files:
        path.write_bytes(b"made unreadable for the test")
    for batch_id in range(1, 22):
        merge_packet(7200, "busy", batch_id % 5, batch_id)
    assert {
        path
        for idle_path in idle_state_files
        for path in tmp_path.rglob(f"{idle_path.parent.name}/*.parquet")
    } == set(idle_state_files)
    for path, content in idle_state_files.items():
        path.write_bytes(content)
    assert_same_rows(
        job.table().select("ip_src", "conn_count", "unique_ports"),
        [("idle", 1, 1), ("busy", 21, 5)],
    )


def test_state_store_reads_per_micro_batch_do_not_grow_with_state_size(spark, tmp_path):
    job = HostSummaryStream(spark, f"{tmp_path}/job")
    schema = tables.FLOW_RECORDS_SCHEMA

    def run_batch(n_records, src_expr, dst_expr):
        """Process a batch of synthetic records and return the state operators' progress, keyed by operator name."""
        column_exprs = (
            f"string({src_expr}) AS saddr",
            f"string({dst_expr}) AS daddr",
            "1 AS stime",
            "1 AS dur",
            "80 AS dport",
        )
        records_df = conform_to_schema(
            spark.range(n_records, numPartitions=2).selectExpr(*column_exprs), schema
        )
        records_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        query = job.start(read_parquet_stream(spark, f"{tmp_path}/inbox", schema))
        assert query.awaitTermination(300)
        return {
            operator.operatorName: operator
            for operator in query.recentProgress[0].stateOperators
        }

    def get_bytes_read(operators):
        metric_names = ("rocksdbTotalBytesRead", "rocksdbTotalBytesReadThroughIterator")
        return sum(
            operator.customMetrics[name]
            for operator in operators.values()
            for name in metric_names
        )

    run_batch(1000, "id", 1)
    baseline_bytes = get_bytes_read(run_batch(1000, "id", 2))
    run_batch(100_000, "id % 20000", "id + 10")
    assert 0 < get_bytes_read(run_batch(1000, "id", 3)) <= baseline_bytes
    assert (
        run_batch(100_000, 0, 1)["dedupe"].customMetrics["numDroppedDuplicateRows"]
        < 100
    )
    assert job.table().filter("src_ip = '0'").select(
        "connections", "n_peers", "n_ports"
    ).first() == (100_008, 8, 1)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.usefixtures("small_slices")
def test_session_store_recovers_from_crash_and_skips_loaded_captures(
    spark, packets, tmp_path, monkeypatch
):
    first_df, second_df, third_df = (
        packets.filter(f"pmod(length(source_file), 3) = {i}") for i in range(3)
    )
    store = SessionStore(spark, str(tmp_path))
    assert store.merge(first_df) > 0
    sessions_before_crash = store.sessions().collect()
    original_write = AppendTable.write

    def fail_on_loaded_captures_write(table, batch_id, df):
        if table.folder.endswith("loaded_captures"):
            raise RuntimeError("planned crash")
        original_write(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="planned crash"
    ):
        patch.setattr(AppendTable, "write", fail_on_loaded_captures_write)
        store.merge(second_df)
    assert_same_rows(store.sessions(), sessions_before_crash)

    assert [
        store.merge(batch_df) > 0 for batch_df in (third_df, packets, second_df)
    ] == [True, True, False]
    columns = "session_id src_ip dst_ip source_file start_us end_us pkt_count byte_count tcp_flags_agg".split()
    assert_same_rows(
        store.sessions().select(*columns),
        compute_session_features(packets).select(*columns),
    )


def test_store_alerts_upserts_by_key(packets, tmp_path):
    store_alerts(
        packets.filter("frame_no % 50 != 0 AND ip_src LIKE '10.6.%'"), str(tmp_path)
    )
    store_alerts(packets, str(tmp_path))
    assert_same_rows(
        store_alerts(packets, str(tmp_path)), threats.collect_alerts(packets)
    )
