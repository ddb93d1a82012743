"""Test how many times jobs scan and shuffle packets on the code paths used for skewed keys."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.building import (
    make_decoded_packets_df,
    make_packet_row,
    make_standardized_packets_df,
    read_sample_files,
    write_files,
)
from wiresift.operators import sessions
from wiresift.plans import etl
from wiresift.plans.packet_features import build_packet_features
from wiresift.queries import hosts, threats
from wiresift.queries.sessions import session_directions, session_volume
from wiresift.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("small_slices")


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def get_packet_scan_ancestors(plan):
    """Yield the ancestor operators of each packet table scan, starting at the plan root."""
    ancestors = {}
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = {
            level: operator for level, operator in ancestors.items() if level < depth
        }
        if "FileScan" in line and "packets.parquet" in line:
            yield list(ancestors.values())
        ancestors[depth] = re.split("[ (]", line[depth:])[0]


def test_source_inter_arrival_scans_packets_twice(spark, data_dir, plan_of):
    plan = plan_of(hosts.source_inter_arrival(spark, data_dir))
    assert "_source_cv" in plan and len(list(get_packet_scan_ancestors(plan))) == 2


def test_packet_features_shuffle_packets_twice(spark, data_dir, plan_of):
    paths = get_packet_scan_ancestors(
        plan_of(hosts.enhanced_packet_features(spark, data_dir))
    )
    assert [
        path.count("Exchange") for path in paths if "BroadcastExchange" not in path
    ] == [2]


def test_packet_features_are_not_shuffled_after_windowing(spark, tmp_path, plan_of):
    flood_packets = [make_packet_row(i / 2, "a:1", f"t:{i % 3}") for i in range(300)]
    make_decoded_packets_df(spark, flood_packets).write.parquet(
        f"{tmp_path}/packets.parquet"
    )
    paths = get_packet_scan_ancestors(
        plan_of(hosts.enhanced_packet_features(spark, str(tmp_path)))
    )
    (path,) = (path for path in paths if "BroadcastExchange" not in path)
    assert "Window" in path and "Window" not in path[path.index("Exchange") :]


def test_directions_by_period_aggregates_requests_and_replies_into_one_span(
    spark, monkeypatch
):
    packets = [make_packet_row(i, "a:1", "b:2") for i in range(3)] + [
        make_packet_row(i + 0.5, "b:2", "a:1") for i in range(2)
    ]
    captured_spans = []
    original_chain_spans = sessions.chain_spans

    def spy_chain_spans(spans, *args, **kwargs):
        captured_spans.append(spans)
        return original_chain_spans(spans, *args, **kwargs)

    monkeypatch.setattr(sessions, "chain_spans", spy_chain_spans)
    directions = sessions.directions_by_period(
        make_standardized_packets_df(spark, packets), 120
    )
    assert directions.select(
        "packets_fwd", "packets_bwd", "bytes_fwd", "bytes_bwd"
    ).collect() == [(3, 2, 180, 120)]
    assert sum(spans.count() for spans in captured_spans) == 1


def test_packet_features_materialize_only_one_row_per_flow_and_period(spark, written):
    requests = [make_packet_row(i / 2, "a:1", f"t{i % 2}:{i % 3}") for i in range(240)]
    replies = [make_packet_row(i + 5, "t0:0", "a:1") for i in range(100)]
    features = build_packet_features(
        make_standardized_packets_df(spark, requests + replies)
    )
    assert [df.count() for df in written] == [6]
    actual_df = features.filter("ip_src = 'a'").select(
        "conn_count", "unique_dst", "unique_ports", "packets_bwd"
    )
    assert (
        sorted(actual_df.collect()) == [(120, 2, 3, 0)] * 200 + [(120, 2, 3, 100)] * 40
    )


@pytest.mark.parametrize("query", [threats.threat_alerts, threats.attack_episodes])
def test_alerts_scan_packets_twice(spark, small_data_dir, plan_of, written, query):
    result = query(spark, small_data_dir)
    assert (
        sum(
            len(list(get_packet_scan_ancestors(plan_of(df))))
            for df in (*written, result)
        )
        == 2
    )


def test_invalid_packet_filters_are_pushed_down(spark, small_data_dir, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]",
        plan_of(threats.indicators_by_label(spark, small_data_dir)),
    )
    assert set(pushed_filters.split(", ")) == {
        "IsNotNull(ts_us)",
        "IsNotNull(ip_src)",
        "IsNotNull(ip_dst)",
    }


def test_spans_are_built_with_hash_aggregation(spark, small_data_dir, plan_of):
    for query in (threats.indicators_by_label, session_volume, session_directions):
        paths = list(get_packet_scan_ancestors(plan_of(query(spark, small_data_dir))))
        first_operators = {
            next(op for op in reversed(path) if re.search("Sort|Agg|Exch", op))
            for path in paths
        }
        assert "HashAggregate" in first_operators and not first_operators & {
            "Sort",
            "SortAggregate",
        }


def test_beaconing_channels_uses_one_scan_and_two_shuffles(
    spark, small_data_dir, plan_of
):
    paths = get_packet_scan_ancestors(
        plan_of(threats.beaconing_channels(spark, small_data_dir))
    )
    assert [path.count("Exchange") for path in paths] == [2]


def test_split_dataset_is_written_in_two_passes_without_sort_or_shuffle(
    spark, small_data_dir, tmp_path
):
    etl.run_packet_etl(
        read_table(spark, small_data_dir, "packets"),
        str(tmp_path),
        etl.EtlSettings(split=True),
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(30)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    write_plans = [
        plan for plan in plans if re.search(rf"{tmp_path}/run-[^/]+/flows\.", plan)
    ]
    assert len(write_plans) == 2 and not any(
        re.search(r"\(\d+\) (Sort|Exchange)", plan) for plan in write_plans
    )


def test_capture_etl_materializes_decoded_packets_once(
    spark, small_data_dir, tmp_path, written
):
    capture_dir = write_files(
        tmp_path / "in", read_sample_files(small_data_dir, "capture_files")
    )
    etl.run_capture_etl(spark, capture_dir, f"{tmp_path}/out")
    assert sum("ip_ttl" in df.columns for df in written) == 1


def test_null_address_flow_with_many_senders_avoids_window_skew(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    packets = make_standardized_packets_df(
        spark,
        [make_packet_row(i / 100, f"s{i}:1", "t:2", ip_dst=None) for i in range(800)],
    )
    captured_spans = []
    original_chain_spans = sessions.chain_spans
    monkeypatch.setattr(
        sessions,
        "chain_spans",
        lambda spans, gap: captured_spans.append(spans)
        or original_chain_spans(spans, gap),
    )
    assert sessions.direction_totals(packets).select(
        "packets_fwd", "packets_bwd"
    ).collect() == [(1, 799)]
    assert [spans.count() for spans in captured_spans] == [1]
    partition_sizes = (
        sessions.sender_spans(packets, 120).groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 200
