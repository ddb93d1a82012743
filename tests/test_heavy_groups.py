"""Tests that windows and joins on skewed keys match native Spark results and distribute the work across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from tests.building import make_packet_row, make_standardized_packets_df
from tests.comparing import assert_same_rows
from wiresift import sizing
from wiresift.frames import derive, local_frame
from wiresift.operators.hosts import add_source_timing
from wiresift.operators.lookups import join_group_values
from wiresift.operators.slices import (
    SLICE_COLUMN,
    SLICE_ROWS_SETTING,
    SlicedGroups,
    number_duplicates,
    target_slice_rows,
)
from wiresift.operators.spans import (
    VOLUME_MEASURES,
    combine_spans_by_period,
    packet_spans,
)

pytestmark = pytest.mark.usefixtures("small_slices")


@pytest.fixture(params=["distinct", "copies"])
def skewed(spark, request):
    rng = random.Random(5)
    keys = ["hot"] * 5 + [None] * 2 + [f"k{i}" for i in range(3)]
    rows = [
        (rng.choice(keys), rng.choice([None, *range(-20, 60)]), f"é{i}")
        for i in range(1200)
    ]
    rows += [(f"light{i % 50}", i, "a") for i in range(100)]
    if request.param == "copies":
        rows += [("hot", 7, "same")] * 600 + [(None, None, None)] * 300
    rng.shuffle(rows)
    return local_frame(spark, rows, "key string, time bigint, tie string")


@pytest.mark.parametrize("keys", [["key"], []])
def test_positions_and_totals_match_native_windows(skewed, keys):
    df = derive(skewed, {"decade": "floor(time / 10)"})
    sliced = (
        SlicedGroups.of(df, keys, ["time", "tie"])
        .with_position("position")
        .with_totals({"last": "max(position)"})
        .with_totals({"in_decade": "count(1)"}, within=["decade"])
    )
    partition_by = f"PARTITION BY {keys[0] if keys else 'true'}"
    numbered_df = derive(
        df,
        {"position": f"bigint(row_number() OVER ({partition_by} ORDER BY time, tie))"},
    )
    expected_df = derive(
        numbered_df,
        {
            "last": f"max(position) OVER ({partition_by})",
            "in_decade": f"count(1) OVER ({partition_by}, decade)",
        },
    )
    assert_same_rows(sliced.result().select(*expected_df.columns), expected_df)


def test_source_timing_matches_native_windows(skewed):
    packets_df = skewed.selectExpr(
        "key AS ip_src", "time AS ts_us", "tie AS source_file", "1 AS frame_no"
    )
    ordered_window = "OVER (PARTITION BY ip_src ORDER BY ts_us, source_file)"
    source_window = "OVER (PARTITION BY ip_src)"
    window_exprs = {
        "source_pos": f"bigint(row_number() {ordered_window})",
        "iat": f"(ts_us - lag(ts_us) {ordered_window}) / 1e6",
    }
    expected_df = derive(
        derive(packets_df, window_exprs),
        {
            "iat_cv": f"stddev_samp(iat) {source_window} / (avg(iat) {source_window} + 1e-6)"
        },
    )
    assert_same_rows(
        add_source_timing(packets_df).select(*expected_df.columns), expected_df
    )


def test_source_timing_distributes_slices_evenly_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 30)
    flood_df = spark.range(2400, numPartitions=2).selectExpr(
        "'a' AS ip_src", "id AS ts_us", "'a.pcap' AS source_file", "id AS frame_no"
    )
    positions_df = (
        add_source_timing(flood_df)
        .groupBy(F.spark_partition_id())
        .agg(F.collect_list("source_pos"))
    )
    positions_per_task = [positions for _, positions in positions_df.collect()]
    assert len(positions_per_task) > 40 and sum(map(len, positions_per_task)) == 2400
    assert all(
        max(positions) - min(positions) + 1 == len(positions)
        for positions in positions_per_task
    )


def test_window_partitions_stay_near_target_slice_size(skewed):
    slice_sizes_df = (
        SlicedGroups.of(skewed, ["key"], ["time", "tie"])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.selectExpr("max(count)").first()[0] <= 3 * 40


def test_target_slice_size_is_capped_for_large_tables(spark, configure):
    configure(SLICE_ROWS_SETTING, "")
    assert (
        target_slice_rows(spark, 200_000_000)
        == target_slice_rows(spark, 2_000_000_000)
        <= 200_000
    )


def test_duplicates_are_numbered_consecutively(spark):
    df = local_frame(spark, [(1,)] * 500 + [(2,), (None,), (None,)], "id int")
    expected = [(1, i) for i in range(1, 501)] + [(2, 1), (None, 1), (None, 2)]
    assert_same_rows(number_duplicates(df, ["id"]), expected)


def test_salted_join_does_not_drop_or_duplicate_rows(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = join_group_values(
        skewed, skewed.groupBy("key").count(), ["key"], "count", "time"
    )
    assert_same_rows(
        joined_df, derive(skewed, {"count": "count(1) OVER (PARTITION BY key)"})
    )
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(F.count("count"))
    assert (
        max(size for _, size in partition_sizes_df.collect())
        < skewed.filter("key = 'hot'").count()
    )


def test_flood_aggregates_to_one_span_per_period_and_capture(spark):
    flood_rows = [
        make_packet_row(i / 10, "a:1", "b:2", source_file=f"{i % 9}.pcap")
        for i in range(3000)
    ]
    spans_df = packet_spans(
        make_standardized_packets_df(spark, flood_rows), VOLUME_MEASURES
    )
    assert (
        spans_df.count() == 3 * 9
        and combine_spans_by_period(spans_df, VOLUME_MEASURES).count() == 3
    )
