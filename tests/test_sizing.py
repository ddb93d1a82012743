"""Tests that task size stays bounded as tables grow, and that joins and writes avoid unnecessary sorts."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wiresift import sizing
from wiresift.frames import local_frame
from wiresift.operators.lookups import join_group_values
from wiresift.sinks.datasets import write_parquet


def test_lookup_join_scales_partitions_with_row_count_without_sorting(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    df = spark.range(4000).selectExpr("id", "id % 2000 AS key")
    joined_df = join_group_values(df, df.groupBy("key").count(), ["key"], "count", "id")
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and plan.count("Exchange") == 2
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("count") == 2))
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 4000
        and max(size for _, size in partition_sizes) < 200
    )


def test_lookup_join_handles_hash_collisions(spark):
    # Spark's hash functions skip nulls, so (1, NULL) and (NULL, 1) collide.
    df = local_frame(spark, [(1, None), (None, 1), (2, 2)], "a int, b int")
    groups_df = local_frame(
        spark, [(1, None, 5), (None, 1, 7)], "a bigint, b bigint, size int"
    )
    joined_df = join_group_values(df, groups_df, ["a", "b"], "size", "a")
    assert_same_rows(joined_df, [(1, None, 5), (None, 1, 7), (2, 2, None)])


def test_partitioned_write_uses_concurrent_output_writers(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def spy_write(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    df = spark.range(50).selectExpr("id", "if(id % 5 = 0, 'test', 'train') AS split")
    assert_same_rows(write_parquet(df, str(tmp_path), partition_by="split"), df)
    assert writer_limits[0] > 2 and spark.conf.get(conf_key) == "0"


@pytest.mark.parametrize(
    ("given", "used"),
    [("1g", 16 << 20), ("128MB", 16 << 20), ("8m", 8 << 20), ("900b", 900)],
)
def test_bounded_tasks_keeps_stricter_limits_and_restores_config_on_exit(
    spark, configure, given, used
):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    num_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configure(max_bytes_key, given)
    with sizing.bounded_tasks(spark, 500 * sizing.TASK_ROWS):
        assert (
            int(spark.conf.get(max_bytes_key)),
            int(spark.conf.get(num_partitions_key)),
        ) == (used, 501)
    assert (
        spark.conf.get(max_bytes_key),
        spark.conf.get(num_partitions_key, None),
    ) == (given, None)
