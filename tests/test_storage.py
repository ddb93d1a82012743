"""Tests for shared storage, DataFrame helpers and batch-partitioned tables."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.comparing import assert_same_rows
from wiresift.errors import InputError
from wiresift.frames import (
    collect_bounded,
    local_frame,
    run_concurrently,
    session_setting,
)
from wiresift.sinks.batch_tables import (
    AppendTable,
    KeyedTable,
    hash_buckets,
    range_buckets,
)
from wiresift.sinks.runs import RunStore
from wiresift.storage import (
    job_scope,
    materialize,
    materialize_result,
    get_shared_folder,
)

SCHEMA = "key string, value int"


def make_fake_cluster_session(settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_job_scope_deletes_only_tables_created_in_scope(spark):
    def create_table_file():
        return Path(urlsplit(materialize(spark.range(3), "test").inputFiles()[0]).path)

    unscoped_path = create_table_file()
    with job_scope(spark):
        scoped_paths = run_concurrently(spark, create_table_file, create_table_file)
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_job_scope_deletes_scratch_tables_from_remote_store(
    spark, remote_store, tmp_path
):
    with job_scope(spark):
        assert materialize(spark.range(3), "test").count() == 3
        assert len(list(tmp_path.glob("shared/*"))) == 1
    assert not list(tmp_path.glob("shared/*"))


def test_materialize_result_deletes_intermediate_tables(spark, remote_store, tmp_path):
    with job_scope(spark):
        result_df = materialize_result(
            spark,
            lambda: materialize(spark.range(5), "step").filter("id > 1"),
            "result",
        )
        assert result_df.count() == 3 and [
            "result" in path.name for path in tmp_path.glob("shared/*")
        ] == [True]
    assert not list(tmp_path.glob("shared/*"))


def test_runs_and_batches_persist_in_remote_store(spark, remote_store):
    run_store = RunStore(spark, f"{remote_store}/output of today")
    published_run = run_store.begin()
    unpublished_run = run_store.begin()
    run_store.publish(published_run)
    assert (run_store.current().location, run_store.latest()) == (
        published_run.location,
        unpublished_run.location,
    )
    table = KeyedTable(
        spark, published_run.child("table"), SCHEMA, ["key"], hash_buckets("key", 2)
    )
    for rows in ([("a", 1), ("b", 1)], [("a", 2)]):
        table.upsert(local_frame(spark, rows, SCHEMA))
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])


def test_retried_batch_replaces_all_its_buckets_in_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["value"], range_buckets("value", 1)
    )
    for value in (1, 2):
        table.write(0, local_frame(spark, [("a", value)], SCHEMA))
    assert_same_rows(table.read(), [("a", 2)])


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.maxMetadataStringLength"
    original_value = spark.conf.get(key)
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(session_setting(spark, key, 77))
    first_stack.close()
    assert spark.conf.get(key) == "77"
    second_stack.close()
    assert spark.conf.get(key) == original_value


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(InputError, match="more than 9 labels"):
        collect_bounded(spark.range(10), 9, "labels")


def test_append_table_ignores_uncommitted_batches_and_writes_idempotently(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = local_frame(spark, [("a", 1)], SCHEMA)
    assert table.read().isEmpty()
    table.write(0, df)
    table.write(0, df)
    df.write.parquet(f"{tmp_path}/batch=1")
    assert_same_rows(table.read(), df)
    assert table.next_batch() == 1


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], hash_buckets("key", 1), fold_after=2
    )
    expected, snapshots = {}, []
    changes = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2, None: 2}, ["a", "b"]),
        ({"c": 3}, [None]),
        ({"b": 4}, []),
        ({}, ["a"]),
    ]
    for batch, (upserts, deletes) in enumerate(changes):
        snapshots.append(expected)
        for _ in range(2):
            outdated_df = table.read(
                before=batch, among=local_frame(spark, zip(deletes), "key string")
            )
            table.write(
                batch,
                local_frame(spark, upserts.items(), SCHEMA),
                replacing=outdated_df,
            )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(before=3), snapshots[3].items())
    superseded = table.superseded_folders()
    assert superseded == [f"{tmp_path}/batch={batch}/bucket=0" for batch in (0, 1)]
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_compaction_skips_large_base_until_deltas_reach_comparable_size(
    spark, tmp_path
):
    def make_large_df(value):
        return spark.range(5000, numPartitions=1).selectExpr(
            "md5(string(id)) AS key", f"{value} AS value"
        )

    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], hash_buckets("key", 1), fold_after=3
    )
    (changed, _), (deleted, _) = make_large_df(0).take(2)
    table.write(0, make_large_df(0))
    base_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for path in base_files:
        path.write_bytes(b"made unreadable for the test".ljust(len(base_files[path])))
    table.write(
        1,
        local_frame(spark, [], SCHEMA),
        replacing=local_frame(spark, [(deleted, 0)], SCHEMA),
    )
    for batch in (2, 3, 3, 4, 5):
        table.write(batch, local_frame(spark, [(changed, batch)], SCHEMA))
    assert_same_rows(table.written_by(5), [(changed, 5)])
    for path, content in base_files.items():
        path.write_bytes(content)
    assert_same_rows(table.read().groupBy("value").count(), [(0, 4998), (5, 1)])

    table.write(6, make_large_df(6).filter(f"key != '{deleted}'"))
    table.write(7, local_frame(spark, [], SCHEMA))
    assert_same_rows(table.versions().groupBy("value").count(), [(6, 4999)])
