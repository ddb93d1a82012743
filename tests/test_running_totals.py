"""Test that merging a batch into the running totals takes one shuffle per table, for small and large batches."""

import pytest

from tests.comparing import assert_same_rows
from wiresift.frames import local_frame
from wiresift.sinks import batch_tables
from wiresift.streaming.running_totals import RunningTotals


@pytest.mark.parametrize("few_keys", [0, 1000])
def test_batch_merge_uses_one_shuffle_per_table(
    spark, tmp_path, monkeypatch, configure, capsys, few_keys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_counts = []
    original_write = batch_tables.KeyedTable.write

    def spy_write(table, batch_id, df):
        df.explain()
        shuffle_counts.append(
            capsys.readouterr().out.count("Exchange hashpartitioning")
        )
        original_write(table, batch_id, df)

    monkeypatch.setattr(batch_tables.KeyedTable, "write", spy_write)
    monkeypatch.setattr(batch_tables, "_FEW_KEYS", few_keys)
    single_bucket = batch_tables.hash_buckets("key", 1)
    running_totals = RunningTotals(
        spark, str(tmp_path), "key string", "n bigint", ["port"], single_bucket
    )
    batches = [
        [
            ("a", 1, "80"),
            ("a", 1, "80"),
            (None, 2, "22"),
            ("idle", 5, "1"),
            ("unknown", None, None),
        ],
        [
            ("a", 1, "80"),
            ("a", 1, "81"),
            (None, None, "22"),
            ("new", 3, None),
            ("unknown", None, None),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        running_totals.merge(
            local_frame(spark, rows, "key string, n bigint, port string"), batch_id
        )
    upserted_rows = [("a", 4, 2), (None, 2, 1), ("new", 3, 0), ("unknown", None, 0)]
    assert_same_rows(running_totals.totals.written_by(1), upserted_rows)
    assert_same_rows(running_totals.totals.read(), [*upserted_rows, ("idle", 5, 1)])
    assert shuffle_counts == [1, 1, 1, 1]
