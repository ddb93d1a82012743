"""Test atomic publishing of runs to a fixed location and the retention plan for old runs."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.building import write_files
from tests.comparing import assert_same_rows
from wiresift import cli
from wiresift.errors import InputError
from wiresift.operators.scaling import MIN_MAX, Z_SCORE
from wiresift.plans import etl
from wiresift.plans.published import PublishedDataset
from wiresift.sinks.runs import (
    MANIFEST_FILE,
    Manifest,
    NoPublishedRunError,
    RunStore,
    publishing,
)
from wiresift.storage import Folder

# Synthetic flow records for the tests.
FLOW_CSV = b'stime,saddr,daddr,dur,category,split,note\n1,a,b,0,Normal,x,"1,""5"""\n2,a,b,4,DoS,y,\n3,a,b,2,DoS,z,late\n'


class SimulatedCrash(BaseException):
    """Aborts a run without triggering its cleanup."""


def publish(spark, folder, content, failure=None):
    with publishing(spark, str(folder), evidence=["log"]) as run:
        run.write("result", content)
        run.write("log", b"")
        if failure:
            raise failure


def test_manifest_points_to_current_run_and_open_reader_keeps_its_snapshot(
    spark, remote_store, tmp_path
):
    store = RunStore(spark, f"{remote_store}/output of today")
    with pytest.raises(NoPublishedRunError):
        store.current()
    publish(spark, f"{remote_store}/output of today", b"first")
    reader = store.current()
    publish(spark, f"{remote_store}/output of today", b"second")
    assert (reader.read("result"), store.current().read("result")) == (
        b"first",
        b"second",
    )
    manifest = json.loads((tmp_path / "output of today" / MANIFEST_FILE).read_text())
    assert manifest["run"] == store.current().manifest.run and manifest["outputs"] == {
        "log": 0,
        "result": 6,
    }
    assert [
        path.name for path in (tmp_path / "output of today").iterdir() if path.is_file()
    ] == [MANIFEST_FILE]


@pytest.mark.parametrize(
    ("failure", "left"), [(SimulatedCrash, ["log", "result"]), (RuntimeError, ["log"])]
)
def test_failed_run_is_not_visible_to_readers(spark, tmp_path, failure, left):
    store = RunStore(spark, str(tmp_path))
    publish(spark, tmp_path, b"complete")
    with pytest.raises(failure):
        publish(spark, tmp_path, b"partial", failure)
    assert (
        store.current().read("result") == b"complete"
        and sorted(Folder(spark, store.latest()).names()) == left
    )


def test_crash_before_manifest_swap_keeps_previous_run_current(
    spark, tmp_path, monkeypatch
):
    publish(spark, tmp_path / "used", b"earlier")
    monkeypatch.setattr(Folder, "replace", lambda *_: None)
    for folder, expected in (("used", b"earlier"), ("without a manifest", b"later")):
        publish(spark, tmp_path / folder, b"later")
        assert (
            RunStore(spark, str(tmp_path / folder)).current().read("result") == expected
        )


def test_rename_fallback_overwrites_existing_target(spark, tmp_path):
    folder = Folder(spark, write_files(tmp_path, {"new": b"new", "target": b"old"}))
    folder._rename_over(folder._path("new"), folder._new_path(folder.uri("target")))
    assert (folder.names(), folder.read("target")) == (["target"], b"new")


def test_older_run_does_not_replace_newer_run(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    older_run = store.begin()
    newer_run = store.begin()
    for run in (newer_run, older_run):
        store.publish(run)
    assert store.current().location == newer_run.location


def test_newer_run_stays_current_after_concurrent_publish(spark, tmp_path, monkeypatch):
    store = RunStore(spark, str(tmp_path))
    original_replace = Folder.replace
    older_run = store.begin()
    newer_run = store.begin()

    def publish_newer_then_replace(*args):
        monkeypatch.undo()
        store.publish(newer_run)
        original_replace(*args)

    monkeypatch.setattr(Folder, "replace", publish_newer_then_replace)
    store.publish(older_run)
    assert store.current().location == newer_run.location
    assert [status.state for status in store.retention_plan()] == [
        "current",
        "replaced",
    ]


def test_superseded_run_does_not_expire_while_writing(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    grace = timedelta(hours=1)
    older_run = store.begin()
    older_run.write("flows/_temporary/part-0", b"")
    stale_time = datetime.now(UTC) - 2 * grace
    newer_run = store.begin()
    newer_run.write(
        MANIFEST_FILE,
        Manifest(newer_run.name, stale_time.isoformat(), {}, {}).encoded(),
    )

    def backdate_and_check_expired(paths):
        for path in paths:
            os.utime(path, (stale_time.timestamp(),) * 2)
        return store.retention_plan(grace=grace)[-1].expired

    assert not backdate_and_check_expired(Path(older_run.location).glob("**/"))
    assert backdate_and_check_expired(Path(older_run.location).rglob("*"))


@pytest.mark.parametrize(
    "content",
    [b"{}", b"notes", b'{"run": "..", "published_at": "", "outputs": {}, "facts": {}}'],
)
def test_unrecognized_manifest_is_rejected_and_not_overwritten(
    spark, tmp_path, content
):
    write_files(tmp_path, {MANIFEST_FILE: content})
    with pytest.raises(InputError, match="not the manifest of a run"):
        publish(spark, tmp_path, b"")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [content]


def test_verify_detects_truncated_output(spark, tmp_path):
    publish(spark, tmp_path, b"whole")
    run = RunStore(spark, str(tmp_path)).current()
    run.verify()
    Path(run.output("result")).write_bytes(b"cut")
    with pytest.raises(InputError, match="no longer match the manifest: result"):
        run.verify()


def test_retention_plan_keeps_recent_runs_active_runs_and_unmanaged_files(
    spark, tmp_path
):
    store = RunStore(
        spark, write_files(tmp_path, {"notes.txt": b"", "run-by-hand/flows.csv": b""})
    )
    publish(spark, tmp_path, b"1")
    store.begin().write("half", b"22")
    publish(spark, tmp_path, b"333")
    publish(spark, tmp_path, b"4444")
    store.begin()
    paths_before = sorted(tmp_path.rglob("*"))
    plan = store.retention_plan()
    expected_states = [
        ("unfinished", 0),
        ("current", 4),
        ("replaced", 3),
        ("stopped", 2),
        ("replaced", 1),
    ]
    assert [(status.state, status.n_bytes) for status in plan] == expected_states
    assert [status.expired for status in plan] == [False, False, True, True, True]
    assert [status.expired for status in store.retention_plan(keep=2)] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert not any(
        status.expired for status in store.retention_plan(grace=timedelta(hours=1))
    )
    assert sorted(tmp_path.rglob("*")) == paths_before
    with pytest.raises(InputError, match="current run must be kept"):
        store.retention_plan(keep=0)


def test_cli_reports_all_but_current_run_as_expired(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": FLOW_CSV})
    output_dir = write_files(tmp_path / "out", {"notes.txt": b""})
    *_, last_result = (
        cli.run(
            [f"{tmp_path}/absent", input_dir, "--output", output_dir, "--keep", "1"],
            spark,
        )
        for _ in range(3)
    )
    run_dirs = {str(path.parent) for path in Path(output_dir).glob("*/flows.parquet")}
    assert len(run_dirs) == 3
    assert run_dirs ^ set(last_result.expired_runs) == {
        PublishedDataset.open(spark, output_dir).run.location
    }
    result_with_grace = cli.run(
        [
            f"{tmp_path}/absent",
            input_dir,
            "--output",
            output_dir,
            "--keep",
            "1",
            "--grace-hours",
            "1",
        ],
        spark,
    )
    assert (result_with_grace.exit_status, result_with_grace.expired_runs) == (0, ())


def test_dataset_scaler_and_report_stay_consistent_when_next_run_crashes(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", {"a.csv": FLOW_CSV})
    output_dir = f"{tmp_path}/out"
    etl.run_flow_csv_etl(spark, input_dir, output_dir)
    for failing_output in ("flows", "scaler"):

        def simulate_crash(name, failing_output=failing_output):
            if name == failing_output:
                raise SimulatedCrash

        with pytest.raises(SimulatedCrash):
            etl.run_flow_csv_etl(
                spark,
                input_dir,
                output_dir,
                etl.EtlSettings(Z_SCORE, on_output=simulate_crash),
            )
    validation_df = PublishedDataset.open(spark, output_dir).handover_check()
    assert_same_rows(
        validation_df,
        [(MIN_MAX, "duration", 0.0, 4.0, None, None, False, 0.0, 1.0, 3, 3)],
    )
    etl.run_flow_csv_etl(spark, input_dir, output_dir, etl.EtlSettings(Z_SCORE))
    validation_df = PublishedDataset.open(spark, output_dir).handover_check()
    assert_same_rows(
        validation_df,
        [(Z_SCORE, "duration", None, None, 2.0, 2.0, False, -1.0, 1.0, 3, 3)],
    )


def test_csv_and_parquet_have_all_split_partitions_and_preserve_map_column(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", {"a.csv": FLOW_CSV})
    output_dir = f"{tmp_path}/out"
    etl.run_flow_csv_etl(
        spark, input_dir, output_dir, etl.EtlSettings(split=True, max_other_columns=1)
    )
    dataset = PublishedDataset.open(spark, output_dir)
    dataset.run.verify()
    assert len(list(Path(dataset.run.location).glob("flows.*/split=*"))) == 6
    assert [dataset.csv_rows(split).count() for split in ("train", "val", "test")] == [
        1,
        0,
        2,
    ]
    assert_same_rows(dataset.csv_rows(), dataset.rows())
    expected = [("x", {"note": '1,"5"'}), ("y", {}), ("z", {"note": "late"})]
    assert_same_rows(dataset.rows().select("split_2", "other_columns"), expected)
    with pytest.raises(InputError, match="no set 'validation'"):
        dataset.rows("validation")
