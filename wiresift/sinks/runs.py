"""Atomically publish all outputs of a run at a fixed location.

Each run writes to its own subdirectory. Once all outputs are written, `manifest.json` in the output directory is
updated to point to it. Readers that start from the manifest therefore get a consistent snapshot of the latest complete
run: a failed run has no visible effect, and a run published concurrently does not affect reads in progress.

A run never deletes another run's output. `RunStore.retention_plan` reports what a retention job may delete.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from typing import Literal, NamedTuple

from pyspark.sql import SparkSession

from wiresift.errors import InputError
from wiresift.storage import Folder, ManagedFolder, job_scope

MANIFEST_FILE = "manifest.json"

_RUN_NAME_PATTERN = re.compile(r"run-(\d{6,})-[0-9a-f]{8}")


class NoPublishedRunError(InputError):
    """Raised when an output directory contains no completed run."""


@dataclass(frozen=True)
class Manifest:
    """Describes a completed run: its subdirectory, the byte sizes of its `outputs`, and reader metadata (`facts`)."""

    run: str
    published_at: str
    outputs: dict[str, int]
    facts: dict

    def encoded(self) -> bytes:
        return json.dumps(asdict(self), indent=1).encode()


class RunStatus(NamedTuple):
    """A run's entry in the retention plan. An `unfinished` run is newer than the current one and may be in progress."""

    location: str
    state: Literal["current", "replaced", "stopped", "unfinished"]
    n_bytes: int
    expired: bool


class ActiveRun(ManagedFolder):
    """The subdirectory of a run in progress. Metadata added to `facts` is included in its manifest."""

    def __init__(self, spark: SparkSession, output_dir: str, run_number: int):
        self.name = f"run-{run_number:06}-{uuid.uuid4().hex[:8]}"
        self.facts = {}
        super().__init__(spark, f"{output_dir}/{self.name}")
        self.make("")


class PublishedRun(Folder):
    """The subdirectory of a completed run. Stays pinned to that run even if newer runs are published."""

    def __init__(self, spark: SparkSession, output_dir: str, manifest: Manifest):
        super().__init__(spark, f"{output_dir}/{manifest.run}")
        self.manifest = manifest

    def output(self, name: str) -> str:
        """Return the path of the named output."""
        if name not in self.manifest.outputs:
            raise InputError(
                f"{self.location} has no {name}, only: {', '.join(self.manifest.outputs)}."
            )
        return self.child(name)

    def verify(self) -> None:
        """Raise if output sizes differ from the manifest, e.g. after files were added or lost in an incomplete copy."""
        if mismatched := [
            name
            for name, n_bytes in self.manifest.outputs.items()
            if self.n_bytes(name) != n_bytes
        ]:
            raise InputError(
                f"In {self.location}, these no longer match the manifest: {', '.join(mismatched)}."
            )


class RunStore:
    """Manages the runs in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output = Folder(spark, output_dir)

    def begin(self) -> ActiveRun:
        """Create the directory for a new run. Fails fast if an existing `manifest.json` is not a valid run manifest."""
        self._read(MANIFEST_FILE)
        return ActiveRun(
            self._spark,
            self._output.location,
            max(map(_run_sort_key, self._names()), default=[0])[0] + 1,
        )

    def publish(self, run: ActiveRun) -> None:
        """Make `run` the current run, unless a run that started later has already completed.

        Storage has no conditional rename, so when two runs publish concurrently, the older one may write last. Each run
        therefore checks for a newer completed run after updating the manifest, and repoints the manifest to it.
        """
        outputs = {name: run.n_bytes(name) for name in sorted(run.names())}
        manifest = Manifest(run.name, datetime.now(UTC).isoformat(), outputs, run.facts)
        run.write(MANIFEST_FILE, manifest.encoded())
        published_manifest = None
        while (latest_manifest := self._newest_complete()) != published_manifest:
            self._output.replace(MANIFEST_FILE, latest_manifest.encoded())
            published_manifest = latest_manifest

    def current(self) -> PublishedRun:
        """Return the latest completed run. The lookup reads one small file, regardless of the number of runs."""
        return PublishedRun(
            self._spark, self._output.location, self._current_manifest()
        )

    def latest(self) -> str:
        """Return the directory of the most recently started run, even if it failed."""
        if not (run_names := self._names()):
            raise InputError(f"No run has been started in {self._output.location}.")
        return self._output.child(run_names[0])

    def retention_plan(
        self, keep: int = 1, grace: timedelta = timedelta()
    ) -> list[RunStatus]:
        """List every run, newest first, and whether it has `expired`. Other directory contents are never included.

        Up to `keep` published runs are retained, including the current one. Older runs expire `grace` after being
        superseded, which gives active readers time to finish. An incomplete run may just be slow, so it expires only
        if it has also had no writes during the grace period.
        """
        if keep < 1:
            raise InputError("At least the current run must be kept.")
        current_run = self._current_manifest().run
        plan = []
        n_published = 0
        superseded_at = None
        for name in self._names():
            location = self._output.child(name)
            manifest = self._read(f"{name}/{MANIFEST_FILE}")
            grace_elapsed = (
                superseded_at is not None and superseded_at + grace <= datetime.now(UTC)
            )
            if _run_sort_key(name) > _run_sort_key(current_run):
                plan.append(
                    RunStatus(location, "unfinished", self._output.n_bytes(name), False)
                )
            elif manifest is None:
                is_stale = grace_elapsed and not self._output.written_since(
                    name, datetime.now(UTC) - grace
                )
                plan.append(
                    RunStatus(location, "stopped", self._output.n_bytes(name), is_stale)
                )
            else:
                state = "current" if name == current_run else "replaced"
                plan.append(
                    RunStatus(
                        location,
                        state,
                        sum(manifest.outputs.values()),
                        grace_elapsed and n_published >= keep,
                    )
                )
                n_published = n_published + 1
                superseded_at = datetime.fromisoformat(manifest.published_at)
        return plan

    def _current_manifest(self) -> Manifest:
        # Replacing a file is not atomic on object stores. While it is missing, fall back to the per-run manifests.
        if (manifest := self._read(MANIFEST_FILE) or self._newest_complete()) is None:
            raise NoPublishedRunError(
                f"No run has been completed in {self._output.location}."
            )
        return manifest

    def _newest_complete(self) -> Manifest | None:
        return next(
            filter(
                None, (self._read(f"{name}/{MANIFEST_FILE}") for name in self._names())
            ),
            None,
        )

    def _read(self, name: str) -> Manifest | None:
        if not self._output.has(name):
            return None
        try:
            manifest = Manifest(**json.loads(self._output.read(name)))
            _run_sort_key(manifest.run)
        except (TypeError, ValueError) as error:
            raise InputError(
                f"{self._output.child(name)} is not the manifest of a run."
            ) from error
        return manifest

    def _names(self) -> list[str]:
        """List the run directory names, newest first."""
        return sorted(
            filter(_RUN_NAME_PATTERN.fullmatch, self._output.names()),
            key=_run_sort_key,
            reverse=True,
        )


def _run_sort_key(name: str) -> tuple[int, str]:
    return int(_RUN_NAME_PATTERN.fullmatch(name)[1]), name


@contextmanager
def publishing(
    spark: SparkSession, output_dir: str, evidence: Sequence[str] = ()
) -> Iterator[ActiveRun]:
    """Start a run and publish its outputs atomically when the block exits successfully.

    If the block raises, the run's partial outputs are deleted, except for those listed in `evidence`.
    """
    store = RunStore(spark, output_dir)
    run = store.begin()
    try:
        with job_scope(spark):
            yield run
    except Exception:
        for name in set(run.names()).difference(evidence):
            run.remove(name)
        raise
    store.publish(run)
