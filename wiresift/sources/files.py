"""Discover input files in a folder tree and distribute their byte ranges across Spark tasks.

Spark's file sources skip empty files and names that start with `_`, and `binaryFile` loads each file fully into memory.
Ingestion must account for every file and handle captures of any size, so files are opened through Arrow file systems
instead. Folders are listed in tasks, and paths and byte ranges stay in DataFrames however many there are.

For a folder with more than one page of entries, the process that opens it only streams the names. These are then
repartitioned so that many tasks look up file types and sizes in parallel, which is the slow step on network storage.
"""

from __future__ import annotations

import io
import math
import os
import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property, reduce
from itertools import batched, chain, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wiresift.frames import (
    rows_to_record_batch,
    as_arrow_schema,
    conform_to_schema,
    local_frame,
    aliased_columns,
)
from wiresift.functions.sql import sum_or_zero
from wiresift.storage import (
    Folder,
    materialize,
    open_location,
    qualify_path,
    create_scratch_folder,
)

SPLIT_BYTES_SETTING = "spark.wiresift.splitBytes"
MIN_SPLIT_BYTES = 4 << 20
MAX_SPLIT_BYTES = 128 << 20
# A task lists its assigned folders plus this many subfolders, and defers the rest to the next listing round.
FOLDERS_PER_TASK = 1000
LISTING_PAGE_SIZE = 10_000
# Estimated cost of opening a file, in bytes read. Used to choose the number of tasks.
_OPEN_COST_BYTES = 16 << 10
_READ_BUFFER_BYTES = 1 << 20

BASE_NAME_EXPR = "substring_index(file_path, '/', -1)"


class FileSplit(NamedTuple):
    """A split of a file, covering the records that begin in the byte range [`start`, `stop`)."""

    file_path: str
    size: int
    start: int
    stop: int
    records_before: int = 0
    # Parser state from the preceding bytes, needed to resume reading at `start`.
    context: str | None = None


FILE_SPLIT_SCHEMA = "file_path string, size bigint, start bigint, stop bigint, records_before bigint, context string"
# A null size marks a pending entry: a path whose metadata has not been fetched, or a folder not yet listed.
_LISTING_SCHEMA = "file_path string, size bigint, chosen boolean"
_LISTING_AGGREGATES = {
    "n_pending": "count_if(size IS NULL)",
    "n_files": "count_if(chosen)",
    "n_bytes": sum_or_zero("if(chosen, size, 0)"),
    "largest": "coalesce(max(if(chosen, size, 0)), 0)",
}


@dataclass(frozen=True)
class FolderTree:
    """A root folder and an optional glob pattern with one segment per level below it. Serializable for use in tasks."""

    file_system: fs.FileSystem
    root: str
    pattern: tuple[str, ...] = ()

    def exists(self) -> bool:
        return self.file_system.get_file_info(self.root).type == fs.FileType.Directory

    @property
    def is_mounted(self) -> bool:
        """Whether the file system is local, so tasks can stream listings. Arrow lists remote folders only in full."""
        return isinstance(self.file_system, fs.LocalFileSystem)

    def explore(
        self, paths: Sequence[str], suffixes: tuple[str, ...], n_more: int, page: int
    ) -> Iterator[tuple]:
        """Yield listing rows for `paths` and up to `n_more` subfolders.

        Non-hidden files that match the pattern and one of `suffixes` are marked as `chosen`.
        """
        infos = self.file_system.get_file_info(
            [f"{self.root}/{path}" for path in paths]
        )
        pending = deque([zip(paths, infos, strict=True)])
        folder_budget = n_more + sum(
            info.type == fs.FileType.Directory for info in infos
        )
        while pending:
            for path, info in pending.popleft():
                if info is None:
                    yield path, None, False
                elif info.is_file:
                    yield path, info.size, path.endswith(suffixes) and self._admits(
                        path.split("/")
                    )
                elif info.type == fs.FileType.Directory and self._may_hold_matches(
                    path
                ):
                    if (folder_budget := folder_budget - 1) < 0:
                        yield path, None, False
                    else:
                        pending.append(self._entries(path, page))

    def open(self, file_path: str) -> BinaryIO:
        return io.BufferedReader(
            self.file_system.open_input_file(f"{self.root}/{file_path}"),
            _READ_BUFFER_BYTES,
        )

    def _entries(
        self, folder: str, page: int
    ) -> Iterator[tuple[str, fs.FileInfo | None]]:
        """Yield a folder's paths with their metadata. On a local file system, only the first page gets metadata."""
        if not self.is_mounted:
            infos = self.file_system.get_file_info(
                fs.FileSelector(f"{self.root}/{folder}", allow_not_found=True)
            )
            yield from (
                (posixpath.join(folder, info.base_name), info) for info in infos
            )
            return
        with suppress(FileNotFoundError), os.scandir(
            f"{self.root}/{folder}"
        ) as entries:
            for i, entry in enumerate(entries):
                info = self.file_system.get_file_info(entry.path) if i < page else None
                yield posixpath.join(folder, entry.name), info

    def _may_hold_matches(self, folder: str) -> bool:
        return not folder or all(map(fnmatchcase, folder.split("/"), self.pattern))

    def _admits(self, names: Sequence[str]) -> bool:
        is_visible = not any(name.startswith(".") for name in names)
        return (
            is_visible
            and len(names) >= len(self.pattern)
            and all(map(fnmatchcase, names, self.pattern))
        )


def resolve_folder_tree(location: str) -> FolderTree:
    """Resolve a qualified folder, file or glob pattern such as `exports/2025-*/flows_*.csv` to a `FolderTree`."""
    file_system, path = open_location(location)
    path = posixpath.normpath(path)
    file_type = file_system.get_file_info(path).type
    wildcard = re.search(r"[*?\[]", path)
    if file_type == fs.FileType.Directory or (
        file_type == fs.FileType.NotFound and not wildcard
    ):
        return FolderTree(file_system, path)
    if file_type == fs.FileType.File:
        root, name = posixpath.split(path)
        return FolderTree(file_system, root, (re.sub(r"([*?\[])", r"[\1]", name),))
    root = posixpath.dirname(path[: wildcard.start()])
    return FolderTree(
        file_system, root, tuple(path.removeprefix(root).lstrip("/").split("/"))
    )


def _list_initial_paths(
    spark: SparkSession, tree: FolderTree, location: str, page: int
) -> DataFrame:
    """Return the root path, or its entries if it is a large remote folder, which only Spark's client can paginate."""

    def create_paths_df(paths: Iterable[str]) -> DataFrame:
        return local_frame(spark, zip(paths), "file_path string")

    if tree.is_mounted or not tree.exists():
        return create_paths_df([""])
    pages = batched(
        Folder(
            spark, location.rstrip("/").rsplit("/", len(tree.pattern))[0]
        ).iterate_names(),
        page,
    )
    if len(first_pages := list(islice(pages, 2))) < 2:
        return create_paths_df([""])
    scratch_path = create_scratch_folder(spark, "names").location
    for names in chain(first_pages, pages):
        create_paths_df(names).coalesce(1).write.parquet(scratch_path, mode="append")
    return spark.read.parquet(scratch_path)


@dataclass(frozen=True)
class FileSet:
    """A materialized `listing` of a folder tree (`file_path`, `size`, `chosen`), with totals for the selected files."""

    tree: FolderTree
    listing: DataFrame
    n_files: int
    n_bytes: int
    largest: int

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        location: str,
        suffixes: tuple[str, ...],
        folders_per_task: int = FOLDERS_PER_TASK,
        page: int = LISTING_PAGE_SIZE,
    ) -> FileSet:
        """List a folder tree in rounds. Each round distributes the previous round's pending paths across tasks."""
        tree = resolve_folder_tree(qualify_path(spark, location))
        schema = as_arrow_schema(_LISTING_SCHEMA)

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = tree.explore(
                    batch["file_path"].to_pylist(), suffixes, folders_per_task, page
                )
                yield from (
                    rows_to_record_batch(chunk, schema) for chunk in batched(rows, page)
                )

        pending_df = _list_initial_paths(spark, tree, location, page)
        listings = []
        totals = []
        while not totals or totals[-1]["n_pending"]:
            listings.append(
                materialize(
                    pending_df.mapInArrow(list_partition, _LISTING_SCHEMA), "listing"
                )
            )
            totals.append(
                listings[-1].agg(*aliased_columns(_LISTING_AGGREGATES)).first()
            )
            pending_df = (
                listings[-1]
                .filter("size IS NULL")
                .repartition(spark.sparkContext.defaultParallelism)
            )
        n_files, n_bytes, largest = (
            [row[name] for row in totals] for name in ("n_files", "n_bytes", "largest")
        )
        listing_df = reduce(DataFrame.union, listings).filter("size IS NOT NULL")
        return cls(tree, listing_df, sum(n_files), sum(n_bytes), max(largest))

    @classmethod
    def listed(cls, tree: FolderTree, listing_df: DataFrame) -> FileSet:
        return cls(
            tree,
            listing_df,
            *listing_df.agg(*aliased_columns(_LISTING_AGGREGATES))
            .drop("n_pending")
            .first(),
        )

    @cached_property
    def split_bytes(self) -> int:
        """Target number of bytes to read per task."""
        spark = self.listing.sparkSession
        default_bytes = min(
            max(self.n_bytes // spark.sparkContext.defaultParallelism, MIN_SPLIT_BYTES),
            MAX_SPLIT_BYTES,
        )
        return int(spark.conf.get(SPLIT_BYTES_SETTING, None) or default_bytes)

    def whole_files(self) -> DataFrame:
        """Return one `FileSplit` row per selected file, covering the whole file."""
        splits_df = self.listing.filter("chosen").selectExpr(
            "*", "0 AS start", "size AS stop", "0 AS records_before"
        )
        return conform_to_schema(splits_df, FILE_SPLIT_SCHEMA)

    def split(self, files_df: DataFrame) -> DataFrame:
        """Split whole files into byte ranges, ignoring record boundaries. The files must not be empty."""
        offsets_df = files_df.selectExpr(
            "* EXCEPT (start, stop)",
            f"explode(sequence(0, size - 1, {self.split_bytes})) start",
        )
        return conform_to_schema(
            offsets_df.selectExpr(
                "*", f"least(start + {self.split_bytes}, size) AS stop"
            ),
            FILE_SPLIT_SCHEMA,
        )

    def map_parts(
        self,
        parts: DataFrame,
        read_fn: Callable[[FolderTree, Iterator[FileSplit]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Repartition the splits evenly based on the file set's total size, and apply `read_fn` to each partition."""
        tree = self.tree
        parallelism = parts.sparkSession.sparkContext.defaultParallelism
        n_tasks = math.ceil(
            (self.n_bytes + self.n_files * min(_OPEN_COST_BYTES, self.split_bytes // 4))
            / self.split_bytes
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return read_fn(
                tree,
                (FileSplit(**row) for batch in batches for row in batch.to_pylist()),
            )

        return parts.repartition(
            max(n_tasks, min(parallelism, self.n_files), 1)
        ).mapInArrow(read_partition, schema)
