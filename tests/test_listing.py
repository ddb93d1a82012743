"""Tests for paginated listing of very large directories."""

import tracemalloc
from collections import Counter

import pytest
from pyarrow import fs

from tests.building import write_files
from tests.comparing import assert_same_rows
from wiresift.sources import files
from wiresift.sources.files import FileSet, resolve_folder_tree

FILE_PATHS = [
    f"{prefix}{i}.{suffix}"
    for prefix in ("", "a/", "b/c/")
    for i in range(12)
    for suffix in ("csv", "txt")
]


@pytest.fixture(params=["mounted", "remote"])
def store(request, monkeypatch):
    """Return the storage type, simulating remote storage with a file system that Arrow does not recognize as local."""
    if request.param == "remote":
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(files, "open_location", lambda path: (remote_fs, path))
    return request.param


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_paginated_listing_is_complete_and_distributed_across_tasks(
    spark, tmp_path, store, pattern
):
    input_dir = write_files(
        tmp_path,
        {name: name.encode() for name in [*FILE_PATHS, "_first.csv", ".hidden.csv"]},
    )
    file_set = FileSet.find(spark, input_dir + pattern, (".csv",), page=5)
    expected = [
        (name, len(name), name.endswith(".csv")) for name in [*FILE_PATHS, "_first.csv"]
    ]
    assert_same_rows(file_set.listing, [*expected, (".hidden.csv", 11, False)])
    assert file_set.n_files == 37 and file_set.tree.is_mounted == (store == "mounted")
    assert (
        len(file_set.listing.inputFiles()) > spark.sparkContext.defaultParallelism // 2
    )


def test_listing_flat_directory_uses_bounded_memory(tmp_path):
    n_files = 30_000
    tree = resolve_folder_tree(str(tmp_path))
    for i in range(n_files):
        (tmp_path / f"capture-{i}.pcap").touch()
    tracemalloc.start()
    size_counts = Counter(
        size for _, size, _ in tree.explore([""], (".pcap",), n_more=0, page=100)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size_counts == {0: 100, None: n_files - 100} and peak_bytes < 100_000
