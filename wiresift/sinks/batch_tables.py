"""Incremental Parquet tables that stay consistent when a batch is interrupted or retried.

Batch n writes only to the directory `batch=n` and then adds a commit marker. Readers skip uncommitted directories, a
retried batch overwrites its own directory, and a batch that depends on the table reads the snapshot preceding it.
"""

import json
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.frames import conform_to_schema, derive, join_null_safe, local_frame
from wiresift.functions.sql import floor_div
from wiresift.storage import Folder

_COMPLETE = "_COMPLETE"
# A keyed table's bucket is compacted once it spans this many batches, which bounds how many a reader must merge.
DEFAULT_COMPACTION_THRESHOLD = 20
DEFAULT_HASH_BUCKETS = 32
# Maximum number of keys to broadcast for filtering stored rows during the scan.
_FEW_KEYS = 100_000


class BucketSpec(NamedTuple):
    """Bucketing of a keyed table: the key column and the SQL expression that derives a bucket number from it."""

    column: str
    number: str


def hash_buckets(column: str, n_buckets: int = DEFAULT_HASH_BUCKETS) -> BucketSpec:
    return BucketSpec(column, f"pmod(xxhash64({column}), {n_buckets})")


def range_buckets(column: str, width: int) -> BucketSpec:
    return BucketSpec(column, f"coalesce({floor_div(column, width)}, 0)")


class AppendTable:
    """An append-only table written in numbered batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._files = Folder(spark, folder)

    def is_complete(self, batch: int) -> bool:
        return self._files.has(_commit_marker_path(batch))

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(filter(self.is_complete, self.numbers_in("", "batch")))

    def last_batch(self, before: int | None = None) -> int:
        """Return the latest committed batch ID, or -1. Skips the directory listing if `before - 1` is committed."""
        if before is not None and self.is_complete(before - 1):
            return before - 1
        candidates = [
            batch_id
            for batch_id in self.numbers_in("", "batch")
            if before is None or batch_id < before
        ]
        return next(filter(self.is_complete, reversed(candidates)), -1)

    def numbers_in(self, folder: str, partition_column: str) -> list[int]:
        """List the integer values of `partition_column` among the subdirectories of `folder`, in ascending order."""
        matches = (
            re.fullmatch(rf"{partition_column}=(-?\d+)", child)
            for child in self._files.names(folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def n_bytes(self, folder: str) -> int:
        return self._files.n_bytes(folder)

    def next_batch(self) -> int:
        return self.last_batch() + 1

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        return self.read_folders(
            f"batch={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        if not (paths := [f"{self.folder}/{folder}" for folder in folders]):
            return local_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def write(self, batch: int, rows: DataFrame) -> None:
        conform_to_schema(rows, self.schema).write.parquet(
            f"{self.folder}/batch={batch}", mode="overwrite"
        )
        self.complete(batch)

    def complete(self, batch: int, note: object = None) -> None:
        """Commit a batch atomically, storing `note` in the commit marker as JSON metadata for readers."""
        self._files.write(_commit_marker_path(batch), json.dumps(note).encode())

    def note_of(self, batch: int) -> object:
        return json.loads(self._files.read(_commit_marker_path(batch)))


class KeyedTable:
    """A merge-on-read table with one current row per null-safe key, in buckets that are read and compacted separately.

    A batch writes its inserts, updates and deletes, and its commit metadata lists the batches that now make up each
    bucket. It also compacts buckets that span `fold_after` batches. Compaction skips old parts that are much larger
    than all later ones combined, so its cost scales with the changes rather than the bucket size. Buckets that receive
    no further changes are not repeatedly rewritten. `buckets` must not change during the lifetime of a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        buckets: BucketSpec,
        fold_after: int = DEFAULT_COMPACTION_THRESHOLD,
    ):
        self.schema = schema
        self.keys = list(keys)
        self._buckets = buckets
        self._fold_after = fold_after
        self._stored = AppendTable(
            spark, folder, f"{schema}, _batch bigint, _deleted boolean"
        )

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding batch `before`.

        `among` filters the result with a semi join on its columns, which must be key columns. If they include the
        bucketing column, other buckets are pruned. `where` is pushed down to the scan; if it matches one version of a
        row, it must also match all later versions.
        """
        return self._newest(self.versions(before, among, where))

    def versions(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Like `read`, but keep outdated versions to avoid the deduplication shuffle. Equivalent if insert-only."""
        versions_df = self._in_buckets_of(among, before).filter(where)
        return (
            versions_df
            if among is None
            else join_null_safe(versions_df, among, among.columns, "left_semi")
        )

    def versions_around(
        self, before: int, among: DataFrame, where: Column | str = "true"
    ) -> DataFrame:
        """Return a superset of the `versions` matching `among`, for callers that then group them with those keys.

        If there are too many keys to broadcast, the other rows in their buckets are kept, since filtering them out
        would add a shuffle. `among` is evaluated more than once, so it should be cheap to recompute.
        """
        versions_df = self._in_buckets_of(among, before).filter(where)
        if among.count() > _FEW_KEYS:
            return versions_df
        return join_null_safe(
            versions_df, F.broadcast(among), among.columns, "left_semi"
        )

    def written_by(self, batch: int) -> DataFrame:
        """Return the rows that a batch inserted or updated, or an empty DataFrame if it is uncommitted."""
        batch_df = self._stored.read([batch] if self._stored.is_complete(batch) else [])
        return batch_df.filter(f"_batch = {batch} AND NOT _deleted").drop(
            "_batch", "_deleted"
        )

    def write(
        self, batch: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, and delete the keys that appear in `replacing` but not in `rows`."""
        upserts = self._marked(rows, False)
        self.apply(
            batch,
            (
                upserts
                if replacing is None
                else upserts.union(self._marked(replacing, True))
            ),
        )

    def apply(self, batch: int, changes: DataFrame) -> None:
        """Like `write`, but take a single DataFrame of changes in which `_deleted` marks the tombstones."""
        parts, changes = self._parts(batch), conform_to_schema(
            derive(changes, {"_batch": str(batch)}), self._stored.schema
        )
        if to_compact := {
            bucket: parts.pop(bucket)
            for bucket in list(parts)
            if len(parts[bucket]) >= self._fold_after
        }:
            n_skipped = {
                bucket: self._n_spared(bucket, batch_ids)
                for bucket, batch_ids in to_compact.items()
            }
            parts |= {
                bucket: to_compact[bucket][:n] for bucket, n in n_skipped.items() if n
            }
            compaction_df = self._stored.read_folders(
                _partition_paths(
                    {bucket: to_compact[bucket][n:] for bucket, n in n_skipped.items()}
                )
            )
            # Keep a tombstone as long as an older part of its bucket may still contain the deleted row.
            has_older_parts = F.expr(self._buckets.number).isin(
                [bucket for bucket, n in n_skipped.items() if n]
            )
            changes = changes.union(
                self._last_versions(compaction_df).filter(
                    ~F.col("_deleted") | has_older_parts
                )
            )
        bucketed_df = derive(changes, {"bucket": self._buckets.number}).hint(
            "rebalance", "bucket"
        )
        bucketed_df.sortWithinPartitions("bucket", *self.keys).write.option(
            "partitionOverwriteMode", "static"
        ).parquet(
            f"{self._stored.folder}/batch={batch}",
            mode="overwrite",
            partitionBy="bucket",
        )
        for bucket in self._stored.numbers_in(f"batch={batch}", "bucket"):
            parts.setdefault(bucket, []).append(batch)
        self._stored.complete(batch, list(parts.items()))

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update `rows` as the next batch."""
        self.write(self._stored.next_batch(), rows)

    def superseded_folders(self) -> list[str]:
        """List the directories a retention job can delete without affecting readers or a retry of the last batch."""
        *earlier_batches, last_batch = self._stored.batches() or [0]
        referenced_parts = self._parts(last_batch)
        return [
            f"{self._stored.folder}/batch={batch}/bucket={bucket}"
            for batch in earlier_batches
            for bucket in self._stored.numbers_in(f"batch={batch}", "bucket")
            if batch not in referenced_parts.get(bucket, [])
        ]

    def _parts(self, before: int | None) -> dict[int, list[int]]:
        """Map each bucket to the IDs of the batches that contain its rows."""
        latest_batch = self._stored.last_batch(before)
        return dict(self._stored.note_of(latest_batch)) if latest_batch >= 0 else {}

    def _in_buckets_of(self, among: DataFrame | None, before: int | None) -> DataFrame:
        parts = self._parts(before)
        if parts and among is not None and self._buckets.column in among.columns:
            matching_buckets = (
                among.selectExpr(self._buckets.number).distinct().collect()
            )
            parts = {
                bucket: parts[bucket]
                for (bucket,) in matching_buckets
                if bucket in parts
            }
        return self._stored.read_folders(_partition_paths(parts))

    def _n_spared(self, bucket: int, batch_ids: list[int]) -> int:
        """Count the oldest parts that compaction skips (at most half), each over twice the size of all later parts."""
        sizes = list(map(self._stored.n_bytes, _partition_paths({bucket: batch_ids})))
        max_skipped = len(batch_ids) // 2
        return next(
            (i for i in range(max_skipped) if sizes[i] <= 2 * sum(sizes[i + 1 :])),
            max_skipped,
        )

    def _last_versions(self, versions_df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _batch DESC, _deleted)"
        return (
            derive(versions_df, {"_age": row_number_expr})
            .filter("_age = 1")
            .drop("_age")
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return (
            self._last_versions(versions_df)
            .filter("NOT _deleted")
            .drop("_batch", "_deleted")
        )

    def _marked(self, rows: DataFrame, is_deleted: bool) -> DataFrame:
        return derive(
            conform_to_schema(rows, self.schema), {"_deleted": str(is_deleted)}
        )


def _commit_marker_path(batch: int) -> str:
    return f"batch={batch}/{_COMPLETE}"


def _partition_paths(parts: dict[int, list[int]]) -> list[str]:
    return [
        f"batch={batch}/bucket={bucket}"
        for bucket, batch_ids in parts.items()
        for batch in batch_ids
    ]
