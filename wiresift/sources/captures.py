"""Read packet captures into a DataFrame with one row per frame.

Small files are packed into tasks and large files are split. Captures have no sync markers, so splitting needs an extra
pass: each byte range is scanned in parallel from a guessed record boundary, and a guess is accepted only if the scan of
the previous range ends at exactly that offset. The sections and interfaces found by the scans are then accumulated to
build each split's context. Ranges with a wrong guess are rescanned, so the result always matches a sequential read.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import require_columns
from wiresift.frames import rows_to_record_batch, as_arrow_schema, aliased_columns
from wiresift.sources.capture_format import CaptureCursor, Frame, CaptureLayout
from wiresift.sources.files import (
    BASE_NAME_EXPR,
    FILE_SPLIT_SCHEMA,
    FileSplit,
    FileSet,
    FolderTree,
)
from wiresift.sources.frame_fields import ByteRows, decode_ethernet_fields

CAPTURE_SUFFIXES = (".pcap", ".pcapng", ".cap")

HEADER_FIELDS = {
    "ip_src": "string",
    "ip_dst": "string",
    "ip_proto": "int",
    "ip_ttl": "int",
    "src_port": "int",
    "dst_port": "int",
    "icmp_type": "int",
    "tcp_flags": "int",
    "tcp_window_size_value": "int",
    "tcp_seq": "bigint",
    "tcp_ack": "bigint",
    "tcp_len": "int",
}
APPLICATION_FIELDS = {
    "dns_qry_name": "string",
    "http_request_method": "string",
    "mqtt_msgtype": "int",
}
REASSEMBLY_FIELDS = {
    "tcp_captured_len": "int",
    "fragment_id": "int",
    "fragment_offset": "int",
    "fragment_length": "int",
    "more_fragments": "boolean",
    "fragment_bytes": "binary",
}
FIELD_TYPES = HEADER_FIELDS | APPLICATION_FIELDS | REASSEMBLY_FIELDS

_FRAMES_PER_BATCH = 20_000
_SPLIT_SCAN_SCHEMA = (
    f"{FILE_SPLIT_SCHEMA}, n_frames bigint, end bigint, end_context string, inherits boolean, n_inherited_needed bigint,"
    " status string"
)
# Only a file's last split can be truncated, and 'truncated' sorts after 'ok', so max() gives the file's status.
FILE_STATUS_EXPR = "max(status)"


def find_captures(spark: SparkSession, location: str) -> FileSet:
    """Find capture files in a folder tree or by glob pattern. Suffixes are case-sensitive; hidden paths are skipped."""
    return FileSet.find(spark, location, CAPTURE_SUFFIXES)


def read_captures(
    files: FileSet, fields: Sequence[str] = (*HEADER_FIELDS, *APPLICATION_FIELDS)
) -> DataFrame:
    """Return one row per frame: `file_path`, 1-based `frame_no`, `source_file`, `ts_us`, `frame_len` and `fields`.

    The format is detected from the file content. Missing or truncated headers produce nulls, and a corrupt file never
    fails the scan.
    """
    return drop_status_rows(scan_captures(files, fields))


def scan_captures(
    files: FileSet, fields: Sequence[str] = (*HEADER_FIELDS, *APPLICATION_FIELDS)
) -> DataFrame:
    """Return the rows of `read_captures`, plus one row per file split that holds only its read `status`."""
    require_columns(FIELD_TYPES, fields, "The capture scan")
    base_schema = (
        "file_path string, frame_no bigint, status string, ts_us bigint, frame_len int"
    )
    schema = ", ".join(
        [base_schema, *(f"{name} {FIELD_TYPES[name]}" for name in fields)]
    )
    frames_df = files.map_parts(
        _plan_record_aligned_splits(files),
        partial(_decode_splits, fields=tuple(fields)),
        schema,
    )
    return frames_df.selectExpr(
        "file_path",
        "frame_no",
        f"{BASE_NAME_EXPR} AS source_file",
        *frames_df.columns[2:],
    )


def drop_status_rows(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.filter("status IS NULL").drop("status")


def read_application_fields(files: FileSet) -> DataFrame:
    """Return the application fields of frames whose own payload holds a DNS query, HTTP request or MQTT message."""
    fields = list(APPLICATION_FIELDS)
    return (
        read_captures(files, fields)
        .dropna(how="all", subset=fields)
        .select("file_path", "frame_no", *fields)
    )


def audit_captures(files: FileSet) -> DataFrame:
    """Return each capture's size, frame count and `status` (`ok`, `truncated`, `unreadable` or `empty`)."""
    scan_fn = partial(_scan_splits, schema=as_arrow_schema(_SPLIT_SCAN_SCHEMA))
    aggregates = {
        "size_bytes": "max(size)",
        "n_packets": "sum(n_frames)",
        "status": FILE_STATUS_EXPR,
    }
    return (
        files.map_parts(_plan_record_aligned_splits(files), scan_fn, _SPLIT_SCAN_SCHEMA)
        .groupBy("file_path")
        .agg(*aliased_columns(aggregates))
        .selectExpr("file_path", f"{BASE_NAME_EXPR} AS source_file", *aggregates)
    )


def _plan_record_aligned_splits(files: FileSet) -> DataFrame:
    """Return one split per small file, and splits that start on validated record boundaries for large files."""
    files_df = files.whole_files()
    is_large = f"size > {files.split_bytes}"
    if files.largest <= files.split_bytes:
        return files_df
    tree = files.tree
    split_schema = as_arrow_schema(FILE_SPLIT_SCHEMA)

    def validate_scans(scans: pa.Table) -> pa.Table:
        return pa.table(
            rows_to_record_batch(
                _validate_split_scans(tree, scans.sort_by("stop").to_pylist()),
                split_schema,
            )
        )

    scan_fn = partial(_scan_splits, schema=as_arrow_schema(_SPLIT_SCAN_SCHEMA))
    scans_df = files.map_parts(
        files.split(files_df.filter(is_large)), scan_fn, _SPLIT_SCAN_SCHEMA
    )
    return files_df.filter(f"NOT {is_large}").union(
        scans_df.groupBy("file_path").applyInArrow(validate_scans, FILE_SPLIT_SCHEMA)
    )


def _walk(tree: FolderTree, split: FileSplit) -> dict:
    """Count the frames in a split. A mid-file split without context starts at a guessed record boundary."""
    with tree.open(split.file_path) as stream:
        cursor = CaptureCursor(stream, split.size, split.start, split.context)
        if split.start and not split.context:
            if not cursor.move_to_guess(split.start):
                return split._asdict() | {"start": None}
            split = split._replace(start=cursor.position, context=cursor.context)
        n_frames = sum(1 for _ in cursor.frames(split.stop))
    end_state = {
        "n_frames": n_frames,
        "end": cursor.position,
        "end_context": cursor.context,
        "status": cursor.status,
    }
    return (
        split._asdict()
        | end_state
        | {"inherits": cursor.inherits, "n_inherited_needed": cursor.n_inherited_needed}
    )


def _scan_splits(
    tree: FolderTree, parts: Iterator[FileSplit], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(parts, 1000):
        yield pa.RecordBatch.from_pylist(
            [_walk(tree, split) for split in chunk], schema
        )


def _validate_split_scans(tree: FolderTree, scans: list[dict]) -> Iterator[FileSplit]:
    """Validate one file's scans in order and yield record-aligned splits, rescanning only where a guess was wrong."""
    position, layout, n_frames = 0, None, 0
    for scan in scans:
        if position >= scan["stop"]:
            continue
        split = FileSplit(
            scan["file_path"],
            scan["size"],
            position,
            scan["stop"],
            n_frames,
            layout and str(layout),
        )
        validated = (
            scan
            if scan["start"] == position and _matches_layout(scan, layout)
            else _walk(tree, split)
        )
        yield split
        if validated["status"] != "ok":
            return
        inherited = layout.interfaces if validated["inherits"] else []
        layout = CaptureLayout.parse(validated["end_context"])
        layout = layout._replace(interfaces=inherited + layout.interfaces)
        position = validated["end"]
        n_frames = n_frames + validated["n_frames"]


def _matches_layout(scan: dict, layout: CaptureLayout | None) -> bool:
    """Check that the byte order and inherited interfaces a scan assumed are consistent with the actual layout."""
    return layout is None or (
        CaptureLayout.parse(scan["context"]).byte_order == layout.byte_order
        and scan["n_inherited_needed"] <= len(layout.interfaces)
    )


def _decode_splits(
    tree: FolderTree, parts: Iterator[FileSplit], fields: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Decode frames in batches that span files, so that small captures still benefit from vectorisation."""
    paths: list[str] = []
    frame_numbers: list[int | None] = []
    statuses: list[str | None] = []
    frames: list[Frame] = []
    for split in parts:
        with tree.open(split.file_path) as stream:
            cursor = CaptureCursor(stream, split.size, split.start, split.context)
            frame_iter, next_frame_no = (
                cursor.frames(split.stop),
                split.records_before + 1,
            )
            while chunk := list(
                islice(frame_iter, max(_FRAMES_PER_BATCH - len(frames), 1))
            ):
                paths += [split.file_path] * len(chunk)
                frame_numbers += range(next_frame_no, next_frame_no + len(chunk))
                statuses += [None] * len(chunk)
                frames += chunk
                next_frame_no += len(chunk)
                if len(frames) >= _FRAMES_PER_BATCH:
                    yield _decode_batch(paths, frame_numbers, statuses, frames, fields)
                    paths, frame_numbers, statuses, frames = [], [], [], []
        paths.append(split.file_path)
        frame_numbers.append(None)
        statuses.append(cursor.status)
        frames.append((None, 0, b""))
    if frames:
        yield _decode_batch(paths, frame_numbers, statuses, frames, fields)


def _decode_batch(
    paths: list, frame_numbers: list, statuses: list, frames: list[Frame], fields: tuple
) -> pa.RecordBatch:
    timestamps, lengths, captured_bytes = zip(*frames)
    wire_lengths = np.array(lengths, np.int64)
    field_decoders = decode_ethernet_fields(ByteRows.of(captured_bytes))
    return pa.RecordBatch.from_pydict(
        {
            "file_path": pa.array(paths, pa.string()),
            "frame_no": pa.array(frame_numbers, pa.int64()),
            "status": pa.array(statuses, pa.string()),
            "ts_us": pa.array(timestamps, pa.int64()),
            "frame_len": pa.array(
                wire_lengths.astype(np.int32), mask=wire_lengths >= 2**31
            ),
            **{name: field_decoders[name]() for name in fields},
        }
    )
