"""Reassemble fragmented IPv4 datagrams and read TCP segments from the reassembled captures.

Most fragment IDs carry too few bytes to have been reused, or have no final fragment. Aggregates are enough to resolve
these, so a fragment flood is pre-aggregated before any shuffle. When an ID may have been reused, each datagram starts
after the previous one completes. A single task must scan those fragments in order, but it receives only their extents,
packed into blocks of a few thousand. Payload bytes bypass that task: Spark overlays them separately for each datagram.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import (
    rows_to_record_batch,
    as_arrow_schema,
    derive,
    aliased_columns,
)
from wiresift.functions.network import TCP
from wiresift.sources.captures import read_captures
from wiresift.sources.files import FileSet
from wiresift.sources.frame_fields import ByteRows, decode_transport_fields
from wiresift.storage import materialize

_DATAGRAM_KEY_COLUMNS = ["file_path", "ip_src", "ip_dst", "ip_proto", "fragment_id"]
_FRAGMENT_COLUMNS = [
    "fragment_offset",
    "fragment_length",
    "more_fragments",
    "fragment_bytes",
]
_FRAME_COLUMNS = ["file_path", "frame_no", "ip_src", "ip_dst"]
_SEGMENT_COLUMNS = ["src_port", "dst_port", "tcp_flags", "tcp_seq", "tcp_captured_len"]
_DATAGRAM_SCHEMA = (
    "file_path string, first_frame_no bigint, last_frame_no bigint, ip_src string, ip_dst string, ip_proto int,"
    " fragment_id int, n_fragments bigint, size_bytes int"
)
_DATAGRAM_COLUMNS = [field.split()[0] for field in _DATAGRAM_SCHEMA.split(",")]
_FRAMES_PER_BLOCK = 4096

_EXTENT_EXPRS = {
    "n_captured": "length(fragment_bytes)",
    "final_size": "if(more_fragments, NULL, fragment_offset + fragment_length)",
}
_FRAGMENT_ID_AGGREGATES = {
    "first_frame_no": "min(frame_no)",
    "last_frame_no": "max(frame_no)",
    "n_fragments": "count(1)",
    "size_bytes": "min_by(final_size, if(more_fragments, NULL, frame_no))",
    "may_be_reused": "coalesce(sum(n_captured) - max_by(n_captured, frame_no) >= min(final_size), false)",
}
_IS_COMPLETE = """coalesce(size_bytes <= aggregate(
    sort_array(transform(parts, part -> struct(part.offset, part.offset + length(part.bytes) AS end))),
    0, (reach, part) -> if(part.offset <= reach, greatest(reach, part.end), reach)), false)"""
# Overlay fragments in reverse frame order so that earlier ones take precedence.
_PAYLOAD_EXPR = """substr(aggregate(
    sort_array(filter(parts, part -> part.offset < size_bytes), false),
    rpad(X'00', size_bytes), (whole, part) -> overlay(whole, part.bytes, part.offset + 1)), 1, size_bytes)"""


def read_fragmented_datagrams(files: FileSet) -> DataFrame:
    """Return one row per fragmented datagram, with its payload checksum if it is `complete`.

    Fragments are reassembled in frame order with no timeout, and the earlier one takes precedence on overlap. The
    first fragment without the More Fragments flag sets `size_bytes`. Once all bytes are received, the ID can be reused.
    """
    fragments = read_captures(
        files, [*_DATAGRAM_KEY_COLUMNS[1:], *_FRAGMENT_COLUMNS]
    ).filter("fragment_id IS NOT NULL")
    datagrams = _reassemble_fragments(
        materialize(fragments, "fragments")
    ).withColumnRenamed("fragment_id", "ip_id")
    return derive(datagrams, {"payload_crc32": "crc32(payload)"}).drop("payload")


def read_tcp_segments(files: FileSet) -> DataFrame:
    """Read unfragmented and reassembled TCP segments. A reassembled segment belongs to the frame that completed it."""
    frames = read_captures(
        files, [*_DATAGRAM_KEY_COLUMNS[1:], *_FRAGMENT_COLUMNS, *_SEGMENT_COLUMNS]
    )
    frames = materialize(frames.filter(f"ip_proto = {TCP}"), "segments")
    unfragmented_df = frames.filter("fragment_id IS NULL").select(
        *_FRAME_COLUMNS, *_SEGMENT_COLUMNS
    )
    reassembled_df = (
        _reassemble_fragments(frames)
        .filter("complete")
        .withColumnRenamed("last_frame_no", "frame_no")
    )
    return unfragmented_df.union(
        reassembled_df.mapInArrow(_with_tcp_fields, unfragmented_df.schema)
    ).dropna(subset="src_port")


def _reassemble_fragments(frames: DataFrame) -> DataFrame:
    """Reassemble materialized frames into `_DATAGRAM_COLUMNS`, `complete` and `payload` (null if incomplete)."""
    fragments = derive(frames.filter("fragment_id IS NOT NULL"), _EXTENT_EXPRS)
    id_stats = materialize(
        fragments.groupBy(*_DATAGRAM_KEY_COLUMNS).agg(
            *aliased_columns(_FRAGMENT_ID_AGGREGATES)
        ),
        "identifiers",
    )
    single_use_ids = id_stats.filter("NOT may_be_reused")
    reused_id_fragments = fragments.join(
        id_stats.filter("may_be_reused"), _DATAGRAM_KEY_COLUMNS, "left_semi"
    )
    part_expr = (
        "struct(frame_no, fragment_offset AS offset, fragment_bytes AS bytes) AS part"
    )
    parts = fragments.filter("n_captured > 0").selectExpr(
        *_DATAGRAM_KEY_COLUMNS, "frame_no", part_expr
    )
    datagram_part_dfs = (
        single_use_ids.withColumn("part", F.lit(None)),
        single_use_ids.filter("size_bytes IS NOT NULL").join(
            parts, _DATAGRAM_KEY_COLUMNS
        ),
        _split_reused_fragment_ids(reused_id_fragments).join(
            parts.drop(*_DATAGRAM_KEY_COLUMNS[1:]), ["file_path", "frame_no"], "left"
        ),
    )
    grouped = reduce(
        DataFrame.union,
        (df.select(*_DATAGRAM_COLUMNS, "part") for df in datagram_part_dfs),
    ).groupBy(*_DATAGRAM_COLUMNS)
    datagrams = derive(
        grouped.agg(*aliased_columns({"parts": "collect_list(part)"})),
        {"complete": _IS_COMPLETE},
    )
    return derive(datagrams, {"payload": f"if(complete, {_PAYLOAD_EXPR}, NULL)"}).drop(
        "parts"
    )


def _split_reused_fragment_ids(fragments: DataFrame) -> DataFrame:
    """Split fragments with possibly reused IDs into datagrams, with one row per `frame_no` that adds new bytes."""
    schema_ddl = f"{_DATAGRAM_SCHEMA}, useful array<bigint>"
    arrow_schema = as_arrow_schema(schema_ddl)

    def split_datagrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in zip(*batch.columns))
        datagrams = (
            (file_path, first_frame_no, last_frame_no, *key, *rest)
            for (file_path, *key), key_blocks in groupby(
                blocks, lambda block: [value.as_py() for value in block[:-1]]
            )
            for first_frame_no, last_frame_no, *rest in _iter_datagram_boundaries(
                extent for block in key_blocks for extent in block[-1].as_py()
            )
        )
        return (
            rows_to_record_batch(chunk, arrow_schema)
            for chunk in batched(datagrams, 1000)
        )

    extents_expr = "sort_array(collect_list(array(frame_no, fragment_offset, n_captured, final_size)))"
    blocks = fragments.groupBy(
        *_DATAGRAM_KEY_COLUMNS,
        *aliased_columns({"block": f"frame_no DIV {_FRAMES_PER_BLOCK}"}),
    )
    extents_df = blocks.agg(*aliased_columns({"extents": extents_expr})).repartition(
        *_DATAGRAM_KEY_COLUMNS
    )
    datagrams_df = (
        extents_df.sortWithinPartitions(*_DATAGRAM_KEY_COLUMNS, "block")
        .drop("block")
        .mapInArrow(split_datagrams, schema_ddl)
    )
    return datagrams_df.selectExpr(
        *_DATAGRAM_COLUMNS, "explode_outer(useful) AS frame_no"
    )


def _iter_datagram_boundaries(extents: Iterable[list]) -> Iterator[tuple]:
    """Yield the first and last frame, fragment count, size and contributing frames of each datagram sharing an ID."""
    # `received_mask` has one bit for each byte of the datagram.
    first_frame_no = None
    n_fragments = 0
    size = None
    contributing_frames = []
    received_mask = 0
    for frame_no, offset, n_captured, final_size in extents:
        first_frame_no = first_frame_no or frame_no
        n_fragments = n_fragments + 1
        size = final_size if size is None else size
        if new_bytes_mask := ((1 << n_captured) - 1) << offset & ~received_mask:
            received_mask |= new_bytes_mask
            contributing_frames.append(frame_no)
        if size is not None and not ((1 << max(size, 0)) - 1) & ~received_mask:
            yield first_frame_no, frame_no, n_fragments, size, contributing_frames
            first_frame_no = None
            n_fragments = 0
            size = None
            contributing_frames = []
            received_mask = 0
    if first_frame_no:
        yield first_frame_no, frame_no, n_fragments, size, contributing_frames


def _with_tcp_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = ByteRows.of(batch["payload"].to_pylist())
        decoders = decode_transport_fields(
            payloads, np.full(len(batch), TCP), payloads.length
        )
        yield pa.record_batch(
            {name: batch[name] for name in _FRAME_COLUMNS}
            | {name: decoders[name]() for name in _SEGMENT_COLUMNS}
        )
