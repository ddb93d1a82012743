"""Read CSV files with different headers into one DataFrame of strings, aligning columns by name.

Spark's CSV reader aligns columns by position and does not provide line numbers. Here, Python tasks only split byte
ranges into lines; Spark then parses each line and selects its values using the header of the file it came from.

Files must be UTF-8, plain or gzip, with LF or CRLF line endings. Empty lines are skipped and the first non-empty line
is the header. Quoted values may contain commas and doubled quotes, but not line breaks.
"""

import csv
import gzip
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import (
    rows_to_record_batch,
    as_arrow_schema,
    derive,
    aliased_columns,
)
from wiresift.sources.files import FILE_SPLIT_SCHEMA, FileSplit, FileSet, FolderTree
from wiresift.storage import materialize

_BLOCK_BYTES = 1 << 20
_HEADER_SCHEMA = (
    "file_path string, header array<string>, written array<string>, has_lines boolean"
)
_BLOCK_SCHEMA = (
    "file_path string, header array<string>, lines_before bigint, lines array<string>"
)
_CSV_OPTIONS_EXPR = r"""map('escape', '"', 'lineSep', '\n')"""
# `from_csv` needs one schema shared by all files. Lines that need more columns than this are split by regex instead,
# so that a single very wide header neither bloats the query plan nor slows down the other files.
_MAX_SCHEMA_WIDTH = 256
_CELL_PATTERN = """r'(?:"(?:[^"]++|"")*+"(?=,)|[^,]*+),'"""
_SPLIT_CELLS_EXPR = f"""transform(regexp_extract_all(line || ',', {_CELL_PATTERN}, 0), cell ->
    if(cell LIKE '"%",', replace(substr(cell, 2, length(cell) - 3), '""', '"'), left(cell, length(cell) - 1)))"""

# Maps a file's raw header to the normalized names used to align columns across files.
HeaderNormalizer = Callable[[list[str]], list[str]]


class CsvFiles:
    """Reader for the CSV files in a `FileSet`.

    The constructor materializes `headers`, which has one row per file: the normalized `header`, the raw header
    (`written`), and whether the file has data lines (`has_lines`).
    """

    def __init__(self, files: FileSet, header_rule: HeaderNormalizer = list):
        self.files, self._header_rule = files, header_rule
        read_fn = partial(
            _read_headers,
            header_rule=header_rule,
            schema=as_arrow_schema(_HEADER_SCHEMA),
        )
        self.headers = materialize(
            files.map_parts(files.whole_files(), read_fn, _HEADER_SCHEMA), "headers"
        )

    def last_positions(self, columns: Sequence[str]) -> dict[str, int]:
        """Return each column's highest position in any header, omitting columns that no file has."""
        positions_df = self.headers.selectExpr(
            "posexplode(header) AS (position, name)"
        ).filter(F.col("name").isin(*columns))
        return dict(positions_df.groupBy("name").max("position").collect())

    def read(
        self, columns: Sequence[str], numbered: bool = False, others: str | None = None
    ) -> DataFrame:
        """Return one row per data line: `_file_path`, a 1-based `_line_no` if `numbered`, and `columns` as strings.

        A value is null if it is empty or `NA`, its column is missing from the header, or the line is too short. If
        `others` is set, a map column of that name is appended with the non-null values of all remaining columns,
        however many there are. This requires a `header_rule` that returns unique names.
        """
        requested = F.lit(list(columns))
        # A column missing from the header gets position -1, for which `get` returns null.
        lookup_cols = {
            "positions": F.transform(
                requested,
                lambda name: (F.array_position("header", name) - 1).cast("int"),
            )
        }
        value_exprs = {
            "chosen": f"transform(positions, at -> {_nullify_missing('get(cells, at)')})"
        }
        required_width = "array_max(positions) + 1"
        if others:
            lookup_cols["other_names"] = F.transform(
                "header", lambda name: F.when(~F.array_contains(requested, name), name)
            )
            lookup_cols["has_others"] = F.size(F.array_except("header", requested)) > 0
            pairs = f"zip_with(other_names, cells, (name, cell) -> struct(name, {_nullify_missing('cell')} AS text))"
            non_null_pairs = f"filter({pairs}, pair -> pair.name IS NOT NULL AND pair.text IS NOT NULL)"
            value_exprs[others], required_width = (
                f"if(has_others, map_from_entries({non_null_pairs}), map())",
                "size(other_names)",
            )
        metadata_exprs = {"_file_path": "file_path"} | (
            {"_line_no": "lines_before + index + 1"} if numbered else {}
        )
        return (
            self._blocks(numbered)
            .withColumns(lookup_cols)
            .selectExpr(
                "file_path",
                "lines_before",
                *lookup_cols,
                "posexplode(lines) AS (index, line)",
            )
            .selectExpr("*", f"{self._cells(required_width)} AS cells")
            .select(*aliased_columns(metadata_exprs | value_exprs))
            .select(
                *metadata_exprs,
                *aliased_columns(
                    {name: f"chosen[{i}]" for i, name in enumerate(columns)}
                ),
                *list(value_exprs)[1:],
            )
        )

    def _cells(self, required_width: str) -> str:
        """Build a generator expression that parses a line into a single array of values.

        Unlike a plain expression, a generator is not inlined into downstream filters.
        """
        width = self.headers.selectExpr(
            f"max(if(size(header) <= {_MAX_SCHEMA_WIDTH}, size(header), 0))"
        ).first()[0]
        fields = [f"c{index}" for index in range(width or 1)]
        struct_expr = f"from_csv(line, '{', '.join(f'{field} string' for field in fields)}', {_CSV_OPTIONS_EXPR})"
        array_expr = f"transform(array({struct_expr}), parsed -> array({', '.join(f'parsed.{field}' for field in fields)}))"
        return f"explode(if({required_width} <= {len(fields)}, {array_expr}, array({_SPLIT_CELLS_EXPR})))"

    def _blocks(self, numbered: bool) -> DataFrame:
        """Read the files as blocks of lines.

        Large plain files are split by byte range; large gzip files are repartitioned after decompression.
        """
        files = self.files
        files_df = self.files.whole_files()
        read_fn = partial(
            _read_blocks,
            header_rule=self._header_rule,
            schema=as_arrow_schema(_BLOCK_SCHEMA),
        )
        if files.largest <= files.split_bytes:
            return files.map_parts(files_df, read_fn, _BLOCK_SCHEMA)
        is_large = F.col("size") > files.split_bytes
        is_gzip = F.col("file_path").endswith(".gz")
        ranges_df = files.split(files_df.filter(is_large & ~is_gzip))
        splits_df = files_df.filter(~is_large).union(
            self._numbered(ranges_df) if numbered else ranges_df
        )
        decompressed_df = files.map_parts(
            files_df.filter(is_large & is_gzip), read_fn, _BLOCK_SCHEMA
        )
        return files.map_parts(splits_df, read_fn, _BLOCK_SCHEMA).union(
            decompressed_df.repartition("file_path", "lines_before")
        )

    def _numbered(self, ranges_df: DataFrame) -> DataFrame:
        """Count lines in parallel and set each range's `records_before` to the number of preceding data lines."""
        schema = f"{FILE_SPLIT_SCHEMA}, n_lines bigint"
        counts_df = self.files.map_parts(
            ranges_df, partial(_count_lines, schema=as_arrow_schema(schema)), schema
        )
        lines_before_expr = (
            "sum(n_lines) OVER (PARTITION BY file_path ORDER BY start) - n_lines"
        )
        return derive(counts_df, {"records_before": lines_before_expr}).drop("n_lines")


def _nullify_missing(cell: str) -> str:
    return f"if({cell} IN ('', 'NA'), NULL, {cell})"


def _iter_header_and_blocks(tree: FolderTree, split: FileSplit) -> Iterator[list[str]]:
    """Yield the file's header, then blocks of the data lines starting in the split. Corrupt gzip data acts as EOF."""
    with tree.open(split.file_path) as raw, suppress(
        EOFError, zlib.error, gzip.BadGzipFile
    ):
        is_gzip = split.file_path.endswith(".gz") and raw.peek(2)[:2] == b"\x1f\x8b"
        stream = gzip.open(raw) if is_gzip else raw
        header_candidates = (
            _split_lines(line.removeprefix(b"\xef\xbb\xbf")) for line in stream
        )
        yield _parse_header(next(filter(None, header_candidates), [""])[0])
        if split.start > stream.tell():
            stream.seek(split.start - 1)
            stream.readline()
        yield from map(
            _split_lines,
            (
                _iter_decompressed_blocks(stream)
                if is_gzip
                else _iter_blocks_until(stream, split.stop)
            ),
        )


def _iter_blocks_until(stream: BinaryIO, stop: int) -> Iterator[bytes]:
    while block := stream.read(max(min(_BLOCK_BYTES, stop - stream.tell()), 0)):
        yield block if block.endswith(b"\n") else block + stream.readline()


def _iter_decompressed_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield complete lines as soon as they are decompressed, so that lines before any corrupt data are kept."""
    partial_line = b""
    while chunk := stream.read1(_BLOCK_BYTES):
        lines, _, partial_line = (partial_line + chunk).rpartition(b"\n")
        yield lines
    yield partial_line


def _split_lines(block: bytes) -> list[str]:
    return list(
        filter(
            None,
            block.decode(errors="replace")
            .replace("\r\n", "\n")
            .removesuffix("\r")
            .split("\n"),
        )
    )


def _parse_header(line: str) -> list[str]:
    try:
        return next(csv.reader([line]))
    except csv.Error:
        return []


def _read_headers(
    tree: FolderTree,
    parts: Iterator[FileSplit],
    header_rule: HeaderNormalizer,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    def read_header_row(split: FileSplit) -> tuple:
        blocks = _iter_header_and_blocks(tree, split)
        raw_header = next(blocks, [])
        return split.file_path, header_rule(raw_header), raw_header, any(blocks)

    return (
        rows_to_record_batch(map(read_header_row, chunk), schema)
        for chunk in batched(parts, 1000)
    )


def _count_lines(
    tree: FolderTree, parts: Iterator[FileSplit], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for split in parts:
        blocks = _iter_header_and_blocks(tree, split)
        next(blocks, None)
        yield rows_to_record_batch([(*split, sum(map(len, blocks)))], schema)


def _read_blocks(
    tree: FolderTree,
    parts: Iterator[FileSplit],
    header_rule: HeaderNormalizer,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for split in parts:
        blocks = _iter_header_and_blocks(tree, split)
        lines_before = split.records_before
        header = header_rule(next(blocks, []))
        for lines in filter(None, blocks):
            yield rows_to_record_batch(
                [(split.file_path, header, lines_before, lines)], schema
            )
            lines_before += len(lines)
