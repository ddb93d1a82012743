"""Read flow exporter records from plain or gzip CSV files.

Columns are aligned case-insensitively by their dataset name, so `category` in one file and `label` in another map to
the same column. A duplicate name within a file becomes `name_2`, and an unnamed sixth column becomes `column_6`.
`is_attack` is always derived from the label, so an input column of that name becomes `is_attack_2`.

Schema differences between files never lose values. Lines are read with a fixed schema that stores all unknown columns
in a map. The most common of these, up to a limit, are then promoted to top-level columns and the rest stay in the map.
"""

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.frames import aliased_columns
from wiresift.functions.attacks import is_attack
from wiresift.functions.parsing import (
    parse_double,
    parse_integer,
    parse_long,
    parse_port,
)
from wiresift.operators.flows import EXPORTER_COLUMN_MAPPING, IMPORTED_SOURCE
from wiresift.sources.csv_files import CsvFiles
from wiresift.sources.files import FileSet

FLOW_CSV_SUFFIXES = (".csv", ".csv.gz")

FLOW_SCHEMA = (
    "session_id bigint, flow_start double, flow_end double, duration double, proto_name string, src_ip string,"
    " dst_ip string, src_port int, dst_port int, pkt_count bigint, byte_count bigint, tcp_state string, label string,"
    " sub_label string, spkts bigint, dpkts bigint, sbytes bigint, dbytes bigint, rate double, sensor string,"
    " export_version int, vlan int, is_attack int, source_file string"
)

# Parser for each column with a known type. String columns map to None.
KNOWN_COLUMN_PARSERS = {
    "session_id": parse_long,
    **dict.fromkeys(("flow_start", "flow_end", "duration"), parse_double),
    **dict.fromkeys(("proto_name", "src_ip", "dst_ip")),
    **dict.fromkeys(("src_port", "dst_port"), parse_port),
    **dict.fromkeys(("pkt_count", "byte_count"), parse_long),
    **dict.fromkeys(("tcp_state", "label", "sub_label")),
    **dict.fromkeys(("spkts", "dpkts", "sbytes", "dbytes"), parse_long),
    "rate": parse_double,
    "sensor": None,
    **dict.fromkeys(("export_version", "vlan"), parse_integer),
    "source_file": None,
}
OTHER_COLUMNS = "other_columns"
MAX_OTHER_COLUMNS = 1000
COLUMN_NAMES_SCHEMA = "name string, n_files bigint, first struct<is_foreign: boolean, file_path: string, position: int, spelling: string>"
# Parsers for unknown columns, indexed by the widest inferred type: long, double or string.
_PARSERS_BY_TYPE = (parse_long, parse_double, None)
# Names reserved for columns added during import.
_RESERVED_NAMES = (
    "_file_path",
    "_line_no",
    "file_path",
    "reason",
    "is_attack",
    OTHER_COLUMNS,
)
_EXPORTER_TO_DATASET_NAMES = {
    old.lower(): new for old, new in EXPORTER_COLUMN_MAPPING.items()
}


def _normalize_header(written: list[str]) -> list[str]:
    """Return unique lower-case column names. On a collision, the exporter's exact spelling takes precedence."""
    names = [""] * len(written)
    used_names = set(_RESERVED_NAMES)
    priorities = sorted(
        (name not in EXPORTER_COLUMN_MAPPING, name not in KNOWN_COLUMN_PARSERS, i)
        for i, name in enumerate(written)
    )
    for *_, i in priorities:
        base_name = (
            _EXPORTER_TO_DATASET_NAMES.get(written[i].lower(), written[i].lower())
            or f"column_{i + 1}"
        )
        names[i] = next(
            name
            for name in chain([base_name], (f"{base_name}_{n}" for n in count(2)))
            if name not in used_names
        )
        used_names.add(names[i])
    return names


def find_flow_csv(spark: SparkSession, location: str) -> CsvFiles:
    """Find `.csv` and `.csv.gz` files in a folder tree or by glob pattern."""
    return as_flow_csv(FileSet.find(spark, location, FLOW_CSV_SUFFIXES))


def as_flow_csv(files: FileSet) -> CsvFiles:
    return CsvFiles(files, _normalize_header)


def audit_flow_csv(files: CsvFiles) -> DataFrame:
    """Return each file's `header` and `status`: `no_lines`, `foreign` if it has no known column, or `ok`.

    A `foreign` file is either not flow data or missing its header. Its lines still count as rows, and their values stay
    in the `OTHER_COLUMNS` map.
    """
    has_known_column = F.arrays_overlap("header", F.lit(list(KNOWN_COLUMN_PARSERS)))
    status = (
        F.when(~F.col("has_lines"), "no_lines")
        .when(has_known_column, "ok")
        .otherwise("foreign")
    )
    return files.headers.select(
        "file_path", status.alias("status"), "header", "written"
    )


def read_flow_csv(
    files: CsvFiles, max_other_columns: int = MAX_OTHER_COLUMNS
) -> DataFrame:
    """Return one typed row per data line, using the dataset's column names and adding `is_attack` and `source_file`.

    Columns that appear in no file are omitted. See `expand_other_columns` for how unknown columns are passed through.
    """
    lines_df = read_flow_lines(files).drop("file_path")
    return expand_other_columns(
        lines_df, column_names(files), infer_column_types(lines_df), max_other_columns
    )


def read_flow_lines(files: CsvFiles) -> DataFrame:
    """Parse each line independently into `file_path`, all known columns, `is_attack` and the `OTHER_COLUMNS` map."""
    typed_exprs = {
        name: parser(name) if parser else name
        for name, parser in KNOWN_COLUMN_PARSERS.items()
    }
    lines_df = files.read(list(KNOWN_COLUMN_PARSERS), others=OTHER_COLUMNS)
    return lines_df.select(
        *aliased_columns(
            {"file_path": "_file_path", **typed_exprs, "is_attack": is_attack("label")}
        ),
        OTHER_COLUMNS,
    )


def column_names(files: CsvFiles) -> DataFrame:
    """Return each column `name`, the number of flow files that have it, and its `first` location and spelling."""
    spelling_expr = "if(lower(written) = name, written, name)"
    first_seen_expr = f"min(struct(status != 'ok' AS is_foreign, file_path, position, {spelling_expr} AS spelling))"
    # Wrap the status in a generator so that Spark does not recompute it from the full header for every column name.
    return (
        audit_flow_csv(files)
        .withColumn("status", F.explode(F.array("status")))
        .selectExpr(
            "file_path",
            "status",
            "posexplode(arrays_zip(header, written)) AS (position, column)",
        )
        .selectExpr(
            "file_path", "status", "position", "column.header AS name", "column.written"
        )
        .filter(
            (F.col("status") != "no_lines") | F.col("name").isin(*KNOWN_COLUMN_PARSERS)
        )
        .groupBy("name")
        .agg(
            *aliased_columns(
                {"n_files": "count_if(status = 'ok')", "first": first_seen_expr}
            )
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the widest type (`kind`: 0 = long, 1 = double, 2 = string) of each unknown column that has values."""
    type_expr = f"""max(CASE WHEN value RLIKE '^ *[+-]?[0-9]{{1,18}} *$' THEN 0
                        WHEN {parse_double("value")} IS NOT NULL THEN 1
                        WHEN value RLIKE '(?i)^ *[+-]?(nan|inf|infinity) *$' THEN 1
                        ELSE 2 END)"""
    return (
        lines_df.selectExpr(f"explode({OTHER_COLUMNS}) AS (name, value)")
        .groupBy("name")
        .agg(*aliased_columns({"kind": type_expr}))
    )


def expand_other_columns(
    lines_df: DataFrame,
    names: DataFrame,
    kinds: DataFrame,
    max_other_columns: int = MAX_OTHER_COLUMNS,
) -> DataFrame:
    """Resolve the schema across all files and promote the most common unknown columns out of the map.

    `names` and `kinds` come from `column_names` and `infer_column_types`, and may contain duplicate names. The
    `max_other_columns` unknown columns found in the most flow files become top-level columns, cast to a numeric type if
    all their values are numeric. Only the top names are collected to the driver, and `kinds` is evaluated only if a
    column is promoted. The map is kept if any unknown columns remain in it.
    """
    is_known = F.col("name").isin(*KNOWN_COLUMN_PARSERS)
    name_stats_df = names.groupBy("name").agg(
        *aliased_columns({"n_files": "sum(n_files)", "first": "min(first)"})
    )
    top_names_df = name_stats_df.orderBy(~is_known, F.desc("n_files"), "first").limit(
        len(KNOWN_COLUMN_PARSERS) + max_other_columns + 1
    )
    stats_by_name = {row.name: row for row in top_names_df.collect()}
    unknown_rows = [
        row for row in stats_by_name.values() if row.name not in KNOWN_COLUMN_PARSERS
    ]
    promoted_rows = sorted(
        (row for row in unknown_rows[:max_other_columns] if row.n_files),
        key=lambda row: row.first,
    )
    promoted_names = {row.name: row.first.spelling for row in promoted_rows}
    type_by_name = (
        dict(
            kinds.filter(F.col("name").isin(*promoted_names))
            .groupBy("name")
            .max("kind")
            .collect()
        )
        if promoted_names
        else {}
    )

    def build_cast_expr(index: int, name: str) -> str:
        parser = _PARSERS_BY_TYPE[type_by_name.get(name, 0)]
        return parser(f"_other_{index}") if parser else f"_other_{index}"

    columns = {
        name: name
        for name in lines_df.columns
        if name not in (*KNOWN_COLUMN_PARSERS, "is_attack", OTHER_COLUMNS)
    }
    columns |= {name: name for name in KNOWN_COLUMN_PARSERS if name in stats_by_name}
    columns |= {
        spelling: build_cast_expr(i, name)
        for i, (name, spelling) in enumerate(promoted_names.items())
    }
    columns |= {"is_attack": "is_attack"} if "label" in stats_by_name else {}
    columns.setdefault("source_file", f"'{IMPORTED_SOURCE}'")
    remaining_map = F.map_filter(
        OTHER_COLUMNS, lambda name, _: ~name.isin(list(promoted_names))
    ).alias(OTHER_COLUMNS)
    extracted_df = lines_df.withColumns(
        {
            f"_other_{i}": F.col(OTHER_COLUMNS)[name]
            for i, name in enumerate(promoted_names)
        }
    )
    return extracted_df.select(
        *aliased_columns(columns),
        *([remaining_map] if len(unknown_rows) > len(promoted_names) else []),
    )
