"""Compare tables as multisets of rows with floating-point tolerance. Timestamps must match to the microsecond."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [float(f"{value:.7g}") for value in floats],
        floats,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        is_epoch_time = 1.5e9 < left < 2e9
        return (
            abs(left - right) < 5e-7
            if is_epoch_time
            else math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = [
            (i, a, b)
            for i, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_match(a, b)
        ]
        assert (
            not differences
        ), f"{actual_row} differs in (position, got, wanted): {differences}"


def run_duckdb_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the result rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the result of `run_duckdb_sql`."""
    expected_schema = run_duckdb_sql(f"DESCRIBE {sql}", data_dir)
    assert actual.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(actual, run_duckdb_sql(sql, data_dir))
