"""Small DataFrame helpers shared by all layers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from wiresift.errors import InputError
from wiresift.functions.sql import finite_or_default, quoted

# Maps (session, config key) to (original value, number of active overrides).
_active_conf_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_active_conf_overrides_lock = Lock()


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def as_arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(as_schema(schema))


def rows_to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns for `select` or `agg` from a mapping of column names to SQL expressions."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def derive(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column names to SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match `schema` exactly, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in as_schema(schema)
        )
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns (default: all floating-point columns)."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return derive(
        df, {name: finite_or_default(quoted(name)) for name in columns or float_columns}
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's join key columns."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side parameters or statistics. Uses Arrow, so reads need no Python workers."""
    spark_schema = as_schema(schema)
    batch = rows_to_record_batch(rows, as_arrow_schema(spark_schema))
    return (
        spark.createDataFrame(pa.table(batch), spark_schema)
        if len(batch)
        else conform_to_schema(spark.range(1).limit(0), spark_schema)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising `InputError` if it exceeds `limit` rows to avoid exhausting driver memory."""
    rows = df.coalesce(1).limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"There are more than {limit} {description}.")
    return rows


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark config. If contexts overlap, the last one to exit restores the original value."""
    with _active_conf_overrides_lock:
        original_value, ref_count = _active_conf_overrides.get((spark, key)) or (
            spark.conf.get(key, None),
            0,
        )
        spark.conf.set(key, str(value))
        _active_conf_overrides[spark, key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _active_conf_overrides_lock:
            original_value, ref_count = _active_conf_overrides.pop((spark, key))
            if ref_count > 1:
                _active_conf_overrides[spark, key] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that small jobs can use cores left idle by large ones."""
    # Wrap each action separately: threads that share a wrapper share its job properties and overwrite each other's
    # execution ID.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]
