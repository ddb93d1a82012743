"""Min-max and z-score scalers: fit in one pass, stored as a small table, applied as a projection."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.errors import InputError
from wiresift.frames import (
    collect_bounded,
    derive,
    local_frame,
    aliased_columns,
    nullify_non_finite,
    numeric_columns,
)
from wiresift.functions.sql import number, quoted
from wiresift.operators.statistics import ColumnStatistics, describe

MIN_MAX, Z_SCORE = "min-max", "z-score"
SCALING_METHODS = (MIN_MAX, Z_SCORE)

# Numeric identifier and label columns, which are not features. String columns are never scaled either.
NON_FEATURE_COLUMNS = ("session_id", "flow_start", "flow_end", "is_attack")

SCALER_SCHEMA = (
    "scale_method string, column_name string, min_value double, max_value double, mean_value double,"
    " sd_value double, all_na boolean"
)
_MAX_ENTRIES = 100_000
# A z-score scaler's fitted range is its mean plus or minus this many standard deviations.
_FITTED_DEVIATIONS = 3


class ColumnScale(NamedTuple):
    """Scaling parameters for one column, stored as one row. Parameters that the method does not use are None."""

    scale_method: str
    column_name: str
    min_value: float | None = None
    max_value: float | None = None
    mean_value: float | None = None
    sd_value: float | None = None
    all_na: bool = False

    @property
    def usable(self) -> bool:
        required_params = {
            MIN_MAX: (self.min_value, self.max_value),
            Z_SCORE: (self.mean_value, self.sd_value),
        }
        if self.all_na or self.scale_method not in required_params:
            return False
        return all(
            value is not None and math.isfinite(value)
            for value in required_params[self.scale_method]
        )

    @property
    def fitted_range(self) -> tuple[float, float]:
        if self.scale_method == MIN_MAX:
            return self.min_value, self.max_value
        margin = _FITTED_DEVIATIONS * self.sd_value
        return self.mean_value - margin, self.mean_value + margin

    @property
    def sql(self) -> str:
        """SQL expression for the scaled value, without clipping. A column that was constant at fit time scales to 0."""
        if self.scale_method == MIN_MAX:
            offset = self.min_value
            scale = self.max_value - self.min_value
        else:
            offset, scale = self.mean_value, self.sd_value
        return (
            f"(double({quoted(self.column_name)}) - {number(offset)}) / {number(scale)}"
            if scale
            else "0D"
        )


@dataclass(frozen=True)
class Scaler:
    entries: tuple[ColumnScale, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        rows = collect_bounded(
            spark.read.schema(SCALER_SCHEMA).parquet(path),
            _MAX_ENTRIES,
            "scaler entries",
        )
        return cls(tuple(ColumnScale(*row) for row in rows))

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return local_frame(spark, self.entries, SCALER_SCHEMA)

    @property
    def features(self) -> list[str]:
        """Names of the columns that the scaler transforms, in the order they were fitted."""
        return [entry.column_name for entry in self.entries if entry.usable]

    def applicable(self, df: DataFrame) -> list[ColumnScale]:
        """Return the usable entries that match a numeric column of `df`, excluding `session_id`."""
        scalable_cols = set(numeric_columns(df)) - {"session_id"}
        return [
            entry
            for entry in self.entries
            if entry.usable and entry.column_name in scalable_cols
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale a batch or streaming DataFrame. Nothing is clipped, imputed or dropped; non-finite values become null."""
        return self.transform_finite(nullify_non_finite(df))

    def transform_finite(self, df: DataFrame) -> DataFrame:
        """Scale a DataFrame known to contain no NaN or infinite values, such as one that has been cleaned."""
        return derive(
            df, {entry.column_name: entry.sql for entry in self.applicable(df)}
        )


def scaled_schema(schema: str) -> str:
    """Return a flat DDL schema of string and numeric columns with all features changed to double, as after scaling."""
    types = dict(field.split() for field in schema.split(","))
    types |= {
        name: "double"
        for name, sql_type in types.items()
        if sql_type != "string" and name not in NON_FEATURE_COLUMNS
    }
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


def validate_scaling_method(method: str) -> None:
    if method not in SCALING_METHODS:
        raise InputError(
            f"Unknown scaling method {method!r}; use one of: {', '.join(SCALING_METHODS)}."
        )


def fit_scaler(
    df: DataFrame, method: str = MIN_MAX, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> Scaler:
    """Fit a scaler on the numeric columns not in `exclude`, in a single pass."""
    validate_scaling_method(method)
    features = [name for name in numeric_columns(df) if name not in exclude]
    return scaler_from_statistics(describe(df, features), method, exclude)


def scaler_from_statistics(
    statistics: Mapping[str, ColumnStatistics],
    method: str = MIN_MAX,
    exclude: Collection[str] = NON_FEATURE_COLUMNS,
) -> Scaler:
    validate_scaling_method(method)
    return Scaler(
        tuple(
            _fit_column(method, name, stats)
            for name, stats in statistics.items()
            if name not in exclude
        )
    )


def _fit_column(method: str, name: str, statistics: ColumnStatistics) -> ColumnScale:
    if not statistics.n_values:
        return ColumnScale(method, name, all_na=True)
    if method == MIN_MAX:
        return ColumnScale(
            method,
            name,
            min_value=float(statistics.low),
            max_value=float(statistics.high),
        )
    return ColumnScale(
        method, name, mean_value=statistics.mean, sd_value=statistics.sample_sd
    )


def load_named_scalers(scalers_df: DataFrame) -> dict[str, Scaler]:
    """Load all scalers from a table, keyed by `scaler_name`."""
    entries_by_name: dict[str, list[ColumnScale]] = {}
    rows = collect_bounded(
        scalers_df.select("scaler_name", *ColumnScale._fields),
        _MAX_ENTRIES,
        "scaler entries",
    )
    for name, *values in rows:
        entries_by_name.setdefault(name, []).append(ColumnScale(*values))
    return {name: Scaler(tuple(entries)) for name, entries in entries_by_name.items()}


def cast_measures_to_double(flows: DataFrame) -> DataFrame:
    """Cast numeric columns except `session_id` to double, so the schema does not depend on which columns are scaled."""
    return derive(
        flows,
        {
            name: f"double({quoted(name)})"
            for name in numeric_columns(flows)
            if name != "session_id"
        },
    )


def apply_named_scalers(flows: DataFrame, scalers: Mapping[str, Scaler]) -> DataFrame:
    """Apply all scalers in a single scan, returning one row per flow and scaler. Supports streaming DataFrames."""
    flows = cast_measures_to_double(nullify_non_finite(flows))
    if not scalers:
        return flows.selectExpr("string(NULL) AS scaler_name", "*").filter("false")
    passthrough_exprs = {name: quoted(name) for name in flows.columns}
    scaled_structs = [
        F.struct(
            F.lit(scaler_name).alias("scaler_name"),
            *aliased_columns(
                passthrough_exprs
                | {entry.column_name: entry.sql for entry in scaler.applicable(flows)}
            ),
        )
        for scaler_name, scaler in scalers.items()
    ]
    return flows.select(F.inline(F.array(*scaled_structs)))


def audit_scaler_fit(flows: DataFrame, scalers: Mapping[str, Scaler]) -> DataFrame:
    """Report whether each scaler entry applies to the flows, and how many values are missing or out of range."""
    count_exprs = {}
    for scaler_name, scaler in scalers.items():
        for entry in scaler.applicable(flows):
            column, (low, high) = quoted(entry.column_name), map(
                number, entry.fitted_range
            )
            conditions = ("IS NOT NULL", "IS NULL", f"< {low}", f"> {high}")
            count_exprs[scaler_name, entry.column_name] = (
                f"array({', '.join(f'count_if({column} {cond})' for cond in conditions)})"
            )
    counts = (
        dict(
            zip(
                count_exprs,
                nullify_non_finite(flows).selectExpr(*count_exprs.values()).first(),
            )
        )
        if count_exprs
        else {}
    )
    keys = [
        (scaler_name, entry.column_name)
        for scaler_name, scaler in scalers.items()
        for entry in scaler.entries
    ]
    return local_frame(
        flows.sparkSession,
        [(*key, key in counts, *counts.get(key, [None] * 4)) for key in keys],
        "scaler_name string, column_name string, applied boolean,"
        " n_values bigint, n_missing bigint, n_below bigint, n_above bigint",
    )
