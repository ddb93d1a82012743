"""Clean a flow or session table: remove invalid rows, impute with exact medians and drop constant columns."""

import math
from collections.abc import Collection
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from wiresift.frames import derive, local_frame, nullify_non_finite, numeric_columns
from wiresift.functions.sql import finite_or_default, number, quoted
from wiresift.operators.flows import (
    REJECTION_REASONS,
    require_connection_columns,
    valid_flows,
)
from wiresift.operators.quantiles import exact_quantiles
from wiresift.operators.statistics import ColumnStatistics, describe, describe_by_group

_LARGEST_EXACT_DOUBLE = 2**53
_VALID_CODE = 0
_VALIDATION_CODE = "CASE {} ELSE {} END".format(
    " ".join(
        f"WHEN {condition} THEN {code}"
        for code, condition in enumerate(REJECTION_REASONS.values(), start=1)
    ),
    _VALID_CODE,
)


@dataclass(frozen=True)
class ColumnProfile:
    """A numeric column's statistics over the valid rows before cleaning, its fill value and whether it is dropped."""

    name: str
    before: ColumnStatistics
    fill_value: float | None = None
    dropped: bool = False

    @property
    def n_filled(self) -> int:
        return 0 if self.fill_value is None else self.before.n_missing

    @property
    def after(self) -> ColumnStatistics:
        return (
            self.before.filled_with(self.fill_value) if self.n_filled else self.before
        )


@dataclass(frozen=True)
class Cleaner:
    """Cleaning parameters fitted by `fit_cleaner`. Applying them to the table takes only a filter and a projection."""

    n_valid: int
    n_rejected: dict[str, int]
    columns: tuple[ColumnProfile, ...]

    @property
    def n_rows(self) -> int:
        return self.n_valid + sum(self.n_rejected.values())

    @property
    def dropped_columns(self) -> list[str]:
        return sorted(column.name for column in self.columns if column.dropped)

    @property
    def cleaned_statistics(self) -> dict[str, ColumnStatistics]:
        """Statistics of the cleaned numeric columns, so that a scaler can be fitted without another scan."""
        return {
            column.name: column.after for column in self.columns if not column.dropped
        }

    def also_rejecting(self, reason: str, n_rows: int) -> Self:
        """Return a copy whose rejection counts include rows that were filtered out before profiling."""
        return replace(
            self,
            n_rejected=self.n_rejected | {reason: self.n_rejected[reason] + n_rows},
        )

    def transform(self, flows: DataFrame) -> DataFrame:
        dtypes = dict(flows.dtypes)
        fill_exprs = {
            column.name: finite_or_default(
                quoted(column.name),
                f"CAST({number(column.fill_value)} AS {dtypes[column.name]})",
            )
            for column in self.columns
            if column.before.n_missing
        }
        return derive(_valid_rows(flows), fill_exprs).drop(*self.dropped_columns)

    def audit(self, spark: SparkSession) -> DataFrame:
        """Return a one-row summary of row counts before and after, rejections, imputed values and dropped columns.

        Each rejected row is counted under its first matching reason.
        """
        reason_fields = ", ".join(f"n_{reason} bigint" for reason in self.n_rejected)
        n_filled = sum(column.n_filled for column in self.columns)
        return local_frame(
            spark,
            [
                (
                    self.n_rows,
                    *self.n_rejected.values(),
                    self.n_valid,
                    n_filled,
                    self.dropped_columns,
                )
            ],
            f"n_before bigint, {reason_fields}, n_after bigint, n_filled bigint, dropped_columns array<string>",
        )

    def profile(self, spark: SparkSession) -> DataFrame:
        """Return one profile row per numeric column."""
        rows = []
        for column in self.columns:
            fill_value = None if column.fill_value is None else float(column.fill_value)
            rows.append(
                (
                    column.name,
                    column.before.n_values,
                    column.before.n_missing,
                    fill_value,
                    column.dropped,
                )
            )
        schema = "column_name string, n_values bigint, n_missing bigint, fill_value double, dropped boolean"
        return local_frame(spark, rows, schema)


def fit_cleaner(
    flows: DataFrame,
    never_fill: Collection[str] = (),
    never_drop: Collection[str] = (),
    all_medians: bool = False,
) -> Cleaner:
    """Fit a `Cleaner` in a few passes, regardless of the number of columns. Non-finite values count as missing.

    Numeric columns not in `never_fill`, including IDs and ports, are imputed with the median, truncated toward zero
    for integer columns. Medians are computed only for columns with missing values, unless `all_medians` is set.
    """
    require_connection_columns(flows)
    numeric_cols = numeric_columns(flows)
    stats_by_code = describe_by_group(
        nullify_non_finite(flows, ["flow_start", "duration"]),
        numeric_cols,
        _VALIDATION_CODE,
    )
    row_counts = {
        code: group[numeric_cols[0]].n_values + group[numeric_cols[0]].n_missing
        for code, group in stats_by_code.items()
    }
    n_rejected = {
        reason: row_counts.get(code, 0)
        for code, reason in enumerate(REJECTION_REASONS, start=1)
    }
    stats = stats_by_code.get(_VALID_CODE) or dict.fromkeys(
        numeric_cols, ColumnStatistics()
    )

    valid_df = _valid_rows(flows)
    int_cols = [
        name
        for name in numeric_cols
        if isinstance(flows.schema[name].dataType, IntegralType)
        and stats[name].n_values
    ]
    large_int_cols = [
        name
        for name in int_cols
        if max(-stats[name].low, stats[name].high) >= _LARGEST_EXACT_DOUBLE
    ]
    stats |= describe(valid_df, large_int_cols, "BIGINT")

    fill_cols = [
        name
        for name, col_stats in stats.items()
        if (all_medians or col_stats.n_missing) and name not in never_fill
    ]
    varying_cols = [name for name in fill_cols if stats[name].low != stats[name].high]
    medians = {
        name: Fraction(stats[name].low) for name in fill_cols if stats[name].is_constant
    }
    medians |= exact_quantiles(
        valid_df,
        [name for name in varying_cols if name in large_int_cols],
        Fraction(1, 2),
        "BIGINT",
    )
    medians |= exact_quantiles(
        valid_df,
        [name for name in varying_cols if name not in large_int_cols],
        Fraction(1, 2),
    )
    fill_values = {
        name: math.trunc(median) if name in int_cols else float(median)
        for name, median in medians.items()
    }

    profiles = []
    for name, before in stats.items():
        after = ColumnProfile(name, before, fill_values.get(name)).after
        dropped = after.is_constant and after.n_values >= 2 and name not in never_drop
        profiles.append(ColumnProfile(name, before, fill_values.get(name), dropped))
    return Cleaner(row_counts.get(_VALID_CODE, 0), n_rejected, tuple(profiles))


def _valid_rows(flows: DataFrame) -> DataFrame:
    return valid_flows(nullify_non_finite(flows, ["flow_start", "duration"]))


def clean(flows: DataFrame) -> DataFrame:
    """Fit a cleaner on a table and apply it to the same table."""
    return fit_cleaner(flows).transform(flows)


def fill_with_zero(df: DataFrame) -> DataFrame:
    """Replace null and non-finite values in all numeric columns with 0."""
    return derive(
        df, {name: finite_or_default(quoted(name), "0") for name in numeric_columns(df)}
    )
