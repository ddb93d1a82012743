"""Single-pass summary statistics (counts, min/max and moments) for many columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wiresift.frames import aliased_columns
from wiresift.functions.sql import finite_or_default, quoted


class ColumnStatistics(NamedTuple):
    """Statistics of a column's finite values. If there are none, all fields except the counts are None."""

    n_values: int = 0
    n_missing: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    # The sum of squared deviations from the mean.
    spread: float | None = None

    @property
    def is_constant(self) -> bool:
        return self.n_values > 0 and self.low == self.high

    @property
    def sample_sd(self) -> float:
        """The sample standard deviation; exactly 0 if all values are equal or there are fewer than two."""
        return (
            0.0
            if self.n_values < 2 or self.is_constant
            else math.sqrt(self.spread / (self.n_values - 1))
        )

    def filled_with(self, value: float) -> ColumnStatistics:
        """Return the statistics after imputing missing values with `value`, which must be within the column's range."""
        n_rows = self.n_values + self.n_missing
        delta = value - self.mean
        mean = self.mean + delta * self.n_missing / n_rows
        sum_sq_deviations = (
            self.spread + delta * delta * self.n_values * self.n_missing / n_rows
        )
        return self._replace(
            n_values=n_rows, n_missing=0, mean=mean, spread=sum_sq_deviations
        )


def unpivot_columns(columns: Sequence[str], sql_type: str = "DOUBLE") -> str:
    """Return a SQL generator expression that emits one (`column_no`, `value`) row per column.

    One small aggregation over the unpivoted rows is several times faster than a wide one with hundreds of aggregates,
    for which Spark skips whole-stage code generation.
    """
    values = ", ".join(f"CAST({quoted(name)} AS {sql_type})" for name in columns)
    return f"posexplode(array({values})) AS (column_no, value)"


def describe_by_group(
    df: DataFrame, columns: Sequence[str], group_expr: str, sql_type: str = "DOUBLE"
) -> dict[int, dict[str, ColumnStatistics]]:
    """Compute column statistics for each distinct value of `group_expr`, a low-cardinality integer expression."""
    if not columns:
        return {}
    value_expr = finite_or_default("value") if sql_type == "DOUBLE" else "value"
    aggregates = ColumnStatistics(
        n_values="count(value)",
        n_missing="count(1) - count(value)",
        low="min(value)",
        high="max(value)",
        mean="if(min(value) = max(value), min(value), avg(value))",
        spread="var_pop(value) * count(value)",
    )
    summary = (
        df.selectExpr("*", f"{group_expr} AS _part")
        .selectExpr("_part", unpivot_columns(columns, sql_type))
        .selectExpr("_part", "column_no", f"{value_expr} AS value")
        .groupBy("_part", "column_no")
        .agg(*aliased_columns(aggregates._asdict()))
    )
    stats_by_group: dict[int, dict[str, ColumnStatistics]] = {}
    for group_id, column_no, *statistics in sorted(summary.collect()):
        stats_by_group.setdefault(group_id, {})[columns[column_no]] = ColumnStatistics(
            *statistics
        )
    return stats_by_group


def describe(
    df: DataFrame, columns: Sequence[str], sql_type: str = "DOUBLE"
) -> dict[str, ColumnStatistics]:
    return describe_by_group(df, columns, "0", sql_type).get(0) or dict.fromkeys(
        columns, ColumnStatistics()
    )
