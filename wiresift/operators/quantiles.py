"""Exact medians and percentiles without sorting a column or collecting it in one task.

Spark's `median` and `percentile` collect every distinct value of a column in one task. Here each pass builds a
bounded-size histogram by partial aggregation, and the next pass refines only the bucket that contains the target
rank. Two or three passes resolve all columns at once.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import local_frame, aliased_columns
from wiresift.operators.statistics import unpivot_columns

# Traffic metrics span many orders of magnitude, so the first histogram is logarithmic. The 1100 offset keeps log2
# positive for magnitudes below 1.
_INITIAL_BUCKET = "if(value = 0, 0, bigint(signum(value)) * floor((log2(abs(double(value))) + 1100) * 64))"
# Bucket budget for each later pass, shared across all unresolved ranges.
_BUCKETS_PER_PASS = 1_000_000
_MAX_BUCKETS_PER_RANGE = 65_536


@dataclass
class RankedValues:
    """A group's value count and its values at the requested ranks (1-based, ascending)."""

    count: int
    at: dict[int, float] = field(default_factory=dict)


@dataclass
class _UnresolvedRange:
    """A group's range [`low`, `high`] with unresolved `ranks`; it has `count` values, and `before` values precede it."""

    group: int
    low: float
    high: float
    before: int
    count: int
    ranks: list[int]


def values_at_ranks(
    values: DataFrame, ranks_for_count: Callable[[int], Iterable[int]]
) -> dict[int, RankedValues]:
    """Compute order statistics of `value` (double or long) per `group` (a low-cardinality small integer).

    `ranks_for_count` maps a group's value count to the ranks to find. Null and non-finite values are skipped, and
    groups without values are omitted. The input is scanned several times, so it must be deterministic.
    """
    values = values.where("abs(double(value)) < double('inf')")
    results: dict[int, RankedValues] = {}
    unresolved: list[_UnresolvedRange] = []
    for group, buckets in _histogram(values, "group", _INITIAL_BUCKET):
        count = int(buckets["count"].sum())
        results[group] = RankedValues(count)
        unresolved += _narrow_ranges(
            buckets, group, 0, sorted(set(ranks_for_count(count))), results[group]
        )
    while unresolved:
        ranges, unresolved = unresolved, []
        for range_no, buckets in _histogram_within_ranges(values, ranges):
            parent = ranges[range_no]
            unresolved += _narrow_ranges(
                buckets,
                parent.group,
                parent.before,
                parent.ranks,
                results[parent.group],
            )
    return results


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probability: Fraction,
    sql_type: str = "DOUBLE",
) -> dict[str, Fraction]:
    """Return the linearly interpolated quantile of each column that has values, compared as `sql_type`."""
    if not columns:
        return {}

    def quantile_rank(count: int) -> Fraction:
        return 1 + (count - 1) * probability

    values = df.selectExpr(unpivot_columns(columns, sql_type)).withColumnRenamed(
        "column_no", "group"
    )
    quantiles = {}
    for index, ranked in values_at_ranks(
        values, lambda n: (math.floor(quantile_rank(n)), math.ceil(quantile_rank(n)))
    ).items():
        rank = quantile_rank(ranked.count)
        lower = Fraction(ranked.at[math.floor(rank)])
        upper = Fraction(ranked.at[math.ceil(rank)])
        quantiles[columns[index]] = lower + (upper - lower) * (rank - math.floor(rank))
    return quantiles


def _histogram(
    values: DataFrame, group_col: str, bucket: str
) -> list[tuple[int, pd.DataFrame]]:
    buckets = (
        values.groupBy(group_col, F.expr(bucket).alias("bucket"))
        .agg(
            *aliased_columns(
                {"count": "count(1)", "low": "min(value)", "high": "max(value)"}
            )
        )
        .drop("bucket")
    )
    return [
        (int(key), rows)
        for key, rows in buckets.toArrow()
        .to_pandas()
        .sort_values("low")
        .groupby(group_col)
    ]


def _histogram_within_ranges(
    values: DataFrame, ranges: list[_UnresolvedRange]
) -> list[tuple[int, pd.DataFrame]]:
    """Build an equal-width histogram per range. A range with few values gets one bucket per value, which resolves it."""
    n_buckets = max(2, min(_BUCKETS_PER_PASS // len(ranges), _MAX_BUCKETS_PER_RANGE))
    value_type = values.schema["value"].dataType.simpleString()
    bounds_df = local_frame(
        values.sparkSession,
        [
            (r.group, range_no, r.low, r.high, r.count <= n_buckets)
            for range_no, r in enumerate(ranges)
        ],
        f"group int, range_no int, low {value_type}, high {value_type}, few boolean",
    )
    in_range_df = values.join(F.broadcast(bounds_df), "group").where(
        "value BETWEEN low AND high"
    )
    return _histogram(
        in_range_df,
        "range_no",
        f"if(few, value, floor((value - low) / (high - low) * {n_buckets}))",
    )


def _narrow_ranges(
    buckets: pd.DataFrame,
    group: int,
    before: int,
    ranks: list[int],
    result: RankedValues,
) -> list[_UnresolvedRange]:
    """Store the ranks that the histogram resolves in `result`, and return the ranges containing the remaining ranks."""
    counts, lows, highs = (
        buckets[name].to_numpy() for name in ("count", "low", "high")
    )
    last_ranks = before + np.cumsum(counts)
    unresolved: dict[int, _UnresolvedRange] = {}
    for rank, index in zip(ranks, np.searchsorted(last_ranks, ranks)):
        count, low, high, last_rank = (
            column[index].item() for column in (counts, lows, highs, last_ranks)
        )
        if low == high or rank == last_rank:
            result.at[rank] = high
        elif rank == last_rank - count + 1:
            result.at[rank] = low
        else:
            unresolved.setdefault(
                index, _UnresolvedRange(group, low, high, last_rank - count, count, [])
            ).ranks.append(rank)
    return list(unresolved.values())
