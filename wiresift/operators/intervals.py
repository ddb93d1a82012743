"""Time-based operators that Spark lacks: gaps-and-islands, as-of joins, and sums over overlapping intervals.

Each uses a running aggregate per key instead of a range join, so cost scales with input rows rather than matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wiresift.frames import derive, aliased_columns
from wiresift.functions.sql import sum_or_zero
from wiresift.operators.slices import SlicedGroups
from wiresift.storage import materialize


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Group intervals into runs separated by gaps larger than `max_gap`, and add each run's start as `run_start`.

    All intervals for a key are sorted in one task, so callers should first merge those that start close together.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {start_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    flagged_df = derive(
        intervals,
        {
            "_continues": f"{start_col} - max({end_col}) OVER ({window_prefix} 1 PRECEDING) <= {max_gap}"
        },
    )
    run_start = (
        f"max(if(_continues, NULL, {start_col})) OVER ({window_prefix} CURRENT ROW)"
    )
    return derive(flagged_df, {"run_start": run_start}).drop("_continues")


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_exprs: Sequence[str],
    event_time_exprs: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the latest event with the same `keys` at or before each row as the struct `output_col`, or null if none.

    The time arguments are equal-length lists of SQL expressions, compared lexicographically. Event times must be unique
    per key. Keys are matched null-safely. Skewed keys are split into time slices, and each slice carries forward the
    latest event from the preceding slices.
    """
    order_cols = [f"_time_{i}" for i in range(len(row_time_exprs))]

    def to_timeline(
        input_df: DataFrame, time_exprs: Sequence[str], struct_col: str
    ) -> DataFrame:
        exprs = {
            **dict(zip(order_cols, time_exprs, strict=True)),
            "_is_row": str(struct_col == "_row"),
            struct_col: "struct(*)",
        }
        return input_df.select(*keys, *aliased_columns(exprs))

    input_dfs = to_timeline(df, row_time_exprs, "_row"), to_timeline(
        events, event_time_exprs, "_event"
    )
    timeline_df = materialize(
        input_dfs[0].unionByName(input_dfs[1], allowMissingColumns=True), "timeline"
    )
    matched_df = (
        SlicedGroups.of(timeline_df, keys, [*order_cols, "_is_row"])
        .with_latest(output_col, "_event")
        .result()
    )
    return matched_df.filter("_is_row").select("_row.*", output_col)


def total_overlapping(
    periods: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """For each distinct period, sum the integer `measures` of the overlapping intervals with the same key.

    Both inputs have inclusive `first` and `last` bounds in a coarse time unit such as minutes. The result is the
    cumulative sum of intervals started by the period's end, minus that of intervals ended before its start. Intervals
    are pre-aggregated per time unit before the shuffle, so a key has at most two rows per unit, regardless of the
    number or length of its intervals.
    """
    endpoints_df = intervals.selectExpr(
        *keys, *measures, "stack(2, 1, first, -1, last + 1) AS (_sign, _at)"
    )
    # Use decimals: a key's cumulative sum can overflow a long even when no period's total does.
    deltas_df = endpoints_df.groupBy(*keys, "_sign", "_at").agg(
        *aliased_columns({m: f"CAST(sum({m}) AS DECIMAL(20))" for m in measures})
    )
    probes_df = periods.selectExpr(
        "*", "true AS _is_probe", "stack(2, 1, last, -1, first) AS (_sign, _at)"
    )
    running_window = f"OVER (PARTITION BY {', '.join(keys)}, _sign ORDER BY _at)"
    return (
        derive(
            deltas_df.unionByName(probes_df, allowMissingColumns=True),
            {m: f"sum({m}) {running_window}" for m in measures},
        )
        .filter("_is_probe")
        .groupBy(*periods.columns)
        .agg(
            *aliased_columns(
                {
                    m: f"bigint({sum_or_zero(f'if(_sign > 0, {m}, -{m})')})"
                    for m in measures
                }
            )
        )
    )
