"""Window functions that stay parallel under data skew.

A flood puts a large fraction of all packets into one flow and one source, and Spark sorts a window partition in a
single task. `SlicedGroups` samples the table, range-partitions each hot group into consecutive slices by its sort
order, and runs the window per slice. The state carried over from preceding slices is one row per slice, so it is
broadcast. Results are exact regardless of the sample, and every row is still shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from wiresift.frames import derive, join_null_safe, local_frame, aliased_columns
from wiresift.functions.sql import quoted
from wiresift.sizing import TASK_ROWS, repartition_by_row_count, estimate_task_count
from wiresift.storage import materialize

SLICE_ROWS_SETTING = "spark.wiresift.sliceRows"
MIN_SLICE_ROWS = 50_000
# Slice boundaries come from a sample, so some slices end up twice the target size.
MAX_SLICE_ROWS = TASK_ROWS // 2
# Bounds the size of the sample, the cut points and all broadcast data, regardless of table size.
MAX_SLICES = 40_000
_SAMPLES_PER_SLICE = 20

# Slice ID: 0 or less in non-hot groups; in hot groups, unique across the table and increasing in sort order.
SLICE_COLUMN = "_slice"
_IS_HOT_COLUMN = "_heavy"
_UNSLICED_DEFAULTS = {SLICE_COLUMN: "0", _IS_HOT_COLUMN: "false"}
# Keys such as addresses share long prefixes; sorting on their hash first resolves most comparisons in one machine word.
GROUP_HASH_COLUMN = "_group_hash"

_CutPoints = dict[tuple, list[tuple]]


@dataclass(frozen=True)
class SlicedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    heavy_rows: DataFrame | None
    n_slices: int
    n_rows: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_slice_rows: int = MIN_SLICE_ROWS,
    ) -> SlicedGroups:
        """Detect and slice hot groups. This scans the key and order columns, so `rows` should be cheap to recompute."""
        keys = tuple(keys)
        order = tuple(order)
        n_rows = rows.count()
        cut_points = _sample_cut_points(rows, n_rows, keys, order, min_slice_rows)
        sliced = _with_group_hash(
            (
                _assign_slices(rows, keys, order, cut_points)
                if cut_points
                else derive(rows, _UNSLICED_DEFAULTS)
            ),
            keys,
        )
        n_slices = sum(len(points) + 1 for points in cut_points.values())
        return cls(
            sliced,
            keys,
            order,
            sliced.filter(_IS_HOT_COLUMN) if cut_points else None,
            n_slices,
            n_rows,
        )

    @property
    def group_columns(self) -> list[str]:
        """Grouping columns that let an aggregate reuse the window shuffle when there are no hot groups."""
        return [GROUP_HASH_COLUMN, *self.keys] if self.keys else []

    @property
    def partition_columns(self) -> list[str]:
        """Grouping columns that let a per-slice aggregate always reuse the window shuffle."""
        return self.group_columns + (
            [_IS_HOT_COLUMN, SLICE_COLUMN]
            if self.heavy_rows is not None or not self.keys
            else []
        )

    def window(self, *within: str) -> str:
        """Return the ordered SQL window spec over one slice, optionally partitioned further by `within`."""
        return f"{self._partition_by(*within)} ORDER BY {', '.join(map(quoted, self.order)) or SLICE_COLUMN}"

    def result(self) -> DataFrame:
        return self.rows.drop(SLICE_COLUMN, _IS_HOT_COLUMN, GROUP_HASH_COLUMN)

    def derive(self, expressions: Mapping[str, str]) -> SlicedGroups:
        return replace(self, rows=derive(self.rows, expressions))

    def drop(self, *columns: str) -> SlicedGroups:
        return replace(self, rows=self.rows.drop(*columns))

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> SlicedGroups:
        """Apply an expensive transform that only adds columns. `heavy_rows` is unchanged, so it stays cheap to read."""
        return replace(
            self,
            rows=_with_group_hash(
                transform(self.rows.drop(GROUP_HASH_COLUMN)), self.keys
            ),
        )

    def shuffled(self) -> SlicedGroups:
        """Repartition by slice up front, so that windows and aggregates within slices all share one shuffle."""
        columns = (
            [GROUP_HASH_COLUMN]
            if self.heavy_rows is None
            else [GROUP_HASH_COLUMN, SLICE_COLUMN]
        )
        return replace(
            self, rows=repartition_by_row_count(self.rows, self.n_rows, *columns)
        )

    def dealt_in_turn(self) -> SlicedGroups:
        """Like `shuffled`, but assign slices round-robin. With hashing, the largest partition grows with the table.

        Non-hot groups are still hash-partitioned, using a `SLICE_COLUMN` value of 0 or less that encodes their task.
        """
        if self.heavy_rows is None:
            return self.shuffled()
        n_tasks = estimate_task_count(self.rows.sparkSession, self.n_rows)
        assigned = derive(
            self.rows,
            {
                SLICE_COLUMN: f"if({_IS_HOT_COLUMN}, {SLICE_COLUMN}, -int(pmod({GROUP_HASH_COLUMN}, {n_tasks})))"
            },
        )
        return replace(self, rows=assigned.repartitionById(n_tasks, SLICE_COLUMN))

    def one_partition_per_slice(self) -> SlicedGroups:
        """Put each slice in its own partition, in slice order, so that output files are written in that order."""
        return replace(
            self, rows=self.rows.repartitionById(self.n_slices + 1, SLICE_COLUMN)
        )

    def with_carry(self, slice_state: DataFrame) -> SlicedGroups:
        """Broadcast-join a table with at most one row per `SLICE_COLUMN`; its columns are null in non-hot groups."""
        return replace(
            self, rows=self.rows.join(F.broadcast(slice_state), SLICE_COLUMN, "left")
        )

    def with_position(self, name: str) -> SlicedGroups:
        """Add the 1-based row number within each group. Tied rows get consecutive numbers."""
        numbered = self.derive({name: f"bigint(row_number() OVER ({self.window()}))"})
        if self.heavy_rows is None:
            return numbered
        group_keys = [_IS_HOT_COLUMN, *map(quoted, self.keys)]
        offset_expr = f"sum(_own) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {SLICE_COLUMN}) - _own AS _earlier"
        slice_offsets = (
            self.heavy_rows.groupBy(*group_keys, SLICE_COLUMN)
            .agg(*aliased_columns({"_own": "count(1)"}))
            .selectExpr(SLICE_COLUMN, offset_expr)
        )
        return (
            numbered.with_carry(slice_offsets)
            .derive({name: f"{quoted(name)} + coalesce(_earlier, 0)"})
            .drop("_earlier")
        )

    def with_latest(self, name: str, value: str) -> SlicedGroups:
        """Forward-fill `value` within each group as `name`. Rows with a non-null value must not tie with any other row."""
        filled = self.derive(
            {
                name: f"last({value}, true) OVER ({self.window()} ROWS UNBOUNDED PRECEDING)"
            }
        )
        if self.heavy_rows is None:
            return filled
        group_keys = [_IS_HOT_COLUMN, *map(quoted, self.keys)]
        last_value_expr = f"max_by({value}, if({value} IS NULL, NULL, struct({', '.join(map(quoted, self.order))})))"
        preceding_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        slice_last_values = self.heavy_rows.groupBy(*group_keys, SLICE_COLUMN).agg(
            *aliased_columns({"_own": last_value_expr})
        )
        preceding_values = slice_last_values.selectExpr(
            SLICE_COLUMN, f"last(_own, true) OVER ({preceding_window}) AS _earlier"
        )
        return (
            filled.with_carry(preceding_values)
            .derive({name: f"coalesce({quoted(name)}, _earlier)"})
            .drop("_earlier")
        )

    def with_totals(
        self, aggregates: Mapping[str, str], within: Sequence[str] = ()
    ) -> SlicedGroups:
        """Add aggregates over each row's whole group, or over its run of consecutive rows with equal `within` values.

        Each aggregate must be a single SQL aggregate call. Only runs that cross a slice boundary need more than the
        per-slice window, and there is at most one such run per boundary.
        """
        window = self._partition_by(*within)
        with_slice_totals = self.derive(
            {
                name: f"{agg_expr} OVER ({window})"
                for name, agg_expr in aggregates.items()
            }
        )
        if self.heavy_rows is None:
            return with_slice_totals
        total_aliases = {
            name: f"_whole_{position}" for position, name in enumerate(aggregates)
        }
        total_aggs = {
            total_aliases[name]: agg_expr for name, agg_expr in aggregates.items()
        }
        run_keys = (_IS_HOT_COLUMN, *self.keys, *within)
        cross_slice_totals = (
            self.rows.filter(_IS_HOT_COLUMN)
            .groupBy(*map(quoted, run_keys))
            .agg(
                *aliased_columns(
                    {
                        **total_aggs,
                        "_crosses": f"min({SLICE_COLUMN}) < max({SLICE_COLUMN})",
                    }
                )
            )
            .filter("_crosses")
        )
        joined = join_null_safe(
            with_slice_totals.rows, F.broadcast(cross_slice_totals), run_keys, "left"
        )
        merged = derive(
            joined,
            {
                name: f"if(_crosses, {total_aliases[name]}, {quoted(name)})"
                for name in aggregates
            },
        )
        return replace(self, rows=merged.drop("_crosses", *total_aliases.values()))

    def _partition_by(self, *extra_columns: str) -> str:
        return f"PARTITION BY {', '.join(map(quoted, [*self.partition_columns, *extra_columns]))}"


def number_duplicates(
    rows: DataFrame, key: Sequence[str], name: str = "copy_no"
) -> DataFrame:
    """Add a 1-based row number per `key`, so that duplicate rows can be uniquely identified."""
    return SlicedGroups.of(rows, key, ()).with_position(name).result()


def target_slice_rows(
    spark: SparkSession, n_rows: int, min_slice_rows: int = MIN_SLICE_ROWS
) -> int:
    """Return the target rows per slice: a quarter of an average shuffle partition, so hashed slices stay balanced."""
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    default_slice_rows = min(
        max(n_rows // (4 * n_partitions), min_slice_rows), MAX_SLICE_ROWS
    )
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, None) or default_slice_rows),
        n_rows // MAX_SLICES + 1,
    )


def _with_group_hash(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return (
        rows.withColumn(GROUP_HASH_COLUMN, F.xxhash64(*map(quoted, keys)))
        if keys
        else rows
    )


def _sample_cut_points(
    rows: DataFrame,
    n_rows: int,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    min_slice_rows: int,
) -> _CutPoints:
    """Return, for each hot group, the sort key values at which its second and later slices begin.

    The last element of each cut point is a fraction from 0 to 1. It is nonzero only where tied rows fill more than
    one slice, and then determines how they are split.
    """
    slice_rows = target_slice_rows(rows.sparkSession, n_rows, min_slice_rows)
    if n_rows <= 2 * slice_rows:
        return {}
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = (
        rows.select(*map(quoted, keys + order))
        .sample(stride / slice_rows, seed=0)
        .toArrow()
    )
    sorted_sample = sample.sort_by(
        [(name, "ascending") for name in sample.column_names], null_placement="at_start"
    )
    cut_points: _CutPoints = {}
    for key, group_rows in groupby(
        zip(*sorted_sample.to_pydict().values()), lambda row: row[: len(keys)]
    ):
        for row, tied_rows in groupby(list(group_rows)[stride::stride]):
            n_ties = len(list(tied_rows))
            cut_points.setdefault(key, []).extend(
                (*row[len(keys) :], tie_index / n_ties) for tie_index in range(n_ties)
            )
    return cut_points


def _with_cut_points(
    rows: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    cut_points: _CutPoints,
) -> DataFrame:
    """Add each group's cut points (`_cuts`) and first slice ID (`_first_slice`); both are null in non-hot groups."""
    fields_by_name = {
        name: StructField(name, rows.schema[name].dataType) for name in keys + order
    }
    point_schema = StructType(
        [*(fields_by_name[name] for name in order), StructField("_share", DoubleType())]
    )
    lookup_fields = [
        StructField("_cuts", ArrayType(point_schema)),
        StructField("_first_slice", IntegerType()),
    ]
    lookup_rows, first_slice = [], 1
    for key, points in cut_points.items():
        lookup_rows.append((*key, points, first_slice))
        first_slice += len(points) + 1
    lookup = local_frame(
        rows.sparkSession,
        lookup_rows,
        StructType([*(fields_by_name[name] for name in keys), *lookup_fields]),
    )
    lookup = derive(lookup, {"_cuts": "sort_array(_cuts)"})
    if keys:
        return join_null_safe(rows, F.broadcast(lookup), keys, "left")
    return rows.withColumns(
        {"_cuts": lookup.select("_cuts").scalar(), "_first_slice": F.lit(1)}
    )


def _assign_slices(
    rows: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    cut_points: _CutPoints,
) -> DataFrame:
    """Add `SLICE_COLUMN` by binary search over the group's cut points, unrolled to stay in whole-stage codegen."""
    with_cuts = _with_cut_points(rows, keys, order, cut_points)
    needs_salting = any(
        point[-1] > 0 for points in cut_points.values() for point in points
    )
    search_df = derive(
        with_cuts, {"_share": "rand(0)" if needs_salting else "0D", "_passed": "0"}
    )
    sort_key = f"struct({', '.join([*map(quoted, order), '_share'])})"
    for bit in reversed(range(max(map(len, cut_points.values())).bit_length())):
        at_or_after_cut = f"get(_cuts, _passed + {2**bit - 1}) <= {sort_key}"
        search_df = derive(
            search_df, {"_passed": f"_passed + if({at_or_after_cut}, {2**bit}, 0)"}
        )
    sliced = derive(
        search_df,
        {
            SLICE_COLUMN: "coalesce(_first_slice + _passed, 0)",
            _IS_HOT_COLUMN: "_first_slice IS NOT NULL",
        },
    )
    sliced = sliced.drop("_cuts", "_first_slice", "_share", "_passed")
    if not needs_salting:
        return sliced
    # Tied rows were split by a random salt, so materialize the hot rows to give every later pass the same assignment.
    unsliced = derive(
        with_cuts.filter("_first_slice IS NULL").drop("_cuts", "_first_slice"),
        _UNSLICED_DEFAULTS,
    )
    return unsliced.unionByName(materialize(sliced.filter(_IS_HOT_COLUMN), "slices"))
