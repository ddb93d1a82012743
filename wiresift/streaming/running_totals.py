"""Sums and exact distinct counts per key, updated incrementally with each micro-batch.

Storing a set of values per key would put all of a scanner's targets into one state row. Instead, each (key, value)
pair is a separate row in the `seen` table, and a batch increments a key's count by its number of new pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wiresift.frames import as_schema, conform_to_schema, derive, aliased_columns
from wiresift.sinks.batch_tables import BucketSpec, KeyedTable
from wiresift.sizing import bounded_tasks
from wiresift.streaming.jobs import materialize_aggregate


def null_safe_distinct_key(value_expr: str) -> str:
    """Return a SQL expression that encodes a value as a string, so that distinct counts include null as a value."""
    return f"coalesce(concat('=', {value_expr}), '')"


class RunningTotals:
    """Maintains sums and distinct counts per key. A batch reads only the `buckets` that contain its keys.

    `keys` and `measures` are DDL schema strings, and measures are summed. Each name in `distinct` is a string column
    of the input; the output column of the same name counts its distinct non-null values.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        keys: str,
        measures: str,
        distinct: Sequence[str],
        buckets: BucketSpec,
    ):
        self._keys = as_schema(keys).names
        self._distinct = list(distinct)
        self._combined = {name: f"sum({name})" for name in as_schema(measures).names}
        count_fields = ", ".join(f"{name} bigint" for name in distinct)
        self.totals = KeyedTable(
            spark,
            f"{output_dir}/totals",
            f"{keys}, {measures}, {count_fields}",
            self._keys,
            buckets,
        )
        seen_key_cols = [*self._keys, "count_no", "value"]
        self._seen = KeyedTable(
            spark,
            f"{output_dir}/seen",
            f"{keys}, count_no int, value string",
            seen_key_cols,
            buckets,
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = materialize_aggregate(
            batch_df,
            batch_df.groupBy(*self._keys, *self._distinct).agg(
                *aliased_columns(self._combined)
            ),
        )
        self._note_new_pairs(aggregated_df, batch_id)
        self._add_to_totals(aggregated_df, batch_id)

    def _note_new_pairs(self, aggregated_df: DataFrame, batch_id: int) -> None:
        explode_expr = (
            f"posexplode(array({', '.join(self._distinct)})) AS (count_no, value)"
        )
        pairs_df = aggregated_df.selectExpr(*self._keys, explode_expr).filter(
            "value IS NOT NULL"
        )
        combined_df = pairs_df.unionByName(
            self._seen.versions_around(batch_id, pairs_df), allowMissingColumns=True
        )
        flagged_df = combined_df.groupBy(*pairs_df.columns).agg(
            *aliased_columns({"_known": "bool_or(_batch IS NOT NULL)"})
        )
        with bounded_tasks(flagged_df.sparkSession, combined_df.count()):
            self._seen.write(batch_id, flagged_df.filter("NOT _known"))

    def _add_to_totals(self, aggregated_df: DataFrame, batch_id: int) -> None:
        """Add the increments (rows with a null `_batch`) to each key's latest stored totals in a single aggregation."""
        distinct_increments_df = self._seen.written_by(batch_id).select(
            *self._keys,
            *aliased_columns(
                {name: f"int(count_no = {i})" for i, name in enumerate(self._distinct)}
            ),
        )
        schema = self.totals.schema
        measure_cols = [*self._combined, *self._distinct]
        increments_df = conform_to_schema(
            aggregated_df.drop(*self._distinct), schema
        ).union(conform_to_schema(distinct_increments_df, schema))
        stored_df = self.totals.versions_around(
            batch_id, aggregated_df.select(*self._keys)
        )
        combined_df = increments_df.unionByName(stored_df, allowMissingColumns=True)
        subtotals_df = combined_df.groupBy(*self._keys).agg(
            *aliased_columns(
                {f"_old_{name}": f"max_by({name}, _batch)" for name in measure_cols}
            ),
            *aliased_columns(
                {
                    name: f"sum(if(_batch IS NULL, {name}, NULL))"
                    for name in measure_cols
                }
            ),
            *aliased_columns({"_touched": "bool_or(_batch IS NULL)"}),
        )
        total_exprs = {
            name: f"coalesce(_old_{name} + {name}, _old_{name}, {name})"
            for name in measure_cols
        }
        with bounded_tasks(subtotals_df.sparkSession, combined_df.count()):
            self.totals.write(
                batch_id,
                derive(subtotals_df.filter("_touched"), total_exprs).fillna(
                    0, self._distinct
                ),
            )
