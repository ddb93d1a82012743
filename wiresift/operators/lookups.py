"""Skew-resistant joins between rows and per-group lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.sql import quoted, sum_or_zero
from wiresift.operators.slices import target_slice_rows
from wiresift.sizing import repartition_by_row_count
from wiresift.storage import materialize

MAX_BROADCAST_KEYS = 500_000


def semi_join_keys(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Left-semi join `df` to `keys_df` on all columns of `keys_df`, which has at most `n_keys` rows.

    Small key sets are broadcast to avoid a shuffle. Larger ones rely on adaptive execution to split skewed partitions.
    """
    return df.join(
        F.broadcast(keys_df) if n_keys <= MAX_BROADCAST_KEYS else keys_df,
        keys_df.columns,
        "left_semi",
    )


def join_group_values(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    size_col: str,
    spread_by: str,
) -> DataFrame:
    """Left-join `groups_df`, which has one row per value of `keys` and that group's row count in `size_col`.

    The row counts identify hot keys exactly. Only those are salted, in proportion to their size. Each accounts for a
    minimum share of all rows, so there are few enough to broadcast. Keys are matched null-safely. `spread_by` is a
    high-cardinality column of `df` used to compute the salt. `keys` may map names to SQL expressions over `df`, in
    which case `df` does not need the key columns.
    """
    keys = (
        dict(keys) if isinstance(keys, Mapping) else {key: quoted(key) for key in keys}
    )
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    join_keys = {aliases[key]: F.expr(sql) for key, sql in keys.items()}
    groups_df = materialize(groups_df, "groups").withColumnsRenamed(aliases)
    n_rows, max_group_size = groups_df.selectExpr(
        sum_or_zero(size_col), f"coalesce(max({size_col}), 0)"
    ).first()
    rows_per_salt = target_slice_rows(df.sparkSession, n_rows)
    if max_group_size <= 2 * rows_per_salt:
        return _hash_join_groups(df, groups_df, join_keys, n_rows)
    n_salts = (
        f"if({size_col} > {rows_per_salt}, int(ceil({size_col} / {rows_per_salt})), 1)"
    )
    hot_keys_df = groups_df.filter(f"{size_col} > {rows_per_salt}").selectExpr(
        *join_keys, f"{n_salts} AS _n_salts"
    )
    # Derive the salt from the input partition ID and `spread_by` so that it is deterministic across task retries.
    salt_seed = F.spark_partition_id().cast("long") + F.hash(spread_by)
    salt = F.when(
        F.col("_n_salts") > 1, F.pmod(salt_seed, "_n_salts").cast("int")
    ).otherwise(0)
    with_salt_counts_df = df.join(F.broadcast(hot_keys_df), _matches(join_keys), "left")
    salted_df = with_salt_counts_df.withColumn("_salt", salt).drop(
        "_n_salts", *join_keys
    )
    replicated_df = groups_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _key_salt"
    )
    return _hash_join_groups(
        salted_df, replicated_df, join_keys | {"_key_salt": F.col("_salt")}, n_rows
    ).drop("_salt")


def _matches(join_keys: Mapping[str, Column]) -> list[Column]:
    return [key_expr.eqNullSafe(F.col(name)) for name, key_expr in join_keys.items()]


def _hash_join_groups(
    df: DataFrame, groups_df: DataFrame, join_keys: Mapping[str, Column], n_rows: int
) -> DataFrame:
    """Left-join with a null-safe shuffle hash join, which avoids sorting and keeps each task's build side bounded."""
    common_types = [
        field.dataType
        for field in df.select(*join_keys.values())
        .union(groups_df.select(*join_keys))
        .schema
    ]
    row_hash, group_hash = (
        F.xxhash64(
            *(
                key.cast(data_type)
                for key, data_type in zip(key_cols, common_types, strict=True)
            )
        )
        for key_cols in (join_keys.values(), map(F.col, join_keys))
    )
    # Avoid AND here: Spark would treat these conditions as additional join keys and reshuffle both sides by them.
    keys_equal = F.array_min(F.array(*_matches(join_keys)))
    build_df = repartition_by_row_count(groups_df, n_rows, group_hash).hint(
        "shuffle_hash"
    )
    return (
        repartition_by_row_count(df, n_rows, row_hash)
        .join(build_df, (row_hash == group_hash) & keys_equal, "left")
        .drop(*join_keys)
    )
