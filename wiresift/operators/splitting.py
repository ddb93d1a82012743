"""Exact-size random splits that do not depend on row order or partitioning.

Each row is assigned a seeded hash of its key columns. The hash values at the split boundaries are found by
exact selection, so the table is never sorted, and with few strata it is not shuffled either.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.errors import InputError
from wiresift.frames import derive, join_null_safe, aliased_columns
from wiresift.functions.sql import number, quoted
from wiresift.operators.lookups import MAX_BROADCAST_KEYS
from wiresift.operators.quantiles import RankedValues, values_at_ranks
from wiresift.storage import materialize

DEFAULT_SEED = 42
# Percentage of rows in each split.
TRAIN_TEST = {"train": 80, "test": 20}
TRAIN_VAL_TEST = {"train": 70, "val": 15, "test": 15}

_MAX_HASH_ATTEMPTS = 3


def seeded_hash(key_columns: Sequence[str], seed: int, salt: int = 0) -> str:
    """Return SQL for a deterministic pseudo-random long derived from `key_columns`."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = ", ".join(
        f"{column}, {column} IS NULL" for column in map(quoted, key_columns)
    )
    return f"xxhash64({seed}L, {salt}, {hash_inputs})"


def assign_splits(
    df: DataFrame,
    key_columns: Sequence[str],
    weights: Mapping[str, int] = TRAIN_TEST,
    stratify_by: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`. Each split ends at its cumulative share of the total or per-stratum row count, rounded down.

    `key_columns` must be unique per row; use `number_duplicates` for duplicate rows. `df` is scanned several times.
    """
    cumulative_weights = list(accumulate(weights.values()))
    # A hash collision across a boundary would make the split sizes inexact, so retry with a different salt.
    for attempt in range(_MAX_HASH_ATTEMPTS):
        hashed_df = derive(df, {"_lot": seeded_hash(key_columns, seed, attempt)})
        with_boundaries = (
            _with_stratified_split_boundaries(
                hashed_df, stratify_by, cumulative_weights
            )
            if stratify_by
            else _with_split_boundaries(hashed_df, cumulative_weights)
        )
        if with_boundaries is not None:
            split = F.when(F.lit(False), "")
            for split_index, split_name in enumerate(weights):
                split = split.when(
                    F.col("_lot") <= F.col("_last_lots")[split_index], split_name
                )
            return with_boundaries.withColumn("split", split).drop("_lot", "_last_lots")
    raise InputError(
        f"Cannot split exactly: the columns {', '.join(key_columns)} do not tell all rows apart."
    )


def _with_split_boundaries(
    hashed_df: DataFrame, cumulative_weights: list[int]
) -> DataFrame | None:
    """Add `_last_lots`, the last hash value of each split. Return None if a boundary falls between equal hashes."""

    def get_end_ranks(count: int) -> list[int]:
        return [
            count * weight // cumulative_weights[-1] for weight in cumulative_weights
        ]

    def get_boundary_ranks(count: int) -> list[int]:
        return [
            rank
            for end in get_end_ranks(count)
            for rank in (end, end + 1)
            if 1 <= rank <= count
        ]

    hashes = values_at_ranks(
        hashed_df.selectExpr("0 AS group", "_lot AS value"), get_boundary_ranks
    ).get(0, RankedValues(0))
    if any(
        end and hashes.at[end] == hashes.at.get(end + 1)
        for end in get_end_ranks(hashes.count)
    ):
        return None
    upper_bounds = ", ".join(
        f"bigint({number(hashes.at.get(end))})" for end in get_end_ranks(hashes.count)
    )
    return derive(hashed_df, {"_last_lots": f"array({upper_bounds})"})


def _with_stratified_split_boundaries(
    hashed_df: DataFrame, stratify_by: str, cumulative_weights: list[int]
) -> DataFrame | None:
    """Like `_with_split_boundaries`, but per stratum. Boundaries stay in a DataFrame to support any number of strata.

    Hashes are counted in roughly sqrt(n) buckets, and only the buckets that contain a boundary are sorted.
    """
    bucket = f"shiftright(_lot, {63 - hashed_df.count().bit_length() // 2})"
    hashes = hashed_df.selectExpr(
        f"{quoted(stratify_by)} AS _stratum", "_lot", f"{bucket} AS bucket"
    )
    end_offsets = ", ".join(
        f"n_stratum * {weight} DIV {cumulative_weights[-1]} - n_before"
        for weight in cumulative_weights
    )
    count_exprs = {
        "n_before": "sum(count) OVER (PARTITION BY _stratum ORDER BY bucket) - count",
        "n_stratum": "sum(count) OVER (PARTITION BY _stratum)",
    }
    boundary_buckets = materialize(
        derive(hashes.groupBy("_stratum", "bucket").count(), count_exprs)
        .selectExpr(
            "_stratum",
            "bucket",
            "count",
            f"posexplode(array({end_offsets})) AS (part_no, place)",
        )
        .filter("place BETWEEN 1 AND count"),
        "borders",
    )
    estimated_size = (
        boundary_buckets.selectExpr(
            "sum(1 + coalesce(length(string(_stratum)), 0) DIV 32)"
        ).first()[0]
        or 0
    )
    maybe_broadcast = (
        F.broadcast if estimated_size <= MAX_BROADCAST_KEYS else lambda df: df
    )
    bucket_window = "OVER (PARTITION BY _stratum, part_no ORDER BY _lot)"
    upper_bounds = ", ".join(
        f"max(if(part_no = {split_index}, _lot, NULL))"
        for split_index in range(len(cumulative_weights))
    )
    boundaries = materialize(
        join_null_safe(
            hashes, maybe_broadcast(boundary_buckets), ["_stratum", "bucket"]
        )
        .selectExpr(
            "*",
            f"row_number() {bucket_window} = place AS is_last",
            f"lead(_lot) {bucket_window} <=> _lot AS tied",
        )
        .filter("is_last")
        .groupBy("_stratum")
        .agg(
            *aliased_columns(
                {"_last_lots": f"array({upper_bounds})", "tied": "bool_or(tied)"}
            )
        ),
        "borders",
    )
    if not boundaries.filter("tied").isEmpty():
        return None
    with_stratum = derive(hashed_df, {"_stratum": quoted(stratify_by)})
    return join_null_safe(
        with_stratum, maybe_broadcast(boundaries.drop("tied")), ["_stratum"], "left"
    ).drop("_stratum")


def sample_rows(
    df: DataFrame, key_columns: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return a deterministic uniform sample of `size` rows (or all, if fewer), numbered from 0 in `draw_no`."""
    hashed_df = df.withColumn("_lot", F.expr(seeded_hash(key_columns, seed)))
    # The smallest hashes almost surely fall within twice their expected range, so filter to it during the scan.
    fraction = (2 * size + 1000) / max(df.count(), 1)
    candidates = (
        hashed_df.filter(f"_lot < {int((fraction - 0.5) * 2**64)}")
        if fraction < 1
        else hashed_df
    )
    sampled_df = candidates.orderBy("_lot").limit(size)
    return sampled_df.selectExpr(
        "*", "row_number() OVER (ORDER BY _lot) - 1 AS draw_no"
    ).drop("_lot")
