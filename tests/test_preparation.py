"""Test data cleaning, feature scaling, dataset splitting and the run report."""

import math
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from wiresift.errors import InputError
from wiresift.frames import derive, local_frame
from wiresift.operators.cleaning import clean, fill_with_zero, fit_cleaner
from wiresift.operators.reports import build_run_report
from wiresift.operators.scaling import MIN_MAX, Z_SCORE, Scaler, fit_scaler
from wiresift.operators.splitting import TRAIN_VAL_TEST, assign_splits, sample_rows
from wiresift.sources.tables import read_table


def make_flows_df(spark, schema, *rows):
    """Build a DataFrame of valid flows with the given extra columns."""
    extra_df = local_frame(
        spark, [(i, *row) for i, row in enumerate(rows)], f"no int, {schema}"
    )
    required_columns = {
        "flow_start": "double(no)",
        "duration": "double(no)",
        "src_ip": "'a'",
        "dst_ip": "''",
    }
    return derive(extra_df, required_columns).drop("no")


def column(df, name):
    return [row[name] for row in df.collect()]


def test_imputed_medians_are_truncated_only_in_integer_columns(spark):
    rows = [
        (1.0, 1, -1, 2**62 + 1),
        (2.0, 2, -2, 2**62 + 4),
        (math.nan, None, None, None),
    ]
    cleaned_df = clean(
        make_flows_df(spark, "real double, whole int, negative int, id bigint", *rows)
    )
    assert cleaned_df.select("real", "whole", "negative", "id").collect()[2] == (
        1.5,
        1,
        -1,
        2**62 + 2,
    )


def test_drops_only_constant_numeric_columns_with_at_least_two_values(spark):
    schema = "same int, nothing double, lone double, text string"
    two_row_df = make_flows_df(
        spark, schema, (5, None, 1.0, "x"), (5, math.inf, None, "x")
    )
    assert fit_cleaner(two_row_df).dropped_columns == ["lone", "same"]
    assert (
        fit_cleaner(make_flows_df(spark, schema, (5, None, 1.0, "x"))).dropped_columns
        == []
    )


def test_columns_can_be_excluded_from_imputation_and_dropping(spark):
    flows = make_flows_df(spark, "port int, is_attack int", (80, 1), (None, 1))
    cleaned_df = fit_cleaner(
        flows, never_fill=["port"], never_drop=["is_attack"]
    ).transform(flows)
    assert_same_rows(cleaned_df.select("port", "is_attack"), [(80, 1), (None, 1)])


def test_missing_column_error_includes_name_and_alias(spark):
    with pytest.raises(InputError, match=r"duration \(dur\)"):
        fit_cleaner(make_flows_df(spark, "x int", (1,)).drop("duration"))


def test_fill_with_zero_skips_string_columns(spark):
    filled_df = fill_with_zero(
        local_frame(spark, [(None, math.inf, None)], "a int, b double, c string")
    )
    assert_same_rows(filled_df, [(0, 0.0, None)])


@pytest.mark.parametrize(
    ("method", "values", "expected"),
    [
        (MIN_MAX, [0.0, 10.0, 4.0, None, math.nan], [0.0, 1.0, 0.4, None, None]),
        (MIN_MAX, [7.0, 7.0, None], [0.0, 0.0, 0.0]),
        (MIN_MAX, [None, None], [None, None]),
        (Z_SCORE, [1.0, 2.0, 3.0], [-1.0, 0.0, 1.0]),
        (Z_SCORE, [0.1] * 7, [0.0] * 7),
        (Z_SCORE, [3.0], [0.0]),
    ],
)
def test_scaling(spark, method, values, expected):
    df = local_frame(spark, zip(values), "x double")
    assert column(fit_scaler(df, method).transform(df), "x") == expected


def test_saved_scaler_round_trips_and_does_not_clip(spark, tmp_path):
    scaler = fit_scaler(
        local_frame(
            spark,
            [(0, 1 / 3, 1), (10, math.pi, 2)],
            "x int, gone double, flow_start int",
        )
    )
    scaler.save(spark, str(tmp_path / "scaler"))
    loaded = Scaler.load(spark, str(tmp_path / "scaler"))
    assert loaded == scaler
    assert_same_rows(
        loaded.transform(
            local_frame(spark, [(15, 9, 9)], "x int, new int, flow_start int")
        ),
        [(1.5, 9, 9)],
    )


def test_rejects_unknown_scaling_method(spark):
    with pytest.raises(InputError, match="robust"):
        fit_scaler(spark.range(3), "robust")


@pytest.mark.parametrize(
    ("n_rows", "n_train"), [(0, 0), (1, 0), (5, 4), (11, 8), (100_003, 80_002)]
)
def test_train_split_size_is_exact(spark, n_rows, n_train):
    sizes = dict(
        assign_splits(spark.range(n_rows), ["id"]).groupBy("split").count().collect()
    )
    assert (sizes.get("train", 0), sizes.get("test", 0)) == (n_train, n_rows - n_train)


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(2000)
    assignments = set(assign_splits(df, ["id"]).collect())
    assert set(assign_splits(df.repartition(7), ["id"]).collect()) == assignments
    assert set(assign_splits(df, ["id"], seed=1).collect()) != assignments
    assert sum(
        split == "train" for row_id, split in assignments if row_id < 1000
    ) == pytest.approx(800, abs=35)


def test_each_stratum_is_split_independently(spark):
    labels = ["a"] * 21 + [None] * 7 + ["it's"]
    df = local_frame(spark, enumerate(labels), "id int, label string")
    sizes = Counter(
        (row.label, row.split)
        for row in assign_splits(df, ["id"], TRAIN_VAL_TEST, "label").collect()
    )
    sizes_per_label = [
        [sizes[label, split] for split in TRAIN_VAL_TEST]
        for label in ("a", None, "it's")
    ]
    assert sizes_per_label == [[14, 3, 4], [4, 1, 2], [0, 0, 1]]


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(InputError, match="apart"):
        assign_splits(local_frame(spark, [(1,)] * 10, "id int"), ["id"])


def test_sampling_is_deterministic_and_uniform(spark):
    df = spark.range(200_000)
    sample = sample_rows(df, ["id"], 500, seed=3).collect()
    assert sample == sample_rows(df.repartition(3), ["id"], 500, seed=3).collect()
    assert [row.draw_no for row in sample] == list(range(500))
    assert sum(row.id < 100_000 for row in sample) == pytest.approx(250, abs=40)


def test_report_rounds_half_to_even_and_breaks_ties_by_name(spark):
    dataset = local_frame(
        spark,
        [("DoS", 1), (None, 0), *[("Normal", 0)] * 30],
        "label string, is_attack int",
    )
    assert build_run_report(dataset, MIN_MAX).first() == (
        32,
        2,
        MIN_MAX,
        1,
        31,
        3.12,
        "Normal:30; DoS:1; NA:1",
    )
    assert build_run_report(spark.range(3), Z_SCORE).first() == (
        3,
        1,
        Z_SCORE,
        None,
        None,
        None,
        None,
    )


def test_stratified_split_is_exact_with_many_strata(spark):
    df = spark.range(12_000).selectExpr("id", "string(id % 600) AS label")
    sizes = (
        assign_splits(df, ["id"], TRAIN_VAL_TEST, "label")
        .groupBy("label", "split")
        .count()
    )
    assert_same_rows(
        sizes.groupBy("split", "count").count(),
        [("train", 14, 600), ("val", 3, 600), ("test", 3, 600)],
    )


def test_report_handles_high_cardinality_labels(spark):
    report = build_run_report(
        spark.range(100_002).selectExpr("string(greatest(id, 1)) AS label"), "min-max"
    ).first()
    assert (
        report.label_distribution.startswith("1:2; 10:1; ")
        and report.label_distribution.count(":") == 100_001
    )
