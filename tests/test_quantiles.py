"""Test exact quantiles and column statistics."""

import math
import random
import statistics
from fractions import Fraction

import numpy as np
import pytest

from wiresift.frames import local_frame
from wiresift.operators import quantiles
from wiresift.operators.statistics import describe

COLUMN_GENERATORS = {
    "long_tail": lambda rng: rng.lognormvariate(0, 9),
    "both_signs": lambda rng: rng.choice([0.0, -0.0, rng.uniform(-5, 5)]),
    "times": lambda rng: 1.7e9 + rng.random(),
    "few": lambda rng: float(rng.choice([1, 2])),
    "extreme": lambda rng: rng.choice(
        [1.7e308, -1.7e308, 5e-324, 1e-310 * rng.random()]
    ),
    "holes": lambda rng: rng.choice([None, math.nan, math.inf, rng.random()]),
}


@pytest.mark.parametrize("buckets", [4, 65_536])
@pytest.mark.parametrize("share", [Fraction(0), Fraction(1, 2), Fraction(9, 10)])
def test_exact_quantiles_match_sort_based_reference(spark, monkeypatch, buckets, share):
    monkeypatch.setattr(quantiles, "_MAX_BUCKETS_PER_RANGE", buckets)
    rng = random.Random(2)
    values = {
        name: [generate(rng) for _ in range(3000)]
        for name, generate in COLUMN_GENERATORS.items()
    } | {"empty": [None] * 3000}
    df = local_frame(
        spark, zip(*values.values()), ", ".join(f"{name} double" for name in values)
    )
    expected = {}
    for name in COLUMN_GENERATORS:
        sorted_values = sorted(
            Fraction(value)
            for value in values[name]
            if value is not None and math.isfinite(value)
        )
        index, weight = divmod((len(sorted_values) - 1) * share, 1)
        expected[name] = (
            sorted_values[index]
            + (sorted_values[index + 1] - sorted_values[index]) * weight
        )
    assert quantiles.exact_quantiles(df, list(values), share) == expected


def test_exact_quantiles_handle_bigints_beyond_double_precision(spark):
    df = local_frame(spark, [(2**62 + i,) for i in range(11)], "id bigint")
    assert quantiles.exact_quantiles(df, ["id"], Fraction(1, 2), "BIGINT") == {
        "id": 2**62 + 5
    }


def test_statistics_after_imputation_need_no_second_pass(spark):
    values = [1.0, 4.0, 10.0, None, math.nan]
    raw_stats = describe(
        local_frame(spark, zip(values), "`odd. name` double"), ["odd. name"]
    )["odd. name"]
    imputed_stats = raw_stats.filled_with(4.0)
    imputed_values = [1, 4, 10, 4, 4]
    assert raw_stats[:4] == (3, 2, 1.0, 10.0)
    assert (imputed_stats.mean, imputed_stats.sample_sd) == pytest.approx(
        (np.mean(imputed_values), statistics.stdev(imputed_values))
    )
