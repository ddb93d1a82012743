"""Z-score outlier detection for counts, using earlier counts as the baseline."""

from wiresift.functions.sql import (
    exact_variance_numerator,
    exact_square,
    stddev_from_sums,
)

# A count is an outlier when it is more than this many sample standard deviations above the baseline mean.
DEFAULT_Z_THRESHOLD = 3


def baseline_sums(value: str, window: str) -> dict[str, str]:
    """Return window expressions for the exact count, sum and sum of squares of an integer baseline."""
    return {
        "baseline_n": f"count({value}) OVER ({window})",
        "baseline_sum": f"sum({value}) OVER ({window})",
        "baseline_squares": f"sum({exact_square(value)}) OVER ({window})",
    }


def baseline_outlier_columns(
    value: str, z_threshold: int = DEFAULT_Z_THRESHOLD
) -> dict[str, str]:
    """Derive `baseline_mean`, `baseline_sd` and the `stands_out` outlier flag from the `baseline_sums` columns.

    The inequality is squared and cross-multiplied so it is evaluated in integer arithmetic, and a value exactly at
    the threshold is never flagged. Falls back to doubles only beyond 38 digits of precision.
    """
    sum_cols = ("baseline_n", "baseline_sum", "baseline_squares")
    mean = "try_divide(baseline_sum, baseline_n)"
    stddev = stddev_from_sums(*sum_cols)
    scaled_deviation = f"(CAST(baseline_n AS DECIMAL(12, 0)) * {value} - baseline_sum)"
    scaled_threshold = f"try_multiply({exact_variance_numerator(*sum_cols)}, {z_threshold**2} * baseline_n)"
    exact_test = f"try_multiply(try_multiply({scaled_deviation}, {scaled_deviation}), baseline_n - 1) > {scaled_threshold}"
    return {
        "baseline_mean": mean,
        "baseline_sd": stddev,
        "stands_out": f"coalesce({scaled_deviation} > 0 AND {exact_test}, {value} > {mean} + {z_threshold} * {stddev}, false)",
    }
