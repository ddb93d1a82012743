"""Shared SQL expression helpers for identifiers, literals and arithmetic."""

MICROS_PER_SECOND = 1_000_000


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format an integer or float as a SQL literal without losing precision."""
    if value is None:
        return "NULL"
    return f"({value})" if isinstance(value, int) else f"double('{float(value)!r}')"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Replace null, NaN and infinity with `default`. Spark orders NaN above infinity, so one comparison suffices."""
    return f"if(abs(double({value})) < double('inf'), {value}, {default})"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({value} - pmod({value}, {divisor})) DIV {divisor})"


def clip_lower(value: str, lower_bound: str) -> str:
    """Clip a value to a lower bound. Unlike `greatest`, a null value stays null."""
    return f"if({value} < {lower_bound}, {lower_bound}, {value})"


def sum_or_zero(value: str) -> str:
    """Return a sum aggregate that yields 0 when there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def exact_square(value: str) -> str:
    """Square an integer as a decimal, so sums of squares are exact and order-independent."""
    return f"CAST({value} AS DECIMAL(19, 0)) * CAST({value} AS DECIMAL(19, 0))"


def exact_variance_numerator(count: str, total: str, sum_squares: str) -> str:
    """Compute n * (n - 1) times the sample variance from exact integer sums; null on overflow beyond 38 digits."""
    decimal_total = f"CAST({total} AS DECIMAL(38, 0))"
    return f"(try_multiply({count}, {sum_squares}) - try_multiply({decimal_total}, {decimal_total}))"


def stddev_from_sums(count: str, total: str, sum_squares: str) -> str:
    """Compute the sample standard deviation: null for fewer than two values, and exactly 0 if all are equal."""
    approx_numerator = f"greatest({count} * double({sum_squares}) - pow({total}, 2), 0)"
    numerator = f"coalesce(double({exact_variance_numerator(count, total, sum_squares)}), {approx_numerator})"
    return f"sqrt(try_divide({numerator}, double({count}) * (double({count}) - 1)))"


def micros_to_seconds(microseconds: str) -> str:
    return f"(({microseconds}) / {MICROS_PER_SECOND}D)"


def window_number(ts_us: str, window_seconds: int = 60) -> str:
    """Return the index of the tumbling window containing a timestamp, counted from the epoch."""
    return floor_div(ts_us, window_seconds * MICROS_PER_SECOND)
