"""Parse numbers from exported text fields. Malformed or out-of-range values return null instead of raising."""

from wiresift.functions.network import ACK, FIN, PSH, RST, SYN
from wiresift.functions.sql import finite_or_default

_DECIMAL_PATTERN = r"r'^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z'"
_HEX_PATTERN = r"r'^ *(?:0[xX])?0*([0-9a-fA-F]{1,8}) *\z'"
_COMMON_FLAG_MASKS = (ACK, PSH | ACK, SYN, SYN | ACK, FIN | ACK, RST | ACK)


def _parse_scaled_integer(
    text: str, sql_type: str, shift: int = 0, round_down: bool = False
) -> str:
    """Parse a decimal string scaled by `10 ** shift`, truncating toward zero or flooring if `round_down` is set.

    Shifting the decimal point in the string is exact for any length and exponent, whereas a double or decimal would
    round. Few values reach this slow path, so it is wrapped in a lambda, which Spark excludes from codegen. Inlining
    it for a dozen columns would generate a method too large for the JVM to compile.
    """
    digits = r"regexp_replace(t, r'[eE].*|\D', '')"
    is_negative = "startswith(ltrim(t), '-')"
    n_integer_digits = r"length(regexp_extract(t, r'^[ +-]*(\d*)'))"
    exponent = "coalesce(try_cast(regexp_extract(t, '[eE](.*)') AS DOUBLE), 0)"
    # Cap the padding: 20 extra digits already overflow every integer type.
    point_pos = f"int(least(greatest({n_integer_digits} + {exponent} + {shift}, 0), length(t) + 20))"
    integer_part = f"try_cast(concat(if({is_negative}, '-0', '0'), rpad({digits}, {point_pos}, '0')) AS {sql_type})"
    if round_down:
        integer_part = f"try_subtract({integer_part}, int({is_negative} AND substr({digits}, {point_pos} + 1) RLIKE '[1-9]'))"
    return f"transform(array({text}), t -> if(t RLIKE {_DECIMAL_PATTERN}, {integer_part}, NULL))[0]"


def parse_double(text: str) -> str:
    """Parse a decimal string with optional sign, fraction and exponent."""
    return f"if({text} RLIKE {_DECIMAL_PATTERN}, {finite_or_default(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_integer(text: str, sql_type: str = "INT") -> str:
    """Parse a decimal string, truncating toward zero: `80.0` is 80 and `1e2` is 100."""
    return rf"""CASE WHEN {text} RLIKE r'^\d+\z' THEN try_cast({text} AS {sql_type})
                     WHEN {text} IS NOT NULL THEN {_parse_scaled_integer(text, sql_type)} END"""


def parse_long(text: str) -> str:
    return parse_integer(text, "BIGINT")


def parse_hex(text: str) -> str:
    """Parse an unsigned hex string with an optional `0x` prefix: both `0x0012` and `12` are 18."""
    return f"try_cast(conv(regexp_extract({text}, {_HEX_PATTERN}), 16, 10) AS INT)"


def parse_tcp_flags(text: str) -> str:
    """Parse TCP flags like `parse_hex`, with a fast path that skips the regex for the most common masks."""
    common_cases = " ".join(
        f"WHEN '{mask:#06x}' THEN {mask}" for mask in _COMMON_FLAG_MASKS
    )
    return f"CASE {text} {common_cases} ELSE {parse_hex(text)} END"


def parse_port(text: str) -> str:
    """Parse a port in decimal or `0x`-prefixed hex, the format flow exporters use for ICMP codes."""
    return f"if({text} RLIKE '^ *0[xX]', {parse_hex(text)}, {parse_integer(text)})"


def parse_epoch_micros(text: str) -> str:
    """Parse epoch seconds into exact microseconds, rounding down."""
    return rf"""CASE WHEN {text} RLIKE r'^\d+\.\d{{6,}}\z'
                     THEN try_cast(replace(left({text}, instr({text}, '.') + 6), '.') AS BIGINT)
                     ELSE {_parse_scaled_integer(text, "BIGINT", shift=6, round_down=True)} END"""
