"""Parse RFC 5424 syslog lines with Spark's string functions."""

from pyspark.sql import DataFrame

from wiresift.frames import derive, aliased_columns

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"
# Matches priority (up to 191), version, timestamp, host, app, process ID and message ID, with no structured data.
_HEADER_PATTERN = rf"r'^<(?:0?\d?\d|1[0-8]\d|19[01])>1 {_TIMESTAMP_PATTERN} [^ ]+ [^ ]+ [^ ]+ [^ ]+ - '"
_N_HEADER_FIELDS = 7
# Items are delimited by unquoted spaces. An unclosed quote extends to the end of the message.
_KEY_VALUE_PATTERN = """r'(?:[^ "]++|"[^"]*+"?)++'"""

# Maps each output column to its key in the log message.
_TEXT_KEYS = {
    "action": "action",
    "user_name": "user",
    "src_ip": "src",
    "dst_ip": "dst",
    "proto": "proto",
}
_NUMERIC_KEYS = {
    "src_port": "sport",
    "dst_port": "dport",
    "duration_ms": "duration_ms",
    "pkt_count": "pkts",
    "byte_count": "bytes",
}

IS_FIREWALL_EVENT = "app = 'firewall'"
IS_USER_ACTION = "app = 'auth' AND user_name IS NOT NULL"


def parse_system_log(lines: DataFrame) -> DataFrame:
    """Parse each valid `line` into one event per `line_id`, with `ts_us`, `host`, `app` and its `key=value` fields.

    If a key repeats, its first value is used. Missing or empty values become null, as do numeric values that are not
    1 to 12 digits. Malformed lines are skipped.
    """
    words_expr = rf"split(trim(TRAILING '\r\n' FROM line), ' ', {_N_HEADER_FIELDS + 1})"
    items_expr = f"""transform(regexp_extract_all(words[{_N_HEADER_FIELDS}], {_KEY_VALUE_PATTERN}, 0), item -> replace(item, '"'))"""
    raw_value_exprs = {
        name: f"substr(get(filter(items, item -> startswith(item, '{key}=')), 0), {len(key) + 2})"
        for name, key in (_TEXT_KEYS | _NUMERIC_KEYS).items()
    }
    parse_exprs = {name: f"nullif({name}, '')" for name in _TEXT_KEYS} | {
        "proto": "lower(nullif(proto, ''))"
    }
    parse_exprs |= {
        name: rf"if({name} RLIKE r'^\d{{1,12}}\z', try_cast({name} AS BIGINT), NULL)"
        for name in _NUMERIC_KEYS
    }
    events = (
        lines.filter(f"line RLIKE {_HEADER_PATTERN}")
        .selectExpr("line_id", f"explode(array({words_expr})) AS words")
        .selectExpr(
            "*",
            "unix_micros(try_cast(words[1] AS TIMESTAMP)) AS ts_us",
            f"{items_expr} AS items",
        )
        .filter("ts_us IS NOT NULL")
        .select(
            "line_id",
            "ts_us",
            *aliased_columns(
                {"host": "words[2]", "app": "words[3]", **raw_value_exprs}
            ),
        )
    )
    return derive(events, parse_exprs).distinct()


def extract_firewall_traffic(events: DataFrame) -> DataFrame:
    """Return allowed and denied firewall traffic. Flows are logged on completion, so the start is end minus duration."""
    return derive(
        events.filter(IS_FIREWALL_EVENT),
        {"start_us": "ts_us - 1000 * duration_ms", "end_us": "ts_us"},
    )


def extract_login_attempts(events: DataFrame) -> DataFrame:
    """Return the authentication service's login attempts that have a user name, with a `succeeded` flag."""
    return events.filter(
        f"{IS_USER_ACTION} AND action IN ('login_ok', 'login_failed')"
    ).selectExpr(
        "user_name",
        "src_ip",
        "host",
        "ts_us",
        "line_id",
        "action = 'login_ok' AS succeeded",
    )


def extract_logouts(events: DataFrame) -> DataFrame:
    return events.filter(f"{IS_USER_ACTION} AND action = 'logout'").select(
        "user_name", "host", "ts_us", "line_id"
    )
