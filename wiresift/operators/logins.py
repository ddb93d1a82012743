"""User login profiles, brute-force indicators, and attribution of traffic to users."""

from pyspark.sql import DataFrame

from wiresift.frames import derive, aliased_columns
from wiresift.functions.sql import window_number
from wiresift.operators.intervals import join_as_of
from wiresift.storage import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def profile_users(attempts: DataFrame) -> DataFrame:
    """Return each user's login counts, first and last timestamps, source and host counts, and peak attempts per minute.

    `usual_source` is the IP with the most successes; ties go to the lowest. `max_failures_before_success` is the
    longest streak of failures from one IP followed by a success from that IP, a sign of a brute-forced password. Bots
    skew the data toward a few user names, so attempts are pre-aggregated by minute before any per-user step.
    """
    per_minute_df = materialize(_aggregate_by_minute(attempts), "login-minutes")
    user_aggs = {
        **{name: f"sum({name})" for name in ("n_successes", "n_failures")},
        "first_us": "min(first_us)",
        "last_us": "max(last_us)",
        "n_sources": "count(src_ip)",
        "usual_source": "min(if(n_successes > 0 AND src_ip IS NOT NULL, struct(-n_successes, src_ip), NULL)).src_ip",
        "max_failures_before_success": "coalesce(max(if(src_ip IS NULL, NULL, longest_run)), 0)",
    }
    hosts_by_user = per_minute_df.selectExpr(
        "user_name", "explode_outer(hosts) AS host"
    ).groupBy("user_name")
    attempt_counts_df = per_minute_df.groupBy("user_name", "minute").agg(
        *aliased_columns({"n": "sum(n_successes + n_failures)"})
    )
    return (
        _aggregate_by_source(per_minute_df)
        .groupBy("user_name")
        .agg(*aliased_columns(user_aggs))
        .join(
            hosts_by_user.agg(*aliased_columns({"n_hosts": "count(DISTINCT host)"})),
            "user_name",
        )
        .join(
            attempt_counts_df.groupBy("user_name").agg(
                *aliased_columns({"peak_attempts": "max(n)"})
            ),
            "user_name",
        )
        .select(
            "user_name",
            *list(user_aggs)[:5],
            "n_hosts",
            "peak_attempts",
            *list(user_aggs)[5:],
        )
    )


def login_periods(attempts: DataFrame, logouts: DataFrame) -> DataFrame:
    """Return successful logins that have a source IP, with the user's next logout from that host as `logout_us`."""
    # Reverse the time order so that the as-of join finds the next logout instead of the previous one.
    reversed_time = ["~ts_us", "~line_id"]
    logins_df = attempts.filter("succeeded AND src_ip IS NOT NULL")
    matched_df = join_as_of(
        logins_df,
        logouts,
        ["user_name", "host"],
        reversed_time,
        reversed_time,
        "logout",
    )
    return matched_df.selectExpr(
        "src_ip", "user_name", "line_id", "ts_us", "logout.ts_us AS logout_us"
    )


def attribute_traffic(
    connections: DataFrame, attempts: DataFrame, logouts: DataFrame
) -> DataFrame:
    """Add `user_name`, `login_line_id` and `login_us` from the login active on each connection's source IP at its start.

    A login is active from its timestamp (inclusive) until the user logs out of that host or another login occurs from
    the same IP. It is never reactivated, so only the IP's latest login can match. The columns are null if none is active.
    """
    logins_df = login_periods(attempts, logouts)
    max_line_id = f"{2**63 - 1}L"
    matched_df = join_as_of(
        connections,
        logins_df,
        ["src_ip"],
        ["start_us", max_line_id],
        ["ts_us", "line_id"],
        "login",
    )
    attributed_df = derive(
        matched_df, {"login": "if(login.logout_us <= start_us, NULL, login)"}
    )
    login_exprs = {
        "user_name": "login.user_name",
        "login_line_id": "login.line_id",
        "login_us": "login.ts_us",
    }
    return derive(attributed_df, login_exprs).drop("login")


def _aggregate_by_minute(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts by user, source IP and minute.

    Includes the failure counts before the first and last success, and the longest failure streak between two successes.
    """
    window_spec = "PARTITION BY user_name, src_ip, minute ORDER BY ts_us, line_id"
    failed_before = f"if(succeeded, count_if(NOT succeeded) OVER ({window_spec} {_PRECEDING_ROWS_FRAME}), NULL)"
    running_counts_df = derive(
        derive(attempts, {"minute": window_number("ts_us")}),
        {"failed_before": failed_before},
    )
    aggs = {
        "n_successes": "count_if(succeeded)",
        "n_failures": "count_if(NOT succeeded)",
        "first_us": "min(ts_us)",
        "last_us": "max(ts_us)",
        "hosts": "collect_set(host)",
        "before_first": "min(failed_before)",
        "before_last": "max(failed_before)",
        "inner_run": "max(run)",
    }
    runs_df = derive(
        running_counts_df,
        {
            "run": f"failed_before - max(failed_before) OVER ({window_spec} {_PRECEDING_ROWS_FRAME})"
        },
    )
    return runs_df.groupBy("user_name", "src_ip", "minute").agg(*aliased_columns(aggs))


def _aggregate_by_source(per_minute_df: DataFrame) -> DataFrame:
    """Roll up by user and source IP. `longest_run` is the longest failure streak before a success, across minutes."""
    window_spec = (
        f"PARTITION BY user_name, src_ip ORDER BY minute {_PRECEDING_ROWS_FRAME}"
    )
    running_counts_df = derive(
        per_minute_df,
        {"failed_earlier": f"coalesce(sum(n_failures) OVER ({window_spec}), 0)"},
    )
    leading_run = f"failed_earlier + before_first - coalesce(max(failed_earlier + before_last) OVER ({window_spec}), 0)"
    aggs = {
        **{name: f"sum({name})" for name in ("n_successes", "n_failures")},
        "first_us": "min(first_us)",
        "last_us": "max(last_us)",
        "longest_run": "max(greatest(leading_run, inner_run))",
    }
    return (
        derive(running_counts_df, {"leading_run": leading_run})
        .groupBy("user_name", "src_ip")
        .agg(*aliased_columns(aggs))
    )
