"""Group related attack episodes into incidents, and correlate episodes with evidence from other sources."""

from pyspark.sql import DataFrame

from wiresift.frames import derive, aliased_columns
from wiresift.functions.sql import window_number
from wiresift.operators.graphs import connected_components
from wiresift.operators.intervals import total_overlapping, with_run_start
from wiresift.operators.lookups import join_group_values, semi_join_keys
from wiresift.operators.slices import SlicedGroups
from wiresift.storage import materialize

# Two episodes of a host are linked if one starts at most this many minutes after the other ends.
LINK_GAP_MINUTES = 1
# Evidence counts from this many minutes before an episode to this many after, to allow for clock skew and late reports.
EVIDENCE_MARGIN_MINUTES = 2

_EPISODE_KEY = ("threat", "src_ip", "dst_ip", "first_window")
_EXPLODE_HOSTS = "explode(array_distinct(array_compact(array(src_ip, dst_ip)))) AS host"
# If one address is null, the other is paired with itself.
_UNORDERED_IP_PAIR = {
    "low_ip": "least(src_ip, dst_ip)",
    "high_ip": "greatest(src_ip, dst_ip)",
}
_EVIDENCE_MEASURES = {
    "n_netflow": "bigint(origin = 'netflow')",
    "netflow_bytes": "if(origin = 'netflow', byte_count, 0)",
    "n_syslog": "bigint(origin = 'syslog')",
    "syslog_bytes": "if(origin = 'syslog', byte_count, 0)",
    "n_failed_logins": "bigint(origin = 'login')",
}


def group_incidents(
    episodes: DataFrame, link_gap_minutes: int = LINK_GAP_MINUTES
) -> DataFrame:
    """Return each episode with the number, size and time range of its incident, a connected component of episodes.

    Two episodes are linked if they share an address, as source or destination, and overlap or are adjacent in time,
    regardless of threat. Incidents are numbered from 1 in order of their earliest episode, with ties broken by threat
    and addresses, nulls first.
    """
    materialized = materialize(
        episodes.select(*_EPISODE_KEY, "last_window"), "episodes"
    )
    ordered = SlicedGroups.of(
        materialized, [], ["first_window", "threat", "src_ip", "dst_ip"]
    )
    assigned = _with_first_episode(
        materialize(ordered.with_position("episode_no").result(), "episodes"),
        link_gap_minutes,
    )
    incident_aggs = {
        "n_episodes": "count(1)",
        "n_threats": "count(DISTINCT threat)",
        "incident_first_window": "min(first_window)",
        "incident_last_window": "max(last_window)",
    }
    host_counts = (
        assigned.selectExpr("opener", _EXPLODE_HOSTS)
        .groupBy("opener")
        .agg(*aliased_columns({"n_hosts": "count(DISTINCT host)"}))
    )
    incident_stats = (
        assigned.groupBy("opener")
        .agg(*aliased_columns(incident_aggs))
        .join(host_counts, "opener", "left")
        .fillna(0, "n_hosts")
    )
    incidents = (
        SlicedGroups.of(materialize(incident_stats, "incidents"), [], ["opener"])
        .with_position("incident_no")
        .result()
    )
    enriched = join_group_values(
        assigned, incidents, ["opener"], "n_episodes", spread_by="episode_no"
    )
    return enriched.select(
        *_EPISODE_KEY, "incident_no", "n_episodes", "n_hosts", *list(incident_aggs)[1:]
    )


def _with_first_episode(episodes: DataFrame, link_gap_minutes: int) -> DataFrame:
    """Add `opener`, the lowest `episode_no` in each episode's incident.

    A flood victim has too many concurrent episodes to enumerate their pairwise links. Instead, each host's episodes
    are merged into contiguous intervals (`spell`), and each episode becomes one edge between its two hosts' intervals.
    """
    host_episodes = episodes.selectExpr(
        "episode_no", "first_window", "last_window", _EXPLODE_HOSTS
    )
    start_aggs = {
        "last_window": "max(last_window)",
        "earliest": "min(episode_no)",
        "n_starting": "count(1)",
    }
    host_starts = host_episodes.groupBy("host", "first_window").agg(
        *aliased_columns(start_aggs)
    )
    intervals = with_run_start(
        host_starts, ["host"], "first_window", "last_window", link_gap_minutes
    ).selectExpr(
        "host",
        "first_window",
        "n_starting",
        "min(earliest) OVER (PARTITION BY host, run_start) AS spell",
    )
    episode_intervals = join_group_values(
        host_episodes,
        intervals,
        ["host", "first_window"],
        "n_starting",
        spread_by="episode_no",
    )
    endpoint_aggs = {"left": "min(spell)", "right": "max(spell)"}
    edges = materialize(
        episode_intervals.groupBy("episode_no").agg(*aliased_columns(endpoint_aggs)),
        "links",
    )
    roots = connected_components(edges.select(*endpoint_aggs)).withColumnRenamed(
        "node", "left"
    )
    joined = episodes.join(edges.join(roots, "left", "left"), "episode_no", "left")
    return materialize(
        joined.selectExpr(
            *episodes.columns, "coalesce(root, `left`, episode_no) AS opener"
        ),
        "placed",
    )


def corroborate_episodes(
    episodes: DataFrame,
    connections: DataFrame,
    login_attempts: DataFrame,
    margin_minutes: int = EVIDENCE_MARGIN_MINUTES,
) -> DataFrame:
    """Aggregate the router and firewall connections and failed logins within `margin_minutes` of each episode.

    A connection counts, with all its bytes, if it overlaps that time range and its endpoints include every address of
    the episode. A failed login counts if it came from any of those addresses. Episodes with no address are omitted.
    """
    padded_range = {
        "first": f"first_window - {margin_minutes}",
        "last": f"last_window + {margin_minutes}",
    }
    attacks = episodes.select(
        *_EPISODE_KEY,
        "last_window",
        *aliased_columns(_UNORDERED_IP_PAIR | padded_range),
    ).filter("low_ip IS NOT NULL")
    attacks = materialize(attacks, "episodes")

    minute_range = {"first": window_number("start_us"), "last": window_number("end_us")}
    traffic = connections.select(
        *aliased_columns(_UNORDERED_IP_PAIR | minute_range | _EVIDENCE_MEASURES)
    )
    traffic = _explode_subjects(
        traffic,
        "(low_ip, high_ip, false)",
        "(low_ip, low_ip, false)",
        "(high_ip, high_ip, false)",
    )
    connection_exprs = {
        "origin": "'login'",
        "dst_ip": "src_ip",
        "start_us": "ts_us",
        "end_us": "ts_us",
        "byte_count": "0L",
    }
    failed_logins = derive(
        login_attempts.filter("NOT succeeded"), connection_exprs
    ).select(*aliased_columns(_UNORDERED_IP_PAIR | minute_range | _EVIDENCE_MEASURES))
    failed_logins = _explode_subjects(failed_logins, "(low_ip, low_ip, true)")
    evidence = traffic.union(failed_logins)

    # Look up connections by the episode's address pair, and logins by each of its addresses that has a failed login.
    failed_login_keys = materialize(failed_logins.select("subject").distinct(), "hosts")
    login_lookups = _explode_subjects(
        attacks, "(low_ip, low_ip, true)", "(high_ip, high_ip, true)"
    )
    login_lookups = semi_join_keys(
        login_lookups, failed_login_keys, failed_login_keys.count()
    )
    lookups = _explode_subjects(attacks, "(low_ip, high_ip, false)").unionByName(
        login_lookups
    )

    # A flood victim's many episodes share a few lookup keys, so deduplicate them before the interval aggregation.
    lookup_keys = ["subject", "first", "last"]
    distinct_lookups = materialize(
        lookups.groupBy(*lookup_keys).agg(*aliased_columns({"n_asking": "count(1)"})),
        "questions",
    )
    matched_evidence = semi_join_keys(
        evidence,
        distinct_lookups.select("subject").distinct(),
        distinct_lookups.count(),
    )
    lookup_totals = total_overlapping(
        distinct_lookups, matched_evidence, ["subject"], list(_EVIDENCE_MEASURES)
    )
    salted_lookups = derive(lookups, {"_hosts": "hash(src_ip, dst_ip)"})
    totals = join_group_values(
        salted_lookups, lookup_totals, lookup_keys, "n_asking", spread_by="_hosts"
    )
    return totals.groupBy(*_EPISODE_KEY, "last_window").agg(
        *aliased_columns({name: f"sum({name})" for name in _EVIDENCE_MEASURES})
    )


def _explode_subjects(rows: DataFrame, *subjects: str) -> DataFrame:
    """Explode each row into one row per distinct `subject`, a join key made of two addresses and a login flag."""
    struct_exprs = ", ".join(
        f"CAST({subject} AS struct<low: string, high: string, logins: boolean>)"
        for subject in subjects
    )
    return rows.selectExpr(
        "* EXCEPT (low_ip, high_ip)",
        f"explode(array_distinct(array({struct_exprs}))) AS subject",
    )
