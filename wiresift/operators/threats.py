"""Rule-based detection of port scans, DDoS attacks and suspicious sessions, and merging of alerts into episodes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import conform_to_schema, derive, aliased_columns
from wiresift.functions.attacks import SCAN_MAX_PACKETS
from wiresift.functions.sql import window_number
from wiresift.operators.packets import HAS_ADDRESSES, IS_USABLE_PACKET
from wiresift.operators.session_features import valid_sessions
from wiresift.operators.traffic import (
    VOLUME_AGGREGATES,
    find_spikes_in_volumes,
    with_minute,
)
from wiresift.storage import materialize

# Per-minute detection thresholds for port scans, host sweeps and DDoS attacks.
SCAN_MIN_PORTS = 20
SWEEP_MIN_HOSTS = 20
DDOS_MIN_SOURCES = 10
DDOS_MIN_PACKETS = 100

# A single-packet session has a very high rate, so only flag floods with too many packets to be a scan probe.
SUSTAINED_FLOOD = f"(flood_indicator = 1 AND pkt_count > {SCAN_MAX_PACKETS})"
SESSION_RULES = {
    "exfil": "exfil_indicator = 1",
    "flood": SUSTAINED_FLOOD,
    "scan": "scan_indicator = 1",
}
VIOLATES_ANY_RULE = f"({' OR '.join(SESSION_RULES.values())})"

ALERT_KEY = ("window_no", "threat", "src_ip", "dst_ip")
ALERT_SCHEMA = (
    "threat string, window_no bigint, src_ip string, dst_ip string, measure bigint"
)

_SUMMED_VOLUME = {name: f"sum({name})" for name in VOLUME_AGGREGATES}
_PAIR_MINUTE_KEY = ("ip_src", "ip_dst", "window_no")


def _to_volume_rows(packets: DataFrame) -> DataFrame:
    """Drop packets with a null timestamp and add `window_no`, `pkt_count` and `byte_count`."""
    volume_exprs = {"pkt_count": "1L", "byte_count": "bigint(coalesce(frame_len, 0))"}
    return derive(with_minute(packets.filter("ts_us IS NOT NULL")), volume_exprs)


def _aggregate_pair_minutes(volume_rows: DataFrame) -> DataFrame:
    """Aggregate the volume, distinct port count and port range per source, destination and minute."""
    port_aggregates = {
        "n_ports": "count(dst_port)",
        "min_port": "min(dst_port)",
        "max_port": "max(dst_port)",
    }
    per_port = volume_rows.groupBy(*_PAIR_MINUTE_KEY, "dst_port").agg(
        *aliased_columns(_SUMMED_VOLUME)
    )
    return per_port.groupBy(*_PAIR_MINUTE_KEY).agg(
        *aliased_columns(port_aggregates | _SUMMED_VOLUME)
    )


def detect_port_scans(packets: DataFrame, min_ports: int = SCAN_MIN_PORTS) -> DataFrame:
    """Find sources that contact at least `min_ports` distinct ports on one host within a minute."""
    probes = _to_volume_rows(packets).filter("dst_port IS NOT NULL")
    return _filter_port_scans(_aggregate_pair_minutes(probes), min_ports).drop(
        "byte_count"
    )


def _filter_port_scans(pairs: DataFrame, min_ports: int) -> DataFrame:
    return pairs.filter(f"{HAS_ADDRESSES} AND n_ports >= {min_ports}")


def detect_sweeps(packets: DataFrame, min_hosts: int = SWEEP_MIN_HOSTS) -> DataFrame:
    """Find sources that ping, or probe the same service on, at least `min_hosts` hosts within a minute."""
    return (
        with_minute(packets.filter(IS_USABLE_PACKET))
        .groupBy("ip_src", "ip_proto", "dst_port", "window_no")
        .agg(
            *aliased_columns(
                {"n_hosts": "count(DISTINCT ip_dst)", "pkt_count": "count(1)"}
            )
        )
        .filter(f"n_hosts >= {min_hosts}")
    )


def detect_ddos(
    packets: DataFrame,
    min_sources: int = DDOS_MIN_SOURCES,
    min_packets: int = DDOS_MIN_PACKETS,
) -> DataFrame:
    """Find hosts that receive at least `min_packets` packets from at least `min_sources` sources within a minute."""
    return _detect_ddos_from_pairs(
        _to_volume_rows(packets)
        .groupBy(*_PAIR_MINUTE_KEY)
        .agg(*aliased_columns(_SUMMED_VOLUME)),
        min_sources,
        min_packets,
    )


def _detect_ddos_from_pairs(
    pairs: DataFrame, min_sources: int, min_packets: int
) -> DataFrame:
    """Find DDoS targets. `pairs` is unique per source, destination and minute, so counting rows counts sources."""
    return (
        pairs.filter(HAS_ADDRESSES)
        .groupBy("ip_dst", "window_no")
        .agg(*aliased_columns({"n_sources": "count(1)", **_SUMMED_VOLUME}))
        .filter(f"n_sources >= {min_sources} AND pkt_count >= {min_packets}")
    )


def flag_sessions(sessions: DataFrame) -> DataFrame:
    """Filter `valid_sessions` output to sessions that violate a rule, and list the violated rules in `reasons`."""
    reasons = ", ".join(
        f"if({rule}, array('{reason}'), array())"
        for reason, rule in SESSION_RULES.items()
    )
    return derive(sessions.filter(VIOLATES_ANY_RULE), {"reasons": f"concat({reasons})"})


def build_watch_list(sessions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` sources by number of flagged sessions, given `valid_sessions` output."""
    counts = {
        "n_flagged": f"count_if({VIOLATES_ANY_RULE})",
        **{
            f"n_{reason}": f"count_if({SESSION_RULES[reason]})"
            for reason in ("scan", "flood", "exfil")
        },
        "n_targets": f"count(DISTINCT if({VIOLATES_ANY_RULE}, dst_ip, NULL))",
        "n_sessions": "count(1)",
    }
    return (
        sessions.groupBy("src_ip")
        .agg(*aliased_columns(counts))
        .filter("n_flagged > 0")
        .orderBy(F.desc("n_flagged"), "src_ip")
        .limit(top_n)
        .selectExpr(
            "row_number() OVER (ORDER BY n_flagged DESC, src_ip) AS rank_no", "*"
        )
    )


def collect_alerts(packets: DataFrame) -> DataFrame:
    """Return alerts for all four threat types: one row per type, minute and addresses, with its magnitude in `measure`.

    Packets are scanned twice: for a materialized rollup shared by scan, DDoS and spike detection, and for sessions.
    """
    pairs = materialize(
        _aggregate_pair_minutes(_to_volume_rows(packets)).drop("min_port", "max_port"),
        "contacts",
    )
    scan_alerts = _filter_port_scans(pairs, SCAN_MIN_PORTS).selectExpr(
        "'port_scan' AS threat",
        "window_no",
        "ip_src AS src_ip",
        "ip_dst AS dst_ip",
        "n_ports AS measure",
    )
    ddos_alerts = _detect_ddos_from_pairs(
        pairs, DDOS_MIN_SOURCES, DDOS_MIN_PACKETS
    ).selectExpr(
        "'ddos' AS threat", "window_no", "ip_dst AS dst_ip", "n_sources AS measure"
    )
    spike_alerts = find_spikes_in_volumes(
        pairs.groupBy("window_no").agg(*aliased_columns(_SUMMED_VOLUME))
    ).selectExpr("'spike' AS threat", "window_no", "byte_count AS measure")
    connection_alerts = (
        flag_sessions(valid_sessions(packets, with_ids=False))
        .groupBy(
            *aliased_columns({"window_no": window_number("start_us")}),
            "src_ip",
            "dst_ip",
        )
        .agg(*aliased_columns({"threat": "'connection'", "measure": "count(1)"}))
    )
    return reduce(
        DataFrame.union,
        (
            conform_to_schema(df, ALERT_SCHEMA)
            for df in (scan_alerts, ddos_alerts, spike_alerts, connection_alerts)
        ),
    )


def merge_episodes(alerts: DataFrame) -> DataFrame:
    """Merge consecutive minutes with the same alert into one row per episode, with its length and earliest peak."""
    group_keys = ["threat", "src_ip", "dst_ip"]
    # Gaps and islands: the minute minus the row number is constant within a run of consecutive minutes.
    run_id = f"window_no - row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY window_no)"
    aggregates = {
        "first_window": "min(window_no)",
        "last_window": "max(window_no)",
        "n_minutes": "count(1)",
        "peak_measure": "max(measure)",
        "peak_window": "min_by(window_no, struct(-measure, window_no))",
    }
    return (
        derive(alerts, {"run": run_id})
        .groupBy(*group_keys, "run")
        .agg(*aliased_columns(aggregates))
        .drop("run")
    )
