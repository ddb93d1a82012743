"""Per-host behaviour features: windowed activity, packet timing, service usage and baseline deviations."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import derive, join_null_safe, local_frame, aliased_columns
from wiresift.functions.baselines import (
    DEFAULT_Z_THRESHOLD,
    baseline_sums,
    baseline_outlier_columns,
)
from wiresift.functions.sql import (
    exact_square,
    stddev_from_sums,
    micros_to_seconds,
    sum_or_zero,
    window_number,
)
from wiresift.operators.flows import valid_flows
from wiresift.operators.lookups import join_group_values
from wiresift.operators.packets import packet_order
from wiresift.operators.slices import SLICE_COLUMN, SlicedGroups
from wiresift.operators.traffic import with_minute

# Length in seconds of the tumbling windows used to measure a source's behaviour.
DEFAULT_WINDOW = 60
# Seconds added to a source's mean gap, so that the coefficient of variation is defined when all gaps are zero.
_MEAN_GAP_EPSILON = "1e-6"


def request_rate(connections: str, first_start: str, last_start: str) -> str:
    """Build SQL for connections per second between a host's first and last connection, over at least one second."""
    return f"{connections} / greatest({last_start} - {first_start}, 1)"


def window_behaviour(
    packets: DataFrame, window_seconds: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the packet count, distinct destinations and TCP ports, and mean packet size per source and window.

    Null counts as a distinct destination or port. The mean is null if any packet length is null.
    """
    # Distinct counts on two columns triple the input rows, so pre-aggregate duplicates first.
    target_totals = packets.groupBy(
        "ip_src",
        *aliased_columns({"window_no": window_number("ts_us", window_seconds)}),
        "ip_dst",
        "tcp_dstport",
    ).agg(
        *aliased_columns(
            {
                "pkt_count": "count(1)",
                "n_lengths": "count(frame_len)",
                "byte_count": "sum(frame_len)",
            }
        )
    )
    return window_behaviour_from_totals(target_totals)


def window_behaviour_from_totals(target_totals: DataFrame) -> DataFrame:
    """Compute `window_behaviour` from pre-aggregated totals.

    The input holds `pkt_count`, `n_lengths` and `byte_count` per source, window, destination and port.
    """
    return target_totals.groupBy("ip_src", "window_no").agg(
        *aliased_columns(
            {
                "conn_count": "sum(pkt_count)",
                "unique_dst": "count(DISTINCT ip_dst) + max(int(ip_dst IS NULL))",
                "unique_ports": "count(DISTINCT tcp_dstport) + max(int(tcp_dstport IS NULL))",
                "mean_pkt_size": "if(sum(n_lengths) = sum(pkt_count), sum(byte_count) / sum(pkt_count), NULL)",
            }
        )
    )


def add_source_timing(
    packets: DataFrame,
    window_seconds: int | None = None,
    enrich: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Add `source_pos`, `iat` (seconds since the source's previous packet in any flow) and the source's `iat_cv`.

    If `window_seconds` is set, the same shuffle also adds the `window_behaviour` of the packet's source and window.
    `enrich` receives the packets and their row count, and adds columns before that shuffle. It is evaluated once,
    whereas `packets` is scanned several times.
    """
    sources = SlicedGroups.of(packets, ["ip_src"], packet_order(packets))
    n_packets, slice_stats = sources.n_rows, None
    sources = (
        sources if enrich is None else sources.through(lambda df: enrich(df, n_packets))
    ).dealt_in_turn()
    over_ordered = f"OVER ({sources.window()})"
    over_partition = f"OVER (PARTITION BY {', '.join(sources.partition_columns)})"
    with_timing = sources.derive(
        {
            "source_pos": f"bigint(row_number() {over_ordered})",
            "iat": f"ts_us - lag(ts_us) {over_ordered}",
        }
    )
    with_timing = with_timing.derive(
        {
            "iat_cv": _coefficient_of_variation(
                f"avg(iat) {over_partition}", f"stddev_samp(iat) {over_partition}"
            )
        }
    )
    if sources.heavy_rows is not None:
        corrections = {
            "source_pos": "source_pos + coalesce(_rows_before, 0)",
            "iat": "coalesce(iat, ts_us - _previous_us)",
            "iat_cv": "if(_rows_before IS NULL, iat_cv, _source_cv)",
        }
        slice_stats = _slice_timing(sources.heavy_rows)
        if window_seconds is not None:
            # The window metrics reuse these rows. There is only one per slice, so they are safe to collect.
            slice_stats = local_frame(
                packets.sparkSession, slice_stats.collect(), slice_stats.schema
            )
        with_timing = with_timing.with_carry(
            slice_stats.drop("ip_src", "_start_us")
        ).derive(corrections)
    with_timing = with_timing.derive({"iat": micros_to_seconds("iat")}).drop(
        "_rows_before", "_previous_us", "_source_cv"
    )
    return (
        with_timing
        if window_seconds is None
        else _with_window_behaviour(with_timing, slice_stats, window_seconds)
    ).result()


def _with_window_behaviour(
    sources: SlicedGroups, slice_stats: DataFrame | None, window_seconds: int
) -> SlicedGroups:
    """Compute window metrics within each slice, aggregating windows that span a slice boundary separately.

    There is at most one such window per boundary. They are found from `slice_stats`, the `_slice_timing` of the
    skewed sources.
    """
    window_no_expr = {"window_no": window_number("ts_us", window_seconds)}
    join_keys = ["ip_src", "window_no"]
    window_spec = f"PARTITION BY {', '.join(sources.partition_columns)}, window_no"
    distinct_cols = {"unique_dst": "ip_dst", "unique_ports": "tcp_dstport"}
    rank_exprs = {
        name: f"dense_rank() OVER ({window_spec} ORDER BY {column})"
        for name, column in distinct_cols.items()
    }
    n_packets, n_lengths, total_bytes = (
        f"{agg} OVER ({window_spec})"
        for agg in ("count(1)", "count(frame_len)", "sum(frame_len)")
    )
    metric_exprs = {
        "conn_count": n_packets,
        **{name: f"bigint(max({name}) OVER ({window_spec}))" for name in distinct_cols},
        "mean_pkt_size": f"if({n_lengths} = {n_packets}, {total_bytes} / {n_packets}, NULL)",
    }
    per_slice = sources.derive(window_no_expr).derive(rank_exprs).derive(metric_exprs)
    if sources.heavy_rows is None:
        return per_slice
    skewed_packets = derive(sources.heavy_rows, window_no_expr)
    start_window, previous_window = (
        window_number(ts_col, window_seconds)
        for ts_col in ("_start_us", "_previous_us")
    )
    mid_window_slices = slice_stats.filter(
        f"_rows_before > 0 AND {start_window} <=> {previous_window}"
    )
    boundary_windows = mid_window_slices.selectExpr(
        "ip_src", f"{start_window} AS window_no"
    )
    boundary_metrics = window_behaviour(
        join_null_safe(
            skewed_packets, F.broadcast(boundary_windows), join_keys, "left_semi"
        ),
        window_seconds,
    )
    metric_structs = boundary_metrics.selectExpr(
        *join_keys, f"struct({', '.join(metric_exprs)}) AS _whole"
    )
    joined = replace(
        per_slice,
        rows=join_null_safe(
            per_slice.rows, F.broadcast(metric_structs), join_keys, "left"
        ),
    )
    return joined.derive(
        {name: f"if(_whole IS NULL, {name}, _whole.{name})" for name in metric_exprs}
    ).drop("_whole")


def _coefficient_of_variation(mean_us: str, sd_us: str) -> str:
    return f"{micros_to_seconds(sd_us)} / ({micros_to_seconds(mean_us)} + {_MEAN_GAP_EPSILON})"


def _slice_timing(skewed_packets: DataFrame) -> DataFrame:
    """Return one row of timing statistics per slice of a skewed source.

    Each row holds the slice's start time, the preceding row count and timestamp, and the coefficient of variation of
    the source's gaps. Null timestamps sort first, so a slice that contains any has a null start time.
    """
    packet_gaps = skewed_packets.selectExpr(
        "ip_src",
        SLICE_COLUMN,
        "ts_us",
        f"ts_us - lag(ts_us) OVER (PARTITION BY {SLICE_COLUMN} ORDER BY ts_us) AS gap",
    )
    slice_aggs = {
        "n_rows": "count(1)",
        "n_times": "count(ts_us)",
        "first_us": "min(ts_us)",
        "last_us": "max(ts_us)",
        "squares": sum_or_zero(exact_square("gap")),
    }
    over_ordered = f"OVER (PARTITION BY ip_src ORDER BY {SLICE_COLUMN})"
    over_source = "OVER (PARTITION BY ip_src)"
    carry_exprs = {
        "_rows_before": f"sum(n_rows) {over_ordered} - n_rows",
        "_previous_us": f"lag(last_us) {over_ordered}",
    }
    gap_exprs = {
        "n_gaps": f"sum(n_times) {over_source} - 1",
        "gap_sum": f"max(last_us) {over_source} - min(first_us) {over_source}",
        "gap_squares": f"sum(squares + coalesce({exact_square('first_us - _previous_us')}, 0)) {over_source}",
    }
    cv_expr = _coefficient_of_variation(
        "try_divide(gap_sum, n_gaps)",
        stddev_from_sums("n_gaps", "gap_sum", "gap_squares"),
    )
    slice_stats = derive(
        derive(
            packet_gaps.groupBy(SLICE_COLUMN, "ip_src").agg(
                *aliased_columns(slice_aggs)
            ),
            carry_exprs,
        ),
        gap_exprs,
    )
    start_expr = "if(n_times = n_rows, first_us, NULL) AS _start_us"
    return slice_stats.selectExpr(
        SLICE_COLUMN, "ip_src", start_expr, *carry_exprs, f"{cv_expr} AS _source_cv"
    )


def summarize_hosts(flows: DataFrame) -> DataFrame:
    """Aggregate valid flows by source: connections, volume, duration, distinct peers and ports, and request rate."""
    additive_aggs = {
        "connections": "count(1)",
        "pkt_count": "sum(pkt_count)",
        "byte_count": "sum(byte_count)",
        "total_duration": "sum(duration)",
    }
    per_service = (
        valid_flows(flows)
        .groupBy("src_ip", "dst_ip", "dst_port")
        .agg(
            *aliased_columns(
                {
                    **additive_aggs,
                    "first_start": "min(flow_start)",
                    "last_start": "max(flow_start)",
                }
            )
        )
    )
    return per_service.groupBy("src_ip").agg(
        *aliased_columns(
            {
                **{name: sum_or_zero(name) for name in additive_aggs},
                "n_peers": "count(DISTINCT dst_ip)",
                "n_ports": "count(DISTINCT dst_port)",
                "request_rate": request_rate(
                    "sum(connections)", "min(first_start)", "max(last_start)"
                ),
            }
        )
    )


def service_usage(flows: DataFrame) -> DataFrame:
    """Aggregate valid flows by source and service (destination address and port).

    Returns the hit count, its share of the source's flows, the number of active minutes and the peak hits per minute.
    """
    valid_df = valid_flows(flows)
    group_keys = ["src_ip", "dst_ip", "dst_port"]
    usage = (
        valid_df.groupBy(
            *group_keys, *aliased_columns({"minute": "floor(flow_start / 60)"})
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                {
                    "hits": "sum(count)",
                    "active_minutes": "count(1)",
                    "peak_per_minute": "max(count)",
                }
            )
        )
    )
    with_totals = join_group_values(
        usage,
        valid_df.groupBy("src_ip").count(),
        ["src_ip"],
        "count",
        spread_by="dst_ip",
    )
    return with_totals.selectExpr(
        *group_keys,
        "hits",
        "hits / count AS share",
        "active_minutes",
        "peak_per_minute",
    )


def detect_baseline_deviations(
    packets: DataFrame, min_history: int = 10, z_threshold: int = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Return the minutes in which a source's packet count is an outlier relative to all its earlier active minutes."""
    minute_counts = (
        with_minute(packets.filter("ip_src IS NOT NULL AND ts_us IS NOT NULL"))
        .groupBy("ip_src", "window_no")
        .agg(*aliased_columns({"conn_count": "count(1)"}))
    )
    history_window = "PARTITION BY ip_src ORDER BY window_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_baseline = derive(
        minute_counts, baseline_sums("conn_count", history_window)
    ).filter(f"baseline_n >= {min_history}")
    return (
        derive(with_baseline, baseline_outlier_columns("conn_count", z_threshold))
        .filter("stands_out")
        .selectExpr(
            *minute_counts.columns,
            "baseline_n AS n_history",
            "baseline_mean",
            "baseline_sd",
        )
    )
