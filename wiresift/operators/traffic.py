"""Aggregate traffic analysis: volume time series, spike detection and attribution, and dashboard summaries."""

from pyspark.sql import DataFrame

from wiresift.frames import derive, aliased_columns
from wiresift.functions import network
from wiresift.functions.baselines import (
    DEFAULT_Z_THRESHOLD,
    baseline_sums,
    baseline_outlier_columns,
)
from wiresift.functions.sql import floor_div, sum_or_zero, window_number
from wiresift.operators.flows import valid_flows
from wiresift.operators.lookups import semi_join_keys
from wiresift.operators.packets import packet_order
from wiresift.operators.slices import SlicedGroups
from wiresift.storage import materialize

# Length in minutes of the baseline window for spike detection.
DEFAULT_LOOKBACK = 30

VOLUME_AGGREGATES = {"pkt_count": "count(1)", "byte_count": sum_or_zero("frame_len")}

# A time series is generated and scanned in blocks of this many minutes, so that no single task holds all of it.
_BLOCK_MINUTES = 10_080
_BYTES_PER_KB = 1024


def with_minute(packets: DataFrame) -> DataFrame:
    """Add `window_no`, the packet's timestamp in whole minutes since the epoch."""
    return derive(packets, {"window_no": window_number("ts_us")})


def minute_volumes(packets: DataFrame, count_sources: bool = False) -> DataFrame:
    """Count packets and bytes for each minute with traffic. Supports streaming input unless `count_sources` is set."""
    aggregates = (
        {**VOLUME_AGGREGATES, "n_sources": "count(DISTINCT ip_src)"}
        if count_sources
        else VOLUME_AGGREGATES
    )
    return (
        with_minute(packets.filter("ts_us IS NOT NULL"))
        .groupBy("window_no")
        .agg(*aliased_columns(aggregates))
    )


def fill_quiet_minutes(volumes: DataFrame) -> DataFrame:
    """Add a zero-filled row for every missing minute between the first and the last. Reads `volumes` twice."""
    minutes = (
        volumes.selectExpr(
            "min(window_no) AS first_minute", "max(window_no) AS last_minute"
        )
        .selectExpr(
            f"explode(sequence(first_minute, last_minute, {_BLOCK_MINUTES})) AS block",
            "last_minute",
        )
        .repartition(volumes.sparkSession.sparkContext.defaultParallelism, "block")
        .selectExpr(
            f"explode(sequence(block, least(block + {_BLOCK_MINUTES - 1}, last_minute))) AS window_no"
        )
    )
    return minutes.join(volumes, "window_no", "left").fillna(0)


def volume_series(packets: DataFrame) -> DataFrame:
    """Return a gap-filled time series of packet, byte and distinct source counts per minute."""
    return fill_quiet_minutes(
        materialize(minute_volumes(packets, count_sources=True), "minutes")
    )


def mark_spikes(
    series: DataFrame,
    lookback: int = DEFAULT_LOOKBACK,
    z_threshold: int = DEFAULT_Z_THRESHOLD,
) -> DataFrame:
    """Add `baseline_mean`, `baseline_sd` and `is_spike` to a gap-filled time series.

    A minute is a spike if its byte count is an outlier relative to the preceding `lookback` minutes. The last minutes
    of each block are replicated into the next block to provide its initial baseline.
    """
    block_minutes = max(_BLOCK_MINUTES, lookback)
    own_block, last_block = (
        floor_div(minute, block_minutes)
        for minute in ("window_no", f"window_no + {lookback}")
    )
    baseline_window = f"PARTITION BY block ORDER BY window_no ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    blocks = series.selectExpr(
        "*", f"explode(sequence({own_block}, {last_block})) AS block"
    )
    with_sums = derive(blocks, baseline_sums("byte_count", baseline_window)).filter(
        f"block = {own_block}"
    )
    return derive(
        with_sums, baseline_outlier_columns("byte_count", z_threshold)
    ).selectExpr(
        *series.columns,
        "baseline_mean",
        "baseline_sd",
        f"int(baseline_n = {lookback} AND stands_out) AS is_spike",
    )


def find_spikes(
    packets: DataFrame,
    lookback: int = DEFAULT_LOOKBACK,
    z_threshold: int = DEFAULT_Z_THRESHOLD,
) -> DataFrame:
    """Return the spike minutes with their byte counts and baselines."""
    return find_spikes_in_volumes(
        materialize(minute_volumes(packets), "minutes"), lookback, z_threshold
    )


def find_spikes_in_volumes(
    volumes: DataFrame,
    lookback: int = DEFAULT_LOOKBACK,
    z_threshold: int = DEFAULT_Z_THRESHOLD,
) -> DataFrame:
    """Like `find_spikes`, but for precomputed `minute_volumes`, which should be cheap to re-read."""
    marked_series = mark_spikes(fill_quiet_minutes(volumes), lookback, z_threshold)
    return marked_series.filter("is_spike = 1").select(
        "window_no", "byte_count", "baseline_mean", "baseline_sd"
    )


def explain_spikes(packets: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` host pairs by bytes for each spike, with their share of that minute's bytes."""
    spikes = materialize(
        find_spikes(packets).selectExpr("window_no", "byte_count AS minute_bytes"),
        "spikes",
    )
    ip_packets = with_minute(
        packets.filter("ip_src IS NOT NULL AND ip_dst IS NOT NULL")
    )
    rank = "row_number() OVER (PARTITION BY window_no ORDER BY byte_count DESC, ip_src, ip_dst)"
    return (
        semi_join_keys(ip_packets, spikes.select("window_no"), spikes.count())
        .groupBy("window_no", "ip_src", "ip_dst")
        .agg(*aliased_columns(VOLUME_AGGREGATES))
        .selectExpr(
            "window_no", f"{rank} AS rank_no", "ip_src", "ip_dst", *VOLUME_AGGREGATES
        )
        .filter(f"rank_no <= {top_n}")
        .join(spikes, "window_no")
        .selectExpr(
            "* EXCEPT (minute_bytes)", "try_divide(byte_count, minute_bytes) AS share"
        )
    )


def connection_volume_histogram(flows: DataFrame, bins: int = 30) -> DataFrame:
    """Count connections per equal-width bin of volume in KB. The last bin includes its upper edge."""
    low, high = flows.selectExpr("min(byte_count)", "max(byte_count)").first()
    n_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0) - _BYTES_PER_KB // 2, (high or 0) + _BYTES_PER_KB // 2
    bin_no = f"int(least((CAST(byte_count AS DECIMAL(20, 0)) - {low}) * {bins} DIV {high - low} + 1, {bins}))"
    counts = (
        flows.filter("byte_count IS NOT NULL")
        .groupBy(*aliased_columns({"bin_no": bin_no}))
        .count()
    )

    def bin_edge_kb(index: str) -> str:
        return f"(double({low}) + double({high - low}) * ({index}) / {bins}) / {_BYTES_PER_KB}"

    edges = flows.sparkSession.range(n_bins, numPartitions=1).selectExpr(
        "int(id + 1) AS bin_no",
        f"{bin_edge_kb('id')} AS lower_kb",
        f"{bin_edge_kb('id + 1')} AS upper_kb",
    )
    return edges.join(counts, "bin_no", "left").selectExpr(
        *edges.columns, "coalesce(count, 0) AS n_connections"
    )


def protocol_overview(flows: DataFrame) -> DataFrame:
    """Aggregate valid flows by protocol and destination port class, with a subtotal per protocol and a grand total."""
    aggregates = {
        "connections": "sum(connections)",
        "pkt_count": sum_or_zero("pkt_count"),
        "byte_count": sum_or_zero("byte_count"),
        "n_sources": "count(DISTINCT src_ip)",
        "n_iot": "sum(n_iot)",
        "mean_duration": "sum(duration) / sum(connections)",
    }
    # The rollup triples its input, so pre-aggregate flows by source first.
    per_source = (
        valid_flows(flows)
        .groupBy(
            "proto_name",
            *aliased_columns({"port_class": network.port_class("dst_port")}),
            "src_ip",
        )
        .agg(
            *aliased_columns(
                {
                    name: f"sum({name})"
                    for name in ("pkt_count", "byte_count", "duration")
                }
            ),
            *aliased_columns(
                {
                    "connections": "count(1)",
                    "n_iot": f"count_if({network.is_iot_port('dst_port')})",
                }
            ),
        )
    )
    grain = "CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'protocol' ELSE 'total' END"
    return (
        per_source.rollup("proto_name", "port_class")
        .agg(*aliased_columns({"grain": grain, **aggregates}))
        .select("grain", "proto_name", "port_class", *aggregates)
    )


def build_timeline(packets: DataFrame) -> DataFrame:
    """Return all packets in time order with a `row_no`, partitioned so that the output files are globally ordered."""
    # The whole table is a single group, so slicing pays off even when it is small.
    sliced_packets = SlicedGroups.of(
        packets, [], packet_order(packets), min_slice_rows=10_000
    )
    numbered_packets = (
        sliced_packets.one_partition_per_slice().with_position("row_no").result()
    )
    return numbered_packets.select("row_no", *packets.columns).sortWithinPartitions(
        "row_no"
    )
