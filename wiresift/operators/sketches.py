"""Approximate aggregations using mergeable sketches: one scan, bounded memory, and no shuffle of the raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import aliased_columns
from wiresift.functions.sql import quoted, window_number
from wiresift.operators.packets import IS_USABLE_PACKET

# Distinct counts are exact up to 2^14 values and within about 1% above that.
_DISTINCT_SKETCH_BITS = 14


def estimate_quantiles(
    df: DataFrame,
    columns: Mapping[str, str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one estimate per column and percentile, with a rank error of at most n / `accuracy`.

    `columns` maps the reported names to column names in `df`.
    """
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted(column)).alias("n_values"),
            F.expr(
                f"percentile_approx(double({quoted(column)}), array({probabilities}), {accuracy})"
            ).alias("estimates"),
        )
        for name, column in columns.items()
    ]
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .selectExpr("inline(summaries)")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percentiles))})) AS (position, pct)",
        )
        .selectExpr(
            "column_name", "pct", "n_values", "get(estimates, position) AS estimate"
        )
    )


def estimate_fanout(packets: DataFrame) -> DataFrame:
    """Estimate each source's distinct peers and ports per hour, plus an overall row where `hour_no` is null.

    This exposes slow scans that stay below per-minute thresholds. A theta sketch depends only on the set of values, so
    neither duplicates nor partitioning affect the estimates, and the hourly sketches merge into the overall ones.
    """
    lg_nom_entries = _DISTINCT_SKETCH_BITS
    hourly_sketches = (
        packets.filter(IS_USABLE_PACKET)
        .groupBy("ip_src", *aliased_columns({"hour_no": window_number("ts_us", 3600)}))
        .agg(
            *aliased_columns(
                {
                    "pkt_count": "count(1)",
                    "peers": f"theta_sketch_agg(xxhash64(ip_dst), {lg_nom_entries})",
                    "ports": f"theta_sketch_agg(dst_port, {lg_nom_entries})",
                }
            )
        )
    )
    return hourly_sketches.groupingSets(
        [["ip_src", "hour_no"], ["ip_src"]], "ip_src", "hour_no"
    ).agg(
        *aliased_columns(
            {
                "pkt_count": "sum(pkt_count)",
                "approx_peers": f"theta_sketch_estimate(theta_union_agg(peers, {lg_nom_entries}))",
                "approx_ports": f"theta_sketch_estimate(theta_union_agg(ports, {lg_nom_entries}))",
            }
        )
    )


def estimate_top_talkers(packets: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find hosts that send or receive at least 1 / `inverse_support` of all packets, using a frequent-items sketch.

    The count error is less than 10% of that threshold, so filtering at 75% of it returns every qualifying host
    and none below 50% of it.
    """
    sketches = ", ".join(
        f"""struct('{direction}' AS direction, count({host}) AS n_total,
                   approx_top_k({host}, {2 * inverse_support}, {50 * inverse_support}) FILTER (WHERE {host} IS NOT NULL) AS hosts)"""
        for direction, host in (("sent", "ip_src"), ("received", "ip_dst"))
    )
    return (
        packets.selectExpr(f"array({sketches}) AS sketches")
        .selectExpr("inline(sketches)")
        .selectExpr(
            "direction", "inline(hosts) AS (host_ip, approx_packets)", "n_total"
        )
        .filter(f"approx_packets * {4 * inverse_support} >= 3 * n_total")
    )
