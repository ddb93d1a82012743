"""Streaming jobs that incrementally update host features from packets and flow records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wiresift.frames import aliased_columns
from wiresift.functions.sql import sum_or_zero, window_number
from wiresift.operators.flows import standardize_flows, valid_flows
from wiresift.operators.hosts import request_rate
from wiresift.operators.packets import standardize_packets
from wiresift.sinks.batch_tables import (
    DEFAULT_COMPACTION_THRESHOLD,
    KeyedTable,
    hash_buckets,
    range_buckets,
)
from wiresift.streaming.jobs import MergeStreamJob
from wiresift.streaming.running_totals import RunningTotals, null_safe_distinct_key
from wiresift.streaming.state import deduplicate_stream, rocksdb_state

_SUMMARY_SCHEMA = (
    "src_ip string, connections bigint, pkt_count bigint, byte_count bigint, total_duration double, n_peers bigint,"
    " n_ports bigint, request_rate double"
)
# Computed over a union of two row types: flow records, and each host's deduplicated peers and ports.
_SUMMARY_AGGREGATES = {
    "connections": "count(flow_start)",
    "pkt_count": sum_or_zero("pkt_count"),
    "byte_count": sum_or_zero("byte_count"),
    "total_duration": "sum(duration)",
    "n_peers": "count_if(is_peer)",
    "n_ports": "count_if(NOT is_peer)",
    "request_rate": request_rate(
        "count(flow_start)", "min(flow_start)", "max(flow_start)"
    ),
}


class HostWindowStream(MergeStreamJob):
    """Streaming version of `window_behaviour` for decoded packets. Packets without a timestamp are skipped."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._windows = RunningTotals(
            spark,
            folder,
            keys="window_no bigint, ip_src string",
            measures="conn_count bigint, measured bigint, byte_count bigint",
            distinct=["unique_dst", "unique_ports"],
            buckets=range_buckets("window_no", 60),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            standardize_packets(stream)
            .filter("ts_us IS NOT NULL")
            .selectExpr(
                f"{window_number('ts_us')} AS window_no",
                "ip_src",
                "1 AS conn_count",
                "int(frame_len IS NOT NULL) AS measured",
                "frame_len AS byte_count",
                f"{null_safe_distinct_key('ip_dst')} AS unique_dst",
                f"{null_safe_distinct_key('tcp_dstport')} AS unique_ports",
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.merge(batch_df, batch_id)

    def table(self) -> DataFrame:
        mean_size_expr = (
            "if(measured = conn_count, byte_count / conn_count, NULL) AS mean_pkt_size"
        )
        return self._windows.totals.read().selectExpr(
            "ip_src",
            "window_no",
            "conn_count",
            "unique_dst",
            "unique_ports",
            mean_size_expr,
        )


class HostSummaryStream(MergeStreamJob):
    """Streaming version of `summarize_hosts` for exporter flow records, upserted into a table after each micro-batch.

    Each host, (host, peer) pair and (host, port) pair is one key in Spark's RocksDB state store. A batch looks up only
    its own keys, so its cost is independent of the history, and a scanner's targets are spread across all partitions.
    The job reads the table only for compaction: recent batches are compacted once it has `fold_after` parts, and the
    full history is reread only when the accumulated changes reach half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fold_after: int = DEFAULT_COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, folder)
        host_buckets = hash_buckets("src_ip", 1)
        self._hosts = KeyedTable(
            spark,
            f"{folder}/hosts",
            _SUMMARY_SCHEMA,
            ["src_ip"],
            host_buckets,
            fold_after,
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        with rocksdb_state(self.spark):
            return super().start(stream, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        flows = valid_flows(standardize_flows(stream))
        targets = flows.selectExpr(
            "src_ip",
            "stack(2, true, dst_ip, false, string(dst_port)) AS (is_peer, target)",
        )
        distinct_targets = deduplicate_stream(
            targets.filter("target IS NOT NULL")
        ).drop("target")
        records = flows.select(
            "src_ip", "flow_start", "duration", "pkt_count", "byte_count"
        )
        return (
            records.unionByName(distinct_targets, allowMissingColumns=True)
            .groupBy("src_ip")
            .agg(*aliased_columns(_SUMMARY_AGGREGATES))
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hosts.write(batch_id, batch_df)

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return super().attach_sink(writer.outputMode("update"))

    def table(self) -> DataFrame:
        return self._hosts.read()
