"""Streaming alerts for port scans and DDoS attacks, and a per-minute traffic time series with spike detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wiresift.frames import conform_to_schema, session_setting
from wiresift.operators.packets import IS_USABLE_PACKET, standardize_packets
from wiresift.operators.threats import (
    ALERT_KEY,
    ALERT_SCHEMA,
    DDOS_MIN_PACKETS,
    DDOS_MIN_SOURCES,
    SCAN_MIN_PORTS,
)
from wiresift.operators.traffic import (
    fill_quiet_minutes,
    mark_spikes,
    minute_volumes,
    with_minute,
)
from wiresift.sinks.batch_tables import KeyedTable, range_buckets
from wiresift.storage import materialize
from wiresift.streaming.jobs import MergeStreamJob
from wiresift.streaming.running_totals import RunningTotals

# Each packet yields two candidates: a port scan counting destination ports, and a DDoS counting source IPs.
_THREAT_CANDIDATES_EXPR = """stack(2,
    'port_scan', ip_src, string(dst_port),
    'ddos', string(NULL), ip_src
) AS (threat, src_ip, measure)"""
_MEETS_ALERT_THRESHOLD = f"""if(threat = 'port_scan',
    measure >= {SCAN_MIN_PORTS},
    measure >= {DDOS_MIN_SOURCES} AND pkt_count >= {DDOS_MIN_PACKETS})"""
_TIME_SERIES_PARTITIONS = 4
_BY_HOUR = range_buckets("window_no", 60)
_BY_DAY = range_buckets("window_no", 24 * 60)


class ThreatAlertStream(MergeStreamJob):
    """Upserts one alert row per port scan or DDoS attack. Counts only increase, so alerts are never retracted."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._suspicions = RunningTotals(
            spark,
            output_dir,
            keys="window_no bigint, threat string, src_ip string, dst_ip string",
            measures="pkt_count bigint",
            distinct=["measure"],
            buckets=_BY_HOUR,
        )
        self._alerts = KeyedTable(
            spark, f"{output_dir}/alerts", ALERT_SCHEMA, ALERT_KEY, _BY_DAY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        packets_df = with_minute(
            standardize_packets(stream_df).filter(IS_USABLE_PACKET)
        )
        return packets_df.selectExpr(
            "window_no", "ip_dst AS dst_ip", "1 AS pkt_count", _THREAT_CANDIDATES_EXPR
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._suspicions.merge(batch_df, batch_id)
        self._alerts.write(
            batch_id,
            self._suspicions.totals.written_by(batch_id).filter(_MEETS_ALERT_THRESHOLD),
        )

    def table(self) -> DataFrame:
        return self._alerts.read()


class TrafficSpikeStream(MergeStreamJob):
    """Maintains per-minute packet and byte counts with a spike flag, updated as late packets arrive.

    One row per minute is small enough to keep in Spark's state store without a watermark, and to recompute the spike
    flags after each batch. Only the minutes that changed are written.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "window_no bigint, pkt_count bigint, byte_count bigint, is_spike int"
        self._series = KeyedTable(
            spark, f"{output_dir}/series", schema, ["window_no"], _BY_DAY
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # A query keeps its initial settings and commits one state store per shuffle partition, so use few partitions.
        with session_setting(
            stream_df.sparkSession,
            "spark.sql.shuffle.partitions",
            _TIME_SERIES_PARTITIONS,
        ):
            return super().start(stream_df, trigger_interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return minute_volumes(stream_df)

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return super().attach_sink(writer.outputMode("update"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df, "batch")
        stored_df = self._series.read(batch_id)
        volumes_df = (
            stored_df.drop("is_spike")
            .join(updates_df, "window_no", "left_anti")
            .unionByName(updates_df)
        )
        series_df = conform_to_schema(
            mark_spikes(fill_quiet_minutes(volumes_df)), self._series.schema
        )
        self._series.write(
            batch_id, series_df.join(stored_df, series_df.columns, "left_anti")
        )

    def table(self) -> DataFrame:
        return self._series.read()
