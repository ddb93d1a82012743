"""Incremental sessionization of a packet stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.frames import as_schema, derive
from wiresift.functions.sql import MICROS_PER_SECOND
from wiresift.operators.packets import (
    FLOW_KEY_COLUMNS,
    IS_USABLE_PACKET,
    packet_order,
    standardize_packets,
)
from wiresift.operators.session_features import INDICATORS
from wiresift.operators.spans import (
    DEFAULT_TIMEOUT,
    FLOW_GROUP_KEY,
    SPAN_SCHEMA,
    VOLUME_AND_FLAG_MEASURES,
    chain_spans,
    measure_aggregates,
    packet_spans,
    starts_session,
    timeout_micros,
)
from wiresift.sinks.batch_tables import KeyedTable, range_buckets
from wiresift.sizing import bounded_tasks
from wiresift.streaming.jobs import MergeStreamJob, materialize_aggregate

_PACKET_COLUMNS = ("source_file", "frame_len", "tcp_flags")


class SessionStream(MergeStreamJob):
    """Maintains one row per session, open or closed, with its volume, flags and attack indicators.

    Spark's session windows require a watermark and drop late data, but captures arrive hours late. Each batch is
    instead aggregated into spans and merged with the stored sessions within the timeout, which it may extend or join.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, timeout: float = DEFAULT_TIMEOUT
    ):
        super().__init__(spark, output_dir)
        self.timeout = timeout
        schema = ", ".join([SPAN_SCHEMA, *(f"{name} int" for name in INDICATORS)])
        hourly_buckets = range_buckets("start_us", 3600 * MICROS_PER_SECOND)
        self._sessions = KeyedTable(
            spark,
            f"{output_dir}/sessions",
            schema,
            ["start_us", "flow_id"],
            hourly_buckets,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        packets_df = standardize_packets(stream_df).filter(IS_USABLE_PACKET)
        return packets_df.select(
            *dict.fromkeys(
                [*FLOW_KEY_COLUMNS, *packet_order(packets_df), *_PACKET_COLUMNS]
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_df = materialize_aggregate(
            batch_df, packet_spans(batch_df, VOLUME_AND_FLAG_MEASURES, self.timeout)
        )
        timeout_us = timeout_micros(self.timeout)
        lower_bound_us, upper_bound_us = spans_df.selectExpr(
            f"min(start_us) - {timeout_us}", f"max(end_us) + {timeout_us}"
        ).first()
        overlaps_batch = (F.col("end_us") >= lower_bound_us) & (
            F.col("start_us") <= upper_bound_us
        )
        stored_df = self._sessions.versions_around(
            batch_id, spans_df.select("flow_id"), overlaps_batch
        ).drop(*INDICATORS)
        combined_df = spans_df.unionByName(stored_df, allowMissingColumns=True)
        with bounded_tasks(combined_df.sparkSession, combined_df.count()):
            self._sessions.apply(batch_id, self._changes(combined_df))

    def _changes(self, combined_df: DataFrame) -> DataFrame:
        """Return upserts for sessions with new packets and tombstones for those now starting earlier, in one shuffle.

        `combined_df` contains the stored session versions and the new spans, whose `_batch` is null.
        """
        version_window = (
            "PARTITION BY start_us, flow_id ORDER BY _batch DESC NULLS LAST, _deleted"
        )
        ranked_df = derive(
            combined_df.repartition("flow_id"),
            {"_age": f"row_number() OVER ({version_window})"},
        )
        sessionized_df = chain_spans(
            ranked_df.filter("_batch IS NULL OR (_age = 1 AND NOT _deleted)"),
            self.timeout,
        )
        over_session = f"OVER (PARTITION BY {', '.join(FLOW_GROUP_KEY)}, session_no)"
        agg_exprs = measure_aggregates(VOLUME_AND_FLAG_MEASURES) | {
            "_gained": "bool_or(_batch IS NULL)",
            "_start_us": "min(start_us)",
        }
        totals_df = derive(
            sessionized_df,
            {
                name: f"{agg_expr} {over_session}"
                for name, agg_expr in agg_exprs.items()
            },
        )
        is_session_start = starts_session("lead_gap_us", self.timeout)
        changed_df = totals_df.filter(
            f"_gained AND ({is_session_start} OR (_batch IS NOT NULL AND start_us > _start_us))"
        )
        # A tombstone needs only its key and an end time, so any time-range filter matching the session matches it too.
        tombstone_cols = ("flow_id", "start_us", "end_us")
        payload_cols = (
            name
            for name in as_schema(self._sessions.schema).names
            if name not in tombstone_cols
        )
        return derive(changed_df, INDICATORS).selectExpr(
            *tombstone_cols,
            *(
                f"if({is_session_start}, {name}, NULL) AS {name}"
                for name in payload_cols
            ),
            f"NOT {is_session_start} AS _deleted",
        )

    def table(self) -> DataFrame:
        output_cols = "flow_id start_us end_us src_ip dst_ip pkt_count byte_count tcp_flags_agg".split()
        return self._sessions.read().select(*output_cols, *INDICATORS)
