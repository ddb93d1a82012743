"""A persistent session table that merges new captures incrementally, without reprocessing old ones."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.frames import derive
from wiresift.operators import spans
from wiresift.operators.lookups import semi_join_keys
from wiresift.operators.packets import FLOW_KEY_COLUMNS
from wiresift.operators.spans import (
    DEFAULT_TIMEOUT,
    SESSION_ID,
    SPAN_SCHEMA,
    VOLUME_AND_FLAG_MEASURES,
)
from wiresift.sinks.batch_tables import AppendTable, KeyedTable, hash_buckets
from wiresift.storage import job_scope, materialize

# The packet columns needed to build a session.
_PACKET_COLUMNS = (
    "ts_us",
    "source_file",
    "frame_no",
    *FLOW_KEY_COLUMNS,
    "frame_len",
    "tcp_flags",
)


class SessionStore:
    """Sessions of all packets merged so far, identical to a full recompute regardless of batch arrival order.

    A merge commits when its captures are recorded as loaded. A merge that fails before then leaves the table unchanged,
    and the next merge overwrites its uncommitted batch.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, timeout: float = DEFAULT_TIMEOUT
    ):
        self.spark, self.timeout = spark, timeout
        schema = f"{SPAN_SCHEMA}, session_no bigint"
        keys = ["flow_id", "session_no"]
        self._sessions = KeyedTable(
            spark, f"{store_dir}/sessions", schema, keys, hash_buckets("flow_id")
        )
        self._loaded = AppendTable(
            spark, f"{store_dir}/loaded_captures", "source_file string"
        )

    def sessions(self) -> DataFrame:
        return derive(
            self._sessions.read(before=self._loaded.next_batch()),
            {"session_id": SESSION_ID},
        )

    def loaded_captures(self) -> DataFrame:
        return self._loaded.read()

    def merge(self, packets: DataFrame) -> int:
        """Merge standardized packets from captures that are not yet loaded, and return the number of new captures.

        New packets may start, extend, precede or bridge sessions, so the sessions of affected flows are renumbered.
        Sessions of other flows are not rewritten.
        """
        batch_id = self._loaded.next_batch()
        with job_scope(self.spark):
            incoming_captures = packets.select("source_file").distinct()
            new_captures = materialize(
                incoming_captures.join(
                    self.loaded_captures(), "source_file", "left_anti"
                ),
                "captures",
            )
            n_captures = new_captures.count()
            if n_captures:
                self._merge_packets(
                    semi_join_keys(packets, new_captures, n_captures), batch_id
                )
                self._loaded.write(batch_id, new_captures)
        return n_captures

    def _merge_packets(self, packets: DataFrame, batch_id: int) -> None:
        new_spans = self._stored_spans(packets)
        stale_sessions = materialize(
            self._sessions.read(
                before=batch_id, among=new_spans.select("flow_id").distinct()
            ),
            "outdated",
        )
        existing_spans = stale_sessions.drop("session_no")

        timed_spans = new_spans.filter("start_us IS NOT NULL").drop("lone")
        timed_spans = spans.combine_single_address_spans(
            timed_spans, VOLUME_AND_FLAG_MEASURES, self.timeout
        )
        merged_spans = spans.merge_spans(
            timed_spans.unionByName(existing_spans.filter("start_us IS NOT NULL")),
            VOLUME_AND_FLAG_MEASURES,
            self.timeout,
        )
        untimed_packets = new_spans.filter("start_us IS NULL").selectExpr(
            "flow_id", "lone.*", "explode(sequence(1, pkt_count))"
        )
        untimed_spans = spans.single_packet_spans(
            untimed_packets, VOLUME_AND_FLAG_MEASURES
        ).unionByName(existing_spans.filter("start_us IS NULL"))

        sessions = materialize(
            merged_spans.drop("session_no").unionByName(untimed_spans), "sessions"
        )
        self._sessions.write(
            batch_id, spans.number_sessions(sessions), replacing=stale_sessions
        )

    def _stored_spans(self, packets: DataFrame) -> DataFrame:
        """Compute and materialize the spans of a packet batch in a single scan.

        A packet without a timestamp forms its own session, so its columns are preserved in the `lone` struct and its
        span's `pkt_count` is the number of identical packets.
        """
        tagged_packets = derive(
            packets,
            {"lone": f"if(ts_us IS NULL, struct({', '.join(_PACKET_COLUMNS)}), NULL)"},
        )
        return materialize(
            spans.packet_spans(
                tagged_packets,
                VOLUME_AND_FLAG_MEASURES,
                self.timeout,
                apart_by=["lone"],
            ),
            "spans",
        )
