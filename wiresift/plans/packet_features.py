"""Build a per-packet training set enriched with session, per-source window and timing features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wiresift.frames import derive, run_concurrently
from wiresift.functions.sql import micros_to_seconds
from wiresift.operators.cleaning import fill_with_zero
from wiresift.operators.hosts import DEFAULT_WINDOW, add_source_timing
from wiresift.operators.lookups import join_group_values
from wiresift.operators.packets import FLOW_ID
from wiresift.operators.scaling import Z_SCORE, Scaler, fit_scaler
from wiresift.operators.sessions import (
    SINGLE_PACKET_DIRECTION_TOTALS,
    add_direction_ratios,
    directions_by_period,
)
from wiresift.operators.spans import DEFAULT_TIMEOUT, period_index
from wiresift.operators.splitting import DEFAULT_SEED, TRAIN_TEST, assign_splits
from wiresift.sinks.datasets import write_parquet
from wiresift.sinks.runs import publishing
from wiresift.sizing import bounded_tasks
from wiresift.storage import materialize

PACKET_COLUMNS = ("source_file", "frame_no", "ip_src", "ip_dst")
_PER_PACKET_FEATURES = tuple(
    """src_port dst_port ip_proto frame_len ip_ttl tcp_flags tcp_window_size_value tcp_analysis_ack_rtt icmp_type
    mqtt_msgtype""".split()
)
_SESSION_FEATURES = (
    "bytes_fwd",
    "bytes_bwd",
    "packets_fwd",
    "packets_bwd",
    "bytes_ratio",
    "packets_ratio",
)
_WINDOW_FEATURES = (
    "window_no",
    "conn_count",
    "unique_dst",
    "unique_ports",
    "mean_pkt_size",
)
FEATURES = (
    "ts",
    *_PER_PACKET_FEATURES,
    *_SESSION_FEATURES,
    *_WINDOW_FEATURES,
    "iat",
    "iat_cv",
)

# Added to each standard deviation to avoid division by zero for features that are constant in the training set.
_STDDEV_EPSILON = 1e-6


@dataclass(frozen=True)
class TrainTestSet:
    """Scaled rows with a `split` of `train` or `test`, and the scaler fitted on the training split."""

    rows: DataFrame
    scaler: Scaler

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


def build_packet_features(
    packets: DataFrame,
    timeout: float = DEFAULT_TIMEOUT,
    window_seconds: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Return each standardized packet with `FEATURES` as doubles (missing values set to 0) and its `source_pos` key.

    Packets are shuffled twice: first to join their session's direction totals, then to sort them within each source.
    In this order, per-source features are never shuffled and come out as runs of equal values that compress well.
    """
    join_keys = {"flow_id": FLOW_ID, "_period": period_index("ts_us", timeout)}

    def join_direction_totals(df: DataFrame, n_packets: int) -> DataFrame:
        with bounded_tasks(packets.sparkSession, n_packets):
            direction_totals = directions_by_period(packets, timeout)
            return join_group_values(
                df, direction_totals, join_keys, "n_packets", spread_by="frame_no"
            )

    # `flow_id` is a long string that is cheaper to recompute than to shuffle.
    timing_df = add_source_timing(
        packets.drop("flow_id"), window_seconds, enrich=join_direction_totals
    )
    fallback_exprs = {
        name: f"if(ts_us IS NULL, {value}, {name})"
        for name, value in SINGLE_PACKET_DIRECTION_TOTALS.items()
    }
    features_df = add_direction_ratios(
        derive(timing_df, {"ts": micros_to_seconds("ts_us"), **fallback_exprs})
    )
    cast_exprs = (f"double({name}) AS {name}" for name in FEATURES)
    return fill_with_zero(
        features_df.selectExpr(*PACKET_COLUMNS, *cast_exprs, "source_pos")
    )


def fit_train_scaler(train_df: DataFrame, exclude: tuple[str, ...] = ()) -> Scaler:
    """Fit a z-score scaler with non-zero divisors. An undefined mean or standard deviation is treated as 0."""
    adjusted_entries = (
        entry._replace(
            mean_value=entry.mean_value or 0.0,
            sd_value=(entry.sd_value or 0.0) + _STDDEV_EPSILON,
            all_na=False,
        )
        for entry in fit_scaler(train_df, Z_SCORE, exclude).entries
    )
    return Scaler(tuple(adjusted_entries))


def run_packet_feature_job(
    packets: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> TrainTestSet:
    """Split the packet features 80/20, standardize them with training statistics, and publish them with the `scaler`.

    The splits are written to the `packets/split=train` and `packets/split=test` partitions.
    """
    spark = packets.sparkSession
    with publishing(spark, output_dir) as run:
        features_df = materialize(
            build_packet_features(packets), "features", compression="zstd"
        )
        split_df = assign_splits(
            features_df, ["ip_src", "source_pos"], TRAIN_TEST, seed=seed
        )
        scaler = fit_train_scaler(
            split_df.filter("split = 'train'").selectExpr(*FEATURES)
        )
        scaled_df = scaler.transform(split_df).selectExpr(
            *PACKET_COLUMNS, "split", *FEATURES
        )
        written_df, _ = run_concurrently(
            spark,
            lambda: write_parquet(
                scaled_df, run.child("packets"), partition_by="split"
            ),
            lambda: scaler.save(spark, run.child("scaler")),
        )
    return TrainTestSet(written_df.selectExpr(*scaled_df.columns), scaler)
