"""Unsupervised models for flow records: connection anomaly detection and host profiling."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import derive, aliased_columns
from wiresift.functions.sql import finite_or_default
from wiresift.models.isolation_forest import IsolationForest
from wiresift.models.kmeans import Centroids, cluster_until_converged
from wiresift.models.thresholds import (
    DEFAULT_CONTAMINATION,
    exceeds_threshold,
    compute_score_thresholds,
)
from wiresift.operators.hosts import summarize_hosts
from wiresift.operators.scaling import Z_SCORE, fit_scaler
from wiresift.operators.slices import SlicedGroups, number_duplicates
from wiresift.storage import materialize

# These metrics are long-tailed, so they are log-transformed for the models.
_FLOW_METRICS = ("duration", "pkt_count", "byte_count", "dpkts")
_HOST_METRICS = (
    "connections",
    "byte_count",
    "total_duration",
    "n_ports",
    "request_rate",
)

_FLOW_FEATURES = {f"log_{name}": f"log1p({name})" for name in _FLOW_METRICS}
_HOST_FEATURES = {
    f"log_{name}": f"log1p(greatest({name}, 0))" for name in _HOST_METRICS
}

IS_SCORABLE = " AND ".join(
    f"coalesce({finite_or_default(f'double({name})')} >= 0, false)"
    for name in _FLOW_METRICS
)


def fit_flow_forest(
    flows: DataFrame, contamination: float = DEFAULT_CONTAMINATION, seed: int = 0
) -> tuple[IsolationForest, DataFrame]:
    """Fit an Isolation Forest and its threshold, and return it with each training flow's `score` and `prediction`.

    Only flows whose metrics are all finite and non-negative are used. Rows that share a `session_id` must be exact
    duplicates. `flows` is scanned multiple times.
    """
    features_df = flows.filter(IS_SCORABLE).select(
        "session_id", *aliased_columns(_FLOW_FEATURES)
    )
    numbered_df = number_duplicates(features_df, ["session_id"])
    forest = IsolationForest.fit(
        numbered_df, list(_FLOW_FEATURES), ["session_id", "copy_no"], seed=seed
    )
    scored = materialize(
        features_df.select("session_id", forest.score().alias("score")), "scores"
    )
    forest = replace(
        forest,
        threshold=compute_score_thresholds(scored, ["score"], contamination)["score"],
    )
    return forest, derive(scored, {"prediction": _prediction_expr(forest)})


def fit_normal_profile(flows: DataFrame) -> IsolationForest:
    """Fit an Isolation Forest on flows labelled normal only, so a high score indicates deviation from that baseline."""
    forest, _ = fit_flow_forest(flows.filter("is_attack = 0"))
    return forest


def score_flows(flows: DataFrame, forest: IsolationForest) -> DataFrame:
    """Return the `scored` flag, `score`, `threshold` and `prediction` of each flow in a batch or streaming input."""
    scored = derive(flows, {"scored": IS_SCORABLE, **_FLOW_FEATURES}).select(
        "session_id",
        "scored",
        F.when(F.col("scored"), forest.score()).alias("score"),
        F.lit(forest.threshold).cast("double").alias("threshold"),
    )
    return derive(scored, {"prediction": _prediction_expr(forest)})


def _prediction_expr(forest: IsolationForest) -> str:
    """Return a SQL expression that is -1 for an anomaly and 1 for any other scored flow."""
    return f"1 - 2 * int({exceeds_threshold('score', forest.threshold)})"


def profile_hosts(flows: DataFrame, k: int = 4) -> DataFrame:
    """Cluster source hosts into `k` behaviour profiles and return each host's cluster and distance to its centroid.

    Initialization is deterministic: the initial centroids are hosts at evenly spaced ranks by connection count.
    """
    hosts = materialize(
        summarize_hosts(flows).select(
            "src_ip", "connections", *aliased_columns(_HOST_FEATURES)
        ),
        "hosts",
    )
    scaled_hosts = fit_scaler(hosts, Z_SCORE, exclude=["connections"]).transform(hosts)
    n_hosts = hosts.count()
    positions = [(2 * i + 1) * n_hosts // (2 * k) + 1 for i in range(k)]
    ranked_hosts = (
        SlicedGroups.of(scaled_hosts, [], ["connections", "src_ip"])
        .with_position("position")
        .result()
    )
    seed_hosts = ranked_hosts.filter(F.col("position").isin(positions)).select(
        "position", *_HOST_FEATURES
    )
    points_by_position = {position: point for position, *point in seed_hosts.collect()}
    initial_centroids = np.array(
        [
            points_by_position.get(position, [0.0] * len(_HOST_FEATURES))
            for position in positions
        ]
    )
    clustered = cluster_until_converged(
        scaled_hosts, Centroids(tuple(_HOST_FEATURES), initial_centroids)
    )
    return clustered.select("src_ip", "cluster_no", "distance")
