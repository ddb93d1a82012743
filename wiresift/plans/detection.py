"""Detection jobs for packet data: alert storage, session anomaly models and dashboard tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wiresift.frames import derive, aliased_columns, run_concurrently
from wiresift.models.isolation_forest import IsolationForest
from wiresift.models.kmeans import Centroids, fit_kmeans
from wiresift.models.pca import PrincipalComponents
from wiresift.models.thresholds import (
    exceeds_threshold,
    flag_anomalies,
    compute_score_thresholds,
)
from wiresift.operators.flows import valid_flows
from wiresift.operators.scaling import Scaler
from wiresift.operators.threats import (
    ALERT_KEY,
    ALERT_SCHEMA,
    VIOLATES_ANY_RULE,
    collect_alerts,
)
from wiresift.operators.traffic import volume_series
from wiresift.plans.etl import Dataset, materialize_sessions, prepare_dataset
from wiresift.sinks.batch_tables import KeyedTable, range_buckets
from wiresift.sinks.datasets import write_parquet
from wiresift.sinks.runs import RunStore, publishing
from wiresift.storage import job_scope, materialize


def alert_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, table_dir, ALERT_SCHEMA, ALERT_KEY, range_buckets("window_no", 24 * 60)
    )


def store_alerts(packets: DataFrame, table_dir: str) -> DataFrame:
    """Upsert the alerts for standardized packets into the alert table and return the updated table."""
    table = alert_table(packets.sparkSession, table_dir)
    with job_scope(packets.sparkSession):
        table.upsert(collect_alerts(packets))
    return table.read()


def build_model_dataset(sessions: DataFrame) -> Dataset:
    """Build the ETL dataset with `breaks_a_rule`, which is evaluated before scaling.

    The column is boolean, so it is not used as a feature.
    """
    return prepare_dataset(derive(sessions, {"breaks_a_rule": VIOLATES_ANY_RULE}))


def fit_session_forest(dataset: Dataset) -> IsolationForest:
    return IsolationForest.fit(dataset.rows, dataset.scaler.features, ["session_id"])


def fit_session_centres(dataset: Dataset) -> Centroids:
    return fit_kmeans(dataset.rows, dataset.scaler.features, ["session_id"])


def fit_session_components(dataset: Dataset) -> PrincipalComponents:
    return PrincipalComponents.fit(dataset.rows, dataset.scaler.features)


def fit_session_models(
    dataset: Dataset,
) -> tuple[IsolationForest, Centroids, PrincipalComponents]:
    fit_funcs = fit_session_forest, fit_session_centres, fit_session_components
    return tuple(
        run_concurrently(
            dataset.rows.sparkSession, *(partial(fit, dataset) for fit in fit_funcs)
        )
    )


def find_cluster_outliers(dataset: Dataset, output_dir: str) -> DataFrame:
    """Return each session's cluster and distance to its centroid, flagging the farthest 10%.

    The scores, centroids and scaler are published atomically.
    """
    spark = dataset.rows.sparkSession
    centroids = fit_session_centres(dataset)
    scored = dataset.rows.select(
        "session_id",
        centroids.nearest().alias("cluster_no"),
        centroids.distance().alias("score"),
    )
    with publishing(spark, output_dir) as run:
        flagged, _, _ = run_concurrently(
            spark,
            lambda: flag_anomalies(write_parquet(scored, run.child("scores"))),
            lambda: centroids.save(spark, run.child("centres")),
            lambda: dataset.scaler.save(spark, run.child("scaler")),
        )
    return flagged


def load_clusters(spark: SparkSession, output_dir: str) -> tuple[Scaler, Centroids]:
    """Load the scaler and centroids from the last successful `find_cluster_outliers` run."""
    run = RunStore(spark, output_dir).current()
    return Scaler.load(spark, run.output("scaler")), Centroids.load(
        spark, run.output("centres")
    )


def find_reconstruction_outliers(dataset: Dataset, output_dir: str) -> DataFrame:
    """Return each session's PCA reconstruction error, flagging the highest 10%."""
    error = fit_session_components(dataset).reconstruction_error()
    scored = dataset.rows.select("session_id", error.alias("score"))
    return flag_anomalies(write_parquet(scored, f"{output_dir}/scores"))


def run_detection(packets: DataFrame, output_dir: str) -> DataFrame:
    """Score sessions with the rules and an Isolation Forest, write the dashboard tables and return the verdicts.

    Publishes `scaler`, `model`, `verdicts`, `anomalous_sessions`, `suspicious_sources`, `protocol_statistics` and
    `traffic_series` atomically, so a dashboard never mixes tables from different runs.
    """
    spark = packets.sparkSession
    with publishing(spark, output_dir) as run:
        sessions = materialize_sessions(packets)
        dataset = build_model_dataset(sessions)
        forest = fit_session_forest(dataset)
        enriched = derive(dataset.rows, {"rule_flag": "int(breaks_a_rule)"}).withColumn(
            "score", forest.score()
        )
        scored = materialize(
            enriched.select("session_id", "src_ip", "dst_ip", "rule_flag", "score"),
            "scores",
        )
        forest = replace(
            forest, threshold=compute_score_thresholds(scored, ["score"])["score"]
        )
        verdicts = derive(
            scored,
            {"is_anomaly": f"int({exceeds_threshold('score', forest.threshold)})"},
        )
        written_df, *_ = run_concurrently(
            spark,
            lambda: write_parquet(verdicts, run.child("verdicts")),
            lambda: write_parquet(
                verdicts.filter("is_anomaly = 1"), run.child("anomalous_sessions")
            ),
            lambda: write_parquet(
                _aggregate_suspicious_sources(verdicts), run.child("suspicious_sources")
            ),
            lambda: write_parquet(
                _compute_protocol_statistics(sessions), run.child("protocol_statistics")
            ),
            lambda: write_parquet(volume_series(packets), run.child("traffic_series")),
            lambda: dataset.scaler.save(spark, run.child("scaler")),
            lambda: forest.save(spark, run.child("model")),
        )
    return written_df


def load_detector(
    spark: SparkSession, output_dir: str
) -> tuple[Scaler, IsolationForest]:
    """Load the scaler and Isolation Forest from the last successful `run_detection` run."""
    run = RunStore(spark, output_dir).current()
    return Scaler.load(spark, run.output("scaler")), IsolationForest.load(
        spark, run.output("model")
    )


def _aggregate_suspicious_sources(verdicts: DataFrame) -> DataFrame:
    agg_exprs = {
        "n_sessions": "count(1)",
        "n_flagged": "sum(rule_flag)",
        "n_anomalous": "sum(is_anomaly)",
    }
    return (
        verdicts.groupBy("src_ip")
        .agg(*aliased_columns(agg_exprs))
        .filter("n_flagged + n_anomalous > 0")
    )


def _compute_protocol_statistics(sessions: DataFrame) -> DataFrame:
    agg_exprs = {
        "n_sessions": "count(1)",
        "pkt_count": "sum(pkt_count)",
        "byte_count": "sum(byte_count)",
    }
    return valid_flows(sessions).groupBy("proto_name").agg(*aliased_columns(agg_exprs))


def compare_detectors(dataset: Dataset) -> DataFrame:
    """Count flagged sessions per detector and label, including how many only that detector flags.

    `dataset` must come from `build_model_dataset`.
    """
    forest, centroids, components = fit_session_models(dataset)
    score_cols = {
        "isolation_forest": forest.score(),
        "kmeans": centroids.distance(),
        "pca": components.reconstruction_error(),
    }
    scored = materialize(
        dataset.rows.withColumns(score_cols).select(
            "label", "breaks_a_rule", *score_cols
        ),
        "scores",
    )
    flag_exprs = {
        name: exceeds_threshold(name, threshold)
        for name, threshold in compute_score_thresholds(
            scored, list(score_cols)
        ).items()
    }
    flag_exprs["rules"] = "breaks_a_rule"
    n_flags_expr = " + ".join(f"int({flag})" for flag in flag_exprs.values())
    count_structs = ", ".join(
        f"""struct('{name}' AS detector, count(1) AS n_sessions, count_if({flag}) AS n_flagged,
                   count_if({flag} AND {n_flags_expr} = 1) AS n_alone)"""
        for name, flag in flag_exprs.items()
    )
    return (
        scored.groupBy("label")
        .agg(*aliased_columns({"counts": f"array({count_structs})"}))
        .selectExpr("label", "inline(counts)")
        .selectExpr(
            "detector", "* EXCEPT (detector)", "n_flagged / n_sessions AS flagged_share"
        )
    )
