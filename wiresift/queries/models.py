"""Entry points for the anomaly models and classifiers that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.models.isolation_forest import IsolationForest
from wiresift.plans import classification, detection, flow_models
from wiresift.plans.etl import Dataset, materialize_sessions
from wiresift.sinks.datasets import write_parquet
from wiresift.sources.tables import read_flow_records, read_packets, read_table
from wiresift.storage import job_scope, generate_folder_path


def _build_session_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return detection.build_model_dataset(
        materialize_sessions(read_packets(spark, data_dir))
    )


def intrusion_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from packets to flagged sessions and dashboard tables, and return per-session predictions."""
    return detection.run_detection(
        read_packets(spark, data_dir), generate_folder_path(spark, "detection")
    )


def kmeans_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions by their distance to the nearest of five k-means centroids."""
    with job_scope(spark):
        return detection.find_cluster_outliers(
            _build_session_dataset(spark, data_dir),
            generate_folder_path(spark, "clusters"),
        )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five principal components of the session features."""
    with job_scope(spark):
        return detection.fit_session_components(
            _build_session_dataset(spark, data_dir)
        ).to_frame(spark)


def pca_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions by their reconstruction error using the top five principal components."""
    with job_scope(spark):
        return detection.find_reconstruction_outliers(
            _build_session_dataset(spark, data_dir), generate_folder_path(spark, "pca")
        )


def anomaly_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the detection rates of the three anomaly models and the static rules for each traffic label."""
    with job_scope(spark):
        comparison = detection.compare_detectors(
            _build_session_dataset(spark, data_dir)
        )
        return write_parquet(comparison, generate_folder_path(spark, "comparison"))


def attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's attack probability with a random forest fitted on the train split."""
    with job_scope(spark):
        dataset = _build_session_dataset(spark, data_dir)
        return classification.train_attack_classifier(
            dataset, generate_folder_path(spark, "classifier")
        )


def attack_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the traffic category of each flow record, including unlabelled records."""
    return classification.train_category_classifier(
        read_flow_records(spark, data_dir), generate_folder_path(spark, "classifier")
    )


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flow records with an Isolation Forest, predicting -1 for the most anomalous 10%."""
    _, predictions = flow_models.fit_flow_forest(read_flow_records(spark, data_dir))
    return predictions.withColumnRenamed("session_id", "pkseqid")


def normal_profile_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the flow records labelled normal, then load it to score new flows."""
    model_path = generate_folder_path(spark, "normal-profile")
    with job_scope(spark):
        flow_models.fit_normal_profile(read_flow_records(spark, data_dir)).save(
            spark, model_path
        )
    new_flows = read_table(spark, data_dir, "new_flows").filter(flow_models.IS_SCORABLE)
    predictions = flow_models.score_flows(
        new_flows, IsolationForest.load(spark, model_path)
    )
    return predictions.selectExpr(
        "session_id", "score", "threshold", "int(prediction = -1) AS is_anomaly"
    )


def kmeans_host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into four behaviour profiles and return each host's distance to its centroid."""
    return flow_models.profile_hosts(read_flow_records(spark, data_dir))
