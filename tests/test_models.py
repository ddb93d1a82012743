"""Test the models against NumPy reference implementations, injected outliers and held-out data."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.building import build_ip_frame, build_pcap, build_tcp_segment, write_files
from tests.comparing import assert_same_rows
from wiresift.frames import local_frame
from wiresift.models.isolation_forest import IsolationForest
from wiresift.models.kmeans import Centroids, fit_kmeans
from wiresift.models.thresholds import flag_anomalies
from wiresift.operators.hosts import summarize_hosts
from wiresift.operators.scaling import Scaler
from wiresift.plans import classification, detection, flow_models
from wiresift.plans.etl import materialize_sessions
from wiresift.plans.session_scoring import SessionModel, score_captures
from wiresift.queries import models, threats, traffic
from wiresift.sinks.runs import RunStore
from wiresift.sources.tables import read_flow_records, read_packets, read_table

FLOW_FEATURES = ["duration", "pkt_count", "byte_count", "dpkts"]


@pytest.fixture(scope="module")
def dataset(spark, data_dir):
    return detection.build_model_dataset(
        materialize_sessions(read_packets(spark, data_dir))
    )


@pytest.fixture(scope="module")
def features(dataset):
    return by_session(dataset.rows)[dataset.scaler.features]


@pytest.fixture(scope="module")
def detection_run(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("detection"))
    return output_dir, detection.run_detection(
        read_packets(spark, data_dir), output_dir
    )


def by_session(frame):
    return frame.toArrow().to_pandas().set_index("session_id").sort_index()


def assert_top_decile_is_flagged(scores, flags):
    assert list(flags) == list(scores > np.percentile(scores, 90))


def reference_isolation_forest_scores(points, rng, n_trees=100):
    def average_path_length(n):
        return (
            2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def compute_path_lengths(sample, rows, depth):
        non_constant_cols = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(non_constant_cols):
            return depth + average_path_length(len(sample))
        column = rng.choice(non_constant_cols)
        split_value = rng.uniform(sample[:, column].min(), sample[:, column].max())
        lengths = np.empty(len(rows))
        for compare in (np.less_equal, np.greater):
            mask = compare(rows[:, column], split_value)
            lengths[mask] = compute_path_lengths(
                sample[compare(sample[:, column], split_value)], rows[mask], depth + 1
            )
        return lengths

    lengths = [
        compute_path_lengths(rng.choice(points, 256, replace=False), points, 0)
        for _ in range(n_trees)
    ]
    return 2 ** (-np.mean(lengths, axis=0) / average_path_length(256))


def test_isolation_forest_detects_injected_outliers_regardless_of_partitioning(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    outliers = [[-5, 5], [5, -5], [6, 6], [-6, 0]]
    points = np.vstack(
        [outliers, rng.normal(2, 0.3, (300, 2)), rng.normal(-2, 0.3, (300, 2))]
    )
    df = local_frame(
        spark,
        [(i, *point) for i, point in enumerate(points.tolist())],
        "id int, x double, y double",
    )
    forest = IsolationForest.fit(df, ["x", "y"], ["id"])
    predictions = (
        flag_anomalies(df.withColumn("score", forest.score())).orderBy("id").toPandas()
    )
    assert predictions.is_anomaly[: len(outliers)].all()
    assert_top_decile_is_flagged(predictions.score, predictions.is_anomaly)
    forest.save(spark, str(tmp_path))
    assert IsolationForest.load(spark, str(tmp_path)) == forest
    assert IsolationForest.fit(df.repartition(5), ["x", "y"], ["id"]) == forest


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_flow_scores_match_reference_isolation_forest(spark, request, folder):
    flows = read_flow_records(spark, request.getfixturevalue(folder))
    predictions = by_session(flow_models.fit_flow_forest(flows)[1])
    valid_flows = by_session(flows)[FLOW_FEATURES].pipe(
        lambda pdf: pdf[(pdf >= 0).all(axis=1)]
    )
    assert list(predictions.index) == list(valid_flows.index)
    reference_scores = reference_isolation_forest_scores(
        np.log1p(valid_flows.to_numpy()), np.random.default_rng(1)
    )
    assert np.abs(predictions.score - reference_scores).mean() < 0.02
    assert_top_decile_is_flagged(predictions.score, predictions.prediction == -1)


def test_normal_profile_scoring_flags_flows_far_from_normal_traffic(spark, data_dir):
    predictions = by_session(models.normal_profile_scoring(spark, data_dir))
    normal_points, new_points = (
        np.log1p(
            by_session(flows.where(flow_models.IS_SCORABLE))[FLOW_FEATURES].to_numpy()
        )
        for flows in (
            read_flow_records(spark, data_dir).where("is_attack = 0"),
            read_table(spark, data_dir, "new_flows"),
        )
    )
    nearest_distances = np.array(
        [np.linalg.norm(normal_points - point, axis=1).min() for point in new_points]
    )
    is_flagged = predictions.is_anomaly.to_numpy() == 1
    assert list(is_flagged) == list(predictions.score > predictions.threshold)
    assert (
        nearest_distances[is_flagged].mean()
        > 1.5 * nearest_distances[~is_flagged].mean()
    )


def test_session_clusters_converge(spark, dataset, features, tmp_path):
    predictions = by_session(detection.find_cluster_outliers(dataset, str(tmp_path)))
    points = features.to_numpy()
    centroids = detection.load_clusters(spark, str(tmp_path))[1].positions
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(predictions.cluster_no) == list(distances.argmin(axis=1))
    assert list(predictions.score) == pytest.approx(distances.min(axis=1))
    assert_top_decile_is_flagged(predictions.score, predictions.is_anomaly)
    next_centroids = features.groupby(predictions.cluster_no).mean().to_numpy()
    assert len(next_centroids) == 5
    assert (
        np.square(points[:, None] - next_centroids).sum(axis=2).min(axis=1).sum()
        > 0.99 * np.square(predictions.score).sum()
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_host_profiles_match_reference_lloyd_algorithm(spark, request, folder):
    flows = read_flow_records(spark, request.getfixturevalue(folder))
    hosts = summarize_hosts(flows).orderBy("connections", "src_ip").toPandas()
    log_features = np.log1p(
        hosts[
            ["connections", "byte_count", "total_duration", "n_ports", "request_rate"]
        ]
    )
    points = ((log_features - log_features.mean()) / log_features.std()).to_numpy()
    centroids, labels = points[[(2 * j + 1) * len(points) // 8 for j in range(4)]], None
    for _ in range(20):
        previous_labels, labels = labels, np.linalg.norm(
            points[:, None] - centroids, axis=2
        ).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else centroids[j]
                for j in range(4)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    distances = np.linalg.norm(points - centroids[labels], axis=1)
    assert_same_rows(
        flow_models.profile_hosts(flows),
        zip(hosts.src_ip, labels.tolist(), distances.tolist()),
    )


def test_pca_matches_numpy_svd(spark, dataset, features, tmp_path):
    standardized = ((features - features.mean()) / features.std()).sort_index(axis=1)
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)
    eigenvalues = singular_values**2 / (len(features) - 1)
    fitted = detection.fit_session_components(dataset).to_frame(spark).toPandas()
    loadings = fitted.pivot(
        index="component_no", columns="column_name", values="loading"
    ).to_numpy()
    assert loadings == pytest.approx(
        np.array([row * np.sign(row[np.abs(row).argmax()]) for row in components[:5]]),
        abs=1e-8,
    )
    explained_variance_ratios = fitted.groupby("component_no").explained_share.first()
    assert list(explained_variance_ratios) == pytest.approx(
        eigenvalues[:5] / len(eigenvalues)
    )
    predictions = by_session(
        detection.find_reconstruction_outliers(dataset, f"{tmp_path}/pca")
    )
    assert list(predictions.score) == pytest.approx(
        list(np.square(standardized @ components[5:].T).sum(axis=1))
    )
    assert_top_decile_is_flagged(predictions.score, predictions.is_anomaly)


def test_dashboard_tables_match_predictions(spark, data_dir, dataset, detection_run):
    output_dir, predictions = detection_run

    def read_output(name):
        return spark.read.parquet(RunStore(spark, output_dir).current().output(name))

    flagged_df = threats.suspicious_connections(spark, data_dir)
    assert_same_rows(
        predictions.where("rule_flag = 1").select("session_id"),
        flagged_df.select("session_id"),
    )
    assert_same_rows(
        read_output("anomalous_sessions"), predictions.where("is_anomaly = 1")
    )
    assert_same_rows(
        read_output("traffic_series"), traffic.traffic_series(spark, data_dir)
    )
    assert_same_rows(
        read_output("suspicious_sources").selectExpr(
            "sum(n_flagged)", "sum(n_anomalous)"
        ),
        predictions.selectExpr("sum(rule_flag)", "sum(is_anomaly)"),
    )
    assert (
        read_output("protocol_statistics").selectExpr("sum(n_sessions)").first()[0]
        == predictions.count()
    )
    scaler, detector = detection.load_detector(spark, output_dir)
    assert scaler == dataset.scaler
    assert_same_rows(
        dataset.rows.select("session_id", detector.score()),
        predictions.select("session_id", "score"),
    )


def test_saved_model_reproduces_training_scores_and_scores_new_captures(
    spark, data_dir, dataset, detection_run, tmp_path
):
    packets = read_packets(spark, data_dir)
    SessionModel.fit(packets).save(spark, f"{tmp_path}/model")
    scored = by_session(
        SessionModel.load(spark, f"{tmp_path}/model").score(
            materialize_sessions(packets)
        )
    )
    predictions_by_model = {
        "forest": detection_run[1],
        "kmeans": detection.find_cluster_outliers(dataset, f"{tmp_path}/kmeans"),
        "pca": detection.find_reconstruction_outliers(dataset, f"{tmp_path}/pca"),
    }
    for model, predictions in zip(
        predictions_by_model, map(by_session, predictions_by_model.values())
    ):
        assert list(scored[f"{model}_score"]) == pytest.approx(list(predictions.score))
        assert list(scored[f"{model}_flag"]) == list(predictions.is_anomaly)

    capture_dir = write_files(
        tmp_path / "in",
        {
            "lone.pcap": build_pcap([build_ip_frame(build_tcp_segment(1, 2))]),
            "bad.pcap": b"?",
        },
    )
    (row,) = score_captures(
        spark, capture_dir, f"{tmp_path}/model", f"{tmp_path}/verdicts"
    ).collect()
    assert row.n_filled == 8 and np.isfinite(row[4:]).all()


def test_interrupted_save_preserves_previous_model(
    spark, small_data_dir, tmp_path, monkeypatch
):
    old = SessionModel.fit(read_packets(spark, small_data_dir))
    model_dir = str(tmp_path)
    new = replace(
        old,
        scaler=Scaler(old.scaler.entries[1:]),
        medians={},
        forest=replace(old.forest, threshold=0.9),
    )
    old.save(spark, model_dir)

    def get_fingerprint(model):
        return model.scaler, model.medians, model.forest.threshold

    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Centroids, "save", simulate_crash)
        new.save(spark, model_dir)
    assert (
        Scaler.load(spark, f"{RunStore(spark, model_dir).latest()}/scaler")
        == new.scaler
    )
    assert get_fingerprint(SessionModel.load(spark, model_dir)) == get_fingerprint(old)
    new.save(spark, model_dir)
    assert get_fingerprint(SessionModel.load(spark, model_dir)) == get_fingerprint(new)


def test_kmeans_finds_rare_cluster_and_warns_when_not_converged(spark):
    df = spark.range(200_000, numPartitions=2).selectExpr(
        "id", "if(id = 123456, 1e6, sin(id)) AS x"
    )
    assert fit_kmeans(df, ["x"], ["id"], k=2).positions.max() == 1e6
    with pytest.warns(RuntimeWarning, match="not converged"):
        fit_kmeans(df.where("x < 2"), ["x"], ["id"], k=2, tolerance=0, max_passes=1)


def test_compare_detectors_counts_total_and_exclusive_flags(
    dataset, detection_run, tmp_path
):
    predictions = by_session(detection_run[1])
    flags_by_detector = {
        "isolation_forest": predictions.is_anomaly,
        "rules": predictions.rule_flag,
        "kmeans": by_session(
            detection.find_cluster_outliers(dataset, str(tmp_path))
        ).is_anomaly,
        "pca": by_session(
            detection.find_reconstruction_outliers(dataset, f"{tmp_path}/pca")
        ).is_anomaly,
    }
    labels = by_session(dataset.rows).label
    is_exclusive = sum(flags_by_detector.values()) == 1
    expected = [
        (
            name,
            label,
            len(group),
            int(group.sum()),
            int(group[is_exclusive].sum()),
            float(group.mean()),
        )
        for name, flags in flags_by_detector.items()
        for label, group in flags.groupby(labels)
    ]
    assert_same_rows(detection.compare_detectors(dataset), expected)


def test_attack_classifier_separates_classes_on_test_set(spark, dataset, tmp_path):
    predictions = classification.train_attack_classifier(dataset, str(tmp_path))
    test_set = by_session(predictions.where("split = 'test'"))
    attack_probs, normal_probs = (
        test_set.attack_probability[test_set.is_attack == label].to_numpy()
        for label in (1, 0)
    )
    assert (np.sign(attack_probs[:, None] - normal_probs).mean() + 1) / 2 >= 0.85
    run = RunStore(spark, str(tmp_path)).current()
    confusion_df = spark.read.csv(
        run.output("confusion_counts.csv"), header=True, inferSchema=True
    )
    confusion_counts = {
        (actual, predicted): n for actual, predicted, n in confusion_df.collect()
    }
    assert confusion_counts == Counter(zip(test_set.is_attack, test_set.predicted))
    scaler, model = classification.load_attack_classifier(spark, str(tmp_path))
    assert scaler == dataset.scaler and model.stages[-1].numFeatures == len(
        scaler.features
    )


def test_category_classifier_is_accurate_on_test_set_and_deterministic(
    spark, data_dir, tmp_path
):
    flows = read_flow_records(spark, data_dir)
    predictions = classification.train_category_classifier(flows, f"{tmp_path}/first")
    pdf = by_session(predictions)
    assert pdf.index.is_unique and pdf.predicted_label.notna().all()
    assert list(pdf.true_label.isna()) == list(pdf.split == "unlabelled")
    for _, group in pdf.groupby("true_label"):
        assert (group.split == "train").sum() == len(group) * 8 // 10
    test_set = pdf[pdf.split == "test"]
    is_correct = test_set.true_label == test_set.predicted_label
    assert (
        is_correct.mean() >= 0.85
        and is_correct.groupby(test_set.true_label).mean().mean() >= 0.7
    )
    assert_same_rows(
        classification.train_category_classifier(
            flows.repartition(3), f"{tmp_path}/second"
        ),
        predictions,
    )
