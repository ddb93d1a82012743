"""A persisted session model for scoring new traffic without the training data or refitting."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wiresift.frames import derive, local_frame, run_concurrently
from wiresift.functions.sql import finite_or_default, number, quoted
from wiresift.models.isolation_forest import IsolationForest
from wiresift.models.kmeans import Centroids
from wiresift.models.pca import PrincipalComponents
from wiresift.models.thresholds import exceeds_threshold, compute_score_thresholds
from wiresift.operators.flows import valid_flows
from wiresift.operators.packets import standardize_packets
from wiresift.operators.round_trips import add_round_trips
from wiresift.operators.scaling import Scaler
from wiresift.plans.detection import fit_session_models
from wiresift.plans.etl import materialize_sessions, prepare_dataset
from wiresift.sinks.datasets import write_parquet
from wiresift.sinks.runs import RunStore, publishing
from wiresift.sources.captures import find_captures, read_captures
from wiresift.storage import job_scope, materialize

_MODEL_NAMES = ("forest", "kmeans", "pca")
_ARTIFACT_CLASSES = {
    "scaler": Scaler,
    "forest": IsolationForest,
    "centres": Centroids,
    "components": PrincipalComponents,
}
_MODEL_PARAMS_SCHEMA = "medians map<string, double>, thresholds map<string, double>"


@dataclass(frozen=True)
class SessionModel:
    """Imputation medians and a scaler for the retained features, plus three anomaly models and their thresholds."""

    medians: dict[str, float]
    scaler: Scaler
    forest: IsolationForest
    centres: Centroids
    components: PrincipalComponents
    thresholds: dict[str, float | None]

    @classmethod
    def fit(cls, packets: DataFrame) -> SessionModel:
        """Fit on the sessions of standardized packets. Each threshold flags the top 10% of training scores."""
        with job_scope(packets.sparkSession):
            sessions = materialize_sessions(packets)
            dataset = prepare_dataset(sessions, all_medians=True)
            fill_values = {
                column.name: column.fill_value for column in dataset.cleaner.columns
            }
            medians = {
                name: float(fill_values[name]) for name in dataset.scaler.features
            }
            model_args = medians, dataset.scaler, *fit_session_models(dataset)
            scores = materialize(
                cls(*model_args, thresholds={})._scores(sessions), "scores"
            )
            return cls(
                *model_args,
                compute_score_thresholds(
                    scores, [f"{model}_score" for model in _MODEL_NAMES]
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SessionModel:
        """Load the last successfully saved model."""
        run = RunStore(spark, model_dir).current()
        params, *artifacts = run_concurrently(
            spark,
            spark.read.schema(_MODEL_PARAMS_SCHEMA)
            .parquet(run.output("numbers"))
            .first,
            *(
                partial(artifact_cls.load, spark, run.output(name))
                for name, artifact_cls in _ARTIFACT_CLASSES.items()
            ),
        )
        return cls(params.medians, *artifacts, params.thresholds)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Publish all artifacts atomically. Until the save succeeds, `load` returns the previous model intact."""
        params_df = local_frame(
            spark, [(self.medians, self.thresholds)], _MODEL_PARAMS_SCHEMA
        )
        with publishing(spark, model_dir) as run:
            save_tasks = (
                partial(getattr(self, name).save, spark, run.child(name))
                for name in _ARTIFACT_CLASSES
            )
            run_concurrently(
                spark,
                lambda: write_parquet(params_df, run.child("numbers")),
                *save_tasks,
            )

    def score(self, sessions: DataFrame) -> DataFrame:
        """Return the imputed feature count and each model's score, threshold and flag for every valid session."""
        select_exprs = ["session_id", "src_ip", "dst_ip", "n_filled"]
        for model in _MODEL_NAMES:
            score_col = f"{model}_score"
            threshold = self.thresholds[f"{model}_score"]
            select_exprs += (
                score_col,
                f"double({number(threshold)}) AS {model}_threshold",
            )
            select_exprs.append(
                f"int({exceeds_threshold(score_col, threshold)}) AS {model}_flag"
            )
        return self._scores(sessions).selectExpr(select_exprs)

    def _scores(self, sessions: DataFrame) -> DataFrame:
        n_filled_expr = " + ".join(
            [
                "0",
                *(
                    f"int({finite_or_default(quoted(name))} IS NULL)"
                    for name in self.medians
                ),
            ]
        )
        impute_exprs = {
            name: finite_or_default(quoted(name), number(median))
            for name, median in self.medians.items()
        }
        scaled_df = self.scaler.transform_finite(
            derive(valid_flows(sessions), {**impute_exprs, "n_filled": n_filled_expr})
        )
        scores = (
            self.forest.score(),
            self.centres.distance(),
            self.components.reconstruction_error(),
        )
        score_cols = (
            score.alias(f"{model}_score")
            for model, score in zip(_MODEL_NAMES, scores, strict=True)
        )
        return scaled_df.select(
            "session_id", "src_ip", "dst_ip", "n_filled", *score_cols
        )


def score_captures(
    spark: SparkSession, location: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score the sessions in a directory tree of captures with a saved `SessionModel`, and write the results."""
    with job_scope(spark):
        frames = materialize(read_captures(find_captures(spark, location)), "frames")
        sessions = materialize_sessions(standardize_packets(add_round_trips(frames)))
        return write_parquet(
            SessionModel.load(spark, model_dir).score(sessions), output_dir
        )
