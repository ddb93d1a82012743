"""Classification jobs. Each publishes its `model`, all `predictions` and the test set's `confusion_counts.csv` together."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.frames import derive, run_concurrently
from wiresift.functions.attacks import CATEGORIES, normalize_category, is_attack
from wiresift.models.classifiers import classify, confusion_counts, train_classifier
from wiresift.operators.cleaning import fit_cleaner
from wiresift.operators.scaling import Scaler
from wiresift.operators.splitting import DEFAULT_SEED, TRAIN_TEST, assign_splits
from wiresift.plans.etl import Dataset, split_by_label
from wiresift.sinks.datasets import write_parquet, write_report
from wiresift.sinks.runs import RunStore, publishing
from wiresift.storage import job_scope, materialize

_FLOW_NUMERIC_FEATURES = "duration src_port dst_port rate pkt_count byte_count spkts dpkts sbytes dbytes".split()
_FLOW_CATEGORICAL_FEATURES = ["proto_name", "tcp_state"]


def train_attack_classifier(
    dataset: Dataset, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a binary attack classifier on the dataset's train split, and score every session.

    The `scaler` is saved alongside the model, since new sessions must be scaled the same way.
    """
    # Cleaning drops is_attack as a constant column if there is only one class, so recompute it from the label.
    sessions = derive(
        split_by_label(dataset.rows, seed), {"class_no": is_attack("label")}
    )
    train_df = sessions.filter("split = 'train'")
    model = train_classifier(
        train_df,
        dataset.scaler.features,
        ["session_id"],
        2,
        n_trees=10,
        max_depth=7,
        seed=seed,
    )
    predictions = classify(model, sessions, 2).selectExpr(
        "session_id",
        "split",
        "class_no AS is_attack",
        "probabilities[1] AS attack_probability",
        "int(probabilities[1] >= 0.5) AS predicted",
    )
    extra_writers = {"scaler": partial(dataset.scaler.save, sessions.sparkSession)}
    return _publish(
        model, predictions, ("is_attack", "predicted"), extra_writers, output_dir
    )


def load_attack_classifier(
    spark: SparkSession, output_dir: str
) -> tuple[Scaler, PipelineModel | None]:
    """Load the scaler and model (None if there were no training rows) of the last completed `train_attack_classifier`."""
    run = RunStore(spark, output_dir).current()
    model = (
        PipelineModel.load(run.output("model"))
        if "model" in run.manifest.outputs
        else None
    )
    return Scaler.load(spark, run.output("scaler")), model


def train_category_classifier(
    flows: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a traffic category classifier on a stratified 80% of the cleaned flows, and classify every distinct flow.

    Flows without a known category get the `unlabelled` split. The imputation medians are written to `cleaning_profile`.
    """
    spark = flows.sparkSession
    categories = F.lit(list(CATEGORIES))
    input_df = flows.select(
        "session_id",
        "flow_start",
        "src_ip",
        "dst_ip",
        "label",
        *_FLOW_NUMERIC_FEATURES,
        *_FLOW_CATEGORICAL_FEATURES,
    )
    cleaner = fit_cleaner(input_df, never_drop=["session_id"])
    numeric_features = [
        name
        for name, stats in cleaner.cleaned_statistics.items()
        if name in _FLOW_NUMERIC_FEATURES and stats.n_values
    ]
    cleaned_df = cleaner.transform(input_df).selectExpr(
        "session_id",
        f"{normalize_category('label')} AS true_label",
        *numeric_features,
        *_FLOW_CATEGORICAL_FEATURES,
    )
    with job_scope(spark):
        records = materialize(cleaned_df.distinct(), "records")
        records = assign_splits(records, ["session_id"], TRAIN_TEST, "true_label", seed)
        records = derive(
            records, {"split": "if(true_label IS NULL, 'unlabelled', split)"}
        )
        class_no = (F.array_position(categories, F.col("true_label")) - 1).cast("int")
        train_df = records.filter("split = 'train'").withColumn("class_no", class_no)
        model = train_classifier(
            train_df,
            numeric_features,
            ["session_id"],
            len(CATEGORIES),
            _FLOW_CATEGORICAL_FEATURES,
            balanced=True,
            seed=seed,
        )
        argmax_position = F.expr(
            "int(array_position(probabilities, array_max(probabilities)))"
        )
        predictions = classify(model, records, len(CATEGORIES)).select(
            "session_id",
            "true_label",
            "split",
            F.element_at(categories, argmax_position).alias("predicted_label"),
        )
        extra_writers = {
            "cleaning_profile": partial(
                write_parquet, cleaner.profile(spark).coalesce(1)
            )
        }
        return _publish(
            model,
            predictions,
            ("true_label", "predicted_label"),
            extra_writers,
            output_dir,
        )


def _publish(
    model: PipelineModel | None,
    predictions: DataFrame,
    label_columns: tuple[str, str],
    extra_writers: Mapping[str, Callable[[str], object]],
    output_dir: str,
) -> DataFrame:
    """Publish the model, predictions, confusion counts and any extra outputs as one run.

    `label_columns` names the true and predicted class columns. Each of `extra_writers` is called with its output path.
    """
    writers = {**extra_writers, **({} if model is None else {"model": model.save})}

    def save_predictions() -> DataFrame:
        saved_predictions = write_parquet(predictions, run.child("predictions"))
        write_report(
            confusion_counts(saved_predictions, *label_columns),
            run.child("confusion_counts.csv"),
        )
        return saved_predictions

    with publishing(predictions.sparkSession, output_dir) as run:
        write_tasks = (
            partial(writer, run.child(name)) for name, writer in writers.items()
        )
        return run_concurrently(
            predictions.sparkSession, save_predictions, *write_tasks
        )[0]
