"""MLlib random forest classifiers, trained deterministically regardless of input partitioning."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import aliased_columns
from wiresift.operators.splitting import DEFAULT_SEED

_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 500_000
_SMALL_TABLE_PARTITIONS = 8
# Text features are hashed into this many indicator columns, which avoids collecting a vocabulary.
_TEXT_HASH_BUCKETS = 64


def train_classifier(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    id_cols: Sequence[str],
    n_classes: int,
    text_cols: Sequence[str] = (),
    balanced: bool = False,
    n_trees: int = 16,
    max_depth: int = 9,
    seed: int = DEFAULT_SEED,
) -> PipelineModel | None:
    """Train a random forest to predict `class_no` (0 to `n_classes` - 1) from numeric and optional text features.

    Numeric features must have no missing values. With `balanced`, minority classes get higher weights. Returns None
    if there are no training rows or no features.
    """
    class_counts = dict(train_df.groupBy("class_no").count().collect())
    if not class_counts or not (numeric_cols or text_cols):
        return None
    # Integer weights sum exactly in any order, so ties between splits are broken deterministically.
    max_count = max(class_counts.values())
    weights = [
        round(math.sqrt(max_count / class_counts.get(i, max_count))) if balanced else 1
        for i in range(n_classes)
    ]
    # Bootstrap samples are drawn per partition, so partitioning and row order must depend only on the data.
    examples_df = (
        train_df.select(*id_cols, *numeric_cols, *text_cols, "class_no")
        .repartition(_partition_count(sum(class_counts.values())), *id_cols)
        .sortWithinPartitions(*id_cols)
        .withColumn("weight", F.lit(weights)[F.col("class_no")])
        .withMetadata(
            "class_no", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        )
    )
    hashers = (
        [
            FeatureHasher(
                inputCols=list(text_cols),
                outputCol="text_slots",
                numFeatures=_TEXT_HASH_BUCKETS,
            )
        ]
        if text_cols
        else []
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *(["text_slots"] if text_cols else [])],
        outputCol="features",
    )
    forest = RandomForestClassifier(
        labelCol="class_no",
        weightCol="weight",
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    examples_df.persist()
    try:
        return Pipeline(stages=[*hashers, assembler, forest]).fit(examples_df)
    finally:
        examples_df.unpersist()


def _partition_count(n_rows: int) -> int:
    min_partitions = min(
        math.ceil(n_rows / _MIN_PARTITION_ROWS), _SMALL_TABLE_PARTITIONS
    )
    return max(min_partitions, math.ceil(n_rows / _MAX_PARTITION_ROWS))


def classify(model: PipelineModel | None, df: DataFrame, n_classes: int) -> DataFrame:
    """Add a `probabilities` column with one value per class. The probabilities are uniform if `model` is None."""
    if model is None:
        return df.withColumn("probabilities", F.lit([1 / n_classes] * n_classes))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )


def confusion_counts(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Count the test set rows for each pair of true and predicted class."""
    return (
        predictions_df.filter("split = 'test'")
        .groupBy(label_col, prediction_col)
        .agg(*aliased_columns({"n_records": "count(1)"}))
    )
