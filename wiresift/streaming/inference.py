"""Apply saved scalers and models to streaming flows. Rows are independent, so these jobs are stateless."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wiresift.models.isolation_forest import IsolationForest
from wiresift.operators.scaling import Scaler, apply_named_scalers
from wiresift.plans.flow_models import score_flows
from wiresift.streaming.jobs import StreamJob


class AppendStreamJob(StreamJob):
    """Append output to the Parquet table `rows`. Spark's file sink provides exactly-once semantics."""

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/rows")

    def table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows")


class ScalingStream(AppendStreamJob):
    """Emit one scaled row per incoming flow and scaler."""

    def __init__(self, spark: SparkSession, folder: str, scalers: Mapping[str, Scaler]):
        super().__init__(spark, folder)
        self.scalers = scalers

    def prepare(self, stream: DataFrame) -> DataFrame:
        return apply_named_scalers(stream, self.scalers)


class AnomalyScoringStream(AppendStreamJob):
    """Score and classify each incoming flow using the isolation forest and threshold saved at `model_location`."""

    def __init__(self, spark: SparkSession, folder: str, model_location: str):
        super().__init__(spark, folder)
        self.forest = IsolationForest.load(spark, model_location)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return score_flows(stream, self.forest)
