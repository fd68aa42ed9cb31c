"""Scoring and persistence for a trained classifier and its feature encoding."""

from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from celltrail.learning.encoding import FeatureEncoding
from celltrail.learning.families import Candidate
from celltrail.sources.storage import join_path, save_table
from celltrail.sources.tables import create_small_dataframe

SUMMARY_SCHEMA = """
    candidate struct<family: string, setting: double, elastic_net: double>,
    encoding struct<terms: array<int>, weights: array<double>, hash_buckets: int>,
    positive_share double,
    has_model boolean
"""


@dataclass(frozen=True)
class Classifier:
    """A trained classifier. Without usable training data, ``model`` is None and every score is the positive rate."""

    candidate: Candidate
    encoding: FeatureEncoding
    positive_share: float
    model: PipelineModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``score``, from 0 to 1, and the ``prediction`` to a DataFrame with ``terms``."""
        if self.model is None:
            scored = df.withColumn("score", lit(self.positive_share))
        else:
            predictions = self.model.transform(
                df.withColumn("features", self.encoding.vector())
            )
            scored = predictions.select(
                *df.columns, vector_to_array("probability")[1].alias("score")
            )
        return scored.withColumn("prediction", (col("score") > 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier. The summary is written last, so a partially saved classifier cannot be loaded."""
        has_model = self.model is not None
        if has_model:
            self.model.save(join_path(path, "model"))
        summary = (
            self.candidate._asdict(),
            asdict(self.encoding),
            self.positive_share,
            has_model,
        )
        save_table(
            create_small_dataframe(spark, [summary], SUMMARY_SCHEMA),
            join_path(path, "summary"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        summary = (
            spark.read.schema(SUMMARY_SCHEMA)
            .parquet(join_path(path, "summary"))
            .first()
        )
        model = (
            PipelineModel.load(join_path(path, "model")) if summary.has_model else None
        )
        return cls(
            Candidate(*summary.candidate),
            FeatureEncoding(*summary.encoding),
            summary.positive_share,
            model,
        )
