"""The four model families and their hyperparameter grids."""

from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from celltrail.settings import Settings

FAMILIES = ("linear", "bayes", "forest", "boosted")
CROSS_VALIDATED = ("linear", "bayes")
SEED = 7


class Candidate(NamedTuple):
    """A model configuration. ``setting`` is the linear regularization, naive Bayes smoothing, or maximum tree depth."""

    family: str
    setting: float
    elastic_net: float = 0.0


def build_candidates(family: str, settings: Settings) -> list[Candidate]:
    param_grids = {
        "linear": [
            (penalty, l1_ratio)
            for penalty in settings.linear_regularization
            for l1_ratio in settings.linear_elastic_net
        ],
        "bayes": [(smoothing, 0.0) for smoothing in settings.bayes_smoothing],
        "forest": [(float(depth), 0.0) for depth in settings.forest_depths],
        "boosted": [(float(depth), 0.0) for depth in settings.boosted_depths],
    }
    if family not in param_grids:
        raise ValueError(
            f"unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
        )
    return [Candidate(family, *params) for params in param_grids[family]]


def fit_model(
    candidate: Candidate, train_df: DataFrame, settings: Settings
) -> PipelineModel:
    """Fit a candidate on ``features`` and ``label``. Return a pipeline so all families save and load the same way."""
    model = _build_estimator(candidate, settings).fit(train_df)
    if getattr(model, "hasSummary", False):
        # Drop the training summary: it references the SparkSession, which Spark 4.1 fails to serialise for scoring
        # tasks once the application has used an Observation.
        model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([model])


def _build_estimator(candidate: Candidate, settings: Settings) -> Estimator:
    family, param_value, elastic_net = candidate
    if family == "linear":
        return LogisticRegression(
            maxIter=settings.linear_iterations,
            regParam=param_value,
            elasticNetParam=elastic_net,
        )
    if family == "bayes":
        return NaiveBayes(smoothing=param_value)
    if family == "forest":
        return RandomForestClassifier(
            numTrees=settings.forest_trees, maxDepth=int(param_value), seed=SEED
        )
    return GBTClassifier(
        maxIter=settings.boosted_iterations, maxDepth=int(param_value), seed=SEED
    )
