"""Score text quality using regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is modelled as a Gaussian. Spark aggregates its moments over the labelled texts, and its covariance is shrunk
and factorised once. A text's score is derived from the difference between the two class log-densities.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from celltrail.llm.columns import quoted_col, sliced_udf, clean_text, with_struct_fields
from celltrail.llm.kernels.arrays import to_list_array, to_struct_array
from celltrail.llm.kernels.statistics import STATISTICS, text_statistics
from celltrail.llm.kernels.texts import Texts

N_FEATURES = len(STATISTICS)
PREDICTION_SCHEMA = "score double, predicted int"


@dataclass(frozen=True)
class Shrinkage:
    to_pooled: float = 0.05  # shrinkage towards the pooled covariance of both classes
    to_diagonal: float = (
        0.05  # shrinkage towards a diagonal covariance (independent features)
    )
    min_variance: float = 1e-3


@dataclass(frozen=True)
class Gaussian:
    mean: np.ndarray
    whitening: np.ndarray  # the inverse of the covariance's Cholesky factor
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), -float(np.log(np.diag(factor)).sum()))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density up to a constant: ``log_scale`` minus half the squared Mahalanobis distance."""
        return self.log_scale - 0.5 * np.square(
            np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        ).sum(axis=1)


def statistics(text: Column) -> Column:
    """Compute the feature vector of transformed ``STATISTICS`` for a non-null text column."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            text_statistics(Texts.of(texts)).ravel(),
            np.arange(len(texts) + 1) * N_FEATURES,
        )

    return sliced_udf(extract_features, "array<double>")(text)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of ``(1, statistics)`` with itself for each label."""
    terms = [lit(1.0), *(col("statistics")[index] for index in range(N_FEATURES))]
    rows, columns = np.triu_indices(len(terms))
    moments = np.zeros((2, len(terms), len(terms)))
    sums = examples.groupBy("label").agg(
        array(*(F.sum(terms[i] * terms[j]) for i, j in zip(rows, columns)))
    )
    for label, values in sums.collect():
        moments[label, rows, columns] = moments[label, columns, rows] = values
    return moments


@dataclass(frozen=True)
class QualityClassifier:
    poor: Gaussian
    good: Gaussian
    log_odds: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        shrinkage: Shrinkage = Shrinkage(),
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> "QualityClassifier":
        """Fit the classifier on documents labelled 0 or 1. Only ids and features are shuffled, never the text.

        Null ids, other label values and ids with conflicting labels are ignored. Labels are deduplicated, but documents
        are not. If either class has no examples, every text is scored with the smoothed prior of label 1.
        """
        valid_labels = (
            labels.filter(quoted_col(label).isin(0, 1))
            .groupBy(quoted_col(doc_id).alias("id"))
            .agg(
                F.min(quoted_col(label).cast("int")).alias("label"),
                F.max(quoted_col(label).cast("int")).alias("largest"),
            )
            .filter("label = largest")
        )
        features = docs.select(
            quoted_col(doc_id).alias("id"),
            statistics(clean_text(text)).alias("statistics"),
        )
        return cls.from_moments(
            _compute_class_moments(features.join(valid_labels, "id")), shrinkage
        )

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, shrinkage: Shrinkage
    ) -> "QualityClassifier":
        counts = moments[:, 0, 0]
        log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            standard_normal = Gaussian.of(np.zeros(N_FEATURES), np.eye(N_FEATURES))
            return cls(standard_normal, standard_normal, log_odds)
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled = np.average(covariances, axis=0, weights=counts)
        covariances += shrinkage.to_pooled * (pooled - covariances)
        covariances += shrinkage.to_diagonal * (
            covariances * np.eye(N_FEATURES) - covariances
        )
        return cls(
            *map(
                Gaussian.of,
                means,
                covariances + shrinkage.min_variance * np.eye(N_FEATURES),
            ),
            log_odds
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = (
            self.log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add ``score`` (probability of label 1 given only the text) and ``predicted`` (1 if ``score >= threshold``).

        Requires no shuffle. Null text is scored as an empty string, and duplicate rows are each scored. Existing
        columns with the same names are replaced, and empty input returns an empty result.
        """

        def predict(texts: pa.Array) -> pa.Array:
            score = self.probabilities(text_statistics(Texts.of(texts)))
            return to_struct_array(
                score=score, predicted=(score >= threshold).astype(np.int32)
            )

        return with_struct_fields(
            docs,
            sliced_udf(predict, PREDICTION_SCHEMA)(clean_text(text)),
            PREDICTION_SCHEMA,
        )
