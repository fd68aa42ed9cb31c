"""Tunes model families on the training set, refits the best candidate of each, and evaluates it on the test set.

MLlib's ``CrossValidator`` would repeat feature selection for every candidate and fails on a fold with only one class.
Here each split is encoded and cached once, and the fits of all families share one pool of concurrent Spark jobs.
"""

import logging
import math
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, struct

from celltrail.learning.classifier import Classifier
from celltrail.learning.encoding import FeatureEncoding, select_by_chi_square
from celltrail.learning.families import (
    CROSS_VALIDATED,
    Candidate,
    build_candidates,
    fit_model,
)
from celltrail.learning.splits import FINAL_SPLIT, Split, get_tuning_splits
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

REPORT_SCHEMA = "family string, setting double, elastic_net double, validation_auc double, is_best boolean, test_auc double"


class Trial(NamedTuple):
    """A classifier and its ROC AUC on the held-out rows. The AUC is None unless those rows contain both classes."""

    classifier: Classifier
    auc: float | None


@dataclass(frozen=True)
class FamilyResult:
    """A family's validation AUC per candidate, its best classifier refitted on all training rows, and the test AUC."""

    validation_aucs: dict[Candidate, float | None]
    classifier: Classifier
    test_auc: float | None

    @property
    def validation_auc(self) -> float | None:
        return self.validation_aucs[self.classifier.candidate]


class _EncodedSplit:
    """The cached training vectors and held-out rows of one split. ``counts`` comes from :func:`_label_counts`."""

    def __init__(
        self, examples: DataFrame, split: Split, encoding: FeatureEncoding, counts: Row
    ) -> None:
        self.settings = Settings.of(examples)
        self.split = split
        self.encoding = encoding
        self.positive_share = (
            counts.fitted_positives / counts.fitted if counts.fitted else 0.5
        )
        self.can_fit = (
            0 < counts.fitted_positives < counts.fitted and len(encoding.terms) > 0
        )
        self.can_evaluate = 0 < counts.held_out_positives < counts.held_out

        num_partitions = max(1, math.ceil(counts.fitted / self.settings.training_rows))
        vectors = examples.filter(split.fitted).select(
            SUBSCRIBER, "label", encoding.vector().alias("features")
        )
        # Deterministic partitioning and row order make the random sampling in tree ensembles reproducible.
        self.vectors = (
            vectors.repartition(num_partitions, SUBSCRIBER)
            .sortWithinPartitions(SUBSCRIBER)
            .persist()
        )
        self.held_out = (
            examples.filter(split.held_out)
            .select("label", "terms")
            .repartition(num_partitions)
            .persist()
        )

    def try_setting(self, candidate: Candidate) -> Trial:
        model = (
            fit_model(candidate, self.vectors, self.settings) if self.can_fit else None
        )
        classifier = Classifier(candidate, self.encoding, self.positive_share, model)
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = (
            evaluator.evaluate(classifier.score(self.held_out))
            if self.can_evaluate
            else None
        )
        log.info("%s has an AUC of %s where %s", candidate, auc, self.split.held_out)
        return Trial(classifier, auc)

    def release(self) -> None:
        self.vectors.unpersist()
        self.held_out.unpersist()


def _label_counts(split: Split) -> Column:
    counts = []
    for subset, condition in split._asdict().items():
        counts.append(expr(f"count_if({condition}) AS {subset}"))
        counts.append(
            expr(f"count_if({condition} AND label = 1) AS {subset}_positives")
        )
    return struct(*counts)


def _encode(
    examples: DataFrame, splits: Sequence[Split], encoding: FeatureEncoding | None
) -> dict[Split, _EncodedSplit]:
    encodings = (
        dict.fromkeys(splits, encoding)
        if encoding
        else select_by_chi_square(examples, splits)
    )
    counts = dict(zip(splits, examples.select(*map(_label_counts, splits)).first()))
    return {
        split: _EncodedSplit(examples, split, encodings[split], counts[split])
        for split in splits
    }


def train(
    examples: DataFrame,
    families: Sequence[str],
    encoding: FeatureEncoding | None = None,
) -> list[FamilyResult]:
    """Tune, refit and test each family on materialised examples with ``terms``, ``label``, ``subset`` and ``fold``.

    Without a fixed ``encoding``, terms are weighted by TF-IDF and selected by chi-square within every split.
    """
    settings = Settings.of(examples)
    grids = [build_candidates(family, settings) for family in families]
    tuning_splits = {
        family: get_tuning_splits(settings, family in CROSS_VALIDATED)
        for family in families
    }
    encoded_splits = _encode(
        examples, sorted({FINAL_SPLIT}.union(*tuning_splits.values())), encoding
    )
    inherit_session = inheritable_thread_target(examples.sparkSession)
    pool = ThreadPoolExecutor(settings.parallel_fits)

    def submit_trial(candidate: Candidate, split: Split) -> Future[Trial]:
        return pool.submit(
            inherit_session(encoded_splits[split].try_setting), candidate
        )

    try:
        # Ensembles and deep trees come last in the grids and take longest, so submit them first.
        slowest_first = reversed([candidate for grid in grids for candidate in grid])
        trials = {
            params: [
                submit_trial(params, split) for split in tuning_splits[params.family]
            ]
            for params in slowest_first
        }
        aucs = {
            params: _mean([future.result().auc for future in futures])
            for params, futures in trials.items()
        }
        refits = [
            submit_trial(
                max(grid, key=lambda params: _auc_sort_key(aucs[params])), FINAL_SPLIT
            )
            for grid in grids
        ]
        return [
            FamilyResult({params: aucs[params] for params in grid}, *refit.result())
            for grid, refit in zip(grids, refits)
        ]
    finally:
        pool.shutdown(cancel_futures=True)
        for split in encoded_splits.values():
            split.release()


def _mean(aucs: Sequence[float | None]) -> float | None:
    return None if None in aucs else fmean(aucs)


def _auc_sort_key(auc: float | None) -> float:
    return -math.inf if auc is None else auc


def select_best_result(results: Iterable[FamilyResult]) -> FamilyResult:
    """Return the result with the highest validation AUC. Test AUC is not used for model selection."""
    return max(results, key=lambda result: _auc_sort_key(result.validation_auc))


def report(spark: SparkSession, results: Iterable[FamilyResult]) -> DataFrame:
    """Build a report with one row per family and candidate. Only a family's best candidate has a test AUC."""
    rows = []
    for result in results:
        for candidate, auc in result.validation_aucs.items():
            is_best = candidate == result.classifier.candidate
            rows.append(
                (*candidate, auc, is_best, result.test_auc if is_best else None)
            )
    return create_small_dataframe(spark, rows, REPORT_SCHEMA)
