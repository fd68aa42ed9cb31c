"""Jobs that split labelled subscribers, train and save classifiers, and run batch scoring."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from celltrail.learning import routines, training
from celltrail.learning.classifier import Classifier
from celltrail.learning.encoding import FeatureEncoding
from celltrail.learning.families import FAMILIES, Candidate
from celltrail.learning.splits import build_labelled_examples
from celltrail.plans import apps, devices
from celltrail.plans.labels import get_consistent_labels
from celltrail.plans.records import empty_as_null
from celltrail.settings import Settings, overridden
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import frees_scratch, handed_out, materialise
from celltrail.sources.storage import join_path, require_absent, write_and_read_back
from celltrail.sources.tables import read_parquet_as


class Trained(NamedTuple):
    """Training output: the selected candidate, metrics for all candidates, and the saved model's per-example scores."""

    chosen: Candidate
    report: DataFrame
    scores: DataFrame

    def handed_out(self) -> "Trained":
        return self._replace(scores=handed_out(self.scores))


def _read_labels(spark: SparkSession, path: str) -> DataFrame:
    return get_consistent_labels(read_parquet_as(spark, path, "label_lines"))


def _load_app_terms(spark: SparkSession, path: str) -> DataFrame:
    usage_events_df = apps.get_usage_events(read_parquet_as(spark, path, "app_logs"))
    return apps.filter_active(apps.count_terms(usage_events_df)).select(
        SUBSCRIBER, "n_logs", "terms"
    )


def _load_routine_terms(
    spark: SparkSession, path: str, encoding: FeatureEncoding
) -> DataFrame:
    return routines.build_routine_terms(
        empty_as_null(read_parquet_as(spark, path, "call_records")), encoding
    )


@frees_scratch
def split_labelled(
    spark: SparkSession, input_path: str, labels_path: str, output_path: str
) -> DataFrame:
    """Write the dataset split and cross-validation fold for each active, labelled device."""
    require_absent(spark, output_path)
    active_df = apps.filter_active(
        devices.count_distinct_logs(read_parquet_as(spark, input_path, "app_logs"))
    )
    return write_and_read_back(
        build_labelled_examples(active_df, _read_labels(spark, labels_path)),
        output_path,
    )


@frees_scratch
def train_on_apps(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    output_path: str,
    families: Sequence[str] = FAMILIES,
) -> Trained:
    """Tune model families on app usage, and save the best 'classifier' with a 'report' of all candidates."""
    require_absent(spark, output_path)
    return _train(
        _load_app_terms(spark, input_path),
        _read_labels(spark, labels_path),
        output_path,
        families,
    ).handed_out()


@frees_scratch
def train_on_routines(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    output_path: str,
    families: Sequence[str] = ("forest",),
) -> Trained:
    """Tune model families on clusters and weekly activity from call records, and save the best model with a report."""
    require_absent(spark, output_path)
    encoding = routines.encoding(Settings.of(spark))
    terms_df = _load_routine_terms(spark, input_path, encoding)
    return _train(
        terms_df, _read_labels(spark, labels_path), output_path, families, encoding
    ).handed_out()


def _train(
    terms_df: DataFrame,
    labels_df: DataFrame,
    output_path: str,
    families: Sequence[str],
    encoding: FeatureEncoding | None = None,
) -> Trained:
    spark = terms_df.sparkSession
    examples_df = materialise(build_labelled_examples(terms_df, labels_df))
    tuning_results = training.train(examples_df, families, encoding)
    classifier = training.select_best_result(tuning_results).classifier
    classifier.save(spark, join_path(output_path, "classifier"))
    report_df = write_and_read_back(
        training.report(spark, tuning_results), join_path(output_path, "report")
    )
    is_test = (col("subset") == "test").alias("is_test")
    scores_df = classifier.score(examples_df).select(
        SUBSCRIBER, "label", is_test, "score", "prediction"
    )
    return Trained(classifier.candidate, report_df, scores_df)


@frees_scratch
def predict(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    labels_path: str | None = None,
) -> DataFrame:
    """Score every active device with a saved classifier, including known labels where available.

    The input type must match the training data: app logs, or call records for a classifier trained on routines.
    """
    require_absent(spark, output_path)
    classifier = Classifier.load(spark, join_path(model_path, "classifier"))
    if classifier.encoding.hash_buckets is None:
        terms_df = _load_routine_terms(spark, input_path, classifier.encoding)
    else:
        with overridden(spark, hash_buckets=classifier.encoding.hash_buckets):
            terms_df = _load_app_terms(spark, input_path)
    return write_and_read_back(
        _predict(
            classifier,
            terms_df,
            _read_labels(spark, labels_path) if labels_path else None,
        ),
        output_path,
    )


@frees_scratch
def train_and_predict(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    output_path: str,
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Train and save a classifier on app usage, then write 'predictions' for every active device alongside it.

    The logs are read once and reused for both steps.
    """
    require_absent(spark, output_path)
    terms_df = materialise(_load_app_terms(spark, input_path))
    labels_df = materialise(_read_labels(spark, labels_path))
    _train(terms_df, labels_df, output_path, families)
    classifier = Classifier.load(spark, join_path(output_path, "classifier"))
    return write_and_read_back(
        _predict(classifier, terms_df, labels_df), join_path(output_path, "predictions")
    )


def _predict(
    classifier: Classifier, terms_df: DataFrame, labels_df: DataFrame | None
) -> DataFrame:
    if labels_df is None:
        scoring_df = terms_df.withColumn("label", lit(None).cast("int"))
    else:
        scoring_df = terms_df.join(labels_df, SUBSCRIBER, "left")
    return classifier.score(scoring_df.withColumnRenamed("label", "known_label")).drop(
        "terms"
    )
