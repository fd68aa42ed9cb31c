"""Queries that train and apply classifiers to predict whether a subscriber has a regular workplace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from celltrail.jobs import modelling
from celltrail.learning.evaluation import compute_calibration, compute_positive_rates
from celltrail.learning.families import FAMILIES
from celltrail.plans.behaviour import cluster_features
from celltrail.plans.labels import get_consistent_labels
from celltrail.plans.records import empty_as_null
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import read_table, table_paths


def _train(spark: SparkSession, data_dir: str, *families: str) -> modelling.Trained:
    logs_path, labels_path = table_paths(data_dir, "app_logs", "label_lines")
    return modelling.train_on_apps(
        spark, logs_path, labels_path, scratch_path(spark), families
    )


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split active labelled devices into fit, validation and test sets and three cross-validation folds."""
    return modelling.split_labelled(
        spark, *table_paths(data_dir, "app_logs", "label_lines"), scratch_path(spark)
    )


def linear_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled devices on app usage with a cross-validated logistic regression."""
    best, _, scores_df = _train(spark, data_dir, "linear")
    return scores_df.withColumns(
        {"regularization": lit(best.setting), "elastic_net": lit(best.elastic_net)}
    )


def bayes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled devices on app usage with a cross-validated naive Bayes model."""
    best, _, scores_df = _train(spark, data_dir, "bayes")
    return scores_df.withColumn("smoothing", lit(best.setting))


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled devices on app usage with a random forest, tuning depth on the validation set."""
    best, _, scores_df = _train(spark, data_dir, "forest")
    return scores_df.withColumn("max_depth", lit(int(best.setting)))


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled devices on app usage with gradient-boosted trees, tuning depth on the validation set."""
    best, _, scores_df = _train(spark, data_dir, "boosted")
    return scores_df.withColumn("max_depth", lit(int(best.setting)))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for all candidates in the four model families, and test metrics for each one's best."""
    return _train(spark, data_dir, *FAMILIES).report


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group naive Bayes test scores into ten bins, with precision and recall at each bin's threshold."""
    return compute_calibration(
        _train(spark, data_dir, "bayes").scores.filter("is_test")
    )


def prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a naive Bayes model, then score every active device, labelled or not."""
    logs_path, labels_path = table_paths(data_dir, "app_logs", "label_lines")
    return modelling.train_and_predict(
        spark, logs_path, labels_path, scratch_path(spark), ["bayes"]
    )


def cluster_feature_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled subscribers with a random forest using only cluster and weekly activity features."""
    input_paths = table_paths(data_dir, "call_records", "label_lines")
    best, _, scores_df = modelling.train_on_routines(
        spark, *input_paths, scratch_path(spark)
    )
    return scores_df.withColumn("max_depth", lit(int(best.setting)))


def cluster_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of labelled subscribers with a regular workplace, by geo and behaviour cluster count."""
    features_df = cluster_features(
        empty_as_null(read_table(spark, data_dir, "call_records"))
    )
    labelled_df = features_df.join(
        get_consistent_labels(read_table(spark, data_dir, "label_lines")), SUBSCRIBER
    )
    return compute_positive_rates(
        labelled_df, ["number_geo_clusters", "number_beh_clusters"]
    )
