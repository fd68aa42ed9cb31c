"""App usage feature queries."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.jobs import features
from celltrail.plans import apps
from celltrail.plans.labels import get_consistent_labels
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import read_table, table_path


def app_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hashed term-frequency matrix of app usage, with one row per subscriber and app."""
    return features.build_term_vectors(
        spark, table_path(data_dir, "app_logs"), scratch_path(spark)
    )


def app_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each active device's app usage."""
    return apps.tf_idf(apps.count_app_usage(read_table(spark, data_dir, "app_logs")))


def app_chi_square_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 50 apps by chi-square association with the label."""
    labels = get_consistent_labels(read_table(spark, data_dir, "label_lines"))
    return apps.select_apps_by_chi_square(
        apps.count_app_usage(read_table(spark, data_dir, "app_logs")), labels
    )


def dense_app_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense usage vector over the 50 most used apps for each active device."""
    return features.build_dense_vectors(
        spark, table_path(data_dir, "app_logs"), scratch_path(spark)
    )
