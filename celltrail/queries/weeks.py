"""Queries for weekly activity features, week clustering and subscriber segmentation."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.jobs import features
from celltrail.plans import behaviour, weekly
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import read_table, table_path


def weekly_activity_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming and outgoing events per subscriber, week number and weekday, as two map columns."""
    return weekly.build_activity_maps(read_table(spark, data_dir, "call_records"))


def weekly_activity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 18 weekly columns with inactive weekdays as null, so only fully observed days and weeks have totals."""
    return weekly.build_activity_columns(
        read_table(spark, data_dir, "call_records"), silent_as_null=True
    )


def weekly_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector of 18 counts per subscriber and week number for behaviour clustering."""
    return weekly.build_feature_vectors(read_table(spark, data_dir, "call_records"))


def iso_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 18 weekly columns per ISO year and week, for histories longer than a year."""
    return features.build_week_features(
        spark, table_path(data_dir, "call_records"), scratch_path(spark)
    )


def weekly_routine_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the similarity between each subscriber's consecutive working weeks."""
    return weekly.compute_routine_stability(
        weekly.count_by_calendar_week(read_table(spark, data_dir, "call_records"))
    )


def unusual_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's distance from the subscriber's typical week and flag the furthest 10% as outliers."""
    return weekly.unusual_weeks(read_table(spark, data_dir, "call_records")).drop(
        "features"
    )


def usual_week_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subscriber's working-week clusters after dropping the most outlying 10% of their weeks."""
    return behaviour.cluster_inlier_weeks(read_table(spark, data_dir, "call_records"))


def behaviour_week_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each subscriber's weeks to behaviour clusters, such as usual, busy or away."""
    return behaviour.assign_week_clusters(read_table(spark, data_dir, "call_records"))


def population_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all subscribers by working-week activity pattern and return each subscriber's segment."""
    return features.segment_population(
        spark, table_path(data_dir, "call_records"), scratch_path(spark)
    )


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subscriber's five nearest neighbours by working-week activity pattern."""
    return behaviour.find_similar_subscribers(
        read_table(spark, data_dir, "call_records")
    )
