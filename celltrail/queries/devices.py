"""Device and GPS queries over the app logs."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.jobs import features
from celltrail.operators.outliers import MULTIVARIATE, VECTORIZED
from celltrail.plans import gps
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import read_table, table_path


def device_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per device, covering logs, apps, GPS fixes, sessions and the minimum activity check."""
    return features.build_device_profiles(
        spark, table_path(data_dir, "app_logs"), scratch_path(spark)
    )


def device_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each active device's readings after speed validation and after outlier removal, with their centre."""
    device_features = features.build_device_features(
        spark, table_path(data_dir, "app_logs"), scratch_path(spark)
    )
    return device_features.drop("app_counts")


def gps_speed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as missing, out of range, unplaced, too fast or valid."""
    return gps.validate_speeds(read_table(spark, data_dir, "app_logs"))


def gps_track_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reading is reachable from the last accepted reading."""
    return gps.clean_gps_tracks(read_table(spark, data_dir, "app_logs"))


def gps_outliers_multivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the least likely 10% of each device's readings under a single full-covariance Gaussian."""
    return gps.compute_outlier_scores(
        read_table(spark, data_dir, "app_logs"), MULTIVARIATE
    )


def gps_outliers_vectorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the least likely 10% of each device's readings, modelling the coordinates as independent Gaussians."""
    return gps.compute_outlier_scores(
        read_table(spark, data_dir, "app_logs"), VECTORIZED
    )


def gps_mixture_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture with up to three components to each device's positions."""
    return gps.fit_place_mixtures(read_table(spark, data_dir, "app_logs"))


def gps_dense_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's places as connected high-density regions, without choosing k."""
    return gps.find_dense_places(read_table(spark, data_dir, "app_logs"))


def sampled_gps_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three centres to a sample of each device's readings and evaluate the cost on all its readings."""
    return gps.cluster_sampled_fixes(read_table(spark, data_dir, "app_logs"))
