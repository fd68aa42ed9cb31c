"""Queries for per-key clustering inputs, cost curves and results."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.jobs import features
from celltrail.operators.clustering import compute_cost_curves
from celltrail.plans import places, vectors
from celltrail.plans.records import with_coordinates
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import read_table, table_path


def weighted_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's distinct weighted points, the input to geo clustering."""
    return places.get_weighted_points(
        with_coordinates(read_table(spark, data_dir, "call_records"))
    )


def top_places_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic baseline cost curve for choosing k, using each subscriber's top positions as centres."""
    return places.top_places_elbow(
        places.get_visited_positions(read_table(spark, data_dir, "call_records"))
    )


def geo_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's k-means cost and centres for every k, excluding invalid coordinates."""
    return compute_cost_curves(
        places.get_visited_positions(read_table(spark, data_dir, "call_records")),
        SUBSCRIBER,
    )


def validated_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each subscriber's positions using only records that pass speed validation."""
    return places.cluster_validated_positions(
        read_table(spark, data_dir, "call_records")
    )


def subscriber_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each subscriber's geo clusters and assign every visited position to one."""
    return features.learn_places(
        spark, table_path(data_dir, "call_records"), scratch_path(spark)
    )


def cluster_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined table of geo and behaviour cluster features per subscriber."""
    return features.build_cluster_features(
        spark, table_path(data_dir, "call_records"), scratch_path(spark)
    )


def grouped_vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the precomputed 64-dimensional embeddings and choose k for each label."""
    return vectors.cluster_vectors(
        read_table(spark, data_dir, "embeddings"), "label", "embedding", dimensions=64
    )
