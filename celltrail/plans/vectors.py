"""Per-key clustering of precomputed feature vectors."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, forall, size

from celltrail.operators.clustering import choose_clusters
from celltrail.sources.scratch import materialise


def cluster_vectors(
    df: DataFrame, key: str, vector_column: str, dimensions: int
) -> DataFrame:
    """Return the cluster count, error and centres per key. Rows with a null key or an invalid vector are skipped."""
    is_valid_vector = (size(vector_column) == dimensions) & forall(
        vector_column, lambda value: F.abs(value) < math.inf
    )
    points = (
        df.filter(col(key).isNotNull() & is_valid_vector)
        .groupBy(key, col(vector_column).cast("array<double>").alias("features"))
        .agg(count("*").alias("weight"))
    )
    column_mapping = {
        "n_points": "n_vectors",
        "k": "n_clusters",
        "cost": "cluster_error",
    }
    return choose_clusters(materialise(points), key).withColumnsRenamed(column_mapping)
