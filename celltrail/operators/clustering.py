"""Per-key k-means, with the number of clusters selected by the largest drop in cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    inline,
    lit,
    struct,
)

from celltrail.functions.vectors import nearest_centre
from celltrail.kernels.kmeans import KMeans
from celltrail.operators.fitting import fit_per_key
from celltrail.operators.skew import salted_join
from celltrail.settings import Settings


def candidate_k_values(settings: Settings) -> range:
    """Return the values of k to evaluate."""
    return range(settings.min_clusters, settings.max_clusters + 1)


def select_k_by_cost_drop(
    costs: Column, k_values: Sequence[int], decimals: int | None = None
) -> Column:
    """Select the k with the largest cost drop from the previous k. Ties go to the larger k; the first is never chosen.

    ``costs`` is an array with one cost for each of ``k_values``. Drops are compared after rounding to ``decimals``.
    """
    drops = (costs[index - 1] - costs[index] for index in range(1, len(k_values)))
    candidates = (
        struct(
            (drop if decimals is None else F.round(drop, decimals)).alias("drop"),
            lit(k).alias("k"),
        )
        for drop, k in zip(drops, k_values[1:])
    )
    return array_max(array(*candidates))["k"]


def compute_cost_curves(
    points: DataFrame, key: str, k_values: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per key and ``k`` with the final ``centres`` and ``cost`` (weighted sum of squared distances).

    ``points`` is a materialised table of ``key``, distinct ``features`` and their ``weight``. A key with fewer than k
    points gets one centre per point.
    """
    fitted = _fit(points, key, k_values).select(
        key, "n_points", "n_distinct", inline("models")
    )
    return fitted.select(
        key,
        col("size").alias("k"),
        "n_points",
        "n_distinct",
        col("score").alias("cost"),
        array_distinct("parameters").alias("centres"),
    )


def choose_clusters(points: DataFrame, key: str) -> DataFrame:
    """Return each key's ``n_points``, selected ``k`` with its ``cost`` and ``centres``, and ``costs`` for all k."""
    k_values = candidate_k_values(Settings.of(points))
    costs = col("models.score")
    selected_model = col("models")[col("k") - k_values[0]]
    return (
        _fit(points, key, k_values)
        .withColumn("k", select_k_by_cost_drop(costs, k_values))
        .select(
            key,
            "n_points",
            "k",
            selected_model["score"].alias("cost"),
            costs.alias("costs"),
            array_distinct(selected_model["parameters"]).alias("centres"),
        )
    )


def _fit(points: DataFrame, key: str, k_values: Sequence[int] | None) -> DataFrame:
    settings = Settings.of(points)
    estimator = KMeans(
        k_values or candidate_k_values(settings),
        settings.max_iterations,
        settings.tolerance,
    )
    return fit_per_key(points, key, estimator)


def assign_clusters(df: DataFrame, models: DataFrame, key: str) -> DataFrame:
    """Add the key's ``k`` and the nearest ``cluster``, its ``centre`` and the ``squared_distance`` to each row.

    ``df`` is a materialised table with a ``features`` column.
    """
    joined = salted_join(df, models.select(key, "k", "centres"), [key])
    return joined.withColumn("nearest", nearest_centre("features", "centres")).select(
        *df.columns,
        "k",
        col("nearest.index").alias("cluster"),
        col("centres")[col("nearest.index")].alias("centre"),
        "nearest.squared_distance",
    )
