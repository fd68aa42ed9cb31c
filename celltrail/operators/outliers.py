"""Fits a Gaussian to each key's positions and flags the least likely fraction as outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    lit,
    row_number,
    var_pop,
    when,
)

from celltrail.functions.statistics import floor_fraction
from celltrail.operators.ordered import build_ordered
from celltrail.operators.skew import deduplicate_and_split_hot_keys
from celltrail.sources.scratch import materialise

MULTIVARIATE = "GaussianMultivariate"
VECTORIZED = "GaussianVectorized"
METHODS = (MULTIVARIATE, VECTORIZED)
VARIANCE_FLOOR = 1e-6
SCORE_DECIMALS = 6


def validate_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(
            f"unknown outlier method {method!r}; choose {' or '.join(METHODS)}"
        )


def flag_outliers(
    df: DataFrame, key: str, id_col: str, method: str, fraction: float
) -> DataFrame:
    """Deduplicate the rows and add ``score`` and ``is_outlier``.

    ``df`` has non-null ``key``, ``lat`` and ``lon``, and rows with the same ``id_col`` are duplicates. The score is
    the squared Mahalanobis distance from the key's mean, using the full covariance for ``MULTIVARIATE`` and a
    diagonal covariance for ``VECTORIZED``. Of a key's n rows, the ``floor(n * fraction)`` with the highest scores
    are outliers. Scores are compared at six decimal places, and on ties the larger id is flagged first.

    Regular keys need one shuffle, shared by their moments and ranks. For hot keys, moments are computed with an
    aggregation and ranks with a sliced window.
    """
    validate_method(method)
    moments = _moment_aggregates(method)
    order = ("rounded_score", id_col)
    key_window = Window.partitionBy(key)
    regular_df, hot_df = deduplicate_and_split_hot_keys(df, key)
    ranked = _with_outlier_score(
        regular_df.withColumns(
            {name: agg.over(key_window) for name, agg in moments.items()}
        )
    )
    ranked = ranked.withColumn("rank", row_number().over(key_window.orderBy(*order)))
    if hot_df is not None:
        # Materialise so that every pass sees bit-identical scores. MAX_HOT_KEYS bounds the broadcast.
        hot_moments = materialise(
            hot_df.groupBy(key).agg(*(agg.alias(name) for name, agg in moments.items()))
        )
        scored = _with_outlier_score(hot_df.join(broadcast(hot_moments), key))
        ranked = ranked.unionByName(
            build_ordered(scored, key, order).with_running_sum("rank", lit(1)).result()
        )
    is_outlier = col("rank") > col("n") - floor_fraction("n", fraction)
    return ranked.select(*df.columns, "score", is_outlier.alias("is_outlier"))


def _moment_aggregates(method: str) -> dict[str, Column]:
    moments = {"n": count("*")}
    for axis in ("lat", "lon"):
        moments |= {f"{axis}_mean": avg(axis), f"{axis}_variance": var_pop(axis)}
        moments |= {f"{axis}_min": F.min(axis), f"{axis}_max": F.max(axis)}
    if method == MULTIVARIATE:
        moments["covariance"] = covar_pop("lat", "lon")
    return moments


def _with_outlier_score(df: DataFrame) -> DataFrame:
    def subtract_mean(axis: str) -> Column:
        # The mean of identical values can differ from them due to floating-point rounding.
        varies = col(f"{axis}_min") < col(f"{axis}_max")
        return when(varies, col(axis) - col(f"{axis}_mean")).otherwise(0.0)

    lat_variance = col("lat_variance") + VARIANCE_FLOOR
    lon_variance = col("lon_variance") + VARIANCE_FLOOR
    covariance = col("covariance") if "covariance" in df.columns else lit(0.0)
    # Decompose the distance into a latitude term and a term for longitude conditional on latitude.
    slope = covariance / lat_variance
    lat_delta = subtract_mean("lat")
    lon_residual = subtract_mean("lon") - slope * lat_delta
    score = lat_delta * lat_delta / lat_variance + lon_residual * lon_residual / (
        lon_variance - slope * covariance
    )
    return df.withColumn("score", score).withColumn(
        "rounded_score", F.round("score", SCORE_DECIMALS)
    )
