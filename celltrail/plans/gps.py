"""Validation and place detection for the GPS readings in app logs.

A *fix* is a log with a subscriber and valid coordinates. Duplicate logs are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)

from celltrail.functions.geo import great_circle_metres, is_valid_coordinate
from celltrail.functions.times import exact_seconds_between
from celltrail.kernels.mixture import GaussianMixture
from celltrail.operators.clustering import assign_clusters, compute_cost_curves
from celltrail.operators.fitting import fit_per_key
from celltrail.operators.ordered import with_previous
from celltrail.operators.outliers import MULTIVARIATE, VARIANCE_FLOOR, flag_outliers
from celltrail.operators.patches import with_connected_component
from celltrail.operators.tracks import clean_tracks
from celltrail.plans.places import count_visits
from celltrail.plans.records import filter_with_subscriber
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise


def _select_fixes(logs: DataFrame, *extra: str) -> DataFrame:
    """Select ``log_id``, subscriber, ``lat``, ``lon`` and any ``extra`` columns of each fix, without deduplicating."""
    return (
        filter_with_subscriber(logs)
        .filter(is_valid_coordinate())
        .select("log_id", SUBSCRIBER, "lat", "lon", *extra)
    )


def fixes(logs: DataFrame) -> DataFrame:
    """Return the deduplicated fixes."""
    return _select_fixes(logs).distinct()


def _invalid_reason() -> Column:
    """Return the reason a log cannot be used in a GPS track, or null if it is valid."""
    return (
        when(col("lat").isNull() | col("lon").isNull(), "no_reading")
        .when(~is_valid_coordinate(), "out_of_range")
        .when(col(SUBSCRIBER).isNull() | col("logged_at").isNull(), "unplaced")
    )


def compute_fix_deltas(logs: DataFrame) -> DataFrame:
    """Return each timestamped fix with the ``seconds`` and ``metres`` since the previous fix and a ``too_fast`` flag."""
    sort_columns = "logged_at", "log_id", "lat", "lon"
    lagged = with_previous(
        logs.filter(_invalid_reason().isNull()).select(SUBSCRIBER, *sort_columns),
        SUBSCRIBER,
        sort_columns,
    )
    seconds = exact_seconds_between("previous.logged_at", "logged_at").cast("double")
    too_fast = col("metres") > col("seconds") * Settings.of(logs).max_speed
    # Duplicate logs are adjacent in this sort order, so deduplication needs no extra shuffle.
    return (
        lagged.filter(~col("previous.log_id").eqNullSafe(col("log_id")))
        .withColumns(
            {
                "seconds": seconds,
                "metres": great_circle_metres(("previous.lat", "previous.lon")),
            }
        )
        .withColumn("too_fast", coalesce(too_fast, lit(False)))
        .drop("previous")
    )


def validate_speeds(logs: DataFrame) -> DataFrame:
    """Assign each log the first matching ``status``: no_reading, out_of_range, unplaced, too_fast or valid."""
    status = when(col("too_fast"), "too_fast").otherwise("valid").alias("status")
    invalid_logs = (
        logs.select("log_id", _invalid_reason().alias("status")).dropna().distinct()
    )
    checked_fixes = compute_fix_deltas(logs).select(
        "log_id", status, "seconds", "metres"
    )
    return checked_fixes.unionByName(invalid_logs, allowMissingColumns=True)


def clean_gps_tracks(logs: DataFrame) -> DataFrame:
    """Check each timestamped fix's speed from the last accepted fix, so a GPS spike does not invalidate the next one."""
    timestamped_fixes = _select_fixes(logs.dropna(subset="logged_at"), "logged_at")
    checked_fixes = clean_tracks(
        timestamped_fixes,
        SUBSCRIBER,
        "logged_at",
        "log_id",
        Settings.of(logs).max_speed,
    )
    return checked_fixes.withColumnRenamed("anchor_id", "anchor_log_id")


def compute_outlier_scores(logs: DataFrame, method: str = MULTIVARIATE) -> DataFrame:
    """Score each fix by its distance from the subscriber's fitted Gaussian and flag the least likely as outliers."""
    flagged = flag_outliers(
        _select_fixes(logs),
        SUBSCRIBER,
        "log_id",
        method,
        Settings.of(logs).outlier_fraction,
    )
    return flagged.select("log_id", SUBSCRIBER, "score", "is_outlier")


def fit_place_mixtures(
    logs: DataFrame, n_components: int = 3, min_fixes: int = 50
) -> DataFrame:
    """Fit a Gaussian mixture to each subscriber's fixes to estimate the size and shape of the places they visit."""
    estimator = GaussianMixture(
        n_components, Settings.of(logs).max_iterations, VARIANCE_FLOOR
    )
    fitted = fit_per_key(count_visits(fixes(logs)), SUBSCRIBER, estimator, min_fixes)
    nonzero_components = F.filter("parameters", lambda component: component[0] > 0)
    return fitted.select(SUBSCRIBER, "n_points", inline("models")).select(
        SUBSCRIBER,
        col("n_points").alias("n_fixes"),
        transform(nonzero_components, lambda component: component[0]).alias("weights"),
        transform(nonzero_components, lambda component: F.slice(component, 2, 2)).alias(
            "means"
        ),
        transform(nonzero_components, lambda component: F.slice(component, 4, 3)).alias(
            "covariances"
        ),
        col("score").alias("log_likelihood"),
    )


def find_dense_places(
    logs: DataFrame, cells_per_degree: int = 1000, min_fixes: int = 3
) -> DataFrame:
    """Find each subscriber's connected components of grid cells with at least ``min_fixes``, keyed by smallest cell."""
    cell_y, cell_x = (
        floor(col(axis) * cells_per_degree).cast("int") for axis in ("lat", "lon")
    )
    dense_cells = (
        fixes(logs)
        .groupBy(SUBSCRIBER, cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(
            count("*").alias("n"),
            F.sum("lat").alias("lat_sum"),
            F.sum("lon").alias("lon_sum"),
        )
        .filter(col("n") >= min_fixes)
    )
    return (
        with_connected_component(dense_cells, SUBSCRIBER)
        .groupBy(SUBSCRIBER, "patch.cell_y", "patch.cell_x")
        .agg(
            count("*").alias("n_cells"),
            F.sum("n").alias("n_fixes"),
            (F.sum("lat_sum") / F.sum("n")).alias("centre_lat"),
            (F.sum("lon_sum") / F.sum("n")).alias("centre_lon"),
        )
    )


def cluster_sampled_fixes(
    logs: DataFrame, k: int = 3, sample_size: int = 50
) -> DataFrame:
    """Fit ``k`` centres per subscriber on a deterministic sample for speed, then evaluate their cost on all fixes."""
    all_fixes = materialise(fixes(logs))
    # Spark applies the row_number limit within each input partition first, so hot keys are trimmed before the shuffle.
    sample_rank = row_number().over(
        Window.partitionBy(SUBSCRIBER).orderBy(xxhash64("log_id"), "log_id")
    )
    sample = all_fixes.withColumn("draw", sample_rank).filter(
        col("draw") <= sample_size
    )
    models = materialise(compute_cost_curves(count_visits(sample), SUBSCRIBER, [k]))
    costs = (
        assign_clusters(
            all_fixes.withColumn("features", array("lat", "lon")), models, SUBSCRIBER
        )
        .groupBy(SUBSCRIBER)
        .agg(count("*").alias("n_fixes"), F.sum("squared_distance").alias("cost"))
    )
    fitted = models.select(SUBSCRIBER, col("n_points").alias("n_sampled"), "centres")
    return costs.join(fitted, SUBSCRIBER).select(
        SUBSCRIBER, "n_fixes", "n_sampled", "centres", "cost"
    )
