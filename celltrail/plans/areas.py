"""Traffic metrics by area. Areas are defined by a table of centres with ``area_id``, ``lat`` and ``lon``.

Records are pre-aggregated by position before computing distances, so each cell tower is assigned once, not per record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from celltrail.functions.geo import squared_distance_degrees
from celltrail.functions.parsing import is_incoming, is_outgoing
from celltrail.functions.times import hour_start
from celltrail.operators.nearest import with_nearest
from celltrail.operators.skew import salted_join
from celltrail.plans.mobility import infer_home_and_work
from celltrail.plans.records import filter_valid_position, filter_valid_time
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise

MEAN_COLUMNS = ("mean_lat", "mean_lon")
LOAD_COUNT_COLUMNS = ("n_records", "n_in", "n_out")


def get_weighted_positions(records: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct valid positions, optionally grouped by ``keys``, with their record count as ``weight``."""
    return (
        filter_valid_position(records)
        .groupBy(*keys, "lat", "lon")
        .agg(count("*").alias("weight"))
    )


def with_nearest_area(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the nearest ``area_id`` and the ``squared_distance`` to it, breaking ties by the smallest ID."""
    matched = with_nearest(points, areas, "area_id").filter("nearest IS NOT NULL")
    return matched.selectExpr(
        "* EXCEPT (nearest)",
        "nearest.id AS area_id",
        "nearest.cost AS squared_distance",
    )


def _aggregate_by_area(
    assigned: DataFrame, areas: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each area's centre, record count, cost and mean position. Empty areas get zeros and their centre as the mean.

    The areas are unioned in as null-weight rows to avoid a join after the aggregation.
    """
    centres = areas.withColumnsRenamed({"lat": "area_lat", "lon": "area_lon"})
    return (
        assigned.unionByName(centres, allowMissingColumns=True)
        .groupBy("area_id")
        .agg(
            expr("max(area_lat) AS lat"),
            expr("max(area_lon) AS lon"),
            expr("coalesce(sum(weight), 0) AS n_records"),
            *extra_aggs,
            expr("coalesce(sum(weight * squared_distance), 0) AS cost"),
            expr(
                "coalesce(sum(weight * lat) / sum(weight), max(area_lat)) AS mean_lat"
            ),
            expr(
                "coalesce(sum(weight * lon) / sum(weight), max(area_lon)) AS mean_lon"
            ),
        )
    )


def summarise_areas(
    positions: DataFrame, areas: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Assign weighted positions to the nearest area and return each area's ``n_records``, ``cost`` and mean position.

    ``extra_aggs`` are additional aggregate expressions over any other columns of the positions or the areas.
    """
    return _aggregate_by_area(with_nearest_area(positions, areas), areas, *extra_aggs)


def run_lloyd_iteration(positions: DataFrame, centres: DataFrame) -> DataFrame:
    """Run one iteration of Lloyd's algorithm. ``has_moved`` flags centres that moved more than ``tolerance``."""
    has_moved = f"hypot(mean_lat - lat, mean_lon - lon) > {Settings.of(positions).tolerance} AS has_moved"
    return summarise_areas(positions, centres).selectExpr(
        "area_id", "mean_lat AS lat", "mean_lon AS lon", has_moved
    )


def compute_area_costs(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each area's record and subscriber counts, its cost, and the centroid of its records."""
    subscriber_count = count_distinct(SUBSCRIBER).alias("n_subscribers")
    return summarise_areas(
        get_weighted_positions(records, SUBSCRIBER), areas, subscriber_count
    ).drop("lat", "lon")


def compute_silhouette_scores(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the mean silhouette score of each non-empty area using squared distances.

    Pairwise distances are not needed: a point's mean squared distance to an area's records equals its squared distance
    to their centroid plus their variance.
    """
    assigned = materialise(with_nearest_area(get_weighted_positions(records), areas))
    n = col("n_records")
    variance = greatest(
        col("cost") / n - squared_distance_degrees(MEAN_COLUMNS), lit(0.0)
    ).alias("variance")
    clusters = materialise(
        _aggregate_by_area(assigned, areas)
        .filter(n > 0)
        .select("area_id", "n_records", *MEAN_COLUMNS, variance)
    )
    centroids = clusters.withColumnsRenamed({"mean_lat": "lat", "mean_lon": "lon"})
    points = with_nearest(
        salted_join(assigned, clusters, ["area_id"]),
        centroids,
        "area_id",
        "variance",
        "area_id",
    )
    intra_dist = try_divide(
        n * (squared_distance_degrees(MEAN_COLUMNS) + col("variance")), n - 1
    )
    inter_dist = col("nearest.cost")
    silhouette = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    return points.groupBy("area_id", "n_records").agg(
        (F.sum(col("weight") * silhouette) / n).alias("silhouette")
    )


def compute_commute_flows(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Count subscribers per home and work area pair. ``n_moving`` counts those whose home and work positions differ."""
    routes = (
        infer_home_and_work(records)
        .dropna()
        .groupBy("home_lat", "home_lon", "work_lat", "work_lon")
        .count()
    )
    for place_type in ("home", "work"):
        endpoints = routes.withColumns(
            {"lat": col(f"{place_type}_lat"), "lon": col(f"{place_type}_lon")}
        )
        routes = with_nearest_area(endpoints, areas).select(
            *routes.columns, col("area_id").alias(f"{place_type}_area_id")
        )
    has_commute = expr("home_lat != work_lat OR home_lon != work_lon")
    return routes.groupBy("home_area_id", "work_area_id").agg(
        F.sum("count").alias("n_subscribers"),
        F.sum(when(has_commute, col("count")).otherwise(0)).alias("n_moving"),
    )


def compute_hourly_load(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Count total, incoming and outgoing records per area and hour."""
    tower_loads = (
        filter_valid_time(filter_valid_position(records))
        .groupBy("lat", "lon", hour_start("datetime").alias("hour_start"))
        .agg(
            count("*").alias("n_records"),
            count_if(is_incoming()).alias("n_in"),
            count_if(is_outgoing()).alias("n_out"),
        )
    )
    return add_loads(with_nearest_area(tower_loads, areas))


def add_loads(loads: DataFrame) -> DataFrame:
    """Sum the load counts by area and hour."""
    return loads.groupBy("area_id", "hour_start").agg(
        *(F.sum(name).alias(name) for name in LOAD_COUNT_COLUMNS)
    )


def update_centres_incrementally(positions: DataFrame, centres: DataFrame) -> DataFrame:
    """Update each centre to the weighted mean of its ``n_records`` existing points and its newly assigned positions."""
    batch_weight = "coalesce(try_divide(n_records, n_earlier + n_records), 0)"
    return summarise_areas(
        positions, centres, expr("max(n_records) AS n_earlier")
    ).selectExpr(
        "area_id",
        f"(1 - {batch_weight}) * lat + {batch_weight} * mean_lat AS lat",
        f"(1 - {batch_weight}) * lon + {batch_weight} * mean_lon AS lon",
        "n_earlier + n_records AS n_records",
    )
