"""Clustering of working-week activity patterns, per subscriber and across all subscribers."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from celltrail.functions.vectors import nearest_centre
from celltrail.operators.clustering import assign_clusters, choose_clusters
from celltrail.operators.neighbours import nearest_neighbours
from celltrail.plans import places, weekly
from celltrail.plans.records import with_coordinates
from celltrail.plans.weekly import (
    ISO_WEEK_KEY,
    build_feature_vectors,
    unusual_weeks,
    compute_workday_shares,
)
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise

RESULT_COLUMN_MAPPING = {
    "n_points": "n_weeks",
    "k": "number_beh_clusters",
    "cost": "beh_cluster_error",
}


def _cluster_weeks(weeks: DataFrame) -> DataFrame:
    points = materialise(
        weeks.groupBy(SUBSCRIBER, "features").agg(count("*").alias("weight"))
    )
    return choose_clusters(points, SUBSCRIBER)


def behaviour_clusters(records: DataFrame) -> DataFrame:
    """Return each subscriber's week cluster count, error and centres. Weeks are merged across years by week number."""
    return _cluster_weeks(build_feature_vectors(records)).withColumnsRenamed(
        RESULT_COLUMN_MAPPING
    )


def cluster_inlier_weeks(records: DataFrame) -> DataFrame:
    """Cluster each subscriber's ISO weeks, excluding outliers so that one anomalous week does not form its own cluster."""
    return _cluster_weeks(
        unusual_weeks(records).filter("NOT is_outlier")
    ).withColumnsRenamed(RESULT_COLUMN_MAPPING)


def assign_week_clusters(records: DataFrame) -> DataFrame:
    """Assign each of a subscriber's ISO weeks to a cluster, which may represent typical, busy or away weeks."""
    weeks = materialise(build_feature_vectors(records, by_year=True))
    assigned = assign_clusters(weeks, _cluster_weeks(weeks), SUBSCRIBER)
    return assigned.select(
        *ISO_WEEK_KEY, "features", "k", col("cluster").alias("week_type"), "centre"
    )


def fit_segment_model(workday_shares: DataFrame) -> DataFrame:
    """Cluster all subscribers' workday shares. Return one row with the selected ``k``, its ``centres`` and all ``costs``.

    The whole population shares a single key, whose fit is distributed across tasks regardless of size.
    """
    points = workday_shares.groupBy(col("shares").alias("features")).agg(
        count("*").alias("weight")
    )
    return choose_clusters(
        materialise(points.withColumn("population", lit(0))), "population"
    ).drop("population")


def assign_segments(workday_shares: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each subscriber to the nearest ``segment``. The single-row model is read through scalar subqueries."""
    segment = nearest_centre("shares", "centres")["index"]
    return (
        workday_shares.withColumns(
            {
                "k": model.select("k").scalar(),
                "centres": model.select("centres").scalar(),
            }
        )
        .withColumn("segment", segment)
        .select(
            SUBSCRIBER,
            "shares",
            "k",
            "segment",
            col("centres")[col("segment")].alias("centre"),
        )
    )


def find_similar_subscribers(records: DataFrame, n_neighbours: int = 5) -> DataFrame:
    """Find each subscriber's nearest neighbours by workday shares."""
    return nearest_neighbours(
        materialise(compute_workday_shares(records)), SUBSCRIBER, "shares", n_neighbours
    )


class Profiles(NamedTuple):
    """Materialised inputs for all cluster and weekly features, built from two column-pruned scans of the records."""

    points: DataFrame  # Points for all subscribers, including zero-weight points
    places: DataFrame  # Geo clusters fitted to the points with positive weight
    weeks: DataFrame  # Counts per calendar week

    @classmethod
    def of(cls, records: DataFrame) -> "Profiles":
        points = places.get_all_weighted_points(with_coordinates(records))
        points = materialise(points.select(SUBSCRIBER, "features", "weight"))
        models = materialise(choose_clusters(points.filter("weight > 0"), SUBSCRIBER))
        return cls(points, models, materialise(weekly.count_by_calendar_week(records)))

    def cluster_features(self) -> DataFrame:
        geo = self.places.withColumnsRenamed(places.RESULT_NAMES).drop(
            "costs", "centres"
        )
        weeks = _cluster_weeks(
            weekly.build_merged_week_vectors(self.weeks)
        ).withColumnsRenamed(RESULT_COLUMN_MAPPING)
        feature_columns = (
            "number_geo_clusters",
            "geo_cluster_error",
            "number_beh_clusters",
            "beh_cluster_error",
        )
        joined = (
            self.points.select(SUBSCRIBER)
            .distinct()
            .join(geo, SUBSCRIBER, "left")
            .join(weeks, SUBSCRIBER, "left")
        )
        return joined.fillna(0, ["n_points", "n_weeks"]).select(
            SUBSCRIBER, "n_points", "n_weeks", *feature_columns
        )


def cluster_features(records: DataFrame) -> DataFrame:
    """Return the geo and behaviour cluster features for every subscriber, with nulls where there is no data to fit."""
    return Profiles.of(records).cluster_features()
