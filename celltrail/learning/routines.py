"""Subscriber routine features derived only from call records, for subscribers without app logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from celltrail.learning.encoding import FeatureEncoding
from celltrail.plans.behaviour import Profiles
from celltrail.plans.mobility import is_home_time, is_work_time
from celltrail.plans.places import summarise_top_places
from celltrail.plans.records import trail
from celltrail.plans.weekly import (
    COUNT_COLUMNS,
    compute_routine_stability,
    normalise_counts,
)
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER

GEO_FEATURES = (
    "n_points",
    "number_geo_clusters",
    "geo_error_per_point",
    "first_place_share",
    "second_place_share",
    "main_places_apart",
)
BEHAVIOUR_FEATURES = ("n_weeks", "number_beh_clusters", "beh_error_per_week")
WEEKLY_FEATURES = ("mean_similarity", *(f"share_{name}" for name in COUNT_COLUMNS))
FEATURES = GEO_FEATURES + BEHAVIOUR_FEATURES + WEEKLY_FEATURES
HOURLY_FEATURES = ("work_time_share", "workplace_share", "workplace_contrast")


def encoding(settings: Settings) -> FeatureEncoding:
    """Return an unweighted encoding of ``FEATURES``, followed by ``HOURLY_FEATURES`` if ``hourly_features`` is set."""
    n_features = len(FEATURES) + settings.hourly_features * len(HOURLY_FEATURES)
    return FeatureEncoding(list(range(n_features)), [1.0] * n_features)


def build_routine_terms(
    records: DataFrame, feature_encoding: FeatureEncoding
) -> DataFrame:
    """Build each subscriber's ``terms`` for an :func:`encoding`. Values are non-negative, as naive Bayes requires."""
    profiles = Profiles.of(records)
    features = (
        profiles.cluster_features()
        .join(
            summarise_top_places(profiles.points.filter("weight > 0"), profiles.places),
            SUBSCRIBER,
            "left",
        )
        .join(
            compute_routine_stability(profiles.weeks).select(
                SUBSCRIBER, "mean_similarity"
            ),
            SUBSCRIBER,
            "left",
        )
        .join(normalise_counts(profiles.weeks), SUBSCRIBER, "left")
        .withColumn("geo_error_per_point", try_divide("geo_cluster_error", "n_points"))
        .withColumn("beh_error_per_week", try_divide("beh_cluster_error", "n_weeks"))
        .withColumns(
            {
                f"share_{name}": col("shares")[index]
                for index, name in enumerate(COUNT_COLUMNS)
            }
        )
    )
    if len(feature_encoding.terms) > len(FEATURES):
        features = features.join(
            _compute_working_hour_features(records), SUBSCRIBER, "left"
        )
    values = array(
        *(
            col((FEATURES + HOURLY_FEATURES)[term]).cast("double")
            for term in feature_encoding.terms
        )
    )
    return features.select(
        SUBSCRIBER, map_from_arrays(lit(feature_encoding.terms), values).alias("terms")
    )


def _compute_working_hour_features(records: DataFrame) -> DataFrame:
    """Compute each subscriber's share of events in working hours, and how specific one location is to those hours."""
    work_count = col("at_work")
    non_work_count = col("n") - col("at_work")
    return (
        trail(records)
        .groupBy(SUBSCRIBER, "lat", "lon")
        .agg(
            count("*").alias("n"),
            count_if(is_work_time("datetime")).alias("at_work"),
            count_if(is_home_time("datetime")).alias("at_night"),
        )
        .groupBy(SUBSCRIBER)
        .agg(
            (F.sum(work_count) / F.sum("n")).alias("work_time_share"),
            try_divide(
                F.max(when(col("at_night") == 0, work_count)), F.sum(work_count)
            ).alias("workplace_share"),
            (greatest(F.max(work_count - non_work_count), lit(0)) / F.sum("n")).alias(
                "workplace_contrast"
            ),
        )
    )
