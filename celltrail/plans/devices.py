"""Per-device aggregates of app logs: activity profiles and cleaned features for modelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from celltrail.functions.geo import is_valid_coordinate
from celltrail.functions.times import exact_seconds_between
from celltrail.operators.outliers import MULTIVARIATE, flag_outliers
from celltrail.operators.sessions import END, START, sessionise
from celltrail.plans.apps import filter_active, get_usage_events, term_vectors
from celltrail.plans.gps import compute_fix_deltas
from celltrail.plans.records import filter_with_subscriber
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise


def count_distinct_logs(logs: DataFrame) -> DataFrame:
    """Count distinct logs per subscriber."""
    return (
        filter_with_subscriber(logs)
        .groupBy(SUBSCRIBER)
        .agg(count_distinct("log_id").alias("n_logs"))
    )


def device_profiles(logs: DataFrame) -> DataFrame:
    """Summarise each device's logs, apps, GPS fixes and sessions, and flag whether it is active enough for modelling.

    Duplicate logs do not affect app counts or sessions, so only the columns needed for the log counts are deduplicated.
    """
    settings = Settings.of(logs)
    logs = filter_with_subscriber(logs)
    log_counts = (
        logs.select("log_id", SUBSCRIBER, is_valid_coordinate().alias("is_fix"))
        .distinct()
        .groupBy(SUBSCRIBER)
        .agg(count("*").alias("n_logs"), count_if("is_fix").alias("n_fixes"))
    )
    app_counts = logs.groupBy(SUBSCRIBER).agg(
        count_distinct("app_name").alias("n_apps")
    )
    session_stats = (
        sessionise(
            logs.dropna(subset="logged_at"),
            SUBSCRIBER,
            "logged_at",
            settings.session_threshold,
            {},
        )
        .groupBy(SUBSCRIBER)
        .agg(
            F.min(START).alias("first_seen"),
            F.max(END).alias("last_seen"),
            count("*").alias("n_sessions"),
            F.sum(exact_seconds_between(START, END))
            .cast("double")
            .alias("session_seconds"),
        )
    )
    is_active = (col("n_logs") >= settings.min_activity).alias("is_active")
    profiles = log_counts.join(app_counts, SUBSCRIBER).select(
        SUBSCRIBER, "n_logs", is_active, "n_apps", "n_fixes"
    )
    return profiles.join(session_stats, SUBSCRIBER, "left").fillna(
        0, ["n_sessions", "session_seconds"]
    )


def device_features(logs: DataFrame, method: str = MULTIVARIATE) -> DataFrame:
    """Return each active device's hashed app counts and the centroid of its fixes after speed and outlier filtering."""
    valid_fixes = materialise(
        compute_fix_deltas(logs)
        .filter("NOT too_fast")
        .select("log_id", SUBSCRIBER, "lat", "lon")
    )
    is_inlier = ~col("is_outlier")
    location_features = (
        flag_outliers(
            valid_fixes,
            SUBSCRIBER,
            "log_id",
            method,
            Settings.of(logs).outlier_fraction,
        )
        .groupBy(SUBSCRIBER)
        .agg(
            count("*").alias("n_valid"),
            count_if(is_inlier).alias("n_kept"),
            avg(when(is_inlier, col("lat"))).alias("centre_lat"),
            avg(when(is_inlier, col("lon"))).alias("centre_lon"),
        )
    )
    active_devices = filter_active(term_vectors(get_usage_events(logs)))
    return active_devices.join(location_features, SUBSCRIBER, "left").fillna(
        0, ["n_valid", "n_kept"]
    )
