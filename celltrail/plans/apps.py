"""App usage features: hashed term counts, TF-IDF weights, feature selection and dense vectors.

App names are matched exactly. A device is *active* if it has at least ``min_activity`` logs, with or without an app.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from celltrail.functions.statistics import chi_square, smoothed_idf
from celltrail.functions.vectors import sparse_vector
from celltrail.operators.skew import salted_join
from celltrail.plans.records import filter_with_subscriber
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise


def get_usage_events(logs: DataFrame) -> DataFrame:
    """Deduplicate logs and set ``n_uses`` to 1. This is sufficient for :func:`count_terms` and saves a shuffle."""
    return (
        filter_with_subscriber(logs)
        .select("log_id", SUBSCRIBER, "app_name")
        .distinct()
        .withColumn("n_uses", lit(1))
    )


def count_app_usage(logs: DataFrame) -> DataFrame:
    """Materialise log counts per subscriber and app as ``n_uses``. Logs without an app are grouped under null."""
    return materialise(
        get_usage_events(logs)
        .groupBy(SUBSCRIBER, "app_name")
        .agg(count("*").alias("n_uses"))
    )


def filter_active(devices: DataFrame) -> DataFrame:
    return devices.filter(col("n_logs") >= Settings.of(devices).min_activity)


def get_active_devices(usage: DataFrame) -> DataFrame:
    """Return the active subscribers with their ``n_logs``."""
    return filter_active(usage.groupBy(SUBSCRIBER).agg(F.sum("n_uses").alias("n_logs")))


def _get_device_app_usage(usage: DataFrame, devices: DataFrame) -> DataFrame:
    return salted_join(usage.dropna(subset="app_name"), devices, [SUBSCRIBER])


def _hash_bucket(usage: DataFrame) -> Column:
    bucket = pmod(F.hash("app_name"), Settings.of(usage).hash_buckets)
    return when(col("app_name").isNotNull(), bucket).alias("bucket")


def compute_term_frequencies(usage: DataFrame) -> DataFrame:
    """Return each used app with its hash ``bucket`` and the subscriber's total uses of all apps in that bucket."""
    frequency = F.sum("n_uses").over(Window.partitionBy(SUBSCRIBER, "bucket"))
    return (
        usage.dropna(subset="app_name")
        .select("*", _hash_bucket(usage))
        .withColumn("term_frequency", frequency)
    )


def count_terms(usage: DataFrame) -> DataFrame:
    """Return ``n_logs``, ``n_terms`` (logs with an app) and ``terms`` (a bucket-to-count map) per subscriber."""
    entry = when(col("bucket").isNotNull(), struct("bucket", "n"))
    return (
        usage.groupBy(SUBSCRIBER, _hash_bucket(usage))
        .agg(F.sum("n_uses").alias("n"))
        .groupBy(SUBSCRIBER)
        .agg(
            F.sum("n").alias("n_logs"),
            coalesce(F.sum(entry["n"]), lit(0)).alias("n_terms"),
            map_from_entries(sort_array(collect_list(entry))).alias("terms"),
        )
    )


def term_vectors(usage: DataFrame) -> DataFrame:
    """Return the term counts with the ``terms`` map replaced by the MLlib sparse vector ``app_counts``."""
    vector = sparse_vector("terms", Settings.of(usage).hash_buckets)
    return count_terms(usage).withColumn("app_counts", vector).drop("terms")


def tf_idf(usage: DataFrame) -> DataFrame:
    """Compute TF-IDF weights, treating each active device as a document and each app as a term."""
    active_devices = get_active_devices(usage).select(SUBSCRIBER)
    active_usage = materialise(_get_device_app_usage(usage, active_devices))
    user_counts = active_usage.groupBy("app_name").agg(count("*").alias("n_users"))
    weight = col("n_uses") * smoothed_idf("n_users", lit(active_devices.count()))
    return salted_join(active_usage, user_counts, ["app_name"]).select(
        *active_usage.columns, "n_users", weight.alias("tf_idf")
    )


def _select_top_apps(apps: DataFrame, score: Column) -> DataFrame:
    """Return the ``top_features`` highest-scoring apps, ranked from 1. The limit bounds the unpartitioned window."""
    sort_order = score.desc(), "app_name"
    top_apps = apps.orderBy(*sort_order).limit(Settings.of(apps).top_features)
    return top_apps.select(
        row_number().over(Window.orderBy(*sort_order)).alias("feature_no"), "*"
    )


def select_apps_by_chi_square(usage: DataFrame, labels: DataFrame) -> DataFrame:
    """Select the top apps by the chi-square statistic between app use and label, over active, labelled devices."""
    label_counts = F.sum("label").alias("n_positive"), F.sum(1 - col("label")).alias(
        "n_negative"
    )
    labelled_devices = materialise(get_active_devices(usage).join(labels, SUBSCRIBER))
    total_positive, total_negative = labelled_devices.agg(*label_counts).first()
    user_counts = (
        _get_device_app_usage(usage, labelled_devices)
        .groupBy("app_name")
        .agg(*label_counts)
    )
    statistic = chi_square(
        col("n_positive"), col("n_negative"), lit(total_positive), lit(total_negative)
    )
    return _select_top_apps(
        user_counts.withColumn("chi_square", statistic), F.round("chi_square", 6)
    )


def vocabulary(usage: DataFrame) -> DataFrame:
    """Return the top apps by number of active users, ranked from 1."""
    user_counts = (
        _get_device_app_usage(usage, get_active_devices(usage))
        .groupBy("app_name")
        .agg(count("*").alias("n_users"))
    )
    return _select_top_apps(user_counts, col("n_users"))


def dense_vectors(usage: DataFrame, apps: DataFrame) -> DataFrame:
    """Build a dense count vector per active device over a materialised :func:`vocabulary`, plus a total for other apps."""
    in_vocabulary = col("feature_no").isNotNull()
    devices = (
        usage.join(broadcast(apps), "app_name", "left")
        .groupBy(SUBSCRIBER)
        .agg(
            F.sum("n_uses").alias("n_logs"),
            map_from_entries(
                collect_list(when(in_vocabulary, struct("feature_no", "n_uses")))
            ).alias("uses"),
            F.sum(
                when(
                    ~in_vocabulary & col("app_name").isNotNull(), col("n_uses")
                ).otherwise(0)
            ).alias("n_other"),
        )
    )
    zeros = array_repeat(lit(0.0), apps.count())
    features = transform(
        zeros, lambda zero, index: coalesce(col("uses")[index + 1], zero)
    )
    return filter_active(devices).select(
        SUBSCRIBER, features.alias("features"), "n_other"
    )
