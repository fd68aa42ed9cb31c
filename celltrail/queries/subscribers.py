"""Queries for subscriber profiles and network traffic."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.jobs import features
from celltrail.plans import contacts, subscribers, traffic
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import read_table, table_path


def subscriber_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subscribers and the amount of usable data for each."""
    return subscribers.build_subscriber_directory(
        read_table(spark, data_dir, "call_records")
    )


def subscriber_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each subscriber's spending, call minutes, data usage, contacts, interests and current tariff."""
    return subscribers.build_usage_profile(read_table(spark, data_dir, "call_records"))


def contact_network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reciprocity, concentration and clustering of each subscriber's contact network."""
    return contacts.build_contact_features(read_table(spark, data_dir, "call_records"))


def call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each subscriber's events into sessions with a 300-second inactivity timeout."""
    return subscribers.call_sessions(read_table(spark, data_dir, "call_records"))


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: pooled or machine numbers that account for at least 0.2% of records."""
    return subscribers.find_heavy_hitters(read_table(spark, data_dir, "call_records"))


def calendar_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic with calendar fields, to show daily and weekly seasonality and gaps in the data."""
    return traffic.compute_hourly_traffic(read_table(spark, data_dir, "call_records"))


def approx_place_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subscribers per cell tower."""
    return traffic.estimate_place_visitors(read_table(spark, data_dir, "call_records"))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active subscribers per tariff over a seven-day sliding window, using stored daily sketches."""
    sketches_df = features.sketch_tariff_reach(
        spark, table_path(data_dir, "call_records"), scratch_path(spark)
    )
    return traffic.estimate_sliding_reach(sketches_df)
