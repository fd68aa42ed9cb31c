"""Queries for late-arriving records and the resulting incremental table updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from celltrail.jobs import updates
from celltrail.plans.deliveries import compute_lateness
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import read_table, table_paths


def _stored_and_late_paths(data_dir: str) -> list[str]:
    return table_paths(data_dir, "call_records", "late_records")


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's records by lateness in weeks, to show how long stored weeks keep receiving updates."""
    return compute_lateness(read_table(spark, data_dir, "late_records"))


def late_records_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late records and report received, inserted, skipped duplicate and total table row counts per delivery."""
    return updates.merge_late_records(
        spark, *_stored_and_late_paths(data_dir), scratch_path(spark)
    )


def weekly_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into the weekly activity table, adding to existing counts, and return the result."""
    return updates.upsert_weekly_activity(
        spark, *_stored_and_late_paths(data_dir), scratch_path(spark)
    )


def geo_clusters_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit geo clusters for subscribers with new points and return the updated table."""
    clusters_df = updates.refresh_geo_clusters(
        spark, *_stored_and_late_paths(data_dir), scratch_path(spark)
    )
    refitted = (col("n_late") > 0).alias("refitted")
    return clusters_df.select(
        SUBSCRIBER,
        "n_points",
        refitted,
        "number_geo_clusters",
        "geo_cluster_error",
        "centres",
    )
