"""Queries that run each streaming job over a table's files until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import table_path
from celltrail.streaming.aggregates import (
    AppSessions,
    AreaLoad,
    LastPosition,
    WeeklyActivity,
)
from celltrail.streaming.deliveries import AreaCentres, MovementAlerts, WorkdayExtract


def stream_workday_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated workday extract, keeping the first delivery of each record."""
    extract_df = WorkdayExtract(spark, scratch_path(spark)).catch_up(
        table_path(data_dir, "late_records")
    )
    call_columns = SUBSCRIBER, "hash_number_b", "event", "network_service_direction"
    return extract_df.select(
        "delivered_at", *call_columns, "datetime", "weekday", "lat", "lon"
    )


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of incoming and outgoing events per subscriber, ISO week and workday."""
    return WeeklyActivity(spark, scratch_path(spark)).catch_up(
        table_path(data_dir, "call_records")
    )


def stream_movement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for subscribers whose delivered records imply an impossible speed."""
    return MovementAlerts(spark, scratch_path(spark)).catch_up(
        table_path(data_dir, "late_records")
    )


def stream_app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's app sessions, including those still open."""
    return AppSessions(spark, scratch_path(spark)).catch_up(
        table_path(data_dir, "app_logs")
    )


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's last known position and its timestamp."""
    return LastPosition(spark, scratch_path(spark)).catch_up(
        table_path(data_dir, "call_records")
    )


def stream_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running load per service area and clock hour."""
    job = AreaLoad(spark, scratch_path(spark), table_path(data_dir, "service_areas"))
    return job.catch_up(table_path(data_dir, "call_records"))


def stream_area_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area centroids after updating them with every delivery."""
    job = AreaCentres(spark, scratch_path(spark), table_path(data_dir, "service_areas"))
    return job.catch_up(table_path(data_dir, "late_records"))
