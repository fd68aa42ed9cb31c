"""Queries for subscriber movement between cell towers, including speed validation."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.plans import mobility, movement
from celltrail.sources.tables import read_table


def movement_validation_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds and metres since the previous record, and check the implied speed against a 343 m/s limit."""
    return movement.validate_speed_in_metres(
        read_table(spark, data_dir, "call_records")
    )


def suspect_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impossible moves that start or end at each cell tower, which suggest incorrect coordinates."""
    return movement.find_suspect_positions(read_table(spark, data_dir, "call_records"))


def daily_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distance travelled per subscriber, excluding moves that fail the speed check."""
    return movement.compute_daily_distance(read_table(spark, data_dir, "call_records"))


def subscriber_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each subscriber's trajectory into stays at one position, with the time until they are seen elsewhere."""
    return movement.detect_stays(read_table(spark, data_dir, "call_records"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of implied speed per device type, to help choose a speed threshold."""
    return movement.estimate_speed_quantiles(
        read_table(spark, data_dir, "call_records")
    )


def mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the range and evenness of each subscriber's movement, on workdays and at weekends."""
    return mobility.build_mobility_profile(read_table(spark, data_dir, "call_records"))


def home_and_work_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each subscriber's home and work locations from their positions at night and during working hours."""
    return mobility.infer_home_and_work(read_table(spark, data_dir, "call_records"))


def workplace_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of workdays each subscriber is seen at their work location, and their hours there."""
    return mobility.attendance(read_table(spark, data_dir, "call_records"))
