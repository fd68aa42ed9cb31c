"""Traffic and commuting queries by service area."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.jobs import updates
from celltrail.plans import areas
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import read_table, table_paths


def _read_records_and_areas(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "call_records"), read_table(
        spark, data_dir, "service_areas"
    )


def nearest_area_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area office's load and cost, and a lower-cost location for its traffic."""
    return areas.compute_area_costs(*_read_records_and_areas(spark, data_dir))


def area_centres_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the area centres to all traffic and return their final positions."""
    input_paths = table_paths(data_dir, "call_records", "service_areas")
    return updates.refit_area_centres(spark, *input_paths, scratch_path(spark))


def area_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores measuring how well each area's traffic is separated from other areas."""
    return areas.compute_silhouette_scores(*_read_records_and_areas(spark, data_dir))


def commute_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers by home area and work area."""
    return areas.compute_commute_flows(*_read_records_and_areas(spark, data_dir))
