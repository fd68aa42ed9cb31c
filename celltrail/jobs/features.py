"""Jobs that write feature tables and fitted clustering models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from celltrail.operators.clustering import choose_clusters
from celltrail.operators.outliers import MULTIVARIATE, validate_method
from celltrail.plans import apps, behaviour, devices, ingest, places, traffic, weekly
from celltrail.plans.records import empty_as_null, filter_with_subscriber
from celltrail.settings import logging_as_set
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import frees_scratch, handed_out, materialise
from celltrail.sources.storage import (
    join_path,
    require_absent,
    save_table,
    write_and_read_back,
)
from celltrail.sources.tables import read_parquet_as
from celltrail.sources.text_files import extract_file_headers, scan_lines

log = logging.getLogger(__name__)


@frees_scratch
def build_weekly_features(
    spark: SparkSession, input_path: str, output_path: str, temp_path: str | None = None
) -> DataFrame:
    """Write weekly 'features' per subscriber directly from raw CSV files, resolving columns by header name.

    Files with an unparseable header or a missing column are listed in 'refused_files'. Malformed lines from the other
    files go to 'unreadable_lines'. Multiline records are not supported. Weeks are keyed by week number only, so the
    same week in different years is aggregated together.
    """
    require_absent(spark, output_path)
    with logging_as_set(spark):
        lines_df = scan_lines(spark, input_path)
        layouts_df = materialise(
            ingest.parse_header_layouts(
                extract_file_headers(lines_df, SUBSCRIBER), weekly.EVENT_COLUMNS
            )
        )
        records_df = materialise(
            ingest.parse_by_name(lines_df, layouts_df, weekly.EVENT_COLUMNS)
        )
        error_reports = {
            "refused_files": layouts_df.dropna(subset="refusal").select(
                "file_name", "refusal"
            ),
            "unreadable_lines": records_df.dropna(subset="line").select(
                "file_name", "line"
            ),
        }
        for name, report_df in error_reports.items():
            if n_rows := write_and_read_back(
                report_df, join_path(output_path, name)
            ).count():
                log.warning("%d rows in %s", n_rows, join_path(output_path, name))
        return write_and_read_back(
            weekly.build_activity_with_position(records_df),
            join_path(output_path, "features"),
        )


def build_week_features(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the 18 weekly activity counts per subscriber, partitioned by ISO year and week."""
    require_absent(spark, output_path)
    features_df = weekly.build_activity_columns(
        filter_with_subscriber(read_parquet_as(spark, input_path, "call_records")),
        by_year=True,
    )
    return write_and_read_back(
        features_df, output_path, partition_by=["iso_year", "year_week"]
    )


@frees_scratch
def build_cluster_features(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write each subscriber's geo and behaviour cluster features to a single table."""
    require_absent(spark, output_path)
    return write_and_read_back(
        behaviour.cluster_features(
            empty_as_null(read_parquet_as(spark, input_path, "call_records"))
        ),
        output_path,
    )


@frees_scratch
def learn_places(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Fit and save each subscriber's cluster centres. Return the place assigned to each visited position."""
    require_absent(spark, output_path)
    positions_df = places.get_visited_positions(
        read_parquet_as(spark, input_path, "call_records")
    )
    return handed_out(
        places.assign_places(
            positions_df,
            write_and_read_back(choose_clusters(positions_df, SUBSCRIBER), output_path),
        )
    )


@frees_scratch
def segment_population(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Cluster subscribers by workday activity shares and save the model with its costs. Return segment assignments."""
    require_absent(spark, output_path)
    shares_df = handed_out(
        weekly.compute_workday_shares(
            read_parquet_as(spark, input_path, "call_records")
        )
    )
    return behaviour.assign_segments(
        shares_df,
        write_and_read_back(behaviour.fit_segment_model(shares_df), output_path),
    )


def sketch_tariff_reach(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write daily sketches per tariff for estimating distinct subscribers over any date range."""
    require_absent(spark, output_path)
    return write_and_read_back(
        traffic.build_daily_tariff_sketches(
            read_parquet_as(spark, input_path, "call_records")
        ),
        output_path,
    )


@frees_scratch
def build_device_profiles(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write one profile per device from its app logs, including sessions and the minimum-activity check."""
    require_absent(spark, output_path)
    return write_and_read_back(
        devices.device_profiles(read_parquet_as(spark, input_path, "app_logs")),
        output_path,
    )


@frees_scratch
def build_device_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    temp_path: str | None = None,
    method: str = MULTIVARIATE,
) -> DataFrame:
    """Write each active device's hashed app counts and the centre of its valid GPS readings, excluding outliers."""
    validate_method(method)
    require_absent(spark, output_path)
    return write_and_read_back(
        devices.device_features(read_parquet_as(spark, input_path, "app_logs"), method),
        output_path,
    )


@frees_scratch
def build_term_vectors(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write one sparse vector of hashed app counts per subscriber. Return the apps that map to each hash bucket."""
    require_absent(spark, output_path)
    usage_df = apps.count_app_usage(
        read_parquet_as(spark, input_path, "app_logs").dropna(subset="app_name")
    )
    save_table(
        apps.term_vectors(usage_df).select(SUBSCRIBER, "app_counts"), output_path
    )
    return handed_out(apps.compute_term_frequencies(usage_df))


@frees_scratch
def build_dense_vectors(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write a 'vocabulary' of the most used apps and the corresponding dense usage 'vectors' for active devices."""
    require_absent(spark, output_path)
    usage_df = apps.count_app_usage(read_parquet_as(spark, input_path, "app_logs"))
    vocabulary_df = write_and_read_back(
        apps.vocabulary(usage_df), join_path(output_path, "vocabulary")
    )
    return write_and_read_back(
        apps.dense_vectors(usage_df, vocabulary_df), join_path(output_path, "vectors")
    )
