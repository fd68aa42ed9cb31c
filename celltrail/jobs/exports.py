"""Jobs that read raw CSV exports of call records and write CSV."""

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_json

from celltrail.plans import behaviour, movement, places, weekly
from celltrail.plans.records import (
    filter_with_subscriber,
    with_coordinates,
    workday_extract,
)
from celltrail.settings import Settings
from celltrail.sources.csv_files import (
    read_call_records,
    read_extract,
    read_written_csv,
    write_csv,
)
from celltrail.sources.schemas import EXTRACT_SCHEMA, SUBSCRIBER
from celltrail.sources.scratch import frees_scratch, handed_out
from celltrail.sources.storage import (
    join_path,
    fingerprint_files,
    is_write_complete,
    list_names,
    publish,
    require_absent,
    save_table,
)

log = logging.getLogger(__name__)

EXTRACT_SUFFIX = "-workdays"
STAGES_SUFFIX = "-stages"


def extract_workdays(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write weekday records with coordinates and a parsed timestamp, by default to '<input_path>-workdays'."""
    output_path = output_path or input_path.rstrip("/") + EXTRACT_SUFFIX
    require_absent(spark, output_path)
    write_csv(
        workday_extract(read_call_records(spark, input_path)), output_path, single_file
    )
    return read_written_csv(spark, output_path, EXTRACT_SCHEMA)


@frees_scratch
def validate_movement(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    from_extract: bool = False,
    gzip: bool = False,
) -> DataFrame:
    """Write each geolocated record with the time and distance from the previous one, flagging implausible speeds.

    The output includes the full records, so uncompressed it is larger than the export. Set ``gzip`` to compress it.
    """
    require_absent(spark, output_path)
    read_fn = read_extract if from_extract else read_call_records
    validated_df = movement.validate_speed_in_degrees(read_fn(spark, input_path))
    write_csv(validated_df, output_path, gzip=gzip)
    return read_written_csv(spark, output_path, validated_df.schema)


@frees_scratch
def cluster_places(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    temp_path: str | None = None,
    from_extract: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Cluster each subscriber's locations and write the cluster count and clustering error."""
    require_absent(spark, output_path)
    if from_extract:
        events_df = read_extract(spark, input_path)
    else:
        events_df = with_coordinates(
            read_call_records(spark, input_path, places.POINT_COLUMNS)
        )
    clusters_df = handed_out(places.geo_clusters(events_df))
    write_csv(
        clusters_df.select(SUBSCRIBER, "number_geo_clusters", "geo_cluster_error"),
        output_path,
        single_file,
    )
    return clusters_df


@frees_scratch
def cluster_behaviour(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    temp_path: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Cluster each subscriber's working weeks by activity and write the cluster count and clustering error."""
    require_absent(spark, output_path)
    clusters_df = handed_out(
        behaviour.behaviour_clusters(
            read_call_records(spark, input_path, weekly.EVENT_COLUMNS)
        )
    )
    write_csv(
        clusters_df.select(SUBSCRIBER, "number_beh_clusters", "beh_cluster_error"),
        output_path,
        single_file,
    )
    return clusters_df


@frees_scratch
def build_workday_features(
    spark: SparkSession, input_path: str, output_path: str, temp_path: str | None = None
) -> DataFrame:
    """Run the workday extract, movement validation and geo clustering as a resumable pipeline.

    Stages are checkpointed under ``temp_path``, or next to the output by default. A rerun with the same input files
    and settings reuses completed stages. The result is published to ``output_path`` only once it is fully written, and
    is never overwritten.
    """
    require_absent(spark, output_path)
    output_path = output_path.rstrip("/")
    run_dir = join_path(
        temp_path or output_path + STAGES_SUFFIX,
        _build_run_name(spark, input_path, output_path),
    )

    def run_stage(name: str, write_fn: Callable[[str], object]) -> str:
        return _get_or_write_stage(spark, join_path(run_dir, name), write_fn)

    extract_df = filter_with_subscriber(
        read_extract(
            spark,
            run_stage(
                "extract", lambda path: extract_workdays(spark, input_path, path)
            ),
        )
    )
    move_counts_df = spark.read.parquet(
        run_stage(
            "movement", lambda path: save_table(_count_invalid_moves(extract_df), path)
        )
    )
    clusters_df = spark.read.parquet(
        run_stage(
            "clusters", lambda path: save_table(places.geo_clusters(extract_df), path)
        )
    )
    features_df = move_counts_df.join(
        clusters_df.drop("costs"), SUBSCRIBER, "left"
    ).fillna({"n_points": 0})

    staging_path = f"{output_path}.draft-{uuid.uuid4().hex}"
    write_csv(features_df.withColumn("centres", to_json("centres")), staging_path)
    publish(spark, staging_path, output_path)
    return features_df


def _build_run_name(spark: SparkSession, input_path: str, output_path: str) -> str:
    digest = hashlib.sha256(
        repr(
            (fingerprint_files(spark, input_path), output_path, Settings.of(spark))
        ).encode()
    )
    return f"workday-features-{digest.hexdigest()[:16]}"


def _get_or_write_stage(
    spark: SparkSession, stage_dir: str, write_fn: Callable[[str], object]
) -> str:
    """Return the path of a completed stage attempt, writing a new one if needed. Partial attempts are left in place."""
    for name in list_names(spark, stage_dir):
        if is_write_complete(spark, join_path(stage_dir, name)):
            log.info("Reusing the finished stage %s", stage_dir)
            return join_path(stage_dir, name)
    attempt_path = join_path(stage_dir, f"attempt-{uuid.uuid4().hex}")
    write_fn(attempt_path)
    return attempt_path


def _count_invalid_moves(extract_df: DataFrame) -> DataFrame:
    validated_df = movement.validate_speed_in_degrees(
        extract_df.select(SUBSCRIBER, *movement.TRAJECTORY_SORT_COLUMNS)
    )
    return validated_df.groupBy(SUBSCRIBER).agg(
        count("*").alias("n_records"),
        count_if(~col("is_valid_coord")).alias("n_invalid"),
    )
