"""Jobs that validate source data, load it into tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, spark_partition_id, when

from celltrail.plans import ingest, labels, subscribers
from celltrail.sources.daily import DailyTable
from celltrail.sources.schemas import TYPED_SCHEMA
from celltrail.sources.scratch import frees_scratch
from celltrail.sources.storage import (
    join_path,
    require_absent,
    save_table,
    write_and_read_back,
)
from celltrail.sources.tables import read_parquet_as
from celltrail.sources.text_files import read_lines


@frees_scratch
def number_lines(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load raw text files into a table of numbered lines, for use as 'call_files' or 'label_lines' input."""
    require_absent(spark, output_path)
    return write_and_read_back(read_lines(spark, input_path), output_path)


def audit_call_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Report whether each source file has the expected header and how many of its lines are malformed."""
    require_absent(spark, output_path)
    return write_and_read_back(
        ingest.audit_files(read_parquet_as(spark, input_path, "call_files")),
        output_path,
    )


@frees_scratch
def ingest_call_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Parse delivered lines into the table 'status=parsed', and put the unreadable ones into 'status=quarantined'."""
    require_absent(spark, output_path)
    status = when(isnull("n_fields"), "quarantined").otherwise("parsed")
    parsed_df = ingest.parse_lines(
        read_parquet_as(spark, input_path, "call_files")
    ).withColumn("status", status)
    save_table(parsed_df, output_path, ["status"])
    return (
        spark.read.schema(parsed_df.schema)
        .parquet(output_path)
        .filter("status = 'parsed'")
        .drop("line", "status")
    )


def validate_records(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Split raw records into clean and quarantined partitions, and write a 'report' of the failed checks.

    'records/status=clean' and 'records/status=quarantined' are written in a single pass. Both contain the original
    values plus the validation flags.
    """
    require_absent(spark, output_path)
    records_df = read_parquet_as(spark, input_path, "call_records")
    records_path = join_path(output_path, "records")
    status = when(greatest(*ingest.CHECK_COLUMNS), "quarantined").otherwise("clean")
    flagged_df = ingest.with_validation_flags(records_df).withColumn("status", status)
    save_table(flagged_df, records_path, ["status"])
    written_df = spark.read.schema(flagged_df.schema).parquet(records_path)
    n_read = records_df.count()
    n_written = written_df.count()
    if n_read != n_written:
        raise RuntimeError(
            f"read {n_read} records from {input_path} but wrote {n_written} to {records_path}"
        )
    return write_and_read_back(
        ingest.build_validation_report(written_df), join_path(output_path, "report")
    )


def load_typed_records(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Cast raw records to the typed schema and load them by date. Each load replaces the partitions it contains."""
    typed_df = ingest.cast_records(read_parquet_as(spark, input_path, "call_records"))
    typed_table(spark, output_path).load(typed_df)
    return typed_table(spark, output_path).read()


def typed_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table maintained by :func:`load_typed_records`. Filters on ``event_date`` prune partitions."""
    return DailyTable(spark, path, TYPED_SCHEMA, "event_date")


def load_labels(
    spark: SparkSession, input_path: str, records_path: str, output_path: str
) -> DataFrame:
    """Write consistent 'labels', a 'quarantine' table of rejected lines, and label 'coverage' against call records."""
    require_absent(spark, output_path)
    lines_df = read_parquet_as(spark, input_path, "label_lines")
    save_table(labels.get_consistent_labels(lines_df), join_path(output_path, "labels"))
    save_table(
        labels.get_rejected_lines(lines_df), join_path(output_path, "quarantine")
    )
    coverage_df = labels.compute_label_coverage(
        lines_df, read_parquet_as(spark, records_path, "call_records")
    )
    return write_and_read_back(coverage_df, join_path(output_path, "coverage"))


@frees_scratch
def extract_histories(
    spark: SparkSession, input_path: str, labels_path: str, output_path: str
) -> DataFrame:
    """Write all records for subscribers labelled 1, sorted by subscriber and time.

    The sort uses range partitioning, so a skewed subscriber's history spans consecutive files instead of producing one
    oversized file.
    """
    require_absent(spark, output_path)
    positives_df = labels.get_consistent_labels(
        read_parquet_as(spark, labels_path, "label_lines")
    ).filter(col("label") == 1)
    histories_df = subscribers.get_subscriber_histories(
        read_parquet_as(spark, input_path, "call_records"), positives_df
    )
    # Break ties on the source partition ID so that many identical records can still be split across partitions.
    sorted_df = histories_df.withColumn("origin", spark_partition_id()).orderBy(
        *histories_df.columns, "origin"
    )
    return write_and_read_back(sorted_df.drop("origin"), output_path)
