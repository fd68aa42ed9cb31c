"""Validation and ingestion of source files, records and labels."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.jobs import loading
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import table_path, table_paths


def call_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the parseable lines of the source files as 21 string columns."""
    return loading.ingest_call_files(
        spark, table_path(data_dir, "call_files"), scratch_path(spark)
    )


def call_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file's header and count its empty, malformed, short and long lines."""
    return loading.audit_call_files(
        spark, table_path(data_dir, "call_files"), scratch_path(spark)
    )


def typed_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records into a date-partitioned table with the declared schema and read them back."""
    return loading.load_typed_records(
        spark, table_path(data_dir, "call_records"), scratch_path(spark)
    )


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records for each combination of failed validation checks."""
    return loading.validate_records(
        spark, table_path(data_dir, "call_records"), scratch_path(spark)
    )


def label_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each listed subscriber's consistent label, with counts of valid lines and call records."""
    return loading.load_labels(
        spark,
        *table_paths(data_dir, "label_lines", "call_records"),
        scratch_path(spark)
    )


def subscriber_records_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full histories of subscribers with label 1."""
    return loading.extract_histories(
        spark,
        *table_paths(data_dir, "call_records", "label_lines"),
        scratch_path(spark)
    )
