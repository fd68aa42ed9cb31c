"""Readers for the Parquet tables in a data directory, where table ``name`` is stored at ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celltrail.sources.schemas import TABLE_SCHEMAS
from celltrail.sources.storage import join_path


def table_path(data_dir: str, table_name: str) -> str:
    return join_path(data_dir, f"{table_name}.parquet")


def table_paths(data_dir: str, *table_names: str) -> list[str]:
    return [table_path(data_dir, table_name) for table_name in table_names]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet_as(spark, table_path(data_dir, table_name), table_name)


def read_parquet_as(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the named table's schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def stream_parquet_as(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files under ``path``, recursively, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
