"""Helpers for directories and Parquet tables on any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from celltrail.settings import spark_conf

SUCCESS_MARKER = "_SUCCESS"
MAX_OPEN_FILES = 64  # Per task; enough for a year of weekly partitions
OPEN_FILE_BYTES = 8 * 2**20  # Row group size, buffered in memory for each open file


def join_path(directory: str, name: str) -> str:
    return f"{str(directory).rstrip('/')}/{name}"


def path_of_uri(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the success marker of a completed Spark write."""
    return exists(spark, join_path(directory, SUCCESS_MARKER))


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path exists. The write itself would only fail after the work is done."""
    if exists(spark, path):
        raise FileExistsError(f"the output {path} exists already")


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names that match a glob pattern, or an empty list if the directory does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def fingerprint_files(spark: SparkSession, path: str) -> int:
    """Hash the file metadata at ``path`` to detect added, removed or rewritten files without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return (
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Move a staged file or directory to its final path, which must not exist."""
    fs, source = resolve_hadoop_path(spark, staging_path)
    destination = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(target_path)
    if fs.exists(destination):
        raise FileExistsError(f"the output {target_path} exists already")
    if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
        raise OSError(f"could not move {staging_path} to {target_path}")


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, failing if the path exists.

    Partitioned writes use concurrent output writers, since Spark would otherwise sort each task's rows and spill them
    to disk. A task falls back to sorting its remaining rows only once it reaches ``MAX_OPEN_FILES`` partitions.
    """
    writer = df.write.mode("errorifexists")
    if not partition_by:
        writer.parquet(path)
        return
    with spark_conf(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    ):
        writer.option("parquet.block.size", OPEN_FILE_BYTES).partitionBy(
            *partition_by
        ).parquet(path)


def write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table to a new path and return a DataFrame that reads from it.

    A partitioned table is rebalanced first: a small partition becomes one file and a large one is split across tasks.
    """
    save_table(
        df.hint("rebalance", *partition_by) if partition_by else df, path, partition_by
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df
