"""Read delivered text files as DataFrames of numbered lines, for validating call files and label lists."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    left,
    length,
    lower,
    min_by,
    monotonically_increasing_id,
    when,
)

from celltrail.sources.scratch import materialise


def with_line_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a Spark text source with its ``file_name``. Lines in a file's first split, which a single
    task reads, also get a monotonically increasing id in ``place``.
    """
    line = col("value")
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line"),
        when(
            col("_metadata.file_block_start") == 0, monotonically_increasing_id()
        ).alias("place"),
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` recursively and apply :func:`with_line_metadata`. A lone carriage return does not end a line."""
    return with_line_metadata(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def extract_file_headers(
    lines_df: DataFrame, keyword: str, **counts: Column
) -> DataFrame:
    """Return each file's sums of ``counts`` and its first line as ``header``, blank unless it contains ``keyword``.

    ``keyword`` must be lower case. Blanking non-candidates lets a hash aggregate collapse them, avoiding a full sort.
    """
    candidate = when(
        isnotnull("place") & lower("line").contains(keyword), col("line")
    ).otherwise("")
    return (
        lines_df.groupBy("file_name", candidate.alias("header"))
        .agg(
            F.min("place").alias("place"),
            *(F.sum(count).alias(name) for name, count in counts.items())
        )
        .groupBy("file_name")
        .agg(
            min_by("header", "place").alias("header"),
            *(F.sum(name).alias(name) for name in counts)
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` at ``path`` with its ``file_name``, 1-based ``line_no`` and unique ``line_id``.

    Large files are read in parallel splits. Ids are consecutive within a split, so only the splits need to be sorted,
    not the individual lines.
    """
    lines_df = materialise(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("line_id"),
            col("value").alias("line"),
        )
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("piece")
    )
    offsets_df = lines_df.groupBy("file_name", "piece").agg(
        (cumulative_count - F.max("line_id")).alias("shift")
    )
    line_no = (col("line_id") + col("shift")).alias("line_no")
    return lines_df.join(materialise(offsets_df), ["file_name", "piece"]).select(
        "file_name", line_no, "line_id", "line"
    )
