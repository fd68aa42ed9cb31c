"""Checkpointing to the cluster's shared directory, and global row numbering without a single-partition sort."""

from contextlib import AbstractContextManager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from celltrail.functions.columns import nested_literal
from celltrail.settings import spark_conf
from celltrail.sources.scratch import handed_out, materialise

# Keep files small, and limit Arrow batches to a few slices because the JVM and the Python worker each hold two copies.
LOW_FOOTPRINT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "11m",
}
ROW_NUMBER_BITS = (
    33  # monotonically_increasing_id() stores the partition ID above these low bits
)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files on completion instead of at garbage collection."""
    return spark_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a scratch table, which truncates its lineage and survives executor loss."""
    with eager_shuffle_cleanup(df.sparkSession), spark_conf(
        df.sparkSession, LOW_FOOTPRINT_CONF
    ):
        return materialise(df)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_table`, but for the result table that must outlive a ``temporary_scratch`` block."""
    with eager_shuffle_cleanup(df.sparkSession), spark_conf(
        df.sparkSession, LOW_FOOTPRINT_CONF
    ):
        return handed_out(df)


def checkpoint_sorted(
    df: DataFrame, *sort_cols: Column | str
) -> tuple[DataFrame, Column]:
    """Range-partition, sort and checkpoint a DataFrame. Return it with an expression for the zero-based row index.

    Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint_table(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("serial", monotonically_increasing_id())
    )
    partition_id = shiftright("serial", ROW_NUMBER_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = [
        0,
        *accumulate(counts.get(index, 0) for index in range(max(counts, default=0))),
    ]
    index_in_partition = col("serial").bitwiseAND((1 << ROW_NUMBER_BITS) - 1)
    return (
        sorted_df,
        nested_literal(partition_offsets, "array<long>")[partition_id]
        + index_in_partition,
    )
