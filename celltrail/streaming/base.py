"""Base class for streaming jobs with a file source, a checkpoint and an exactly-once table sink."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from celltrail.settings import spark_conf
from celltrail.sources.commits import CommitLog, MergeOnReadTable
from celltrail.sources.scratch import temporary_scratch
from celltrail.sources.storage import join_path
from celltrail.sources.tables import stream_parquet_as

# Arbitrarily late data is accepted, so no watermark evicts state. RocksDB keeps it on disk rather than on the heap,
# each batch uploads only a changelog, and writes skip the row count lookup. The session's own settings take precedence.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Stream incoming files using the ``source`` table's schema and maintain a table under ``output_path``.

    On restart, Spark replays the unfinished batch with the same id and rows. Commits are named after the batch id,
    which makes replays idempotent.
    """

    source: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_path: str) -> None:
        self.spark = spark
        self.output_path = output_path

    @property
    @abstractmethod
    def table(self) -> CommitLog:
        """The output table."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the transformations that run incrementally with Spark-managed state."""
        return df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of the transformed stream."""

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            self.store(batch_df, batch_id)

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'. If None, process available files and stop."""
        writer = (
            self.transform(
                stream_parquet_as(self.spark, input_path, self.source, files_per_batch)
            )
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.output_path, "checkpoint"))
            .foreachBatch(self._store_and_tidy)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with spark_conf(
            self.spark,
            {
                key: self.spark.conf.get(key, value)
                for key, value in STATE_STORE_OPTIONS.items()
            },
        ):
            return writer.start()

    def catch_up(
        self, input_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have arrived since the last run, and return the stored result."""
        self.start(input_path, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read()

    def _log(self, name: str = "table") -> CommitLog:
        return CommitLog(self.spark, join_path(self.output_path, name))

    def _merged(
        self,
        merge_fn: Callable[[DataFrame], DataFrame] | None,
        partition_expr: Column | None = None,
        name: str = "table",
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, join_path(self.output_path, name), merge_fn, partition_expr
        )


def batch_name(batch_id: int, *suffixes: str) -> str:
    return "-".join(["batch", str(batch_id), *suffixes])
