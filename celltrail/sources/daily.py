"""A plain Parquet table partitioned by day, where each load overwrites only the partitions it contains.

A load is fully staged under ``_loads`` before its partitions are moved into place. If the move is interrupted, the next
load completes it. Overwritten partitions are archived in ``_replaced``; Spark ignores both directories on table reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from celltrail.sources.commits import CommitLog
from celltrail.sources.storage import join_path, exists, list_names, publish

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DailyTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_column: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.day = date_column
        self._loads = CommitLog(spark, join_path(path, "_loads"))
        self._undated = f"{date_column}={NULL_PARTITION}"

    def load(self, df: DataFrame) -> None:
        """Overwrite the date partitions in ``df``. Append null-date rows, minus as many copies as are already stored."""
        self._move_last_load()
        if exists(self.spark, join_path(self.path, self._undated)):
            is_null_date = isnull(self.day)
            df = df.filter(~is_null_date).union(
                df.filter(is_null_date).exceptAll(self.read().filter(is_null_date))
            )
        self._loads.append("load", df.hint("rebalance", self.day), [self.day])
        self._move_last_load()

    def _move_last_load(self) -> None:
        load = self._loads.last()
        if load is None:
            return
        existing_names = set(list_names(self.spark, self.path))
        for name in list_names(self.spark, load.path):
            staged_path, target_path = join_path(load.path, name), join_path(
                self.path, name
            )
            if name == self._undated:
                for file in (
                    file
                    for file in list_names(self.spark, staged_path)
                    if file.endswith(".parquet")
                ):
                    publish(
                        self.spark,
                        join_path(staged_path, file),
                        join_path(target_path, file),
                    )
            elif name.startswith(f"{self.day}="):
                if name in existing_names:
                    publish(
                        self.spark,
                        target_path,
                        join_path(self.path, f"_replaced/by-load-{load.number}/{name}"),
                    )
                publish(self.spark, staged_path, target_path)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
