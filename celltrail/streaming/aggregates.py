"""Streaming aggregates whose results are independent of arrival order and micro-batch boundaries."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from celltrail.functions.times import week_start
from celltrail.functions.vectors import sum_columns
from celltrail.operators.sessions import START, merge_sessions, sessionise
from celltrail.operators.skew import anti_join_history
from celltrail.plans import areas
from celltrail.plans.records import filter_with_subscriber, trail
from celltrail.plans.weekly import (
    COUNT_COLUMNS,
    ISO_WEEK_KEY,
    iso_week_name,
    count_weekly_events,
)
from celltrail.settings import Settings
from celltrail.sources.commits import MergeOnReadTable, newest_per_key, list_partitions
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise
from celltrail.sources.tables import read_parquet_as
from celltrail.streaming.base import StreamJob, batch_name


class _UpsertJob(StreamJob):
    """Base class for streaming aggregates. Batches upsert changed rows, and reads return the latest row per key."""

    keys: tuple[str, ...]
    output_mode = "update"

    def part(self) -> Column | None:
        """Return the partition expression, or None if the keys have no time component."""
        return None

    @cached_property
    def table(self) -> MergeOnReadTable:
        return self._merged(
            partial(newest_per_key, keys=self.keys, version="batch_id"), self.part()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write replayed batches again, because Spark only rebuilds its state from rows that are consumed. Both commits
        # contain identical rows, which the merge deduplicates.
        self.table.append(
            batch_name(batch_id),
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
        )

    def result(self) -> DataFrame:
        return super().result().drop("batch_id")


class WeeklyActivity(_UpsertJob):
    """Maintain each subscriber's incoming and outgoing counts per ISO week and workday."""

    source = "call_records"
    keys = ISO_WEEK_KEY

    def part(self) -> Column:
        return iso_week_name()

    def transform(self, df: DataFrame) -> DataFrame:
        counts_df = count_weekly_events(
            filter_with_subscriber(df), by_year=True
        ).withColumn("total", sum_columns(COUNT_COLUMNS))
        return counts_df.select(
            *self.keys, *(col(name).cast("int") for name in (*COUNT_COLUMNS, "total"))
        )


class LastPosition(_UpsertJob):
    """Maintain each subscriber's latest position and time. Late records are counted but never overwrite newer ones."""

    source = "call_records"
    keys = (SUBSCRIBER,)

    def transform(self, df: DataFrame) -> DataFrame:
        latest = F.max(struct(col("datetime").alias("last_seen"), "lat", "lon")).alias(
            "latest"
        )
        latest_df = (
            trail(df).groupBy(SUBSCRIBER).agg(latest, count("*").alias("n_records"))
        )
        return latest_df.select(SUBSCRIBER, "latest.*", "n_records")


class AreaLoad(StreamJob):
    """Maintain hourly record counts per area. Each batch commits partial counts, which are summed on merge."""

    source = "call_records"

    def __init__(self, spark: SparkSession, output_path: str, areas_path: str) -> None:
        super().__init__(spark, output_path)
        self.areas = read_parquet_as(spark, areas_path, "service_areas")

    @cached_property
    def table(self) -> MergeOnReadTable:
        return self._merged(areas.add_loads, week_start("hour_start"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append_once(
            batch_name(batch_id), areas.compute_hourly_load(batch_df, self.areas)
        )


class AppSessions(StreamJob):
    """Maintain the sessions of each device. A late log may extend a session or merge two.

    Each batch sessionises its new logs, and the table merges adjacent sessions. ``session_window`` is unsuitable:
    without a watermark it rewrites all sessions in every batch, and it sends all logs for a hot device to one task.
    Sessions and processed log ids are both partitioned by week, so a batch only accesses the weeks its logs fall in.
    Sessions that span a week boundary are merged on read.
    """

    source = "app_logs"

    def __init__(self, spark: SparkSession, output_path: str) -> None:
        super().__init__(spark, output_path)
        self.threshold = Settings.of(spark).session_threshold
        self.seen = self._merged(None, week_start("logged_at"), "seen_logs")

    @cached_property
    def table(self) -> MergeOnReadTable:
        return self._merged(
            partial(merge_sessions, key="device_week", threshold=self.threshold),
            week_start(START),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select("log_id", SUBSCRIBER, "logged_at").dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Log ids are committed last, so a batch replayed after a partial write treats the same logs as new.
        if batch_name(batch_id) in self.seen:
            return
        logs_df = materialise(batch_df.distinct())
        if self.seen.last():
            logs_df = materialise(
                anti_join_history(
                    logs_df,
                    self.seen.read(list_partitions(logs_df, self.seen.part)),
                    "log_id",
                )
            )
        keyed_df = logs_df.withColumn(
            "device_week", struct(SUBSCRIBER, week_start("logged_at").alias("week"))
        )
        sessions_df = sessionise(
            keyed_df, "device_week", "logged_at", self.threshold, {"n_logs": count("*")}
        )
        self.table.append_once(batch_name(batch_id), sessions_df)
        self.seen.append(batch_name(batch_id), logs_df.drop(SUBSCRIBER))

    def result(self) -> DataFrame:
        sessions_df = (
            super()
            .result()
            .select(f"device_week.{SUBSCRIBER}", "*")
            .drop("device_week")
        )
        return merge_sessions(sessions_df, SUBSCRIBER, self.threshold)
