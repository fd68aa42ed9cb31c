"""Streaming jobs over late-arriving records, whose results depend on delivery order.

A micro-batch may contain several deliveries, for example after a restart, and applies them chronologically. Each
delivery must arrive atomically, such as by moving a directory into the input directory, and in order. The stream fails
if a partial or out-of-order delivery would change results that are already committed.
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from celltrail.functions.times import week_start
from celltrail.operators.skew import salted_join
from celltrail.plans.areas import update_centres_incrementally, get_weighted_positions
from celltrail.plans.deliveries import (
    Delivery,
    list_deliveries,
    get_new_records,
    materialise_by_delivery,
)
from celltrail.plans.movement import TRAJECTORY_SORT_COLUMNS, with_movement_deltas
from celltrail.plans.records import trail, workday_extract, filter_workday_records
from celltrail.sources.commits import CommitLog, MergeOnReadTable, newest_per_key
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise
from celltrail.sources.tables import read_parquet_as
from celltrail.streaming.base import StreamJob, batch_name


class _DeliveryJob(StreamJob):
    source = "late_records"

    @cached_property
    def table(self) -> CommitLog:
        return self._log()

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        if files_per_batch is not None:
            raise ValueError(
                "this stream takes no files_per_batch, which could cut a delivery in two"
            )
        return super().start(input_path, interval)

    def _next_deliveries(self, df: DataFrame, batch_id: int) -> list[Delivery]:
        """Return a batch's deliveries chronologically. Raise unless all are newer than those of earlier batches."""
        deliveries = list_deliveries(df)
        commit_parts = (commit.name.split("-", 2) for commit in self.table.commits())
        last_applied = max(
            (
                name
                for _, batch, *names in commit_parts
                if int(batch) < batch_id
                for name in names
            ),
            default="",
        )
        if deliveries and deliveries[0].name <= last_applied:
            raise ValueError(
                f"rows delivered at {deliveries[0].arrival} arrived after {last_applied} was applied"
            )
        return deliveries


class WorkdayExtract(_DeliveryJob):
    """Append deduplicated records to the workday extract, however far apart the duplicates arrive.

    No separate state is needed: incoming records are checked against ``record_id`` in the matching weekly partitions.
    """

    @cached_property
    def table(self) -> MergeOnReadTable:
        return self._merged(None, week_start("datetime"))

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_workday_records(df).select(*df.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_name(batch_id) not in self.table:
            self.table.append(
                batch_name(batch_id),
                workday_extract(get_new_records(batch_df, self.table)),
            )


class MovementAlerts(_DeliveryJob):
    """Append an alert for every record that shows a subscriber moving impossibly fast.

    A record is processed only if it is newer than all of its subscriber's records in earlier deliveries. The latest
    record per subscriber is kept in a state table rather than in ``applyInPandasWithState``, which would send all
    records for a pooled number (a hot key) to one task.
    """

    @cached_property
    def last_records(self) -> MergeOnReadTable:
        return self._merged(
            partial(newest_per_key, keys=[SUBSCRIBER], version="datetime"),
            name="last_records",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return trail(df, ["delivered_at"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed last, so a replay after a partial write reads the same state and raises the same alerts.
        if batch_name(batch_id) in self.last_records:
            return
        events_df = materialise(batch_df)
        on_time_df = materialise(_drop_late_events(self._with_remembered(events_df)))
        alerts_df = with_movement_deltas(on_time_df, prepare=None).where(
            "is_impossible"
        )
        alerts_df = materialise_by_delivery(
            alerts_df.select(
                SUBSCRIBER,
                *TRAJECTORY_SORT_COLUMNS,
                "delivered_at",
                "time_delta",
                "metres",
            )
        )
        for delivery in self._next_deliveries(events_df, batch_id):
            self.table.append_once(
                batch_name(batch_id, delivery.name), delivery.rows_of(alerts_df)
            )
        if not self.table.last():
            self.table.append(batch_name(batch_id), alerts_df)
        latest_df = on_time_df.groupBy(SUBSCRIBER).agg(
            F.max(struct(*TRAJECTORY_SORT_COLUMNS)).alias("latest")
        )
        self.last_records.append(
            batch_name(batch_id), latest_df.select(SUBSCRIBER, "latest.*")
        )

    def _with_remembered(self, events_df: DataFrame) -> DataFrame:
        """Union the events with their subscribers' latest stored records, whose null ``delivered_at`` sorts first."""
        if not self.last_records.last():
            return events_df
        state_df = self.last_records.read().join(
            events_df.select(SUBSCRIBER).distinct(), SUBSCRIBER, "left_semi"
        )
        return events_df.unionByName(state_df, allowMissingColumns=True)


def _drop_late_events(events_df: DataFrame) -> DataFrame:
    """Keep only events newer than their subscriber's high-water mark from earlier deliveries."""
    join_keys = [SUBSCRIBER, "delivered_at"]
    prior_deliveries = (
        Window.partitionBy(SUBSCRIBER)
        .orderBy("delivered_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_df = events_df.groupBy(*join_keys).agg(
        F.max(F.max("datetime")).over(prior_deliveries).alias("horizon")
    )
    return (
        salted_join(events_df, high_water_df, join_keys, "left")
        .where("horizon IS NULL OR datetime > horizon")
        .drop("horizon")
    )


class AreaCentres(_DeliveryJob):
    """Update area centres incrementally. Each is the running mean of all points assigned to it as their nearest."""

    def __init__(self, spark: SparkSession, output_path: str, areas_path: str) -> None:
        super().__init__(spark, output_path)
        self.areas = read_parquet_as(spark, areas_path, "service_areas")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        positions_df = materialise_by_delivery(
            get_weighted_positions(batch_df, "delivered_at")
        )
        for delivery in self._next_deliveries(positions_df, batch_id):
            centres_df = update_centres_incrementally(
                delivery.rows_of(positions_df), self.result()
            )
            self.table.append_once(batch_name(batch_id, delivery.name), centres_df)

    def result(self) -> DataFrame:
        if self.table.last():
            return self.table.read_last()
        return self.areas.select(
            "area_id", "lat", "lon", lit(0).cast("bigint").alias("n_records")
        )
