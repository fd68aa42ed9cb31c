"""Processing of late-arriving records. A delivery is a batch of rows with the same ``delivered_at``."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_diff,
    first,
    floor,
    lit,
    struct,
)

from celltrail.functions.parsing import parse_event_time
from celltrail.functions.times import date_of, week_start
from celltrail.operators.skew import anti_join_history
from celltrail.plans.records import with_record_id, with_time
from celltrail.sources.commits import MergeOnReadTable, list_partitions
from celltrail.sources.schemas import RECORD_COLUMNS, SUBSCRIBER
from celltrail.sources.scratch import materialise

MAX_DELIVERIES = 10_000


class Delivery(NamedTuple):
    """A batch keyed by arrival time, stored as a string because a datetime would be read in the session time zone."""

    arrival: str

    @property
    def name(self) -> str:
        return "delivery-" + re.sub(r"\D", "", self.arrival)

    @property
    def time(self) -> Column:
        return lit(self.arrival).cast("timestamp_ntz")

    def rows_of(self, late_records: DataFrame) -> DataFrame:
        return late_records.filter(col("delivered_at") == self.time)


def list_deliveries(late_records: DataFrame) -> list[Delivery]:
    """List deliveries in chronological order. The count depends on the delivery schedule, not the data volume."""
    arrivals = (
        late_records.select("delivered_at")
        .distinct()
        .select(col("delivered_at").cast("string"))
    )
    deliveries = sorted(
        Delivery(arrival) for (arrival,) in arrivals.take(MAX_DELIVERIES + 1)
    )
    if len(deliveries) > MAX_DELIVERIES:
        raise ValueError(
            f"over {MAX_DELIVERIES} deliveries at once; all rows of one must share their delivered_at"
        )
    return deliveries


def filter_by_deliveries(
    deliveries: Sequence[Delivery], late_records: DataFrame
) -> DataFrame:
    return late_records.filter(
        col("delivered_at").isin([delivery.time for delivery in deliveries])
    )


def materialise_by_delivery(df: DataFrame) -> DataFrame:
    """Materialise with partitions sorted by ``delivered_at``, so reading one delivery can skip decoding the others."""
    return materialise(df.sortWithinPartitions("delivered_at"))


def event_week() -> Column:
    """Return a raw record's event week, the partition key for stored records. Duplicates share the same partition."""
    return week_start(parse_event_time())


def get_new_records(
    late_records: DataFrame, history_table: MergeOnReadTable
) -> DataFrame:
    """Return deduplicated records that are not yet stored, with their ``record_id`` and earliest ``delivered_at``.

    Only ``record_id`` is read from the history table, and only from the week partitions the late records fall into.
    """
    deduplicated = (
        with_record_id(late_records)
        .groupBy("record_id")
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            first(struct(*RECORD_COLUMNS)).alias("record"),
        )
        .select("record.*", "delivered_at", "record_id")
    )
    if history_table.last() is None:
        return deduplicated
    deduplicated = materialise(deduplicated)
    return anti_join_history(
        deduplicated,
        history_table.read(list_partitions(deduplicated, event_week())),
        "record_id",
    )


def compute_lateness(late_records: DataFrame) -> DataFrame:
    """Count each delivery's records and subscribers by the number of whole weeks from event date to delivery date.

    ``weeks_late`` is negative for records dated after their delivery, and null for those without a valid timestamp.
    """
    weeks_late = floor(date_diff(date_of("delivered_at"), date_of("datetime")) / 7)
    return (
        with_time(late_records)
        .groupBy("delivered_at", weeks_late.alias("weeks_late"))
        .agg(
            count("*").alias("n_records"),
            count_distinct(SUBSCRIBER).alias("n_subscribers"),
        )
    )
