"""Incremental table update jobs. Each is idempotent and can be rerun with the same arguments after an interruption."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, element_at, lit

from celltrail.functions.times import WORKDAYS
from celltrail.operators.skew import salted_join
from celltrail.plans import areas, places, weekly
from celltrail.plans.deliveries import (
    Delivery,
    list_deliveries,
    event_week,
    get_new_records,
    filter_by_deliveries,
    materialise_by_delivery,
)
from celltrail.plans.records import (
    empty_as_null,
    filter_with_subscriber,
    with_coordinates,
    with_record_id,
)
from celltrail.settings import Settings
from celltrail.sources.commits import CommitLog, MergeOnReadTable, newest_per_key
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import frees_scratch, materialise, release
from celltrail.sources.storage import join_path
from celltrail.sources.tables import read_parquet_as

BASE = "base"
REFIT_TABLES = ("positions", "progress", "centres")


def _with_null_delivery_time(records: DataFrame) -> DataFrame:
    return records.withColumn("delivered_at", lit(None).cast("timestamp_ntz"))


def _get_pending_deliveries(late: DataFrame, table: CommitLog) -> list[Delivery]:
    committed_names = {commit.name for commit in table.commits()}
    return [
        delivery
        for delivery in list_deliveries(late)
        if delivery.name not in committed_names
    ]


def merged_records_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table maintained by :func:`merge_late_records`, partitioned by event week."""
    return MergeOnReadTable(spark, path, part=event_week())


@frees_scratch
def merge_late_records(
    spark: SparkSession, records_path: str, late_path: str, output_path: str
) -> DataFrame:
    """Append each delivery's new records to the table, skipping duplicates. Return one report row per delivery.

    The table has the raw columns, ``delivered_at`` for late records, and a ``record_id``. All pending deliveries are
    deduplicated against the affected weeks in a single pass, then committed one at a time.
    """
    table = merged_records_table(spark, output_path)
    late = read_parquet_as(spark, late_path, "late_records")
    table.append_once(
        BASE,
        with_record_id(
            _with_null_delivery_time(
                read_parquet_as(spark, records_path, "call_records")
            )
        ),
    )
    pending = _get_pending_deliveries(late, table)
    if pending:
        new_records = materialise_by_delivery(
            get_new_records(filter_by_deliveries(pending, late), table)
        )
        for delivery in pending:
            table.append(delivery.name, delivery.rows_of(new_records))
    return _build_merge_report(late, table.read())


def _build_merge_report(late: DataFrame, stored: DataFrame) -> DataFrame:
    """Count received, inserted and skipped records per delivery, with a running total of stored records.

    The unpartitioned window covers only one row per delivery, preceded by a null-delivery row for the initial load.
    """
    received = late.groupBy("delivered_at").agg(count("*").alias("n_received"))
    inserted = stored.groupBy("delivered_at").agg(count("*").alias("n_inserted"))
    return (
        received.join(inserted, "delivered_at", "full")
        .fillna({"n_inserted": 0})
        .withColumn("n_skipped", col("n_received") - col("n_inserted"))
        .withColumn(
            "n_stored", F.sum("n_inserted").over(Window.orderBy("delivered_at"))
        )
        .dropna(subset="n_received")
    )


def _sum_weekly_counts(weeks: DataFrame) -> DataFrame:
    sums = (
        array(*(F.sum(element_at(name, day)) for day in WORKDAYS))
        .cast("array<int>")
        .alias(name)
        for name in ("in_counts", "out_counts")
    )
    return weeks.groupBy(*weekly.ISO_WEEK_KEY).agg(
        *sums, F.max("last_delivery").alias("last_delivery")
    )


def _count_weekly_by_delivery(records: DataFrame) -> DataFrame:
    return weekly.count_weekly_events(
        filter_with_subscriber(records), "delivered_at", by_year=True
    )


def _to_weekly_table_schema(counts: DataFrame) -> DataFrame:
    return counts.select(
        *weekly.ISO_WEEK_KEY,
        array(*weekly.IN_COLUMNS).cast("array<int>").alias("in_counts"),
        array(*weekly.OUT_COLUMNS).cast("array<int>").alias("out_counts"),
        col("delivered_at").alias("last_delivery"),
    )


def weekly_activity_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table maintained by :func:`upsert_weekly_activity`."""
    return MergeOnReadTable(spark, path, _sum_weekly_counts, weekly.iso_week_name())


@frees_scratch
def upsert_weekly_activity(
    spark: SparkSession, records_path: str, late_path: str, output_path: str
) -> DataFrame:
    """Add each delivery's counts to the weekly activity table exactly once, without recomputing history."""
    table = weekly_activity_table(spark, output_path)
    late = read_parquet_as(spark, late_path, "late_records")
    records = _with_null_delivery_time(
        read_parquet_as(spark, records_path, "call_records")
    )
    table.append_once(BASE, _to_weekly_table_schema(_count_weekly_by_delivery(records)))
    pending = _get_pending_deliveries(late, table)
    if pending:
        deltas = materialise_by_delivery(
            _count_weekly_by_delivery(filter_by_deliveries(pending, late))
        )
        for delivery in pending:
            table.append(
                delivery.name, _to_weekly_table_schema(delivery.rows_of(deltas))
            )
    return table.read()


def geo_clusters_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table maintained by :func:`refresh_geo_clusters`."""
    return MergeOnReadTable(
        spark, path, partial(newest_per_key, keys=[SUBSCRIBER], version="n_late")
    )


@frees_scratch
def refresh_geo_clusters(
    spark: SparkSession, records_path: str, late_path: str, output_path: str
) -> DataFrame:
    """Refit the stored geo clusters only for subscribers with new points.

    ``late_path`` holds all late records received so far. Each row's ``n_late`` tracks how many of them were included
    in its fit, so a subscriber is refitted if and only if that count has increased.
    """
    records = empty_as_null(
        read_parquet_as(spark, records_path, "call_records").select(
            *places.POINT_COLUMNS
        )
    )
    late = empty_as_null(
        read_parquet_as(spark, late_path, "late_records").select(*places.POINT_COLUMNS)
    )
    table = geo_clusters_table(spark, output_path)
    if BASE not in table:
        table.append(
            BASE,
            places.geo_clusters(with_coordinates(records)).withColumn(
                "n_late", lit(0).cast("bigint")
            ),
        )

    late_counts = (
        places.get_weighted_points(with_coordinates(late))
        .groupBy(SUBSCRIBER)
        .agg(F.sum("weight").alias("n_late"))
    )
    stale = materialise(
        late_counts.join(table.read(), late_counts.columns, "left_anti")
    )
    if not stale.isEmpty():
        refit_records = salted_join(
            records.unionByName(late), stale, [SUBSCRIBER], "left_semi"
        )
        table.append(
            "refit",
            places.geo_clusters(with_coordinates(refit_records)).join(
                stale, SUBSCRIBER
            ),
        )
    return table.read()


@frees_scratch
def refit_area_centres(
    spark: SparkSession, input_path: str, areas_path: str, output_path: str
) -> DataFrame:
    """Refit the area centres with traffic-weighted k-means and write the result to the 'centres' table.

    The records are read once into the 'positions' table. Centres are checkpointed to 'progress' every ``store_every``
    iterations, and a rerun resumes from the latest checkpoint.
    """
    positions_log, progress_log, centres_log = (
        CommitLog(spark, join_path(output_path, name)) for name in REFIT_TABLES
    )
    if centres_log.last() is None:
        positions_log.append_once(
            BASE,
            areas.get_weighted_positions(
                read_parquet_as(spark, input_path, "call_records")
            ),
        )
        positions = positions_log.read().persist()
        try:
            centres, n_iterations = _fit_centres(
                positions,
                read_parquet_as(spark, areas_path, "service_areas"),
                progress_log,
            )
            summary = materialise(areas.summarise_areas(positions, centres))
        finally:
            positions.unpersist()
        totals = lit(n_iterations).alias("rounds"), summary.agg(
            F.sum("cost")
        ).scalar().alias("total_cost")
        centres_log.append(
            "final", summary.select("area_id", "lat", "lon", "n_records", *totals)
        )
    return centres_log.read()


def _fit_centres(
    positions: DataFrame, start: DataFrame, progress_log: CommitLog
) -> tuple[DataFrame, int]:
    """Run Lloyd's algorithm and return the final centres and iteration count. Checkpoints are named by iteration."""
    spark = positions.sparkSession
    settings = Settings.of(positions)
    checkpoint = progress_log.last()
    centres = (
        progress_log.read_last()
        if checkpoint
        else start.withColumn("has_moved", lit(True))
    )
    n_iterations = int(checkpoint.name) if checkpoint else 0
    can_broadcast = centres.count() <= settings.broadcast_models
    while (
        n_iterations < settings.max_iterations
        and not centres.filter("has_moved").isEmpty()
    ):
        updated = areas.run_lloyd_iteration(positions, centres)
        n_iterations += 1
        # Centres that are broadcast anyway do not need to be materialised as a table between iterations.
        previous = centres
        centres = (
            spark.createDataFrame(updated.toArrow())
            if can_broadcast
            else materialise(updated)
        )
        release(previous)
        if n_iterations % settings.store_every == 0:
            progress_log.append(
                str(n_iterations), centres.coalesce(1) if can_broadcast else centres
            )
    return centres, n_iterations
