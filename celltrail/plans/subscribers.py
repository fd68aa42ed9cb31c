"""Subscriber summaries, histories, usage profiles, sessions and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from celltrail.functions.parsing import (
    is_decimal,
    is_incoming,
    is_outgoing,
    parse_amount,
)
from celltrail.functions.times import date_of
from celltrail.operators.sessions import sessionise
from celltrail.operators.skew import salted_join
from celltrail.plans.records import (
    filter_with_subscriber,
    filter_valid_time,
    with_coordinates,
    with_time,
)
from celltrail.settings import Settings
from celltrail.sources.schemas import INTEREST_COLUMNS, SUBSCRIBER

USAGE_TOTALS = {
    "total_cost": "cost",
    "total_minutes": "call_duration_minutes",
    "total_mb": "data_volume_mb",
}
HEAVY_HITTER_SHARE = 0.002
HEAVY_HITTER_BUCKETS = 2**14


def build_subscriber_directory(records: DataFrame) -> DataFrame:
    """Summarise record counts and activity dates per subscriber, including the null subscriber."""
    return (
        with_time(records)
        .groupBy(SUBSCRIBER)
        .agg(
            count("*").alias("n_records"),
            count_if(is_decimal("lat") & is_decimal("lon")).alias("n_located"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
            count_distinct(date_of("datetime")).alias("active_days"),
        )
    )


def get_subscriber_histories(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return all records for the given subscribers, with parsed timestamps and coordinates."""
    detail_columns = "event", "network_service_direction", "hash_number_b", "lat", "lon"
    projected = records.select(SUBSCRIBER, "event_start_date", *detail_columns)
    matched = salted_join(
        projected, subscribers.select(SUBSCRIBER).distinct(), [SUBSCRIBER], "left_semi"
    )
    return with_coordinates(with_time(matched)).select(
        SUBSCRIBER, "datetime", *detail_columns
    )


def build_usage_profile(records: DataFrame) -> DataFrame:
    """Aggregate each subscriber's cost, minutes, data volume, contact and interest counts, and latest tariff.

    The four aggregations each read a few columns and end up partitioned by subscriber, so the joins need no shuffle.
    A single aggregation would expand every record once per distinct count.
    """
    records = filter_with_subscriber(records)
    totals = records.groupBy(SUBSCRIBER).agg(
        count("*").alias("n_records"),
        *(
            F.round(F.sum(parse_amount(source_column)), 4).alias(name)
            for name, source_column in USAGE_TOTALS.items()
        ),
    )
    contacts = (
        records.where(col("hash_number_b") != col(SUBSCRIBER))
        .groupBy(SUBSCRIBER)
        .agg(count_distinct("hash_number_b").alias("n_contacts"))
    )
    interests = (
        records.select(SUBSCRIBER, explode(array(*INTEREST_COLUMNS)).alias("interest"))
        .groupBy(SUBSCRIBER)
        .agg(count_distinct("interest").alias("n_interests"))
    )
    tariffs = (
        filter_valid_time(records.dropna(subset="hash_tariff"))
        .groupBy(SUBSCRIBER, "hash_tariff")
        .agg(F.max("datetime").alias("until"))
        .groupBy(SUBSCRIBER)
        .agg(F.max(struct("until", "hash_tariff"))["hash_tariff"].alias("last_tariff"))
    )
    profile = (
        totals.join(contacts, SUBSCRIBER, "left")
        .join(interests, SUBSCRIBER)
        .join(tariffs, SUBSCRIBER, "left")
    )
    return profile.fillna(0, [*USAGE_TOTALS, "n_contacts"])


def call_sessions(records: DataFrame) -> DataFrame:
    """Sessionise each subscriber's events with a gap of ``session_threshold`` seconds. Call durations are ignored."""
    aggregations = {
        "n_records": count("*"),
        "n_in": count_if(is_incoming()),
        "n_out": count_if(is_outgoing()),
    }
    threshold = Settings.of(records).session_threshold
    return sessionise(
        filter_valid_time(filter_with_subscriber(records)),
        SUBSCRIBER,
        "datetime",
        threshold,
        aggregations,
    )


def find_heavy_hitters(
    records: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return exact counts for subscribers with at least ``min_share`` of the records, such as pooled or machine numbers.

    The first pass counts records per hash bucket. At most ``1 / min_share`` buckets can contain a heavy hitter, and the
    second pass counts by subscriber in those buckets only, so most subscribers are never shuffled.
    """
    subscriber_ids = filter_with_subscriber(records).select(SUBSCRIBER)
    bucket = pmod(xxhash64(SUBSCRIBER), HEAVY_HITTER_BUCKETS)
    bucket_counts = (
        subscriber_ids.groupBy(bucket.alias("bucket")).count().toArrow().to_pandas()
    )
    total = int(bucket_counts["count"].sum())
    return (
        subscriber_ids.where(
            bucket.isin(
                bucket_counts.loc[
                    bucket_counts["count"] >= min_share * total, "bucket"
                ].tolist()
            )
        )
        .groupBy(SUBSCRIBER)
        .agg(count("*").alias("n_records"), lit(total).cast("bigint").alias("n_total"))
        .where(col("n_records") >= min_share * total)
    )
