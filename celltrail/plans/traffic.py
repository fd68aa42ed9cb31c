"""Network traffic by hour, mast and tariff."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    weekofyear,
    when,
    xxhash64,
)

from celltrail.functions.parsing import is_incoming, is_outgoing
from celltrail.functions.times import (
    date_of,
    epoch_seconds,
    hour_start,
    iso_weekday,
    iso_year,
)
from celltrail.plans.records import (
    filter_with_subscriber,
    filter_valid_position,
    filter_valid_time,
)
from celltrail.sources.schemas import SUBSCRIBER

# Theta sketches with 2**13 entries are exact up to that cardinality and have a 1.1% standard error above it. Unlike
# HLL sketches, their estimate depends only on the set of subscribers, not on row order.
SKETCH_BITS = 13


def compute_hourly_traffic(records: DataFrame) -> DataFrame:
    """Count records and distinct subscribers per clock hour, and add the hour's calendar fields."""
    return (
        filter_valid_time(records)
        .withColumn("hour_start", hour_start("datetime"))
        .groupBy("hour_start")
        .agg(
            epoch_seconds("hour_start").alias("epoch_seconds"),
            iso_weekday("hour_start").alias("weekday"),
            iso_year("hour_start").alias("iso_year"),
            weekofyear("hour_start").alias("year_week"),
            count("*").alias("n_records"),
            count_if(is_incoming()).alias("n_in"),
            count_if(is_outgoing()).alias("n_out"),
            count_distinct(SUBSCRIBER).alias("n_subscribers"),
        )
    )


def _subscriber_sketch() -> Column:
    # Hash first because the sketch ignores empty strings.
    return theta_sketch_agg(xxhash64(SUBSCRIBER), SKETCH_BITS)


def estimate_place_visitors(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct subscribers per mast."""
    visitors = theta_sketch_estimate(_subscriber_sketch())
    by_mast = filter_valid_position(filter_with_subscriber(records)).groupBy(
        "lat", "lon"
    )
    return by_mast.agg(count("*").alias("n_records"), visitors.alias("n_subscribers"))


def build_daily_tariff_sketches(records: DataFrame) -> DataFrame:
    """Count records and build a mergeable subscriber ``sketch`` per tariff and day."""
    return (
        filter_valid_time(filter_with_subscriber(records).dropna(subset="hash_tariff"))
        .groupBy("hash_tariff", date_of("datetime").alias("event_date"))
        .agg(count("*").alias("n_records"), _subscriber_sketch().alias("sketch"))
    )


def _estimate_union_reach() -> Column:
    return theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
        "n_subscribers"
    )


def estimate_sliding_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct subscribers per tariff over the ``window_days`` days ending on each day with records."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("hash_tariff", date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(when(col("age") == 0, col("n_records"))).alias("n_records"),
            _estimate_union_reach(),
        )
        .dropna(subset="n_records")
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct subscribers per tariff over an inclusive date range, without rescanning the records."""
    in_range = sketches.filter(col("event_date").between(start_date, end_date))
    return in_range.groupBy("hash_tariff").agg(
        F.sum("n_records").alias("n_records"), _estimate_union_reach()
    )
