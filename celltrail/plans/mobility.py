"""Subscriber mobility metrics and inference of home and work locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    log,
    min_by,
    sqrt,
    struct,
    var_pop,
    when,
)

from celltrail.functions.geo import great_circle_metres
from celltrail.functions.times import date_of, hours_since_midnight, is_workday
from celltrail.plans.records import trail
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise

# Hours of the day when subscribers are assumed to be at home (every day) or at work (Monday to Friday).
HOME_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
WORK_HOURS = (9, 10, 11, 12, 13, 14, 15, 16, 17)


def is_home_time(time_col: str) -> Column:
    return F.hour(time_col).isin(*HOME_HOURS)


def is_work_time(time_col: str) -> Column:
    return F.hour(time_col).isin(*WORK_HOURS) & is_workday(time_col)


def build_mobility_profile(records: DataFrame) -> DataFrame:
    """Compute each subscriber's centroid, radius of gyration, top position share and entropy, by workday and weekend."""
    group_keys = [SUBSCRIBER, "is_workday"]
    # Grouping sets produce per-position rows and a group total row in one scan. The total row uses Spark's numerically
    # stable variance; deriving it from sums of squared coordinates would lose precision.
    aggregates = (
        trail(records)
        .withColumn("is_workday", is_workday("datetime"))
        .groupingSets(
            [group_keys, [*group_keys, "lat", "lon"]], *group_keys, "lat", "lon"
        )
        .agg(
            count("*").alias("n"),
            avg("lat").alias("centre_lat"),
            avg("lon").alias("centre_lon"),
            sqrt(var_pop("lat") + var_pop("lon")).alias("radius"),
        )
    )
    visit_count = when(col("lat").isNotNull(), col("n"))
    total = F.max("n")

    def get_group_value(name: str) -> Column:
        return F.max(when(col("lat").isNull(), col(name)))

    def zero_if_single_position(value: Column) -> Column:
        return when(count(visit_count) > 1, value).otherwise(0.0)

    return aggregates.groupBy(*group_keys).agg(
        total.alias("n_records"),
        count(visit_count).alias("n_positions"),
        get_group_value("centre_lat").alias("centre_lat"),
        get_group_value("centre_lon").alias("centre_lon"),
        zero_if_single_position(get_group_value("radius")).alias("radius"),
        (F.max(visit_count) / total).alias("top_share"),
        zero_if_single_position(
            log(total) - F.sum(visit_count * log(visit_count)) / total
        ).alias("entropy"),
    )


def infer_home_and_work(records: DataFrame) -> DataFrame:
    """Return each subscriber's most frequent night and working-hours positions, breaking ties by lowest lat, then lon."""
    visits = (
        trail(records)
        .groupBy(SUBSCRIBER, "lat", "lon")
        .agg(
            count_if(is_home_time("datetime")).alias("home"),
            count_if(is_work_time("datetime")).alias("work"),
        )
    )

    def get_top_position(place_type: str) -> list[Column]:
        top = F.min(when(col(place_type) > 0, struct(-col(place_type), "lat", "lon")))
        return [
            top["lat"].alias(f"{place_type}_lat"),
            top["lon"].alias(f"{place_type}_lon"),
            F.max(place_type).alias(f"n_{place_type}"),
        ]

    places = visits.groupBy(SUBSCRIBER).agg(
        *get_top_position("home"), *get_top_position("work")
    )
    return places.withColumn(
        "commute_metres",
        great_circle_metres(("home_lat", "home_lon"), ("work_lat", "work_lon")),
    )


def attendance(records: DataFrame) -> DataFrame:
    """Compute each subscriber's attendance rate and typical hours at the work position from :func:`infer_home_and_work`.

    ``attendance`` is the fraction of days with working-hours records on which at least one was at that position.
    ``first_hour`` and ``last_hour`` are the mean times of the first and last record there on the days attended.
    """
    hour = hours_since_midnight("datetime")
    visits = materialise(
        trail(records)
        .groupBy(SUBSCRIBER, "lat", "lon", date_of("datetime").alias("day"))
        .agg(
            count_if(is_work_time("datetime")).alias("n"),
            F.min(hour).alias("came"),
            F.max(hour).alias("went"),
        )
        .filter("n > 0")
    )
    presence_stats = struct(
        col("lat").alias("work_lat"),
        col("lon").alias("work_lon"),
        avg("came").alias("first_hour"),
        avg("went").alias("last_hour"),
        count("*").alias("n_days_present"),
    )
    workplaces = (
        visits.groupBy(SUBSCRIBER, "lat", "lon")
        .agg(F.sum("n").alias("n"), presence_stats.alias("presence"))
        .groupBy(SUBSCRIBER)
        .agg(min_by("presence", struct(-col("n"), "lat", "lon")).alias("presence"))
        .select(SUBSCRIBER, "presence.*")
    )
    observed_days = visits.groupBy(SUBSCRIBER).agg(
        count_distinct("day").alias("n_days_seen")
    )
    return workplaces.join(observed_days, SUBSCRIBER).withColumn(
        "attendance", col("n_days_present") / col("n_days_seen")
    )
