"""Incoming and outgoing event counts per subscriber, week and workday, and the features derived from them.

Weeks are keyed by ISO week number alone, which merges years, or by ISO year and week number when ``by_year`` is set.
Windows partitioned by subscriber are safe from skew here: after aggregation, a subscriber has at most 53 rows per year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_diff,
    desc,
    expr,
    format_string,
    lag,
    least,
    lit,
    map_filter,
    map_from_arrays,
    nullifzero,
    row_number,
    sqrt,
    weekofyear,
    when,
)

from celltrail.functions.parsing import is_incoming, is_outgoing, parse_decimal
from celltrail.functions.statistics import floor_fraction
from celltrail.functions.times import WORKDAYS, iso_year, week_start
from celltrail.functions.vectors import dot_product, sum_columns
from celltrail.plans.records import filter_with_subscriber, filter_workday_records
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER

EVENT_COLUMNS = (
    SUBSCRIBER,
    "network_service_direction",
    "event_start_date",
    "lat",
    "lon",
)
IN_COLUMNS = tuple(f"{day}_in" for day in WORKDAYS)
OUT_COLUMNS = tuple(f"{day}_out" for day in WORKDAYS)
COUNT_COLUMNS = IN_COLUMNS + OUT_COLUMNS
TOTALS = {
    **{f"{day}_total": (f"{day}_in", f"{day}_out") for day in WORKDAYS},
    "in_total": IN_COLUMNS,
    "out_total": OUT_COLUMNS,
    "total": COUNT_COLUMNS,
}
FEATURE_COLUMNS = (*COUNT_COLUMNS, *TOTALS)
ISO_WEEK_KEY = (SUBSCRIBER, "iso_year", "year_week")


def iso_week_name() -> Column:
    return format_string("%d-W%02d", "iso_year", "year_week")


def count_workday_events(
    records: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate workday records by key into ``COUNT_COLUMNS``, ``n_records`` (any direction) and the ``also`` aggregates."""
    events = filter_workday_records(records).withColumns(
        {"is_in": is_incoming(), "is_out": is_outgoing()}
    )
    count_exprs = (
        f"count_if(weekday = {day} AND is_{direction}) AS `{day}_{direction}`"
        for direction in ("in", "out")
        for day in WORKDAYS
    )
    return events.groupBy(*keys).agg(
        F.count("*").alias("n_records"), *map(expr, count_exprs), *also
    )


def count_weekly_events(
    records: DataFrame, *extra_keys: str, by_year: bool = False
) -> DataFrame:
    """Count workday events per subscriber and week. Records with a null subscriber form their own group."""
    year_keys = [iso_year("datetime").alias("iso_year")] if by_year else []
    return count_workday_events(
        records,
        SUBSCRIBER,
        *year_keys,
        weekofyear("datetime").alias("year_week"),
        *extra_keys,
    )


def _with_totals(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {name: sum_columns(columns) for name, columns in TOTALS.items()}
    )


def _assemble_features(weekly_counts: DataFrame) -> DataFrame:
    return weekly_counts.withColumn(
        "features", array(*FEATURE_COLUMNS).cast("array<double>")
    ).drop(*FEATURE_COLUMNS)


def build_activity_maps(records: DataFrame) -> DataFrame:
    """Build two weekday-to-count maps per subscriber and week, incoming then outgoing. Zero counts are omitted."""

    def build_weekday_map(columns: tuple[str, ...]) -> Column:
        entries = map_from_arrays(
            lit([str(day) for day in WORKDAYS]), array(*columns).cast("array<int>")
        )
        return map_filter(entries, lambda _, count: count > 0)

    maps = array(build_weekday_map(IN_COLUMNS), build_weekday_map(OUT_COLUMNS))
    return count_weekly_events(records).select(
        SUBSCRIBER, "year_week", maps.alias("week_activity")
    )


def build_activity_columns(
    records: DataFrame, by_year: bool = False, silent_as_null: bool = False
) -> DataFrame:
    """Build the 18 weekly ``FEATURE_COLUMNS``. With ``silent_as_null``, zero counts and totals that include them are null."""
    counts = count_weekly_events(records, by_year=by_year).drop("n_records")
    if silent_as_null:
        counts = counts.withColumns({name: nullifzero(name) for name in COUNT_COLUMNS})
    return _with_totals(counts).withColumns(
        {name: col(name).cast("int") for name in FEATURE_COLUMNS}
    )


def build_feature_vectors(records: DataFrame, by_year: bool = False) -> DataFrame:
    """Assemble the 18 unscaled ``FEATURE_COLUMNS`` into a ``features`` array per subscriber and week."""
    return _assemble_features(
        _with_totals(
            count_weekly_events(filter_with_subscriber(records), by_year=by_year)
        )
    )


def build_activity_with_position(records: DataFrame) -> DataFrame:
    """Compute the 18 ``FEATURE_COLUMNS`` and the mean position per subscriber and week number."""
    means = [avg(parse_decimal(name)).alias(f"mean_{name}") for name in ("lat", "lon")]
    counts = count_workday_events(
        filter_with_subscriber(records),
        SUBSCRIBER,
        weekofyear("datetime").alias("year_week"),
        also=means,
    )
    features = (col(name).cast("int") for name in FEATURE_COLUMNS)
    return _with_totals(counts).select(
        SUBSCRIBER, "year_week", *features, "mean_lat", "mean_lon"
    )


def count_by_calendar_week(records: DataFrame) -> DataFrame:
    """Count workday events per subscriber and ``monday``, as input for merged weeks, workday shares and stability."""
    return count_workday_events(
        filter_with_subscriber(records),
        SUBSCRIBER,
        week_start("datetime").alias("monday"),
    )


def _sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def build_merged_week_vectors(weekly_counts: DataFrame) -> DataFrame:
    """Build ``features`` from calendar-week counts, summing the same week number across years."""
    return _assemble_features(
        _with_totals(
            _sum_counts(
                weekly_counts, SUBSCRIBER, weekofyear("monday").alias("year_week")
            )
        )
    )


def normalise_counts(counts: DataFrame) -> DataFrame:
    """Normalise each subscriber's incoming and outgoing counts per workday into ``shares`` that sum to 1."""
    totals = (
        _sum_counts(counts, SUBSCRIBER)
        .withColumn("total", sum_columns(COUNT_COLUMNS))
        .filter("total > 0")
    )
    return totals.select(
        SUBSCRIBER,
        array(*(col(name) / col("total") for name in COUNT_COLUMNS)).alias("shares"),
    )


def compute_workday_shares(records: DataFrame) -> DataFrame:
    """Count each subscriber's workday events across all weeks and apply :func:`normalise_counts`."""
    return normalise_counts(
        count_workday_events(
            filter_with_subscriber(records).filter(is_incoming() | is_outgoing()),
            SUBSCRIBER,
        )
    )


def compute_routine_stability(weekly_counts: DataFrame) -> DataFrame:
    """Compute each subscriber's mean and minimum cosine similarity between adjacent calendar weeks that are both active."""
    weekly_counts = weekly_counts.filter(sum_columns(COUNT_COLUMNS) > 0).select(
        SUBSCRIBER, "monday", array(*COUNT_COLUMNS).cast("array<double>").alias("week")
    )
    week_window = Window.partitionBy(SUBSCRIBER).orderBy("monday")
    dimensions = len(COUNT_COLUMNS)
    is_consecutive = date_diff("monday", lag("monday").over(week_window)) == 7
    norm_product = sqrt(
        dot_product("week", "week", dimensions)
        * dot_product("before", "before", dimensions)
    )
    cosine = when(
        col("before").isNotNull(),
        least(dot_product("week", "before", dimensions) / norm_product, lit(1.0)),
    )
    return (
        weekly_counts.withColumn(
            "before", when(is_consecutive, lag("week").over(week_window))
        )
        .withColumn("similarity", cosine)
        .groupBy(SUBSCRIBER)
        .agg(
            F.count("*").alias("n_weeks"),
            F.count("similarity").alias("n_pairs"),
            avg("similarity").alias("mean_similarity"),
            F.min("similarity").alias("min_similarity"),
        )
    )


def unusual_weeks(records: DataFrame) -> DataFrame:
    """Return ``features`` per ISO week, flagging each subscriber's top ``outlier_fraction`` by score as ``is_outlier``.

    A week's ``score`` is the sum of its squared z-scores, computed per subscriber. Scores are compared at six
    decimal places, and ties rank the later week first.
    """
    weekly_counts = _with_totals(
        count_weekly_events(filter_with_subscriber(records), by_year=True)
    )
    over_clause = f"OVER (PARTITION BY {SUBSCRIBER})"
    score_expr = " + ".join(
        f"coalesce(try_divide(pow(`{name}` - avg(`{name}`) {over_clause}, 2), var_pop(`{name}`) {over_clause}), 0)"
        for name in FEATURE_COLUMNS
    )
    scored = weekly_counts.selectExpr(
        "*", f"{score_expr} AS score", f"count(*) {over_clause} AS n_weeks"
    )
    rank_window = Window.partitionBy(SUBSCRIBER).orderBy(
        F.round("score", 6).desc(), desc("iso_year"), desc("year_week")
    )
    is_outlier = row_number().over(rank_window) <= floor_fraction(
        "n_weeks", Settings.of(records).outlier_fraction
    )
    return _assemble_features(scored).select(
        *ISO_WEEK_KEY, "features", "score", is_outlier.alias("is_outlier")
    )
