"""Movement between a subscriber's consecutive records, with speed validation.

Records are sorted by time, then latitude, then longitude, so results do not depend on input order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from celltrail.functions.geo import great_circle_metres, squared_distance_degrees
from celltrail.functions.times import date_of, epoch_seconds, whole_seconds_between
from celltrail.operators.ordered import RowStep, build_ordered, with_previous
from celltrail.plans.records import (
    filter_decimal_coordinates,
    trail,
    with_coordinates,
    with_time,
)
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER

TRAJECTORY_SORT_COLUMNS = ("datetime", "lat", "lon")
PREVIOUS_POSITION_COLUMNS = ("previous.lat", "previous.lon")
HAS_MOVED = "previous.lat != lat OR previous.lon != lon"
SPEED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000


def _parse_located_events(records: DataFrame) -> DataFrame:
    return with_coordinates(with_time(filter_decimal_coordinates(records)))


def validate_speed_in_degrees(df: DataFrame) -> DataFrame:
    """Add time and distance deltas (in degrees) to each located event and validate them against ``max_speed``.

    ``df`` holds raw records or a workday extract, which already has ``datetime``. The limit is applied to degrees
    without unit conversion, so in practice this flags simultaneous events at different positions; use
    :func:`validate_speed_in_metres` for a physical speed check. A null previous timestamp defaults to the epoch, and
    events with a null subscriber form one group.
    """
    events = with_previous(
        df,
        SUBSCRIBER,
        TRAJECTORY_SORT_COLUMNS,
        None if "datetime" in df.columns else _parse_located_events,
    )
    deltas = {
        "time_delta": epoch_seconds("datetime")
        - coalesce(epoch_seconds("previous.datetime"), lit(0)),
        "lat_previous": col("previous.lat"),
        "lon_previous": col("previous.lon"),
        "dist_delta": coalesce(
            sqrt(squared_distance_degrees(PREVIOUS_POSITION_COLUMNS)), lit(0.0)
        ),
    }
    is_valid = col("dist_delta") <= col("time_delta") * Settings.of(df).max_speed
    return (
        events.withColumns(deltas)
        .withColumn("is_valid_coord", is_valid)
        .drop("previous")
    )


def with_movement_deltas(
    df: DataFrame, prepare: RowStep | None = trail, tie_breakers: tuple[str, ...] = ()
) -> DataFrame:
    """Return trajectory points with the ``previous`` point, ``time_delta``, ``metres`` and an ``is_impossible`` flag.

    ``df`` holds raw records, or a stored trajectory if ``prepare`` is None.
    """
    moves = with_previous(
        df, SUBSCRIBER, (*TRAJECTORY_SORT_COLUMNS, *tie_breakers), prepare
    ).withColumns(
        {
            "time_delta": whole_seconds_between("previous.datetime", "datetime"),
            "metres": great_circle_metres(PREVIOUS_POSITION_COLUMNS),
        }
    )
    exceeds_max_speed = col("metres") > col("time_delta") * Settings.of(df).max_speed
    return moves.withColumn("is_impossible", coalesce(exceeds_max_speed, lit(False)))


def validate_speed_in_metres(records: DataFrame) -> DataFrame:
    """Return each point with the seconds and great-circle metres since the previous one, and a speed validity flag."""
    is_valid = (~col("is_impossible")).alias("is_valid_coord")
    return with_movement_deltas(records).select(
        SUBSCRIBER, *TRAJECTORY_SORT_COLUMNS, "time_delta", "metres", is_valid
    )


def find_suspect_positions(records: DataFrame) -> DataFrame:
    """Count moves to or from each position, the impossible ones, and the distinct subscribers with impossible moves.

    A high share of impossible moves across many subscribers indicates a mast with incorrect coordinates.
    """
    endpoints = inline(array(struct(*PREVIOUS_POSITION_COLUMNS), struct("lat", "lon")))
    return (
        with_movement_deltas(records)
        .filter(HAS_MOVED)
        .select(SUBSCRIBER, "is_impossible", endpoints)
        .groupBy("lat", "lon")
        .agg(
            count("*").alias("n_hops"),
            count_if("is_impossible").alias("n_impossible"),
            count_distinct(when(col("is_impossible"), col(SUBSCRIBER))).alias(
                "n_subscribers"
            ),
        )
    )


def compute_daily_distance(records: DataFrame) -> DataFrame:
    """Compute metres travelled per subscriber and day, excluding moves that are impossible or cross midnight."""
    is_same_day = date_of("previous.datetime") == date_of("datetime")
    is_impossible = col("is_impossible")
    return (
        with_movement_deltas(records)
        .groupBy(SUBSCRIBER, date_of("datetime").alias("event_date"))
        .agg(
            count("*").alias("n_records"),
            count_distinct("lat", "lon").alias("n_positions"),
            count_if(is_same_day & is_impossible).alias("n_impossible"),
            F.sum(
                when(is_same_day & ~is_impossible, col("metres")).otherwise(0.0)
            ).alias("metres"),
            whole_seconds_between(F.min("datetime"), F.max("datetime")).alias(
                "active_seconds"
            ),
        )
    )


def detect_stays(records: DataFrame) -> DataFrame:
    """Group each subscriber's consecutive records at one position into numbered stays, with seconds to the next stay."""
    is_stay_start = coalesce(expr(HAS_MOVED), lit(True))
    ordered = build_ordered(
        records, SUBSCRIBER, TRAJECTORY_SORT_COLUMNS, trail
    ).with_previous()
    numbered = ordered.with_running_sum("stay_no", is_stay_start.cast("int")).result()
    # Also emit each stay's first record under the previous stay, to compute the gap without a second sort.
    stay_offsets = explode(
        when(is_stay_start & (col("stay_no") > 1), lit([0, 1])).otherwise(lit([0]))
    )
    is_current_stay = col("stays_back") == 0
    return (
        numbered.withColumn("stays_back", stay_offsets)
        .groupBy(SUBSCRIBER, (col("stay_no") - col("stays_back")).alias("stay_no"))
        .agg(
            F.max(when(is_current_stay, col("lat"))).alias("lat"),
            F.max(when(is_current_stay, col("lon"))).alias("lon"),
            F.min("datetime").alias("first_seen"),
            F.max(when(is_current_stay, col("datetime"))).alias("last_seen"),
            count_if(is_current_stay).alias("n_records"),
            F.max(
                when(
                    ~is_current_stay,
                    whole_seconds_between("previous.datetime", "datetime"),
                )
            ).alias("seconds_to_next"),
        )
    )


def estimate_speed_quantiles(records: DataFrame) -> DataFrame:
    """Estimate quantiles of apparent speed in metres per second by device type, to help choose a speed limit."""
    device_columns = ("device_type",)
    moves = (
        with_movement_deltas(
            records, partial(trail, extra=device_columns), device_columns
        )
        .filter(HAS_MOVED)
        .filter("time_delta > 0")
    )
    quantiles = percentile_approx(
        col("metres") / col("time_delta"),
        list(SPEED_QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return moves.groupBy("device_type").agg(
        count("*").alias("n_moves"),
        *(quantiles[index].alias(name) for index, name in enumerate(SPEED_QUANTILES)),
    )
