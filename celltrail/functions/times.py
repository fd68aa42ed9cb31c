"""Calendar fields and time differences for ``timestamp_ntz`` columns.

Avoids ``date_trunc``, ``timestampdiff`` and ``unix_timestamp``, which may implicitly convert to the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    extract,
    floor,
    hour,
    lit,
    make_dt_interval,
    trunc,
    weekday,
)

from celltrail.functions.columns import ColumnOrName, column

WORKDAYS = (1, 2, 3, 4, 5)


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def is_workday(timestamp: ColumnOrName) -> Column:
    return iso_weekday(timestamp) <= WORKDAYS[-1]


def date_of(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def iso_year(timestamp: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, e.g. 2019 for 2018-12-31."""
    return extract(lit("YEAROFWEEK"), date_of(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(date_of(timestamp), "week")


def hour_start(timestamp: ColumnOrName) -> Column:
    return date_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("bigint")


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed fractional seconds as a decimal, so sums and comparisons do not lose precision."""
    return (column(end) - column(start)).cast("decimal(18, 6)")


def hours_since_midnight(timestamp: ColumnOrName) -> Column:
    """Return the time of day in fractional hours, e.g. 8.5 for 08:30."""
    return (
        whole_seconds_between(date_of(timestamp).cast("timestamp_ntz"), timestamp)
        / 3600
    )


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    return whole_seconds_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(
        whole_seconds_between(expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), timestamp)
        / bucket_seconds
    )
