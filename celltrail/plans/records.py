"""Shared filtering and parsing steps for raw call records. Duplicate records are always preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    nullif,
    octet_length,
    sha2,
    unhex,
)

from celltrail.functions.columns import with_columns_evaluated_once
from celltrail.functions.geo import is_valid_coordinate
from celltrail.functions.parsing import is_decimal, parse_decimal, parse_event_time
from celltrail.functions.times import is_workday, iso_weekday
from celltrail.sources.schemas import RECORD_COLUMNS, SUBSCRIBER


def filter_with_subscriber(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null subscriber."""
    return df.filter(col(SUBSCRIBER).isNotNull())


def empty_as_null(records: DataFrame) -> DataFrame:
    """Replace empty strings with nulls to match CSV input, which does not distinguish the two."""
    return records.withColumns(
        {
            name: nullif(name, lit(""))
            for name, dtype in records.dtypes
            if dtype == "string"
        }
    )


def with_record_id(records: DataFrame) -> DataFrame:
    """Add ``record_id``, a hash of all 21 raw columns used to compare whole records.

    The hash is SHA-256 truncated to 128 bits, so the collision probability for a trillion distinct records is below 1e-14.
    Value lengths are included in the hash to distinguish nulls from empty strings and preserve column boundaries.
    """
    lengths = array(*map(octet_length, RECORD_COLUMNS)).cast("string")
    digest = sha2(concat_ws("", lengths, *RECORD_COLUMNS), 256)
    return records.withColumn("record_id", unhex(digest.substr(1, 32)))


def with_time(records: DataFrame) -> DataFrame:
    """Add the parsed event time as ``datetime``, or null if it is invalid."""
    return with_columns_evaluated_once(records, datetime=parse_event_time())


def with_coordinates(records: DataFrame) -> DataFrame:
    """Parse ``lat`` and ``lon`` as numbers. Values that are not valid decimals become null."""
    return records.withColumns(
        {"lat": parse_decimal("lat"), "lon": parse_decimal("lon")}
    )


def filter_valid_time(records: DataFrame) -> DataFrame:
    """Keep records with a valid event time, parsed into ``datetime``."""
    return with_time(records).filter(col("datetime").isNotNull())


def filter_decimal_coordinates(records: DataFrame) -> DataFrame:
    """Keep records whose coordinates are both decimal strings, without casting or range-checking them."""
    return records.filter(is_decimal("lat") & is_decimal("lon"))


def filter_valid_position(records: DataFrame) -> DataFrame:
    """Parse the coordinates and keep records within the valid latitude and longitude ranges."""
    return with_columns_evaluated_once(
        records, lat=parse_decimal("lat"), lon=parse_decimal("lon")
    ).filter(is_valid_coordinate())


def trail(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return trajectory points with a valid subscriber, ``datetime``, ``lat`` and ``lon``, plus any ``extra`` columns."""
    return filter_valid_time(
        filter_valid_position(filter_with_subscriber(records))
    ).select(SUBSCRIBER, "datetime", "lat", "lon", *extra)


def filter_workday_records(records: DataFrame) -> DataFrame:
    """Keep Monday-to-Friday records with decimal coordinates, adding ``datetime`` and ``weekday`` to the raw columns."""
    return (
        with_time(filter_decimal_coordinates(records))
        .filter(is_workday("datetime"))
        .withColumn("weekday", iso_weekday("datetime"))
    )


def workday_extract(records: DataFrame) -> DataFrame:
    """Return workday records with numeric coordinates and the parsed timestamp in place of the raw one."""
    return with_coordinates(filter_workday_records(records)).drop("event_start_date")
