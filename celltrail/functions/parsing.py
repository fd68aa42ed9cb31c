"""Strict parsers for the string fields of call records. Malformed input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    lit,
    lower,
    replace,
    upper,
    when,
)

from celltrail.functions.columns import ColumnOrName, column

# Raw export formats: a point or comma as the decimal separator, and timestamps like 19JAN19:12:17:25.
DECIMAL_PATTERN = r"[+-]?[0-9]+[.,][0-9]+"
AMOUNT_PATTERN = r"[+-]?[0-9]+(?:[.,][0-9]+)?"
CATEGORY_PATTERN = r"[0-9]{1,9}"
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
EVENT_TIME_PATTERN = (
    r"[0-9]{2}(?i:"
    + "|".join(MONTHS)
    + r")[0-9]{2}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
CENTURY = "20"


def fully_matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Anchored with ``\\z`` because ``$`` allows a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether the string is a number with a fractional part. False for integers and nulls."""
    return coalesce(fully_matches(text, DECIMAL_PATTERN), lit(False))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number with a required fractional part, the format used for coordinates."""
    return _parse_number(text, DECIMAL_PATTERN)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a number with an optional fractional part, the format used for charges, minutes and megabytes."""
    return _parse_number(text, AMOUNT_PATTERN)


def _parse_number(text: ColumnOrName, pattern: str) -> Column:
    return when(
        fully_matches(text, pattern),
        replace(text, lit(","), lit(".")).try_cast("double"),
    )


def parse_category(text: ColumnOrName) -> Column:
    """Parse a category code of one to nine digits as an integer."""
    return when(fully_matches(text, CATEGORY_PATTERN), column(text).try_cast("int"))


def parse_event_time(text: ColumnOrName = "event_start_date") -> Column:
    """Parse a ``ddMMMyy:HH:mm:ss`` string as a ``timestamp_ntz``.

    The string is rearranged into ISO format and cast, because ``to_timestamp`` converts through the session time zone,
    which shifts timestamps that fall in a daylight-saving gap.
    """
    text = column(text)
    day = text.substr(1, 2)
    year = concat(lit(CENTURY), text.substr(6, 2))
    time_of_day = text.substr(9, 8)
    month = find_in_set(upper(text.substr(3, 3)), lit(",".join(MONTHS))).cast("string")
    iso_text = concat_ws(" ", concat_ws("-", year, month, day), time_of_day)
    return when(
        fully_matches(text, EVENT_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def is_incoming(direction: ColumnOrName = "network_service_direction") -> Column:
    """Check whether the direction is 'Incoming' (case-insensitive, no trimming). Never returns null."""
    return lower(direction).eqNullSafe("incoming")


def is_outgoing(direction: ColumnOrName = "network_service_direction") -> Column:
    """Check whether the direction is 'Outgoing' (case-insensitive, no trimming). Never returns null."""
    return lower(direction).eqNullSafe("outgoing")
