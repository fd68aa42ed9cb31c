"""Parse raw CSV lines into validated, typed records."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    min_by,
    replace,
    translate,
    when,
)

from celltrail.functions.columns import with_columns_evaluated_once
from celltrail.functions.csv_lines import split_line
from celltrail.functions.geo import is_valid_coordinate
from celltrail.functions.parsing import (
    fully_matches,
    parse_amount,
    parse_category,
    parse_decimal,
    parse_event_time,
)
from celltrail.functions.times import date_of
from celltrail.plans.records import with_record_id
from celltrail.sources.schemas import RECORD_COLUMNS, SUBSCRIBER, TYPED_COLUMN_MAPPING
from celltrail.sources.scratch import materialise

LINE_KEY = ["file_name", "line_no"]
CHECK_COLUMNS = ("no_subscriber", "bad_time", "bad_coordinates", "out_of_range")
PARSERS = {
    "lat": parse_decimal,
    "lon": parse_decimal,
    "cost": parse_amount,
    "call_duration_minutes": parse_amount,
    "data_volume_mb": parse_amount,
    "phone_price_category": parse_category,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a record, keeping the raw ``line`` if it is malformed. Headers and empty lines are skipped.

    Fields are mapped by position: missing fields become null and extras are dropped. ``n_fields`` is the original count.
    """
    tokenised = with_columns_evaluated_once(
        _drop_headers(lines).filter(col("line") != ""), fields=split_line("line")
    )
    values = (
        expr(f"nullif(get(fields, {index}), '') AS {name}")
        for index, name in enumerate(RECORD_COLUMNS)
    )
    return tokenised.select(
        *LINE_KEY, array_size("fields").alias("n_fields"), *values, _unreadable_line()
    )


def _unreadable_line() -> Column:
    return when(isnull("fields"), col("line")).alias("line")


def parse_header_layouts(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the indices of ``columns`` in each file's ``header`` as ``places``, and a ``refusal`` reason if any is missing."""
    names = split_line(
        translate("header", string.ascii_uppercase, string.ascii_lowercase)
    )
    indices = array(
        *(array_position("names", name).cast("int") - 1 for name in columns)
    )
    first_missing = get(array_except(lit(list(columns)), "names"), 0)
    error = when(isnull("names"), "unreadable header").otherwise(
        concat(lit("lacks "), first_missing)
    )
    return (
        with_columns_evaluated_once(headers, names=names)
        .withColumns({"places": indices, "refusal": error})
        .drop("names")
    )


def parse_by_name(
    lines: DataFrame, layouts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extract ``columns`` by name from each line of the accepted files, keeping the raw ``line`` if it is malformed.

    ``layouts`` is the materialised output of :func:`parse_header_layouts`. Headers become records with no valid time.
    """
    joined = lines.join(
        layouts.filter(isnull("refusal")).select("file_name", "places"), "file_name"
    )
    values = (
        expr(f"nullif(get(fields, places[{index}]), '') AS {name}")
        for index, name in enumerate(columns)
    )
    return with_columns_evaluated_once(joined, fields=split_line("line")).select(
        "file_name", *values, _unreadable_line()
    )


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line.

    Lines past the highest header line number bypass the join, so if all files start at the same number only the headers
    are shuffled. The join key includes the line number, so a very large file does not cause skew either way.
    """
    headers = materialise(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    may_be_header = col("line_no") <= lit(headers.agg(F.max("line_no")).first()[0])
    return (
        lines.filter(may_be_header)
        .join(headers, LINE_KEY, "left_anti")
        .unionByName(lines.filter(~may_be_header))
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its remaining lines as empty, malformed, short, complete or long."""
    field_count = col("width")
    expected_count = len(RECORD_COLUMNS)
    categories = {
        "n_empty": col("line") == "",
        "n_broken": field_count.isNull(),
        "n_short": field_count < expected_count,
        "n_complete": field_count == expected_count,
        "n_long": field_count > expected_count,
    }
    is_header = fully_matches(
        replace("line", lit('"')), "(?i)" + ",".join(RECORD_COLUMNS)
    )
    classified = lines.withColumn("width", array_size(split_line("line"))).withColumn(
        "kind",
        coalesce(
            *(
                when(condition, category)
                for category, condition in enumerate(categories.values())
            )
        ),
    )
    # To keep this to a single pass, count all lines and then subtract the first line from its category.
    header_category = min_by("kind", "line_no")
    return classified.groupBy("file_name").agg(
        min_by(is_header, "line_no").alias("header_ok"),
        (count("*") - 1).alias("n_lines"),
        *(
            (
                count_if(col("kind") == category)
                - (header_category == category).cast("int")
            ).alias(name)
            for category, name in enumerate(categories)
        ),
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Rename and cast columns to the typed schema and add ``event_date``. Values that fail to parse become null."""
    return records.select(
        *(
            PARSERS.get(raw_name, col)(raw_name).alias(name)
            for raw_name, name in TYPED_COLUMN_MAPPING.items()
        ),
        date_of(parse_event_time()).alias("event_date"),
    )


def with_validation_flags(records: DataFrame) -> DataFrame:
    """Add the four validation flags in ``CHECK_COLUMNS``. The flags are never null."""
    parsed = records.withColumns({"y": parse_decimal("lat"), "x": parse_decimal("lon")})
    bad_coords = col("y").isNull() | col("x").isNull()
    flags = (
        col(SUBSCRIBER).isNull(),
        parse_event_time().isNull(),
        bad_coords,
        ~bad_coords & ~is_valid_coordinate(("y", "x")),
    )
    return parsed.select(
        *records.columns,
        *(flag.alias(name) for flag, name in zip(flags, CHECK_COLUMNS)),
    )


def build_validation_report(flagged_records: DataFrame) -> DataFrame:
    """Count total and distinct records for each combination of validation flags."""
    record_counts = (
        with_record_id(flagged_records).groupBy(*CHECK_COLUMNS, "record_id").count()
    )
    return record_counts.groupBy(*CHECK_COLUMNS).agg(
        F.sum("count").alias("n_records"), count("*").alias("n_distinct")
    )
