"""Parse and validate subscriber labels from ``subscriber|label`` lines, where 1 means "has a regular workplace"."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, size, split, trim, when

from celltrail.operators.skew import salted_join
from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's subscriber and ``label``, and add a rejection ``reason`` that is null for valid lines."""
    settings = Settings.of(lines)
    if settings.label_header:
        lines = lines.join(
            lines.agg(F.min("line_id").alias("line_id")), "line_id", "left_anti"
        )
    fields = split("line", re.escape(settings.label_delimiter), -1)
    subscriber = trim(get(fields, 0))
    label = trim(get(fields, 1))
    reason = (
        when(size(fields) != 2, "not_two_fields")
        .when(subscriber == "", "no_subscriber")
        .when(~label.isin("0", "1"), "bad_label")
    )
    return lines.withColumns(
        {SUBSCRIBER: subscriber, "label": label.try_cast("int"), "reason": reason}
    )


def aggregate_label_votes(lines: DataFrame) -> DataFrame:
    """Aggregate valid lines per subscriber into ``n_lines`` and a ``label``, which is null if the lines conflict."""
    consistent_label = when(F.min("label") == F.max("label"), F.min("label"))
    valid_lines = parse_label_lines(lines).filter(col("reason").isNull())
    return valid_lines.groupBy(SUBSCRIBER).agg(
        consistent_label.alias("label"), count("*").alias("n_lines")
    )


def get_consistent_labels(lines: DataFrame) -> DataFrame:
    """Return the subscribers whose valid lines all have the same ``label``."""
    return (
        aggregate_label_votes(lines)
        .filter(col("label").isNotNull())
        .select(SUBSCRIBER, "label")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines and valid lines with conflicting labels, each with a rejection ``reason``."""
    conflicting_subscribers = (
        aggregate_label_votes(lines).filter(col("label").isNull()).select(SUBSCRIBER)
    )
    parsed = parse_label_lines(lines)
    conflicting_lines = salted_join(
        parsed.filter(col("reason").isNull()),
        conflicting_subscribers,
        [SUBSCRIBER],
        "left_semi",
    )
    rejected = parsed.dropna(subset="reason").unionByName(
        conflicting_lines.withColumn("reason", lit("contradicted"))
    )
    return rejected.select(*lines.columns, "reason")


def compute_label_coverage(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Join the aggregated labels to each subscriber's call record count to identify labels with no records."""
    record_counts = records.groupBy(SUBSCRIBER).agg(count("*").alias("n_records"))
    return (
        aggregate_label_votes(lines)
        .join(record_counts, SUBSCRIBER, "left")
        .fillna({"n_records": 0})
    )
