"""Sessionisation: groups each key's events into sessions in which every gap is shorter than a threshold.

Events in the same threshold-sized time bucket always share a session, so they are pre-aggregated by bucket before any
shuffle or sort. Regardless of how many events a key has, the window then sees at most one row per bucket: 105,120 per
year at 300 seconds.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit

from celltrail.functions.times import time_bucket, whole_seconds_between

START, END = "session_start", "session_end"


def sessionise(
    events: DataFrame,
    key: str,
    time_col: str,
    threshold: int,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session with its start and end time. ``aggs`` must be additive aggregates."""
    spans = events.groupBy(key, time_bucket(time_col, threshold).alias("period")).agg(
        F.min(time_col).alias(START),
        F.max(time_col).alias(END),
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return merge_sessions(spans.drop("period"), key, threshold)


def merge_sessions(spans: DataFrame, key: str, threshold: int) -> DataFrame:
    """Merge spans that overlap or are less than ``threshold`` seconds apart, summing their other columns."""
    window = Window.partitionBy(key).orderBy(START, END)
    max_previous_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        whole_seconds_between(max_previous_end, START) >= threshold, lit(True)
    )
    sums = [
        F.sum(name).alias(name)
        for name in spans.columns
        if name not in (key, START, END)
    ]
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(window))
        .groupBy(key, "session")
        .agg(F.min(START).alias(START), F.max(END).alias(END), *sums)
        .drop("session")
    )
