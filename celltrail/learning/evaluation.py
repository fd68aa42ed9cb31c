"""Evaluation reports for score calibration and per-feature positive rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, least, lit, try_divide


def compute_calibration(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute calibration metrics over equal-width score bins, from held-out rows with a ``score`` and a ``label``.

    Where ``mean_score`` is close to ``positive_share``, scores can be interpreted as probabilities. ``precision`` and
    ``recall`` use the bin's ``min_score`` as the decision threshold. The unpartitioned windows cover one row per bin.
    """
    min_score = least(floor(col("score") * n_bins), lit(n_bins - 1)) / n_bins
    bin_stats = scores.groupBy(min_score.alias("min_score")).agg(
        count("*").alias("n_examples"),
        F.sum("label").alias("n_positive"),
        avg("score").alias("mean_score"),
        avg("label").alias("positive_share"),
    )
    cumulative_window = Window.orderBy(desc("min_score"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("n_positive").over(cumulative_window)
    return bin_stats.withColumns(
        {
            "precision": true_positives / F.sum("n_examples").over(cumulative_window),
            "recall": try_divide(true_positives, F.sum("n_positive").over(full_window)),
        }
    )


def compute_positive_rates(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the example count and positive rate for each ``value`` of each discrete ``feature``, including null."""
    return (
        examples.unpivot("label", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(count("*").alias("n_examples"), avg("label").alias("positive_share"))
    )
