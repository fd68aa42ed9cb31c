"""Encode a row's ``terms``, a map from feature index to value, as a feature vector."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    map_keys,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

from celltrail.functions.columns import nested_literal
from celltrail.functions.statistics import chi_square, smoothed_idf
from celltrail.learning.splits import Split
from celltrail.settings import Settings

ALL_ROWS = -1


@dataclass(frozen=True)
class FeatureEncoding:
    """The selected terms in vector order, and the weights that scale their values.

    If the terms are hashed app names, ``hash_buckets`` is the number of buckets used for feature hashing.
    """

    terms: Sequence[int]
    weights: Sequence[float]
    hash_buckets: int | None = None

    def vector(self) -> Column:
        """Build the feature vector column. Missing terms default to 0, and unselected terms are ignored."""
        selected = nested_literal(self.terms, "array<int>")
        weights = nested_literal(self.weights, "array<double>")
        return array_to_vector(
            zip_with(
                selected,
                weights,
                lambda term, weight: coalesce(col("terms")[term], lit(0)) * weight,
            )
        )


def select_by_chi_square(
    examples: DataFrame, splits: Sequence[Split]
) -> dict[Split, FeatureEncoding]:
    """Select the ``top_features`` hashed apps by chi-square score for each split, with their IDF weights.

    Each encoding is fitted on the split's training rows only, to avoid leakage from test or validation rows. All
    splits are counted in one pass, and each window covers one row per hash bucket. The sentinel term ``ALL_ROWS``
    provides the total example counts.
    """
    settings = Settings.of(examples)
    split_ids = array_compact(
        array(*(when(expr(split.fitted), index) for index, split in enumerate(splits)))
    )
    term_counts = (
        examples.select("label", "terms", explode(split_ids).alias("split"))
        .select(
            "label",
            "split",
            explode(array_append(map_keys("terms"), ALL_ROWS)).alias("term"),
        )
        .groupBy("split", "term")
        .agg(
            F.sum("label").alias("positive"), F.sum(1 - col("label")).alias("negative")
        )
    )
    split_window = Window.partitionBy("split")
    positives = F.max("positive").over(split_window)
    negatives = F.max("negative").over(split_window)
    scored_terms = term_counts.withColumns(
        {
            "merit": chi_square(col("positive"), col("negative"), positives, negatives),
            "weight": smoothed_idf(
                col("positive") + col("negative"), positives + negatives
            ),
        }
    )
    top_terms = (
        scored_terms.filter(col("term") != ALL_ROWS)
        .withColumn(
            "rank", row_number().over(split_window.orderBy(desc("merit"), "term"))
        )
        .filter(col("rank") <= settings.top_features)
        .groupBy("split")
        .agg(sort_array(collect_list(struct("rank", "term", "weight"))).alias("best"))
        .select("split", "best.term", "best.weight")
    )
    terms_by_split = {
        splits[index]: (terms, weights) for index, terms, weights in top_terms.collect()
    }
    return {
        split: FeatureEncoding(
            *terms_by_split.get(split, ([], [])), settings.hash_buckets
        )
        for split in splits
    }
