"""URL filtering with explicit allow/block rules, falling back to logistic regression on hashed n-grams."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
)

from celltrail.llm.columns import (
    unique_column_name,
    quoted_col,
    columns_except,
    clean_text,
)

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
RESULT_COLUMNS = ["host", "path", "rule", "block_probability", "verdict"]


class Rule(NamedTuple):
    """A rule that matches a lowercase host and all its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _parse_host_and_path(url: str) -> list[Column]:
    host, path = (
        regexp_extract(clean_text(url), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule. Ties prefer the longer host, then block rules."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


@dataclass(frozen=True)
class NGramHasher:
    sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 16

    def hashed(self, df: DataFrame, output: str) -> DataFrame:
        """Add a binary feature vector of the hashed character n-grams in ``host`` and ``path``.

        Runs of punctuation are normalised to a space and runs of digits to ``0``, so a word produces the same features
        wherever it appears.
        """
        normalised_col = unique_column_name(df, "letters")
        ngrams_col = unique_column_name(df, "grams")
        spaced_text = regexp_replace(
            lower(format_string(" %s %s ", "host", "path")), r"[\p{Punct}\s]+", " "
        )
        ngrams_by_size = (
            regexp_extract_all(normalised_col, lit(f"(?s)(?=(.{{{size}}}))"), 1)
            for size in self.sizes
        )
        ngrams_df = df.withColumn(
            normalised_col, regexp_replace(spaced_text, "[0-9]+", "0")
        ).withColumn(ngrams_col, concat(*ngrams_by_size))
        return HashingTF(
            inputCol=ngrams_col, outputCol=output, numFeatures=self.buckets, binary=True
        ).transform(ngrams_df)


@dataclass(frozen=True)
class UrlFilter:
    grams: NGramHasher
    model: LogisticRegressionModel | None
    fallback: float = 0.0  # block probability used when there is no model

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        hasher: NGramHasher = NGramHasher(),
        regularisation: float = 1e-4,
        url: str = "url",
        label: str = "blocked",
    ) -> "UrlFilter":
        """Train a filter on all rows of a DataFrame of URLs with boolean labels.

        Rows with a null URL or label are ignored, and duplicate rows each count. If only one class is present, the
        filter always predicts that class. With no training rows, it allows everything.
        """
        valid_df = examples.filter(
            quoted_col(url).isNotNull() & quoted_col(label).isNotNull()
        )
        training_df = valid_df.select(
            *_parse_host_and_path(url),
            quoted_col(label).cast("boolean").cast("double").alias("label"),
        )
        min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return cls(hasher, None, min_label or 0.0)
        estimator = LogisticRegression(
            regParam=regularisation, standardization=False, tol=1e-4
        )
        model = estimator.fit(
            hasher.hashed(training_df, "features").select("features", "label")
        )
        # The training summary references the session, which is not serialisable once it has used an Observation.
        model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
        return cls(hasher, model)

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[Rule] = (),
        threshold: float = 0.5,
        url: str = "url",
    ) -> DataFrame:
        """Classify URLs, adding ``host, path, rule, block_probability, verdict`` without a shuffle or Python UDF.

        The host follows the first ``://`` and has its ASCII letters lowercased; the path ends before any ``?`` or
        ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule sets the verdict. If none
        matches, the URL is blocked when its block probability is at least ``threshold``. Rows, including duplicates,
        are classified independently. Existing columns with these names are replaced, and empty input produces an
        empty result.
        """
        passthrough_cols = columns_except(pages, RESULT_COLUMNS)
        df = pages.select(*passthrough_cols, *_parse_host_and_path(url))
        probability = lit(self.fallback)
        if self.model:
            features_col = unique_column_name(df, "features")
            probability_col = unique_column_name(df, "chances")
            model = (
                self.model.copy()
                .setFeaturesCol(features_col)
                .setProbabilityCol(probability_col)
            )
            df = (
                model.setRawPredictionCol("")
                .setPredictionCol("")
                .transform(self.grams.hashed(df, features_col))
            )
            probability = vector_to_array(col(probability_col))[1]
        rule = _match_longest_rule(rules)
        verdict = coalesce(
            rule["verdict"], when(probability >= threshold, BLOCK).otherwise(ALLOW)
        )
        results = col("host"), col("path"), rule["name"], probability, verdict
        return df.select(
            *passthrough_cols,
            *(value.alias(name) for name, value in zip(RESULT_COLUMNS, results)),
        )
