import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from celltrail.llm.kernels.statistics import text_statistics
from celltrail.llm.kernels.texts import Texts
from celltrail.llm.quality_classifier import QualityClassifier, Shrinkage
from celltrail.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    generate_prose,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_scores_match_reference_quadratic_discriminant(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, rng.randint(20, 60 + 60 * (doc_id % 2)))
        for doc_id in range(90)
    ] + EDGE_CASE_TEXTS
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] * 2 + [
        (80, 0),
        (80, 1),
        (81, None),
        (82, 7),
        (None, 1),
    ]
    docs_df = with_clashing_columns(
        table(spark, enumerate(texts)), "Score", "quality", "statistics"
    )
    classifier = QualityClassifier.fit(
        docs_df, table(spark, labels, LABEL_SCHEMA), Shrinkage(0.2, 0.1, 0.01)
    )
    rows = sorted(
        classifier.score(docs_df, threshold=0.3).collect(), key=lambda row: row.doc_id
    )

    features = text_statistics(Texts.of(pa.array([text or "" for text in texts])))
    features_by_class = features[0:80:2], features[1:80:2]
    pooled_covariance = (
        sum(np.cov(class_features.T, bias=True) for class_features in features_by_class)
        / 2
    )
    log_densities = []
    for class_features in features_by_class:
        covariance = 0.8 * np.cov(class_features.T, bias=True) + 0.2 * pooled_covariance
        covariance = 0.9 * covariance + np.diag(0.1 * np.diag(covariance) + 0.01)
        deviations = features - class_features.mean(axis=0)
        squared_distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        log_densities.append(
            -0.5 * (squared_distances + np.linalg.slogdet(covariance)[1])
        )
    assert [row.score for row in rows] == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities)), abs=1e-8
    )
    assert all(
        row.predicted == (row.score >= 0.3) for row in rows
    ) and clashing_columns_preserved(rows)


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample, folder_with
):
    docs_df, labels_df = (
        read_table(spark, sample.folder, name) for name in ("documents", "labels")
    )
    scores = {row.doc_id: row for row in quality_scores(spark, sample.folder).collect()}
    assert len(scores) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out_labels = [
        row for row in labels_df.collect() if scores[row.doc_id].held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    scores[row.doc_id].predicted == quality
                    for row in held_out_labels
                    if row.quality == quality
                ]
            )
            >= 0.8
        )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out_labels])
    flipped_df = labels_df.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    rescored_rows = quality_scores(
        spark,
        folder_with(documents=docs_df.select("doc_id", "text"), labels=flipped_df),
    ).collect()
    assert [row.score for row in rescored_rows] == pytest.approx(
        [scores[row.doc_id].score for row in rescored_rows], abs=1e-9
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = table(spark, enumerate(EDGE_CASE_TEXTS))
    classifier = QualityClassifier.fit(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in classifier.score(docs_df).collect()] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )
    assert classifier.score(docs_df.limit(0)).collect() == []


def test_fits_with_one_example_per_class(spark):
    docs_df = table(
        spark,
        [(1, "#" * 2_000_000), (2, "plain words"), (2, "plain words"), (None, None)],
    )
    rows = (
        QualityClassifier.fit(docs_df, table(spark, [(1, 0), (2, 1)], LABEL_SCHEMA))
        .score(docs_df)
        .drop("text")
        .collect()
    )
    assert sorted((row.doc_id, row.predicted) for row in rows if row.doc_id) == [
        (1, 0),
        (2, 1),
        (2, 1),
    ]
    assert all(0 <= row.score <= 1 for row in rows)
