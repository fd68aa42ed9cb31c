"""Test classifier performance on held-out rows, absence of test set leakage, and model persistence.

The synthetic data has a known signal: subscribers with a workplace favour office apps and spend weekdays at one tower.
"""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit
from pytest import approx

from celltrail.jobs import modelling
from celltrail.learning import routines
from celltrail.learning.splits import build_labelled_examples
from celltrail.queries import clusters, models
from celltrail.settings import Settings, overridden
from celltrail.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    record,
    write_rows,
    write_tables,
)

LABELS = {f"device{i}": i % 2 for i in range(400)}
SMALL_GRIDS = {
    "linear_regularization": (0.2, 0.05),
    "linear_elastic_net": (0.01,),
    "forest_depths": (3, 5),
    "forest_trees": 20,
    "boosted_depths": (2, 3),
    "boosted_iterations": 8,
}


def label_lines(labels):
    lines = [
        *(f"{device}|{label}" for device, label in labels.items()),
        "torn|0",
        "torn|1",
        "quiet|1",
        "",
        "no label",
    ]
    return [{"line_id": i, "line": line} for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def population(tmp_path_factory):
    rng = random.Random(2)
    apps = [None, "", *(f"app{n}" for n in range(90))]
    app_events = [("quiet", "office0")] * 49 + [
        (device, "unseen") for device in ("torn", "unlisted")
    ] * 50
    records = []
    for device, label in LABELS.items():
        app_events += [
            (
                device,
                (
                    f"office{n % 3}"
                    if rng.random() < 0.02 + 0.1 * label
                    else rng.choice(apps)
                ),
            )
            for n in range(50)
        ]
        for time in (
            datetime(2019, 1, 7) + timedelta(hours=rng.randrange(24 * 28))
            for _ in range(40)
        ):
            is_at_work = label and time.weekday() < 5 and 9 <= time.hour < 18
            records.append(
                record(
                    device, time, 47.0 if is_at_work else rng.choice([46.0, 46.1, 46.2])
                )
            )
    logs = [
        {"log_id": i, "hash_number_a": device, "app_name": app}
        for i, (device, app) in enumerate(app_events)
    ]
    tables = {
        "app_logs": logs + logs[:100],
        "label_lines": label_lines(LABELS),
        "call_records": [*records, {}],
    }
    return write_tables(tmp_path_factory.mktemp("population"), **tables)


@pytest.fixture(autouse=True)
def small_grids(spark):
    with overridden(spark, **SMALL_GRIDS):
        yield


def roc_auc(labelled_scores):
    labels, scores = np.array(labelled_scores).T
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


@pytest.mark.parametrize(
    "query",
    [
        models.linear_classifier,
        models.bayes_classifier,
        models.forest_classifier,
        models.boosted_classifier,
        models.cluster_feature_classifier,
    ],
)
def test_classifier_meets_auc_threshold_on_test_set(spark, population, query):
    # Training must still work in a session that has already used an Observation.
    spark.range(1).observe(Observation(), count("*")).collect()
    rows = index_by_key(query(spark, population.folder))
    assert {device: row.label for device, row in rows.items()} == LABELS
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score > 0.5)
        for row in rows.values()
    )
    assert (
        roc_auc([(row.label, row.score) for row in rows.values() if row.is_test])
        >= 0.85
    )


def test_held_out_labels_do_not_leak_into_training(spark, population, tmp_path):
    def train(labels_path, run_name):
        logs_path = population.path("app_logs")
        output = str(tmp_path / run_name)
        return modelling.train_on_apps(spark, logs_path, labels_path, output, ["bayes"])

    baseline_run = train(population.path("label_lines"), "honest")
    flipped_labels = {
        row.hash_number_a: row.label ^ row.is_test
        for row in baseline_run.scores.collect()
    }
    flipped_run = train(
        write_rows(tmp_path / "flipped", "label_lines", label_lines(flipped_labels)),
        "misled",
    )
    assert_same_rows(
        flipped_run.scores.drop("label"), baseline_run.scores.drop("label")
    )
    assert_same_rows(
        flipped_run.report.drop("test_auc"), baseline_run.report.drop("test_auc")
    )


def test_best_model_is_saved_and_scores_all_active_devices(
    spark, population, output, tmp_path
):
    logs_path = population.path("app_logs")
    labels_path = population.path("label_lines")
    trained = modelling.train_on_apps(spark, logs_path, labels_path, output)
    report = spark.read.parquet(f"{output}/report").collect()
    scores = index_by_key(trained.scores)
    best_by_family = {row.family: row for row in report if row.is_best}
    assert (len(report), sum(row.is_best for row in report), len(best_by_family)) == (
        9,
        4,
        4,
    )
    assert all(
        row.validation_auc <= best_by_family[row.family].validation_auc
        for row in report
    )
    assert all(row.is_best == (row.test_auc is not None) for row in report)
    best_overall = best_by_family[trained.chosen.family]
    assert best_overall.validation_auc == max(row.validation_auc for row in report)
    assert best_overall.test_auc == approx(
        roc_auc([(row.label, row.score) for row in scores.values() if row.is_test])
    )

    with overridden(spark, hash_buckets=64):
        predictions = index_by_key(
            modelling.predict(
                spark, logs_path, output, str(tmp_path / "predictions"), labels_path
            )
        )
    assert {
        device: row.known_label for device, row in predictions.items()
    } == LABELS | {"torn": None, "unlisted": None}
    assert all(
        predictions[device].score == approx(row.score) for device, row in scores.items()
    )
    assert predictions["torn"].score == predictions["unlisted"].score


def test_routine_classifier_scores_call_records(spark, population, output, tmp_path):
    records_path = population.path("call_records")
    trained = modelling.train_on_routines(
        spark, records_path, population.path("label_lines"), output, ["bayes"]
    )
    predictions_df = modelling.predict(
        spark, records_path, output, str(tmp_path / "predictions")
    )
    assert_same_rows(
        predictions_df.select("hash_number_a", "score"),
        trained.scores.select("hash_number_a", "score"),
    )


def test_routine_terms_include_cluster_weekly_and_optional_hourly_features(
    spark, tmp_path
):
    def build_features(hour, **settings):
        visits = zip((7, 7, 8, 14), (46.0, 46.0, 46.0, 47.0))
        rows = [record("ann", datetime(2019, 1, day, hour), lat) for day, lat in visits]
        records_df = read_table(
            spark,
            write_tables(tmp_path / str(hour), call_records=rows).folder,
            "call_records",
        )
        terms = (
            routines.build_routine_terms(
                records_df, routines.encoding(Settings(**settings))
            )
            .first()
            .terms
        )
        return {
            (routines.FEATURES + routines.HOURLY_FEATURES)[term]: value
            for term, value in terms.items()
            if value
        }

    place_features = {
        "first_place_share": 0.75,
        "second_place_share": 0.25,
        "main_places_apart": 1,
    }
    counts = {
        "n_points": 4,
        "number_geo_clusters": 6,
        "n_weeks": 2,
        "number_beh_clusters": 6,
    }
    expected = (
        place_features
        | counts
        | {
            "mean_similarity": approx(2 / math.sqrt(5)),
            "share_1_in": 0.75,
            "share_2_in": 0.25,
        }
    )
    assert build_features(3) == expected and build_features(10) == expected
    hourly_features = {
        "work_time_share": 1,
        "workplace_share": 0.75,
        "workplace_contrast": 0.75,
    }
    assert build_features(11, hourly_features=True) == expected | hourly_features


def test_single_class_labels_produce_constant_scores(spark, population, tmp_path):
    logs = [
        row.asDict()
        for row in spark.read.parquet(population.path("app_logs")).collect()
    ]
    single_class_data = write_tables(
        tmp_path, app_logs=logs, label_lines=label_lines(dict.fromkeys(LABELS, 1))
    )
    assert (
        len(
            {
                row.score
                for row in models.prediction_job(
                    spark, single_class_data.folder
                ).collect()
            }
        )
        == 1
    )


def test_all_model_families_handle_small_training_set(spark, awkward):
    assert models.model_comparison(spark, awkward.folder).filter("is_best").count() == 4


def test_calibration_reports_per_bin_and_cumulative_test_metrics(spark, population):
    test_rows = (
        models.bayes_classifier(spark, population.folder).filter("is_test").collect()
    )
    score_bins = models.score_calibration(spark, population.folder).collect()
    assert sum(score_bin.n_examples for score_bin in score_bins) == len(test_rows)
    for score_bin in score_bins:
        cumulative_labels = [
            row.label for row in test_rows if row.score >= score_bin.min_score
        ]
        bin_labels = [
            row.label
            for row in test_rows
            if min(math.floor(row.score * 10), 9) / 10 == score_bin.min_score
        ]
        assert (score_bin.n_examples, score_bin.positive_share) == (
            len(bin_labels),
            approx(np.mean(bin_labels)),
        )
        assert score_bin.precision == approx(np.mean(cumulative_labels))
        assert score_bin.recall == approx(
            sum(cumulative_labels) / sum(row.label for row in test_rows)
        )


def test_label_shares_match_feature_table(spark, awkward):
    features = index_by_key(clusters.cluster_feature_table(spark, awkward.folder))
    groups = defaultdict(list)
    for subscriber, label in awkward.select(
        "FROM labelled SEMI JOIN call_records USING (hash_number_a)"
    ):
        for feature_name in ("number_geo_clusters", "number_beh_clusters"):
            groups[feature_name, features[subscriber][feature_name]].append(label)
    expected = [
        (*group, len(labels), np.mean(labels)) for group, labels in groups.items()
    ]
    assert_same_rows(models.cluster_label_shares(spark, awkward.folder), expected)


def test_split_covers_active_labelled_devices(spark, data):
    expected = data.select(
        "SELECT hash_number_a, label, n_logs FROM labelled JOIN active USING (hash_number_a)"
    )
    assert_same_rows(
        models.labelled_split(spark, data.folder).drop("subset", "fold"), expected
    )


def test_split_has_expected_proportions_and_is_stable_when_devices_are_added(spark):
    def build_split(size):
        devices_df = spark.range(size).selectExpr("string(id) AS hash_number_a")
        return build_labelled_examples(
            devices_df, devices_df.withColumn("label", lit(1))
        ).collect()

    rows = build_split(20_000)
    assert set(build_split(5_000)) <= set(rows)
    fractions = {("test", None): 0.2}
    fractions |= {
        (subset, fold): p / 3
        for subset, p in (("fit", 0.64), ("validation", 0.16))
        for fold in range(3)
    }
    expected = {
        key: approx(len(rows) * p, abs=4 * math.sqrt(len(rows) * p * (1 - p)))
        for key, p in fractions.items()
    }
    assert dict(Counter((row.subset, row.fold) for row in rows)) == expected
