"""Use synthetic records to check that Python fits subscribers in bounded batches, regardless of task size."""

import pytest

from celltrail.kernels.kmeans import KMeans
from celltrail.queries import clusters, models, weeks
from tests.support import assert_same_rows, record, write_tables

SUBSCRIBERS = [f"{i:016x}" for i in range(12_000)]


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    records = [record(subscriber, "2019-01-07 10:00:00") for subscriber in SUBSCRIBERS]
    labels = [
        {"line_id": i, "line": f"{subscriber}|{i % 2}"}
        for i, subscriber in enumerate(SUBSCRIBERS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"), call_records=records, label_lines=labels
    ).folder


@pytest.fixture(autouse=True)
def small_fits_only(monkeypatch):
    class SizeLimitedKMeans(KMeans):
        def fit(self, points):
            if len(points.sizes) > 2_000:
                raise MemoryError(f"{len(points.sizes)} keys at once")
            return super().fit(points)

    monkeypatch.setattr("celltrail.operators.clustering.KMeans", SizeLimitedKMeans)


def test_week_types_are_fitted_in_batches(spark, crowd):
    week_types_df = weeks.behaviour_week_types(spark, crowd).selectExpr(
        "hash_number_a", "k", "centre = features"
    )
    assert_same_rows(
        week_types_df, [(subscriber, 6, True) for subscriber in SUBSCRIBERS]
    )


def test_label_shares_are_fitted_in_batches(spark, crowd):
    expected = [
        (feature, 6, len(SUBSCRIBERS), 0.5)
        for feature in ("number_geo_clusters", "number_beh_clusters")
    ]
    assert_same_rows(models.cluster_label_shares(spark, crowd), expected)


def test_cluster_features_are_fitted_in_batches(spark, crowd):
    assert_same_rows(
        clusters.cluster_feature_table(spark, crowd),
        [(subscriber, 1, 1, 6, 0.0, 6, 0.0) for subscriber in SUBSCRIBERS],
    )


def test_inlier_weeks_are_fitted_in_batches(spark, crowd):
    fits_df = weeks.usual_week_clusters(spark, crowd).drop("costs", "centres")
    assert_same_rows(fits_df, [(subscriber, 1, 6, 0.0) for subscriber in SUBSCRIBERS])
