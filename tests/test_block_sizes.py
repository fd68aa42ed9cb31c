"""Test that fitted models do not depend on how a key's points are partitioned into blocks."""

import logging

import numpy as np
import pytest
from pytest import approx

from celltrail.operators.clustering import choose_clusters
from celltrail.queries import clusters, devices, weeks
from celltrail.settings import overridden
from celltrail.sources.scratch import materialise
from celltrail.sources.tables import create_small_dataframe
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        clusters.geo_cost_curve,
        clusters.grouped_vector_clusters,
        weeks.population_segments,
        devices.gps_mixture_places,
    ],
)
def test_block_size_does_not_affect_fitted_models(spark, sample, query):
    expected = query(spark, sample.folder).collect()
    with overridden(spark, block_points=24):
        assert_same_rows(query(spark, sample.folder), expected)


def test_single_key_fit_is_distributed_and_supports_multi_stage_aggregation(
    spark, monkeypatch, caplog
):
    points = np.random.default_rng(1).normal(
        np.arange(300)[:, None] % 6 * 40, 1, (300, 3)
    )
    rows = [(key, point, 1) for key in ("lone", "twin") for point in points]
    points_df = materialise(
        create_small_dataframe(
            spark, rows, "key string, features array<double>, weight bigint"
        )
    )
    [single_task] = choose_clusters(points_df, "key").filter("key = 'lone'").collect()
    monkeypatch.setattr("celltrail.operators.fitting.MEASURES_AT_ONCE", 2)
    with caplog.at_level(logging.DEBUG, "celltrail.operators.fitting"):
        [distributed] = choose_clusters(
            points_df.filter("key = 'lone'"), "key"
        ).collect()
    assert "A pass over" in caplog.text and (distributed.k, distributed.costs) == (
        single_task.k,
        approx(single_task.costs),
    )
