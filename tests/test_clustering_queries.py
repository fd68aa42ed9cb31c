"""Clustering queries have no unique correct result, so these tests check their invariants."""

import math
from collections import Counter, defaultdict

import numpy as np
from pytest import approx

from celltrail.queries import (
    areas,
    clusters,
    devices,
    load_equivalent_sql,
    streams,
    updates,
    weeks,
)
from tests import brute_force
from tests import clustering_inputs as inputs
from tests.kmeans_laws import (
    assert_valid_k_selection,
    assert_valid_fit,
    group_points_by_key,
    share_near_optimal,
)
from tests.plain_centres import reference_streaming_centres, reference_refitted_centres
from tests.support import assert_same_rows, index_by_key, parametrize_queries


def assert_assignments(expected, assignments):
    """Assert that each (key, point, k, cluster, centre) row has its key's nearest centre and a consistent cluster ID."""
    models = defaultdict(dict)
    for key, _, k, cluster, centre in assignments:
        assert 0 <= cluster < k
        assert models[key, k].setdefault(cluster, centre) == centre
    assert sorted(key for key, _ in models) == sorted(expected)
    for key, point, k, _, centre in assignments:
        assert math.dist(point, centre) == approx(
            min(math.dist(point, other) for other in models[key, k].values())
        )
    fits = [
        (expected[key], k, list(centres.values()))
        for (key, k), centres in models.items()
    ]
    for point_set, k, centres in fits:
        assert_valid_k_selection(point_set, k, point_set.cost(centres), centres)
    return [(point_set, k, point_set.cost(centres)) for point_set, k, centres in fits]


@parametrize_queries(clusters.geo_cost_curve)
def test_geo_cost_curve(result, data):
    expected = inputs.positions(data)
    curves = index_by_key(result, 2)
    assert curves.keys() == {(key, k) for key in expected for k in range(2, 7)}
    for (key, k), row in curves.items():
        assert (row.n_points, row.n_distinct) == (
            expected[key].size,
            len(expected[key].points),
        )
        assert_valid_fit(expected[key], k, row.cost, row.centres)
    for k in range(2, 7):
        assert (
            share_near_optimal(
                (point_set, k, curves[key, k].cost)
                for key, point_set in expected.items()
            )
            >= 0.95
        )


def assert_clusterings(result, expected):
    rows = index_by_key(result)
    assert rows.keys() == expected.keys()
    for key, size, k, cost, costs, centres in rows.values():
        assert size == expected[key].size
        assert_valid_k_selection(expected[key], k, cost, centres, costs)


def test_validated_geo_clusters(spark, awkward):
    valid_positions = inputs.positions(
        awkward, "(FROM moves WHERE coalesce(metres <= 343 * time_delta, true))"
    )
    assert_clusterings(
        clusters.validated_geo_clusters(spark, awkward.folder), valid_positions
    )


def test_usual_week_clusters(spark, awkward):
    vectors = inputs.week_vectors(awkward, "iso_year, year_week")
    inliers = [
        row[:3]
        for row in awkward.run(load_equivalent_sql("unusual_weeks"))
        .filter("NOT is_outlier")
        .fetchall()
    ]
    assert len(inliers) < len(vectors)
    assert_clusterings(
        weeks.usual_week_clusters(spark, awkward.folder),
        group_points_by_key((w[0], vectors[w]) for w in inliers),
    )


@parametrize_queries(clusters.subscriber_places)
def test_subscriber_places(result, data):
    expected = inputs.positions(data)
    rows = result.collect()
    visits_sql = "SELECT hash_number_a, lat, lon, count(*) FROM positions WHERE hash_number_a IS NOT NULL GROUP BY ALL"
    assert_same_rows([row[:4] for row in rows], data.select(visits_sql))
    fits = assert_assignments(
        expected,
        [(r[0], r[1:3], r.k, r.place, (r.centre_lat, r.centre_lon)) for r in rows],
    )
    assert share_near_optimal(fits) >= 0.95


@parametrize_queries(weeks.behaviour_week_types)
def test_behaviour_week_types(result, data):
    vectors = inputs.week_vectors(data, "iso_year, year_week")
    rows = index_by_key(result, 3)
    assert {week: row.features for week, row in rows.items()} == vectors
    expected = group_points_by_key(
        (week[0], vector) for week, vector in vectors.items()
    )
    fits = assert_assignments(
        expected,
        [(r[0], r.features, r.k, r.week_type, r.centre) for r in rows.values()],
    )
    assert share_near_optimal(fits) >= 0.95


@parametrize_queries(weeks.population_segments)
def test_population_segments(result, data):
    shares = inputs.week_shares(data)
    rows = index_by_key(result)
    assert {key: row.shares for key, row in rows.items()} == {
        key: list(vector) for key, vector in shares.items()
    }
    expected = group_points_by_key(("all", vector) for vector in shares.values())
    fits = assert_assignments(
        expected, [("all", r.shares, r.k, r.segment, r.centre) for r in rows.values()]
    )
    assert share_near_optimal(fits, factor=1.3) == 1


@parametrize_queries(clusters.grouped_vector_clusters)
def test_grouped_vector_clusters(result, data):
    def is_valid_embedding(vector):
        return len(vector or []) == 64 and all(
            value is not None and math.isfinite(value) for value in vector
        )

    embeddings = data.select(
        "SELECT label, embedding FROM embeddings WHERE label IS NOT NULL"
    )
    expected = group_points_by_key(
        (label, vector) for label, vector in embeddings if is_valid_embedding(vector)
    )
    rows = index_by_key(result)
    assert {label: row.n_vectors for label, row in rows.items()} == {
        key: point_set.size for key, point_set in expected.items()
    }
    for label, point_set in expected.items():
        row = rows[label]
        assert_valid_k_selection(
            point_set, row.n_clusters, row.cluster_error, row.centres, row.costs
        )
        assert len(point_set.points) == 1 or max(row.costs) < point_set.cost(
            point_set.means(point_set.points[:1])
        )


@parametrize_queries(clusters.cluster_feature_table)
def test_cluster_feature_table(result, data):
    rows = index_by_key(result)
    assert rows.keys() == {
        key for (key,) in data.select("SELECT hash_number_a FROM call_records") if key
    }
    for expected, columns in (
        (
            inputs.geo_points(data),
            ("n_points", "number_geo_clusters", "geo_cluster_error"),
        ),
        (
            inputs.merged_weeks(data),
            ("n_weeks", "number_beh_clusters", "beh_cluster_error"),
        ),
    ):
        features = {key: [row[name] for name in columns] for key, row in rows.items()}
        assert all(
            features[key] == [0, None, None] for key in rows.keys() - expected.keys()
        )
        for key, point_set in expected.items():
            size, *fit = features[key]
            assert size == point_set.size
            assert fit == {1: [6, 0], 2: [6, 0], 3: [3, 0]}.get(
                len(point_set.points), fit
            )
        assert (
            share_near_optimal(
                (point_set, *features[key][1:]) for key, point_set in expected.items()
            )
            >= 0.95
        )


@parametrize_queries(updates.geo_clusters_refresh)
def test_geo_clusters_refresh(result, data):
    before = inputs.geo_points(data)
    after = inputs.geo_points(data, "all_parsed")
    rows = index_by_key(result)
    assert rows.keys() == after.keys()
    for key, row in rows.items():
        assert row.n_points == after[key].size
        assert row.refitted == (key not in before or before[key].size < after[key].size)
        assert_valid_k_selection(
            after[key], row.number_geo_clusters, row.geo_cluster_error, row.centres
        )


@parametrize_queries(devices.sampled_gps_clusters)
def test_sampled_gps_clusters(spark, result, data):
    expected = inputs.positions(data, "fixes")
    rows = index_by_key(result)
    assert rows.keys() == expected.keys()
    for key, row in rows.items():
        assert (row.n_fixes, row.n_sampled) == (
            expected[key].size,
            min(expected[key].size, 50),
        )
        assert len(row.centres) <= 3
        assert row.cost == approx(expected[key].cost(row.centres))
    fits = [(expected[key], 3, row.cost) for key, row in rows.items()]
    assert share_near_optimal(fits) >= 0.5
    assert (
        share_near_optimal(
            (point_set, k, cost) for point_set, k, cost in fits if point_set.size > 50
        )
        >= 0.5
    )
    rerun_rows = index_by_key(devices.sampled_gps_clusters(spark, data.folder))
    assert all(rerun_rows[key].centres == row.centres for key, row in rows.items())


def mean_log_density(point_set, weights, means, covariances):
    log_densities = []
    for weight, mean, (yy, yx, xx) in zip(weights, means, covariances, strict=True):
        covariance = np.array([[yy, yx], [yx, xx]])
        offsets = point_set.points - mean
        mahalanobis_sq = np.sum(
            offsets * np.linalg.solve(covariance, offsets.T).T, axis=1
        )
        log_densities.append(
            math.log(weight / (2 * math.pi))
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
    return np.average(np.logaddexp.reduce(log_densities), weights=point_set.weights)


@parametrize_queries(devices.gps_mixture_places)
def test_gps_mixture_places(result, data):
    expected = {
        key: point_set
        for key, point_set in inputs.positions(data, "fixes").items()
        if point_set.size >= 50
    }
    rows = index_by_key(result)
    beats_baseline = []
    assert {key: row.n_fixes for key, row in rows.items()} == {
        key: point_set.size for key, point_set in expected.items()
    }
    for key, point_set in expected.items():
        row = rows[key]
        assert (
            len(row.weights) <= 3
            and min(row.weights) > 0
            and sum(row.weights) == approx(1)
        )
        assert min(min(yy, xx) for yy, _, xx in row.covariances) >= 1e-6
        assert row.log_likelihood == approx(
            mean_log_density(point_set, row.weights, row.means, row.covariances),
            abs=1e-6,
        )
        if len(point_set.points) > 3:
            (yy, yx), (_, xx) = np.cov(
                point_set.points.T, fweights=point_set.weights, ddof=0
            ) + 1e-6 * np.eye(2)
            baseline = mean_log_density(
                point_set, [1], point_set.means(point_set.points[:1]), [(yy, yx, xx)]
            )
            beats_baseline.append(row.log_likelihood > baseline)
    assert np.mean(beats_baseline) >= 0.9


@parametrize_queries(devices.gps_dense_places)
def test_gps_dense_places(result, data):
    expected = []
    for key, readings in data.select(
        "SELECT hash_number_a, list([lat, lon]) FROM fixes GROUP BY ALL"
    ):
        cells = [
            (math.floor(lat * 1000), math.floor(lon * 1000)) for lat, lon in readings
        ]
        component_by_cell = brute_force.patches(
            cell for cell, n in Counter(cells).items() if n >= 3
        )
        for component, n_cells in Counter(component_by_cell.values()).items():
            members = [
                reading
                for reading, cell in zip(readings, cells)
                if component_by_cell.get(cell) == component
            ]
            expected.append(
                (key, *component, n_cells, len(members), *np.mean(members, axis=0))
            )
    assert_same_rows(result, expected)


def test_area_silhouette_matches_pairwise_reference(spark, awkward):
    assignments = np.array(
        awkward.select(
            "SELECT area_id, lat, lon FROM positions JOIN nearest_areas USING (lat, lon)"
        )
    )
    points_by_area = {
        int(area): assignments[assignments[:, 0] == area, 1:]
        for area in set(assignments[:, 0])
    }

    def compute_silhouette(point, area):
        distances = {
            area_id: np.square(points - point).sum(axis=1)
            for area_id, points in points_by_area.items()
        }
        intra_distances = distances.pop(area)
        if len(intra_distances) == 1:
            return 0.0
        intra_cluster_mean = intra_distances.sum() / (len(intra_distances) - 1)
        nearest_cluster_mean = min(map(np.mean, distances.values()))
        return (nearest_cluster_mean - intra_cluster_mean) / max(
            intra_cluster_mean, nearest_cluster_mean
        )

    expected = [
        (
            area,
            len(points),
            np.mean([compute_silhouette(point, area) for point in points]),
        )
        for area, points in points_by_area.items()
    ]
    assert_same_rows(areas.area_silhouette(spark, awkward.folder), expected)


@parametrize_queries(areas.area_centres_refit)
def test_area_centres_refit(result, data):
    assert_same_rows(result, reference_refitted_centres(data))


@parametrize_queries(streams.stream_area_centres)
def test_stream_area_centres(result, data):
    assert_same_rows(result, reference_streaming_centres(data))
