"""Test the NumPy kernels on generated inputs, without Spark."""

import tracemalloc
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from celltrail.kernels.blocks import Blocks, fit_until_converged
from celltrail.kernels.kmeans import KMeans
from celltrail.kernels.patches import label_connected_cells
from celltrail.kernels.tracks import filter_by_speed
from tests import brute_force
from tests.kmeans_laws import WeightedPoints, assert_valid_fit

KMEANS = KMeans(range(2, 7), max_iterations=50, tolerance=1e-4)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)
grid_points = st.tuples(st.integers(0, 7), st.integers(0, 7))
weighted_point_sets = (
    st.dictionaries(grid_points, st.integers(1, 99), min_size=1)
    .map(Counter)
    .map(WeightedPoints)
)


def as_blocks(*point_sets):
    points = np.concatenate([point_set.points for point_set in point_sets])
    weights = np.concatenate([point_set.weights for point_set in point_sets])
    return Blocks(
        points.T,
        weights.astype(float),
        np.array([len(point_set.points) for point_set in point_sets]),
    )


@deterministic_settings
@given(st.lists(weighted_point_sets, min_size=1, max_size=4))
def test_block_fit_is_valid_and_independent_of_other_blocks(point_sets):
    batch_fits = KMEANS.fit(as_blocks(*point_sets))
    for i, point_set in enumerate(point_sets):
        for k, (centres, costs), (standalone_centres, _) in zip(
            KMEANS.sizes, batch_fits, KMEANS.fit(as_blocks(point_set))
        ):
            assert_valid_fit(point_set, k, costs[i], centres[i])
            assert np.array_equal(centres[i], standalone_centres[0])


def test_empty_cluster_centre_is_unchanged():
    point_set = WeightedPoints(Counter({(0, 0): 1, (2, 0): 3}))
    [([centres], [cost])] = fit_until_converged(
        KMEANS, as_blocks(point_set), [np.array([[[0.0, 1.0], [50.0, 50.0]]])]
    )
    assert (centres.tolist(), cost) == ([[1.5, 0.0], [50.0, 50.0]], 3.0)


@deterministic_settings
@given(weighted_point_sets)
def test_fit_is_independent_of_point_order(point_set):
    blocks = as_blocks(point_set)
    reversed_blocks = Blocks(blocks.points[:, ::-1], blocks.weights[::-1], blocks.sizes)
    for (centres, _), (reversed_centres, _) in zip(
        KMEANS.fit(blocks), KMEANS.fit(reversed_blocks)
    ):
        assert np.allclose(
            np.unique(centres[0], axis=0), np.unique(reversed_centres[0], axis=0)
        )


@deterministic_settings
@given(st.lists(st.sets(grid_points, min_size=1).map(sorted), min_size=1, max_size=3))
def test_connected_cell_labels_match_flood_fill(tiles):
    cells = np.concatenate(tiles)
    root_indices = label_connected_cells(
        *cells.T, np.array([len(tile) for tile in tiles]), side=8
    )
    expected = [brute_force.patches(tile)[cell] for tile in tiles for cell in tile]
    assert list(map(tuple, cells[root_indices])) == expected


@deterministic_settings
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2000), grid_points), min_size=1).map(sorted),
        min_size=1,
        max_size=3,
    )
)
def test_speed_filter_matches_sequential_scan(raw_tracks):
    tracks = [
        [(seconds, *position) for seconds, position in raw_track]
        for raw_track in raw_tracks
    ]
    seconds, lat, lon = np.concatenate(tracks).T
    keep_mask = filter_by_speed(
        seconds * 10**6,
        lat * 1.0,
        lon * 1.0,
        np.array([len(track) for track in tracks]),
        343.0,
    )
    assert keep_mask.tolist() == [
        is_kept for track in tracks for is_kept, _ in brute_force.clean_track(track)
    ]
