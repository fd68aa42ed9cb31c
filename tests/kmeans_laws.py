"""Brute-force checks of the invariants that any valid k-means result must satisfy."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from pytest import approx


class WeightedPoints:
    """The distinct points for one key, weighted by frequency."""

    def __init__(self, counts: Counter) -> None:
        self.points = np.array(list(counts), dtype=float)
        self.weights = np.array(list(counts.values()))
        self.size = counts.total()

    def distances(self, centres: Sequence) -> np.ndarray:
        return np.square(self.points[:, None] - np.array(centres)).sum(axis=2)

    def cost(self, centres: Sequence) -> float:
        return float(self.weights @ self.distances(centres).min(axis=1))

    def means(self, centres: Sequence) -> np.ndarray:
        labels = self.distances(centres).argmin(axis=1)
        means = np.array(centres, dtype=float)
        for label in set(labels):
            means[label] = np.average(
                self.points[labels == label],
                axis=0,
                weights=self.weights[labels == label],
            )
        return means

    def least_cost(self, k: int, n_init: int = 8) -> float:
        """Estimate the optimal cost as the best of ``n_init`` standard k-means++ runs."""
        if k >= len(self.points):
            return 0.0
        rng, costs = np.random.default_rng(0), []
        for _ in range(n_init):
            centres = [rng.choice(self.points)]
            while len(centres) < k:
                sampling_weights = self.weights * self.distances(centres).min(axis=1)
                centres.append(
                    rng.choice(self.points, p=sampling_weights / sampling_weights.sum())
                )
            while not np.allclose(means := self.means(centres), centres):
                centres = means
            costs.append(self.cost(centres))
        return min(costs)


def group_points_by_key(
    rows: Iterable[tuple[object, Sequence[float]]],
) -> dict[object, WeightedPoints]:
    counts = defaultdict(Counter)
    for key, point in rows:
        counts[key][tuple(point)] += 1
    return {key: WeightedPoints(point_counts) for key, point_counts in counts.items()}


def assert_valid_fit(
    point_set: WeightedPoints, k: int, cost: float, centres: Sequence
) -> None:
    """Assert that the centres converged and give the reported cost, which is exactly 0 if k >= the distinct points."""
    assert 1 <= len(centres) <= k
    assert cost == approx(point_set.cost(centres), rel=1e-6, abs=1e-12)
    assert (cost == 0) == (k >= len(point_set.points))
    assert np.linalg.norm(point_set.means(centres) - centres, axis=1).max() <= 0.001


def assert_valid_k_selection(
    point_set: WeightedPoints,
    k: int,
    cost: float,
    centres: Sequence,
    costs: Sequence[float] | None = None,
) -> None:
    """Assert that the fit is valid and that k gives the largest drop in ``costs``, which cover k = 2 to 6."""
    assert_valid_fit(point_set, k, cost, centres)
    assert k in {1: [6], 2: [6], 3: [3]}.get(len(point_set.points), [3, 4, 5, 6])
    if costs is not None:
        cost_by_k = dict(zip(range(2, 7), costs, strict=True))
        assert k == max(range(3, 7), key=lambda n: (cost_by_k[n - 1] - cost_by_k[n], n))
        assert cost == cost_by_k[k]
        assert [value == 0 for value in costs] == [
            n >= len(point_set.points) for n in cost_by_k
        ]


def share_near_optimal(
    fits: Iterable[tuple[WeightedPoints, int, float]], factor: float = 2.0
) -> float:
    """Return the fraction of ``(point_set, k, cost)`` fits within ``factor`` of the estimated optimal cost."""
    return float(
        np.mean(
            [
                cost <= factor * point_set.least_cost(k) + 1e-12
                for point_set, k, cost in fits
            ]
        )
    )
