"""NumPy kernels for weighted k-means. A model is a matrix with one centre per row."""

from collections.abc import Sequence

import numpy as np

from celltrail.kernels.blocks import Blocks, Points, Question, fit_until_converged

SEED_TRIALS = 3
CONVERGENCE_TOLERANCE = 1e-4
TIE_BREAK = (
    1e-7  # Well above floating-point error, so summation order never decides a tie
)


class KMeans:
    """Lloyd's algorithm for each cluster count in ``sizes``, scored by the sum of squared distances."""

    def __init__(
        self, sizes: Sequence[int], max_iterations: int, tolerance: float
    ) -> None:
        self.sizes = tuple(sizes)
        self.max_iterations = max_iterations
        self.tolerance = tolerance

    def fit(self, points: Points) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return centres and costs for each k. Each k is seeded with the initial centres for k - 1 plus one more."""
        sums = Question(points, _weighted_sums, points.sizes).ask()
        initial_centres = {1: (sums[:, 1:] / sums[:, :1])[:, None]}
        for k in range(2, max(self.sizes) + 1):
            initial_centres[k] = self._with_further_centre(
                points, initial_centres[k - 1]
            )
        fits = fit_until_converged(
            self, points, [initial_centres[k] for k in self.sizes]
        )
        for k, (centres, costs) in zip(self.sizes, fits):
            # For keys with at most k points, use the points as centres to avoid rounding error from averaging.
            is_small = points.sizes <= k
            if is_small.any():
                centres[is_small], costs[is_small] = (
                    Question(
                        points.subset(is_small), _get_first_points, centres[is_small]
                    ).ask(),
                    0.0,
                )
        return fits

    def _with_further_centre(self, points: Points, centres: np.ndarray) -> np.ndarray:
        """Add a centre with greedy k-means++: run one Lloyd iteration per candidate and keep the lowest-cost result."""
        candidates = Question(
            points, _sample_candidates, centres, _merge_candidates
        ).ask()[..., 1:]
        trials = [
            np.concatenate([centres, candidate[:, None]], axis=1)
            for candidate in candidates.swapaxes(0, 1)
        ]
        sums = np.stack(
            points.answer(
                [Question(points, self.statistics, trial) for trial in trials]
            )
        )
        means, squared_shifts = _update_centres(np.stack(trials), sums)
        costs = (
            sums[..., 1].sum(axis=2) * (1 + TIE_BREAK * np.arange(len(trials)))[:, None]
        )
        return means[
            np.argmin(costs - (sums[..., 0] * squared_shifts).sum(axis=2), axis=0),
            np.arange(len(centres)),
        ]

    @staticmethod
    def statistics(blocks: Blocks, centres: np.ndarray) -> np.ndarray:
        """Return the weight, cost and coordinate sums of the assigned points, per block and centre."""
        k = centres.shape[1]
        labels, distances = nearest(blocks, centres)
        bins = blocks.spread(np.arange(len(blocks)) * k) + labels
        sums = [
            np.bincount(bins, blocks.weights * term, len(blocks) * k)
            for term in (1.0, distances, *blocks.points)
        ]
        return np.stack(sums, axis=1).reshape(len(blocks), k, -1)

    def update(
        self, centres: np.ndarray, statistics: np.ndarray, _previous_costs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return updated centres, plus the current ones' costs and convergence flags. Empty clusters are unchanged."""
        costs = statistics[..., 1].sum(axis=1)
        means, squared_shifts = _update_centres(centres, statistics)
        gains = (statistics[..., 0] * squared_shifts).sum(axis=1)
        return (
            means,
            costs,
            ~(
                (squared_shifts.max(axis=1) > self.tolerance**2)
                | (gains > CONVERGENCE_TOLERANCE * costs)
            ),
        )


def nearest(blocks: Blocks, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre within its block, and the squared distance to it."""
    labels = np.zeros(len(blocks.weights), dtype=np.int64)
    min_distances = blocks.squared_distances(centres[:, 0])
    for label in range(1, centres.shape[1]):
        distances = blocks.squared_distances(centres[:, label])
        labels[distances < min_distances] = label
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def _update_centres(
    centres: np.ndarray, statistics: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's mean and its squared distance from the current centre."""
    weights = statistics[..., :1]
    means = np.divide(
        statistics[..., 2:], weights, out=centres.copy(), where=weights > 0
    )
    return means, np.square(means - centres).sum(axis=-1)


def _weighted_sums(blocks: Blocks, _: np.ndarray) -> np.ndarray:
    return blocks.total(np.vstack([blocks.weights, blocks.points * blocks.weights]))


def _get_first_points(blocks: Blocks, centres: np.ndarray) -> np.ndarray:
    return blocks.points.T[
        blocks.starts[:, None]
        + np.minimum(np.arange(centres.shape[1]), blocks.sizes[:, None] - 1)
    ]


def _sample_candidates(blocks: Blocks, centres: np.ndarray) -> np.ndarray:
    """Return each block's highest-cost point and a few sampled in proportion to cost, each prefixed with its score."""
    costs = blocks.weights * nearest(blocks, centres)[1]
    tie_break, *draws = blocks.draws(centres.shape[1], 1 + SEED_TRIALS)
    trial_scores = costs * (1 + TIE_BREAK * tie_break), *(
        costs / -np.log(draw) for draw in draws
    )
    return np.stack([blocks.best_points(scores) for scores in trial_scores], axis=1)


def _merge_candidates(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    return np.where(ours[:, :1] >= theirs[:, :1], ours, theirs)
