"""NumPy kernels for two-dimensional Gaussian mixture models.

A model has one row per component: weight, two means, first variance, covariance, second variance. An empty component
has weight 0.
"""

import numpy as np

from celltrail.kernels.blocks import Blocks, Points, Question, fit_until_converged
from celltrail.kernels.kmeans import KMeans, nearest

CONVERGENCE_TOLERANCE = 1e-3


class GaussianMixture:
    """Expectation-maximisation with k-means initialisation, scored by mean log-likelihood."""

    def __init__(self, size: int, max_iterations: int, variance_floor: float) -> None:
        self.sizes = (size,)
        self.max_iterations = max_iterations
        self.variance_floor = variance_floor

    def fit(self, points: Points) -> list[tuple[np.ndarray, np.ndarray]]:
        [(centres, _)] = KMeans(
            self.sizes, self.max_iterations, self.variance_floor**0.5
        ).fit(points)
        return fit_until_converged(
            self,
            points,
            [
                self._maximise(
                    centres, Question(points, _cluster_moments, centres).ask()
                )
            ],
        )

    @staticmethod
    def statistics(blocks: Blocks, models: np.ndarray) -> np.ndarray:
        """Run the E-step. Return six moments about the mean and the log-likelihood share, per block and component."""
        log_densities = np.stack(
            [
                _weighted_log_density(blocks, component)
                for component in models.swapaxes(0, 1)
            ]
        )
        max_log_density = log_densities.max(axis=0)
        densities = np.exp(log_densities - max_log_density)
        total_density = densities.sum(axis=0)
        responsibilities = densities / total_density
        log_likelihood = blocks.total(
            responsibilities
            * blocks.weights
            * (max_log_density + np.log(total_density))
        )
        return np.concatenate(
            [
                _moments(blocks, models[..., 1:3], responsibilities),
                log_likelihood[..., None],
            ],
            axis=2,
        )

    def update(
        self, models: np.ndarray, statistics: np.ndarray, previous_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return updated models, plus the current ones' scores and convergence flags."""
        scores = statistics[..., 6].sum(axis=1) / statistics[..., 0].sum(axis=1)
        converged = np.abs(scores - previous_scores) < CONVERGENCE_TOLERANCE
        return self._maximise(models[..., 1:3], statistics[..., :6]), scores, converged

    def _maximise(self, means: np.ndarray, moments: np.ndarray) -> np.ndarray:
        mass = moments[..., 0]
        y, x, yy, yx, xx = np.moveaxis(moments[..., 1:], 2, 0) / np.where(
            mass > 0, mass, 1.0
        )
        y_variance, x_variance = (
            np.maximum([yy - y * y, xx - x * x], 0) + self.variance_floor
        )
        covariance = y_variance, yx - y * x, x_variance
        return np.stack(
            [
                mass / mass.sum(axis=1, keepdims=True),
                means[..., 0] + y,
                means[..., 1] + x,
                *covariance,
            ],
            axis=2,
        )


def _weighted_log_density(blocks: Blocks, component: np.ndarray) -> np.ndarray:
    weight, _, _, yy, yx, xx = component.T
    slope = yx / yy
    residual_variance = xx - slope * yx
    with np.errstate(divide="ignore"):
        log_scale = np.log(weight) - np.log(2 * np.pi * np.sqrt(yy * residual_variance))
    y, x = blocks.points - blocks.spread(component[:, 1:3])
    residual = x - blocks.spread(slope) * y
    return (
        blocks.spread(log_scale)
        - (
            y * y / blocks.spread(yy)
            + residual * residual / blocks.spread(residual_variance)
        )
        / 2
    )


def _cluster_moments(blocks: Blocks, centres: np.ndarray) -> np.ndarray:
    return _moments(
        blocks,
        centres,
        nearest(blocks, centres)[0] == np.arange(centres.shape[1])[:, None],
    )


def _moments(
    blocks: Blocks, means: np.ndarray, responsibilities: np.ndarray
) -> np.ndarray:
    """Compute moments about the current means, since raw moments would lose metre-scale variance to rounding error."""
    moments = []
    for mean, responsibility in zip(means.swapaxes(0, 1), responsibilities):
        y, x = blocks.points - blocks.spread(mean)
        mass = responsibility * blocks.weights
        moments.append(
            np.stack(
                [
                    blocks.total(mass * term)
                    for term in (1.0, y, x, y * y, y * x, x * x)
                ],
                axis=1,
            )
        )
    return np.stack(moments, axis=1)
