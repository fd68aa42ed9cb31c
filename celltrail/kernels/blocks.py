"""Concatenated blocks of weighted points, so that one vectorised NumPy call processes a whole Arrow batch."""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Points(Protocol):
    """Points grouped by key, whether local or distributed. Fitting reads them only through ``Question`` queries."""

    sizes: np.ndarray

    def subset(self, key_mask: np.ndarray) -> "Points":
        """Return the points of the keys selected by ``key_mask``."""

    def answer(self, queries: Sequence["Question"]) -> list[np.ndarray]:
        """Evaluate aggregate queries over any subsets of these points in one pass. Each result has one row per key."""


class Question(NamedTuple):
    points: Points
    measure: Callable[["Blocks", np.ndarray], np.ndarray]
    models: np.ndarray  # One model per key
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = (
        np.add
    )  # Merges two blocks' partial aggregates for a key

    def ask(self) -> np.ndarray:
        return self.points.answer([self])[0]


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Blocks:
    """Concatenated blocks. ``points`` has shape (n_dimensions, n_points); ``sizes`` is the point count per block."""

    def __init__(
        self, points: np.ndarray, weights: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.points = points
        self.weights = weights
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def from_arrow(cls, blocks: pa.ListArray) -> "Blocks":
        """From non-empty lists of ``struct<features: array<double>, weight: double>``."""
        rows = blocks.flatten()
        points = to_matrix(rows.field("features"))
        return cls(
            np.ascontiguousarray(points.T),
            rows.field("weight").to_numpy(),
            blocks.value_lengths().to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def spread(self, per_block: np.ndarray) -> np.ndarray:
        """Repeat each block's value, or row of values, once per point in the block."""
        return np.repeat(per_block.T, self.sizes, axis=-1)

    def total(self, per_point: np.ndarray) -> np.ndarray:
        """Sum per-point values within each block, reversing the shape change of :meth:`spread`."""
        return np.add.reduceat(per_point, self.starts, axis=-1).T

    def best_points(self, scores: np.ndarray) -> np.ndarray:
        """Return each block's maximum score, followed by the coordinates of the first point with that score."""
        scores = np.nan_to_num(scores)
        max_scores = np.maximum.reduceat(scores, self.starts)
        max_indices = np.flatnonzero(scores == self.spread(max_scores))
        return np.column_stack(
            [
                max_scores,
                self.points[
                    :, max_indices[np.searchsorted(max_indices, self.starts)]
                ].T,
            ]
        )

    def draws(self, seed: int, count: int) -> np.ndarray:
        """Return ``count`` rows of uniform samples in (0, 1), determined only by the seed and point coordinates."""
        hashes = np.full(len(self.weights), seed, np.uint64)
        for coordinates in self.points:
            hashes = splitmix64_hash(hashes + (coordinates + 0.0).view(np.uint64))
        return (
            (
                splitmix64_hash(hashes + np.arange(count, dtype=np.uint64)[:, None])
                >> np.uint64(12)
            )
            + 0.5
        ) / 2**52

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its block's centre, given one centre per block."""
        offsets = self.points - self.spread(centres)
        return np.einsum("dn,dn->n", offsets, offsets)

    def subset(self, key_mask: np.ndarray) -> "Blocks":
        point_mask = self.spread(key_mask)
        return Blocks(
            self.points.compress(point_mask, axis=1),
            self.weights[point_mask],
            self.sizes[key_mask],
        )

    def answer(self, queries: Sequence[Question]) -> list[np.ndarray]:
        return [query.measure(query.points, query.models) for query in queries]


def fit_until_converged(
    estimator, points: Points, initial_models: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fit each key's models until convergence, running all initialisations together. Return the models and scores."""
    fits = [
        (initial.copy(), np.full(len(initial), np.nan)) for initial in initial_models
    ]
    unconverged = [
        (models, scores, np.arange(len(models)), points) for models, scores in fits
    ]
    for iteration in range(estimator.max_iterations + 1):
        queries = [
            Question(active_points, estimator.statistics, models[active])
            for models, _, active, active_points in unconverged
        ]
        results, unconverged = zip(unconverged, points.answer(queries)), []
        for (models, scores, active, active_points), statistics in results:
            updated, scores[active], converged = estimator.update(
                models[active], statistics, scores[active]
            )
            if not converged.all() and iteration < estimator.max_iterations:
                models[active[~converged]] = updated[~converged]
                unconverged.append(
                    (
                        models,
                        scores,
                        active[~converged],
                        active_points.subset(~converged),
                    )
                )
        if not unconverged:
            break
    return fits


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split values, or the rows of a matrix, into consecutive lists of the given sizes."""
    if isinstance(values, np.ndarray) and values.ndim == 2:
        values = to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def to_model_array(fits: Sequence[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    """Build one Arrow list per key with the ``size``, ``score`` and ``parameters`` of each of its models."""
    matrices, scores = zip(*fits)
    sizes = np.tile(np.int32([models.shape[1] for models in matrices]), len(scores[0]))
    parameters = to_list_array(
        np.concatenate(matrices, axis=1).reshape(sizes.sum(), -1), sizes
    )
    fields = {
        "size": sizes,
        "score": np.stack(scores, axis=1).ravel(),
        "parameters": parameters,
    }
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), fields),
        np.full(len(scores[0]), len(fits)),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
