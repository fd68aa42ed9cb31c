"""Locality-preserving sort keys for vectors, from several randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 63


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``bits``-bit coordinates, using Skilling's transpose algorithm."""
    axes = coords.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    centre: np.ndarray
    directions: np.ndarray  # shape: (axes, curves, vector dimensions)
    shifts: np.ndarray  # shape: (axes, curves)

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, n_axes: int, seed: int) -> "Curves":
        """Draw random orthogonal axes for each curve, scaled so that the sample has unit variance along each."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        n_axes = min(n_axes, sample.shape[1])
        directions = np.linalg.qr(
            rng.standard_normal((n_curves, sample.shape[1], n_axes))
        ).Q.transpose(2, 0, 1)
        std = (directions @ (sample - centre).T).std(axis=2, keepdims=True)
        return cls(
            centre, directions / np.maximum(std, 1e-6), rng.random((n_axes, n_curves))
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve.

        Projections are squashed into the unit cube, which each curve shifts within a cube of twice the side length. Each
        curve therefore has different cell boundaries, so neighbours separated on one curve stay close on another.
        """
        bits = min(KEY_BITS // len(self.directions), 20)
        unit_coords = 0.5 + 0.5 * np.tanh(
            0.85 * self.directions @ (vectors - self.centre).T
        )
        return hilbert_keys(
            (unit_coords + self.shifts[..., None]) * (1 << bits - 1), bits
        ).T
