"""Cosine similarity between blocks of vectors, in double precision."""

import numpy as np
import pyarrow as pa

ROUNDING_TOLERANCE = 1e-12


def to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to zero-padded rows. Each is scaled by a power of two, which is exact and prevents overflow."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_top_k_matches(
    queries: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    k: int,
    allowed: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and cosine of each query's ``k`` nearest allowed rows, breaking ties by lowest id.

    A matrix product selects the candidates. Its rounding depends on the shape of the block, so candidates are rescored
    pair by pair, which gives a pair the same score in any block.
    """
    approx_scores = np.where(
        allowed, normalise_rows(queries) @ normalise_rows(rows).T, -2.0
    )
    kth = max(len(rows) - k, 0)
    thresholds = np.maximum(
        np.partition(approx_scores, kth, axis=1)[:, kth : kth + 1], -1.0
    )
    query_idx, row_idx = np.nonzero(approx_scores >= thresholds - ROUNDING_TOLERANCE)
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), len(rows)):
        a = queries[query_idx[start : start + len(rows)]]
        b = rows[row_idx[start : start + len(rows)]]
        scores[start : start + len(rows)] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], row_idx[top_k], scores[top_k]
