"""Hamming distance similarity join over two binary tries of 64-bit fingerprints."""

from collections.abc import Iterator, Sequence

import numpy as np

from celltrail.llm.kernels.arrays import is_run_start

BITS = 64
FRONTIER = 1 << 16  # maximum node pairs expanded per batch


def build_trie_levels(leaves: np.ndarray, depth: int) -> dict[int, np.ndarray]:
    """Build a trie from sorted, distinct fingerprints that share a ``depth``-bit prefix.

    Maps each level to the two child indexes of each of its nodes, with -1 for a missing child.
    """
    levels, nodes = {}, leaves
    for level in range(BITS - 1, depth - 1, -1):
        parents = nodes >> np.uint64(1)
        run_start_mask = is_run_start(parents)
        children = np.full((2, np.count_nonzero(run_start_mask)), -1, np.int32)
        children[
            (nodes & np.uint64(1)).astype(np.intp), np.cumsum(run_start_mask) - 1
        ] = np.arange(len(nodes))
        levels[level], nodes = children, parents[run_start_mask]
    return levels


def find_close_leaf_pairs(
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
    prefix_distance: int,
    max_distances: Sequence[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose ``n``-bit prefixes differ in at most ``max_distances[n]`` bits for all ``n``.

    The two starting nodes are at ``depth`` and differ in ``prefix_distance`` bits. A distance of zero is a self-join,
    which yields each pair once. Traversal is depth-first over bounded batches of node pairs, so memory use does not
    grow with the number of matches.
    """
    left_levels = build_trie_levels(left, depth)
    right_levels = build_trie_levels(right, depth) if prefix_distance else left_levels
    stack = [(depth, np.array([[0], [0], [prefix_distance]], np.int32))]
    while stack:
        level, (left_nodes, right_nodes, distances) = stack.pop()
        if level == BITS:
            yield left_nodes[distances > 0], right_nodes[distances > 0]
            continue
        left_children = left_levels[level][:, left_nodes]
        right_children = right_levels[level][:, right_nodes]
        can_mismatch = distances < max_distances[level + 1]
        branches = (
            (0, 0, True),
            (1, 1, True),
            (0, 1, can_mismatch),
            (1, 0, can_mismatch & (distances > 0)),
        )
        child_pairs = []
        for left_bit, right_bit, allowed in branches:
            a = left_children[left_bit]
            b = right_children[right_bit]
            valid_idx = np.flatnonzero(allowed & (a >= 0) & (b >= 0))
            child_pairs.append(
                np.stack(
                    [
                        a[valid_idx],
                        b[valid_idx],
                        distances[valid_idx] + (left_bit ^ right_bit),
                    ]
                )
            )
        pairs = np.concatenate(child_pairs, axis=1)
        stack += [
            (level + 1, pairs[:, start : start + FRONTIER])
            for start in range(0, pairs.shape[1], FRONTIER)
        ]


def find_component_roots(
    n_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    roots = np.arange(n_nodes)
    for src, dst in edges:
        while (roots_differ := roots[src] != roots[dst]).any():
            src = roots[src[roots_differ]]
            dst = roots[dst[roots_differ]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots
