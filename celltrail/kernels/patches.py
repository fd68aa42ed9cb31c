"""Connected-component labelling of grid cells within each tile, vectorised over concatenated tiles."""

import numpy as np

# (row, column) offsets for four of a cell's eight neighbours; the other four are covered by symmetry.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_connected_cells(
    rows: np.ndarray, columns: np.ndarray, sizes: np.ndarray, side: int
) -> np.ndarray:
    """Label each cell with the lowest index in its connected component within the tile. Requires sorted tile cells."""
    width = side + 1
    cell_ids = (
        np.repeat(np.arange(len(sizes)), sizes) * width + rows % side
    ) * width + columns % side
    neighbour_ids = np.concatenate(
        [cell_ids + d_row * width + d_col for d_row, d_col in FORWARD_NEIGHBOUR_OFFSETS]
    )
    neighbour_indices = np.minimum(
        np.searchsorted(cell_ids, neighbour_ids), len(cell_ids) - 1
    )
    matches = np.flatnonzero(cell_ids[neighbour_indices] == neighbour_ids)
    edges = np.stack([matches % len(cell_ids), neighbour_indices[matches]])
    labels = np.arange(len(cell_ids))
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    return labels
