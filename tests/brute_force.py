"""Brute-force reference implementations of the operators."""

import math
from collections.abc import Iterable, Sequence
from itertools import product

Cell = tuple[int, int]


def metres(start: Sequence[float], end: Sequence[float]) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*start, *end))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def clean_track(
    track: Sequence[tuple[float, float, float]],
) -> list[tuple[bool, int | None]]:
    """Return a validity flag and the index of the previous valid fix for each ordered (seconds, lat, lon) fix."""
    results, anchor_index = [], None
    for index, (seconds, *position) in enumerate(track):
        is_valid = anchor_index is None or metres(
            track[anchor_index][1:], position
        ) <= 343 * (seconds - track[anchor_index][0])
        results.append((is_valid, anchor_index))
        anchor_index = index if is_valid else anchor_index
    return results


def patches(cells: Iterable[Cell]) -> dict[Cell, Cell]:
    """Map each grid cell to the smallest cell in its 8-connected component."""
    cells, components = set(cells), {}
    for root in sorted(cells):
        frontier = [root]
        while frontier:
            row, column = cell = frontier.pop()
            if cell in cells and cell not in components:
                components[cell] = root
                frontier += product(
                    range(row - 1, row + 2), range(column - 1, column + 2)
                )
    return components
