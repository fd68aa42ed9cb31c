"""Single-machine, per-record reference implementations of the batch and streaming k-means updates of area centres."""

import numpy as np

from tests.support import Dataset


def _load_areas(data: Dataset) -> tuple[tuple[int, ...], np.ndarray]:
    ids, centres = zip(
        *data.select("SELECT area_id, [lat, lon] FROM service_areas ORDER BY area_id")
    )
    return ids, np.array(centres)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centres).sum(axis=2)


def reference_refitted_centres(data: Dataset) -> list[tuple]:
    ids, centres = _load_areas(data)
    points = np.array(data.select("SELECT lat, lon FROM positions"))
    iterations, max_shift = 0, np.inf
    while iterations < 50 and max_shift > 0.0001:
        labels = _squared_distances(points, centres).argmin(axis=1)
        previous_centres = centres.copy()
        for label in np.unique(labels):
            centres[label] = points[labels == label].mean(axis=0)
        iterations = iterations + 1
        max_shift = np.linalg.norm(centres - previous_centres, axis=1).max()
    distances = _squared_distances(points, centres)
    counts = np.bincount(distances.argmin(axis=1), minlength=len(ids))
    cost = distances.min(axis=1).sum()
    return [
        (area_id, *centre, count, iterations, cost)
        for area_id, centre, count in zip(ids, centres, counts)
    ]


def reference_streaming_centres(data: Dataset) -> list[tuple]:
    ids, centres = _load_areas(data)
    clusters = [[] for _ in ids]
    batches_sql = """
        SELECT list([y, x]) FROM all_parsed WHERE delivered_at IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180
        GROUP BY delivered_at ORDER BY delivered_at
    """
    for (points,) in data.select(batches_sql):
        for point, label in zip(
            points, _squared_distances(np.array(points), centres).argmin(axis=1)
        ):
            clusters[label].append(point)
        centres = np.array(
            [
                np.mean(members, axis=0) if members else centre
                for members, centre in zip(clusters, centres)
            ]
        )
    return [
        (area_id, *centre, len(members))
        for area_id, centre, members in zip(ids, centres, clusters)
    ]
