"""Expected input points for each clustering, computed with DuckDB and plain Python."""

from collections import defaultdict

import numpy as np

from tests.kmeans_laws import WeightedPoints, group_points_by_key
from tests.support import Dataset


def geo_points(data: Dataset, source: str = "parsed") -> dict[str, WeightedPoints]:
    predicate = "hash_number_a <> '' AND phone_price_category NOT IN ('', '4')"
    return group_points_by_key(
        data.select(
            f"SELECT hash_number_a, [coalesce(y, 0), coalesce(x, 0)] FROM {source} WHERE {predicate}"
        )
    )


def positions(data: Dataset, source: str = "positions") -> dict[str, WeightedPoints]:
    return group_points_by_key(
        data.select(
            f"SELECT hash_number_a, [lat, lon] FROM {source} WHERE hash_number_a IS NOT NULL"
        )
    )


def _day_counts(data: Dataset, keys: str) -> dict[tuple, np.ndarray]:
    counts = defaultdict(lambda: np.zeros((2, 5)))
    events_sql = f"SELECT {keys}, weekday, is_in, is_out FROM workdays WHERE hash_number_a IS NOT NULL"
    for *key, weekday, is_in, is_out in data.select(events_sql):
        counts[tuple(key)][:, weekday - 1] += is_in, is_out
    return counts


def week_vectors(data: Dataset, week_columns: str) -> dict[tuple, list[float]]:
    """Return vectors of 18 count features, grouped by subscriber and ``week_columns``."""
    counts = _day_counts(data, f"hash_number_a, {week_columns}")
    return {
        key: [*n.ravel(), *n.sum(axis=0), *n.sum(axis=1), n.sum()]
        for key, n in counts.items()
    }


def merged_weeks(data: Dataset) -> dict[str, WeightedPoints]:
    return group_points_by_key(
        (subscriber, vector)
        for (subscriber, _), vector in week_vectors(data, "year_week").items()
        if subscriber
    )


def week_shares(data: Dataset) -> dict[str, np.ndarray]:
    return {
        subscriber: n.ravel() / n.sum()
        for (subscriber,), n in _day_counts(data, "hash_number_a").items()
        if n.any()
    }
