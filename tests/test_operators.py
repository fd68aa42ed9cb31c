"""Check that operators match their brute-force equivalents on skewed input and keep hot keys partitioned."""

import logging
import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct
from pytest import approx

from celltrail.operators.clustering import choose_clusters
from celltrail.operators.nearest import with_nearest
from celltrail.operators.ordered import LANE, SLICE, build_ordered, with_previous
from celltrail.operators.patches import with_connected_component
from celltrail.operators.sessions import sessionise
from celltrail.operators.skew import (
    find_hot_keys,
    salted_join,
    anti_join_history,
    deduplicate_and_split_hot_keys,
)
from celltrail.operators.tracks import clean_tracks
from celltrail.operators.triangles import count_linked_pairs
from celltrail.settings import overridden
from celltrail.sources.scratch import materialise
from celltrail.sources.tables import create_small_dataframe
from tests import brute_force
from tests.kmeans_laws import assert_valid_k_selection, group_points_by_key
from tests.support import TINY_TASKS, assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_tasks")
START = datetime(2019, 3, 10)
POSITION_SCHEMA = "key string, id bigint, time timestamp_ntz, lat double, lon double"


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def stored(spark):
    return lambda rows, schema: materialise(
        create_small_dataframe(spark, rows, schema).repartition(3)
    )


@pytest.fixture
def skewed(stored, rng):
    """Build small keys plus three hot keys: one high-cardinality, one null with many null values, one of duplicates."""
    rows = [("hot", rng.randrange(300)) for _ in range(900)] + [
        (None, rng.choice([None, 1, 2])) for _ in range(700)
    ]
    rows += [("copies", 5)] * 900 + [("copies", 1), ("copies", 9)]
    return stored(
        rows + [(f"key{n % 50}", rng.randrange(9)) for n in range(200)],
        "key string, value int",
    )


def test_with_previous_matches_window_lag(skewed):
    expected_previous = lag(struct("value")).over(
        Window.partitionBy("key").orderBy("value")
    )
    assert_same_rows(
        with_previous(skewed, "key", ["value"]),
        skewed.withColumn("previous", expected_previous),
    )


@pytest.mark.parametrize("copies", [0, 1, 100])
def test_with_previous_distinguishes_all_null_row_from_missing_row(stored, copies):
    edge_cases = [
        (key, *values)
        for key in ("ann", "", None)
        for values in [(None, None), (None, None), (None, ""), (1, None)]
    ]
    df = stored(edge_cases * copies, "key string, time int, device string")
    expected_previous = lag(struct("time", "device")).over(
        Window.partitionBy("key").orderBy("time", "device")
    )
    assert_same_rows(
        with_previous(df, "key", ["time", "device"]),
        df.withColumn("previous", expected_previous),
    )


def test_running_sum_matches_window_sum(stored, rng):
    df = stored(
        [(rng.choice(["hot", "hot", None, f"key{n % 90}"]), n) for n in range(1500)],
        "key string, n int",
    )
    expected_df = df.withColumn(
        "sum", F.sum("n").over(Window.partitionBy("key").orderBy("n"))
    )
    assert_same_rows(
        build_ordered(df, "key", ["n"]).with_running_sum("sum", col("n")).result(),
        expected_df,
    )


def test_window_partition_size_is_bounded_for_hot_keys(skewed):
    partition_sizes_df = (
        build_ordered(skewed, "key", ["value"]).rows.groupBy("key", SLICE, LANE).count()
    )
    assert (
        partition_sizes_df.agg(F.max("count")).first()[0]
        <= 4 * TINY_TASKS["slice_rows"]
    )


def test_only_large_keys_are_hot(skewed):
    assert {row.key for row in find_hot_keys(skewed, ["key"]).collect()} == {
        "hot",
        "copies",
        None,
    }
    assert find_hot_keys(skewed.filter("key LIKE 'key%'"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(skewed, stored, how):
    lookup_df = stored(
        [("hot", 1), ("key7", 2), ("absent", 3), (None, 4)], "key string, extra int"
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("most_ids", [0, 100])
def test_anti_join_history_returns_only_new_ids(skewed, stored, monkeypatch, most_ids):
    monkeypatch.setattr("celltrail.operators.skew.MAX_BROADCAST_IDS", most_ids)
    batch_df = stored([(1, "hot"), (2, "key7"), (3, "absent")], "extra int, key string")
    assert_same_rows(anti_join_history(batch_df, skewed, "key"), [(3, "absent")])


def test_linked_pair_counts_match_brute_force(stored, rng):
    edges = (
        {tuple(rng.sample(range(60), 2)) for _ in range(400)}
        | {(99, n) for n in range(90)}
        | {(0, 99), (1, 99)}
    )
    adjacency = {
        owner: [dst for src, dst in edges if src == owner] for owner, _ in edges
    }
    expected = Counter(
        owner
        for owner, contacts in adjacency.items()
        for a, b in combinations(contacts, 2)
        if {(a, b), (b, a)} & edges
    )
    assert_same_rows(
        count_linked_pairs(stored(edges, "owner int, contact int"), "owner", "contact"),
        expected.items(),
    )


def test_hot_key_split_preserves_distinct_rows(skewed):
    regular_df, hot_df = deduplicate_and_split_hot_keys(skewed, "key")
    assert_same_rows(regular_df.unionByName(hot_df), skewed.distinct())


def test_session_ends_when_gap_reaches_threshold(stored):
    seconds = [0, 0, 299.999999, 599.999998, 899.999998, 5000, 5300]
    events_df = stored(
        [("a", START + timedelta(seconds=n)) for n in seconds],
        "key string, time timestamp_ntz",
    )
    sessions_df = sessionise(events_df, "key", "time", 300, {"n": count("*")})
    assert [row.n for row in sorted(sessions_df.collect())] == [4, 1, 1, 1]


@pytest.mark.parametrize("broadcast_models", [6, 1000])
def test_nearest_centres_match_brute_force(spark, stored, rng, broadcast_models):
    centres = [
        (n, rng.gauss(46, 0.3), rng.gauss(2, 0.3), rng.choice([0.0, 0.01]))
        for n in range(40)
    ]
    centres += [(-1, *centres[0][1:]), (99, -80.0, 170.0, 0.0)]
    points = [
        (rng.gauss(46, stddev), rng.gauss(2, stddev), rng.randrange(40))
        for stddev in [0.3, 30] * 60
    ]
    with overridden(spark, broadcast_models=broadcast_models):
        actual_df = with_nearest(
            stored(points, "lat double, lon double, own bigint"),
            stored(centres, "name bigint, lat double, lon double, extra double"),
            "name",
            handicap="extra",
            other_than="own",
        )

    def find_nearest(lat, lon, excluded):
        return min(
            ((lat - y) ** 2 + (lon - x) ** 2 + penalty, name)
            for name, y, x, penalty in centres
            if name != excluded
        )

    assert_same_rows(actual_df, [(*point, find_nearest(*point)) for point in points])


def test_connected_components_across_tiles_match_flood_fill(stored, rng):
    grids = {
        "ring": {
            (round(40 * math.sin(n / 80)), round(40 * math.cos(n / 80)))
            for n in range(490)
        },
        "noise": {(rng.randrange(-15, 15), rng.randrange(-15, 15)) for _ in range(400)},
        "single": {(0, 0)},
    }
    cells_df = stored(
        [(key, *cell) for key, grid in grids.items() for cell in grid],
        "key string, cell_y int, cell_x int",
    )
    expected = [
        (key, *cell, root)
        for key in grids
        for cell, root in brute_force.patches(grids[key]).items()
    ]
    assert_same_rows(with_connected_component(cells_df, "key", tile_side=4), expected)


def test_sliced_track_cleaning_matches_sequential_scan(stored, rng):
    tracks = {
        "everywhere": [(n * 20, rng.randrange(3) * 0.4, 0.0) for n in range(500)],
        "stuck": [(0, 60.0, 60.0), *((n, 0.0, 0.0) for n in range(1, 300))],
        "two_lanes": [(n, n % 2 * 30.0, 0.0) for n in range(300)],
        "short": [(0, 1.0, 1.0), (0, 1.0, 1.0), (0, 2.0, 1.0)],
    }
    rows, expected = [], []
    for key, track in tracks.items():
        first_id = len(rows)
        rows += [
            (key, first_id + n, START + timedelta(seconds=point[0]), *point[1:])
            for n, point in enumerate(track)
        ]
        for n, (is_kept, anchor_index) in enumerate(brute_force.clean_track(track)):
            expected.append(
                (
                    first_id + n,
                    key,
                    is_kept,
                    None if anchor_index is None else first_id + anchor_index,
                )
            )
    positions_df = stored(rows + rows[-3:] * 100, POSITION_SCHEMA)
    assert_same_rows(clean_tracks(positions_df, "key", "time", "id", 343.0), expected)


def test_track_cleaning_converges_quickly_for_key_spanning_distant_locations(
    stored, rng, caplog
):
    locations = [rng.randrange(4) for _ in range(4000)]
    rows = [
        ("fleet", n, START + timedelta(seconds=n), 10.0 * location, 0.0)
        for n, location in enumerate(locations)
    ]
    with caplog.at_level(logging.INFO, "celltrail.operators.tracks"):
        actual_df = clean_tracks(
            stored(rows, POSITION_SCHEMA), "key", "time", "id", 343.0
        )
    assert_same_rows(
        actual_df.select("id", "kept"),
        [(n, location == locations[0]) for n, location in enumerate(locations)],
    )
    assert 1 < len(caplog.records) <= 6


@pytest.mark.parametrize("broadcast_models", [1, 6])
def test_clustering_recovers_centres_for_multi_block_keys(
    spark, stored, rng, broadcast_models
):
    true_centres = [(0, 0), (0, 50), (50, 0)]
    sizes = {"large": 600, "medium": 90, "small": 12}
    rows = [
        (key, (rng.gauss(y, 1), rng.gauss(x, 1)))
        for key, size in sizes.items()
        for y, x in true_centres * (size // 3)
    ]
    rows += rows[::5]
    weighted_rows = [(*row, weight) for row, weight in Counter(rows).items()]
    with overridden(spark, broadcast_models=broadcast_models):
        fits = choose_clusters(
            stored(weighted_rows, "key string, features array<double>, weight bigint"),
            "key",
        ).collect()
    assert sorted(fit.key for fit in fits) == sorted(sizes)
    for fit in fits:
        assert_valid_k_selection(
            group_points_by_key(rows)[fit.key], fit.k, fit.cost, fit.centres, fit.costs
        )
        assert (
            sorted((round(y, -1), round(x, -1)) for y, x in fit.centres) == true_centres
        )
