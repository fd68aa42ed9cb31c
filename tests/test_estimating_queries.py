"""Check that approximate, similarity search and hashing queries stay within tolerance of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
from pytest import approx

from celltrail.plans import traffic
from celltrail.queries import apps, load_equivalent_sql, movement, subscribers, weeks
from tests.clustering_inputs import week_shares
from tests.support import assert_same_rows, index_by_key, parametrize_queries


@parametrize_queries(subscribers.approx_place_visitors)
def test_place_visitors(result, data):
    assert_same_rows(
        result, data.run(load_equivalent_sql("exact_place_visitors")).fetchall()
    )


@parametrize_queries(subscribers.approx_weekly_reach)
def test_weekly_reach(result, data):
    assert_same_rows(
        result, data.run(load_equivalent_sql("exact_weekly_reach")).fetchall()
    )


def test_high_cardinality_sketches_are_accurate_and_ignore_duplicates(spark):
    records_df = spark.range(90_000).selectExpr(
        "string(id) AS hash_number_a",
        "'flat' AS hash_tariff",
        "'1.5' AS lat",
        "'2.5' AS lon",
        "concat('0', id % 3 + 1, 'JAN19:10:00:00') AS event_start_date",
    )
    visitor_count = traffic.estimate_place_visitors(records_df).first().n_subscribers
    assert visitor_count == approx(90_000, rel=0.05)
    assert (
        traffic.estimate_place_visitors(records_df.union(records_df).repartition(3))
        .first()
        .n_subscribers
        == visitor_count
    )
    two_day_reach = traffic.estimate_reach_between(
        traffic.build_daily_tariff_sketches(records_df),
        date(2019, 1, 2),
        date(2019, 1, 9),
    ).first()
    assert (two_day_reach.n_records, two_day_reach.n_subscribers) == (
        60_000,
        approx(60_000, rel=0.05),
    )


@parametrize_queries(movement.approx_speed_quantiles)
def test_speed_quantiles(result, data):
    moving_filter = "time_delta > 0 AND (lat <> lat_before OR lon <> lon_before)"
    speeds = dict(
        data.select(
            f"SELECT device_type, list(metres / time_delta) FROM moves WHERE {moving_filter} GROUP BY ALL"
        )
    )
    rows = index_by_key(result)
    assert {device: row.n_moves for device, row in rows.items()} == {
        device: len(values) for device, values in speeds.items()
    }
    for device, row in rows.items():
        sorted_speeds = sorted(speeds[device])
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            low, high = (
                sorted_speeds[math.ceil((quantile + margin) * len(sorted_speeds)) - 1]
                for margin in (-0.002, 0.002)
            )
            assert low * (1 - 1e-9) <= estimate <= high * (1 + 1e-9)


@parametrize_queries(subscribers.approx_heavy_subscribers)
def test_heavy_subscribers(result, data):
    assert_same_rows(
        result, data.run(load_equivalent_sql("exact_heavy_subscribers")).fetchall()
    )


@parametrize_queries(weeks.similar_subscribers)
def test_similar_subscribers(result, data):
    shares = week_shares(data)
    neighbours = defaultdict(list)
    for row in sorted(result.collect()):
        assert row.distance == approx(
            math.dist(shares[row.hash_number_a], shares[row.neighbour])
        )
        neighbours[row.hash_number_a].append(row)
    all_vectors = np.array(list(shares.values()))
    for subscriber, vector in shares.items():
        assert [row.neighbour_no for row in neighbours[subscriber]] == [1, 2, 3, 4, 5]
        assert (
            len({row.neighbour for row in neighbours[subscriber]} - {subscriber}) == 5
        )
        assert [row.distance for row in neighbours[subscriber]] == approx(
            np.sort(np.linalg.norm(all_vectors - vector, axis=1))[1:6]
        )


@parametrize_queries(apps.app_term_frequencies)
def test_term_frequencies(result, data):
    rows = result.collect()
    not_null_filter = "hash_number_a IS NOT NULL AND app_name IS NOT NULL"
    usage_counts = data.select(
        f"SELECT hash_number_a, app_name, count(*) FROM logs WHERE {not_null_filter} GROUP BY ALL"
    )
    assert_same_rows([row[:3] for row in rows], usage_counts)
    buckets, frequencies = {}, Counter()
    for row in rows:
        assert buckets.setdefault(row.app_name, row.bucket) == row.bucket
        frequencies[row.hash_number_a, row.bucket] += row.n_uses
    assert all(
        row.term_frequency == frequencies[row.hash_number_a, row.bucket] for row in rows
    )
    assert set(buckets.values()) <= set(range(16384))
    assert len(set(buckets.values())) >= min(len(buckets), 16384) / 2
