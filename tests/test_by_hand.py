"""Test tie-breaking and boundary conditions against hand-computed results."""

from datetime import date, datetime

import pytest

from celltrail.queries import clusters, movement, streams, subscribers, weeks
from tests.support import assert_same_rows, record, write_tables

METRES_PER_DEGREE = 111_194.926_645


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, records=(), **tables: query(
        spark, write_tables(tmp_path, call_records=records, **tables).folder
    )


def test_home_and_work_respect_hour_boundaries_and_break_ties_by_min_latitude(run):
    visits = {"05:59:59": 2.0, "06:00:00": 0.5, "08:59:59": 0.5, "09:00:00": 4.0}
    visits |= {"17:59:59": 3.0, "18:00:00": 0.5, "21:59:59": 0.5, "22:00:00": 1.0}
    rows = [
        record("ann", f"2019-01-11 {time}", lat, 0.0) for time, lat in visits.items()
    ]
    places_df = run(
        movement.home_and_work_places,
        rows + [record("ann", "2019-01-12 10:00:00", 0.5, 0.0)],
    )
    assert_same_rows(
        places_df, [("ann", 1.0, 0.0, 1, 3.0, 0.0, 1, 2 * METRES_PER_DEGREE)]
    )


def test_one_degree_move_exceeds_max_speed_in_324_seconds_but_not_325(run):
    rows = [
        record("ann", f"2019-01-07 10:{time}", lat)
        for time, lat in (("00:00", 1), ("05:24", 2), ("10:49", 3))
    ]
    moves_df = run(movement.movement_validation_metres, rows).select(
        "time_delta", "metres", "is_valid_coord"
    )
    assert_same_rows(
        moves_df,
        [
            (None, None, True),
            (324, METRES_PER_DEGREE, False),
            (325, METRES_PER_DEGREE, True),
        ],
    )


def test_daily_travel_excludes_moves_across_midnight(run):
    rows = [
        record("ann", f"2019-01-0{time}", lat)
        for time, lat in (("7 20:00", 1), ("8 00:00", 2), ("8 09:00", 4))
    ]
    travel_df = run(movement.daily_travel, rows).select("event_date", "metres")
    assert_same_rows(
        travel_df, [(date(2019, 1, 7), 0.0), (date(2019, 1, 8), 2 * METRES_PER_DEGREE)]
    )


def test_december_31_can_fall_in_first_iso_week_of_next_year(run):
    rows = [
        record("ann", day)
        for day in (
            "2018-01-01",
            "2018-12-30 23:59:59",
            "2018-12-31",
            "2019-01-04 23:59:59",
        )
    ]
    features_df = run(weeks.iso_week_features, rows).select(
        "iso_year", "year_week", "1_in", "5_in"
    )
    assert_same_rows(features_df, [(2018, 1, 1, 0), (2019, 1, 1, 1)])


def test_elbow_breaks_ties_by_larger_k(run):
    positions = [(0, 0)] * 3 + [(10, 0)] * 2 + [(0, 1), (10, 1)]
    elbow_df = run(
        clusters.top_places_elbow,
        [record("ann", "2019-01-07", *position) for position in positions],
    )
    expected = [
        (2, 2.0, False),
        (3, 1.0, False),
        (4, 0.0, True),
        (5, 0.0, False),
        (6, 0.0, False),
    ]
    assert_same_rows(elbow_df.drop("hash_number_a"), expected)


def test_nearest_area_breaks_ties_by_smaller_id(run):
    areas = [
        {"area_id": 7, "lat": 1.0, "lon": 0.0},
        {"area_id": 3, "lat": 3.0, "lon": 0.0},
    ]
    load_df = run(
        streams.stream_area_load,
        [record("ann", "2019-01-07 10:59:59", 2.0, 0.0)],
        service_areas=areas,
    )
    assert_same_rows(load_df, [(3, datetime(2019, 1, 7, 10), 1, 1, 0)])


def test_last_position_breaks_ties_by_max_latitude_then_longitude(run):
    rows = [
        record("ann", "2019-01-07", *position) for position in ((2, 1), (2, 3), (1, 9))
    ]
    latest_df = run(
        streams.stream_last_position, rows + [record("ann", "2019-01-06", 9, 9)]
    )
    assert_same_rows(latest_df, [("ann", datetime(2019, 1, 7), 2.0, 3.0, 4)])


def test_contact_network_counts_undirected_edges_once(run):
    calls = "ab ab ac ad aa bc cb da".split()
    rows = [
        record(subscriber, "2019-01-07", hash_number_b=contact)
        for subscriber, contact in calls
    ]
    rows += [
        rows[0] | {"network_service_direction": "OUTGOING"},
        record("e", "2019-01-07"),
    ]
    single_contact_rows = [(subscriber, 1, 0, 1.0, 0, None) for subscriber in "bcd"]
    assert_same_rows(
        run(subscribers.contact_network_features, rows),
        [("a", 3, 1, 0.6, 1, 1 / 3), *single_contact_rows],
    )
