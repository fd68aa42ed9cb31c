"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, struct
from pytest import approx

from celltrail.functions import csv_lines, geo, parsing, statistics, times, vectors
from celltrail.operators.clustering import select_k_by_cost_drop
from celltrail.sources.tables import create_small_dataframe


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` maps each input to its expected result."""

    def assert_expression(expression, cases, data_type="string"):
        values, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
        rows = (
            create_small_dataframe(
                spark, [(value,) for value in values], f"x {data_type}"
            )
            .select(expression)
            .collect()
        )
        assert [(value, row[0]) for value, row in zip(values, rows)] == list(
            zip(values, expected)
        )

    return assert_expression


def test_decimals_require_digits_on_both_sides_of_separator(check):
    rejected = [
        None,
        "",
        "48",
        ".5",
        "48.",
        "1.5\n",
        " 1.5",
        "1.0E5",
        "1.5d",
        "NaN",
        "1.2,3",
        "+-1.5",
        "４.５",
    ]
    accepted = {"48.5": 48.5, "-48.5": -48.5, "+48,50": 48.5, "007.0": 7.0}
    check(parsing.parse_decimal("x"), accepted | dict.fromkeys(rejected))
    check(
        parsing.is_decimal("x"),
        dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False),
    )


def test_amounts_allow_integers_and_categories_require_them(check):
    check(
        parsing.parse_amount("x"), {"12": 12.0, "-2,5": -2.5, "3.": None, "1e3": None}
    )
    check(
        parsing.parse_category("x"),
        {"04": 4, "999999999": 999999999, "1234567890": None, "4 ": None, "+4": None},
    )


def test_event_time_parsing_is_strict_and_ignores_session_time_zone(check):
    accepted = {
        "19JAN19:12:17:25": datetime(2019, 1, 19, 12, 17, 25),
        "29feb16:00:00:00": datetime(2016, 2, 29),
        "31dEc99:23:59:59": datetime(2099, 12, 31, 23, 59, 59),
        "10MAR19:02:30:00": datetime(2019, 3, 10, 2, 30),
    }
    out_of_range = [
        "29FEB19:10:00:00",
        "00JAN19:10:00:00",
        "32JAN19:10:00:00",
        "08JAN19:24:00:00",
        "08JAN19:23:59:60",
    ]
    malformed = [
        None,
        "",
        "8JAN19:10:00:00",
        "08JAN19:10:00:00\n",
        "08ANF19:10:00:00",
        "2019-01-08 10:00:00",
    ]
    check(
        parsing.parse_event_time("x"),
        accepted | dict.fromkeys(out_of_range + malformed),
    )


def test_directions_ignore_ascii_case_only(check):
    non_matching = dict.fromkeys(
        ["Incoming ", "İncoming", "ıncoming", "Outgoing", "", None], False
    )
    check(parsing.is_incoming("x"), {"Incoming": True, "INCOMING": True} | non_matching)


def test_calendar_fields_follow_iso(check):
    fields = struct(
        times.iso_weekday("x"),
        times.iso_year("x"),
        times.week_start("x"),
        times.hour_start("x"),
    )
    cases = {
        datetime(2018, 12, 31, 23, 59): (
            1,
            2019,
            date(2018, 12, 31),
            datetime(2018, 12, 31, 23),
        ),
        datetime(2021, 1, 3): (7, 2020, date(2020, 12, 28), datetime(2021, 1, 3)),
        datetime(2019, 3, 10, 2, 30): (
            7,
            2019,
            date(2019, 3, 4),
            datetime(2019, 3, 10, 2),
        ),
    }
    check(fields, cases, "timestamp_ntz")
    check(
        times.epoch_seconds("x"),
        {datetime(2019, 7, 1): 1561939200, None: None},
        "timestamp_ntz",
    )


def test_great_circle_distances(check):
    x = col("x")
    half_circumference = math.pi * geo.EARTH_RADIUS_METRES
    cases = [
        ([46.1, 2.7, 46.1, 2.7], 0.0),
        ([0.0, 179.5, 0.0, -179.5], approx(half_circumference / 180)),
        ([12.0, 94.0, -12.0, -86.0], approx(half_circumference)),
        ([None, 1.0, 1.0, 1.0], None),
    ]
    check(geo.great_circle_metres((x[0], x[1]), (x[2], x[3])), cases, "array<double>")


def test_split_line_returns_fields_or_null_if_malformed(check):
    valid = {
        "a,,b ": ["a", "", "b "],
        '"a,b","",c\\d': ["a,b", "", "c\\d"],
        '"say \\"hi\\"","\\\\",': ['say "hi"', "\\", ""],
    }
    malformed = dict.fromkeys(
        ['a,"cut', 'a"b', '"a"b', '"a""b"', '"bad \\escape"', '"open\\"']
    )
    check(csv_lines.split_line("x"), valid | malformed)


def test_k_selection_prefers_larger_k_on_ties_and_skips_first_candidate(check):
    cases = [
        ([100.0, 60.0, 20.0, 15.0, 15.0], 4),
        ([0.0] * 5, 6),
        ([900.0, 1.0, 0.5, 0.2, 0.0], 3),
    ]
    check(select_k_by_cost_drop(col("x"), range(2, 7)), cases, "array<double>")
    check(
        select_k_by_cost_drop(col("x"), range(2, 7), decimals=6),
        [([1e-7, 0.0, 0.0, 0.0, 0.0], 6)],
        "array<double>",
    )


def test_chi_square_and_floor_fraction(check):
    x = col("x")
    cases = [
        ([30, 10, 50, 50], approx(50 / 3)),
        ([50, 50, 50, 50], 0.0),
        ([5, 0, 9, 0], 0.0),
    ]
    check(statistics.chi_square(x[0], x[1], x[2], x[3]), cases, "array<bigint>")
    check(statistics.floor_fraction("x", 0.29), {100: 29, 3: 0}, "bigint")


def test_builds_sparse_vectors_from_maps(check):
    cases = [
        ({2: 5, 7: 1}, SparseVector(9, [2, 7], [5, 1])),
        ({}, SparseVector(9, [], [])),
    ]
    check(vectors.sparse_vector("x", 9), cases, "map<int, bigint>")
