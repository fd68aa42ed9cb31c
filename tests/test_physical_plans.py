"""Check the physical plan properties that keep the most expensive queries efficient on large tables."""

import re

import pytest

from celltrail.operators import ordered
from celltrail.plans.movement import validate_speed_in_degrees
from celltrail.queries import get_query_catalogue
from celltrail.settings import spark_conf
from celltrail.sources.schemas import RECORD_COLUMNS
from celltrail.sources.tables import read_table
from tests.support import executed_plans, get_query_plan

QUERIES = get_query_catalogue()
TRAJECTORY_COLUMNS = {"hash_number_a", "event_start_date", "lat", "lon"}


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        (
            "weekly_activity_columns",
            TRAJECTORY_COLUMNS | {"network_service_direction"},
            1,
        ),
        ("weekly_activity_maps", TRAJECTORY_COLUMNS | {"network_service_direction"}, 1),
        (
            "weighted_geo_points",
            {"hash_number_a", "lat", "lon", "phone_price_category"},
            1,
        ),
        ("movement_validation_metres", TRAJECTORY_COLUMNS, 1),
        ("subscriber_stays", TRAJECTORY_COLUMNS, 1),
        ("home_and_work_places", TRAJECTORY_COLUMNS, 2),
        (
            "call_sessions",
            {"hash_number_a", "event_start_date", "network_service_direction"},
            2,
        ),
        ("gps_outliers_multivariate", {"log_id", "hash_number_a", "lat", "lon"}, 1),
    ],
)
def test_plan_has_one_pruned_scan_expected_shuffles_and_no_python_udfs(
    spark, sample, name, columns, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, sample.folder))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {field.split(":")[0] for field in read_schema.split(",")} == columns
    assert len(re.findall(r"\) Exchange", plan)) == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("cluster_feature_table", "call_records", 2),
        ("cluster_feature_classifier", "call_records", 2),
        ("contact_network_features", "call_records", 1),
        ("prediction_job", "app_logs", 1),
    ],
)
def test_multi_step_job_has_expected_input_scan_count(
    spark, sample, name, table, scans
):
    with spark_conf(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ), executed_plans(spark) as plans:
        QUERIES[name](spark, sample.folder).collect()
    assert (
        sum(
            plan.partition("Initial Plan")[0].count(f"{table}.parquet")
            for plan in plans
        )
        == scans
    )


def test_speed_validation_uses_one_window_and_shuffles_each_column_once(spark, sample):
    plan = get_query_plan(
        validate_speed_in_degrees(read_table(spark, sample.folder, "call_records"))
    )
    [shuffled_columns] = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert re.findall(r"(\w+)#", shuffled_columns) == [*RECORD_COLUMNS, "datetime"]
    assert plan.count(") Window") == 1


def test_timestamp_is_parsed_once_per_record(spark, sample):
    assert (
        get_query_plan(QUERIES["weekly_feature_vectors"](spark, sample.folder)).count(
            "find_in_set"
        )
        == 1
    )


def test_filters_are_pushed_down(spark, sample):
    assert "Not(EqualTo(phone_price_category,4))" in get_query_plan(
        QUERIES["weighted_geo_points"](spark, sample.folder)
    )


def test_max_depth_slice_lookup_stays_within_jit_method_size_limit(
    spark, sample, tiny_tasks, monkeypatch
):
    """The JVM interprets methods over 8000 bytes instead of JIT-compiling them, which is many times slower."""
    original_with_slices = ordered._with_slices
    monkeypatch.setattr(
        ordered,
        "_with_slices",
        lambda df, _: original_with_slices(df, ordered.MAX_CUTS),
    )
    with spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(
            validate_speed_in_degrees(read_table(spark, sample.folder, "call_records")),
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_top_places_limit_is_applied_before_shuffle(spark, sample):
    assert "row_number(), 6, Partial" in get_query_plan(
        QUERIES["top_places_elbow"](spark, sample.folder)
    )


def test_similarity_search_bounds_and_routes_in_one_grouped_map(spark, awkward):
    plan = get_query_plan(QUERIES["similar_subscribers"](spark, awkward.folder))
    assert re.findall(r"\) (\w+InArrow)", plan) == [
        "FlatMapGroupsInArrow",
        "FlatMapCoGroupsInArrow",
    ]
