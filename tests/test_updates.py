"""Tests that the table update jobs produce the same result when interrupted and rerun."""

import re

import pytest

from celltrail.jobs import updates
from celltrail.queries import load_equivalent_sql
from celltrail.settings import overridden
from celltrail.sources.commits import CommitLog
from celltrail.sources.schemas import RECORD_COLUMNS
from tests.clustering_inputs import geo_points
from tests.plain_centres import reference_refitted_centres
from tests.support import (
    assert_same_rows,
    index_by_key,
    executed_plans,
    stopped_at_commit,
)


@pytest.fixture
def paths(awkward, output):
    return awkward.path("call_records"), awkward.path("late_records"), output


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (updates.merge_late_records, "late_records_merge"),
        (updates.upsert_weekly_activity, "weekly_activity_upsert"),
    ],
)
def test_each_delivery_is_applied_exactly_once_across_restarts(
    spark, awkward, paths, job, query
):
    expected = awkward.run(load_equivalent_sql(query)).fetchall()
    commit_log = CommitLog(spark, paths[-1])
    with stopped_at_commit(3):
        job(spark, *paths)
    assert [commit.name for commit in commit_log.commits()] == [
        "base",
        "delivery-20190114040000",
    ]
    with stopped_at_commit(1, finished=True):
        job(spark, *paths)
    assert_same_rows(job(spark, *paths), expected)
    assert_same_rows(job(spark, *paths), expected)
    assert len(commit_log.commits()) == 5


def test_merged_table_contains_existing_and_new_records(spark, awkward, paths):
    updates.merge_late_records(spark, *paths)
    merge_sql = "FROM call_records UNION ALL (SELECT * EXCLUDE delivered_at FROM late_records EXCEPT FROM call_records)"
    table = updates.merged_records_table(spark, paths[-1])
    assert_same_rows(table.read().select(*RECORD_COLUMNS), awkward.select(merge_sql))


def test_base_records_are_partitioned_by_week_without_sort_or_shuffle(spark, paths):
    with executed_plans(spark) as plans:
        updates.merge_late_records(spark, *paths)
    [base_write_plan] = [
        plan
        for plan in plans
        if re.search(r"RelationCommand \S+commit=000001-base,", plan)
    ]
    assert not re.search(r"\b(Sort|Exchange)\b", base_write_plan)


def test_interrupted_refresh_leaves_old_clusters_readable(spark, awkward, paths):
    table = updates.geo_clusters_table(spark, paths[-1])
    with stopped_at_commit(2):
        updates.refresh_geo_clusters(spark, *paths)
    old_rows = index_by_key(table.read())
    assert {key: row.n_points for key, row in old_rows.items()} == {
        k: v.size for k, v in geo_points(awkward).items()
    }

    new_rows = index_by_key(updates.refresh_geo_clusters(spark, *paths))
    assert "newcomer" in new_rows.keys() - old_rows.keys()
    assert all(row == old_rows[key] for key, row in new_rows.items() if not row.n_late)
    updates.refresh_geo_clusters(spark, *paths)
    assert [commit.name for commit in table.commits()] == ["base", "refit"]


def test_interrupted_refit_resumes_from_last_checkpoint(spark, sample, output):
    input_paths = sample.path("call_records"), sample.path("service_areas")
    with overridden(spark, store_every=2), stopped_at_commit(3):
        updates.refit_area_centres(spark, *input_paths, output)
    checkpoint_log = CommitLog(spark, f"{output}/progress")
    assert [commit.name for commit in checkpoint_log.commits()] == ["2"]
    with overridden(spark, store_every=1):
        assert_same_rows(
            updates.refit_area_centres(spark, *input_paths, output),
            reference_refitted_centres(sample),
        )
    assert [commit.name for commit in checkpoint_log.commits()][:2] == ["2", "3"]
