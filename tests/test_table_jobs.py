"""Tests for the output that the loading and feature jobs persist, in addition to the rows they return."""

import inspect
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, posexplode, substring_index

from celltrail import cli
from celltrail.jobs import features, loading, updates
from celltrail.operators.outliers import VECTORIZED
from celltrail.settings import overridden, spark_conf
from celltrail.sources.schemas import RECORD_COLUMNS
from tests.support import (
    assert_same_rows,
    index_by_key,
    executed_plans,
    record,
    stopped_at_commit,
    write_rows,
)

ONE_OFF_JOBS = [
    job
    for job in cli.JOBS.values()
    if inspect.getmodule(job) is not updates and job is not loading.load_typed_records
]


@pytest.mark.parametrize("job", ONE_OFF_JOBS)
def test_existing_output_raises_and_is_not_modified(spark, tmp_path, job):
    (tmp_path / "earlier.txt").write_text("kept")
    paths = {
        name: str(tmp_path)
        for name in inspect.signature(job).parameters
        if name.endswith("_path")
    }
    with pytest.raises(FileExistsError):
        job(spark, **paths)
    assert [path.name for path in tmp_path.iterdir()] == ["earlier.txt"]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, output):
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(500)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        lines_df = loading.number_lines(spark, str(tmp_path), output)
    expected = [
        (name, *numbered)
        for name, lines in files.items()
        for numbered in enumerate(lines, start=1)
    ]
    assert_same_rows(
        lines_df.select(substring_index("file_name", "/", -1), "line_no", "line"),
        expected,
    )
    assert lines_df.select("line_id").distinct().count() == len(expected)


def test_malformed_lines_are_quarantined(spark, awkward, output):
    loading.ingest_call_files(spark, awkward.path("call_files"), output)
    malformed_sql = "SELECT file_name, line_no, line FROM file_lines WHERE fields IS NULL AND NOT is_header"
    quarantined_df = spark.read.parquet(f"{output}/status=quarantined")
    assert_same_rows(
        quarantined_df.select("file_name", "line_no", "line"),
        awkward.select(malformed_sql),
    )


def test_union_of_clean_and_quarantined_records_equals_input(spark, awkward, output):
    report = index_by_key(
        loading.validate_records(spark, awkward.path("call_records"), output), 4
    )
    clean_df, invalid_df = (
        spark.read.parquet(f"{output}/records/status={name}")
        for name in ("clean", "quarantined")
    )
    assert_same_rows(
        clean_df.union(invalid_df).select(*RECORD_COLUMNS),
        awkward.select("FROM call_records"),
    )
    assert clean_df.count() == report[False, False, False, False].n_records


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.validate_records, "call_records"),
        (loading.ingest_call_files, "call_files"),
    ],
)
def test_write_partitioned_by_status_does_not_sort_by_status(
    spark, awkward, output, job, table
):
    with executed_plans(spark) as plans:
        job(spark, awkward.path(table), output)
    [write_plan] = [plan for plan in plans if '__partition_columns=["status"]' in plan]
    assert not re.search(r"status#\d+ ASC", write_plan)


def test_typed_load_overwrites_only_date_partitions_in_input(spark, tmp_path, output):
    def load_batch(name, *days):
        rows = [
            record(name, f"2019-01-0{day}") if day else {"hash_number_a": name}
            for day in days
        ]
        stored_df = loading.load_typed_records(
            spark, write_rows(tmp_path / name, "call_records", rows), output
        )
        return stored_df.select("number_a", "event_date")

    load_batch("first", 1, 2, 2, None)
    with stopped_at_commit(1):
        load_batch("broken", 1)
    expected = [
        ("first", None),
        ("first", date(2019, 1, 1)),
        ("next", date(2019, 1, 2)),
        ("next", date(2019, 1, 3)),
    ]
    assert_same_rows(load_batch("next", 2, 3), expected)
    expected += [("next", None)] * 2
    for _ in range(2):
        assert_same_rows(load_batch("next", 2, 3, None, None), expected)
        assert_same_rows(
            spark.read.parquet(output).select("number_a", "event_date"), expected
        )

    with stopped_at_commit(1, finished=True):
        load_batch("unmoved", 4)
    assert_same_rows(
        load_batch("last", 5),
        [*expected, ("unmoved", date(2019, 1, 4)), ("last", date(2019, 1, 5))],
    )


def test_every_label_line_is_loaded_or_quarantined(spark, awkward, output):
    coverage_df = loading.load_labels(
        spark, awkward.path("label_lines"), awkward.path("call_records"), output
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/labels"), awkward.select("FROM labelled")
    )
    reason_counts = Counter(
        row.reason for row in spark.read.parquet(f"{output}/quarantine").collect()
    )
    assert reason_counts.keys() == {
        "not_two_fields",
        "no_subscriber",
        "bad_label",
        "contradicted",
    }
    loaded_count = sum(
        row.n_lines for row in coverage_df.dropna(subset="label").collect()
    )
    assert loaded_count + reason_counts.total() == len(
        awkward.select("FROM label_lines")
    )


def test_label_files_support_header_and_custom_delimiter(
    spark, empty, tmp_path, output
):
    lines = [
        {"line_id": line_id, "line": line}
        for line_id, line in enumerate(["number;1", "a;1", "b|0"])
    ]
    with overridden(spark, label_delimiter=";", label_header=True):
        path = write_rows(tmp_path / "lines", "label_lines", lines)
        assert_same_rows(
            loading.load_labels(spark, path, empty.path("call_records"), output),
            [("a", 1, 1, 0)],
        )


def test_histories_are_written_sorted_by_subscriber_and_time(spark, awkward, output):
    loading.extract_histories(
        spark, awkward.path("call_records"), awkward.path("label_lines"), output
    )
    written_rows = (
        spark.read.parquet(output)
        .orderBy("_metadata.file_name", "_metadata.row_index")
        .collect()
    )
    sort_keys = [(row.hash_number_a, str(row.datetime or "")) for row in written_rows]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_week_features_are_partitioned_by_week(spark, awkward, output, tmp_path):
    features.build_week_features(spark, awkward.path("call_records"), output)
    assert {"iso_year=2018", "iso_year=2019"} <= {
        path.parent.name for path in tmp_path.glob("*/*/year_week=2")
    }


def test_term_vectors_match_term_frequencies(spark, awkward, output):
    frequencies_df = features.build_term_vectors(
        spark, awkward.path("app_logs"), output
    )
    vectors = spark.read.parquet(output).collect()
    assert {vector.size for _, vector in vectors} == {16384}
    stored_entries = [
        (device, *entry)
        for device, vector in vectors
        for entry in zip(vector.indices, vector.values)
    ]
    assert_same_rows(
        stored_entries,
        frequencies_df.select("hash_number_a", "bucket", "term_frequency").distinct(),
    )


def test_vocabulary_matches_dense_vector_positions(spark, awkward, output):
    vectors_df = features.build_dense_vectors(spark, awkward.path("app_logs"), output)
    user_counts_df = (
        vectors_df.select(posexplode("features"))
        .filter("col > 0")
        .groupBy(col("pos") + 1)
        .count()
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/vocabulary").select("feature_no", "n_users"),
        user_counts_df,
    )


def test_device_profiles_respect_setting_overrides(spark, awkward, output):
    with overridden(spark, session_threshold=3601, min_activity=71):
        profile = index_by_key(
            features.build_device_profiles(spark, awkward.path("app_logs"), output)
        )["still"]
    assert (
        profile.n_logs,
        profile.is_active,
        profile.n_sessions,
        profile.session_seconds,
    ) == (70, False, 1, 69 * 3600)


def test_device_features_validate_outlier_method_and_clean_up_temp_data(
    spark, awkward, output, tmp_path
):
    with pytest.raises(ValueError, match="unknown outlier method"):
        features.build_device_features(
            spark, awkward.path("app_logs"), output, method="Median"
        )
    (tmp_path / "temp" / "other_work").mkdir(parents=True)
    df = features.build_device_features(
        spark, awkward.path("app_logs"), output, str(tmp_path / "temp"), VECTORIZED
    )
    assert [path.name for path in (tmp_path / "temp").iterdir()] == ["other_work"]
    for row in df.collect():
        assert (row.app_counts.size, sum(row.app_counts.values)) == (16384, row.n_terms)
        assert row.n_kept == row.n_valid - row.n_valid // 10
