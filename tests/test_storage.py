"""Test scratch storage, commit logs and merge-on-read tables."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from celltrail.jobs import features, loading
from celltrail.settings import overridden
from celltrail.sources.commits import CommitLog, MergeOnReadTable
from celltrail.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialise,
    release,
    shared_folder,
    temporary_scratch,
)
from celltrail.sources.storage import save_table
from tests.support import assert_same_rows, stopped_at_commit


def mock_cluster_session(conf):
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def get_first_input_file(rows):
    return Path(urlparse(rows.inputFiles()[0]).path)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        shared_folder(mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(mock_cluster_session({}))


def test_temporary_scratch_deletes_only_its_own_tables(spark):
    before_path = get_first_input_file(materialise(spark.range(3)))
    with pytest.raises(InterruptedError), temporary_scratch(spark):
        scoped_path = get_first_input_file(materialise(spark.range(3)))
        raise InterruptedError
    after_path = get_first_input_file(materialise(spark.range(3)))
    assert [path.exists() for path in (before_path, scoped_path, after_path)] == [
        True,
        False,
        True,
    ]
    assert all(
        path.is_relative_to(urlparse(shared_folder(spark)).path)
        for path in (before_path, scoped_path, after_path)
    )


def test_incomplete_commit_is_never_read(spark, output):
    table = CommitLog(spark, output)
    with stopped_at_commit(1):
        table.append_once("a", spark.range(5))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append_once("a", spark.range(2))
    table.append_once("a", spark.range(9))
    table.append_once("b", spark.range(1))
    assert (table.read().count(), table.read_last().count()) == (3, 1)


def added_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_compaction_reduces_files_read_and_preserves_commit_history(spark, output):
    table = MergeOnReadTable(spark, output, added_up)
    with overridden(spark, compact_after=2):
        for name in "abcda":
            table.append_once(
                name, spark.range(2, numPartitions=1).selectExpr("id", "1L AS n")
            )
    assert [commit.name for commit in table.commits()] == [
        "a",
        "b",
        "c",
        "fold-since-1",
        "d",
    ]
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), [(0, 4), (1, 4)])


def test_compaction_skips_other_partitions_and_larger_earlier_commits(spark, output):
    table = MergeOnReadTable(spark, output, added_up, part=col("id") % 2)
    with overridden(spark, compact_after=2):
        base_commit = table.append(
            "history", spark.range(20_000).selectExpr("id", "1L AS n")
        )
        for name in "abc":
            table.append(name, spark.range(1).selectExpr("id", "1L AS n"))
    assert all(
        spark.read.parquet(commit.path).count() == 1
        for commit in table.commits()
        if commit != base_commit
    )
    assert_same_rows(table.read().filter("n > 1"), [(0, 4)])
    assert (
        all("part=1" in file for file in table.read(["1"]).inputFiles())
        and table.read(["7"]).isEmpty()
    )
    active_dirs = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    assert (
        set(map(Path, table.superseded()))
        == set(Path(output).glob("*/part=*")) - active_dirs
    )


@pytest.mark.parametrize(
    ("job", "table", "handed_out"),
    [
        (features.build_cluster_features, "call_records", 0),
        (features.learn_places, "call_records", 1),
        (features.build_dense_vectors, "app_logs", 0),
        (loading.ingest_call_files, "call_files", 0),
    ],
)
def test_job_cleans_up_scratch_tables_except_its_result(
    spark, awkward, output, own_scratch, job, table, handed_out
):
    result = job(spark, awkward.path(table), output)
    assert result.count() and len(list(own_scratch.iterdir())) == handed_out
    release(result)
    assert not list(own_scratch.iterdir())


def test_save_table_preserves_rows_when_partitions_exceed_open_file_limit(
    spark, output, monkeypatch
):
    monkeypatch.setattr("celltrail.sources.storage.MAX_OPEN_FILES", 3)
    df = spark.range(100, numPartitions=1).withColumn("part", col("id") % 7)
    save_table(df, output, ["part"])
    assert_same_rows(spark.read.parquet(output), df)
