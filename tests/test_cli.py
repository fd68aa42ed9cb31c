import os
import subprocess
import sys
from pathlib import Path

import pytest

import celltrail
from celltrail import cli
from celltrail.settings import overridden
from celltrail.sources.commits import MergeOnReadTable
from celltrail.streaming.aggregates import LastPosition
from tests.support import record, write_export


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


@pytest.mark.parametrize(
    "words",
    [
        "geo-clusters -i calls",
        "geo-clusters -o result",
        "device-features -i logs -o result -m Median",
        "movement -i calls -o result --set max_sped=1",
        "query unheard_of -d data",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(words):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(words.split())
    assert exc_info.value.code == 2


def test_job_accepts_setting_overrides(spark, awkward, output):
    run(
        spark,
        "device-profiles",
        "-i",
        awkward.path("app_logs"),
        "-o",
        output,
        "--set",
        "min_activity=1",
    )
    assert {row.is_active for row in spark.read.parquet(output).collect()} == {True}


def test_stream_processes_available_data_and_terminates(spark, awkward, output):
    run(spark, "stream-positions", "-i", awkward.path("call_records"), "-o", output)
    assert (
        LastPosition(spark, output)
        .result()
        .filter("hash_number_a = 'places3'")
        .first()
        .n_records
        == 3
    )


def test_superseded_folders_are_listed(spark, output, capsys):
    with overridden(spark, compact_after=1):
        for name in "ab":
            MergeOnReadTable(spark, output).append(name, spark.range(1))
    run(spark, "superseded", output)
    assert capsys.readouterr().out.split() == [
        f"{output}/commit=00000{name}/part=none" for name in ("1-a", "2-b")
    ]


def test_query_result_is_printed_or_written(spark, awkward, output, capsys):
    run(spark, "query", "subscriber_directory", "-d", awkward.folder)
    assert "active_days" in capsys.readouterr().out
    run(spark, "query", "subscriber_directory", "-d", awkward.folder, "-o", output)
    assert "active_days" in spark.read.parquet(output).columns


def test_job_runs_without_package_on_worker_pythonpath(tmp_path):
    write_export(
        tmp_path / "calls.csv",
        [record("ann", "2019-01-07", lat) for lat in (1.0, 2.0, 3.0)],
    )
    source_root = str(Path(celltrail.__file__).parents[1])
    script = f"import sys; sys.path.insert(0, {source_root!r}); from celltrail.cli import main; main()"
    submit_args = (
        "--master local[1] --conf spark.sql.shuffle.partitions=1 pyspark-shell"
    )
    env = os.environ | {"PYTHONPATH": "", "PYSPARK_SUBMIT_ARGS": submit_args}
    command = [
        sys.executable,
        "-c",
        script,
        "geo-clusters",
        "-i",
        "calls.csv",
        "-o",
        "result",
        "-t",
        "temp",
    ]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
    [output_file] = tmp_path.glob("result/*.csv")
    assert (
        output_file.read_text()
        == "hash_number_a,number_geo_clusters,geo_cluster_error\nann,3,0.0\n"
    )
    assert list((tmp_path / "temp").iterdir()) == []
