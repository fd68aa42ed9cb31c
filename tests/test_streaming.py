"""Check that streams match the batch result when input arrives incrementally and failures occur mid-run."""

from datetime import datetime
from pathlib import Path

import pytest

from celltrail.queries import load_equivalent_sql
from celltrail.settings import overridden
from celltrail.streaming.aggregates import (
    AppSessions,
    AreaLoad,
    LastPosition,
    WeeklyActivity,
)
from celltrail.streaming.deliveries import AreaCentres, MovementAlerts, WorkdayExtract
from tests import awkward_data
from tests.plain_centres import reference_streaming_centres
from tests.support import assert_same_rows, record, write_rows

STREAMS = {
    "stream_weekly_activity": WeeklyActivity,
    "stream_last_position": LastPosition,
    "stream_area_load": AreaLoad,
    "stream_app_sessions": AppSessions,
    "stream_workday_extract": WorkdayExtract,
    "stream_movement_alerts": MovementAlerts,
    "stream_area_centres": AreaCentres,
}


def split_into_three_batches(table):
    """Split ``late_records`` on delivery boundaries, in delivery order; split other tables round-robin."""
    rows = awkward_data.generate_tables()[table]
    if table != "late_records":
        return [rows[start::3] for start in range(3)]
    first, second, *rest = sorted({row["delivered_at"] for row in rows})
    return [
        [row for row in rows if row["delivered_at"] in delivery_times]
        for delivery_times in ([first], [second], rest)
    ]


def assert_matches_batch_result(result, query_name, dataset):
    if query_name == "stream_area_centres":
        assert_same_rows(result, reference_streaming_centres(dataset))
    else:
        expected = dataset.run(load_equivalent_sql(query_name))
        assert_same_rows(result.select(*expected.columns), expected.fetchall())


@pytest.mark.parametrize(
    "name", ["stream_workday_extract", "stream_movement_alerts", "stream_area_centres"]
)
def test_multi_file_delivery_is_not_split_across_batches(
    spark, awkward, tmp_path, output, name
):
    stream = STREAMS[name]
    input_dir = tmp_path / "inbox"
    job = stream(
        spark, output, *[awkward.path("service_areas")] * (stream is AreaCentres)
    )
    for batch_index, batch in enumerate(split_into_three_batches("late_records")):
        for file_index in range(3):
            write_rows(
                input_dir / f"part-{batch_index}-{file_index}.parquet",
                "late_records",
                batch[file_index::3],
            )
    with pytest.raises(ValueError, match="takes no files_per_batch"):
        job.catch_up(str(input_dir), files_per_batch=1)
    assert_matches_batch_result(job.catch_up(str(input_dir)), name, awkward)
    if stream is not WorkdayExtract:
        write_rows(
            input_dir / "straggler.parquet",
            "late_records",
            split_into_three_batches("late_records")[-1],
        )
        with pytest.raises(Exception, match="was applied"):
            job.catch_up(str(input_dir))
        assert_matches_batch_result(job.result(), name, awkward)


@pytest.mark.parametrize("stream", [WorkdayExtract, AppSessions, WeeklyActivity])
def test_single_day_batch_reads_and_writes_only_its_week_partition(
    spark, tmp_path, output, stream
):
    def ingest_batch(batch_index, *days):
        times = [datetime(2019, 1, day, batch_index) for day in days]
        logs = [
            {
                "log_id": 100 * time.day + batch_index,
                "hash_number_a": "ann",
                "logged_at": time,
            }
            for time in times
        ]
        records = [
            record("ann", time, delivered_at=datetime(2019, 2, 1, batch_index))
            for time in times
        ]
        rows = logs if stream is AppSessions else records
        write_rows(tmp_path / "inbox" / f"{batch_index}.parquet", stream.source, rows)
        stream(spark, output).start(str(tmp_path / "inbox")).awaitTermination()

    def read_other_week_files():
        files = Path(output).glob("*/commit=*/part=*/*.parquet")
        target_partitions = ("part=2019-01-14", "part=2019-W03")
        return {
            file: file.read_bytes()
            for file in files
            if file.parent.name not in target_partitions
        }

    ingest_batch(0, 7, 14, 21)
    original_files = read_other_week_files()
    for file in original_files:
        file.write_bytes(b"made unreadable for the test")
    with overridden(spark, compact_after=1):
        ingest_batch(1, 15)
    assert original_files and read_other_week_files().keys() == original_files.keys()
    for file, content in original_files.items():
        file.write_bytes(content)
    assert stream(spark, output).result().count() == (
        3 if stream is WeeklyActivity else 4
    )


def test_running_stream_processes_files_as_they_arrive(
    spark, awkward, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    sessions = AppSessions(spark, output)
    streaming_query = sessions.start(
        str(input_dir), interval="100 milliseconds", files_per_batch=1
    )
    try:
        for batch_index, batch in enumerate(split_into_three_batches("app_logs")):
            Path(write_rows(tmp_path / "upload.parquet", "app_logs", batch)).rename(
                input_dir / f"part-{batch_index}.parquet"
            )
        streaming_query.processAllAvailable()
        assert streaming_query.lastProgress.batchId >= 2
    finally:
        streaming_query.stop()
    assert_same_rows(
        sessions.result(),
        awkward.run(load_equivalent_sql("stream_app_sessions")).fetchall(),
    )
