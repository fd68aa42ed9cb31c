"""End-to-end tests for jobs that turn raw CSV exports into CSV results. Inputs are synthetic and written without Spark."""

import csv
import gzip
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from celltrail.jobs import exports, features
from celltrail.plans.weekly import EVENT_COLUMNS
from celltrail.settings import overridden, spark_conf
from celltrail.sources.csv_files import read_call_records
from celltrail.sources.schemas import EXTRACT_COLUMNS, RECORD_COLUMNS
from tests import awkward_data, clustering_inputs
from tests.kmeans_laws import assert_valid_k_selection, share_near_optimal
from tests.support import assert_same_rows, index_by_key, record, write_export

MONDAY = 1546855200
RECORDS = [
    record("ann", "2019-01-07 10:00:00", 1.0, 1.0),
    record("ann", "2019-01-07 10:00:00", 4.0, 5.0),
    record("ann", "2019-01-07 10:01:00", 4.0, 6.0),
    record("ann", "2019-01-12 10:01:00", 4.0, 6.0),
    record("ann", "2019-01-07 10:00:30") | {"lat": "7"},
    record("bo", "2019-01-07 10:00:00", 2.0, 2.0, phone_price_category="4"),
    record(
        "bo",
        "2019-01-07 10:00:00",
        2.0,
        3.0,
        phone_price_category="4",
        event_start_date="never",
    ),
    record(None, "2019-01-07 10:00:00", 3.0, 3.0),
]


@pytest.fixture
def export(tmp_path):
    return write_export(tmp_path / "calls.csv", RECORDS)


@pytest.fixture
def awkward_export(tmp_path):
    return write_export(
        tmp_path / "awkward.csv", awkward_data.generate_tables()["call_records"]
    )


def read_output_rows(folder, files=1):
    part_files = sorted(Path(folder).glob("*.csv"))
    assert files is None or len(part_files) == files
    return [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text(encoding="utf-8").splitlines())
    ]


def test_extract_is_written_next_to_input_with_formatted_timestamps(spark, export):
    exports.extract_workdays(spark, export, single_file=True)
    rows = read_output_rows(export + "-workdays")
    assert tuple(rows[0]) == EXTRACT_COLUMNS
    assert sorted(row["datetime"] for row in rows) == ["2019-01-07 10:00:00"] * 4 + [
        "2019-01-07 10:01:00"
    ]


def test_extract_preserves_edge_case_text_and_quoted_newlines(spark, tmp_path):
    texts = (
        awkward_data.EDGE_CASE_VALUES["interest_1"]
        + awkward_data.EDGE_CASE_VALUES["interest_5"]
        + ["a\nb", '"\n",\n\\']
    )
    rows = [record(text, "2019-01-07 10:00:00", interest_5=text) for text in texts]
    extract_df = exports.extract_workdays(
        spark, write_export(tmp_path / "calls.csv", rows)
    )
    assert_same_rows(
        extract_df.select("hash_number_a", "interest_5"),
        [(text or None,) * 2 for text in texts],
    )


def test_only_multiline_csv_files_are_read_as_single_partition(spark, tmp_path):
    single_line_path = write_export(tmp_path / "plain.csv", RECORDS * 20)
    multiline_path = write_export(
        tmp_path / "broken.csv", RECORDS * 20 + [record("line\nbreak", "2019-01-07")]
    )
    with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        partition_sizes = [
            read_call_records(spark, path).groupBy(spark_partition_id()).count()
            for path in (single_line_path, multiline_path)
        ]
        assert partition_sizes[0].count() > 5 and [
            row["count"] for row in partition_sizes[1].collect()
        ] == [161]
        assert read_call_records(spark, str(tmp_path)).count() == 321


def test_columns_are_resolved_from_each_file_header(spark, export, tmp_path):
    (folder := tmp_path / "mixed").mkdir()
    write_export(
        folder / "reversed [1] 100%.csv",
        RECORDS[:3],
        ["remark", *RECORD_COLUMNS[::-1], "lat"],
    )
    write_export(
        folder / "narrow.csv",
        RECORDS[3:],
        ["lon", "phone_price_category", "lat", "hash_number_a"],
    )
    mixed_df = exports.cluster_places(spark, str(folder), str(tmp_path / "of_mixed"))
    assert_same_rows(
        mixed_df, exports.cluster_places(spark, export, str(tmp_path / "of_plain"))
    )
    with pytest.raises(ValueError, match="narrow.csv lacks hash_tariff"):
        exports.extract_workdays(spark, str(folder))


@pytest.mark.parametrize(
    ("damage", "message"), [(1, "never closed"), (2, "Unescaped quote")]
)
def test_unterminated_quotes_raise_instead_of_dropping_records(
    spark, tmp_path, damage, message
):
    (tmp_path / "cut.csv").write_text(
        "hash_number_a,lat\n" + 'ann,"1.\nbo,2.0\n' * damage
    )
    with pytest.raises(Exception, match=message):
        read_call_records(spark, str(tmp_path), ["hash_number_a", "lat"]).collect()


def test_movement_deltas_are_computed_from_previous_record(spark, export, tmp_path):
    delta_columns = [
        "time_delta",
        "lat_previous",
        "lon_previous",
        "dist_delta",
        "is_valid_coord",
    ]
    validated_df = exports.validate_movement(spark, export, str(tmp_path / "moves"))
    assert list(read_output_rows(tmp_path / "moves", files=None)[0]) == [
        *RECORD_COLUMNS,
        "datetime",
        *delta_columns,
    ]
    expected = [
        ("ann", datetime(2019, 1, 7, 10), MONDAY, None, None, 0.0, True),
        ("ann", datetime(2019, 1, 7, 10), 0, 1.0, 1.0, 5.0, False),
        ("ann", datetime(2019, 1, 7, 10, 1), 60, 4.0, 5.0, 1.0, True),
        ("ann", datetime(2019, 1, 12, 10, 1), 5 * 86400, 4.0, 6.0, 0.0, True),
        ("bo", None, None, None, None, 0.0, None),
        ("bo", datetime(2019, 1, 7, 10), MONDAY, 2.0, 3.0, 1.0, True),
        (None, datetime(2019, 1, 7, 10), MONDAY, None, None, 0.0, True),
    ]
    assert_same_rows(
        validated_df.select("hash_number_a", "datetime", *delta_columns), expected
    )


def test_movement_supports_gzip_input_and_output(spark, awkward_export, tmp_path):
    gzip_path = tmp_path / "packed.csv.gz"
    gzip_path.write_bytes(gzip.compress(Path(awkward_export).read_bytes()))
    expected_df = exports.validate_movement(
        spark, awkward_export, str(tmp_path / "plain")
    )
    assert_same_rows(
        exports.validate_movement(
            spark, str(gzip_path), str(tmp_path / "moves"), gzip=True
        ),
        expected_df,
    )
    headers = {
        gzip.decompress(part.read_bytes()).splitlines()[0]
        for part in (tmp_path / "moves").glob("part-*")
    }
    assert headers == {",".join(expected_df.columns).encode()}


def test_movement_accepts_extract_input_and_max_speed_override(spark, export, tmp_path):
    exports.extract_workdays(spark, export)
    with overridden(spark, max_speed=0.01):
        validated_df = exports.validate_movement(
            spark, export + "-workdays", str(tmp_path / "moves"), from_extract=True
        )
    assert (
        validated_df.count(),
        validated_df.filter("NOT is_valid_coord").count(),
    ) == (5, 2)


@pytest.mark.parametrize(
    ("job", "points", "kind"),
    [
        (exports.cluster_places, clustering_inputs.geo_points, "geo"),
        (exports.cluster_behaviour, clustering_inputs.merged_weeks, "beh"),
    ],
)
def test_cluster_jobs_fit_every_subscriber(
    spark, awkward, awkward_export, tmp_path, job, points, kind
):
    expected = points(awkward)
    rows = index_by_key(job(spark, awkward_export, str(tmp_path / "result")))
    assert rows.keys() == expected.keys()
    for key, size, k, cost, costs, centres in rows.values():
        assert size == expected[key].size
        assert_valid_k_selection(expected[key], k, cost, centres, costs)
    assert (
        share_near_optimal((expected[key], *row[2:4]) for key, row in rows.items())
        >= 0.95
    )

    output_rows = read_output_rows(tmp_path / "result")
    assert list(output_rows[0]) == [
        "hash_number_a",
        f"number_{kind}_clusters",
        f"{kind}_cluster_error",
    ]
    parsed_rows = [
        (key, int(k), float(cost)) for key, k, cost in map(dict.values, output_rows)
    ]
    assert_same_rows(parsed_rows, [(key, *row[2:4]) for key, row in rows.items()])


def test_resumed_run_reuses_completed_stages_and_reruns_incomplete_stages(
    spark, export, tmp_path
):
    output = str(tmp_path / "features")
    staging_dir = tmp_path / "stages"
    with patch(
        "celltrail.plans.places.geo_clusters", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        exports.build_workday_features(spark, export, output, str(staging_dir))
    assert not Path(output).exists()
    next(staging_dir.glob("*/movement/*/_SUCCESS")).unlink()

    features_df = exports.build_workday_features(
        spark, export, output, str(staging_dir)
    )
    assert_same_rows(
        features_df.drop("centres"),
        [("ann", 3, 1, 3, 3, 0.0), ("bo", 1, 0, 0, None, None)],
    )
    assert [
        len(list(staging_dir.glob(f"*/{stage}/*")))
        for stage in ("extract", "movement", "clusters")
    ] == [1, 2, 1]
    assert sorted(row["n_records"] for row in read_output_rows(output, files=None)) == [
        "1",
        "3",
    ]


def test_interrupted_run_restarts_when_input_changes(spark, export, output):
    with patch(
        "celltrail.plans.places.geo_clusters", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        exports.build_workday_features(spark, export, output)
    write_export(Path(export), [record("cy", "2019-01-07 10:00:00")] * 5)
    assert [
        row[:2]
        for row in exports.build_workday_features(spark, export, output).collect()
    ] == [("cy", 5)]


def test_weekly_features_are_built_directly_from_raw_files(spark, tmp_path, output):
    files = {
        "a.csv": [
            'LON,"Lat",x,Hash_Number_A,event_start_date,network_service_direction,lat',
            '2.0,"1,0",,ann,07JAN19:10:00:00,INCOMING,9.0',
            '2.0,"1.0,,ann,07JAN19:10:00:00,Incoming',
            "",
            "4.0,3.0,,ann,09JAN18:10:00:00",
            "4.0,3.0,,,07JAN19:10:00:00,Incoming",
        ],
        "b.csv": [
            ",".join(EVENT_COLUMNS),
            "ann,outgoing,11JAN19:23:59:59,5.0,6.0",
            "ann,outgoing,12JAN19:00:00:00,5.0,6.0",
        ],
        "padded.csv": [
            " " + ",".join(EVENT_COLUMNS),
            "bo,Incoming,07JAN19:10:00:00,1.0,1.0",
        ],
        "cut.csv": [
            '"' + ",".join(EVENT_COLUMNS),
            "bo,Incoming,07JAN19:10:00:00,1.0,1.0",
        ],
    }
    (folder := tmp_path / "delivery").mkdir()
    for name, lines in files.items():
        (folder / name).write_text(
            ("\r\n" if name == "b.csv" else "\n").join([*lines, ""])
        )
    features_df = features.build_weekly_features(spark, str(folder), output)
    assert_same_rows(
        features_df,
        [
            (
                "ann",
                2,
                *(1, 0, 0, 0, 0),
                *(0, 0, 0, 0, 1),
                *(1, 0, 0, 0, 1),
                1,
                1,
                2,
                3.0,
                4.0,
            )
        ],
    )
    rejected_df = spark.read.parquet(f"{output}/refused_files").select(
        substring_index("file_name", "/", -1), "refusal"
    )
    assert_same_rows(
        rejected_df,
        [("padded.csv", "lacks hash_number_a"), ("cut.csv", "unreadable header")],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/unreadable_lines").select("line"),
        [(files["a.csv"][2],)],
    )
