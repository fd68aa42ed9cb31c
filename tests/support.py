"""Helpers for building small tables and comparing results."""

import csv
import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count, takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from celltrail.queries import Query, with_shared_terms
from celltrail.sources.schemas import RECORD_COLUMNS, TABLE_SCHEMAS
from celltrail.sources.storage import save_table
from celltrail.sources.tables import table_path

TINY_TASKS = {
    "slice_rows": 40,
    "block_points": 40,
    "leaf_points": 32,
    "broadcast_models": 6,
    "compact_after": 2,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


class Dataset:
    """A data directory whose tables are registered as DuckDB views."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._duckdb = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._duckdb.read_parquet(self.path(name)).create_view(name)

    def path(self, table: str) -> str:
        return table_path(self.folder, table)

    def run(self, statement: str) -> duckdb.DuckDBPyRelation:
        return self._duckdb.sql(statement)

    def select(self, statement: str) -> list[tuple]:
        """Run a statement with the shared SQL definitions in scope and return all rows."""
        return self.run(with_shared_terms(statement)).fetchall()


def load_sample_data(scale: str) -> Dataset:
    """Load the sample tables from a scale-factor directory such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}",
            pytrace=False,
        )
    return Dataset(str(Path(os.environ["TEST_DATA_DIR"]) / scale))


def parametrize_queries(*queries: Query) -> pytest.MarkDecorator:
    """Run a test once per query. The ``result`` fixture provides the query's output."""
    return pytest.mark.parametrize("query", queries)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Write one Parquet file with the schema of ``table``. Missing columns default to null."""
    fields = [
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, TABLE_SCHEMAS[table].split(", "))
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> Dataset:
    """Write the given tables to ``folder`` and return the dataset. All other tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return Dataset(str(folder))


def write_export(
    path: Path, records: Iterable[Mapping], columns: Sequence[str] = RECORD_COLUMNS
) -> str:
    """Write call records as a raw CSV export, with every field quoted and a title-cased header."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(
            file,
            quoting=csv.QUOTE_ALL,
            escapechar="\\",
            doublequote=False,
            lineterminator="\n",
        )
        writer.writerow(map(str.title, columns))
        writer.writerows(map(row.get, columns) for row in records)
    return str(path)


def record(
    subscriber: str | None,
    time: datetime | str,
    lat: float = 46.5,
    lon: float = 2.5,
    **overrides: object,
) -> dict:
    """Build a valid raw call record; ``overrides`` adds or replaces columns."""
    timestamp = datetime.fromisoformat(time) if isinstance(time, str) else time
    return {
        "hash_number_a": subscriber,
        "event_start_date": timestamp.strftime("%d%b%y:%H:%M:%S").upper(),
        "lat": f"{lat:.6f}",
        "lon": f"{lon:.6f}",
        "network_service_direction": "Incoming",
        "phone_price_category": "1",
        **overrides,
    }


def _normalise_value(value: object, decimals: int) -> tuple:
    if isinstance(value, Mapping):
        return _normalise_value(sorted(value.items()), decimals)
    if isinstance(value, (list, tuple)):
        return 1, tuple(_normalise_value(item, decimals) for item in value)
    return (
        (0,)
        if value is None
        else (1, round(value, decimals) if isinstance(value, float) else value)
    )


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts actual and expected rows consistently despite small floating-point differences."""
    return _normalise_value(row, 4), _normalise_value(row, 12)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _is_close(row, expected_row)
    ]
    assert (len(actual), mismatches[:2]) == (len(expected), [])


def index_by_key(df: DataFrame, num_key_columns: int = 1) -> dict[object, Row]:
    """Collect rows into a dict keyed by the first ``num_key_columns`` columns. Keys must be unique."""
    rows = df.collect()
    rows_by_key = {
        row[0] if num_key_columns == 1 else row[:num_key_columns]: row for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@contextmanager
def stopped_at_commit(number: int, finished: bool = False) -> Iterator[None]:
    """Inject and expect a failure at the nth commit, which gets its ``_SUCCESS`` marker only if ``finished``."""
    call_counter = count(1)

    def save_or_fail(
        df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        if next(call_counter) < number:
            return save_table(df, path, partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", finished
        )
        writer.partitionBy(*partition_by).parquet(path)
        raise RuntimeError("stopped on purpose")

    with patch("celltrail.sources.commits.save_table", save_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query executed in the block."""
    plans = []
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_latest_executions() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    baseline_id = next(
        (execution.executionId() for execution in iter_latest_executions()), -1
    )
    yield plans
    for execution in takewhile(
        lambda execution: execution.executionId() > baseline_id,
        iter_latest_executions(),
    ):
        plans.append(execution.physicalPlanDescription() or "")


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()
