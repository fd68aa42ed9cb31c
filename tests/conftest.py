from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from celltrail.queries import Query
from celltrail.settings import overridden
from celltrail.sources.scratch import CHECKPOINT_DIR_KEY
from tests import awkward_data
from tests.support import TINY_TASKS, Dataset, load_sample_data, write_tables

# Reduce compilation and bookkeeping overhead, which dominates the runtime of thousands of tiny jobs.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with daylight saving, to expose any time zone dependence."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config(map=FAST_STARTUP_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def own_scratch(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Redirect shared scratch storage to an isolated directory for this test."""
    monkeypatch.setattr(
        "celltrail.sources.scratch.shared_folder", lambda _: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Reduce task sizes so that a few hundred rows exercise the hot-key code paths."""
    with overridden(spark, **TINY_TASKS):
        yield


@pytest.fixture(scope="session")
def sample() -> Dataset:
    return load_sample_data("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return write_tables(tmp_path_factory.mktemp("empty"))


def task_sizes(dataset_name: str) -> dict[str, int]:
    return TINY_TASKS if dataset_name == "awkward" else {}


@pytest.fixture(params=["sample", "awkward"])
def data(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[Dataset]:
    """Parametrize over the sample dataset with default task sizes and the edge-case dataset with tiny ones."""
    with overridden(spark, **task_sizes(request.param)):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future[DataFrame]]]:
    """Submit a test module's queries to a thread pool up front, since small Spark jobs leave most cores idle."""

    def run_query(query: Query, data_dir: str, settings: dict[str, int]) -> DataFrame:
        session = spark.newSession()
        with overridden(session, **settings):
            return query(session, data_dir)

    def submit_query(query: Query, data: str) -> Future[DataFrame]:
        return pool.submit(
            run_query, query, request.getfixturevalue(data).folder, task_sizes(data)
        )

    pool = ThreadPoolExecutor(5)
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    yield {test.nodeid: submit_query(**test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    request: pytest.FixtureRequest, started_queries: dict, query: Query, data: Dataset
) -> DataFrame:
    """Return the result of ``query`` on ``data``. Specify the query with :func:`tests.support.parametrize_queries`."""
    return started_queries[request.node.nodeid].result()
