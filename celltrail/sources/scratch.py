"""Scratch tables on shared storage, used to truncate lineage and survive executor loss.

Scratch data is always written to a new, randomly named directory created by this module. Only those directories are
ever deleted: by :func:`release`, on exit from a :func:`temporary_folder` block, or otherwise at application shutdown.
"""

import inspect
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from celltrail.sources.storage import (
    join_path,
    resolve_hadoop_path,
    write_and_read_back,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class _Block(NamedTuple):
    folder: str
    parent: str | None
    outer: "_Block | None"


_current_block: ContextVar[_Block | None] = ContextVar("scratch block", default=None)
_folder_of_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="celltrail-"))
    return spark.sparkContext.getCheckpointDir()


def _make_folder(spark: SparkSession, parent: str) -> str:
    folder = join_path(parent, f"celltrail-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _remove_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Create a temporary directory under ``parent`` (the shared directory by default) and delete it on exit."""
    folder = _make_folder(spark, parent or shared_folder(spark))
    try:
        yield folder
    finally:
        _remove_folder(spark, folder)


@contextmanager
def temporary_scratch(spark: SparkSession, parent: str | None = None) -> Iterator[None]:
    """Scope scratch tables to a temporary directory. DataFrames that read them must not outlive the ``with`` block."""
    with temporary_folder(spark, parent) as folder:
        token = _current_block.set(_Block(folder, parent, _current_block.get()))
        try:
            yield
        finally:
            _current_block.reset(token)


def frees_scratch(job: Callable) -> Callable:
    """Decorate a job to delete its scratch tables on success or failure. They are stored under ``temp_path`` if given."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> object:
        bound_args = inspect.signature(job).bind(spark, *args, **kwargs).arguments
        with temporary_scratch(spark, bound_args.get("temp_path")):
            return job(spark, *args, **kwargs)

    return wrapper


def _allocate_folder(
    spark: SparkSession, scope: _Block | None, parent: str | None = None
) -> str:
    return (
        join_path(scope.folder, uuid.uuid4().hex)
        if scope
        else _make_folder(spark, parent or shared_folder(spark))
    )


def scratch_path(spark: SparkSession, name: str = "output") -> str:
    """Return an unused path inside a dedicated scratch directory."""
    return join_path(_allocate_folder(spark, _current_block.get()), name)


def _materialise_in(folder: str, df: DataFrame) -> DataFrame:
    materialised_df = write_and_read_back(df, join_path(folder, "rows"))
    _folder_of_table[materialised_df] = folder
    return materialised_df


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once."""
    return _materialise_in(_allocate_folder(df.sparkSession, _current_block.get()), df)


def handed_out(df: DataFrame) -> DataFrame:
    """Like :func:`materialise`, but in the caller's scratch scope, so that a job's return value survives its cleanup."""
    scope = _current_block.get()
    return (
        _materialise_in(
            _allocate_folder(df.sparkSession, scope.outer, scope.parent), df
        )
        if scope
        else materialise(df)
    )


def release(*dfs: DataFrame | None) -> None:
    """Delete the given scratch tables, which must not be read again. Ignore any not materialised by this session."""
    for df in dfs:
        if df is not None and df in _folder_of_table:
            _remove_folder(df.sparkSession, _folder_of_table.pop(df))
