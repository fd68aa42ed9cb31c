"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a scratch directory; call the job directly to keep the output. Queries with
exact results have an equivalent DuckDB statement in ``sql/``, and the tests compare the two. Statements
named ``exact_*`` provide exact reference counts for the approximate queries.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalogue() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions in this package's modules."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _sql_file(name: str) -> Traversable:
    return files(__name__) / "sql" / f"{name}.sql"


def has_equivalent_sql(name: str) -> bool:
    return _sql_file(name).is_file()


def with_shared_terms(statement: str) -> str:
    """Prepend ``sql/shared_terms.sql`` to a DuckDB statement. The result expects views named after the tables."""
    return f"{_sql_file('shared_terms').read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"


def load_equivalent_sql(name: str) -> str:
    """Load the DuckDB statement equivalent to the named query under the default settings."""
    return with_shared_terms(_sql_file(name).read_text(encoding="utf-8"))
