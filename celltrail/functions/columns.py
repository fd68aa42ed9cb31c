"""Helpers for building column expressions."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit, struct

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal. ``F.lit`` would build one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, evaluating each expression only once per row.

    Predicate pushdown inlines a projected expression into every filter that references it, so a timestamp used in two
    filters and then selected is parsed three times. Filters on a generator's output are not pushed below it, and a
    single-row generator has negligible overhead.
    """
    other_cols = [name for name in df.columns if name not in exprs]
    return df.select(
        *other_cols,
        inline(array(struct(*(expr.alias(name) for name, expr in exprs.items()))))
    )
