"""Expressions over vectors held as ``array<double>``."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_min,
    expr,
    from_json,
    lit,
    map_keys,
    map_values,
    struct,
    to_json,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from celltrail.functions.columns import ColumnOrName, column


def sum_columns(cols: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, map(column, cols))


def dot_product(left: str, right: str, dimensions: int) -> Column:
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(dimensions)))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a - b),
        lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )


def nearest_centre(vector: ColumnOrName, centres: ColumnOrName) -> Column:
    """Return a ``(squared_distance, index)`` struct for the nearest centre in each row's ``centres`` array."""

    def build_distance_struct(centre: Column, index: Column) -> Column:
        return struct(
            squared_distance(vector, centre).alias("squared_distance"),
            index.alias("index"),
        )

    return array_min(transform(centres, build_distance_struct))


def sparse_vector(entries: ColumnOrName, size: int) -> Column:
    """Build an MLlib sparse vector from an index-to-value map whose keys are in ascending order.

    ``from_json`` is the only built-in function that produces a vector without densifying it or calling a Python UDF.
    """
    udt_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        map_keys(entries).alias("indices"),
        map_values(entries).cast("array<double>").alias("values"),
    )
    return from_json(
        to_json(struct(udt_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    ).vector
