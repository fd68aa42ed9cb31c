"""Column expressions shared by the corpus operators, and helpers for adding columns without name collisions."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from celltrail.llm.kernels.arrays import slice_by_size

MAX_ID = 2**63 - 1
SLICE_BYTES = 1 << 20
ROW_BYTES = 16

ArrayFunction = Callable[[pa.Array], pa.Array]


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(name).cast("string"), lit("")))


def id_sort_key(name: str) -> Column:
    """Return a sort key for an id column that orders nulls last."""
    return coalesce(quoted_col(name).cast("long"), lit(MAX_ID))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[Column]:
    """Return the columns of ``df`` not in ``excluded``, ignoring case. The excluded names must be lower-case."""
    return [quoted_col(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same name. The struct is evaluated once per row."""
    return df.select(
        *columns_except(df, StructType.fromDDL(schema).names), inline(array(struct_col))
    )


def row_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice texts or lists into chunks of about ``limit`` bytes or elements. Structs are sized by their first field."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return slice_by_size(sizes.fill_null(0).to_numpy() + ROW_BYTES, limit)


def sliced_udf_with_setup(
    setup: Callable[[], ArrayFunction], return_type: str, limit: int = SLICE_BYTES
) -> Callable:
    """Like :func:`sliced_udf`, but build the function lazily by calling ``setup`` once per non-empty task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or setup()
            for row_slice in row_slices(batch, limit):
                yield func(batch[row_slice])

    return arrow_udf(apply, return_type)


def sliced_udf(
    func: ArrayFunction, return_type: str, limit: int = SLICE_BYTES
) -> Callable:
    """Create an Arrow UDF that processes bounded slices, so its memory use is independent of Spark's batch size."""
    return sliced_udf_with_setup(lambda: func, return_type, limit)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes in ``column``."""
    for batch in batches:
        for row_slice in row_slices(batch[column], limit):
            yield batch[row_slice]
