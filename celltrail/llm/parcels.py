"""Shuffle billions of small fixed-size records efficiently by packing them into one binary row per batch and bucket."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from celltrail.llm.kernels.arrays import is_run_start
from celltrail.llm.kernels.texts import Texts, to_binary_array

PACKED_RECORDS_SCHEMA = "bucket long, records binary"


def packed(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one binary row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    bucket_starts = np.flatnonzero(is_run_start(buckets))
    payloads = to_binary_array(
        records.take(order).view(np.uint8),
        np.append(bucket_starts, len(order)) * records.itemsize,
    )
    return pa.record_batch({"bucket": buckets[bucket_starts], "records": payloads})


def unpack_records(packed_rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack binary rows into a single array of ``dtype`` records."""
    return Texts.of(packed_rows["records"].combine_chunks()).data.view(dtype)


def per_bucket(
    packed_rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Shuffle packed rows by bucket and apply ``func`` to each group."""
    return packed_rows.groupBy("bucket").applyInArrow(
        lambda bucket: func(bucket), schema
    )
