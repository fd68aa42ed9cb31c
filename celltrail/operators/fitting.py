"""Fits an iterative model to each key's points, for all keys in parallel.

A key with at most ``block_points`` distinct points forms one block. A single shuffle co-locates its points, and the
model is fitted on the executor. Blocks are passed to Python in fixed-size bundles, so a larger table only increases the
number of bundles.

A larger key is hash-partitioned into many cached blocks that stay distributed. The same algorithm then runs on the
driver: each request for statistics (a ``Question``) is one Spark job that computes partial statistics per block and
returns only the merged result. Initial centres are sampled by a hash of the point itself, so the partitioning affects
only the floating-point rounding of sums.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from celltrail.kernels.blocks import Blocks, Question, to_model_array
from celltrail.kernels.kmeans import KMeans
from celltrail.kernels.mixture import GaussianMixture
from celltrail.operators.skew import salted_join
from celltrail.settings import Settings
from celltrail.sources.scratch import materialise, release

log = logging.getLogger(__name__)

Method = KMeans | GaussianMixture

MODELS_SCHEMA = (
    "array<struct<size: int, score: double, parameters: array<array<double>>>>"
)
STATISTICS_SCHEMA = (
    "question long, number long, shape array<long>, numbers array<double>"
)
BLOCKS_PER_TASK = 8
VECTORS_PER_BUNDLE = (
    2**15
)  # Average per bundle, counting both input points and model parameter rows
MEASURES_AT_ONCE = (
    4_096  # Per-block partial statistics merged in one task or on the driver
)


def fit_per_key(
    points: DataFrame, key: str, estimator: Method, min_points: int = 0
) -> DataFrame:
    """Fit ``estimator`` to a materialised table of non-null ``key``, ``features`` (distinct per key) and ``weight``.

    Returns one row per key whose total weight, ``n_points``, is at least ``min_points``. Each row has ``n_distinct``
    and ``models``, which holds a struct of ``size``, ``score`` and the ``parameters`` matrix for each of the
    estimator's sizes. A table with a single key is always distributed across the cores.
    """
    settings = Settings.of(points)
    cores = points.sparkSession.sparkContext.defaultParallelism
    has_min_points = col("n_points") >= min_points
    key_sizes = (
        points.groupBy(key).agg(*_point_count_aggregates()).filter(has_min_points)
    )
    n_keys, n_distinct, max_key_size = key_sizes.agg(
        count("*"), F.sum("n_distinct"), F.max("n_distinct")
    ).first()
    block_points = settings.block_points
    if n_keys == 1:
        block_points = min(
            block_points, max(math.ceil(n_distinct / cores), 4 * max(estimator.sizes))
        )
    n_partitions = max(
        cores, math.ceil((n_distinct or 0) / (BLOCKS_PER_TASK * block_points))
    )
    n_vectors = (n_distinct or 0) + n_keys * sum(estimator.sizes)
    n_bundles = n_partitions * (n_vectors // (n_partitions * VECTORS_PER_BUNDLE) + 1)

    def fit_single_block_keys(df: DataFrame) -> DataFrame:
        bundled = df.withColumn(
            "_bundle", pmod(F.hash(key), lit(n_bundles))
        ).repartitionById(n_partitions, "_bundle")
        return _fit_bundles(
            _pack_blocks(bundled, ["_bundle", key]).filter(has_min_points),
            key,
            estimator,
        )

    if not n_keys or max_key_size <= block_points:
        return fit_single_block_keys(points)
    n_blocks = ceil(col("n_distinct") / block_points)
    large_keys = materialise(
        key_sizes.withColumn("n_blocks", n_blocks).filter("n_blocks > 1")
    )
    joined = salted_join(
        points.select(key, "features", "weight"),
        large_keys.select(key, "n_blocks"),
        [key],
        "left",
    )
    large_key_points = joined.dropna(subset="n_blocks").withColumn(
        "block", pmod(xxhash64("features"), "n_blocks")
    )

    # A batch's models are sent to every task, so use enough batches to keep each one near broadcast_models keys.
    n_batches = math.ceil(large_keys.count() / settings.broadcast_models)
    large_key_points = (
        materialise(large_key_points) if n_batches > 1 else large_key_points
    )
    fitted = [fit_single_block_keys(joined.filter(col("n_blocks").isNull()))]
    for batch_id in range(n_batches):
        is_in_batch = pmod(xxhash64(key), lit(n_batches)) == batch_id
        keys = large_keys.filter(is_in_batch).toArrow()
        if len(keys):
            fitted.append(
                _fit_across_blocks(
                    large_key_points.filter(is_in_batch), keys, key, estimator
                )
            )
    release(large_key_points)
    return reduce(DataFrame.unionByName, fitted)


def _point_count_aggregates() -> list[Column]:
    return [F.sum("weight").alias("n_points"), count("*").alias("n_distinct")]


def _pack_blocks(points: DataFrame, block_key: list[str]) -> DataFrame:
    """Return one row per block, with its ``points`` sorted so that the fit does not depend on input order."""
    sorted_points = sort_array(
        collect_list(struct("features", col("weight").cast("double").alias("weight")))
    )
    return points.groupBy(*block_key).agg(
        *_point_count_aggregates(), sorted_points.alias("points")
    )


def _fit_bundles(blocks: DataFrame, key: str, estimator: Method) -> DataFrame:
    passthrough_cols = [key, "n_points", "n_distinct"]

    def fit(bundle: pa.Table) -> pa.Table:
        models = to_model_array(
            estimator.fit(Blocks.from_arrow(bundle["points"].combine_chunks()))
        )
        return bundle.select(passthrough_cols).append_column("models", models)

    schema = blocks.select(
        *passthrough_cols, lit(None).cast(MODELS_SCHEMA).alias("models")
    ).schema
    return blocks.groupBy("_bundle").applyInArrow(fit, schema)


def _fit_across_blocks(
    points: DataFrame, keys: pa.Table, key: str, estimator: Method
) -> DataFrame:
    spark = points.sparkSession
    key_ids = np.arange(len(keys))
    n_blocks = int(keys["n_blocks"].to_numpy().sum())
    indexed = points.join(
        broadcast(spark.createDataFrame(pa.table({key: keys[key], "number": key_ids}))),
        key,
    )
    n_partitions = max(
        min(n_blocks, spark.sparkContext.defaultParallelism),
        math.ceil(n_blocks / BLOCKS_PER_TASK),
    )
    block_key = ["number", "block"]
    blocks = (
        _pack_blocks(indexed.repartition(n_partitions, *block_key), block_key)
        .select("number", "points")
        .persist()
    )
    try:
        models = to_model_array(
            estimator.fit(
                _Scattered(blocks, n_blocks, key_ids, keys["n_distinct"].to_numpy())
            )
        )
    finally:
        blocks.unpersist()
    return materialise(
        spark.createDataFrame(
            keys.drop_columns("n_blocks").append_column("models", models)
        )
    )


@dataclass(frozen=True)
class _Scattered:
    """Points distributed across the cached ``blocks``, for the keys whose ids are in ``numbers``."""

    blocks: DataFrame
    n_blocks: int
    numbers: np.ndarray
    sizes: np.ndarray

    def subset(self, selection: np.ndarray) -> "_Scattered":
        return replace(
            self, numbers=self.numbers[selection], sizes=self.sizes[selection]
        )

    def answer(self, requests: Sequence[Question]) -> list[np.ndarray]:
        specs = [
            (
                request.measure,
                dict(zip(request.points.numbers.tolist(), request.models)),
            )
            for request in requests
        ]
        combiners = [request.combine for request in requests]

        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for row_index, key_id in enumerate(batch["number"].to_pylist()):
                    block = Blocks.from_arrow(batch["points"].slice(row_index, 1))
                    for request_id, (compute_stats, models) in enumerate(specs):
                        if key_id in models:
                            rows.append(
                                to_row(
                                    request_id,
                                    key_id,
                                    compute_stats(block, models[key_id][None])[0],
                                )
                            )
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

        def to_row(request_id: int, key_id: int, values: np.ndarray) -> dict:
            return {
                "question": request_id,
                "number": key_id,
                "shape": values.shape,
                "numbers": values.ravel(),
            }

        def merge_stats(partial_stats: pa.Table) -> dict[tuple[int, int], np.ndarray]:
            totals = {}
            for row in partial_stats.to_pylist():
                agg_key = (row["question"], row["number"])
                values = np.reshape(row["numbers"], row["shape"])
                totals[agg_key] = (
                    combiners[agg_key[0]](totals[agg_key], values)
                    if agg_key in totals
                    else values
                )
            return totals

        def merge_group(group: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                [
                    to_row(*agg_key, values)
                    for agg_key, values in merge_stats(group).items()
                ]
            )

        log.debug(
            "A pass over %d blocks answers %d questions", self.n_blocks, len(requests)
        )
        partial_stats, n_buckets = (
            self.blocks.mapInArrow(compute_partial_stats, STATISTICS_SCHEMA),
            self.n_blocks,
        )
        while (
            n_buckets > 1
            and min(self.n_blocks, n_buckets * len(self.numbers)) > MEASURES_AT_ONCE
        ):
            n_buckets = math.ceil(n_buckets / MEASURES_AT_ONCE)
            bucketed = partial_stats.withColumn(
                "lane", pmod(xxhash64("numbers"), lit(n_buckets))
            )
            partial_stats = bucketed.groupBy("number", "lane").applyInArrow(
                merge_group, STATISTICS_SCHEMA
            )
        totals = merge_stats(partial_stats.toArrow())
        return [
            np.stack([totals[index, key_id] for key_id in models])
            for index, (_, models) in enumerate(specs)
        ]
