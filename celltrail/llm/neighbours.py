"""Approximate nearest neighbour search by cosine similarity, using multiple shifted Hilbert curves.

Each curve sorts the distinct vectors by the Hilbert key of a random projection; Spark range-partitions and numbers
them. A query is compared with the vectors in a window around its position on each curve, and the top candidates are
merged and ranked by exact cosine similarity. The required window size depends on the data, so it is calibrated: a
bounded sample of queries is searched by brute force, and the smallest window that reaches the target recall is used.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from celltrail.llm.columns import quoted_col, slice_batches, sliced_udf
from celltrail.llm.kernels.arrays import to_list_array, is_run_start
from celltrail.llm.kernels.cosines import (
    find_top_k_matches,
    to_scaled_matrix,
    normalise_rows,
)
from celltrail.llm.kernels.hilbert import Curves
from celltrail.llm.tables import checkpoint_table, checkpoint_sorted
from celltrail.sources.scratch import release

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
MATCHES_SCHEMA = "asker long, point long, ids array<long>, score double"
COMPONENTS_PER_BATCH = 1 << 15
QUERIES_PER_BATCH = 512

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HilbertSearchConfig:
    curves: int = 24
    axes: int = 20  # dimensions of each projection
    recall: float = 0.97  # target recall on the sampled queries
    min_window: int = 32  # positions on either side of a query
    fit_sample: int = 2_048  # vectors sampled to centre and scale the projections
    recall_sample: int = 256  # queries sampled for brute-force ground truth
    block_rows: int = 1_024  # consecutive positions per search block
    curves_per_pass: int = (
        4  # limits how many copies of the vectors are shuffled at once
    )
    seed: int = 0


def _select_valid_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    vector = col("vector")
    is_float32 = df.select(quoted_col(embedding)).dtypes[0][1] == "array<float>"
    return df.select(
        quoted_col(vec_id).cast("long").alias("id"),
        quoted_col(embedding)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    ).filter(
        isnotnull("id")
        & forall(
            vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
        )
        & exists(vector, lambda value: value != 0)
    )


def _deduplicate_vectors(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return distinct vectors with a query flag (``asked``) and their ``k + 1`` lowest ids; higher ids lose ties."""
    id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    lowest_ids = (
        candidates.distinct()
        .withColumn("place", id_rank)
        .filter(col("place") <= k + 1)
        .drop("place")
    )
    return (
        lowest_ids.unionByName(queries.select("vector"), allowMissingColumns=True)
        .groupBy("vector")
        .agg(
            sort_array(collect_list("id")).alias("ids"),
            bool_or(isnull("id")).alias("asked"),
        )
        .withColumn("point", monotonically_increasing_id())
    )


def _sample_points(
    points: DataFrame, n_points: int, sample_size: int
) -> pa.RecordBatch:
    """Sample up to ``sample_size`` points by hash, pre-filtering so that few rows reach the final single task."""
    hash_bucket = pmod(xxhash64("vector"), lit(n_points))
    sample = (
        points.filter(hash_bucket < 2 * sample_size + 64)
        .orderBy(hash_bucket, "vector")
        .limit(sample_size)
    )
    return sample.toArrow().combine_chunks().to_batches()[0]


def _build_index(
    points: DataFrame, n_points: int, width: int, search: HilbertSearchConfig
) -> DataFrame:
    """Return a checkpointed table of the points with their position on each curve in ``places``."""
    sample = normalise_rows(
        to_scaled_matrix(
            _sample_points(points, n_points, search.fit_sample)["vector"], width
        )
    )
    curves = Curves.fit(sample, search.curves, search.axes, search.seed)

    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(normalise_rows(to_scaled_matrix(vectors, width)))
        return to_list_array(keys.ravel(), np.arange(len(vectors) + 1) * search.curves)

    keyed = points.select(
        "point",
        xxhash64("vector").alias("tie"),
        posexplode(
            sliced_udf(compute_keys, "array<long>", COMPONENTS_PER_BATCH)("vector")
        ).alias("curve", "key"),
    )
    sorted_keys, position = checkpoint_sorted(keyed, "curve", "key", "tie")
    curve_positions = sorted_keys.groupBy("point").agg(
        transform(
            sort_array(collect_list(position)),
            lambda global_position: global_position % n_points,
        ).alias("places")
    )
    index = checkpoint_table(points.join(curve_positions, "point"))
    release(sorted_keys)
    return index


def _find_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, width: int, k: int, mask=True
) -> pa.RecordBatch:
    """Return the top ``k + 1`` matches per query, to allow for a self-match."""
    first_ids = candidates["ids"].values.take(candidates["ids"].offsets[:-1]).to_numpy()
    matrices = (
        to_scaled_matrix(batch["vector"], width) for batch in (queries, candidates)
    )
    query_idx, candidate_idx, scores = find_top_k_matches(
        *matrices, first_ids, k + 1, mask
    )
    matches = {
        "asker": queries["point"].take(query_idx),
        "point": candidates["point"].take(candidate_idx),
        "ids": candidates["ids"].take(candidate_idx),
    }
    return pa.record_batch(matches | {"score": scores})


def _calibrate_window(
    index: DataFrame, n_queries: int, width: int, k: int, search: HilbertSearchConfig
) -> int:
    sample = _sample_points(index.filter("asked"), n_queries, search.recall_sample)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for candidates in slice_batches(batches, "vector", 8 * COMPONENTS_PER_BATCH):
            yield _find_matches(sample, candidates, width, k)

    rank = row_number().over(Window.partitionBy("asker").orderBy(desc("score"), "ids"))
    nearest = (
        index.filter("size(ids) > 0")
        .mapInArrow(search_brute_force, MATCHES_SCHEMA)
        .filter("asker != point")
        .withColumn("rank", rank)
    )
    ground_truth = broadcast(nearest.filter(col("rank") <= k).select("asker", "point"))
    query_positions = dict(
        zip(sample["point"].to_pylist(), sample["places"].to_pylist())
    )
    pairs = index.join(ground_truth, "point").select("asker", "places").collect()
    curve_distances = np.array(
        [
            np.abs(np.subtract(positions, query_positions[query])).min()
            for query, positions in pairs
        ]
        or [0]
    )
    window = max(
        search.min_window,
        k,
        int(np.quantile(curve_distances, search.recall, method="higher")),
    )
    log.info(
        "a window of %d places reaches %.3f of %d true neighbours",
        window,
        np.mean(curve_distances <= window),
        len(pairs),
    )
    return window


def _split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever ``block`` or ``asking`` changes."""
    for batch in batches:
        is_start = is_run_start(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("block", "asking")
            )
        )
        for start, end in pairwise([*np.flatnonzero(is_start), len(batch)]):
            yield batch[start:end]


def _search_blocks(
    batches: Iterator[pa.RecordBatch], width: int, k: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's candidates, which must arrive first, then stream any number of queries against them."""
    for _, runs in groupby(_split_into_runs(batches), lambda run: run["block"][0]):
        candidate_batches = []
        for run in runs:
            if not run["asking"][0].as_py():
                candidate_batches.append(run)
            elif candidate_batches:
                candidates = pa.concat_batches(candidate_batches)
                for start in range(0, len(run), QUERIES_PER_BATCH):
                    queries = run[start : start + QUERIES_PER_BATCH]
                    in_window = (
                        np.abs(
                            queries["place"].to_numpy()[:, None]
                            - candidates["place"].to_numpy()
                        )
                        <= window
                    )
                    yield _find_matches(queries, candidates, width, k, in_window)


def _assign_to_blocks(
    index: DataFrame, curves: range, window: int, search: HilbertSearchConfig
) -> DataFrame:
    """On each given curve, assign candidates to their block and queries to every block their window overlaps."""
    position = col("places")[col("curve")]
    curve_points = (
        index.withColumn("curve", explode(lit(list(curves))))
        .withColumn("place", position)
        .drop("places")
    )
    overlapping_blocks = sequence(
        *(
            expr(f"(place + {offset}) div {search.block_rows}")
            for offset in (-window, window)
        )
    )
    candidates = curve_points.filter("size(ids) > 0").withColumn(
        "block", expr(f"place div {search.block_rows}")
    )
    queries = curve_points.filter("asked").withColumn(
        "block", explode(overlapping_blocks)
    )
    return (
        candidates.withColumn("asking", lit(False))
        .unionByName(queries.withColumn("asking", lit(True)))
        .withColumn("block", col("block") * search.curves + col("curve"))
        .drop("curve", "asked")
        .repartition("block")
        .sortWithinPartitions("block", "asking")
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    search: HilbertSearchConfig = HilbertSearchConfig(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k``, by exact cosine and then id.

    All vectors are indexed, and a query never matches its own id. Rows with a null id are dropped, as are vectors that
    are null, all zero or contain a null or non-finite component. Shorter vectors are zero-padded. Duplicate ids count
    once, with their highest score. Other columns are ignored, and empty input returns an empty result.
    """
    queries = _select_valid_vectors(queries, vec_id, embedding)
    candidates = _select_valid_vectors(vectors, vec_id, embedding)
    points = checkpoint_table(_deduplicate_vectors(queries, candidates, k))
    n_points, n_queries, width = points.agg(
        count("*"), count_if("asked"), F.max(size("vector"))
    ).first()
    if not n_queries:
        release(points)
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
    index = _build_index(points, n_points, width, search)
    window = _calibrate_window(index, n_queries, width, k, search)
    search_partition = partial(_search_blocks, width=width, k=k, window=window)
    pass_results = []
    for first_curve in range(0, search.curves, search.curves_per_pass):
        curves = range(
            first_curve, min(first_curve + search.curves_per_pass, search.curves)
        )
        pass_results.append(
            checkpoint_table(
                _assign_to_blocks(index, curves, window, search).mapInArrow(
                    search_partition, MATCHES_SCHEMA
                )
            )
        )

    def select_top_matches(matches: DataFrame, query_col: str, limit: int) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(query_col).orderBy(desc("score"), "vec_id")
        )
        deduplicated = matches.groupBy(query_col, "vec_id").agg(
            F.max("score").alias("score")
        )
        return deduplicated.select(
            query_col, rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= limit)

    top_matches = select_top_matches(
        reduce(DataFrame.union, pass_results).withColumn("vec_id", explode("ids")),
        "asker",
        k + 1,
    )
    query_points = queries.join(index.filter("asked"), "vector").selectExpr(
        "id as query_id", "point as asker"
    )
    result = checkpoint_table(
        select_top_matches(
            query_points.join(top_matches, "asker").filter("vec_id != query_id"),
            "query_id",
            k,
        )
    )
    release(points, index, *pass_results)
    return result
