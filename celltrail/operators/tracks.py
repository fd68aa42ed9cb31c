"""Cleans tracks by validating each location fix against the last accepted fix, its *anchor*.

Each result depends on all earlier ones, which a window function cannot express. A regular track is therefore scanned
sequentially as a whole. A hot key's track is split into slices, and the only state a slice needs from earlier slices is
its starting anchor. Anchors are estimated, then corrected iteratively: a slice is rescanned whenever the preceding
slices produce a different anchor from the one it assumed. At convergence, the result equals a scan of the whole track.
Each iteration resolves at least one more slice, and good estimates converge in a few iterations.
"""

import logging
import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    first,
    inline,
    last,
    nullif,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from celltrail.kernels.blocks import to_list_array
from celltrail.kernels.tracks import filter_by_speed
from celltrail.operators.ordered import CUT_BEFORE, SLICE, build_ordered
from celltrail.operators.skew import deduplicate_and_split_hot_keys
from celltrail.sources.scratch import materialise, release

log = logging.getLogger(__name__)

IS_STALE = "anchor IS DISTINCT FROM scanned_from"


def clean_tracks(
    fixes: DataFrame, key: str, time_col: str, id_col: str, max_speed: float
) -> DataFrame:
    """Return each distinct fix's ``id_col``, ``key``, ``kept``, and the ``anchor_id`` of the fix it was compared with.

    ``fixes`` has ``lat`` and ``lon`` and no nulls, and rows with the same integer id are duplicates. Ordered by time
    and id, a key's first fix is kept, as is each fix reachable at ``max_speed`` from the latest kept fix.
    """
    order = (time_col, id_col, "lat", "lon")
    track = sort_array(collect_list(struct(*order))).alias("track")

    def clean_unsliced(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key).agg(track).select(key, inline(_validate_track(max_speed)))
        )

    regular_df, hot_df = deduplicate_and_split_hot_keys(fixes, key)
    results = clean_unsliced(regular_df)
    if hot_df is not None:
        ordered = build_ordered(hot_df, key, order)
        if ordered.is_sliced:
            slices = (
                ordered.rows.fillna({SLICE: 0})
                .repartition(key, SLICE)
                .groupBy(key, SLICE)
            )
            slices = slices.agg(track, first(CUT_BEFORE).alias(CUT_BEFORE))
            results = results.unionByName(_clean_slices(slices, key, max_speed))
        else:
            results = results.unionByName(clean_unsliced(hot_df))
    return results.select(col("id").alias(id_col), key, "kept", "anchor_id")


def _clean_slices(slices: DataFrame, key: str, max_speed: float) -> DataFrame:
    slices.persist()
    try:
        anchors = _resolve_anchors(slices, key, max_speed)
        scanned = _prepend_anchors(slices, anchors, key).withColumn(
            "verdicts", _validate_track(max_speed)
        )
        slice_results = F.slice(
            "verdicts", when(col("anchor").isNull(), 1).otherwise(2), size("verdicts")
        )
        return materialise(scanned.select(key, inline(slice_results)))
    finally:
        slices.unpersist()


def _resolve_anchors(slices: DataFrame, key: str, max_speed: float) -> DataFrame:
    """Compute each slice's anchor, null for a track's first slice. The initial estimate is the fix just before it."""
    kept_from_end = array_position(
        reverse(_validate_track(max_speed)["kept"]), True
    ).cast("int")
    last_kept = nullif(element_at("track", -col("kept_from_end")), col("anchor")).alias(
        "last_kept"
    )
    propagated_anchor = last("last_kept", ignorenulls=True).over(
        _preceding_slices_window(key)
    )

    def scan_slices(anchors: DataFrame) -> DataFrame:
        scanned = _prepend_anchors(slices, anchors, key).withColumn(
            "kept_from_end", kept_from_end
        )
        return scanned.select(
            key, SLICE, CUT_BEFORE, col("anchor").alias("scanned_from"), last_kept
        )

    scan_results = scan_slices(slices.withColumn("anchor", col(CUT_BEFORE)))
    previous_n_stale, previous_state = math.inf, None
    for iteration in count(1):
        state = materialise(scan_results.withColumn("anchor", propagated_anchor))
        release(previous_state)
        previous_state = state
        n_stale = state.filter(IS_STALE).count()
        log.info(
            "Pass %d over the hot tracks leaves %d slices to scan again",
            iteration,
            n_stale,
        )
        if not n_stale:
            return state
        # Re-estimating anchors discards the progress of earlier estimates, so back off exponentially.
        if 2 * n_stale > previous_n_stale and iteration.bit_count() == 1:
            state = _guess_stationary_anchors(state, key)
        scan_results = scan_slices(state.filter(IS_STALE)).unionByName(
            state.filter(f"NOT ({IS_STALE})").drop("anchor")
        )
        previous_n_stale = n_stale


def _guess_stationary_anchors(state: DataFrame, key: str) -> DataFrame:
    """Estimate anchors by assuming that all slices after the last confirmed anchor start from its position.

    For a fleet that reports frequently from many towns, a wrong estimate never self-corrects, because the cleaned track
    stays in the town where it starts. This estimate starts every slice in the correct town.
    """
    confirmed = first(when(expr(IS_STALE), col("anchor")), ignorenulls=True).over(
        _preceding_slices_window(key)
    )
    stationary_anchor = (
        col(CUT_BEFORE)
        .withField("lat", col("certain.lat"))
        .withField("lon", col("certain.lon"))
    )
    anchor = when(col("certain").isNotNull(), stationary_anchor).otherwise(
        col("anchor")
    )
    return (
        state.withColumn("certain", confirmed)
        .withColumn("anchor", anchor)
        .drop("certain")
    )


def _preceding_slices_window(key: str) -> WindowSpec:
    """Return a window over a key's preceding slices, for tables with one row per slice."""
    return (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prepend_anchors(slices: DataFrame, anchors: DataFrame, key: str) -> DataFrame:
    """Return the slices listed in ``anchors``, with the anchor prepended to each ``track``.

    The number of slices is bounded, so ``anchors`` is safe to broadcast.
    """
    joined = slices.join(broadcast(anchors.select(key, SLICE, "anchor")), [key, SLICE])
    return joined.withColumn("track", concat(array_compact(array("anchor")), "track"))


def _validate_track(max_speed: float) -> Column:
    """Return the speed check result for each fix in the sorted ``track``."""

    @arrow_udf("array<struct<id: bigint, kept: boolean, anchor_id: bigint>>")
    def validate_fixes(tracks: pa.Array) -> pa.Array:
        sizes = tracks.value_lengths().to_numpy()
        times, ids, lat, lon = (
            field.to_numpy() for field in tracks.flatten().flatten()
        )
        is_kept = filter_by_speed(times.astype(np.int64), lat, lon, sizes, max_speed)
        indices = np.arange(len(ids))
        anchor_indices = np.roll(np.maximum.accumulate(indices * is_kept), 1)
        anchor_ids = pa.array(
            ids[anchor_indices],
            mask=indices == np.repeat(np.cumsum(sizes) - sizes, sizes),
        )
        return to_list_array(
            pa.StructArray.from_arrays(
                [ids, is_kept, anchor_ids], ["id", "kept", "anchor_id"]
            ),
            sizes,
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in a downstream filter.
    return validate_fixes.asNondeterministic()("track")
