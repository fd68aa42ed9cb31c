"""Assigns geographic points to their nearest centre, by squared distance in degrees."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    struct,
    when,
)

from celltrail.functions.geo import squared_distance_degrees
from celltrail.operators.skew import salted_join
from celltrail.settings import Settings
from celltrail.sources.scratch import materialise

# Cell sizes range from under two kilometres to one global cell, which only points far from every centre reach.
CELL_DEGREES = [4.0**power for power in range(-3, 5)] + [float("inf")]


def with_nearest(
    points: DataFrame,
    centres: DataFrame,
    centre_id: str,
    handicap: str | None = None,
    other_than: str | None = None,
) -> DataFrame:
    """Add a ``nearest`` struct of ``cost`` and ``id``, null if no centre is eligible. Ties go to the smallest id.

    Both tables have ``lat`` and ``lon``. The cost is the squared distance plus the centre's non-negative penalty from
    the ``handicap`` column, if given. ``other_than`` names a column of ``points`` holding a centre id to exclude.

    Up to ``broadcast_models`` centres are sent to every task, which avoids a shuffle. Larger tables use a spatial grid.
    """
    centres = centres.selectExpr(
        f"{centre_id} AS id", "lat", "lon", f"{handicap or '0D'} AS handicap"
    )
    broadcast_limit = Settings.of(points).broadcast_models
    centre_rows = centres.take(broadcast_limit + 1)
    if len(centre_rows) <= broadcast_limit:
        return points.withColumn(
            "nearest", _nearest_brute_force(sorted(map(tuple, centre_rows)), other_than)
        )
    join_keys = ["lat", "lon", *([other_than] if other_than else [])]
    points = materialise(points)
    return salted_join(
        points,
        _search_grid(points.select(*join_keys).distinct(), centres, other_than),
        join_keys,
        "left",
    )


def _nearest_brute_force(centres: list[tuple], other_than: str | None) -> Column:
    """Find the nearest centre by comparing each point with every centre.

    NumPy is about ten times faster here than ``transform`` over an array of centres, which Spark interprets.
    """

    @arrow_udf("cost double, id bigint")
    def find_nearest(*columns: pa.Array) -> pa.Array:
        lat, lon, *excluded_ids = (
            values.to_numpy(zero_copy_only=False) for values in columns
        )
        min_costs = np.full(len(lat), np.inf)
        ids = np.zeros(len(lat), dtype=np.int64)
        for centre_id, centre_lat, centre_lon, penalty in centres:
            costs = np.square(lat - centre_lat) + np.square(lon - centre_lon) + penalty
            is_better = (
                (costs < min_costs) & (excluded_ids[0] != centre_id)
                if excluded_ids
                else costs < min_costs
            )
            min_costs[is_better], ids[is_better] = costs[is_better], centre_id
        return pa.StructArray.from_arrays(
            [min_costs, ids], ["cost", "id"], mask=pa.array(np.isinf(min_costs))
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in a downstream filter.
    return find_nearest.asNondeterministic()(
        "lat", "lon", *([other_than] if other_than else [])
    )


def _search_grid(
    pending: DataFrame, centres: DataFrame, other_than: str | None
) -> DataFrame:
    """Compare each point with the centres in its 3x3 cell neighbourhood, on progressively coarser grids.

    Any centre outside the neighbourhood is more than one cell away, so a point is resolved once its best cost is below
    the squared cell size.
    """
    keys = pending.columns
    offsets = array(lit(-1), lit(0), lit(1))
    resolved = None
    cost = (
        squared_distance_degrees(("centre.lat", "centre.lon")) + col("centre.handicap")
    ).alias("cost")
    is_eligible = (
        col("centre.id") != col(other_than) if other_than else col("centre").isNotNull()
    )
    for cell_size in CELL_DEGREES:
        row, column = (floor(col(name) / cell_size) for name in ("lat", "lon"))
        candidates = (
            centres.withColumn("down", explode(offsets))
            .withColumn("right", explode(offsets))
            .select(
                (row + col("down")).alias("row"),
                (column + col("right")).alias("column"),
                struct(*centres.columns).alias("centre"),
            )
        )
        scored = materialise(
            pending.withColumns({"row": row, "column": column})
            .join(candidates, ["row", "column"], "left")
            .groupBy(*keys)
            .agg(F.min(when(is_eligible, struct(cost, "centre.id"))).alias("nearest"))
        )
        is_resolved = coalesce(col("nearest.cost") < cell_size**2, lit(False))
        resolved = (
            scored.filter(is_resolved)
            if resolved is None
            else resolved.unionByName(scored.filter(is_resolved))
        )
        pending = scored.filter(~is_resolved).select(*keys)
        if pending.isEmpty():
            break
    return resolved
