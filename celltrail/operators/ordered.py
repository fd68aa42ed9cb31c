"""``lag`` and running sums per key, without sorting an entire hot key in one task.

A window partitioned by subscriber sends all rows of a pooled number to one task. Instead, this module range-partitions
hot keys: a small sample selects rows as *split points*, about one per ``slice_rows`` rows, and the window runs over the
slices between them. Split points use the full sort order, so bursts and null timestamps are split like any other rows.

A split point is the last row of its slice, so it is also the row that precedes the next slice: ``lag`` is exact after a
single shuffle. If there are no hot keys, the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    lag,
    lit,
    rand,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from celltrail.operators.skew import SAMPLE_SEED, SAMPLES_PER_SLICE, sample_for_sizing
from celltrail.sources.scratch import materialise

SLICE = "_slice"
LANE = "_lane"
CUT_BEFORE = "_cut_before"
MAX_CUTS = 2**18

RowStep = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Ordered:
    """Rows to process per ``key`` in ascending ``order``, nulls first. Create with :func:`build_ordered`.

    If ``is_sliced``, rows of hot keys carry their slice index (``SLICE``) and the preceding split point
    (``CUT_BEFORE``); both are null for other keys.
    """

    rows: DataFrame
    key: str
    order: tuple[str, ...]
    is_sliced: bool

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            self.key, *([SLICE, LANE] if self.is_sliced else [])
        ).orderBy(*self.order)

    def with_previous(self, name: str = "previous") -> "Ordered":
        """Add a struct with the order columns of the previous row, null for a key's first row."""
        # Spark evaluates the argument of lag before the shuffle, so lagging a struct would shuffle these columns twice.
        fields = (lag(column).over(self._window).alias(column) for column in self.order)
        previous = when(lag(lit(True)).over(self._window), struct(*fields))
        previous = coalesce(previous, CUT_BEFORE) if self.is_sliced else previous
        return replace(self, rows=self.rows.withColumn(name, previous))

    def with_running_sum(self, name: str, value: Column) -> "Ordered":
        """Add the running sum of ``value``, including the current row. Of tied rows, only the first may contribute."""
        slice_running_sum = F.sum(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )
        summed = self.rows.withColumn(name, slice_running_sum)
        if not self.is_sliced:
            return replace(self, rows=summed)
        preceding_slices = (
            Window.partitionBy("_key")
            .orderBy("_of_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            self.rows.filter(col(SLICE).isNotNull())
            .groupBy(col(self.key).alias("_key"), col(SLICE).alias("_of_slice"))
            .agg(F.sum(value).alias("_offset"))
            .withColumn("_offset", F.sum("_offset").over(preceding_slices))
        )
        # There is one offset per slice, so MAX_CUTS bounds this broadcast too.
        same_slice = col(self.key).eqNullSafe(col("_key")) & (
            col(SLICE) == col("_of_slice")
        )
        joined = summed.join(broadcast(offsets), same_slice, "left")
        total = col(name) + coalesce("_offset", lit(0))
        return replace(self, rows=joined.withColumn(name, total).drop(*offsets.columns))

    def result(self) -> DataFrame:
        return self.rows.drop(SLICE, LANE, CUT_BEFORE)


def build_ordered(
    source: DataFrame, key: str, order: Sequence[str], prepare: RowStep | None = None
) -> Ordered:
    """Set up per-key window operations on ``source``, which must be read from files with no upstream shuffle.

    Like Spark's own sort, this scans ``source`` an extra time to sample it. Pass parsing and other row-wise
    transformations as ``prepare``, so that they do not run on the whole table just to produce the sample.
    """
    rows, sample = (
        prepare(df) if prepare else df for df in (source, sample_for_sizing(source))
    )
    sort_key = struct(*order)
    split_points, max_splits = _compute_split_points(
        sample.select(col(key).alias("_key"), sort_key.alias("place"))
    )
    if not max_splits:
        return Ordered(rows, key, tuple(order), is_sliced=False)

    joined = rows.join(
        broadcast(split_points), col(key).eqNullSafe(col("_key")), "left"
    )
    sliced = _with_slices(joined.withColumn("_place", sort_key), max_splits).select(
        *rows.columns, SLICE, LANE, CUT_BEFORE
    )
    return Ordered(sliced, key, tuple(order), is_sliced=True)


def with_previous(
    source: DataFrame, key: str, order: Sequence[str], prepare: RowStep | None = None
) -> DataFrame:
    """Return the prepared rows with a ``previous`` struct holding the order columns of the key's previous row."""
    return build_ordered(source, key, order, prepare).with_previous().result()


def _with_slices(rows: DataFrame, most_cuts: int) -> DataFrame:
    """Assign each row to a slice by locating its sort key (``_place``) among its key's split points (``_cuts``)."""
    # Binary search for the number of split points before the row, one bit per projection. A higher-order function would
    # fall back from codegen, copying the whole array of split points along with each row.
    rows = rows.withColumn(SLICE, when(col("_cuts").isNotNull(), 0))
    for bit in reversed(range(most_cuts.bit_length())):
        is_after_split = f"get(_cuts, {SLICE} | {2**bit - 1}) < _place"
        rows = rows.withColumn(
            SLICE, expr(f"if({is_after_split}, {SLICE} | {2**bit}, {SLICE})")
        )

    # A row selected as a split point n times has enough duplicates to fill n slices, so they are salted using LANE.
    # Salt 0 ends the slice as usual; the others start the next one, where a duplicate correctly follows its own split
    # point. A retried task reads its files in the same order, so the seeded rand assigns the same salts again.
    is_split = get("_cuts", SLICE) == col("_place")
    return (
        rows.withColumn(
            LANE,
            when(is_split, floor(rand(SAMPLE_SEED) * get("_picks", SLICE))).otherwise(
                0
            ),
        )
        .withColumn(SLICE, col(SLICE) + (col(LANE) > 0).cast("int"))
        .withColumn(CUT_BEFORE, get("_cuts", col(SLICE) - 1))
    )


def _compute_split_points(sample: DataFrame) -> tuple[DataFrame | None, int]:
    """Return the split points of each hot key, and the maximum number of split points for any key.

    ``_cuts`` holds the sorted split points and ``_picks`` how often each was selected. The sample is downsampled to
    yield at most about ``MAX_CUTS`` split points, so larger inputs increase the slice size, not the broadcast size.
    """
    sample.persist()
    try:
        counts = sample.groupBy("_key").count()
        n_hot_samples = (
            counts.filter(col("count") > SAMPLES_PER_SLICE)
            .agg(F.sum("count"))
            .first()[0]
        )
        if n_hot_samples is None:
            return None, 0
        split_points = materialise(
            sample.sample(
                min(1.0, MAX_CUTS * SAMPLES_PER_SLICE / n_hot_samples), SAMPLE_SEED
            )
            .withColumn(
                "rank", row_number().over(Window.partitionBy("_key").orderBy("place"))
            )
            .filter(col("rank") % SAMPLES_PER_SLICE == 0)
            .groupBy("_key", "place")
            .count()
            .groupBy("_key")
            .agg(sort_array(collect_list(struct("place", "count"))).alias("cuts"))
            .selectExpr("_key", "cuts.place AS _cuts", "cuts.count AS _picks")
        )
        return split_points, split_points.agg(F.max(size("_cuts"))).first()[0] or 0
    finally:
        sample.unpersist()
