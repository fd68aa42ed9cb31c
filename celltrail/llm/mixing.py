"""Mix sources to target weights with whole document copies, using pivotal sampling (dependent rounding).

A source's target gives each of its documents a fractional expected number of copies. Rounding these independently
would add random error to the total. The pivotal method instead pairs two undecided documents and randomly transfers
allocated words between them, preserving each expectation, until one has an integer copy count. The other is paired
with the next document. Each group's remaining document moves up a reduction tree, leaving one undecided per source.

Only built-in DataFrame functions are used, and no group has much more than ``fan_in`` rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from celltrail.llm.columns import quoted_col, clean_text
from celltrail.llm.tables import checkpoint_table, checkpoint_sorted, checkpoint_result
from celltrail.sources.scratch import release, temporary_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
COPIES_PER_ARRAY = 4096
BROADCAST_SOURCES = 10_000


@dataclass(frozen=True)
class MixConfig:
    budget: float = 1.5  # output word count, as a multiple of the corpus word count
    max_epochs: int = 2  # maximum copies per document
    seed: int = 0
    fan_in: int = 64  # documents per node of the reduction tree

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1 or self.fan_in < 2:
            raise ValueError(
                "a recipe needs budget >= 0, max_epochs >= 1 and fan_in >= 2"
            )


def _document_hash(doc_id: str, source: str, text: str) -> Column:
    """Return a 128-bit hash that identifies a document by its id, source and text."""
    key = struct(
        quoted_col(doc_id).alias("id"),
        quoted_col(source).alias("source"),
        xxhash64(quoted_col(text)).alias("text"),
    )
    return unhex(md5(to_json(key)))


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a 0-based ``copy`` index. Exploding twice bounds the array size."""
    last_index = col(count_col) - 1
    return (
        df.filter(last_index >= 0)
        .withColumn(
            "copy", explode(sequence(lit(0), last_index, lit(COPIES_PER_ARRAY)))
        )
        .withColumn(
            "copy",
            explode(
                sequence("copy", least(col("copy") + COPIES_PER_ARRAY - 1, last_index))
            ),
        )
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(quoted_col(source).alias("source")).distinct()
    sorted_sources, position = checkpoint_sorted(sources, asc_nulls_last("source"))
    weight = lit([float(value) for value in cycle])[(position % len(cycle)).cast("int")]
    return sorted_sources.select("source", weight.alias("weight"))


def _allocate_budget(
    units: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    source_sizes = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        count("*").alias("source_units"),
    )
    source_weights = weights.groupBy(
        struct(col("source").cast("string").alias("name")).alias("source")
    ).agg(F.sum(col("weight").cast("double")).alias("weight"))
    weight = col("weight")
    limit = col("source_size") * float(config.max_epochs)
    sources = checkpoint_table(
        source_sizes.join(source_weights, "source", "left").withColumn(
            "weight", greatest(weight, lit(0.0))
        )
    )
    scale = 0.0
    while True:
        is_capped = weight * scale >= limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (config.budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if not next_scale > scale:
            return sources.withColumn("target", least(limit, weight * scale)).drop(
                "weight"
            )
        scale = next_scale


def _join_targets(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Join units to their targets, broadcasting the largest sources' targets to avoid skew in the shuffle join."""
    largest = broadcast(
        targets.orderBy(desc("source_units"), "source").limit(BROADCAST_SOURCES)
    )
    return units.join(largest, "source").unionByName(
        units.join(largest, "source", "left_anti").join(targets, "source")
    )


def _pivotal_step(state: Column, candidate: Column, seed: Column) -> Column:
    """Transfer allocated words between the undecided document and a candidate until one is selected or rejected."""
    pivot = state["holder"]
    total_words = pivot["words"] + candidate["words"]
    gain = least(pivot["size"] - pivot["words"], candidate["words"])
    loss = least(candidate["size"] - candidate["words"], pivot["words"])
    uniform = shiftrightunsigned(xxhash64(seed, candidate["unit"]), 11) / float(1 << 53)

    def transfer_words(recipient: Column, donor: Column) -> Column:
        recipient_selected = struct(
            donor.withField("words", total_words - recipient["size"]).alias("holder"),
            array_append(state["chosen"], recipient["unit"]).alias("chosen"),
        )
        donor_rejected = struct(
            recipient.withField("words", total_words).alias("holder"),
            state["chosen"].alias("chosen"),
        )
        return when(total_words >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    return when(
        uniform * (gain + loss) < loss, transfer_words(pivot, candidate)
    ).otherwise(transfer_words(candidate, pivot))


def pivotal_sample(
    allocations: DataFrame, seed: int = 0, fan_in: int = 64
) -> DataFrame:
    """Sample each ``unit`` with probability ``words / size``. The selected sizes for each ``source`` sum to its total
    ``words`` within half a unit, because the last undecided unit is rounded to the nearest integer.

    ``source_units`` must be at least the number of units in the row's source. Returns a checkpointed table of ``unit``.
    """
    unit_hash = xxhash64(lit(seed), "unit")
    n_leaves = ceil(col("source_units") / fan_in)
    undecided = allocations.filter(col("words") > 0).select(
        "source",
        pmod(unit_hash, n_leaves).alias("node"),
        struct(unit_hash.alias("turn"), "unit", "size", "words").alias("holder"),
    )
    n_nodes = allocations.agg(F.max(n_leaves)).first()[0] or 1
    levels = []
    while True:
        candidates, level_seed = col("entrants"), lit(f"{seed}/{len(levels)}")
        initial_state = struct(
            candidates[0].alias("holder"), array().cast("array<binary>").alias("chosen")
        )
        final_state = aggregate(
            F.slice(candidates, 2, size(candidates)),
            initial_state,
            lambda acc, x: _pivotal_step(acc, x, level_seed),
        )
        grouped = undecided.groupBy("source", "node").agg(
            sort_array(collect_list("holder")).alias("entrants")
        )
        levels.append(
            checkpoint_table(
                grouped.select("source", "node", inline(array(final_state)))
            )
        )
        if n_nodes == 1:
            break
        undecided = levels[-1].select(
            "source", expr(f"node div {fan_in}").alias("node"), "holder"
        )
        n_nodes = -(-n_nodes // fan_in)
    rounded_up = (
        levels[-1]
        .filter(2 * col("holder.words") >= col("holder.size"))
        .select("holder.unit")
    )
    selected = checkpoint_table(
        reduce(
            DataFrame.union,
            (level.select(explode("chosen")) for level in levels),
            rounded_up,
        )
    )
    release(*levels)
    return selected


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    doc_id: str,
    source: str,
    text: str,
) -> DataFrame:
    """Return a checkpointed table of distinct documents with their input ``rows`` count and total output ``copies``."""
    doc_sizes = docs.select(
        _document_hash(doc_id, source, text).alias("unit"),
        quoted_col(doc_id).alias("doc_id"),
        struct(quoted_col(source).cast("string").alias("name")).alias(
            "source"
        ),  # struct makes the join key null-safe
        regexp_count(clean_text(text), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)) * col(
        "rows"
    )
    allocation_cols = {
        "copies": floor(expected_copies),
        "words": (expected_copies - floor(expected_copies)) * col("size"),
    }
    with temporary_scratch(docs.sparkSession):
        units = checkpoint_table(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
        )
        allocations = checkpoint_table(
            _join_targets(units, _allocate_budget(units, weights, config)).withColumns(
                allocation_cols
            )
        )
        selected = pivotal_sample(allocations, config.seed, config.fan_in).withColumn(
            "extra", lit(1)
        )
        return checkpoint_result(
            allocations.join(selected, "unit", "left")
            .withColumns(
                {
                    "source": col("source.name"),
                    "copies": col("copies") + coalesce("extra", lit(0)),
                }
            )
            .drop("extra", "words", "source_units")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` per row, given ``source, weight`` in ``weights``.

    Sizes are in words. Each source meets its ``target`` within half a document, and no row gets more than
    ``max_epochs`` copies. The result depends only on the data and config, not on row order or partitioning.

    Null text counts as zero words; null ids and sources are valid keys. Sources without a positive weight get no
    copies. Duplicate rows (same id, source and text) are all returned, with their copies split evenly. Other columns
    are ignored, and empty input returns an empty result.
    """
    row_plan = _replicate_rows(
        _build_plan(docs, weights, config, doc_id, source, text), "rows"
    )
    return row_plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "(copies + copy) div rows as copies",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each document according to :func:`plan_mix`, leaving all columns, including the id, unchanged.

    Rows with the same id, source and text are deduplicated to one arbitrary row before replication.
    """
    plan = _build_plan(docs, weights, config, doc_id, source, text).select(
        "unit", "copies"
    )
    units = docs.select(
        _document_hash(doc_id, source, text).alias("unit"), struct("*").alias("row")
    ).dropDuplicates(["unit"])
    return _replicate_rows(units.join(plan, "unit"), "copies").select("row.*")
