"""Data skew handling: detects hot keys that are too large for one task, and joins and groups on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from celltrail.settings import Settings
from celltrail.sources.scratch import materialise

SAMPLES_PER_SLICE = 16
SAMPLE_SEED = 1
MAX_HOT_KEYS = 10_000
SALTS_PER_PARTITION = 4
MAX_BROADCAST_IDS = 2_000_000


def sample_for_sizing(df: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per task-sized slice. The sample only affects partitioning."""
    return df.sample(SAMPLES_PER_SLICE / Settings.of(df).slice_rows, SAMPLE_SEED)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with more than about ``slice_rows`` rows and their salt counts (``_lanes``), or None.

    The result is safe to broadcast: it holds at most the ``MAX_HOT_KEYS`` largest keys, and a key beyond that limit
    cannot account for more than a ten-thousandth of the rows.
    """
    spark = df.sparkSession
    max_salts = SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        sample_for_sizing(df.select(*keys))
        .groupBy(*keys)
        .count()
        .filter(col("count") > SAMPLES_PER_SLICE)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            least(ceil(col("count") / SAMPLES_PER_SLICE), lit(max_salts)).alias(
                "_lanes"
            ),
        )
    )
    collected = hot_keys.toArrow()
    return (
        spark.createDataFrame(collected, hot_keys.schema)
        if collected.num_rows
        else None
    )


def deduplicate_and_split_hot_keys(
    df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Deduplicate ``df`` and split it into regular-key rows and materialised hot-key rows (None if no key is hot).

    The regular rows are partitioned by key, so a window or aggregation by key needs no further shuffle. A key with many
    duplicates counts as hot, and its rows are deduplicated within each input partition before the shuffle.
    """
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return df.repartition(key).distinct(), None
    regular_df, hot_df = (
        df.join(broadcast(hot_keys), key, how) for how in ("left_anti", "left_semi")
    )
    return regular_df.repartition(key).distinct(), materialise(hot_df.distinct())


def anti_join_history(batch: DataFrame, history: DataFrame, id_col: str) -> DataFrame:
    """Return the rows of ``batch`` whose id is not in the much larger ``history`` table.

    ``batch`` is a materialised table with unique ids. Up to ``MAX_BROADCAST_IDS`` rows, its ids are broadcast to filter
    the history, so only matching ids are shuffled. Above that, the history's ids are deduplicated and shuffled.
    """
    existing_ids = history.select(id_col)
    if batch.count() <= MAX_BROADCAST_IDS:
        existing_ids = broadcast(
            existing_ids.join(
                broadcast(batch.select(id_col)), id_col, "left_semi"
            ).distinct()
        )
    else:
        existing_ids = existing_ids.distinct()
    return batch.join(existing_ids, id_col, "left_anti").select(*batch.columns)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table of any size with one row per key, salting the hot keys.

    ``how`` is inner, left, left_semi or left_anti. The join keys of ``df`` are scanned an extra time to find the hot
    keys, so ``df`` should be a materialised table rather than the result of an expensive plan.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup, keys, how)
    n_salts = coalesce("_lanes", lit(1))
    # Hashing the partition id spreads even exact duplicates and, unlike a random salt, is stable across task retries.
    salt = when(
        n_salts > 1, pmod(xxhash64(spark_partition_id(), *df.columns), n_salts)
    ).otherwise(0)
    salted = df.join(broadcast(hot_keys), keys, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_lookup = lookup.join(broadcast(hot_keys), keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
