"""Near-duplicate detection with SimHash, using a self-join on a binary trie of all fingerprints.

The join traverses pairs of trie nodes top-down, accumulates the Hamming distance between their prefixes, and prunes a
pair once it exceeds the distance limit. Spark expands the upper levels until a pair has few enough fingerprints for one
task, which then traverses the rest locally. For any two fingerprints, one half contains at most half of the differing
bits, so the trie is traversed once starting from each half, with half the limit for the first 32 levels. This prunes
much earlier without missing any edge.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from celltrail.llm.columns import quoted_col, id_sort_key, sliced_udf, clean_text
from celltrail.llm.components import connected_components
from celltrail.llm.kernels.trie import BITS, find_close_leaf_pairs, find_component_roots
from celltrail.llm.tables import checkpoint_table, checkpoint_result
from celltrail.operators.skew import salted_join
from celltrail.sources.scratch import release, temporary_scratch

SEED = 42
HALF_BITS = BITS // 2
STRIDE = 4  # trie levels that Spark expands per iteration
VOTES_PER_BATCH = 65_535
NODE_PAIR_KEY = ["turned", "lower_path", "differences"]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64)[0]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a single shingle, and a
    text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value, shingle_words) for value in texts.to_pylist()],
            pa.int64(),
        )

    return sliced_udf(compute_fingerprints, "long")(text.cast("binary"))


def _swap_halves_if(condition: Column, column_name: str) -> Column:
    swapped = shiftleft(column_name, HALF_BITS).bitwiseOR(
        shiftrightunsigned(column_name, HALF_BITS)
    )
    return when(condition, swapped).otherwise(col(column_name))


def _expand_node_pairs(
    members: DataFrame, depth: int, distance_limits: Sequence[int]
) -> DataFrame:
    """Assign the members of the node pairs at ``depth - STRIDE`` to the descendant pairs within the distance limit."""
    step_masks = [
        mask
        for mask in range(1 << STRIDE)
        if mask.bit_count() <= distance_limits[depth]
    ]
    diff_mask = col("differences").bitwiseOR(
        shiftleft(col("step").cast("long"), BITS - depth)
    )
    prefix = shiftleft(shiftright("bits", BITS - depth), BITS - depth)
    return (
        members.withColumn("step", explode(lit(step_masks)))
        .select("turned", "bits", diff_mask.alias("differences"))
        .filter(bit_count("differences") <= distance_limits[depth])
        .withColumn("lower_path", least(prefix, prefix.bitwiseXOR(col("differences"))))
    )


def _link_node_pair(
    members: pa.Table, depth: int, distance_limits: Sequence[int]
) -> pa.Table:
    """Return a spanning forest of one node pair's edges, which connects the same fingerprints with fewer rows."""
    bits = np.sort(members["bits"].to_numpy().view(np.uint64))
    prefix_distance = (members["differences"][0].as_py() % (1 << BITS)).bit_count()
    prefixes = bits >> np.uint64(BITS - depth)
    split = np.count_nonzero(prefixes == prefixes[0]) if prefix_distance else 0
    edges = ()
    if split < len(bits):
        pairs = find_close_leaf_pairs(
            bits[: split or None], bits[split:], depth, prefix_distance, distance_limits
        )
        edges = ((left, split + right) for left, right in pairs)
    roots = find_component_roots(len(bits), edges)
    non_root_idx = np.flatnonzero(roots != np.arange(len(bits)))
    signed = bits.view(np.int64)
    return pa.table(
        {
            "turned": members["turned"][: len(non_root_idx)],
            "a": signed[non_root_idx],
            "b": signed[roots[non_root_idx]],
        }
    )


def _link_node_pairs(
    members: DataFrame, depth: int, distance_limits: Sequence[int]
) -> DataFrame:
    edges = members.groupBy(*NODE_PAIR_KEY).applyInArrow(
        lambda pair: _link_node_pair(pair, depth, distance_limits),
        "turned boolean, a long, b long",
    )
    return edges.select(
        *(_swap_halves_if(col("turned"), endpoint).alias(endpoint) for endpoint in "ab")
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, task_size: int = 100_000
) -> DataFrame:
    """Return ``node, label`` for each ``fingerprint`` within Hamming distance ``max_distance`` of another.

    Fingerprints are deduplicated first. ``task_size`` limits how many fingerprints a task processes at a time and does
    not affect the connected components.
    """
    if task_size < 2:
        raise ValueError("task_size must be at least 2")
    distance_limits = [
        max_distance // 2 if depth <= HALF_BITS else max_distance
        for depth in range(BITS + 1)
    ]
    leaves = checkpoint_table(fingerprints.select("fingerprint").distinct())
    members = leaves.withColumn("turned", explode(lit([False, True]))).select(
        "turned",
        _swap_halves_if(col("turned"), "fingerprint").alias("bits"),
        lit(0).cast("long").alias("differences"),
    )
    min_depth = math.log2(max(1, 2 * leaves.count() / task_size))
    edge_dfs, checkpoints = [], [leaves]
    for depth in range(STRIDE, BITS + 1, STRIDE):
        members = _expand_node_pairs(members, depth, distance_limits)
        if depth < min_depth:
            continue
        oversized_pairs = checkpoint_table(
            members.groupBy(*NODE_PAIR_KEY).count().filter(col("count") > task_size)
        )
        checkpoints.append(oversized_pairs)
        if oversized_pairs.isEmpty():
            edge_dfs.append(_link_node_pairs(members, depth, distance_limits))
            break
        edge_dfs.append(
            _link_node_pairs(
                members.join(oversized_pairs, NODE_PAIR_KEY, "left_anti"),
                depth,
                distance_limits,
            )
        )
        members = checkpoint_table(
            members.join(oversized_pairs, NODE_PAIR_KEY, "left_semi")
        )
        checkpoints.append(members)
    components = connected_components(reduce(DataFrame.unionByName, edge_dfs))
    release(*checkpoints)
    return components


def _assign_group_labels(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    task_size: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, label`` for every row, with one label per near-duplicate group."""
    fingerprints = checkpoint_table(
        docs.select(
            quoted_col(doc_id).alias("doc_id"),
            xxhash64(quoted_col(text)).alias("text_hash"),
            simhash(clean_text(text), shingle_words).alias("fingerprint"),
        )
    )
    labels = fingerprint_components(
        fingerprints, max_distance, task_size
    ).withColumnRenamed("node", "fingerprint")
    return salted_join(fingerprints, labels, ["fingerprint"], "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    task_size: int = 100_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row: its :func:`simhash` and the smallest ID in its
    connected component. Two fingerprints are connected if they differ in at most ``max_distance`` bits.

    Null text is treated as empty and matched like any other text. Duplicate rows are all returned. A row with a null ID
    can connect other rows but never supplies the component ID, so a group of only such rows has a null ID. Other
    columns are ignored, and empty input produces an empty result.
    """
    with temporary_scratch(docs.sparkSession):
        labeled_df = checkpoint_table(
            _assign_group_labels(
                docs, shingle_words, max_distance, task_size, doc_id, text
            ).drop("text_hash")
        )
        component_ids = checkpoint_table(
            labeled_df.groupBy("label").agg(F.min("doc_id").alias("component_id"))
        )
        return checkpoint_result(
            salted_join(labeled_df, component_ids, ["label"]).select(
                "doc_id", "fingerprint", "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    task_size: int = 100_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with its columns unchanged.

    The row with the smallest ID is kept (nulls last). Ties are broken by text hash, and any remaining ties are broken
    arbitrarily.
    """
    min_key = F.min(struct(id_sort_key("doc_id").alias("id"), "text_hash"))
    with temporary_scratch(docs.sparkSession):
        labeled_df = _assign_group_labels(
            docs, shingle_words, max_distance, task_size, doc_id, text
        )
        retained_keys = checkpoint_result(
            labeled_df.groupBy("label").agg(min_key.alias("first")).select("first.*")
        )
    keyed_df = docs.select(
        id_sort_key(doc_id).alias("id"),
        xxhash64(quoted_col(text)).alias("text_hash"),
        struct("*").alias("row"),
    )
    return (
        keyed_df.dropDuplicates(retained_keys.columns)
        .join(retained_keys, retained_keys.columns)
        .select("row.*")
    )
