import random
from collections.abc import Iterable

import pytest
import xxhash

from celltrail.llm.components import connected_components
from celltrail.llm.queries import read_table, simhash_groups
from celltrail.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    clashing_columns_preserved,
    generate_prose,
    table,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(
    fingerprints: Iterable[int], max_distance: int
) -> set[frozenset]:
    groups = set()
    for fingerprint in set(fingerprints):
        matching_groups = {
            group
            for group in groups
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= max_distance
                for member in group
            )
        }
        groups = groups - matching_groups | {
            frozenset([fingerprint]).union(*matching_groups)
        }
    return groups


def group_by_label(labelled_nodes: list) -> set[frozenset]:
    return {
        frozenset(node for node, node_label in labelled_nodes if node_label == label)
        for _, label in labelled_nodes
    }


@pytest.mark.parametrize(
    ("distance", "task_size"), [(3, 100_000), (3, 25), (0, 100_000), (4, 100_000)]
)
def test_trie_join_components_match_brute_force(spark, distance, task_size):
    rng = random.Random(distance)
    values = (
        [rng.getrandbits(64) for _ in range(60)]
        + [rng.getrandbits(52) for _ in range(30)]
        + [0, 2**64 - 1]
    )
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    signed_values = [value - (value >> 63 << 64) for value in values]
    actual = fingerprint_components(
        table(spark, zip(signed_values), "fingerprint long"), distance, task_size
    ).collect()
    assert group_by_label(actual) == {
        group for group in brute_force_groups(signed_values, distance) if len(group) > 1
    }


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(1_000, node) for node in range(1_001, 1_100)]
        + [(-1, -1)]
    )
    actual = connected_components(table(spark, edges, "a long, b long")).collect()
    assert group_by_label(actual) == {
        frozenset(range(201)),
        frozenset(range(1_000, 1_100)),
        frozenset([-1]),
    }


def test_query_matches_brute_force(spark, sample, folder_with):
    long_text = generate_prose(random.Random(1), 70_000)
    docs = [
        tuple(row)
        for row in read_table(spark, sample.folder, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    docs += [
        *enumerate(
            [*EDGE_CASE_TEXTS, "two words", long_text, long_text + " more"], 5_000
        ),
        *[(7, "a copy")] * 3,
    ]
    docs += [(None, "a copy"), (None, "alone without an id")]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    expected = []
    for group in brute_force_groups(
        (fingerprint for _, fingerprint in doc_fingerprints), 3
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    result_df = simhash_groups(
        spark,
        folder_with(documents=with_clashing_columns(table(spark, docs), "fingerprint")),
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark, tiny_tasks):
    rng = random.Random(2)
    frequent_text, unique_text, null_id_text = (
        generate_prose(rng, 3_000) for _ in range(3)
    )
    docs = [(doc_id, frequent_text) for doc_id in range(10, 400)] + [
        (5, frequent_text.upper().lower() + " tail")
    ] * 2
    docs += [
        (5, unique_text),
        (None, frequent_text),
        (None, null_id_text),
        (None, null_id_text),
        (8, None),
        (9, ""),
    ]
    actual = drop_near_duplicates(with_clashing_columns(table(spark, docs))).collect()
    expected = [
        (5, frequent_text + " tail"),
        (5, unique_text),
        (None, null_id_text),
        (8, None),
    ]
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(
        expected
    ) and clashing_columns_preserved(actual)


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
