import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from celltrail.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    pivotal_sample,
    plan_mix,
)
from celltrail.llm.queries import pivotal_mix
from tests.llm.corpus import (
    to_sorted_tuples,
    clashing_columns_preserved,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import executed_plans

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def generate_skewed_documents() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "", "é", "\uffff", "😀", None],
        [40, 9, 3, 1, 20, 5, 2, 8],
        k=900,
    )
    docs = [
        (doc_id, source, "word\t" * rng.randint(0, 60))
        for doc_id, source in enumerate(sources)
    ]
    return docs + [
        (None, "hot", "no id"),
        (1_000, "silent", None),
        *[(1_001, "hot", "a row sent many times")] * 300,
    ]


def reference_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    budget, targets = 1.5 * sum(source_sizes.values()), {}
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def test_query_meets_source_targets_within_half_max_document_size(spark, folder_with):
    docs = generate_skewed_documents()
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, source, text in docs:
        source_sizes[source] += len(split_words(text))
    rows = pivotal_mix(
        spark,
        folder_with(
            documents=with_clashing_columns(table(spark, docs, DOCUMENT_SCHEMA))
        ),
    ).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        (doc[0], len(split_words(doc[2]))) for doc in docs
    )
    for row in rows:
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_pivotal_sample_preserves_inclusion_probabilities(spark):
    categories = {"small": (5, 0.2), "likely": (20, 0.9), "large": (80, 0.5)}
    rows = [
        (f"{category} {i}".encode(), i % 3, size, size * probability, 3_000)
        for category, (size, probability) in categories.items()
        for i in range(3_000)
    ]
    units_df = table(
        spark,
        rows,
        "unit binary, source int, size long, words double, source_units long",
    )
    sampled_counts = Counter(
        unit.split()[0].decode()
        for (unit,) in pivotal_sample(units_df, fan_in=8).collect()
    )
    assert {
        category: sampled_counts[category] / 3_000 for category in categories
    } == pytest.approx(
        {category: probability for category, (_, probability) in categories.items()},
        abs=0.03,
    )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark, monkeypatch):
    docs_df = table(spark, generate_skewed_documents(), DOCUMENT_SCHEMA)
    config = MixConfig(fan_in=8)
    weights_df = assign_cyclic_weights(docs_df, [3, 1, 2])
    planned_df = (
        plan_mix(docs_df, weights_df, config)
        .groupBy("doc_id")
        .agg(F.sum("copies").alias("n"))
        .where("n > 0")
    )
    reordered_df = with_clashing_columns(
        table(spark, generate_skewed_documents()[::-1], DOCUMENT_SCHEMA).repartition(7)
    )
    monkeypatch.setattr("celltrail.llm.mixing.BROADCAST_SOURCES", 2)
    mixed_rows = mix_documents(reordered_df, weights_df, config).collect()
    assert Counter(row.doc_id for row in mixed_rows) == dict(
        planned_df.collect()
    ) and clashing_columns_preserved(mixed_rows)


def test_query_runs_entirely_in_jvm_without_cross_joins(spark, sample):
    with executed_plans(spark) as plans:
        pivotal_mix(spark, sample.folder).collect()
    assert len(plans) > 5 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs_df = table(
        spark,
        [(1, "a", "x y"), (2, "b", "x y"), (3, "c", "x y"), (4, "d", "x y")],
        DOCUMENT_SCHEMA,
    )
    weights_df = table(
        spark,
        [("a", 1.0), ("b", None), ("c", -1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    assert dict(plan_mix(docs_df, weights_df).select("doc_id", "copies").collect()) == {
        1: 2,
        2: 0,
        3: 0,
        4: 0,
    }


def test_empty_table(spark, folder_with):
    assert (
        pivotal_mix(
            spark, folder_with(documents=table(spark, [], DOCUMENT_SCHEMA))
        ).collect()
        == []
    )
