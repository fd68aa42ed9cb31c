import hashlib
import os
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from celltrail.llm.kernels.bwt import END_MARKER, sort_suffixes
from celltrail.llm.parcels import per_bucket
from celltrail.llm.queries import read_table, suffix_dedup
from celltrail.llm.suffix_dedup import (
    PartitionConfig,
    remove_repeated_passages,
    with_repeated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    clashing_columns_preserved,
    generate_prose,
    deterministic_settings,
    table,
    with_clashing_columns,
)

SHORT_STRINGS = st.lists(st.sampled_from(b"\0ab\xfe"), max_size=9).map(bytes)
LAYOUTS = [
    PartitionConfig(),
    PartitionConfig(bucket_bytes=30_000, crowd=10),
    PartitionConfig(crowd=40),
]


def brute_force_spans(
    docs: list[tuple], window_size: int
) -> list[list[tuple[int, int]]]:
    rows = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_id_by_window = {}
    for doc_id, content in sorted(rows):
        for start in range(len(content) - window_size + 1):
            min_id_by_window.setdefault(content[start : start + window_size], doc_id)
    spans = []
    for doc_id, content in rows:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if min_id_by_window[content[start : start + window_size]] < doc_id:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans.append([run.span() for run in re.finditer(b"x+", duplicate_mask)])
    return spans


def generate_overlapping_documents() -> list[tuple]:
    rng = random.Random(1)
    source = generate_prose(rng, 400)
    boilerplate = generate_prose(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "a" * 3_000,
        "ab" * 40,
        "ba" * 40,
        "\0" * 60,
        "\0" * 70,
    ]
    texts += [source[:30], source[30:60], source[:60]]
    for period in (3, 26, 49, 50, 51, 90):
        pattern = generate_prose(rng, 40).encode("ascii", "ignore").decode()[:period]
        texts += [
            (pattern * 60)[start : start + size]
            for start, size in ((1, 50), (2, 53), (0, 170), (5, 900))
        ]
    for _ in range(150):
        starts = [rng.randrange(len(source)) for _ in range(2)]
        parts = [source[start : start + rng.randint(40, 90)] for start in starts]
        texts.append(
            generate_prose(rng, rng.randint(0, 3)).join(
                [*parts, boilerplate * (rng.random() < 0.6), "."]
            )
        )
    ids = rng.sample(range(-50, 200), len(texts))
    same_id_text = generate_prose(rng, 40)
    null_id_text = generate_prose(rng, 40)
    tied_id_docs = [
        (300, same_id_text),
        (300, same_id_text),
        (300, same_id_text + same_id_text),
        (None, same_id_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    duplicates = [(doc_id, texts[-1]) for doc_id in range(1_000, 1_150)]
    return [
        *zip(ids, texts),
        *tied_id_docs,
        *duplicates,
        (2**62, generate_prose(rng, 30_000) + boilerplate),
    ]


@settings(deterministic_settings, max_examples=60)
@given(st.lists(SHORT_STRINGS, min_size=1, max_size=8), st.integers(1, 40))
def test_column_wise_suffix_sort_matches_naive_sort(
    tmp_path_factory, strings, block_entries
):
    temp_dir = tmp_path_factory.mktemp("passes")
    strings = sorted(strings, key=len, reverse=True)
    symbols = np.array(
        [list(string.ljust(9, bytes([END_MARKER]))) for string in strings], np.uint8
    )
    entries = np.concatenate(
        list(
            sort_suffixes(
                symbols, LocalFileSystem(), f"{temp_dir}/pass-", block_entries
            )
        )
    )
    suffixes = sorted(
        (string[offset:], row, offset)
        for row, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    assert entries.tolist() == [
        (
            row * 10 + offset,
            strings[row][offset - 1] if offset else END_MARKER,
            len(commonprefix([suffix, previous[0]])),
        )
        for (suffix, row, offset), previous in zip(suffixes, [(b"",), *suffixes])
    ]
    assert os.listdir(temp_dir) == []


@pytest.mark.parametrize(
    ("size", "layout"),
    [
        *((50, layout) for layout in LAYOUTS),
        (8, PartitionConfig()),
        (67, PartitionConfig()),
    ],
)
def test_spans_match_brute_force_for_any_partition_config(
    spark, tiny_tasks, size, layout
):
    docs = generate_overlapping_documents()
    actual = with_repeated_spans(table(spark, docs), size, layout).collect()
    expected = [
        (*doc, spans) for doc, spans in zip(docs, brute_force_spans(docs, size))
    ]
    assert to_sorted_tuples(
        (*row[:2], list(map(tuple, row[2]))) for row in actual
    ) == to_sorted_tuples(expected)


def test_query_matches_brute_force_on_sample(spark, sample):
    docs = (
        read_table(spark, sample.folder, "documents").select("doc_id", "text").collect()
    )
    expected = []
    for (doc_id, text), spans in zip(docs, brute_force_spans(docs, 50)):
        deduplicated = bytearray(content := (text or "").encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                doc_id,
                len(content),
                len(content) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        suffix_dedup(spark, sample.folder).collect()
    ) == to_sorted_tuples(expected)


def test_passage_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_prose(random.Random(2), 30)
    docs = [
        (1, f"é{passage}é"),
        (2, f"before ũ{passage}è after"),
        (3, None),
        (4, passage),
    ]
    actual = remove_repeated_passages(
        with_clashing_columns(table(spark, docs), "repeated_spans")
    ).collect()
    assert to_sorted_tuples(row[:2] for row in actual) == [
        docs[0],
        (2, "before  after"),
        (3, None),
        (4, ""),
    ]
    assert clashing_columns_preserved(actual) and {
        row.repeated_spans for row in actual
    } == {"mine"}


@pytest.mark.parametrize(
    "docs",
    [[], [(1, None), (2, "short")], [(1, generate_prose(random.Random(3), 100))]],
)
def test_returns_empty_spans_when_no_passages_repeat(spark, docs):
    assert to_sorted_tuples(with_repeated_spans(table(spark, docs)).collect()) == [
        (*doc, []) for doc in docs
    ]


def test_shared_boilerplate_does_not_skew_buckets(spark, monkeypatch):
    rng, max_bucket_fractions = random.Random(4), []
    boilerplate = generate_prose(rng, 40)
    docs = [
        (doc_id, f"{generate_prose(rng, 8)} {boilerplate}") for doc_id in range(3_000)
    ] + [(-1, "la " * 300_000)] * 2

    def record_bucket_skew(df, function, schema):
        sizes = [
            size
            for (size,) in df.groupBy("bucket")
            .agg(F.sum(length("records")))
            .drop("bucket")
            .collect()
        ]
        max_bucket_fractions.append(max(sizes) / sum(sizes))
        return per_bucket(df, function, schema)

    monkeypatch.setattr("celltrail.llm.suffix_dedup.per_bucket", record_bucket_skew)
    actual = (
        with_repeated_spans(
            table(spark, docs), layout=PartitionConfig(bucket_bytes=50_000, crowd=50)
        )
        .drop("text")
        .collect()
    )
    assert [
        list(map(tuple, spans)) for _, spans in sorted(actual)
    ] == brute_force_spans(sorted(docs), 50)
    assert max(max_bucket_fractions) < 0.04
