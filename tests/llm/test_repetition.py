import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from celltrail.llm.kernels.repeats import build_suffix_array
from celltrail.llm.queries import read_table, repetition_rules
from celltrail.llm.repetition import drop_repetitive, evaluate_repetition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    clashing_columns_preserved,
    physical_plan,
    generate_prose,
    deterministic_settings,
    table,
    with_clashing_columns,
    split_words,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def brute_force_repeats(text: str | None) -> tuple[set[int], int, int]:
    normalised = b" ".join(split_words(text)).decode()
    covered_positions, longest_repeat = set(), 0
    for distance in range(1, len(normalised)):
        for is_match, run in groupby(
            range(distance, len(normalised)),
            lambda pos: normalised[pos] == normalised[pos - distance],
        ):
            matched_positions = [
                pos for pos in run if is_match and normalised[pos] != " "
            ]
            if len(matched_positions) >= 20:
                covered_positions.update(
                    matched_positions, (pos - distance for pos in matched_positions)
                )
                longest_repeat = max(longest_repeat, len(matched_positions))
    return (
        {normalised.count(" ", 0, pos) for pos in covered_positions},
        len(covered_positions),
        longest_repeat,
    )


@deterministic_settings
@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, -1]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert list(suffix_array) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert list(lcp) == [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]


def test_counts_and_spans_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["alpha", "Alpha", "überraschung", "#", "of", "of\n", "mississippi\n"]
    texts = (
        EDGE_CASE_TEXTS
        + [" ".join(rng.choices(vocabulary[: 1 + n % 7], k=n)) for n in range(60)] * 2
    )
    fragments = ["abcabcab", "日本語のテキスト", "😀", "c", " ", "\t\n"]
    texts += ["".join(rng.choices(fragments[: 1 + n % 6], k=n)) for n in range(60)]
    rows = evaluate_repetition(table(spark, enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert counts == reference_counts(row.text)
        covered_words = {
            word_index for span in row.repeat_spans for word_index in range(*span)
        }
        assert (
            covered_words,
            row.covered_chars,
            row.longest_repeat,
        ) == brute_force_repeats(row.text)


def test_each_threshold_rejects_repetition_missed_by_base_rules(spark):
    rng = random.Random(2)
    passage = generate_prose(rng, 500)
    texts = {
        "clean": generate_prose(rng, 20_000),
        "short phrases": " ".join(
            f"wonderful bargain offers {generate_prose(rng, 6)}" for _ in range(50)
        ),
        "one long repeat": " ".join([passage, generate_prose(rng, 8_000), passage]),
        "periodic": "again and " * 100_000,
    }
    result_df = evaluate_repetition(
        table(spark, texts.items(), "name string, text string")
    )
    assert {
        row.name: (row.base_failed, row.kept)
        for row in result_df.drop("text").collect()
    } == {
        "clean": (False, True),
        "short phrases": (False, False),
        "one long repeat": (False, False),
        "periodic": (True, False),
    }


def test_detects_subword_and_single_word_repeats(spark):
    # Synthetic spam: a repeated pattern without spaces, and a random token simulating an encoded blob.
    rng = random.Random(4)
    token = "".join(rng.choices("ABCDEFGHIJKLMNOP", k=3_000))
    filler = " ".join(f"w{i}" for i in range(8_000))
    texts = {
        "unspaced": "one two three four five six seven eight nine ten "
        + "abc" * 30_000,
        "recurring word": f"left {token} {filler} {token} right",
        "inside other words": f"x{token}y {filler} é{token}z",
    }
    rows = (
        evaluate_repetition(table(spark, texts.items(), "name string, text string"))
        .drop("text")
        .collect()
    )
    assert {
        row.name: (row.base_failed, row.kept, row.covered_chars, row.longest_repeat)
        for row in rows
    } == {
        "unspaced": (False, False, 90_000, 89_997),
        "recurring word": (False, False, 6_000, 3_000),
        "inside other words": (False, False, 6_000, 3_000),
    }


def test_query_matches_reference_counts_and_keeps_high_quality_documents(spark, sample):
    result_df = repetition_rules(spark, sample.folder)
    assert "Exchange" not in physical_plan(result_df)
    docs = read_table(spark, sample.folder, "documents").collect()
    expected = [(doc.doc_id, *reference_counts(doc.text)) for doc in docs]
    assert to_sorted_tuples(row[:7] for row in result_df.collect()) == to_sorted_tuples(
        expected
    )
    high_quality_df = result_df.join(
        read_table(spark, sample.folder, "labels").filter("quality = 1"), "doc_id"
    )
    assert high_quality_df.filter("not base_failed and not kept").isEmpty()


def test_handles_clashing_columns_duplicate_rows_and_empty_input(spark):
    clean_text = generate_prose(random.Random(3), 40)
    docs_df = with_clashing_columns(
        table(spark, [(None, clean_text), (1, clean_text), (1, clean_text), (2, None)]),
        "KEPT",
        "n_words",
    )
    rows = evaluate_repetition(docs_df).collect()
    assert clashing_columns_preserved(rows) and sorted(row.n_words for row in rows) == [
        0,
        40,
        40,
        40,
    ]
    assert to_sorted_tuples(drop_repetitive(docs_df).collect()) == to_sorted_tuples(
        docs_df.filter("text is not null").collect()
    )
    assert physical_plan(drop_repetitive(docs_df)).count("ArrowEvalPython") == 1
    assert drop_repetitive(docs_df.limit(0)).collect() == []
