import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from celltrail.llm.kernels.context_mixing import Contexts, Counters, Mixer
from celltrail.llm.language_model import LanguageModel
from celltrail.llm.queries import context_mixing_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_clashing_columns,
)

CONTEXTS = Contexts(orders=(0, 1, 2, 4))
TRAINING_TEXTS = [
    generate_prose(random.Random(seed), 200) for seed in range(150)
] + EDGE_CASE_TEXTS * 2


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_score(text: str | None, counts: Counter) -> tuple:
    doc_tokens = tokens(text)
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / denominator) for token in doc_tokens)
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        pytest.approx(score, rel=1e-11),
    )


def events(text: str | None) -> list[bytes]:
    stream = b"\n" * CONTEXTS.history + b" ".join(tokens(text)[:-1]) + b"\n"
    return [
        stream[start : start + CONTEXTS.history + 1]
        for start in range(len(stream) - CONTEXTS.history)
    ]


def encode_windows(windows: list[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(window, "little") for window in windows])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        with_clashing_columns(table(spark, enumerate(TRAINING_TEXTS))), CONTEXTS
    )


@pytest.fixture(scope="module")
def counters(model) -> list[Counters]:
    """Return the model's complete, unsharded counters for each context order."""
    encoded_events, counts = (
        column.to_numpy() for column in model.events.toArrow().columns
    )
    return [
        Counters.of(order, CONTEXTS.history, encoded_events, counts)
        for order in CONTEXTS.orders
    ]


def test_counters_match_reference_bit_counts(model, counters):
    def get_bit_transitions(event: bytes, order: int) -> list[tuple]:
        bits = f"{event[-1]:08b}"
        return [
            ((event[-1 - order : -1], bits[:depth]), bit)
            for depth, bit in enumerate(bits)
        ]

    train_counts = Counter(event for text in TRAINING_TEXTS for event in events(text))
    query_events = [
        *train_counts,
        *events(generate_prose(random.Random(-3_000), 300)),
        *events("XQZ? 0189"),
    ]
    for order_counters in counters + model.short.value:
        counts = Counter()
        for event, count in train_counts.items():
            counts.update(
                dict.fromkeys(get_bit_transitions(event, order_counters.order), count)
            )
        expected = [
            [
                counts[node, bit]
                for event in query_events
                for node, _ in get_bit_transitions(event, order_counters.order)
            ]
            for bit in "01"
        ]
        assert np.array_equal(
            order_counters.seen(encode_windows(query_events)), expected
        )


def test_unseen_contexts_have_no_collisions_in_large_model(spark):
    # Random training texts produce many distinct contexts, none sharing a letter with the scored text.
    rng = random.Random(4)
    train_texts = ["".join(rng.choices("abcdefghijklm", k=10_000)) for _ in range(30)]
    model = LanguageModel.fit(
        table(spark, enumerate(train_texts)), Contexts(orders=(5,))
    )
    untrained_mixer_model = replace(model, mixer=Mixer(model.mixer.contexts))
    unseen_text = "z" + "".join(rng.choices("nopqrstuvwxyz", k=5_000))
    scores = dict(
        untrained_mixer_model.score(table(spark, enumerate(["z", unseen_text])))
        .select("doc_id", "score")
        .collect()
    )
    assert (scores[0] - scores[1]) / math.log10(2) == pytest.approx(8 * 5_000)


@pytest.mark.parametrize("context", [b"\n\n\n\n", b" tio", b"XQZ?"])
def test_next_byte_probabilities_sum_to_one(model, counters, context):
    costs = model.mixer.cost(
        counters, encode_windows([context + bytes([byte]) for byte in range(256)])
    )
    assert np.exp2(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_training_reduces_loss_on_unseen_text(model, counters):
    unseen_events = encode_windows(events(generate_prose(random.Random(-1_000), 3_000)))
    trained_loss, untrained_loss = (
        mixer.cost(counters, unseen_events).mean()
        for mixer in (model.mixer, Mixer(CONTEXTS))
    )
    assert trained_loss < 0.98 * untrained_loss and trained_loss < 2.5


@pytest.mark.parametrize(
    "frequent_words, frequent_events", [(0, 0), (20, 500), (100_000, 1_000_000)]
)
def test_scores_match_reference_for_any_broadcast_limit(
    spark, model, counters, frequent_words, frequent_events
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                TRAINING_TEXTS[0],
                generate_prose(random.Random(-2_000), 30_000),
                "x" * 50_000,
            ]
        )
    )
    texts[None] = "th"
    docs_df = with_clashing_columns(table(spark, [*texts.items()] * 2), "score")
    rows = model.score(
        docs_df, frequent_words, frequent_events=frequent_events
    ).collect()
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == reference_score(
            texts[row.doc_id], counts
        )
        costs = model.mixer.cost(counters, encode_windows(events(texts[row.doc_id])))
        assert (row.score, row.bits_per_byte) == pytest.approx(
            (-costs.sum() * math.log10(2), costs.mean())
        )


def test_query_fits_only_on_training_folds_and_generalises(spark, sample):
    texts = dict(
        read_table(spark, sample.folder, "documents").select("doc_id", "text").collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens(texts[doc_id])
    )
    rows = context_mixing_scores(spark, sample.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference_score(
            texts[row.doc_id], counts
        )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.5


def test_empty_tables(spark):
    empty_model = LanguageModel.fit(table(spark, []), CONTEXTS)
    (row,) = empty_model.score(table(spark, [(1, "any text")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.bits_per_byte) == (
        3,
        0,
        0,
        pytest.approx(8),
    )
    assert empty_model.score(table(spark, [])).collect() == []
