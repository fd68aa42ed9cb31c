import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from celltrail.llm.bpe import BytePairCodec
from celltrail.llm.kernels.tokens import Encoder
from celltrail.llm.queries import (
    TOKENIZER,
    bpe_round_trip,
    load_default_codec,
    read_table,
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

FRAGMENTS = [*"a \n\x01'!1Σ\u0301\u0316\u1100\u1161😀", "ab", "the ", "'ll", "ing"]
FRAGMENTS += ["<|endoftext|>", "<|end", "oftext|>"]
RUNS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 30, 65, 301])),
    max_size=12,
)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def encoder(name) -> Encoder:
    return Encoder(tokenizer_file(name).read_text(encoding="utf-8"))


@settings(deterministic_settings, max_examples=400)
@given(RUNS, RUNS)
def test_concatenate_matches_full_text_encoding(encoder, left_runs, right_runs):
    left, right = (
        "".join(fragment * count for fragment, count in runs)
        for runs in (left_runs, right_runs)
    )
    left_ids, right_ids = (
        np.array(encoder.ids(text), np.int32) for text in (left, right)
    )
    assert encoder.concatenate(
        left, left_ids, right, right_ids
    ).tolist() == encoder.ids(left + right)


def test_concatenate_reencodes_small_window_in_text_without_delimiters(
    encoder, monkeypatch
):
    text = "".join(filter(str.isalpha, generate_prose(random.Random(1), 5_000)))
    args = [
        arg
        for chunk in (text[:9_000], text[9_000:])
        for arg in (chunk, np.array(encoder.ids(chunk), np.int32))
    ]
    encode, lengths = encoder.ids, []
    monkeypatch.setattr(
        encoder, "ids", lambda window: lengths.append(len(window)) or encode(window)
    )
    assert encoder.concatenate(*args).tolist() == encode(text) and max(lengths) <= 256


def test_encode_trees_splits_texts_into_leaf_chunks(encoder, monkeypatch):
    text = generate_prose(random.Random(3), 500)
    texts = [text[:800], "", text[:201], text[:100]]
    encode, leaves = encoder.encode, []
    monkeypatch.setattr(
        encoder,
        "encode",
        lambda batch: leaves.extend(batch.to_pylist()) or encode(batch),
    )
    assert encoder.encode_trees(pa.array(texts), 100).to_pylist() == [
        encoder.ids(text) for text in texts
    ]
    assert sorted(map(len, leaves)) == [0, 50, 51] + [100] * 10


def test_shuffles_only_texts_exceeding_branch_size(spark):
    text = generate_prose(random.Random(4), 20_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (9, text),
        (9, text),
        (9, text[::-1]),
        (10, text * 9),
    ]
    input_df = table(spark, docs).withColumn("read_by", spark_partition_id())
    encoded_df = load_default_codec(spark).encode(input_df, and_decode=True)
    rows = encoded_df.withColumn(
        "has_moved", col("read_by") != spark_partition_id()
    ).collect()
    assert [row.doc_id for row in rows if row.has_moved] == [10]
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(docs)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER)))
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)


@pytest.mark.parametrize("branch_chars", [100, 400, 10_000])
def test_chunked_round_trip_matches_reference_tokenizer(spark, name, branch_chars):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 200),
        generate_prose(rng, 100).replace(" ", ""),
        "a" * 1_001,
        " " * 300,
        "é" * 60,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=size)) for size in range(0, 300, 10)]
    docs = [*enumerate(texts), (None, texts[9]), (9, texts[9])]
    codec = BytePairCodec(spark, tokenizer_file(name), 100, branch_chars)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encoded_df = codec.encode(with_clashing_columns(table(spark, docs), "IDS"))
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        docs
    ) and clashing_columns_preserved(rows)
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)


def test_query_matches_reference_tokenizer_on_sample(spark, sample):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER)))
    expected = []
    for doc in read_table(spark, sample.folder, "documents").collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert to_sorted_tuples(
        bpe_round_trip(spark, sample.folder).collect()
    ) == to_sorted_tuples(expected)


def test_handles_null_ids_unknown_ids_and_empty_input(spark):
    codec = load_default_codec(spark)
    df = table(
        spark,
        [(0, None), (1, []), (2, [320, None, -1, 10**6, 320])],
        "number int, ids array<int>",
    )
    assert sorted(df.select("number", codec.decode("ids")).collect()) == [
        (0, ""),
        (1, ""),
        (2, "a</w> a</w>"),
    ]
    assert codec.encode(table(spark, [])).collect() == []
