import random
import re
from collections import Counter

import corpus_pipeline
from celltrail.llm.tables import checkpoint_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    clashing_columns_preserved,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import executed_plans

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, folder_with):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_prose(rng, 300) for doc_id in range(60)} | {
        60: generate_prose(rng, 8_000),
        None: generate_prose(rng, 99),
    }
    unique_text = generate_prose(rng, 300)
    dirty_texts = {
        100: "buy now " * 100,
        101: clean_texts[1],
        102: clean_texts[60] + " more",
        103: f"{unique_text}|{clean_texts[2][:500]}",
    }
    texts = [
        *(clean_texts | dirty_texts).items(),
        (3, clean_texts[3]),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = input_df = with_clashing_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "kept", "ids"
    )
    data_dir = folder_with(documents=docs_df)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = checkpoint_table(stage(spark, docs_df, data_dir))
        stage_outputs[name] = docs_df.collect()

    assert {row.doc_id for row in stage_outputs["quality_rules"]} == {
        *clean_texts,
        101,
        102,
        103,
    }
    assert to_sorted_tuples(
        row[:1] for row in stage_outputs["simhash_dedup"]
    ) == to_sorted_tuples(zip([*clean_texts, 103]))
    assert {
        row.doc_id: row.text for row in stage_outputs["suffix_dedup"]
    } == clean_texts | {103: f"{unique_text}|"}
    assert all(row.n_chars == len(row.text) for row in stage_outputs["suffix_dedup"])
    words_before_mix, words_after_mix = (
        sum(len(row.text.split()) for row in stage_outputs[name])
        for name in ("suffix_dedup", "source_mix")
    )
    assert abs(
        words_after_mix - 1.5 * words_before_mix
    ) <= 4_300 and clashing_columns_preserved(stage_outputs["source_mix"])
    assert Counter(row.doc_id for row in stage_outputs["bpe_encoding"]) == Counter(
        row.doc_id for row in stage_outputs["source_mix"]
    )
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, data_dir).collect()
    ) == to_sorted_tuples(stage_outputs["bpe_encoding"])


def test_run_avoids_cross_joins_and_cleans_up_intermediate_tables(
    spark, sample, own_scratch
):
    with executed_plans(spark) as plans:
        result_df = corpus_pipeline.run(spark, sample.folder)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", "".join(plans))
    assert result_df.filter("n_tokens = size(ids)").count() == result_df.count() > 0
    assert len(list(own_scratch.iterdir())) == 1


def test_empty_table(spark, folder_with):
    assert (
        corpus_pipeline.run(
            spark, folder_with(documents=table(spark, [], DOCUMENT_SCHEMA))
        ).collect()
        == []
    )
