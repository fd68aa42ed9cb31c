"""Entry points that take ``(spark, data_dir)`` and run each corpus operator on its full input table.

Large outputs, such as texts and token ids, are reported as digests; call the operator directly for the full values. The
URL filter takes its two tables as arguments, since the data directory has no labelled URLs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from celltrail.llm.bpe import BytePairCodec
from celltrail.llm.columns import clean_text
from celltrail.llm.language_model import LanguageModel
from celltrail.llm.mixing import assign_cyclic_weights, plan_mix
from celltrail.llm.neighbours import nearest_neighbours
from celltrail.llm.quality_classifier import QualityClassifier
from celltrail.llm.repetition import evaluate_repetition
from celltrail.llm.simhash import near_duplicate_groups
from celltrail.llm.suffix_dedup import remove_byte_spans, with_repeated_spans
from celltrail.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter
from celltrail.llm.warc import read_warc, resolve_revisits, write_warc
from celltrail.sources.scratch import scratch_path
from celltrail.sources.tables import table_path

FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the ``TOKENIZER`` codec from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairCodec(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    )


def _in_fold(fold: int) -> Column:
    """Test fold membership using the CRC32 of the id as a string. A null id is treated as an empty string."""
    return crc32(clean_text("doc_id")) % FOLDS == fold


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that also occur in a document with a lower id."""
    docs = with_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=50
    )
    text = clean_text("text")
    spans = col("repeated_spans")
    removed_bytes = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return docs.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_byte_spans(text, spans), 256).alias("kept_sha256"),
    )


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model and a unigram baseline, both trained on four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    score_cols = ["base_score", "score", "bits_per_byte"]
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        *score_cols
    )


def compute_round_trips(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode each text, returning the token count, digests of the ids and decoded text, and the ids."""
    return codec.encode(docs.select("doc_id", "text"), and_decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode it again."""
    return compute_round_trips(
        read_table(spark, data_dir, "documents"), load_default_codec(spark)
    ).drop("ids")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to segmented, chunked and deduplicated WARC archives, then read them back."""
    archive_dir = scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    return resolve_revisits(read_warc(spark, archive_dir))


def pivotal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 1.5 times the corpus size, with at most two copies each."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def classify_page_urls(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a model fit on ``url, blocked`` examples."""
    classified = UrlFilter.fit(examples).judge(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0)
    classifier = QualityClassifier.fit(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_repetition(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "covered_chars", "longest_repeat"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
