"""From raw documents to a tokenised training mix: filter, deduplicate twice, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output. All but the last preserve the
input columns. See the individual operators for how null texts and ids, duplicate rows and empty tables are handled.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from celltrail.llm.mixing import assign_cyclic_weights, mix_documents
from celltrail.llm.queries import (
    SOURCE_WEIGHTS,
    load_default_codec,
    read_table,
    compute_round_trips,
)
from celltrail.llm.repetition import drop_repetitive
from celltrail.llm.simhash import drop_near_duplicates
from celltrail.llm.suffix_dedup import remove_repeated_passages
from celltrail.llm.tables import checkpoint_result
from celltrail.sources.scratch import release, temporary_scratch
from celltrail.sources.storage import require_absent, save_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or too repetitive."""
    return drop_repetitive(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document. Keep every row and update its length."""
    deduped_df = remove_repeated_passages(docs, min_bytes=50)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Upsampled copies keep their id."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode and decode each row, returning ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids``."""
    return compute_round_trips(docs, load_default_codec(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_dedup", simhash_dedup),
    ("suffix_dedup", suffix_dedup),
    ("source_mix", source_mix),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_scratch(spark):
            docs, previous_docs = checkpoint_result(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder to write")
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    ).getOrCreate() as spark:
        require_absent(spark, args.output)
        save_table(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
