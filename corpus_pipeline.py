"""Corpus pipeline: toxicity filtering, near-duplicate removal, substring dedup, decontamination and tokenization.

Each stage takes the SparkSession, the previous stage's output and the data directory. Every stage except
tokenization preserves the input columns, including any extra ones.

Edge cases: null and empty texts pass every filter and produce no tokens. From the second stage on,
``doc_id`` is the primary key: rows with a null id are dropped, and duplicate ids keep the lexicographically
greatest text. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plymill.llm import bpe, decontamination, inputs, jaccard, sentence_dedup, toxicity
from plymill.llm.documents import unused_column_name
from plymill.sources.scratch import materialize, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, inputs.train_toxicity_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence. Drop documents that become empty as a result."""
    spans_column = unused_column_name(docs, "removed_spans")
    deduplicated = sentence_dedup.remove_repeated_spans(
        docs, spans_column=spans_column, drop_emptied=True
    )
    if "n_chars" in docs.columns:
        deduplicated = deduplicated.withColumn(
            "n_chars",
            F.when(F.size(spans_column) > 0, F.length("text")).otherwise(
                F.col("n_chars")
            ),
        )
    return deduplicated.drop(spans_column)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, inputs.read_input(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and record the SHA-256 digest of the decoded text."""
    encoded = bpe.tokenize(docs, inputs.read_tokenizer())
    return encoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = inputs.read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
