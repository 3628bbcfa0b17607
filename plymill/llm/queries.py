"""Queries that run each text operator with its production settings over a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plymill.llm import (
    bpe,
    chat,
    decontamination,
    inputs,
    jaccard,
    licenses,
    quality,
    sentence_dedup,
    toxicity,
)
from plymill.llm.inputs import read_documents, read_input


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return decontamination.summarize_contamination(
        read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on the positive labels outside the holdout set."""
    is_holdout = inputs.is_quality_holdout()
    positive_labels = read_input(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~is_holdout
    )
    return _with_prediction(
        quality.score_quality(read_documents(spark, data_dir), positive_labels),
        is_holdout,
        0.5,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.tokenize(
        read_documents(spark, data_dir),
        inputs.read_tokenizer(tokenizer_dir),
        packed=True,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and report the spans and character count removed."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    removed_chars = F.aggregate(
        "removed_spans",
        F.lit(0),
        lambda total, span: total + span["end"] - span["start"],
    )
    return sentence_dedup.remove_repeated_spans(
        docs, spans_column="removed_spans"
    ).withColumn("removed_chars", removed_chars)


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the role order of every conversation and render it as ChatML."""
    return chat.format_chats(read_input(spark, data_dir, "conversations"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using five-word shingles and a Jaccard similarity of at least 0.75."""
    return jaccard.find_similar_groups(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon trained on the labels outside the holdout set."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), inputs.train_toxicity_lexicon(spark, data_dir)
    )
    return _with_prediction(scored, inputs.is_toxicity_holdout(), toxicity.THRESHOLD)


def _with_prediction(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, *extra_columns
    )
