"""Read the inputs for the text jobs: a directory of Parquet tables and a vocabulary file."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plymill.llm.bpe import BytePairTokenizer
from plymill.llm.lexicon import Lexicon
from plymill.llm.toxicity import learn_lexicon
from plymill.sources.tables import repartition_small_input, table_folder

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_folder(spark, data_dir, table_name).path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few files to use all cores."""
    return repartition_small_input(read_input(spark, data_dir, "documents"), "doc_id")


def read_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return BytePairTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def is_quality_holdout() -> Column:
    """Return a predicate for the third of documents whose quality labels are held out for evaluation."""
    return _in_fold(1, 3)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the quarter of documents whose toxicity labels are held out from training."""
    return _in_fold(2, 4)


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the documents and non-holdout labels in ``data_dir``."""
    labels = read_input(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return learn_lexicon(read_documents(spark, data_dir), labels)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
