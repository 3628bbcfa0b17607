"""Helpers for document tables, whose schema must include an integer ``doc_id`` and a ``text`` column.

Other columns may have any name. They are ignored, or passed through by the functions that return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.operators.joins import broadcast_if_small


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results are keyed by document id.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept.
    Only those duplicates are shuffled; if the ids are unique, no text is shuffled.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs_with_id.groupBy("doc_id").count().filter("count > 1")
    if not duplicate_ids.count():
        return docs_with_id
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    return drop_ids(docs_with_id, duplicate_ids).union(
        keep_ids(docs_with_id, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )


def select_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ``doc_id``."""
    return select_texts(deduplicate_documents(docs.select("doc_id", "text")))


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return _join_ids(docs, ids, "left_semi")


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return _join_ids(docs, ids, "left_anti")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_key = unused_column_name(docs, "listed_id")
    id_lookup = broadcast_if_small(
        ids.select(F.col("doc_id").alias(join_key)), ids.count()
    )
    return docs.join(id_lookup, F.col("doc_id") == F.col(join_key), how)
