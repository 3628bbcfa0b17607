"""Detect exact and near-duplicate games in the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plymill.analytics.archive import with_plies
from plymill.functions.common import fingerprint
from plymill.operators.numbering import KeyRanges
from plymill.operators.similar_sequences import similar_pairs
from plymill.sources.scratch import materialize
from plymill.sources.tables import repartition_small_input

NEAR_DUPLICATE_SIMILARITY = 0.8
NEAR_DUPLICATE_MIN_PLIES = 30


def record_fingerprint(raw: DataFrame) -> Column:
    """Return a row fingerprint over all columns except ``src_row``."""
    return fingerprint([name for name in raw.columns if name != "src_row"])


def duplicate_games(raw: DataFrame) -> DataFrame:
    """Return each duplicate of an earlier record, with the first occurrence's row and its own occurrence number.

    Only fingerprints are shuffled. Occurrences are numbered within each ``src_row`` range and then offset
    by the count in preceding ranges, which spreads heavily duplicated records across tasks to avoid skew.
    """
    range_id = KeyRanges.of(raw, ["src_row"]).index()
    fingerprints = materialize(
        repartition_small_input(raw, "src_row").select(
            "src_row", record_fingerprint(raw).alias("record"), range_id.alias("range")
        )
    )
    record_window = Window.partitionBy("record")
    duplicate_offsets = (
        fingerprints.groupBy("record", "range")
        .agg(F.count("*").alias("rows"), F.min("src_row").alias("first"))
        .select(
            "record",
            "range",
            F.min("first").over(record_window).alias("first_src_row"),
            F.sum("rows").over(record_window).alias("copies"),
            (F.sum("rows").over(record_window.orderBy("range")) - F.col("rows")).alias(
                "earlier"
            ),
        )
        .filter(F.col("copies") > 1)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("record", "range").orderBy("src_row")
    )
    numbered = fingerprints.join(duplicate_offsets, ["record", "range"]).withColumn(
        "copy_no", F.col("earlier") + local_row_number
    )
    return numbered.filter(F.col("copy_no") > 1).select(
        "src_row", "first_src_row", "copy_no"
    )


def near_duplicate_games(
    raw: DataFrame,
    min_similarity: float = NEAR_DUPLICATE_SIMILARITY,
    min_plies: int = NEAR_DUPLICATE_MIN_PLIES,
) -> DataFrame:
    """Return all pairs of games with at least ``min_plies`` plies whose ply-by-ply similarity meets the threshold."""
    games = with_plies(raw, at_least=min_plies).select("src_row", "plies")
    return similar_pairs(games, min_similarity, min_plies).toDF(
        "src_row_a", "src_row_b", "similarity"
    )
