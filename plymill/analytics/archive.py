"""Helpers to parse and repartition the raw archive for analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.functions import movetext
from plymill.functions.common import with_pushdown_barrier
from plymill.operators.sizing import task_count

# Includes the separator and move-number overhead. Used only for task sizing; overestimates by at most 3x.
_BYTES_PER_PLY = 6


def with_plies(raw: DataFrame, at_least: int = 0) -> DataFrame:
    """Parse movetext into a ``plies`` array column and drop games with fewer than ``at_least`` plies."""
    games = raw.withColumn("plies", with_pushdown_barrier(movetext.plies(F.col("an"))))
    return games.filter(F.size("plies") >= at_least) if at_least else games


def repartition_games(raw: DataFrame) -> tuple[DataFrame, int]:
    """Hash-partition games so that each partition fits in memory when exploded to one row per ply.

    Returns:
        The games, partitioned by a new partition id column ``share``, and the number of partitions.
    """
    text_bytes = raw.agg(F.sum(F.octet_length("an"))).first()[0] or 0
    num_partitions = task_count(raw.sparkSession, text_bytes // _BYTES_PER_PLY)
    return (
        raw.withColumn(
            "share", F.pmod(F.hash("src_row"), F.lit(num_partitions))
        ).repartitionById(num_partitions, "share"),
        num_partitions,
    )
