"""Queries for inspecting how the load processes the raw games in a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plymill.functions import notation
from plymill.ingest import filters, reshape
from plymill.ingest.rules import (
    BOUNDED_RUN_ROWS,
    DASHBOARD_ROW_LIMIT,
    DEFAULT_RULES,
    LoadRules,
)
from plymill.operators.numbering import number_rows
from plymill.schemas import REQUIRED_COLUMNS
from plymill.sources.tables import read_archive, read_raw_games, repartition_small_input
from plymill.sources.warehouse import Warehouse


def rejected_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine the full records of rejected games and return a summary of each with its rejection reason."""
    rejected_df = filters.with_rejection_reason(
        read_raw_games(spark, data_dir), rules
    ).filter(~filters.passes_filters())
    quarantined_df = Warehouse.open(spark, output_dir).quarantine(
        "raw_games", rejected_df
    )
    return quarantined_df.select(
        "src_row", "reason", "opening", F.length("an").alias("an_length")
    )


def first_n_rows(
    spark: SparkSession, data_dir: str, rows: int = BOUNDED_RUN_ROWS
) -> DataFrame:
    """Return the first raw games in source order, for a bounded run or a preview."""
    numbered_df = number_rows(
        read_raw_games(spark, data_dir), ["src_row"], "row_no", first=rows
    )
    return numbered_df.select("src_row", "row_no", *REQUIRED_COLUMNS)


def parse_notation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every token of every raw game into its piece, capture, promotion and check marks."""
    tokens = reshape.explode_moves(
        reshape.clean_movetext(read_archive(spark, data_dir)), "src_row"
    )
    return tokens.drop("player").withColumns(notation.parts(F.col("move")))
