"""Entry points that run each board query on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plymill.board import marks, repair, reports
from plymill.sources.tables import read_archive, read_table


def replay_legality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's first illegal move and last legal position."""
    return reports.replay_legality(read_archive(spark, data_dir))


def check_marks_on_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plies whose check or mate mark is incorrect, or correct but dropped by the staging model."""
    return marks.check_mark_findings(read_archive(spark, data_dir))


def captured_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the captured pieces, which the notation omits, and the material won."""
    return reports.captured_pieces(
        read_archive(spark, data_dir), read_table(spark, data_dir, "piece_costs")
    )


def win_with_less_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report games won with less material on the board."""
    return reports.win_with_less_material(
        read_archive(spark, data_dir), read_table(spark, data_dir, "piece_costs")
    )


def position_explorer(
    spark: SparkSession, data_dir: str, min_games: int = reports.MIN_GAMES
) -> DataFrame:
    """Aggregate results by board position, combining games that reach it through different move orders."""
    return reports.position_explorer(read_archive(spark, data_dir), min_games)


def repair_damaged_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with nonstandard notation or illegal moves, each with its most likely repair."""
    return repair.repair_damaged_games(read_archive(spark, data_dir))
