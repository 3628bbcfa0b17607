"""Queries that run each load step in isolation over all raw games, for debugging unexpected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from plymill.ingest import filters, reshape
from plymill.ingest.batch import Batch
from plymill.schemas import REQUIRED_COLUMNS
from plymill.sources.tables import read_archive, read_raw_games


def filter_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that are neither unfinished nor void."""
    return _filter_games(read_raw_games(spark, data_dir), filters.is_finished())


def filter_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose movetext passes the minimum length filter."""
    return _filter_games(read_raw_games(spark, data_dir), filters.is_long_enough())


def filter_unannotated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that have movetext without engine evaluations."""
    return _filter_games(read_raw_games(spark, data_dir), filters.is_unannotated())


def filter_common_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that pass the first three filters and whose opening is not rare within that subset."""
    return _filter_games(
        filters.with_rejection_reason(read_raw_games(spark, data_dir)),
        filters.passed("common_openings"),
    )


def filter_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose movetext passes the maximum length filter."""
    return _filter_games(read_raw_games(spark, data_dir), filters.is_short_enough())


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the source column names and select the columns required by the load."""
    raw_df = reshape.lowercase_columns(read_raw_games(spark, data_dir))
    return reshape.require_columns(raw_df, ["src_row", *REQUIRED_COLUMNS])


def flag_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each game was played in a tournament."""
    return reshape.parse_headers(read_raw_games(spark, data_dir)).select(
        "src_row", "tournament"
    )


def normalize_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each game's event to its speed class, or null for an unknown spelling."""
    return reshape.parse_headers(read_raw_games(spark, data_dir)).select(
        "src_row", "event"
    )


def cast_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each game's header fields to the games table schema and drop the movetext."""
    return reshape.parse_headers(lowercase_columns(spark, data_dir)).drop("an")


def clean_movetext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip move numbers and the result from each game's movetext."""
    return reshape.clean_movetext(read_archive(spark, data_dir)).select(
        "src_row", "an", "plies"
    )


def assign_game_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each game id to its source row."""
    return Batch.of(read_raw_games(spark, data_dir), with_moves=False).numbered.select(
        "src_row", "game_id"
    )


def assign_move_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each move id to its game and ply."""
    return (
        Batch.of(read_raw_games(spark, data_dir))
        .moves()
        .select("move_id", "game_id", "move_num")
    )


def explode_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each game to one row per token, with its ply number and player."""
    return reshape.explode_moves(
        reshape.clean_movetext(read_archive(spark, data_dir)), "src_row"
    )


def cast_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token rows of accepted games, downcast to the column types of the moves table."""
    numbered_df = Batch.of(read_raw_games(spark, data_dir)).numbered
    return reshape.narrow_moves(reshape.explode_moves(numbered_df, "game_id"))


def drop_movetext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games table before export: accepted games without their movetext."""
    return Batch.of(read_raw_games(spark, data_dir), with_moves=False).games()


def move_castling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the castling code of every token."""
    return _select_move_code(spark, data_dir, "castling")


def move_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the piece code of every token."""
    return _select_move_code(spark, data_dir, "piece_name")


def move_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture flag of every token."""
    return _select_move_code(spark, data_dir, "capture")


def move_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion code of every token."""
    return _select_move_code(spark, data_dir, "pawn_promotion")


def move_check_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check code of every token."""
    return _select_move_code(spark, data_dir, "position")


def _filter_games(games: DataFrame, condition: Column) -> DataFrame:
    return games.filter(condition).select("src_row", *REQUIRED_COLUMNS)


def _select_move_code(spark: SparkSession, data_dir: str, code_col: str) -> DataFrame:
    classified_df = reshape.classify_moves(explode_moves(spark, data_dir))
    return classified_df.select("src_row", "move_num", "move", code_col)
