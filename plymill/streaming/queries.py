"""Entry points that run the streaming jobs over a directory of input tables.

Each call processes the files that have arrived since the last call with the same ``output_dir``, and
returns the stored result. Without ``output_dir``, it processes all files in a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plymill.ingest.rules import DEFAULT_RULES
from plymill.schemas import TABLES
from plymill.sources.scratch import output_folder
from plymill.sources.tables import read_games, read_table, table_folder
from plymill.streaming import fixes, moves, raw_games
from plymill.streaming.job import read_parquet_stream


def stream_etl_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform incoming raw games into classified moves."""
    folder = output_folder(spark, output_dir) / "etl_moves"
    return raw_games.etl_moves(
        _read_table_stream(spark, data_dir, "raw_games"), folder
    ).catch_up()


def stream_common_openings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_games: int | None = None,
) -> DataFrame:
    """Return the games emitted so far because their opening has reached ``min_games``.

    A one-off run defaults to the batch load's threshold for the current row count. A resumable job with
    an ``output_dir`` cannot know the final count, so it requires the same ``min_games`` on every call.
    """
    if min_games is None:
        if output_dir:
            raise ValueError("A job with an output_dir needs min_games")
        min_games = DEFAULT_RULES.min_opening_games(
            read_table(spark, data_dir, "raw_games").count()
        )
    folder = output_folder(spark, output_dir) / "common_openings"
    return raw_games.common_openings(
        _read_table_stream(spark, data_dir, "raw_games"), folder, min_games
    ).catch_up()


def stream_dedup_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw records, no matter how often or how late they are redelivered."""
    folder = output_folder(spark, output_dir) / "dedup_games"
    return raw_games.dedup_games(
        _read_table_stream(spark, data_dir, "raw_games"), folder
    ).catch_up()


def stream_hourly_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count games and results per hour, including late-arriving games."""
    folder = output_folder(spark, output_dir) / "hourly_results"
    return raw_games.hourly_results(
        _read_table_stream(spark, data_dir, "raw_games"), folder
    ).catch_up()


def stream_piece_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update piece usage per event class as moves are loaded."""
    folder = output_folder(spark, output_dir) / "piece_usage"
    moves_stream = _read_table_stream(spark, data_dir, "loaded_moves")
    return moves.piece_usage(
        moves_stream, read_games(spark, data_dir), folder
    ).catch_up()


def stream_limit_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each rule limit that a game exceeds as its moves are loaded."""
    folder = output_folder(spark, output_dir) / "limit_alerts"
    return moves.limit_alerts(
        _read_table_stream(spark, data_dir, "loaded_moves"), folder
    ).catch_up()


def stream_mirror_castling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect castlings on consecutive plies, even when the plies arrive out of order."""
    folder = output_folder(spark, output_dir) / "mirror_castling"
    return moves.mirror_castling(
        _read_table_stream(spark, data_dir, "loaded_moves"), folder
    ).catch_up()


def stream_winning_last_move(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the winners' last moves from separate streams of games and moves."""
    folder = output_folder(spark, output_dir) / "winning_last_move"
    games = _read_table_stream(spark, data_dir, "loaded_games")
    plies = _read_table_stream(spark, data_dir, "loaded_moves")
    return moves.winning_last_move(games, plies, folder).catch_up()


def stream_fixed_opening_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update results per opening from corrections and withdrawals that may arrive out of order."""
    folder = output_folder(spark, output_dir) / "fixed_opening_results"
    fixes_stream = _read_table_stream(spark, data_dir, "game_fixes")
    return fixes.fixed_opening_results(
        fixes_stream, read_games(spark, data_dir), folder
    ).catch_up()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(table_folder(spark, data_dir, name), TABLES[name])
