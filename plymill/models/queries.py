"""Queries that publish and read models built on the warehouse tables in an input directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plymill.functions import notation, results
from plymill.models import plies
from plymill.models.definitions import read_model
from plymill.models.publish import (
    PIECE_COSTS_TABLE,
    SOURCE_TABLES,
    attach_sources,
    list_published_objects,
    publish_models,
    publish_piece_costs,
)
from plymill.schemas import DRAW
from plymill.sources.tables import read_games, read_moves, read_table
from plymill.sources.warehouse import (
    GAMES_TABLE,
    MARTS,
    MOVES_TABLE,
    SEEDS,
    STAGING,
    Warehouse,
)


def build_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_tables: Collection[str] = (),
) -> DataFrame:
    """Publish the source tables, piece values and all five models, and list them with their row counts."""
    warehouse = Warehouse.open(spark, output_dir)
    attach_sources(warehouse, data_dir)
    publish_piece_costs(warehouse, read_table(spark, data_dir, "piece_costs"))
    publish_models(warehouse, as_tables=as_tables)
    return list_published_objects(warehouse)


def seed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the piece values, in centipawns, from a CSV file into a typed table in the seeds layer."""
    warehouse = Warehouse.open(spark, output_dir)
    publish_piece_costs(warehouse, read_table(spark, data_dir, PIECE_COSTS_TABLE))
    return warehouse.read(SEEDS, PIECE_COSTS_TABLE)


def staged_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a fixed set of game columns, without cleaning, so data quality tests can detect every issue."""
    return _read_through_view(
        spark, data_dir, output_dir, "staged_games", [GAMES_TABLE]
    )


def staged_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the moves with check and checkmate markers stripped from king moves."""
    return _read_through_view(
        spark, data_dir, output_dir, "staged_moves", [MOVES_TABLE]
    )


def winning_last_move(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the last move and its piece for games where the winner moved last."""
    return _read_through_view(
        spark, data_dir, output_dir, "winning_last_move", SOURCE_TABLES
    )


def mirror_castling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return castling moves immediately followed by another castling move, kingside or queenside, in either order."""
    return _read_through_view(
        spark, data_dir, output_dir, "mirror_castling", [MOVES_TABLE]
    )


def win_with_fewer_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return games won by the side with fewer captures. ``game_length`` is the ply of the last capture."""
    return _read_through_view(
        spark, data_dir, output_dir, "win_with_fewer_captures", SOURCE_TABLES
    )


def publish_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "winning_last_move",
) -> DataFrame:
    """Materialize one model as a table, for dashboards that read it more often than the marts change."""
    warehouse = Warehouse.open(spark, output_dir)
    attach_sources(warehouse, data_dir)
    publish_models(warehouse, [name], as_tables=[name])
    return warehouse.read(STAGING, name)


def table_scan(
    spark: SparkSession, data_dir: str, name: str = MOVES_TABLE
) -> DataFrame:
    """Read a source table by its catalog name in the marts layer."""
    warehouse = Warehouse.open(spark, None)
    attach_sources(warehouse, data_dir, [name])
    return warehouse.read(MARTS, name)


def next_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each staged move with the next move in its game."""
    return read_model(spark, data_dir, "next_move")


def captures_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each side's captures per game, excluding draws."""
    return read_model(spark, data_dir, "captures_by_side")


def game_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest ply of each game that has moves."""
    return plies.game_lengths(read_moves(spark, data_dir))


def join_game_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to its length, dropping games with no moves."""
    return plies.deduplicate_games(read_games(spark, data_dir)).join(
        game_length(spark, data_dir), "game_id"
    )


def filter_winner_moved_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games where the winner played the last ply."""
    last_mover = notation.player(F.col("game_length"))
    return join_game_length(spark, data_dir).filter(
        F.col("result") == results.win_for(last_mover)
    )


def lookup_move_at_ply(
    spark: SparkSession, data_dir: str, ply: int | None = None
) -> DataFrame:
    """Return each game's staged move and piece at ``ply``, defaulting to its last ply."""
    return plies.move_at_ply(read_model(spark, data_dir, "staged_moves"), ply)


def join_games_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged move to its game."""
    return plies.moves_with_games(
        read_model(spark, data_dir, "staged_moves"), read_games(spark, data_dir)
    )


def filter_decisive_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capturing moves from games with a result other than a draw."""
    captures = read_model(spark, data_dir, "staged_moves").filter("capture")
    return plies.moves_with_games(
        captures, read_games(spark, data_dir).filter(F.col("result") != DRAW)
    )


def _read_through_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    sources: Collection[str],
) -> DataFrame:
    warehouse = Warehouse.open(spark, output_dir)
    attach_sources(warehouse, data_dir, sources)
    publish_models(warehouse, [name])
    return warehouse.read(STAGING, name)
