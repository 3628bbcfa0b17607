"""Helpers for reading the warehouse tables, which have no key constraints and can contain duplicate games and plies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plymill.operators.joins import find_hot_keys, join_lookup
from plymill.operators.sizing import partition_by


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Return one row per game. Rows with the same ``game_id`` are assumed to be identical."""
    return games.dropDuplicates(["game_id"])


def deduplicate_plies(moves: DataFrame) -> DataFrame:
    """Return the earliest loaded row for each game and ply.

    Spark keeps only the first row per ply in each task before the shuffle, so heavily duplicated games
    are reduced map-side. The resulting row count per game is bounded by the smallint range, which
    makes per-game joins, windows and list aggregations safe.
    """
    load_order = F.row_number().over(
        Window.partitionBy("game_id", "move_num").orderBy("move_id")
    )
    return (
        moves.withColumn("_arrival", load_order)
        .filter(F.col("_arrival") == 1)
        .drop("_arrival")
    )


def plies_by_game(moves: DataFrame) -> DataFrame:
    """Return deduplicated plies partitioned by game, so per-game operations avoid a second shuffle.

    Only the few skewed games are deduplicated separately before repartitioning.
    """
    hot_keys = find_hot_keys(moves.groupBy("game_id").count(), ["game_id"])
    deduped_hot_moves = deduplicate_plies(
        _drop_resent_moves(moves.join(hot_keys, "game_id", "left_semi"))
    )
    balanced_moves = moves.join(hot_keys, "game_id", "left_anti").union(
        deduped_hot_moves
    )
    return deduplicate_plies(partition_by(balanced_moves, moves.count(), "game_id"))


def last_plies(moves: DataFrame) -> DataFrame:
    """Return the earliest loaded row for each game's highest ply. Rows are pruned map-side before the shuffle."""
    reverse_rank = F.row_number().over(
        Window.partitionBy("game_id").orderBy(F.desc("move_num"), "move_id")
    )
    return (
        moves.withColumn("_place", reverse_rank)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def game_lengths(moves: DataFrame) -> DataFrame:
    """Return the highest ply of each game that has moves."""
    return moves.groupBy("game_id").agg(F.max("move_num").alias("game_length"))


def ply_counts(moves: DataFrame) -> DataFrame:
    """Count the distinct ``plies`` per game, using 64-bit bitmaps to keep the shuffle small."""
    ply_bitmap = F.bit_or(F.expr("shiftleft(1L, move_num & 63)")).alias("present")
    bitmaps = moves.groupBy("game_id", F.shiftright("move_num", 6)).agg(ply_bitmap)
    return bitmaps.groupBy("game_id").agg(F.sum(F.bit_count("present")).alias("plies"))


def moves_with_games(moves: DataFrame, games: DataFrame) -> DataFrame:
    """Join each move to its game, keeping duplicate moves and dropping moves with no matching game."""
    return join_lookup(
        moves, deduplicate_games(games), ["game_id"], table_rows=games.count()
    )


def move_at_ply(moves: DataFrame, ply: int | None = None) -> DataFrame:
    """Return each game's length with the ``move`` and ``piece_name`` at ``ply`` (null if absent).

    Defaults to the last ply of each game. Each task shuffles only about one row per game.
    """
    if ply is None:
        return last_plies(moves).select(
            "game_id", F.col("move_num").alias("game_length"), "move", "piece_name"
        )
    ply_moves = deduplicate_plies(moves.filter(F.col("move_num") == ply)).select(
        "game_id", "move", "piece_name"
    )
    return game_lengths(moves).join(ply_moves, "game_id", "left")


def _drop_resent_moves(moves: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``move_id``, keeping the lowest. Avoids a window's row buffering."""
    dedup_cols = [name for name in moves.columns if name != "move_id"]
    # Group null IDs separately: they sort first, but ``min`` would ignore them.
    deduped = moves.groupBy(*dedup_cols, F.col("move_id").isNull()).agg(
        F.min("move_id").alias("move_id")
    )
    return deduped.select(*moves.columns)
