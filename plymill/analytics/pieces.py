"""Piece usage statistics from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plymill.functions import notation, results
from plymill.models.plies import deduplicate_games, deduplicate_plies, plies_by_game
from plymill.schemas import BLACK, PROMOTION_PIECES, WHITE


def piece_usage(moves: DataFrame) -> DataFrame:
    """Count moves and captures by piece and side. Rows are not deduplicated."""
    return moves.groupBy("piece_name", "player").agg(*_usage_aggregates())


def with_piece_cost(
    df: DataFrame, piece_costs: DataFrame, piece_column: str = "piece_name"
) -> DataFrame:
    """Add ``piece_cost`` for the piece in ``piece_column``, or null if the piece is unknown."""
    # Piece ids are unique and only those that fit a tinyint can match, so at most 256 rows are broadcast.
    costs = piece_costs.select(
        F.col("piece_id").try_cast("tinyint").alias(piece_column), "piece_cost"
    ).dropna()
    return df.join(F.broadcast(costs), piece_column, "left").select(
        *df.columns, "piece_cost"
    )


def square_heatmap(moves: DataFrame) -> DataFrame:
    """Count moves and captures by piece, side and target square, with each square's share of that piece's moves."""
    move_counts = (
        deduplicate_plies(moves)
        .groupBy("piece_name", "player", "move")
        .agg(*_usage_aggregates())
    )
    square_counts = (
        move_counts.groupBy(
            "piece_name",
            "player",
            notation.target_square(F.col("move")).alias("square"),
        )
        .agg(F.sum("moves").alias("moves"), F.sum("captures").alias("captures"))
        .filter(F.col("square").isNotNull())
    )
    return square_counts.withColumn("share", _share_within("piece_name", "player"))


def piece_usage_by_ply(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Count moves and captures by event class, ply and piece, with each piece's share of that ply's moves."""
    plies = plies_by_game(moves).join(deduplicate_games(games), "game_id")
    usage = plies.groupBy("event", "move_num", "piece_name").agg(*_usage_aggregates())
    return usage.withColumn("share", _share_within("event", "move_num"))


def promotion_outcomes(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Aggregate promotion count, mean promotion ply, game count and wins by side and promotion piece."""
    promotions = deduplicate_plies(moves).filter(
        F.col("pawn_promotion").isin(*PROMOTION_PIECES)
        & F.col("player").isin(WHITE, BLACK)
    )
    has_won = F.col("result") == results.win_for(F.col("player"))
    return (
        promotions.join(deduplicate_games(games), "game_id")
        .groupBy("game_id", "player", "pawn_promotion", has_won.alias("won"))
        .agg(F.count("*").alias("promotions"), F.sum("move_num").alias("ply_sum"))
        .groupBy("player", "pawn_promotion")
        .agg(
            F.sum("promotions").alias("promotions"),
            (F.sum("ply_sum") / F.sum("promotions")).alias("mean_ply"),
            F.count("*").alias("games"),
            F.count_if("won").alias("wins"),
        )
    )


def _usage_aggregates() -> list[Column]:
    return [F.count("*").alias("moves"), F.count_if("capture").alias("captures")]


def _share_within(*partition_columns: str) -> Column:
    return F.col("moves") / F.sum("moves").over(Window.partitionBy(*partition_columns))
