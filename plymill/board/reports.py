"""Reports based on replaying the archive: illegal moves, captured pieces, material and common positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.analytics.archive import repartition_games, with_plies
from plymill.analytics.pieces import with_piece_cost
from plymill.board import positions, replay
from plymill.functions import notation, results
from plymill.schemas import BLACK, BLACK_WIN, PIECES, WHITE, WHITE_WIN

MIN_GAMES = 5


def replay_legality(raw_df: DataFrame) -> DataFrame:
    """Return each game's first illegal move, if any, and its last legal position.

    A ply is legal if it matches exactly one legal move and uses ``x`` just for captures.
    Redundant disambiguation is accepted; check marks and draw conditions are not validated.
    """
    games = with_plies(raw_df).select(
        "src_row", "plies", F.col("plies").alias("written")
    )
    return replay.final_positions(games).select(
        "src_row",
        F.size("written").alias("plies"),
        F.col("ply").alias("legal_plies"),
        F.get("written", "ply").alias("illegal_move"),
        positions.placement().alias("placement"),
    )


def captured_pieces(raw_df: DataFrame, piece_costs: DataFrame) -> DataFrame:
    """Aggregate capture counts and material won by player, capturing piece and captured piece."""
    capture_counts = (
        replay.captures(with_plies(raw_df).select("plies"))
        .groupBy(
            notation.player(F.col("ply")).alias("player"),
            "piece_name",
            "captured_piece",
        )
        .agg(F.count("*").alias("captures"))
    )
    enriched_df = with_piece_cost(capture_counts, piece_costs, "captured_piece")
    return enriched_df.select(
        *capture_counts.columns,
        (F.col("captures") * F.col("piece_cost")).alias("cost_won"),
    )


def win_with_less_material(raw_df: DataFrame, piece_costs: DataFrame) -> DataFrame:
    """Return fully legal games whose winner has less material in the final position."""
    costs = dict(
        piece_costs.filter(F.col("piece_id").isin(*PIECES))
        .select("piece_id", "piece_cost")
        .collect()
    )

    def sum_material(player: int) -> Column:
        return sum(
            positions.piece_count(player, piece).cast("bigint") * costs.get(piece, 0)
            for piece in PIECES
        )

    decisive_games = with_plies(
        raw_df.filter(F.col("result").isin(WHITE_WIN, BLACK_WIN))
    )
    games = decisive_games.select(
        "src_row", "result", "termination", "plies", F.size("plies").alias("written")
    )
    white_lead = F.col("white_material") - F.col("black_material")
    return (
        replay.final_positions(games)
        .filter(F.col("ply") == F.col("written"))
        .select(
            "src_row",
            "result",
            "termination",
            sum_material(WHITE).alias("white_material"),
            sum_material(BLACK).alias("black_material"),
        )
        .withColumn(
            "deficit",
            F.when(F.col("result") == WHITE_WIN, -white_lead).otherwise(white_lead),
        )
        .filter(F.col("deficit") > 0)
    )


def position_explorer(raw_df: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Count wins and draws for each position reached in at least ``min_games`` games, including transpositions."""
    games, num_partitions = repartition_games(raw_df.filter(results.is_decided()))
    position_keys = [*positions.BIT_PLANE_COLUMNS, "to_move"]
    outcomes = {
        name: F.when(F.col("result") == result, F.col("games")).otherwise(0)
        for name, result in results.OUTCOMES.items()
    }
    # Nearly every ply produces a distinct position, so the aggregation needs as many partitions as the replay.
    return (
        replay.count_position_visits(with_plies(games).select("result", "plies"))
        .withColumn("to_move", notation.player(F.col("ply") + 1))
        .repartition(num_partitions, *position_keys)
        .withColumns(outcomes)
        .groupBy(*position_keys)
        .agg(*results.sum_outcome_counts(), F.min("ply").alias("earliest_ply"))
        .filter(F.col("games") >= min_games)
        .select(
            positions.placement().alias("placement"),
            "to_move",
            *results.OUTCOME_COUNT_COLUMNS,
            "earliest_ply",
        )
    )
