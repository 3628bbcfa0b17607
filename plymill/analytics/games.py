"""Game-level statistics and outcomes from the warehouse tables. Redelivered plies are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plymill import schemas as codes
from plymill.functions import results
from plymill.models.plies import (
    deduplicate_games,
    game_lengths,
    last_plies,
    plies_by_game,
)

NULL_MOVE = "--"
TOP_MATES = 20
_SIDES = {"white": codes.WHITE, "black": codes.BLACK}


def game_summary(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the length, last move, captures, castling, checks and promotions of each game."""
    summaries = (
        deduplicate_games(games)
        .select("game_id", "result")
        .join(_aggregate_move_stats(moves), "game_id", "left")
    )
    zero_fill_columns = [
        "white_captures",
        "black_captures",
        "white_castling",
        "black_castling",
        "checks",
        "promotions",
    ]
    return summaries.drop("castling_gap").fillna(0, zero_fill_columns)


def castling_outcomes(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Count outcomes by each player's castling side and whether they castled on consecutive plies."""
    decided_games = (
        deduplicate_games(games)
        .filter(results.is_decided())
        .join(_aggregate_move_stats(moves), "game_id")
    )
    is_consecutive = F.col("castling_gap").eqNullSafe(1).alias("back_to_back")
    return decided_games.groupBy(
        "white_castling", "black_castling", is_consecutive
    ).agg(*results.count_outcomes())


def rebuild_movetext(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Rebuild each game's numbered movetext, followed by its result. Gaps in ply numbering are preserved."""
    move_number = F.when(
        F.col("move_num") % 2 != 0, F.expr("concat((move_num + 1) div 2, '.')")
    )
    entry = F.concat_ws(" ", move_number, _move_token())
    movetext_by_game = (
        plies_by_game(moves)
        .groupBy("game_id")
        .agg(
            _concat_in_ply_order(entry).alias("entries"),
            F.count("*").cast("int").alias("plies"),
        )
    )
    return (
        deduplicate_games(games)
        .join(movetext_by_game, "game_id", "left")
        .select(
            "game_id",
            F.concat_ws(
                " ", "entries", F.coalesce("result", F.lit(codes.UNFINISHED))
            ).alias("an"),
            F.coalesce("plies", F.lit(0)).alias("plies"),
        )
    )


def capture_streaks(moves: DataFrame, min_plies: int = 2) -> DataFrame:
    """Find exchanges: maximal runs of captures on at least ``min_plies`` consecutive plies."""
    # Gaps and islands: ply number minus capture row number is constant within a streak.
    streak_id = F.col("move_num") - F.row_number().over(
        Window.partitionBy("game_id").orderBy("move_num")
    )
    return (
        plies_by_game(moves)
        .filter("capture")
        .withColumn("run", streak_id)
        .groupBy("game_id", "run")
        .agg(
            F.min("move_num").alias("first_ply"),
            F.count("*").cast("int").alias("plies"),
            _concat_in_ply_order(_move_token()).alias("moves"),
        )
        .filter(F.col("plies") >= min_plies)
        .drop("run")
    )


def checkmate_patterns(
    games: DataFrame, moves: DataFrame, top_n: int = TOP_MATES
) -> DataFrame:
    """Return the ``top_n`` most frequent checkmating moves per event class."""
    mates = (
        last_plies(moves)
        .filter(F.col("move").endswith("#"))
        .join(deduplicate_games(games), "game_id")
    )
    counts = mates.groupBy("event", "move").agg(
        F.count("*").alias("games"), F.avg("move_num").alias("mean_length")
    )
    event_window = Window.partitionBy("event")
    ranked = counts.select(
        "event",
        F.row_number()
        .over(event_window.orderBy(F.desc("games"), "move"))
        .alias("rank"),
        "move",
        "games",
        (F.col("games") / F.sum("games").over(event_window)).alias("share"),
        "mean_length",
    )
    return ranked.filter(F.col("rank") <= top_n)


def outcome_cube(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Build a cube of outcome counts and mean game length over the dashboard's three filter dimensions.

    ``rolled_up`` is the grouping id, a bitmask of rolled-up dimensions: 4 = event, 2 = tournament, 1 = termination.
    """
    dimensions = ("event", "tournament", "termination")
    # The cube expands its input 8x, so pre-aggregate games to the finest grain first.
    pre_aggregated = (
        deduplicate_games(games)
        .join(game_lengths(moves), "game_id", "left")
        .groupBy(*dimensions)
        .agg(
            *results.count_outcomes(),
            F.sum("game_length").alias("plies"),
            F.count("game_length").alias("measured"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *results.sum_outcome_counts(),
        F.try_divide(F.sum("plies"), F.sum("measured")).alias("mean_length"),
    )
    return cube.select(
        "rolled_up", *dimensions, *results.OUTCOME_COUNT_COLUMNS, "mean_length"
    )


def _aggregate_move_stats(moves: DataFrame) -> DataFrame:
    """Aggregate move statistics for each game that has moves. Catalyst prunes unused aggregates."""
    ply = F.col("move_num")
    is_capture = F.col("capture")
    is_side = {side: F.col("player") == player for side, player in _SIDES.items()}
    is_castling = F.col("castling").isin(codes.KINGSIDE, codes.QUEENSIDE)
    castling_ply = {side: F.when(is_side[side] & is_castling, ply) for side in _SIDES}
    return (
        plies_by_game(moves)
        .groupBy("game_id")
        .agg(
            F.max(ply).alias("game_length"),
            F.max_by("move", ply).alias("last_move"),
            *(
                F.count_if(is_capture & is_side[side]).alias(f"{side}_captures")
                for side in _SIDES
            ),
            F.min(F.when(is_capture, ply)).alias("first_capture"),
            *(
                F.coalesce(F.min_by("castling", castling_ply[side]), F.lit(0))
                .cast("tinyint")
                .alias(f"{side}_castling")
                for side in _SIDES
            ),
            F.count_if(F.col("position").isin(codes.CHECK, codes.CHECKMATE)).alias(
                "checks"
            ),
            F.count_if(F.col("pawn_promotion").isin(*codes.PROMOTION_PIECES)).alias(
                "promotions"
            ),
            F.abs(
                F.min(castling_ply["white"]).cast("int") - F.min(castling_ply["black"])
            ).alias("castling_gap"),
        )
    )


def _move_token() -> Column:
    return F.coalesce("move", F.lit(NULL_MOVE))


def _concat_in_ply_order(text: Column) -> Column:
    """Aggregate ``text`` into a space-separated string in ply order. Expects deduplicated plies."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("move_num", text.alias("text"))))["text"],
        " ",
    )
