"""Parse and analyse engine scores and clock times in movetext like ``1. e4?! { [%eval -0.2] [%clk 0:02:59] } 1... e5``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plymill.functions import notation
from plymill.functions.common import is_full_match, null_if_empty
from plymill.functions.movetext import COMMENT_PATTERN
from plymill.schemas import WHITE

RATING_BAND = 200
BLUNDER_CENTIPAWNS = 300
PHASE_PLIES = 20

# A word ends at a space or a comment; an unclosed brace is treated as a literal character.
_WORD_PATTERN = r"(?:[^ {]++|\{(?![^}]*+\}))++"
_PLY_SEPARATOR_PATTERN = rf"(?: |{COMMENT_PATTERN}|(?![A-Za-z]){_WORD_PATTERN})*+"
_ANNOTATED_PLY_PATTERN = (
    rf"\G{_PLY_SEPARATOR_PATTERN}({_WORD_PATTERN}{_PLY_SEPARATOR_PATTERN})"
)

_SCORE_PATTERN = r"\[%eval (-?[0-9]+(?:\.[0-9]+)?)\]"
_MATE_PATTERN = r"\[%eval #(-?[0-9]+)\]"
_CLOCK_PATTERN = r"\[%clk ([0-9]+:[0-9]{2}:[0-9]{2})\]"
_TIME_CONTROL_PATTERN = r"([0-9]{1,9})\+([0-9]{1,9})"


def annotated_moves(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode games with comments into one row per ply, with its glyph, score, mate distance and clock.

    A value is null if its tag is missing or overflows an int. ``extra_columns`` are game columns to pass through.
    """
    entries = F.regexp_extract_all("an", F.lit(_ANNOTATED_PLY_PATTERN), 1)
    plies = (
        raw.filter(F.col("an").contains("{"))
        .select("src_row", *extra_columns, F.posexplode(entries).alias("at", "entry"))
        .withColumn("word", F.regexp_extract("entry", _WORD_PATTERN, 0))
        .withColumn(
            "comments",
            F.array_join(F.regexp_extract_all("entry", F.lit(COMMENT_PATTERN), 0), ""),
        )
    )

    def extract_tag(pattern: str) -> Column:
        return null_if_empty(F.regexp_extract("comments", pattern, 1))

    move = F.rtrim("word", F.lit("!?"))
    return plies.withColumn(
        "clock", F.split(extract_tag(_CLOCK_PATTERN), ":").try_cast("array<int>")
    ).select(
        "src_row",
        *extra_columns,
        (F.col("at") + 1).alias("move_num"),
        move.alias("move"),
        null_if_empty(F.substr("word", F.length(move) + 1)).alias("glyph"),
        (extract_tag(_SCORE_PATTERN).try_cast("decimal(12,2)") * 100)
        .try_cast("int")
        .alias("eval_cp"),
        extract_tag(_MATE_PATTERN).try_cast("int").alias("mate_in"),
        F.expr("clock[0] * 3600L + clock[1] * 60 + clock[2]")
        .try_cast("int")
        .alias("clock_seconds"),
    )


def blunders_by_piece(raw: DataFrame) -> DataFrame:
    """Aggregate blunder counts and mean centipawn loss by the moving player's rating band and piece."""
    is_white = notation.player(F.col("move_num")) == WHITE
    score = F.col("eval_cp").cast("bigint")
    score_drop = F.lag(score).over(_ply_order_window()) - score
    rating = F.when(is_white, F.col("white_elo")).otherwise(F.col("black_elo"))
    losses = annotated_moves(raw, "white_elo", "black_elo").select(
        (F.floor(rating / RATING_BAND) * RATING_BAND)
        .try_cast("int")
        .alias("rating_band"),
        notation.piece(F.col("move")).alias("piece_name"),
        F.when(is_white, score_drop).otherwise(-score_drop).alias("loss"),
    )
    return (
        losses.filter(F.col("loss").isNotNull())
        .groupBy("rating_band", "piece_name")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("loss") >= BLUNDER_CENTIPAWNS).alias("blunders"),
            F.avg(F.greatest("loss", F.lit(0))).alias("mean_loss"),
        )
    )


def clock_usage(raw: DataFrame) -> DataFrame:
    """Aggregate mean move time and time-trouble counts by time control and game phase.

    Move time is the player's previous clock reading minus the current one, plus the increment, so it
    requires both readings and a time control like ``180+2``. Phases are 20-ply buckets keyed by
    ``first_ply``. Time trouble means less than 10% of the base time remains.
    """
    timed_games = raw.filter(
        F.col("an").contains("[%clk")
        & is_full_match(F.col("time_control"), _TIME_CONTROL_PATTERN)
    )
    base_time, increment = (
        F.regexp_extract("time_control", _TIME_CONTROL_PATTERN, group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    clock = F.col("clock_seconds").cast("bigint")
    moves = annotated_moves(timed_games, "time_control").select(
        "time_control",
        (F.col("move_num") - (F.col("move_num") - 1) % PHASE_PLIES).alias("first_ply"),
        (F.lag(clock, 2).over(_ply_order_window()) - clock + increment).alias(
            "seconds"
        ),
        (10 * clock < base_time).alias("is_short"),
    )
    return (
        moves.filter(F.col("seconds").isNotNull())
        .groupBy("time_control", "first_ply")
        .agg(
            F.count("*").alias("moves"),
            F.avg("seconds").alias("mean_seconds"),
            F.count_if("is_short").alias("short_of_time"),
        )
    )


def _ply_order_window() -> WindowSpec:
    return Window.partitionBy("src_row").orderBy("move_num")
