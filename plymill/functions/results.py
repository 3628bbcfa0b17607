"""Column expressions for the ``result`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plymill.schemas import BLACK_WIN, DRAW, FINAL_RESULTS, WHITE, WHITE_WIN

OUTCOMES = {"white_wins": WHITE_WIN, "draws": DRAW, "black_wins": BLACK_WIN}
OUTCOME_COUNT_COLUMNS = ("games", *OUTCOMES)


def is_decided() -> Column:
    """Check whether the game ended in a win or a draw."""
    return F.col("result").isin(*FINAL_RESULTS)


def win_for(player: Column) -> Column:
    """Return the result value that represents a win for ``player``."""
    return F.when(player == WHITE, WHITE_WIN).otherwise(BLACK_WIN)


def count_outcomes() -> list[Column]:
    """Return aggregate expressions that count games, white wins, draws and black wins."""
    outcome_counts = [
        F.count_if(F.col("result") == result).alias(name)
        for name, result in OUTCOMES.items()
    ]
    return [F.count("*").alias("games"), *outcome_counts]


def sum_outcome_counts() -> list[Column]:
    """Return aggregate expressions that roll up outcome counts from a finer grain."""
    return [F.sum(name).alias(name) for name in OUTCOME_COUNT_COLUMNS]


def white_score() -> Column:
    """Compute white's share of the points from aggregated outcome counts."""
    return (F.col("white_wins") + F.col("draws") / 2) / F.col("games")
