"""Transformations that convert accepted raw games into rows of the games and moves tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.functions import headers, movetext, notation
from plymill.ingest.rules import DEFAULT_RULES, LoadRules
from plymill.operators.numbering import running_offsets


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the required columns, failing fast with a ``ValueError`` that lists any missing ones."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"The raw games lack {', '.join(missing)}; their columns are {', '.join(df.columns)}"
        )
    return df.select(*columns)


def parse_headers(games: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Flag tournament games, normalize the event to its speed class and parse the date."""
    event = F.col("event")
    return games.withColumns(
        {
            "tournament": headers.is_tournament(event),
            "event": headers.event_class(event, rules.event_spellings),
            "utcdate": headers.played_on(F.col("utcdate"), rules.date_format),
        }
    )


def clean_movetext(games: DataFrame) -> DataFrame:
    """Strip move numbers and the result from ``an``, and add the token count as ``plies``."""
    cleaned_df = games.withColumn("an", movetext.clean(F.col("an")))
    return cleaned_df.withColumn("plies", movetext.token_count(F.col("an")))


def assign_ids(cleaned_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a gapless ``game_id`` and the ``first_move_id`` offset, so moves can be numbered without a sort."""
    return running_offsets(
        cleaned_df, order_by, {"game_id": F.lit(1), "first_move_id": F.col("plies")}
    )


def explode_moves(cleaned_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode movetext to one row per token, with ``keep_cols``, 1-based ``move_num``, ``player`` and ``move``."""
    exploded_df = cleaned_df.select(
        *keep_cols, F.posexplode(movetext.tokens(F.col("an"))).alias("at", "move")
    )
    move_num = F.col("at") + 1
    return exploded_df.select(
        *keep_cols,
        move_num.alias("move_num"),
        notation.player(move_num).alias("player"),
        "move",
    )


def narrow_moves(moves: DataFrame) -> DataFrame:
    """Downcast ``move_num`` to the moves table's ``smallint``, which fits games that pass the length filter."""
    return moves.withColumn("move_num", F.col("move_num").cast("smallint"))


def classify_moves(moves: DataFrame) -> DataFrame:
    """Add the codes for castling, piece, capture, promotion and check."""
    return moves.withColumns(notation.move_codes(F.col("move")))
