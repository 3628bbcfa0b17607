"""Reconcile the warehouse tables with their raw source records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill import schemas
from plymill.functions import movetext, notation
from plymill.functions.common import first_match, row_hash
from plymill.ingest.reshape import parse_headers
from plymill.ingest.rules import DEFAULT_RULES, LoadRules
from plymill.sources.scratch import staged
from plymill.sources.warehouse import AUDIT, Warehouse

DIFFERENCES_TABLE = "load_differences"
MATCHING = "matching"
LOST = "lost"
EXTRA = "extra"
CHANGED = "changed"

_HEADER_COLUMNS = sorted(set(schemas.GAMES.names) - {"game_id"})


def reconcile(
    source: DataFrame,
    games: DataFrame,
    moves: DataFrame,
    warehouse: Warehouse,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Write mismatched games to the audit layer, record the game count per status, and return the mismatches."""
    with staged(compare_with_source(source, games, moves, rules)) as comparison:
        warehouse.store(
            AUDIT, DIFFERENCES_TABLE, comparison.filter(F.col("status") != MATCHING)
        )
        counts = dict(comparison.groupBy("status").count().collect())
    warehouse.record(
        "reconcile",
        {status: counts.get(status, 0) for status in (MATCHING, LOST, EXTRA, CHANGED)},
    )
    return warehouse.read(AUDIT, DIFFERENCES_TABLE)


def compare_with_source(
    source: DataFrame,
    games: DataFrame,
    moves: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the warehouse with the parsed source records, returning one row per game id in any input.

    A game is ``extra`` if it has no source record, ``lost`` if it has no row in ``games``, and ``changed``
    if that row is duplicated or differs, or if the game has missing, changed or extra plies.
    """
    header = F.struct(*_HEADER_COLUMNS)
    tokens = F.col("tokens")
    expected = parse_headers(source, rules).select(
        "game_id",
        header.alias("expected"),
        movetext.tokens(movetext.clean(F.col("an"))).alias("tokens"),
    )
    stored = games.groupBy("game_id").agg(
        F.count("*").alias("game_rows"), F.max(header).alias("stored")
    )
    joined = (
        expected.select("game_id", "expected", F.array_size(tokens).alias("plies"))
        .join(stored, "game_id", "full")
        .join(
            _compare_plies(expected.select("game_id", tokens), moves), "game_id", "full"
        )
        .fillna(
            0, ["plies", "game_rows", "move_rows", "present_plies", "changed_plies"]
        )
    )
    mismatches = [
        F.when(~F.col("expected")[name].eqNullSafe(F.col("stored")[name]), name)
        for name in _HEADER_COLUMNS
    ]
    exists_in_both = F.col("expected").isNotNull() & F.col("stored").isNotNull()
    with_diffs = joined.withColumns(
        {
            "changed_columns": F.when(
                exists_in_both, F.nullif(F.concat_ws(",", *mismatches), F.lit(""))
            ),
            "lost_plies": F.col("plies") - F.col("present_plies"),
            "extra_rows": F.col("move_rows") - F.col("present_plies"),
        }
    )
    is_changed = F.expr(
        "game_rows > 1 OR changed_columns IS NOT NULL OR lost_plies + changed_plies + extra_rows > 0"
    )
    cases = [
        (F.col("expected").isNull(), EXTRA),
        (F.col("game_rows") == 0, LOST),
        (is_changed, CHANGED),
    ]
    diff_columns = [
        "game_rows",
        "changed_columns",
        "lost_plies",
        "changed_plies",
        "extra_rows",
    ]
    return with_diffs.select(
        "game_id", first_match(cases, MATCHING).alias("status"), *diff_columns
    )


def _compare_plies(expected: DataFrame, moves: DataFrame) -> DataFrame:
    """For each game with moves, count its move rows, the expected plies present, and those that changed.

    Duplicates of a ply are reduced to their minimum and maximum row hash before the shuffle. The expected
    plies are joined as one array per game.
    """
    token = F.col("token")
    move_num = F.col("move_num")
    expected_columns = {
        "move": token,
        "player": notation.player(move_num),
        **notation.move_codes(token),
    }
    stored_hash = row_hash(*map(F.col, expected_columns))
    plies = moves.groupBy("game_id", "move_num").agg(
        F.count("*").alias("copies"),
        F.min(stored_hash).alias("least"),
        F.max(stored_hash).alias("greatest"),
    )
    is_changed = (F.col("least") != F.col("greatest")) | (
        F.col("least") != row_hash(*expected_columns.values())
    )
    return (
        plies.join(expected, "game_id", "left")
        .withColumn("token", F.get("tokens", move_num.cast("int") - 1))
        .groupBy("game_id")
        .agg(
            F.sum("copies").alias("move_rows"),
            F.count(token).alias("present_plies"),
            F.count_if(token.isNotNull() & is_changed).alias("changed_plies"),
        )
    )
