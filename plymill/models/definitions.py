"""Spark SQL model definitions.

Catalog views must be defined as SQL text, so each model is written once in SQL and used both as a view and
as a DataFrame. ``{name}`` is a placeholder for a source table or another model.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from plymill.operators.joins import MAX_HOT_KEYS, ROWS_PER_LANE
from plymill.sources.tables import read_table


@dataclass(frozen=True)
class Model:
    """A named SQL query. Models that are not ``published`` are inlined into their downstream models."""

    name: str
    sql: str
    published: bool = True

    @property
    def reads(self) -> list[str]:
        return sorted({name for _, name, _, _ in Formatter().parse(self.sql) if name})


STAGED_GAMES = Model(
    "staged_games",
    "SELECT game_id, event, result, utcdate, opening, termination, tournament FROM {loaded_games}",
)

# A king cannot give check directly, so discovered-check markers are stripped from king moves.
STAGED_MOVES = Model(
    "staged_moves",
    """
    SELECT move_id, game_id, move_num, player,
           IF(startswith(m.move, 'K'), translate(m.move, '+#', ''), m.move) AS move,
           castling, piece_name, capture, pawn_promotion,
           IF(startswith(m.move, 'K') AND right(m.move, 1) IN ('+', '#'), 0Y, m.position) AS position
    FROM {loaded_moves} AS m
    """,
)

# If a game has multiple rows for its last ply, keep the earliest loaded.
LAST_PLIES = Model(
    "last_plies",
    """
    SELECT game_id, ply.move_num AS game_length, ply.move, ply.piece_name,
           IF(ply.move_num % 2 = 0, '0-1', '1-0') AS win_for_mover
    FROM (
        SELECT game_id, max(struct(move_num, ~move_id AS earliness, move, piece_name)) AS ply
        FROM {staged_moves}
        GROUP BY game_id
    )
    """,
    published=False,
)

# Duplicate rows are counted, joined once, then exploded back in chunks of this size across tasks.
_COPIES_PER_CHUNK = 4096
_EXPLODE_CHUNKS_SQL = (
    f"explode(sequence(1L, copies, {_COPIES_PER_CHUNK}L)) AS first_copy"
)
_EXPLODE_COPIES_SQL = f"explode(sequence(first_copy, least(first_copy + {_COPIES_PER_CHUNK - 1}, copies))) AS copy"

WINNING_LAST_MOVE = Model(
    "winning_last_move",
    f"""
    WITH games AS (
        SELECT game_id, max(result) AS result, count(*) AS copies FROM {{staged_games}} GROUP BY game_id
    ),
    runs AS (
        SELECT /*+ REPARTITION(game_id, first_copy) */ *
        FROM (SELECT *, {_EXPLODE_CHUNKS_SQL} FROM games JOIN {{last_plies}} USING (game_id) WHERE result = win_for_mover)
    )
    SELECT game_id, game_length, move, piece_name FROM (SELECT *, {_EXPLODE_COPIES_SQL} FROM runs)
    """,
)

# Here game_length is the ply of the last capture, not the last ply of the game.
CAPTURES_BY_SIDE = Model(
    "captures_by_side",
    """
    SELECT g.*, c.game_length, c.white_captures, c.black_captures,
           c.white_captures - c.black_captures AS captures_diff
    FROM (
        SELECT DISTINCT game_id, event, result, opening, termination, tournament
        FROM {staged_games}
        WHERE result <> '1/2-1/2'
    ) AS g
    JOIN (
        SELECT game_id, max(move_num) AS game_length,
               count_if(player = 1) AS white_captures, count_if(player = 2) AS black_captures
        FROM {staged_moves}
        WHERE capture
        GROUP BY game_id
    ) AS c ON c.game_id = g.game_id
    """,
    published=False,
)

WIN_WITH_FEWER_CAPTURES = Model(
    "win_with_fewer_captures",
    """
    SELECT *
    FROM {captures_by_side}
    WHERE captures_diff * CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN -1 END < 0
    """,
)


def next_move_sql(
    predicate: str = "true", crowded_rows: int = ROWS_PER_LANE, max_slices: int = 4096
) -> str:
    """Build SQL that pairs each move matching ``predicate`` with its game's next move, by ply and then load order.

    A non-skewed game uses a single window partition. A heavily duplicated game with more than ``crowded_rows``
    rows would overload that partition's task, so it is split into slices by ply and move ID range, and the
    last row of each slice is paired with the first row of the next. Skewed games are pre-aggregated: duplicate
    rows collapse to a count, and plies with no matching move keep only the first row of each slice.

    The skewed and non-skewed branches share one outer join, so Spark computes the hot keys only once.
    """
    lead_exprs = (
        f"lead({name}) OVER in_order AS {name}"
        for name in ("move_num", "player", "move", "castling")
    )
    return f"""
    WITH plies AS (
        SELECT move_id, game_id, move_num, player, move, castling FROM {{staged_moves}}
    ),
    crowded AS (
        -- One array, which both kinds of game read whole: lowest id, highest id, slices, mask of wanted plies.
        SELECT game_id, count(*) AS size,
               array(
                   min(move_id), max(move_id), least(count(*) DIV {crowded_rows}, {max_slices}),
                   bit_or(shiftleft(1L, move_num & 63)) FILTER (WHERE {predicate})
               ) AS cut
        FROM plies
        GROUP BY game_id
        HAVING size > {crowded_rows}
        ORDER BY size DESC, game_id
        LIMIT {MAX_HOT_KEYS}
    ),
    sliced AS (
        SELECT /*+ BROADCAST(crowded) */ move_id, game_id, move_num, player, move, castling,
               IF(cut IS NULL, -1, coalesce(width_bucket(move_id, cut[0], cut[1], cut[2]), 0)) AS slice,
               IF(getbit(cut[3], move_num & 63) = 1, move_id, NULL) AS wanted_id
        FROM plies LEFT JOIN crowded USING (game_id)
    ),
    in_ordinary_games AS (
        SELECT move_id, game_id, move_num, player, move, castling, struct({", ".join(lead_exprs)}) AS successor
        FROM sliced
        WHERE slice < 0
        WINDOW in_order AS (PARTITION BY game_id ORDER BY move_num, move_id)
    ),
    counted AS (
        SELECT game_id, move_num, slice, min(move_id) AS move_id, greatest(count(wanted_id), 1) AS copies,
               min_by(struct(move_num, player, move, castling), move_id) AS ply
        FROM sliced
        WHERE slice >= 0
        GROUP BY game_id, move_num, slice, wanted_id
    ),
    inside_slices AS (
        SELECT *, lead(ply) OVER in_order AS next_in_slice, first(ply) OVER in_order AS head
        FROM counted
        WINDOW in_order AS (PARTITION BY game_id, move_num, slice ORDER BY move_id)
    ),
    runs AS (
        -- The runs that end a slice meet in one window. All others are spread out.
        SELECT *,
               IF(next_in_slice IS NULL AND first_copy + {_COPIES_PER_CHUNK} > copies, NULL, xxhash64(move_id, first_copy)) AS lane
        FROM (SELECT *, {_EXPLODE_CHUNKS_SQL} FROM inside_slices)
    ),
    across_slices AS (
        SELECT *, lead(head) OVER (PARTITION BY game_id, lane ORDER BY move_num, slice) AS next_head FROM runs
    ),
    in_crowded_games AS (
        SELECT move_id, game_id, ply.*, IF(copy < copies, ply, coalesce(next_in_slice, next_head)) AS successor
        FROM (SELECT *, {_EXPLODE_COPIES_SQL} FROM across_slices)
    )
    SELECT move_id, game_id, move_num, player, move, castling,
           successor.move_num AS next_move_num, successor.player AS next_player,
           successor.move AS next_move, successor.castling AS next_castling
    FROM (SELECT * FROM in_ordinary_games UNION ALL SELECT * FROM in_crowded_games)
    WHERE {predicate}
    """


NEXT_MOVE = Model("next_move", next_move_sql(), published=False)

MIRROR_CASTLING = Model(
    "mirror_castling",
    f"SELECT * EXCEPT (move_id) FROM ({next_move_sql('castling != 0')}) WHERE next_castling != 0",
)

# Topological order: every model is listed after its dependencies.
MODELS: Mapping[str, Model] = {
    model.name: model
    for model in (
        STAGED_GAMES,
        STAGED_MOVES,
        LAST_PLIES,
        WINNING_LAST_MOVE,
        NEXT_MOVE,
        MIRROR_CASTLING,
        CAPTURES_BY_SIDE,
        WIN_WITH_FEWER_CAPTURES,
    )
}
PUBLISHED_MODELS = tuple(name for name, model in MODELS.items() if model.published)


def evaluate(model: Model | str, read_source: Callable[[str], DataFrame]) -> DataFrame:
    """Evaluate a model as a DataFrame without using the catalog. ``read_source`` loads a source table by name."""
    model = MODELS[model] if isinstance(model, str) else model
    inputs = {
        name: evaluate(name, read_source) if name in MODELS else read_source(name)
        for name in model.reads
    }
    return next(iter(inputs.values())).sparkSession.sql(model.sql, **inputs)


def read_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Evaluate the named model against the warehouse tables in ``data_dir``."""
    return evaluate(name, partial(read_table, spark, data_dir))


def stage_moves(moves: DataFrame) -> DataFrame:
    """Apply the staging transformation to a batch or streaming DataFrame of moves."""
    return moves.sparkSession.sql(STAGED_MOVES.sql, loaded_moves=moves)
