"""Streaming jobs over loaded moves.

Plies may arrive out of order or be redelivered. Each job aggregates into sets or maxima, which are
insensitive to order and duplicates, and which Spark partially aggregates before the shuffle. A stuck
loader that keeps resending a game therefore causes neither task skew nor state growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plymill.functions import notation, results
from plymill.models.definitions import stage_moves
from plymill.operators.joins import broadcast_if_small
from plymill.quality import suite
from plymill.schemas import BLACK, CHECKMATE, WHITE
from plymill.sources.change_log import ChangeLog
from plymill.sources.files import Folder
from plymill.sources.scratch import staged
from plymill.sources.stored_table import BucketedTable
from plymill.streaming.job import StreamJob
from plymill.streaming.totals import add_to_totals

# Rule name -> (SQL predicate on plies, maximum matching plies per game).
GAME_LIMITS = {
    "white_captures": (f"capture AND player = {WHITE}", suite.MAX_CAPTURES_PER_SIDE),
    "black_captures": (f"capture AND player = {BLACK}", suite.MAX_CAPTURES_PER_SIDE),
    "captures": ("capture", suite.MAX_CAPTURES),
    "castlings": ("castling != 0", suite.MAX_CASTLINGS),
    "promotions": ("pawn_promotion != 0", suite.MAX_PROMOTIONS),
    "checkmates": (f"position = {CHECKMATE}", suite.MAX_CHECKMATES),
}


def limit_alerts(moves: DataFrame, folder: Folder) -> StreamJob:
    """Append one alert per game and rule, in the batch where the game first exceeds the limit."""
    matching = stage_moves(moves).filter(
        " OR ".join(f"({condition})" for condition, _ in GAME_LIMITS.values())
    )
    alerts = [
        F.when(
            F.size(F.collect_set(F.when(F.expr(condition), F.col("move_num")))) > limit,
            F.struct(F.lit(rule).alias("rule"), F.lit(limit).alias("max_allowed")),
        )
        for rule, (condition, limit) in GAME_LIMITS.items()
    ]
    per_game = matching.groupBy("game_id").agg(F.array(*alerts).alias("alerts"))
    return _append_new_findings(
        per_game.select("game_id", F.inline(F.array_compact("alerts"))),
        folder,
        "alerts",
    )


def mirror_castling(moves: DataFrame, folder: Folder) -> StreamJob:
    """Append each pair of castlings on consecutive plies once, as soon as both plies have arrived."""
    # A castling can be the first of a pair keyed by its own ply, or the second of one keyed by the previous ply.
    candidates = moves.filter("castling != 0").withColumn(
        "lag", F.explode(F.lit([0, 1]))
    )
    castling_sides = [
        F.collect_set(F.when(F.col("lag") == lag, F.col("castling"))) for lag in (0, 1)
    ]
    pairs = (
        candidates.groupBy("game_id", (F.col("move_num") - F.col("lag")).alias("ply"))
        .agg(castling_sides[0].alias("castlings"), castling_sides[1].alias("answers"))
        .withColumn("castling", F.explode("castlings"))
        .withColumn("next_castling", F.explode("answers"))
        .select(
            "game_id",
            F.col("ply").cast("smallint").alias("move_num"),
            "castling",
            "next_castling",
        )
    )
    return _append_new_findings(pairs, folder, "pairs")


def winning_last_move(games: DataFrame, moves: DataFrame, folder: Folder) -> StreamJob:
    """Maintain the last move of each game where the winner moved last. A late ply may update or delete a row.

    The streams are unioned and aggregated to one state row per game; a stream-stream join would keep every ply.
    """
    ply = F.struct(
        "move_num", F.bitwise_not("move_id").alias("earliness"), "move", "piece_name"
    )
    combined = games.select("game_id", "result").unionByName(
        stage_moves(moves).select("game_id", ply.alias("ply")), allowMissingColumns=True
    )
    game_state = (
        combined.groupBy("game_id")
        .agg(F.max("result").alias("result"), F.max("ply").alias("last"))
        .select(
            "game_id",
            F.col("last.move_num").alias("game_length"),
            "last.move",
            "last.piece_name",
            "result",
        )
    )
    last_moves = ChangeLog(
        folder / "last_moves", game_state.drop("result").schema, "game_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        length = F.col("game_length")
        winner_moved_last = length.isNotNull() & (
            F.col("result") == results.win_for(notation.player(length))
        )
        last_moves.record(
            batch_id, batch_df, deleted=~winner_moved_last.eqNullSafe(True)
        )

    return StreamJob(game_state, "update", write_batch, last_moves.read, folder)


def piece_usage(moves: DataFrame, games: DataFrame, folder: Folder) -> StreamJob:
    """Maintain piece usage per event class, counting each move id once no matter how late a duplicate arrives.

    Seen ids are stored as bitmaps, 64 ids per row, instead of one state row per id.
    """
    group_keys = ["event", "piece_name", "player"]
    usage_schema = "event string, piece_name tinyint, player tinyint, moves bigint, captures bigint"
    usage = BucketedTable(folder / "usage", StructType.fromDDL(usage_schema))
    seen_ids = ChangeLog(
        folder / "seen_ids", StructType.fromDDL("word bigint, seen bigint"), "word"
    )

    def compute_usage_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        unseen_mask = F.bitwise_not(F.coalesce("seen", F.lit(0)))
        per_game = (
            incoming.join(existing, "word", "left")
            .groupBy("game_id", "piece_name", "player")
            .agg(
                *(
                    F.sum(F.bit_count(unseen_mask.bitwiseAND(F.col(c)))).alias(c)
                    for c in ("moves", "captures")
                )
            )
        )
        min_id, max_id, row_count = incoming.agg(
            F.min("game_id"), F.max("game_id"), F.count("*")
        ).first()
        game_ids = broadcast_if_small(incoming.select("game_id").distinct(), row_count)
        events = games.filter(F.col("game_id").between(min_id, max_id)).join(
            game_ids, "game_id", "left_semi"
        )
        return per_game.join(
            events.select("game_id", "event").distinct(), "game_id", "left"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bit = F.expr("shiftleft(1L, int(move_id & 63))")
        id_bitmaps = batch_df.groupBy(
            F.shiftright("move_id", 6).alias("word"), "game_id", "piece_name", "player"
        ).agg(
            F.bit_or(bit).alias("moves"),
            F.bit_or(F.when(F.col("capture"), bit).otherwise(0)).alias("captures"),
        )
        with staged(id_bitmaps, folder.spark) as incoming:
            existing = seen_ids.read(
                before=batch_id, ids=incoming.select("word").distinct()
            )
            add_to_totals(
                usage, batch_id, compute_usage_deltas(incoming, existing), group_keys
            )
            combined = existing.union(incoming.select("word", "moves"))
            seen_ids.record(
                batch_id, combined.groupBy("word").agg(F.bit_or("seen").alias("seen"))
            )

    return StreamJob(
        moves, "append", write_batch, usage.read, folder, reads_batch_once=True
    )


def _append_new_findings(
    findings: DataFrame, folder: Folder, table_name: str
) -> StreamJob:
    """Append only findings not already stored, since each is re-emitted whenever its game is updated."""
    table = BucketedTable(folder / table_name, findings.schema, "game_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            table.append_missing(batch_df, batch_df.columns, regroup=True)

    return StreamJob(findings, "update", write_batch, table.read, folder)
