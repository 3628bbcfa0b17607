"""Append a batch of raw games to the warehouse tables, continuing their id sequences."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plymill.ingest.batch import Batch
from plymill.ingest.rules import DEFAULT_RULES, LoadRules
from plymill.plans.batch_ids import content_hash
from plymill.sources.stored_table import BucketedTable
from plymill.sources.tables import create_local_df
from plymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESERVED, LOADED = "reserved", "loaded"
_LEDGER_SCHEMA = "batch_id string, first_game_id bigint, games bigint, first_move_id bigint, moves bigint, status string"


@dataclass(frozen=True)
class IdReservation:
    """The game and move id ranges reserved for one batch."""

    batch_id: str
    first_game_id: int
    games: int
    first_move_id: int
    moves: int

    def covers_game(self) -> Column:
        return F.col("game_id").between(
            self.first_game_id, self.first_game_id + self.games - 1
        )


def ledger_table(warehouse: Warehouse) -> BucketedTable:
    """Return the ledger, which gets one row when a batch's ids are reserved and another when it is fully loaded."""
    return BucketedTable(
        warehouse.journal_folder("load_batches"), StructType.fromDDL(_LEDGER_SCHEMA)
    )


def append_batch(
    raw_df: DataFrame,
    warehouse: Warehouse,
    rules: LoadRules = DEFAULT_RULES,
    batch_id: str | None = None,
) -> DataFrame:
    """Append the batch exactly once, even if it is resubmitted or interrupted. Do not run appends concurrently.

    Ids are reserved in the ledger before either table is modified. A retry reuses the reservation,
    assigns every row the same id, and appends only the missing rows.

    Returns:
        The batch's games as stored in the tables: ``game_id``, ``src_row`` and the range of move ids.
    """
    batch = Batch.of(raw_df, rules)
    batch_id = batch_id or content_hash(raw_df)
    entries = (
        ledger_table(warehouse).read().filter(F.col("batch_id") == batch_id).collect()
    )
    reservation = (
        IdReservation(*entries[0][:-1])
        if entries
        else _reserve_ids(warehouse, batch, batch_id)
    )
    game_id = F.col("game_id") + reservation.first_game_id

    if any(entry["status"] == LOADED for entry in entries):
        log.info("Batch %s is already loaded", batch_id)
    else:
        games = batch.games().withColumn("game_id", game_id)
        moves = batch.moves().withColumns(
            {
                "game_id": game_id,
                "move_id": F.col("move_id") + reservation.first_move_id,
            }
        )
        warehouse.games.append_missing(
            games, ["game_id"], among=reservation.covers_game()
        )
        warehouse.moves.append_missing(
            moves, ["move_id"], among=reservation.covers_game()
        )
        _write_ledger_entry(warehouse, reservation, LOADED)
        log.info("Appended %d games and %d moves", reservation.games, reservation.moves)
    warehouse.publish_marts()
    return _read_appended_games(
        warehouse,
        reservation,
        batch.numbered.select(game_id.alias("game_id"), "src_row"),
    )


def _reserve_ids(warehouse: Warehouse, batch: Batch, batch_id: str) -> IdReservation:
    """Reserve id ranges above all ids that are in use or reserved by an incomplete batch."""
    warehouse.games.recover()
    warehouse.moves.recover()
    existing_reservations = ledger_table(warehouse).read().filter("games > 0")
    used_ids = (
        warehouse.moves.read()
        .select("game_id", "move_id")
        .union(warehouse.games.read().select("game_id", F.lit(None)))
        .union(
            existing_reservations.selectExpr(
                "first_game_id + games - 1", "first_move_id + moves - 1"
            )
        )
    )
    first_game_id, first_move_id = used_ids.agg(
        *(F.coalesce(F.max(key) + 1, F.lit(0)) for key in used_ids.columns)
    ).first()
    reservation = IdReservation(
        batch_id, first_game_id, batch.game_count, first_move_id, batch.move_count
    )
    _write_ledger_entry(warehouse, reservation, RESERVED)
    return reservation


def _write_ledger_entry(
    warehouse: Warehouse, reservation: IdReservation, status: str
) -> None:
    entry = create_local_df(
        warehouse.spark, [(*astuple(reservation), status)], _LEDGER_SCHEMA
    )
    ledger_table(warehouse).append_missing(entry, ["batch_id", "status"])


def _read_appended_games(
    warehouse: Warehouse, reservation: IdReservation, source_rows: DataFrame
) -> DataFrame:
    move_id_ranges = (
        warehouse.moves.read()
        .filter(reservation.covers_game())
        .groupBy("game_id")
        .agg(
            F.min("move_id").alias("first_move_id"),
            F.max("move_id").alias("last_move_id"),
        )
    )
    games = warehouse.games.read().filter(reservation.covers_game()).select("game_id")
    return games.join(source_rows, "game_id").join(move_id_ranges, "game_id")
