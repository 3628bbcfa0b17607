"""A type 2 slowly changing dimension (SCD2) of games, for reproducible point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType, TimestampNTZType

from plymill import schemas
from plymill.models.plies import deduplicate_games
from plymill.operators.joins import join_lookup
from plymill.operators.numbering import number_rows, running_offsets
from plymill.plans.batch_ids import content_hash
from plymill.sources.scratch import Keep, scratch_tables
from plymill.sources.stored_table import BucketedTable
from plymill.sources.warehouse import Warehouse

HISTORY, HISTORY_TABLE = "history", "game_history"

_KEY, *_VALUES = schemas.GAMES.fields
_PERIODS_SCHEMA = StructType(
    [
        _KEY,
        *schemas.schema_of(version=IntegerType()),
        *_VALUES,
        *schemas.schema_of(valid_from=TimestampNTZType(), valid_to=TimestampNTZType()),
    ]
)


def init_history(warehouse: Warehouse, games: DataFrame) -> None:
    """Seed any missing history tables from ``games``. Initial versions have a null (unbounded) ``valid_from``."""
    initial_games = deduplicate_games(games)
    null = F.lit(None)
    table_defaults = (
        (
            _journal_table(warehouse),
            {"fix_id": null, "fixed_at": null, "withdrawn": F.lit(False)},
        ),
        (
            _periods_table(warehouse),
            {"version": F.lit(1), "valid_from": null, "valid_to": null},
        ),
    )
    for table, columns in table_defaults:
        if not table.exists():
            table.replace(initial_games.withColumns(columns), regroup=True)


def record_fixes(warehouse: Warehouse, fixes: DataFrame) -> DataFrame:
    """Apply a batch of fixes and return the history, with one row per game and validity period.

    Every fix is kept in a journal, because a late-arriving fix can turn a previous no-op into a real change.
    The affected games' periods are rebuilt from the journal, so the result does not depend on batching
    or retries.
    """
    journal = _journal_table(warehouse)
    periods = _periods_table(warehouse)
    change_id = content_hash(fixes)
    if not periods.has_applied(change_id):
        with scratch_tables(warehouse.spark) as persist:
            batch = persist(
                fixes.select(*schemas.GAME_FIXES.names).dropDuplicates(["fix_id"])
            )
            game_ids = batch.select("game_id").distinct()
            journal.append_missing(batch, ["game_id", "fix_id"], regroup=True)
            entries = join_lookup(
                journal.read_near(batch),
                game_ids,
                ["game_id"],
                "left_semi",
                table_rows=batch.count(),
            )
            periods.merge(
                change_id, game_ids, _build_validity_periods(entries, persist)
            )
    warehouse.publish(HISTORY, HISTORY_TABLE, periods)
    return warehouse.read(HISTORY, HISTORY_TABLE)


def games_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the games as of ``timestamp``, a naive datetime in UTC."""
    as_of = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = F.coalesce(F.col("valid_from") <= as_of, F.lit(True))
    has_ended = F.col("valid_to") <= as_of
    return history.filter(has_started & ~has_ended.eqNullSafe(True)).select(
        *schemas.GAMES.names
    )


def _journal_table(warehouse: Warehouse) -> BucketedTable:
    return BucketedTable(
        warehouse.root / HISTORY / "journal", schemas.GAME_FIXES, "game_id"
    )


def _periods_table(warehouse: Warehouse) -> BucketedTable:
    return BucketedTable(
        warehouse.root / HISTORY / HISTORY_TABLE, _PERIODS_SCHEMA, "game_id"
    )


def _build_validity_periods(entries: DataFrame, persist: Keep) -> DataFrame:
    """Build periods by self-joining on a global row number, avoiding window skew for games with many fixes."""
    order_by = ["game_id", "fixed_at"]
    row_num = F.col("place")
    state = F.when(~F.col("withdrawn"), F.struct(*(field.name for field in _VALUES)))
    states = persist(
        entries.groupBy(*order_by).agg(
            F.max(F.struct("fix_id", state.alias("state")))["state"].alias("state")
        )
    )
    numbered_df = persist(number_rows(states, order_by, "place"))
    previous_df = numbered_df.select(
        "game_id", (row_num + 1).alias("place"), F.col("state").alias("before")
    )
    changes = persist(
        numbered_df.join(previous_df, ["game_id", "place"], "left").filter(
            "NOT state <=> before"
        )
    )

    is_active = F.col("state").isNotNull()
    weights = {"place": F.lit(1), "periods": is_active.cast("int")}
    offsets = persist(
        running_offsets(changes.select(*order_by, "state"), order_by, weights)
    )
    next_df = offsets.select(
        "game_id", (row_num - 1).alias("place"), F.col("fixed_at").alias("valid_to")
    )
    game_stats = offsets.groupBy("game_id").agg(
        F.min("periods").alias("first"), F.count("*").alias("count")
    )
    periods = offsets.filter(is_active).join(next_df, ["game_id", "place"], "left")
    return join_lookup(
        periods,
        game_stats,
        ["game_id"],
        table_rows=offsets.count(),
        key_counts=game_stats,
    ).select(
        "game_id",
        (F.col("periods") - F.col("first") + 1).alias("version"),
        "state.*",
        F.col("fixed_at").alias("valid_from"),
        "valid_to",
    )
