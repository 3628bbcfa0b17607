"""Merge game fixes into the warehouse tables: upsert corrected and new games, and delete withdrawn ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plymill import schemas
from plymill.models.plies import deduplicate_games
from plymill.plans.batch_ids import content_hash
from plymill.sources.scratch import materialize
from plymill.sources.stored_table import BucketedTable
from plymill.sources.warehouse import Warehouse

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return each game's latest fix by ``fixed_at``, then highest ``fix_id``. Supports streaming DataFrames."""
    value_columns = [
        name for name in fixes.columns if name not in ("game_id", "fixed_at", "fix_id")
    ]
    latest_df = fixes.groupBy("game_id").agg(
        F.max(F.struct("fixed_at", "fix_id", *value_columns)).alias("fix")
    )
    return latest_df.select("game_id", "fix.*").select(*fixes.columns)


def holding_fixes(warehouse: Warehouse) -> BucketedTable:
    """Return the table of each fixed game's current fix, and whether its first fix was an insert or an update."""
    schema = StructType(
        [*schemas.GAME_FIXES.fields, StructField("action", StringType())]
    )
    return BucketedTable(warehouse.journal_folder("holding_fixes"), schema, "game_id")


def merge_fixes(fixes: DataFrame, warehouse: Warehouse) -> None:
    """Apply a batch of fixes, rewriting only the buckets of the affected games.

    Each game's current fix is persisted first, and both tables are updated from that state. A retry therefore
    completes the same change, and a late-arriving fix that is older than the current one has no effect.
    """
    change_id = content_hash(fixes)
    incoming = materialize(latest_fixes(fixes.select(*schemas.GAME_FIXES.names)))
    game_ids = incoming.select("game_id")
    fix_table = holding_fixes(warehouse)

    def read_current() -> DataFrame:
        return fix_table.read_near(game_ids).join(game_ids, "game_id", "left_semi")

    if not fix_table.has_applied(change_id):
        fix_table.merge(
            change_id,
            game_ids,
            _with_merge_action(
                incoming, read_current(), warehouse.games.read_near(incoming)
            ),
        )
    current = read_current()
    warehouse.games.merge(change_id, game_ids, current.filter(~F.col("withdrawn")))
    warehouse.moves.merge(change_id, current.filter("withdrawn").select("game_id"))
    warehouse.publish_marts()


def read_games_after_fixes(warehouse: Warehouse) -> DataFrame:
    """Return every stored game with its merge action and move row count."""
    actions = holding_fixes(warehouse).read().select("game_id", "action")
    move_counts = (
        warehouse.moves.read().groupBy("game_id").agg(F.count("*").alias("move_rows"))
    )
    games = deduplicate_games(warehouse.games.read())
    enriched_df = games.join(actions, "game_id", "left").join(
        move_counts, "game_id", "left"
    )
    return enriched_df.fillna({"action": KEPT, "move_rows": 0})


def _with_merge_action(
    incoming: DataFrame, current: DataFrame, games: DataFrame
) -> DataFrame:
    latest_df = latest_fixes(incoming.unionByName(current.drop("action")))
    existing_df = games.select("game_id", F.lit(UPDATED).alias("if_stored")).distinct()
    joined_df = latest_df.join(
        current.select("game_id", "action"), "game_id", "left"
    ).join(existing_df, "game_id", "left")
    return joined_df.withColumn(
        "action", F.coalesce("action", "if_stored", F.lit(INSERTED))
    )
