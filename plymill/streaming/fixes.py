"""Streaming job that applies fixes to the warehouse's games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill import schemas
from plymill.functions import results
from plymill.models.plies import deduplicate_games
from plymill.plans.fixes import latest_fixes
from plymill.sources.change_log import ChangeLog
from plymill.sources.files import Folder
from plymill.sources.stored_table import BucketedTable
from plymill.streaming.job import StreamJob
from plymill.streaming.totals import add_to_totals


def fixed_opening_results(
    fixes: DataFrame, initial_games: DataFrame, folder: Folder
) -> StreamJob:
    """Maintain a games table and result counts per opening from fixes that may arrive out of order.

    The state keeps the latest fix for each game, including withdrawals, so an older fix cannot
    restore a withdrawn game. Totals are updated by the delta between a game's old and new rows.
    """
    games = ChangeLog(folder / "games", schemas.GAMES, "game_id")
    games.start_from(deduplicate_games(initial_games))
    totals = BucketedTable(
        folder / "totals", _aggregate_by_opening(initial_games).schema
    )
    if not totals.exists():
        totals.replace(_aggregate_by_opening(games.read()))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        old_rows = games.read(before=batch_id, ids=batch_df)
        new_rows = batch_df.filter(~F.col("withdrawn"))
        retractions = _aggregate_by_opening(old_rows).withColumns(
            {name: -F.col(name) for name in results.OUTCOME_COUNT_COLUMNS}
        )
        add_to_totals(
            totals,
            batch_id,
            _aggregate_by_opening(new_rows).unionByName(retractions),
            ["opening"],
        )
        games.record(batch_id, batch_df, deleted=F.col("withdrawn"))

    return StreamJob(latest_fixes(fixes), "update", write_batch, totals.read, folder)


def _aggregate_by_opening(games: DataFrame) -> DataFrame:
    return games.groupBy("opening").agg(*results.count_outcomes())
