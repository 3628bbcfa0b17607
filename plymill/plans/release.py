"""Quality gate between the warehouse and the dashboard: publish only complete games that pass the checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill import schemas
from plymill.models.definitions import evaluate
from plymill.models.plies import deduplicate_games, plies_by_game
from plymill.operators.concurrent import map_concurrently
from plymill.operators.joins import broadcast_if_small
from plymill.quality.audits import ply_sequence_faults
from plymill.quality.offenders import list_failures
from plymill.quality.suite import ERROR, SIZE, SUITE
from plymill.sources.files import Folder
from plymill.sources.scratch import scratch_tables
from plymill.sources.tables import table_folder
from plymill.sources.versions import VersionStore, commit
from plymill.sources.warehouse import GAMES_TABLE, MOVES_TABLE, Warehouse


@dataclass(frozen=True)
class Release:
    """One run's published and quarantined tables. Any query can use the folder as its data directory."""

    folder: Folder

    def published(self, table: str) -> Folder:
        return table_folder(self.folder.spark, self.folder.path, table)

    def quarantined(self, table: str) -> Folder:
        return table_folder(self.folder.spark, (self.folder / "quarantine").path, table)

    def verdicts(self) -> DataFrame:
        """Return each game's ``published`` flag, quarantine ``reasons`` and move row count from the written files."""

        def read_rows(table: str) -> DataFrame:
            valid, invalid = (
                self.folder.spark.read.parquet(get_folder(table).path)
                for get_folder in (self.published, self.quarantined)
            )
            combined = valid.unionByName(invalid, allowMissingColumns=True)
            return combined.select(
                "game_id", "reasons", F.lit(table == MOVES_TABLE).alias("is_move")
            )

        reasons = F.max("reasons")
        per_game = (
            read_rows(GAMES_TABLE).union(read_rows(MOVES_TABLE)).groupBy("game_id")
        )
        return per_game.agg(
            reasons.isNull().alias("published"),
            reasons.alias("reasons"),
            F.count_if("is_move").alias("move_rows"),
        )


def current_release(warehouse: Warehouse) -> Release:
    return Release(_release_versions(warehouse).require_current())


def publish_tested(games: DataFrame, moves: DataFrame, warehouse: Warehouse) -> Release:
    """Publish the games that have a complete ply sequence and fail no check of severity ``error``.

    Games and plies are deduplicated first. A game's rows are all published or all quarantined, with their
    values unchanged. A single marker commits all four tables atomically, so readers of ``current_release``
    never see unvalidated rows or a mix of two runs, and an interrupted run is safe to retry.
    """
    draft = Release(_release_versions(warehouse).next_draft())
    with scratch_tables(warehouse.spark) as materialize:
        tables = {
            GAMES_TABLE: materialize(
                deduplicate_games(games).select(*schemas.GAMES.names)
            ),
            MOVES_TABLE: materialize(plies_by_game(moves).select(*schemas.MOVES.names)),
        }
        invalid = materialize(_quarantine_reasons(tables))
        invalid = broadcast_if_small(invalid, invalid.count())
        outputs = []
        for name, df in tables.items():
            outputs.append(
                (
                    df.join(invalid, "game_id", "left_anti").select(*df.columns),
                    draft.published(name),
                )
            )
            outputs.append(
                (
                    df.join(invalid, "game_id").select(*df.columns, "reasons"),
                    draft.quarantined(name),
                )
            )
        map_concurrently(
            warehouse.spark,
            lambda output: output[0].write.parquet(output[1].path),
            outputs,
        )
    commit(draft.folder)
    return draft


def _release_versions(warehouse: Warehouse) -> VersionStore:
    return VersionStore(warehouse.root / "releases")


def _quarantine_reasons(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the games to quarantine with their failed checks. Skip table size checks, which identify no game."""
    games = tables[GAMES_TABLE]
    moves = tables[MOVES_TABLE]
    checks = [
        check for check in SUITE if check.severity == ERROR and SIZE not in check.tags
    ]
    failures = list_failures(
        games.sparkSession, checks, lambda model: evaluate(model, tables.get)
    )
    check_reasons = failures.select(
        "game_id", F.concat_ws(".", "model", "check_name").alias("reason")
    )
    reasons = check_reasons.union(
        ply_sequence_faults(games, moves).select("game_id", F.lit("ply_sequence"))
    )
    return reasons.groupBy("game_id").agg(
        F.array_join(F.sort_array(F.collect_set("reason")), ",").alias("reasons")
    )
