"""Jobs that read a directory of input tables and write output. Each returns the data it wrote.

Without ``output_dir``, a job writes to a temporary warehouse under the session's checkpoint directory.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plymill import schemas
from plymill.ingest.rules import DASHBOARD_ROW_LIMIT, DEFAULT_RULES, LoadRules
from plymill.models.plies import deduplicate_games
from plymill.models.publish import attach_sources
from plymill.plans import daily_table, exports, fixes, history, load
from plymill.plans.append import append_batch
from plymill.plans.archive_import import import_csv_folder
from plymill.plans.refresh import refresh
from plymill.plans.release import publish_tested
from plymill.plans.repair import repair_moves
from plymill.sources.csv_export import read_export, write_export
from plymill.sources.scratch import materialize
from plymill.sources.tables import read_games, read_moves, read_raw_games, read_table
from plymill.sources.uploads import restore_uploads
from plymill.sources.warehouse import (
    GAMES_TABLE,
    MARTS,
    MOVES_TABLE,
    STAGING,
    Warehouse,
)


def import_raw_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the raw games archive, with all its columns, from the uploaded CSV files."""
    warehouse = Warehouse.open(spark, output_dir)
    uploads = restore_uploads(read_table(spark, data_dir, "csv_lines"))
    import_csv_folder(uploads.folder, warehouse, uploads.line_sep)
    return read_raw_games(spark, warehouse.root.path)


def etl_files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the uploaded CSV files into the games and moves tables, and return each game with its move totals."""
    warehouse = Warehouse.open(spark, output_dir)
    uploads = restore_uploads(read_table(spark, data_dir, "csv_lines"))
    load.load_csv_folder(uploads.folder, warehouse, rules, uploads.line_sep)
    return load.games_with_move_totals(warehouse)


def end_to_end_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the tables, models and quality report from raw games, and return the games won with fewer captures."""
    warehouse = Warehouse.open(spark, output_dir)
    refresh(
        read_raw_games(spark, data_dir),
        read_table(spark, data_dir, "piece_costs"),
        warehouse,
        rules,
    )
    return warehouse.read(STAGING, "win_with_fewer_captures")


def append_new_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Append the raw games to copies of the warehouse tables, and return the assigned ids."""
    warehouse = Warehouse.open(spark, output_dir)
    load.start_from(warehouse, read_games(spark, data_dir), read_moves(spark, data_dir))
    return append_batch(read_raw_games(spark, data_dir), warehouse, rules)


def merge_game_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the fixes into copies of the warehouse tables, and return the resulting games."""
    warehouse = Warehouse.open(spark, output_dir)
    load.start_from(warehouse, read_games(spark, data_dir), read_moves(spark, data_dir))
    fixes.merge_fixes(read_table(spark, data_dir, "game_fixes"), warehouse)
    return fixes.read_games_after_fixes(warehouse)


def game_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Record the fixes in the game history, and return the full history or a snapshot at ``as_of``."""
    warehouse = Warehouse.open(spark, output_dir)
    history.init_history(warehouse, read_games(spark, data_dir))
    versions = history.record_fixes(
        warehouse, read_table(spark, data_dir, "game_fixes")
    )
    return (
        history.games_as_of(versions, datetime.fromisoformat(as_of))
        if as_of
        else versions
    )


def publish_tested_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish complete games that pass the quality checks, quarantine the rest, and return each game's status."""
    games = read_games(spark, data_dir)
    moves = read_moves(spark, data_dir)
    return publish_tested(games, moves, Warehouse.open(spark, output_dir)).verdicts()


def repair_loaded_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a repaired moves table, and return the corrected codes."""
    warehouse = Warehouse.open(spark, output_dir)
    attach_sources(warehouse, data_dir, [MOVES_TABLE])
    return repair_moves(warehouse).corrections


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the moves as CSV with a header and the key column first, and read the export back."""
    export_folder = Warehouse.open(spark, output_dir).export_folder(MOVES_TABLE)
    write_export(read_moves(spark, data_dir), export_folder, "move_id")
    return read_export(export_folder, schemas.MOVES)


def table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the games, load them into a table partitioned by day, and reload the latest partition."""
    warehouse = Warehouse.open(spark, output_dir)
    games = read_games(spark, data_dir)
    export_folder = warehouse.export_folder(daily_table.DAILY_TABLE)
    write_export(games, export_folder, "game_id")
    daily_table.load_days(warehouse, export_folder)
    latest_day = games.agg(F.max("utcdate")).first()[0]
    if latest_day is not None:
        daily_table.reload_day(warehouse, export_folder, latest_day)
    return daily_table.read_days(warehouse)


def sort_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all moves sorted by game and ply."""
    return exports.sort_moves(read_moves(spark, data_dir))


def sorted_moves_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all moves sorted by game and ply, and return the records numbered in file order."""
    export_folder = Warehouse.open(spark, output_dir).export_folder("sorted_moves")
    exports.export_sorted_moves(read_moves(spark, data_dir), export_folder)
    return exports.read_in_file_order(
        export_folder, "move_id", "game_id", "move_num", "move"
    )


def dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_limit: int = DASHBOARD_ROW_LIMIT,
) -> DataFrame:
    """Export moves joined to their games, split into extracts within the dashboard's row limit."""
    export_folder = Warehouse.open(spark, output_dir).export_folder("dashboard")
    games = read_games(spark, data_dir)
    moves = read_moves(spark, data_dir)
    return exports.export_dashboard_extracts(games, moves, export_folder, row_limit)
