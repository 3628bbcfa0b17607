"""CSV exports of the warehouse: globally sorted moves, and extracts sized for the dashboard."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill import schemas
from plymill.ingest.rules import DASHBOARD_ROW_LIMIT
from plymill.models.definitions import stage_moves
from plymill.models.plies import deduplicate_games, plies_by_game, ply_counts
from plymill.operators.numbering import number_rows_in_read_order
from plymill.operators.packing import pack_in_order
from plymill.operators.sizing import partition_groups
from plymill.sources.csv_export import RECORDS_PER_FILE, read_export, write_export
from plymill.sources.files import Folder
from plymill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Spark pads part file numbers to five digits, so beyond this many files the names would sort out of order.
_MAX_ORDERED_FILES = 100_000


def sort_moves(moves: DataFrame) -> DataFrame:
    """Sort moves by game, ply and load order, into partitions the size of an export file."""
    cores = moves.sparkSession.sparkContext.defaultParallelism
    num_files = min(
        max(cores, math.ceil(moves.count() / RECORDS_PER_FILE)), _MAX_ORDERED_FILES
    )
    order_by = ["game_id", "move_num", "move_id"]
    # _origin is only a salt, so that a heavily duplicated row can be split across files.
    ranged_df = moves.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        num_files, *order_by, "_origin"
    )
    return ranged_df.sortWithinPartitions(*order_by).select(*schemas.MOVES.names)


def export_sorted_moves(moves: DataFrame, folder: Folder) -> None:
    """Overwrite the folder with CSV files that are globally sorted when read in file name order."""
    write_export(sort_moves(moves), folder, "move_id", records_per_file=0)


def read_in_file_order(folder: Folder, *columns: str) -> DataFrame:
    """Read the exported moves and add ``row_no``, each row's physical position across the files."""
    records = read_export(folder, schemas.MOVES).select(
        F.col("_metadata.file_name").alias("file"),
        F.monotonically_increasing_id().alias("serial"),
        *columns,
    )
    return number_rows_in_read_order(
        materialize(records), "file", "serial", "row_no"
    ).select("row_no", *columns)


def export_dashboard_extracts(
    games: DataFrame,
    moves: DataFrame,
    folder: Folder,
    row_limit: int = DASHBOARD_ROW_LIMIT,
) -> DataFrame:
    """Overwrite the folder with moves joined to games, one subfolder per extract, and return the written rows.

    Games are assigned to extracts in id order and are never split or dropped.
    """
    games = deduplicate_games(games.select(*schemas.GAMES.names))
    # Avoid a semi join: Catalyst may push it below the aggregation, where it would shuffle and sort every move.
    game_sizes = ply_counts(moves).join(games.select("game_id"), "game_id")
    assignments, num_extracts = pack_in_order(
        game_sizes, "game_id", "plies", row_limit, "extract_no"
    )
    wide_df = stage_moves(plies_by_game(moves)).join(
        games.join(assignments, "game_id"), "game_id"
    )
    wide_df = wide_df.select(
        *schemas.MOVES.names, *schemas.GAMES.names[1:], "extract_no"
    )
    if num_extracts > 1:
        wide_df = partition_groups(
            wide_df, "extract_no", num_extracts, row_limit, split_by="game_id"
        )
    write_export(wide_df, folder, "move_id", ["extract_no"])
    written_df = read_export(folder, wide_df.schema)
    verify_extracts(written_df, row_limit)
    return written_df


def verify_extracts(extracts: DataFrame, row_limit: int) -> None:
    """Raise if an extract exceeds ``row_limit``. Only warn if it consists of a single oversized game."""
    oversized = (
        extracts.groupBy("extract_no")
        .agg(
            F.count("*").alias("rows"),
            F.min("game_id").alias("first_game"),
            F.max("game_id").alias("last_game"),
        )
        .filter(F.col("rows") > row_limit)
    )
    for extract in oversized.toLocalIterator():
        if extract.first_game != extract.last_game:
            raise RuntimeError(
                f"Extract {extract.extract_no} holds several games and over {row_limit} rows"
            )
        log.warning(
            "Game %d alone has %d plies, over the limit of %d",
            extract.first_game,
            extract.rows,
            row_limit,
        )
