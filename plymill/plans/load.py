"""Full load of raw games into CSV exports and warehouse tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.ingest.batch import Batch
from plymill.ingest.filters import FILTER_REASONS
from plymill.ingest.rules import DEFAULT_RULES, LoadRules
from plymill.operators.concurrent import map_concurrently
from plymill.session import settings_for_block
from plymill.sources.csv_export import read_export, write_export
from plymill.sources.csv_reader import SOURCE_ORDER, scan_csv_folder
from plymill.sources.files import Folder
from plymill.sources.stored_table import BucketLayout, BucketedTable
from plymill.sources.versions import commit_atomically
from plymill.sources.warehouse import GAMES_TABLE, MARTS, MOVES_TABLE, Warehouse

# An export file contains a few runs of consecutive ids, so it touches few buckets. With one open writer per
# bucket, a task can stream its rows to disk. By default it would buffer them all to sort by bucket first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load: read from the input, removed by each filter, and written to each table."""

    rows_read: int
    removed: Mapping[str, int]
    games_parsed: int
    written: Mapping[str, int]
    rejected_lines: int


@dataclass(frozen=True)
class _TableOutput:
    name: str
    table: BucketedTable
    rows: DataFrame
    row_count: int


def load_batch(
    batch: Batch,
    warehouse: Warehouse,
    tables: Collection[str] = (GAMES_TABLE, MOVES_TABLE),
    rejected_lines: int = 0,
) -> LoadReport:
    """Export the batch as CSV, load the exports as typed tables, and publish them in the marts layer.

    A rerun overwrites all outputs. A single marker commits all tables atomically once they are written,
    so an interrupted load leaves games and moves consistent and is safe to retry.
    """
    outputs = []
    if GAMES_TABLE in tables:
        outputs.append(
            _TableOutput(GAMES_TABLE, warehouse.games, batch.games(), batch.game_count)
        )
    if MOVES_TABLE in tables:
        outputs.append(
            _TableOutput(MOVES_TABLE, warehouse.moves, batch.moves(), batch.move_count)
        )

    with settings_for_block(warehouse.spark, _CONCURRENT_WRITER_SETTINGS):
        staged_versions = map_concurrently(
            warehouse.spark,
            partial(_export_and_stage, warehouse, batch.game_count),
            outputs,
        )
    commit_atomically(staged_versions)
    for output in outputs:
        warehouse.publish(MARTS, output.name, output.table)

    report = LoadReport(
        rows_read=batch.stages["read"]["rows_out"],
        removed={name: batch.stages[name]["rows_removed"] for name in FILTER_REASONS},
        games_parsed=batch.game_count,
        written={output.name: output.row_count for output in outputs},
        rejected_lines=rejected_lines,
    )
    warehouse.record("load", asdict(report))
    return report


def load_csv_folder(
    input_folder: Folder,
    warehouse: Warehouse,
    rules: LoadRules = DEFAULT_RULES,
    line_sep: str | None = None,
) -> LoadReport:
    """Load a folder of CSV files in file name order. Malformed lines are quarantined."""
    scan = scan_csv_folder(input_folder, line_sep)
    rejected_lines = warehouse.quarantine("csv_lines", scan.rejects).count()
    return load_batch(
        Batch.of(scan.records, rules, SOURCE_ORDER),
        warehouse,
        rejected_lines=rejected_lines,
    )


def start_from(warehouse: Warehouse, games: DataFrame, moves: DataFrame) -> None:
    """Seed any missing warehouse tables from ``games`` and ``moves``."""
    for table, df in ((warehouse.games, games), (warehouse.moves, moves)):
        if not table.exists():
            table.replace(df, regroup=True)


def games_with_move_totals(warehouse: Warehouse) -> DataFrame:
    """Return every published game with its ply count, first move id and capture count."""
    totals = (
        warehouse.read(MARTS, MOVES_TABLE)
        .groupBy("game_id")
        .agg(
            F.count("*").alias("plies"),
            F.min("move_id").alias("first_move_id"),
            F.count_if("capture").alias("captures"),
        )
    )
    return warehouse.read(MARTS, GAMES_TABLE).join(totals, "game_id", "left")


def _export_and_stage(
    warehouse: Warehouse, game_count: int, output: _TableOutput
) -> Folder:
    export = warehouse.export_folder(output.name)
    table = output.table
    write_export(output.rows, export, key=table.schema.names[0])
    staged_version = table.draft(
        read_export(export, table.schema),
        layout=BucketLayout.for_size(output.row_count, game_count),
    )
    staged_count = table.read(staged_version).count()
    if staged_count != output.row_count:
        raise RuntimeError(
            f"{output.name} received {staged_count} of {output.row_count} rows and was left unchanged"
        )
    return staged_version
