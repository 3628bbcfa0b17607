"""The games table partitioned by date, loaded from a CSV export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill import schemas
from plymill.sources.csv_export import read_export
from plymill.sources.files import Folder
from plymill.sources.warehouse import MARTS, Warehouse

DAILY_TABLE = "games_by_day"


def load_days(warehouse: Warehouse, export: Folder, *, append: bool = False) -> None:
    """Load the export, overwriting the table unless ``append`` is set."""
    _write_partitions(
        warehouse,
        read_export(export, schemas.GAMES),
        "append" if append else "overwrite",
        "static",
    )


def reload_day(warehouse: Warehouse, export: Folder, day: date) -> None:
    """Overwrite the partition for ``day`` with that day's games from the export. Other partitions are untouched."""
    _write_partitions(
        warehouse,
        read_export(export, schemas.GAMES).filter(F.col("utcdate") == day),
        "overwrite",
        "dynamic",
    )


def read_days(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(MARTS, DAILY_TABLE).select(*schemas.GAMES.names)


def _write_partitions(
    warehouse: Warehouse, games: DataFrame, mode: str, overwrite_mode: str
) -> None:
    folder = warehouse.root / MARTS / DAILY_TABLE
    # Rebalance so that small date partitions get one file each and large ones are split across tasks.
    writer = games.hint("rebalance", "utcdate").write.partitionBy("utcdate")
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(
        folder.claim(), mode=mode
    )
    warehouse.attach_partitioned(MARTS, DAILY_TABLE, folder, schemas.GAMES, "utcdate")
