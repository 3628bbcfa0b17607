"""Warehouse tables, stored under one root directory and registered in the Spark catalog by layer."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plymill import schemas
from plymill.sources.files import Folder
from plymill.sources.scratch import scratch_folder
from plymill.sources.stored_table import BucketedTable
from plymill.sources.tables import save

log = logging.getLogger(__name__)

MARTS = "marts"
SEEDS = "seeds"
STAGING = "staging"
AUDIT = "audit"
GAMES_TABLE = "loaded_games"
MOVES_TABLE = "loaded_moves"


@dataclass(frozen=True)
class Warehouse:
    """All job outputs under ``root``.

    Each layer is a subdirectory and a catalog database. ``prefix`` is prepended to the database names
    so that several warehouses can share one catalog.
    """

    root: Folder
    prefix: str = ""

    @classmethod
    def open(
        cls, spark: SparkSession, output_dir: str | None, prefix: str = ""
    ) -> Warehouse:
        """Open the warehouse in ``output_dir`` or, if unset, a temporary one that cannot shadow real tables."""
        if output_dir:
            return cls(Folder(spark, str(output_dir)), prefix)
        return cls(scratch_folder(spark), f"scratch_{uuid.uuid4().hex[:12]}_")

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def games(self) -> BucketedTable:
        return BucketedTable(self.root / MARTS / GAMES_TABLE, schemas.GAMES, "game_id")

    @property
    def moves(self) -> BucketedTable:
        return BucketedTable(self.root / MARTS / MOVES_TABLE, schemas.MOVES, "game_id")

    def table(self, layer: str, name: str, schema: StructType) -> BucketedTable:
        """Return a table that is only updated by full overwrite."""
        return BucketedTable(self.root / layer / name, schema)

    def journal_folder(self, name: str) -> Folder:
        """Return the journal directory for the current games. A full load reassigns ids, so it starts a new one."""
        return self.root / AUDIT / name / self.games.require_current().name

    def export_folder(self, name: str) -> Folder:
        return self.root / "exports" / name

    def quarantine(self, name: str, rejects: DataFrame) -> DataFrame:
        """Overwrite the named quarantine directory with ``rejects`` and read the result back."""
        return save(rejects, self.root / "quarantine" / name)

    def record(self, job: str, metrics: Mapping[str, object]) -> None:
        """Log a job's metrics and write them as JSON to the audit directory, replacing the previous run's."""
        log.info("%s: %s", job, metrics)
        (self.root / AUDIT).write_text(
            f"{job}.json", json.dumps(metrics, indent=2) + "\n"
        )

    def qualified(self, layer: str, name: str) -> str:
        return (
            f"{_validate_identifier(self.prefix + layer)}.{_validate_identifier(name)}"
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.qualified(layer, name))

    def kind(self, layer: str, name: str) -> str | None:
        """Return ``table``, ``view``, or None if the name is not in the catalog."""
        full_name = self.qualified(layer, name)
        if not self.spark.catalog.tableExists(full_name):
            return None
        return (
            "view"
            if self.spark.catalog.getTable(full_name).tableType == "VIEW"
            else "table"
        )

    def create_layer(self, layer: str) -> None:
        database = _validate_identifier(self.prefix + layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_location(self.root / layer)}"
        )

    def store(self, layer: str, name: str, df: DataFrame) -> None:
        """Write ``df`` as a table and register it, replacing any table or view with that name."""
        table = self.table(layer, name, df.schema)
        table.replace(df)
        self.publish(layer, name, table)

    def publish(self, layer: str, name: str, table: BucketedTable) -> None:
        """Recover any interrupted write, then point the catalog entry at the table's latest version."""
        table.recover()
        self.attach(layer, name, table.require_current(), table.schema)

    def publish_marts(self) -> None:
        self.publish(MARTS, GAMES_TABLE, self.games)
        self.publish(MARTS, MOVES_TABLE, self.moves)

    def attach(
        self, layer: str, name: str, location: Folder, schema: StructType
    ) -> None:
        """Register Parquet files as an external table. An existing table with the same schema switches atomically."""
        self.create_layer(layer)
        full_name = self.qualified(layer, name)
        kind = self.kind(layer, name)
        if (
            kind == "table"
            and self.read(layer, name).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION {_quote_location(location)}"
            )
            self.spark.catalog.refreshTable(full_name)
            return
        self._unpublish(full_name, kind)
        self.spark.catalog.createTable(
            full_name,
            location.uri(),
            "parquet",
            schema.toNullable(),
            recursiveFileLookup="true",
        )

    def attach_partitioned(
        self, layer: str, name: str, location: Folder, schema: StructType, column: str
    ) -> None:
        """Register Parquet files as an external table partitioned by ``column`` if needed, and sync its partitions."""
        self.create_layer(layer)
        full_name = self.qualified(layer, name)
        kind = self.kind(layer, name)
        if kind != "table" or self._location_of(full_name).uri() != location.uri():
            self._unpublish(full_name, kind)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({_validate_identifier(column)}) LOCATION {_quote_location(location)}"
        )
        self.spark.sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")

    def publish_view(self, layer: str, name: str, query: str) -> None:
        self.create_layer(layer)
        full_name = self.qualified(layer, name)
        if self.kind(layer, name) == "table":
            self._unpublish(full_name, "table")
        self.spark.sql(f"CREATE OR REPLACE VIEW {full_name} AS {query}")

    def _location_of(self, full_name: str) -> Folder:
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}")
        return Folder(
            self.spark, description.filter("col_name = 'Location'").first()["data_type"]
        )

    def _unpublish(self, full_name: str, kind: str | None) -> None:
        """Drop the catalog entry only. Managed tables are rejected because dropping them deletes their data."""
        if (
            kind == "table"
            and self.spark.catalog.getTable(full_name).tableType == "MANAGED"
        ):
            raise ValueError(f"{full_name} is a managed table; drop or rename it first")
        if kind:
            self.spark.sql(f"DROP {kind.upper()} {full_name}")


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} cannot name a layer or a table")
    return name


def _quote_location(folder: Folder) -> str:
    escaped = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
