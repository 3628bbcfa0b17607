"""Publish the source tables, piece values and models to their warehouse layers."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill import schemas
from plymill.models.definitions import MODELS, PUBLISHED_MODELS
from plymill.sources.csv_export import read_export, write_export
from plymill.sources.files import Folder
from plymill.sources.tables import create_local_df, table_folder
from plymill.sources.warehouse import (
    GAMES_TABLE,
    MARTS,
    MOVES_TABLE,
    SEEDS,
    STAGING,
    Warehouse,
)

PIECE_COSTS_TABLE = "piece_costs"
SOURCE_TABLES = (GAMES_TABLE, MOVES_TABLE)


def attach_sources(
    warehouse: Warehouse, data_dir: str, tables: Iterable[str] = SOURCE_TABLES
) -> None:
    """Register existing games and moves files as tables in the marts layer, without copying them."""
    for name in tables:
        warehouse.attach(
            MARTS,
            name,
            table_folder(warehouse.spark, data_dir, name),
            schemas.TABLES[name],
        )


def load_seed(warehouse: Warehouse, csv_file: Folder) -> None:
    """Load the piece values from CSV with the header ``piece_id,piece_cost``."""
    warehouse.store(
        SEEDS, PIECE_COSTS_TABLE, read_export(csv_file, schemas.PIECE_COSTS)
    )


def ensure_seed(warehouse: Warehouse) -> None:
    """Publish the piece values table, creating it with the standard values if it does not exist."""
    table = warehouse.table(SEEDS, PIECE_COSTS_TABLE, schemas.PIECE_COSTS)
    if not table.exists():
        costs = [
            (piece, pawns * schemas.COST_PER_PAWN)
            for piece, pawns in schemas.PIECE_VALUES.items()
        ]
        table.replace(create_local_df(warehouse.spark, costs, table.schema.toDDL()))
    warehouse.publish(SEEDS, PIECE_COSTS_TABLE, table)


def publish_piece_costs(warehouse: Warehouse, piece_costs: DataFrame) -> None:
    """Export the piece values to a seed file and load it into the seeds layer."""
    seed_folder = warehouse.export_folder(PIECE_COSTS_TABLE)
    write_export(piece_costs, seed_folder, "piece_id")
    load_seed(warehouse, seed_folder)


def publish_models(
    warehouse: Warehouse,
    names: Iterable[str] = PUBLISHED_MODELS,
    as_tables: Collection[str] = (),
    *,
    keep_existing: bool = False,
) -> None:
    """Publish the named models to the staging layer in dependency order.

    Models in ``as_tables`` are materialized as tables. The rest are views, which reflect later changes to the marts.
    """

    @cache
    def resolve_relation(name: str) -> str:
        if name in SOURCE_TABLES:
            return warehouse.qualified(MARTS, name)
        model = MODELS[name]
        if keep_existing and model.published and warehouse.kind(STAGING, name):
            return warehouse.qualified(STAGING, name)
        query = model.sql.format_map(
            {dependency: resolve_relation(dependency) for dependency in model.reads}
        )
        if not model.published:
            return f"({query})"
        if name in as_tables:
            warehouse.store(STAGING, name, warehouse.spark.sql(query))
        else:
            warehouse.publish_view(STAGING, name, query)
        return warehouse.qualified(STAGING, name)

    names = list(names)
    unknown = {*names, *as_tables} - set(PUBLISHED_MODELS)
    if unknown:
        raise ValueError(
            f"Unknown models {sorted(unknown)}; choose from {PUBLISHED_MODELS}"
        )
    for name in names:
        resolve_relation(name)


def list_published_objects(warehouse: Warehouse) -> DataFrame:
    """Return the kind, row count and distinct game count of each published object, read by its catalog name."""

    def describe(layer: str, name: str) -> DataFrame:
        df = warehouse.read(layer, name)
        game_count = (
            F.count_distinct("game_id")
            if "game_id" in df.columns
            else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("name"),
            F.lit(warehouse.kind(layer, name)).alias("kind"),
            F.count("*").alias("row_count"),
            game_count.alias("game_count"),
        )

    layers = {
        MARTS: SOURCE_TABLES,
        SEEDS: (PIECE_COSTS_TABLE,),
        STAGING: PUBLISHED_MODELS,
    }
    return reduce(
        DataFrame.union,
        (describe(layer, name) for layer, names in layers.items() for name in names),
    )
