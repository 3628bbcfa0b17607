"""Queries over the uploaded CSV files stored in a folder of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from plymill.schemas import REQUIRED_COLUMNS
from plymill.sources.csv_reader import (
    CHUNK_ROWS,
    append_batches,
    number_in_source_order,
)
from plymill.sources.tables import read_raw_games, read_table
from plymill.sources.uploads import restore_uploads
from plymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six required columns of every valid line, resolved against each file's own header."""
    uploads = restore_uploads(read_table(spark, data_dir, "csv_lines"))
    return uploads.trace(uploads.scan().records)


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that cannot be parsed as a game, and return the quarantined rows."""
    uploads = restore_uploads(read_table(spark, data_dir, "csv_lines"))
    return Warehouse.open(spark, output_dir).quarantine(
        "csv_lines", uploads.trace(uploads.scan().rejects)
    )


def csv_scan_chunked(
    spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the records of all files, numbered in source order and assigned to chunks."""
    uploads = restore_uploads(read_table(spark, data_dir, "csv_lines"))
    records_df = uploads.scan().records
    log.info("Read %d records", records_df.count())
    numbered_df = uploads.trace(number_in_source_order(records_df, chunk_rows))
    return numbered_df.select("src_row", "chunk_no", "file_id", *REQUIRED_COLUMNS)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the six required columns of the archive and the uploaded records, keeping duplicates."""
    uploaded_df = (
        restore_uploads(read_table(spark, data_dir, "csv_lines")).scan().records
    )
    return append_batches([read_raw_games(spark, data_dir), uploaded_df]).select(
        *REQUIRED_COLUMNS
    )
