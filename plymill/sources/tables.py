"""Read the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plymill.schemas import TABLES
from plymill.sources.files import Folder, input_file_count

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        table_folder(spark, data_dir, name).path
    )


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_games")


def read_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_moves")


def read_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw games with the schema inferred from the files, so missing columns can be detected."""
    return spark.read.parquet(table_folder(spark, data_dir, "raw_games").path)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw games, partitioned across all cores for jobs that parse every movetext."""
    return repartition_small_input(read_raw_games(spark, data_dir), "src_row")


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` only if its input files are too few and too small to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        0 < input_file_count(df) < parallelism
        and _input_bytes(df) < parallelism * ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism, *keys)
    return df


def save(df: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite a job-owned output directory with ``df`` and read the result back."""
    df.write.parquet(folder.claim(), mode="overwrite")
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, as a local relation that is read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets Catalyst prune the joins and unions that use it."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).where(F.lit(False))


def _input_bytes(df: DataFrame) -> int:
    return sum(Folder(df.sparkSession, unquote(uri)).size() for uri in df.inputFiles())
