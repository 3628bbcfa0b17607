"""An append-only Parquet table partitioned by batch number."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plymill.sources.files import Folder
from plymill.sources.tables import create_empty_df

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class BatchTable:
    """A table with idempotent batch writes: a batch replayed after a restart overwrites its own partition."""

    folder: Folder
    schema: StructType

    def write(self, df: DataFrame, batch_no: int) -> None:
        partition_path = f"{self.folder.claim()}/{BATCH_COLUMN}={batch_no:d}"
        df.select(*self.schema.names).write.parquet(partition_path, mode="overwrite")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those numbered below ``before``."""
        return self.read_numbered(before=before).drop(BATCH_COLUMN)

    def read_numbered(
        self, since: int | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the batches in the range ``[since, before)``, including the batch number column."""
        spark = self.folder.spark
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not self.folder.exists():
            return create_empty_df(spark, schema)
        df = spark.read.schema(schema).parquet(self.folder.path)
        df = df if since is None else df.filter(F.col(BATCH_COLUMN) >= since)
        return df if before is None else df.filter(F.col(BATCH_COLUMN) < before)

    def size(self, batch_numbers: Iterable[int]) -> int:
        """Return the total size of the given batches in bytes."""
        partitions = (
            self.folder / f"{BATCH_COLUMN}={batch_no:d}" for batch_no in batch_numbers
        )
        return sum(partition.size() for partition in partitions if partition.exists())
