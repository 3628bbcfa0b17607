"""Read file streams and run streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plymill.session import settings_for_block
from plymill.sources.files import Folder
from plymill.sources.scratch import staged
from plymill.sources.tables import ROW_GROUP_BYTES

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# A backlog is processed in micro-batches of about this many row groups per core.
_ROW_GROUPS_PER_CORE = 8
# By default, Spark silently skips files more than a week older than the newest, which would drop backfills.
_MAX_FILE_AGE = "365000d"


def read_parquet_stream(
    source: Folder, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``source`` with an explicit schema."""
    spark = source.spark
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = (
            spark.sparkContext.defaultParallelism
            * _ROW_GROUPS_PER_CORE
            * ROW_GROUP_BYTES
        )
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source requires a directory or glob, so pass a single file as a glob matching only that file.
    parent, _, name = source.path.rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}" if source.is_file() else source.path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the result.

    Attributes:
        folder: Directory containing the job's checkpoint and tables.
        reads_batch_once: If false, each batch is first materialized in the shared checkpoint directory,
            so that ``store`` can reuse it and benefit from adaptive query execution.
    """

    changes: DataFrame
    output_mode: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: Folder
    reads_batch_once: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If unset, process all available files and stop."""
        spark = self.folder.spark
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.changes.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        # State never expires, so keep it on disk with RocksDB rather than on the executor heap.
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
        missing_conf = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        with settings_for_block(spark, missing_conf):
            return (
                writer.option("checkpointLocation", (self.folder / "checkpoint").path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run and return the current result."""
        self.start().awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.reads_batch_once:
            self.store(batch_df, batch_id)
            return
        with staged(batch_df, self.folder.spark) as staged_df:
            self.store(staged_df, batch_id)
