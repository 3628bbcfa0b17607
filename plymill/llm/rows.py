"""Run a Python function over the rows of a DataFrame, in Arrow batches and with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import plymill

# Pickle the package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(plymill)

# Maximum number of rows converted to Python objects at a time.
_ARROW_BATCH_ROWS = 256

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "1m"


def prefer_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size on the session, unless one is already configured.

    Text data fills the default 64 MB batch, and each task holds several off-heap copies of it across the JVM
    and Python. The setting is not restored, because Spark reads it only when the caller executes the plan.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def map_rows(df: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """Map each row to the tuple that ``function`` returns for its values. Array fields may be NumPy arrays."""
    prefer_small_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ARROW_BATCH_ROWS):
                values = [
                    column.to_pylist()
                    for column in batch.slice(start, _ARROW_BATCH_ROWS).columns
                ]
                results = zip(*map(function, *values), strict=True)
                columns = [
                    pa.array(result, field.type)
                    for result, field in zip(results, arrow_schema, strict=True)
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)
