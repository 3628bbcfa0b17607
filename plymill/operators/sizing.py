"""Size partitions by row count, for stages that hold a whole partition in a sort buffer or hash table.

Spark sizes partitions by compressed bytes, but narrow rows take about 30 times that in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for ``rows`` rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(rows / (cores * ROWS_PER_TASK)), 1)


def partition_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition ``df``, which has at most ``rows`` rows, by ``keys``. AQE sizes the partitions of small inputs."""
    spark = df.sparkSession
    num_partitions = task_count(spark, rows)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # With fewer partitions than spark.sql.shuffle.partitions, a downstream join would shuffle again.
    return df.repartition(
        max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def partition_groups(
    df: DataFrame, group_col: str, num_groups: int, rows_per_group: int, split_by: str
) -> DataFrame:
    """Repartition by a 0-based group id so each task gets few groups, salting large groups by ``split_by``."""
    num_salts = math.ceil(rows_per_group / ROWS_PER_TASK)
    salted_key = F.col(group_col) * num_salts + F.pmod(
        F.hash(split_by), F.lit(num_salts)
    )
    return df.repartitionById(
        task_count(df.sparkSession, num_groups * rows_per_group), salted_key
    )
