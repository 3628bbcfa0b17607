"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from plymill.session import settings_for_block
from plymill.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

type Keep = Callable[[DataFrame], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plymill-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a subfolder of the checkpoint folder that is deleted when the Spark process exits."""
    return checkpoint_folder(spark).session_child("plymill")


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder at ``output_dir``, or a new scratch folder if none is given."""
    return Folder(spark, str(output_dir)) if output_dir else scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates lineage like ``checkpoint()``, but downstream reads also get column pruning, predicate pushdown
    and accurate size statistics for join planning.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession))


@contextmanager
def staged(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files on exit, so long-running streams do not accumulate scratch data.

    The yielded DataFrame is bound to ``spark`` if one is given.
    """
    with checkpoint_folder(spark or df.sparkSession).working_child("plymill") as folder:
        yield _write_and_read_back(df, folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Keep]:
    """Yield a ``materialize`` function for multi-step jobs, and delete all of its tables on exit.

    A table's shuffle files are deleted as soon as it is written, so the job only needs disk space for
    its tables and one step's shuffle data at a time.
    """
    with ExitStack() as stack:

        def materialize_step(df: DataFrame) -> DataFrame:
            with settings_for_block(spark, _SHUFFLE_CLEANUP_SETTINGS):
                return stack.enter_context(staged(df))

        yield materialize_step


def _write_and_read_back(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path, mode="append")
    return folder.spark.read.schema(df.schema).parquet(folder.path)
