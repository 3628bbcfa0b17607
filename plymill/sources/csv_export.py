"""CSV exports that round-trip losslessly: null is an empty field and an empty string is ``""``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plymill.sources.files import Folder

# Values may contain line breaks, so export files are not splittable. Keep each small enough for one task.
RECORDS_PER_FILE = 5_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def write_export(
    df: DataFrame,
    folder: Folder,
    key: str,
    partition_by: Sequence[str] = (),
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Overwrite the export in ``folder``. Every file has a header, and ``key`` is the first column."""
    reordered_df = df.select(key, *(name for name in df.columns if name != key))
    reordered_df.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=records_per_file,
        partitionOverwriteMode="static",
    ).partitionBy(*partition_by).csv(folder.claim(), mode="overwrite")


def read_export(folder: Folder, schema: StructType) -> DataFrame:
    """Read an export with an explicit schema. A header mismatch or malformed value fails the job."""
    # By default the reader also parses "" as null. A null sentinel that appears in no file prevents this.
    null_sentinel = uuid.uuid4().hex
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(folder.path)
