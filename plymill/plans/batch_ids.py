"""Content-based batch ids, used to detect batches that have already been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.functions.common import row_hash


def content_hash(df: DataFrame) -> str:
    """Return a hash of the rows that is independent of row order and file layout."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash(*map(F.col, df.columns)).cast("decimal(38,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**128:x}"
