"""Maintain running totals, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.operators.joins import join_null_safe
from plymill.sources.scratch import staged
from plymill.sources.stored_table import BucketedTable


def change_id(batch_id: int) -> str:
    return f"batch-{batch_id}"


def add_to_totals(
    totals: BucketedTable, batch_id: int, deltas: DataFrame, keys: Sequence[str]
) -> None:
    """Add ``deltas`` to the stored totals, deleting any group whose first measure drops to 0.

    If the deltas are derived from another stored table, call this before updating that table, so a
    replayed batch is either skipped as already applied or reads the same rows again.
    """
    if totals.has_applied(change_id(batch_id)):
        return
    measures = [name for name in totals.schema.names if name not in keys]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))

    with staged(sum_by_key(deltas)) as changes:
        existing = join_null_safe(
            totals.read_near(changes), changes.select(*keys), keys, "left_semi"
        )
        updated = sum_by_key(existing.unionByName(changes)).filter(
            F.col(measures[0]) != 0
        )
        totals.merge(change_id(batch_id), changes.select(*keys), updated)
