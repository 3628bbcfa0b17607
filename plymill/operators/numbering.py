"""Gap-free row numbering and running totals over a whole table, without a single-partition sort.

The sort key is split into ranges of similar size. Each range is numbered in its own window partition,
then offset by the total of the preceding ranges. A row's range depends only on its key, so the result
is deterministic across input partitionings and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from plymill.functions.common import array_literal, with_pushdown_barrier
from plymill.operators.joins import broadcast_if_small
from plymill.sources.scratch import materialize

RANGE_COLUMN = "_range"
MIN_ROWS_PER_RANGE = 500
ROWS_PER_RANGE = 100_000
RANGES_PER_TASK = 4
# Caps everything this module collects: the sample, the range boundaries and the per-range totals.
MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class KeyRanges:
    """Boundaries that split a sort key into ``count`` ranges."""

    key_type: StructType
    cuts_json: str
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], min_rows: int | None = None
    ) -> KeyRanges:
        """Compute range boundaries from a bounded sample. Sampling affects only range balance, never results."""
        keys_df = df.select(*keys)
        row_count = keys_df.count()
        ranges_for_cores = (
            RANGES_PER_TASK * df.sparkSession.sparkContext.defaultParallelism
        )
        max_useful_ranges = row_count // (min_rows or MIN_ROWS_PER_RANGE)
        num_ranges = min(
            max(ranges_for_cores, row_count // ROWS_PER_RANGE),
            max_useful_ranges,
            MAX_RANGES,
        )
        if num_ranges <= 1:
            return cls(keys_df.schema, "[]", 1)
        step = min(_SAMPLES_PER_RANGE, row_count // num_ranges)
        sample = keys_df.sample(num_ranges * step / row_count, seed=0)
        sorted_keys = F.sort_array(F.collect_list(F.struct(*keys)))
        boundaries = F.filter(sorted_keys, lambda _, i: i % step == step - 1)
        boundaries_json, boundary_count = sample.agg(
            F.to_json(boundaries), F.size(boundaries)
        ).first()
        return cls(keys_df.schema, boundaries_json, boundary_count + 1)

    def index(self) -> Column:
        """Return a row's 0-based range index: the number of boundaries <= its key, found by binary search."""
        if self.count == 1:
            return F.lit(0)
        boundaries = F.from_json(F.lit(self.cuts_json), ArrayType(self.key_type))
        key = F.struct(*self.key_type.names)
        steps = F.lit(
            [1 << power for power in reversed(range(self.count.bit_length()))]
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                F.try_element_at(boundaries, acc + step) <= key, acc + step
            ).otherwise(acc),
        )


def running_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    weights: Mapping[str, Column],
    *,
    first: int | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum column for each weight, ordered by ``order_by``, which must be a unique key.

    A weight of 1 gives 0-based row numbers. ``df`` is scanned more than once, but only the last scan needs
    more than the sort and weight columns; materialize it first if it is expensive to compute.

    Args:
        first: Limit the result to this many leading rows. Later ranges are filtered out before the shuffle.
    """
    ranges = KeyRanges.of(df, order_by)
    weights = {**weights, "_place": F.lit(1)}
    ranged_df = df.withColumn(RANGE_COLUMN, with_pushdown_barrier(ranges.index()))
    totals_df = ranged_df.groupBy(RANGE_COLUMN).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    totals = {row[RANGE_COLUMN]: row for row in totals_df.collect()}
    range_offsets = {
        name: [
            0,
            *accumulate(
                totals[i][name] if i in totals else 0 for i in range(ranges.count - 1)
            ),
        ]
        for name in weights
    }

    num_ranges = ranges.count
    if first is not None:
        num_ranges = sum(offset < first for offset in range_offsets["_place"])
        ranged_df = ranged_df.filter(F.col(RANGE_COLUMN) < num_ranges)
    cores = df.sparkSession.sparkContext.defaultParallelism
    row_count = sum(total["_place"] for i, total in totals.items() if i < num_ranges)
    num_partitions = max(
        1, min(num_ranges, max(cores, row_count // (RANGES_PER_TASK * ROWS_PER_RANGE)))
    )

    window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_columns = {
        name: array_literal(range_offsets[name], "bigint")[F.col(RANGE_COLUMN)]
        + F.sum(weight).over(window)
        - weight
        for name, weight in weights.items()
    }
    numbered_df = ranged_df.repartitionById(num_partitions, RANGE_COLUMN).withColumns(
        offset_columns
    )
    if first is not None:
        numbered_df = numbered_df.filter(F.col("_place") < first)
    return numbered_df.drop(RANGE_COLUMN, "_place")


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, *, first: int | None = None
) -> DataFrame:
    """Add consecutive 0-based row numbers, ordered by ``order_by``."""
    return running_offsets(df, order_by, {name: F.lit(1)}, first=first)


def number_rows_in_read_order(
    df: DataFrame, split_col: str, id_col: str, name: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add 0-based row numbers to materialized rows in file read order, without shuffling them.

    Args:
        split_col: Column identifying the input split that one task read. Splits are ordered by this column.
        id_col: Column holding ``monotonically_increasing_id()`` from that read, which is consecutive within a split.
        per: Restart the numbering at 0 for each value of these columns.
    """
    split_stats = df.groupBy(*per, split_col).agg(
        F.count("*").alias("size"), F.min(id_col).alias("first")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*per).orderBy(split_col)
    ) - F.col("size")
    offsets = materialize(
        split_stats.select(
            *per, split_col, (rows_before - F.col("first")).alias("_shift")
        )
    )
    joined_df = df.join(broadcast_if_small(offsets, offsets.count()), [*per, split_col])
    return joined_df.withColumn(name, F.col(id_col) + F.col("_shift")).drop("_shift")
