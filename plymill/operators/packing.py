"""Next-fit bin packing: assign items to fixed-capacity bins in order, without splitting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.operators.numbering import running_offsets
from plymill.sources.scratch import materialize
from plymill.sources.tables import create_local_df

_ITEM_BIN_SIZE = 64


def pack_in_order(
    items: DataFrame, key: str, size: str, limit: int, name: str
) -> tuple[DataFrame, int]:
    """Assign each ``key`` a 0-based bin, starting a new bin at the first item that does not fit.

    Sizes must be positive, and an item larger than ``limit`` gets its own bin. Each bin boundary depends
    on all earlier bins, so boundaries are found by pointer doubling: each item points to where the next
    bin would start if a bin started at that item, and each iteration doubles the jump length.

    Returns:
        The keys with their bin in column ``name``, and the number of bins.
    """
    if limit < 1:
        raise ValueError("The limit must be at least 1")
    items = materialize(items.select(key, size))
    total_size = items.agg(F.sum(size)).first()[0] or 0
    if total_size <= limit:
        return items.select(key, F.lit(0).alias(name)), 1

    start = F.col("start")
    offsets = materialize(running_offsets(items, [key], {"start": F.col(size)}))
    item_ranges = offsets.select(
        start.alias("low"), (start + F.col(size)).alias("high")
    )
    overflow = offsets.select(
        "start", (start + F.greatest(F.lit(limit), size)).alias("at")
    )
    next_bin = materialize(
        _range_join(overflow, item_ranges, _ITEM_BIN_SIZE).select(
            "start", F.col("low").alias("to")
        )
    )

    jumps = next_bin
    bin_starts = create_local_df(
        items.sparkSession, [(0, 0)], f"start bigint, {name} int"
    )
    num_bins = 1
    while True:
        new_starts = bin_starts.join(jumps, "start").select(
            "to", F.col(name) + num_bins
        )
        bin_starts = materialize(bin_starts.union(new_starts))
        stride, num_bins = num_bins, bin_starts.count()
        if num_bins < 2 * stride:
            break
        next_jumps = jumps.toDF("to", "further")
        jumps = materialize(
            jumps.join(next_jumps, "to").select("start", F.col("further").alias("to"))
        )

    bin_ranges = bin_starts.join(next_bin, "start", "left").select(
        name, start.alias("low"), F.coalesce("to", F.lit(total_size)).alias("high")
    )
    return (
        _range_join(offsets.select(key, start.alias("at")), bin_ranges, limit).select(
            key, name
        ),
        num_bins,
    )


def _range_join(points: DataFrame, ranges: DataFrame, cell_size: int) -> DataFrame:
    """Join each point to the range where ``low <= at < high``, using an equi-join on fixed-size cells."""
    cells = F.explode(
        F.expr(f"sequence(low div {cell_size:d}, (high - 1) div {cell_size:d})")
    )
    joined_df = points.withColumn("cell", F.expr(f"at div {cell_size:d}")).join(
        ranges.withColumn("cell", cells), "cell"
    )
    return joined_df.filter("low <= at AND at < high")
