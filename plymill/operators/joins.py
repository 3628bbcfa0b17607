"""Many-to-one joins that handle heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum row count for explicitly broadcasting a narrow table.
BROADCAST_ROWS = 500_000

# Keys with more rows than this are salted. Only the most frequent keys qualify, which bounds the size
# of the hot-key broadcast; any other key then holds at most 1/MAX_HOT_KEYS of the rows.
ROWS_PER_LANE = 50_000
MAX_HOT_KEYS = 20_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``max_rows``, an upper bound on its row count, is within the threshold."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROWS else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose ``count`` is too large for one task, with a broadcast hint.

    The ``_lanes`` column holds the number of salt buckets that each key needs.
    """
    return F.broadcast(
        key_counts.filter(F.col("count") > ROWS_PER_LANE)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, F.ceil(F.col("count") / ROWS_PER_LANE).alias("_lanes"))
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with few rows per key, using null-safe equality.

    The lookup table is broadcast if ``table_rows`` is within the threshold. Otherwise the fact rows for each
    hot key are salted, and the matching lookup rows are replicated to every salt bucket. Adaptive query
    execution cannot handle this skew when the lookup comes directly from an aggregation, as it usually does.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        table_rows: An upper bound on the row count of ``lookup``, if known.
        key_counts: The precomputed ``count`` per key in ``facts``, if available. Avoids an extra scan of ``facts``.
    """
    if table_rows is not None and table_rows <= BROADCAST_ROWS:
        return join_null_safe(facts, F.broadcast(lookup), keys, how)

    hot_keys = find_hot_keys(
        facts.groupBy(*keys).count() if key_counts is None else key_counts, keys
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    # Salt by partition ID rather than randomly, so a row gets the same salt when its task is retried.
    salted = join_null_safe(facts, hot_keys, keys, "left").withColumn(
        "_lane", F.spark_partition_id() % num_salts
    )
    replicated = join_null_safe(lookup, hot_keys, keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    )
    return join_null_safe(
        salted.drop("_lanes"), replicated.drop("_lanes"), [*keys, "_lane"], how
    ).drop("_lane")
