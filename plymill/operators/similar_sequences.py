"""An exact similarity join on token sequences that compares only pairs sharing a signature.

Sequences are compared as sets of (position, token). At Jaccard similarity t, two sequences can differ in
at most a fraction (1 - t) / (1 + t) of the shorter one's positions. If those positions are split into one
more stripe than the maximum number of mismatches, at least one stripe must match exactly (pigeonhole
principle), so using stripes as signatures gives no false negatives. A stripe covers every k-th position,
so it extends well past a common opening and rarely matches by chance.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.functions.common import array_literal, with_pushdown_barrier
from plymill.functions.movetext import token_count
from plymill.operators.joins import join_lookup
from plymill.sources.scratch import Keep, materialize, scratch_tables

# Each length class spans lengths within this factor, and its sequences share a stripe layout.
_LENGTH_CLASS_GROWTH = 1.2
# To limit skew, rows sharing a join key are salted into tiles of this size, each with its own join key.
TILE_ROWS = 1_000


def similar_pairs(sequences: DataFrame, threshold: float, min_length: int) -> DataFrame:
    """Return all pairs at or above ``threshold``, as ``id_a`` < ``id_b`` with their exact ``similarity``.

    Identical sequences are deduplicated before the search and expanded back to row pairs in the result.

    Args:
        sequences: Two columns: a unique id, and an array of at least ``min_length`` tokens containing no spaces.
    """
    if not 0.5 <= threshold <= 1 or min_length < 1:
        raise ValueError(
            "The threshold must lie between 0.5 and 1, and the least length be positive"
        )
    min_jaccard = Fraction(str(threshold)).limit_denominator(10**6)
    text = F.array_join("tokens", " ")
    df = sequences.toDF("id", "tokens").select("id", text.alias("text"))
    df = materialize(df.withColumn("digest", F.unhex(F.sha2("text", 256))))
    with scratch_tables(sequences.sparkSession) as persist:
        distinct_df = persist(
            df.groupBy("digest", "text").agg(
                F.min("id").alias("id"), F.count("*").alias("count")
            )
        )
        pairs = persist(
            _find_candidate_pairs(
                persist(_build_signatures(distinct_df, min_jaccard, min_length)),
                min_jaccard,
                persist,
            )
        )
        lookup_df = distinct_df.select(
            "id", "digest", "text", _tile_count().alias("tiles")
        )
        candidates = pairs
        for side in "ab":
            key = f"id_{side}"
            candidates = join_lookup(
                candidates,
                _suffix_columns(lookup_df, side),
                [key],
                key_counts=pairs.groupBy(key).count(),
            )
        duplicates = distinct_df.filter(F.col("count") > 1).select(
            "digest", _tile_count(), "digest", _tile_count(), F.lit(1.0)
        )
        matches = materialize(_verified(candidates, min_jaccard).union(duplicates))
    return _expand_to_row_pairs(matches, df.select("digest", "id"))


def _length_classes(min_jaccard: Fraction, min_length: int) -> Column:
    """Return all length classes, each with the number of stripes its longest sequence requires."""
    classes, low = [], min_length
    while low < 2**31:
        high = min(int(low * _LENGTH_CLASS_GROWTH), 2**31 - 1)
        classes.append(
            {
                "low": low,
                "high": high,
                "stripes": int(high * (1 - min_jaccard) / (1 + min_jaccard)) + 1,
            }
        )
        low = high + 1
    return array_literal(classes, "struct<low: int, high: bigint, stripes: int>")


def _build_signatures(
    distinct_df: DataFrame, min_jaccard: Fraction, min_length: int
) -> DataFrame:
    """Hash each sequence's stripes for its own length class and every shorter class that could contain a match."""
    tokens = F.col("tokens")
    length = F.size("tokens").cast("bigint")

    def is_candidate_class(bounds: Column) -> Column:
        return (bounds["low"] <= length) & (
            bounds["high"] * min_jaccard.denominator >= length * min_jaccard.numerator
        )

    positions = F.sequence("stripe", F.col("low") - 1, "stripes")
    return (
        distinct_df.select("id", F.split("text", " ").alias("tokens"))
        .select(
            "*",
            F.inline(
                F.filter(_length_classes(min_jaccard, min_length), is_candidate_class)
            ),
        )
        .withColumn("stripe", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)))
        .select(
            "id",
            length.alias("length"),
            (length <= F.col("high")).alias("own_class"),
            F.xxhash64(
                "low", "stripe", F.transform(positions, lambda i: tokens[i])
            ).alias("signature"),
        )
    )


def _find_candidate_pairs(
    signatures: DataFrame, min_jaccard: Fraction, persist: Keep
) -> DataFrame:
    """Pair each sequence ``id_a`` with every equal-length or longer ``id_b`` that matches one of its stripes."""
    counts = persist(signatures.groupBy("signature").count().filter(F.col("count") > 1))
    shared_df = join_lookup(
        signatures, counts, ["signature"], table_rows=counts.count(), key_counts=counts
    )
    shorter = shared_df.filter("own_class").select(
        "signature",
        _explode_tiles(_tile_count()).alias("tile"),
        F.struct("length", "id").alias("a"),
    )
    longer = shared_df.select(
        "signature",
        _assign_tile(_tile_count()).alias("tile"),
        F.struct("length", "id").alias("b"),
    )
    length_filter = (
        F.col("a.length") * min_jaccard.denominator
        >= F.col("b.length") * min_jaccard.numerator
    )
    pairs = shorter.join(longer, ["signature", "tile"]).filter(
        (F.col("a") < F.col("b")) & length_filter
    )
    return pairs.select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")
    ).distinct()


def _verified(candidates: DataFrame, min_jaccard: Fraction) -> DataFrame:
    token_matches = F.zip_with(
        F.split("text_a", " "), F.split("text_b", " "), lambda a, b: a == b
    )
    overlap = F.array_size(F.filter(token_matches, lambda is_match: is_match)).cast(
        "bigint"
    )
    union_size = (
        token_count(F.col("text_a")) + token_count(F.col("text_b")) - F.col("shared")
    )
    scored_df = candidates.withColumn(
        "shared", with_pushdown_barrier(overlap)
    ).withColumn("in_either", union_size)
    return scored_df.filter(
        F.col("shared") * min_jaccard.denominator
        >= F.col("in_either") * min_jaccard.numerator
    ).select(
        "digest_a",
        "tiles_a",
        "digest_b",
        "tiles_b",
        (F.col("shared") / F.col("in_either")).alias("similarity"),
    )


def _expand_to_row_pairs(matches: DataFrame, df: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated sequences into pairs of their original rows."""
    digests = matches.select("digest_a", "tiles_a").union(
        matches.select("digest_b", "tiles_b")
    )
    matched_df = join_lookup(
        df,
        digests.toDF("digest", "tiles").distinct(),
        ["digest"],
        table_rows=2 * matches.count(),
    )
    tiled_df = matched_df.select(
        "digest", _assign_tile(F.col("tiles")).alias("tile"), "id"
    )
    # These joins fan out, so spread them across all cores even when the input is small.
    num_partitions = matches.sparkSession.sparkContext.defaultParallelism
    pairs = matches
    for side in "ab":
        join_keys = [f"digest_{side}", f"tile_{side}"]
        exploded_df = pairs.withColumn(
            f"tile_{side}", _explode_tiles(F.col(f"tiles_{side}"))
        )
        pairs = exploded_df.repartition(num_partitions, *join_keys).join(
            _suffix_columns(tiled_df, side), join_keys
        )
    unique_df = pairs.filter(
        (F.col("digest_a") != F.col("digest_b")) | (F.col("id_a") < F.col("id_b"))
    )
    return unique_df.select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        "similarity",
    )


def _tile_count() -> Column:
    return F.ceil(F.col("count") / TILE_ROWS)


def _assign_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_tiles)


def _explode_tiles(num_tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_tiles - 1))


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*(f"{name}_{side}" for name in df.columns))
