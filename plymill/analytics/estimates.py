"""Approximate aggregations over the full archive using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.analytics.archive import with_plies
from plymill.analytics.openings import SEQUENCE_PLIES
from plymill.functions import movetext
from plymill.operators.heavy_hitters import frequent_ngrams

PERCENTS = (25, 50, 75, 99)
LINE_PLIES = 12
SEQUENCE_SUPPORT = 0.0002

# Bounds the quantile rank error at 0.1% of the group size.
_QUANTILE_ACCURACY = 1_000
# 2**14 registers give a standard error below 1%.
_SKETCH_PRECISION_BITS = 14


def length_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate quantiles of movetext length, per opening and overall."""
    lengths = raw.filter(F.col("an").isNotNull()).select(
        "opening", F.length("an").alias("length")
    )
    quantiles = F.percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    rolled_up = lengths.rollup("opening").agg(
        _grouping_scope(), F.count("*").alias("games"), quantiles.alias("quantiles")
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    ).alias("percent", "an_length")
    return rolled_up.select("*", exploded_quantiles).select(
        "scope", "opening", "percent", "games", "an_length"
    )


def line_sketches(raw: DataFrame, depth: int = LINE_PLIES) -> DataFrame:
    """Return each opening's game count and a HyperLogLog ``sketch`` of its ``depth``-ply lines."""
    sketch = F.hll_sketch_agg(
        movetext.line(F.col("plies"), depth), _SKETCH_PRECISION_BITS
    )
    return (
        with_plies(raw, at_least=depth)
        .groupBy("opening")
        .agg(F.count("*").alias("games"), sketch.alias("sketch"))
    )


def distinct_lines(sketches: DataFrame) -> DataFrame:
    """Estimate distinct line counts per opening and overall by merging sketches from any number of batches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    merged = sketches.rollup("opening").agg(
        _grouping_scope(),
        F.sum("games").alias("games"),
        estimate.alias("distinct_lines"),
    )
    return merged.select("scope", "opening", "games", "distinct_lines")


def frequent_sequences(
    raw: DataFrame, min_support: float = SEQUENCE_SUPPORT
) -> DataFrame:
    """Find three-ply sequences with relative frequency of at least ``min_support``, with error at most ``min_support / 4``."""
    return frequent_ngrams(
        with_plies(raw).select("plies"),
        SEQUENCE_PLIES,
        min_support,
        error=min_support / 4,
    )


def _grouping_scope() -> Column:
    return F.when(F.grouping("opening") == 1, "all").otherwise("opening").alias("scope")
