"""Generate Jaccard join candidates by partitioning the token universe (Deng, Li, Wen and Feng, VLDB 2015).

Two similar sets differ in at most H tokens, where H depends on their sizes. Sets are grouped into size
bands, and each band hash-partitions the universe into its own number of segments. The inverted index stores
every set's subset in each segment, along with that subset's one-deletion neighbours.

A set probes the index in steps. The first step in a segment finds the sets with an identical subset,
and the second finds those that differ by one token. A set missed by H + 1 steps differs in more than H
tokens, so any H + 1 steps find every match. Choosing the cheapest steps avoids the long posting lists of
empty segments and of passages that many documents share.

The input DataFrame has the columns ``id``, ``size``, ``tokens`` (distinct 64-bit hashes) and ``shareable``, an
upper bound on the number of tokens that also occur in other sets.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plymill.llm.rows import map_rows
from plymill.llm.shingles import splitmix64_mix
from plymill.operators.joins import join_lookup
from plymill.sources.scratch import Keep


def max_symmetric_difference(size: int, other_size: int, threshold: Fraction) -> int:
    """Return the largest symmetric difference at which sets of these sizes still meet ``threshold``."""
    return math.floor((size + other_size) * (1 - threshold) / (1 + threshold))


def segment_count(band: int, threshold: Fraction) -> int:
    """Return a segment count high enough that the band's own sets need only first steps. Band b holds b-bit sizes."""
    max_size = 2**band - 1
    cross_band_bound = (
        max_symmetric_difference(max_size, math.floor(max_size / threshold), threshold)
        // 2
    )
    return (
        max(max_symmetric_difference(max_size, max_size, threshold), cross_band_bound)
        + 1
    )


def build_postings(sets: DataFrame, threshold: Fraction, checkpoint: Keep) -> DataFrame:
    """Build the index entries and probes. Each set in a similar pair probes a posting list containing the other.

    Returns:
        ``key`` and ``whole``, which identify the posting list; the set's ``id``; ``probing``, true for a probe and
        false for an index entry; ``hub``, the most representative set for the key; and ``cost``, a probe's
        candidate count.
    """
    keys = _segment_keys(sets, threshold)
    posting_stats = checkpoint(_posting_list_lengths(keys))
    matched_keys = checkpoint(
        join_lookup(
            keys, posting_stats.drop("count"), ["key"], key_counts=posting_stats
        )
    )
    columns = ["key", "whole", "id", "hub"]
    probes = checkpoint(
        _select_cheapest_probes(matched_keys).select(*columns, "cost")
    ).withColumn("probing", F.lit(True))
    entries = (
        matched_keys.filter("indexed")
        .select(*columns)
        .withColumn("probing", F.lit(False))
    )
    return probes.unionByName(entries, allowMissingColumns=True)


def _segment_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute a key for each ``whole`` subset and one-deletion neighbour, in every band that may contain a match.

    A set is ``indexed`` only in its own band. ``spare`` is the number of probe steps it can skip in the band.
    ``oddness`` is the fraction of its tokens that occur in no other set, in thousandths.
    """

    def compute_band_keys(
        set_id: int, tokens: list[int], uniqueness: int, max_match_size: int, band: int
    ) -> tuple:
        size = len(tokens)
        num_segments = segment_count(band, threshold)
        hashes = np.array(tokens, np.int64).view(np.uint64)
        segments = (hashes % num_segments).astype(np.int32)
        # A subset's key is a per-segment seed plus the sum of its token hashes, so deleting a token is a subtraction.
        subset_keys = splitmix64_mix(
            np.arange(num_segments, dtype=np.uint64) + (band << 32)
        )
        np.add.at(subset_keys, segments, hashes)
        skippable_steps = (
            2 * num_segments
            - max_symmetric_difference(
                size, min(max_match_size, 2**band - 1), threshold
            )
            - 1
        )
        return (
            *(set_id, uniqueness, band, band == size.bit_length(), skippable_steps),
            np.concatenate([np.arange(num_segments, dtype=np.int32), segments]),
            np.concatenate([subset_keys, subset_keys[segments] - hashes]).view(
                np.int64
            ),
            np.arange(num_segments + size) < num_segments,
        )

    def get_band(size: Column) -> Column:
        return F.length(F.bin(size))

    size = F.col("size").cast("bigint")
    max_overlap = F.col("shareable").cast("bigint")
    numer, denom = threshold.as_integer_ratio()
    min_match_size = F.ceil(size * numer / denom)
    max_match_size = F.floor(max_overlap * (numer + denom) / numer) - size
    banded_sets = sets.select(
        "id",
        "tokens",
        F.floor(1000 * (1 - max_overlap / size)).alias("oddness"),
        max_match_size.alias("largest_partner"),
        F.explode(F.sequence(get_band(min_match_size), get_band(max_match_size))),
    )
    set_fields = "id bigint, oddness bigint, band int, indexed boolean, spare int"
    key_fields = "segment array<int>, key array<bigint>, whole array<boolean>"
    keyed = map_rows(banded_sets, compute_band_keys, f"{set_fields}, {key_fields}")
    return keyed.select(
        *keyed.columns[:-3], F.inline(F.arrays_zip("segment", "key", "whole"))
    )


def _posting_list_lengths(keys: DataFrame) -> DataFrame:
    """Return the subset and neighbour posting list lengths for each key that can produce a candidate pair."""
    is_indexed = F.col("indexed")
    is_full_subset = F.col("whole")
    # The set with the lowest fraction of unique tokens is closest to the cluster centre. Break ties by id hash.
    hub_rank = F.when(
        is_indexed,
        F.shiftleft("oddness", 52) + F.shiftrightunsigned(F.xxhash64("id"), 12),
    )
    return (
        keys.groupBy("key")
        .agg(
            F.count("*").alias("count"),
            F.bool_or(is_full_subset).alias("has_whole"),
            F.count_if(is_indexed & is_full_subset).alias("subsets"),
            F.count_if(is_indexed & ~is_full_subset).alias("neighbours"),
            F.min_by("id", hub_rank).alias("hub"),
        )
        .filter("count > 1 and has_whole and subsets + neighbours > 0")
        .drop("has_whole")
    )


def _select_cheapest_probes(matched_keys: DataFrame) -> DataFrame:
    """Select each set's probes, skipping its ``spare`` most expensive steps. Steps with no candidates are free."""

    def build_probe(step: int, is_full_subset: bool, cost: Column) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(is_full_subset).alias("whole"),
            cost.alias("cost"),
        )

    num_subsets = F.col("subsets")
    num_neighbours = F.col("neighbours")
    subset_probes = F.array(
        build_probe(1, True, num_subsets - F.col("indexed").cast("int")),
        build_probe(2, False, num_neighbours),
    )
    neighbour_probes = F.array(build_probe(2, True, num_subsets))
    probe_options = F.inline(
        F.when(F.col("whole"), subset_probes).otherwise(neighbour_probes)
    )
    probes = matched_keys.repartition("id").select(
        *matched_keys.drop("whole").columns, probe_options
    )

    # Costs are cumulative within a segment, because the second step requires the first.
    cumulative_window = Window.partitionBy("id", "band", "segment").orderBy("step")
    rank_window = Window.partitionBy("id", "band").orderBy(
        F.desc("price"), F.desc("step"), "segment"
    )
    return (
        probes.withColumn("price", F.sum("cost").over(cumulative_window))
        .filter("price > 0")
        .withColumn("place", F.dense_rank().over(rank_window))
        .filter("place > spare and cost > 0")
    )
