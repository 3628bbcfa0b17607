"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune documents with too many unique shingles (found in no other document) to reach the threshold.
   This removes most of a corpus. Deduplicate identical shingle sets.
2. Generate candidate pairs from the remaining sets: see ``segment_index``.
3. Verify each candidate pair on the full sets, with shingles represented by their 64-bit hashes.

Posting lists are never truncated, so no match is missed. To find groups, each set is first verified against
the hubs of its posting lists, and then probes only groups larger than its own. This avoids generating all
pairs within a large group of near-duplicates, and its members need no further probing.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plymill.functions.common import with_pushdown_barrier
from plymill.llm import segment_index
from plymill.llm.documents import (
    drop_ids,
    keep_ids,
    deduplicate_documents,
    select_deduplicated_texts,
)
from plymill.llm.shingles import min_symmetric_difference, shingle_sets
from plymill.operators.components import connected_components
from plymill.operators.joins import broadcast_if_small, join_lookup
from plymill.sources.scratch import Keep, materialize, scratch_tables

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.75

# Number of hubs to check per set before the exhaustive comparison. Affects performance only, not results.
_MAX_HUB_CANDIDATES = 3
# The corpus-wide prefilter samples this multiple of the unique-shingle fraction needed to prune a document.
_PREFILTER_MARGIN = Fraction(8, 5)
_POSTING_LIST_KEYS = ["key", "whole"]


def find_similar_groups(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD, words: int = SHINGLE_SIZE
) -> DataFrame:
    """Group documents into connected components, linking pairs with a similarity of at least ``threshold``.

    A text shorter than ``words`` words forms a single shingle. Null, empty and blank texts have no shingles and
    never match. Input is deduplicated as in ``deduplicate_documents``, and other columns are ignored.

    Returns:
        One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its group.
    """
    ratio = _as_fraction(threshold)
    with scratch_tables(docs.sparkSession) as stage:
        members, sets = _deduplicate_shingle_sets(docs, ratio, words, stage)
        nodes, set_count = sets.select("id"), sets.count()
        postings = segment_index.build_postings(sets, ratio, stage)

        hub_edges = _verified(stage(_hub_pairs(postings)), sets, ratio)
        groups = stage(connected_components(nodes, hub_edges.select("id", "other")))
        cross_edges = stage(
            _verified(
                stage(_cross_group_pairs(postings, groups, sets, ratio, stage)),
                sets,
                ratio,
            )
        )
        if cross_edges.count():
            edges = groups.select("node", "component").union(
                cross_edges.select("id", "other")
            )
            groups = connected_components(nodes, edges)

        labels = groups.select(F.col("node").alias("set_id"), "component")
        labelled = join_lookup(
            members, labels, ["set_id"], "left", table_rows=set_count
        )
        component_id = F.coalesce("component", "set_id").alias("component_id")
        return materialize(labelled.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD, words: int = SHINGLE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Input is handled as in ``find_similar_groups``, which is cheaper when there are many near-duplicates.

    Returns:
        The pairs (``id``, ``other`` and ``similarity``, with ``id < other``) and the mapping (``doc_id``,
        ``n_shingles`` and ``set_id``). Pairs are keyed by ``set_id``, the lowest document id with the same set.
    """
    ratio = _as_fraction(threshold)
    with scratch_tables(docs.sparkSession) as stage:
        members, sets = _deduplicate_shingle_sets(docs, ratio, words, stage)
        singletons = sets.selectExpr("id AS node", "id AS component", "1 AS size")
        candidates = _cross_group_pairs(
            segment_index.build_postings(sets, ratio, stage),
            singletons,
            sets,
            ratio,
            stage,
        )
        return materialize(_verified(stage(candidates), sets, ratio)), materialize(
            members
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD, words: int = SHINGLE_SIZE
) -> DataFrame:
    """Keep the document with the lowest id in each group from ``find_similar_groups``, preserving all columns."""
    return drop_ids(
        deduplicate_documents(docs),
        find_similar_groups(docs, threshold, words).filter("doc_id != component_id"),
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _meets_threshold(numerator: Column, denominator: Column, ratio: Fraction) -> Column:
    return (
        numerator.cast("bigint") * ratio.denominator
        >= denominator.cast("bigint") * ratio.numerator
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, ratio: Fraction, words: int, stage: Keep
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``set_id``, and the distinct shingle sets that could still reach the threshold."""
    docs = select_deduplicated_texts(docs)
    can_match = _meets_threshold(F.col("shareable"), F.col("size"), ratio)
    pruned = stage(
        _shareable_token_counts(
            shingle_sets(docs, words), _PREFILTER_MARGIN * (1 - ratio)
        ).filter(~can_match)
    )
    remaining_ids = drop_ids(
        docs.select("doc_id"), pruned.select(F.col("id").alias("doc_id"))
    )
    sets = stage(shingle_sets(keep_ids(docs, remaining_ids), words))
    set_count = sets.count()

    set_ids = sets.filter("size > 0").groupBy("digest").agg(F.min("id").alias("set_id"))
    assignments = join_lookup(
        sets.select("id", "size", "digest"),
        set_ids,
        ["digest"],
        "left",
        table_rows=set_count,
    )
    assignments = stage(
        assignments.select("id", "size", F.coalesce("set_id", "id").alias("set_id"))
    )
    members = assignments.union(pruned.select("id", "size", "id")).select(
        F.col("id").alias("doc_id"),
        F.col("size").cast("bigint").alias("n_shingles"),
        "set_id",
    )

    # Recompute the overlap bounds: after pruning and deduplication, more shingles are unique to one set.
    canonical_ids = assignments.filter("id = set_id and size > 0").select("id")
    distinct_sets = sets.join(
        broadcast_if_small(canonical_ids, set_count), "id", "left_semi"
    )
    bounds = broadcast_if_small(
        _shareable_token_counts(distinct_sets, Fraction(1)).drop("size"), set_count
    )
    with_bounds = distinct_sets.join(bounds, "id", "left").withColumn(
        "shareable", F.coalesce("shareable", "size")
    )
    return members, stage(with_bounds.filter(can_match).drop("digest"))


def _shareable_token_counts(sets: DataFrame, fraction: Fraction) -> DataFrame:
    """Return each set's size minus its unique tokens in a ``fraction`` of the hash space, omitting sets with none."""
    tokens = sets.select("id", "size", F.explode("tokens").alias("token"))
    if fraction < 1:
        tokens = tokens.filter(F.col("token") < int(fraction * 2**64) - 2**63)
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("n"), F.min("id").alias("id"), F.min("size").alias("size")
    )
    unique_counts = token_counts.filter("n = 1").groupBy("id", "size").count()
    return unique_counts.select(
        "id", "size", (F.col("size") - F.col("count")).cast("int").alias("shareable")
    )


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with the hubs whose posting lists contribute the most candidates."""
    hubs = (
        postings.filter("probing and hub != id")
        .groupBy("id", "hub")
        .agg(F.sum("cost").alias("candidates"))
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("candidates"), "hub")
    )
    return (
        hubs.withColumn("place", rank)
        .filter(F.col("place") <= _MAX_HUB_CANDIDATES)
        .selectExpr("id", "hub AS other")
    )


def _cross_group_pairs(
    postings: DataFrame,
    groups: DataFrame,
    sets: DataFrame,
    ratio: Fraction,
    stage: Keep,
) -> DataFrame:
    """Return all candidate pairs that span different ``groups``, probing from the set in the smaller group."""
    set_count = sets.count()
    # Rank groups by floor(log2(size)), breaking ties with a hash of the group id.
    rank = F.shiftleft(F.floor(F.log2("size")), 57) + F.shiftrightunsigned(
        F.xxhash64("component"), 7
    )
    ranks = groups.select(F.col("node").alias("id"), rank.alias("rank"))
    ranked = join_lookup(
        postings.select(*_POSTING_LIST_KEYS, "id", "probing"),
        ranks,
        ["id"],
        table_rows=set_count,
    )
    list_stats = ranked.groupBy(*_POSTING_LIST_KEYS).agg(
        F.min(F.when(F.col("probing"), F.col("rank"))).alias("lowest_probe"),
        F.max(F.when(~F.col("probing"), F.col("rank"))).alias("top"),
        F.count("*").alias("count"),
    )
    list_stats = stage(list_stats.filter("lowest_probe < top"))
    eligible = join_lookup(
        ranked,
        list_stats.select(*_POSTING_LIST_KEYS, "top"),
        _POSTING_LIST_KEYS,
        table_rows=list_stats.count(),
        key_counts=list_stats,
    )
    eligible = stage(eligible.filter("rank < top or not probing"))

    enriched = join_lookup(eligible, sets.drop("tokens"), ["id"], table_rows=set_count)
    set_stats = F.struct("id", "rank", "size", "shareable", "parity")
    probes = enriched.filter("probing").select(
        *_POSTING_LIST_KEYS, set_stats.alias("a")
    )
    entries = enriched.filter("not probing").select(
        *_POSTING_LIST_KEYS, set_stats.alias("b")
    )
    total_size = F.col("a.size") + F.col("b.size")
    parity_bound = F.shiftright(
        total_size - min_symmetric_difference(F.col("a.parity"), F.col("b.parity")), 1
    )
    max_overlap = F.least("a.shareable", "b.shareable", parity_bound)
    return (
        join_lookup(
            entries,
            probes,
            _POSTING_LIST_KEYS,
            table_rows=eligible.filter("probing").count(),
            key_counts=list_stats,
        )
        .filter(
            (F.col("a.rank") < F.col("b.rank"))
            & _meets_threshold(max_overlap, total_size, ratio / (1 + ratio))
        )
        .select(
            F.least("a.id", "b.id").alias("id"),
            F.greatest("a.id", "b.id").alias("other"),
        )
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Compute each pair's exact Jaccard ``similarity`` and keep the pairs that meet the threshold."""
    with_tokens = pairs
    for id_col in ("other", "id"):
        tokens = sets.select("id", "tokens").toDF(id_col, f"{id_col}_tokens")
        with_tokens = join_lookup(
            with_tokens, tokens, [id_col], key_counts=pairs.groupBy(id_col).count()
        )
    overlap = F.size(F.array_intersect("id_tokens", "other_tokens"))
    total_size = (F.size("id_tokens") + F.size("other_tokens")).alias("sizes")
    with_overlap = with_tokens.select(
        "id", "other", total_size, with_pushdown_barrier(overlap).alias("shared")
    )
    union_size = F.col("sizes") - F.col("shared")
    similar = with_overlap.filter(_meets_threshold(F.col("shared"), union_size, ratio))
    return similar.select(
        "id", "other", (F.col("shared") / union_size).alias("similarity")
    )
