"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Items and documents are normalised to templates, whose token windows are joined on their hash. Matches at the
same offset align a span of the document with the item. An alignment counts only if its placeholder substitutions
are consistent: a value that the item repeats always maps to the same replacement, and distinct names stay
distinct. This separates a re-parameterised question from text that merely has the same structure. A long enough
run of unchanged tokens counts as a leak on its own.

Only built-in Spark functions are used. The first pass scans the corpus using hashes only; placeholder
values are then extracted only for the candidate documents it finds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.llm import templates
from plymill.llm.documents import (
    drop_ids,
    keep_ids,
    select_texts,
    deduplicate_documents,
    select_deduplicated_texts,
)
from plymill.llm.expressions import let
from plymill.operators.joins import join_lookup
from plymill.sources.scratch import materialize, scratch_tables


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: The window size in tokens. Shorter items are too generic to search for.
        min_coverage: The minimum fraction of the item's tokens that matched windows must cover.
        min_tokens: The minimum number of covered tokens, unless the whole item is shorter.
        enough_tokens: The number of covered tokens that counts as a leak regardless of item length.
        min_consistency: The minimum fraction of an alignment's placeholders that must be conflict-free.
        verbatim_tokens: The number of consecutive unchanged tokens that counts as a leak on its own.
    """

    window: int = 6
    min_coverage: float = 0.5
    min_tokens: int = 12
    enough_tokens: int = 50
    min_consistency: float = 0.9
    verbatim_tokens: int = 13

    def needed(self, item_tokens: Column) -> Column:
        threshold = F.greatest(
            F.ceil(item_tokens * self.min_coverage), F.lit(self.min_tokens)
        )
        return F.least(item_tokens, threshold, F.lit(self.enough_tokens))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per matching document and benchmark item, ignoring case and punctuation.

    Null and empty texts never match, on either side. Both items and documents are deduplicated;
    see ``deduplicate_documents``. Either input may be empty. Other columns are ignored.

    Args:
        benchmark: A DataFrame with the columns ``item_id`` and ``text``.

    Returns:
        ``doc_id``, ``item_id``, the ``coverage`` of the item's tokens, and ``changed_slots``: the number of its
        placeholders that have a different value in the document.
    """
    docs = select_deduplicated_texts(docs)
    with scratch_tables(docs.sparkSession) as stage:
        item_windows = stage(_item_windows(benchmark, rule))
        window_count = item_windows.count()
        candidate_ids = stage(
            _find_candidate_documents(docs, item_windows, window_count, rule)
        )
        alignments = _compute_alignments(
            keep_ids(docs, candidate_ids), item_windows, window_count, rule
        )
        return materialize(_aggregate_leaks(alignments, rule))


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Aggregate ``find_leaks`` to one row per document, including clean documents.

    Returns:
        ``doc_id``, ``contaminated``, the sorted ``item_ids``, the maximum ``coverage`` (0 if clean), and whether
        any item was ``reparameterised``.
    """
    leaks_by_doc = (
        find_leaks(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or(F.col("changed_slots") > 0).alias("reparameterised"),
        )
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Deduplicate the documents and drop those flagged by ``find_leaks``, preserving all columns."""
    return drop_ids(deduplicate_documents(docs), find_leaks(docs, benchmark, rule))


def _item_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each item's windows in original and lower case, since names are not detected in single-case text."""
    text_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    item_variants = (
        benchmark.select("item_id", text_variants).dropna(subset="text").distinct()
    )
    return item_variants.withColumn(
        "item_tokens", F.size(templates.tokens(F.col("text")))
    ).select(
        "item_id",
        F.xxhash64("item_id", "text").alias("form"),
        "item_tokens",
        F.inline(templates.token_windows(F.col("text"), rule.window)),
    )


def _find_candidate_documents(
    docs: DataFrame, item_windows: DataFrame, window_count: int, rule: LeakRule
) -> DataFrame:
    """Return the ids of documents whose windows cover enough of any item, ignoring placeholder values."""
    doc_hashes = docs.select(
        "doc_id",
        F.explode(templates.window_hashes(F.col("text"), rule.window)).alias("hash"),
    )
    item_positions = item_windows.select("hash", "item_id", "item_tokens", "position")
    matches = join_lookup(doc_hashes, item_positions, ["hash"], table_rows=window_count)
    covered = matches.withColumn(
        "token", F.explode(F.sequence("position", F.col("position") + rule.window - 1))
    )
    totals = covered.groupBy("doc_id", "item_id", "item_tokens").agg(
        F.size(F.collect_set("token")).alias("covered")
    )
    threshold = F.least(rule.needed(F.col("item_tokens")), F.lit(rule.verbatim_tokens))
    return totals.filter(F.col("covered") >= threshold).select("doc_id")


def _compute_alignments(
    docs: DataFrame, item_windows: DataFrame, window_count: int, rule: LeakRule
) -> DataFrame:
    """Collect the matched item ``tokens`` and their values in the document, per document, item and offset."""
    doc_windows = docs.select(
        "doc_id", F.inline(templates.token_windows(F.col("text"), rule.window))
    ).select(
        "doc_id",
        "hash",
        F.col("position").alias("found_at"),
        F.col("values").alias("found"),
    )
    pairs = join_lookup(
        doc_windows, item_windows, ["hash"], table_rows=window_count
    ).select(
        *("doc_id", "item_id", "form", "item_tokens", "position"),
        (F.col("found_at") - F.col("position")).alias("offset"),
        F.posexplode(F.arrays_zip("symbols", "values", "found")).alias("step", "pair"),
    )
    token = F.struct(
        (F.col("position") + F.col("step")).alias("position"),
        F.col("pair.symbols").alias("symbol"),
        F.col("pair.values").alias("value"),
        F.col("pair.found").alias("found"),
    )
    return pairs.groupBy("doc_id", "item_id", "form", "item_tokens", "offset").agg(
        F.collect_set(token).alias("tokens")
    )


def _placeholder_consistency(tokens: Column) -> Column:
    """Return 1 minus conflicts per placeholder. Conflicts are one-to-many value or many-to-one name mappings."""

    def count_conflicts(placeholders: Column, field: str) -> Column:
        substitutions = F.transform(
            placeholders, lambda token: F.xxhash64(token["value"], token["found"])
        )
        return F.size(F.array_distinct(substitutions)) - F.size(
            F.array_distinct(placeholders[field])
        )

    placeholders = F.filter(
        tokens, lambda token: templates.is_placeholder(token["symbol"])
    )
    names = F.filter(tokens, lambda token: token["symbol"] == templates.NAME)
    return 1 - (
        count_conflicts(placeholders, "value") + count_conflicts(names, "found")
    ) / F.greatest(F.size(placeholders), F.lit(1))


def _has_unchanged_run(tokens: Column, length: int) -> Column:
    def find_run_starts(positions: Column) -> Column:
        return F.filter(
            positions,
            lambda position, i: F.get(positions, i + length - 1)
            == position + length - 1,
        )

    unchanged = F.filter(tokens, lambda token: token["value"] == token["found"])
    return F.size(let(F.sort_array(unchanged["position"]), find_run_starts)) > 0


def _aggregate_leaks(alignments: DataFrame, rule: LeakRule) -> DataFrame:
    """Aggregate alignments per document and item, since insertions and deletions split a match across offsets."""
    flagged = alignments.withColumn(
        "verbatim", _has_unchanged_run(F.col("tokens"), rule.verbatim_tokens)
    )
    valid_alignments = flagged.filter(
        F.col("verbatim")
        | (_placeholder_consistency(F.col("tokens")) >= rule.min_consistency)
    )
    tokens = valid_alignments.select(
        "doc_id", "item_id", "item_tokens", "verbatim", F.inline("tokens")
    )
    changed_position = F.when(F.col("value") != F.col("found"), F.col("position"))
    totals = tokens.groupBy("doc_id", "item_id", "item_tokens").agg(
        F.size(F.collect_set("position")).alias("covered"),
        F.size(F.collect_set(changed_position)).alias("changed_slots"),
        F.bool_or("verbatim").alias("verbatim"),
    )
    return totals.filter(
        F.col("verbatim") | (F.col("covered") >= rule.needed(F.col("item_tokens")))
    ).select(
        "doc_id",
        "item_id",
        (F.col("covered") / F.col("item_tokens")).alias("coverage"),
        "changed_slots",
    )
