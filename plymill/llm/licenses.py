"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may be a whole file, a header paragraph or a footer line, so the full text, each paragraph
and each line are compared with the templates. Sets of a and b bigrams have a coefficient of at
most 2·min(a, b) / (a + b). A passage is therefore joined only to templates in its size band, and the
intersection is computed only when this upper bound meets the threshold. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.functions.common import with_pushdown_barrier
from plymill.llm.documents import select_texts, select_deduplicated_texts
from plymill.llm.expressions import WORD_PATTERN, find_all, let, ngram_hashes
from plymill.llm.license_templates import TEMPLATES
from plymill.sources.tables import create_local_df

THRESHOLD = 0.8
# Limit the total template size because the templates are broadcast.
MAX_TEMPLATE_CHARACTERS = 10_000_000

_PARAGRAPH_BREAK = r"\n[ \t\r]*\n"
# Text that varies between copies of a licence: URLs and the copyright notice (year and holder).
_VARIABLE_PARTS = r"https?://\S+|(?:copyright|©)[ (c)©]{0,8}[0-9]{4}[^.\n]*"


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per document and detected licence: ``doc_id``, ``license`` and the highest ``dice`` score.

    Matching ignores case, punctuation, URLs and copyright notices. Each passage is assigned to its best-matching
    template, with ties broken alphabetically by identifier. Null and empty texts never match.
    Input is deduplicated as in ``deduplicate_documents``, and other columns are ignored.

    Args:
        templates: (licence identifier, template text) pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError("Too many templates for one scan; scan for them in parts")
    template_bands = _banded_templates(
        create_local_df(docs.sparkSession, templates, "license string, text string"),
        threshold,
    )
    max_bigrams = template_bands.agg(F.max("largest")).first()[0] or 0
    candidates = _extract_passages(select_deduplicated_texts(docs), max_bigrams).join(
        F.broadcast(template_bands), "band"
    )

    total_size = F.size("bigrams") + F.size("template")
    within_bounds = (
        2 * F.least(F.size("bigrams"), F.size("template")) / total_size >= threshold
    )
    dice = with_pushdown_barrier(
        2 * F.size(F.array_intersect("bigrams", "template")) / total_size
    ).alias("dice")
    scored = candidates.filter(within_bounds).select(
        "doc_id", "passage", "license", dice
    )
    best_matches = (
        scored.filter(F.col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(*_best_match_aggregates())
    )
    return best_matches.groupBy("doc_id", "license").agg(F.max("dice").alias("dice"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Aggregate the results of ``find_license_matches`` to one row per document.

    Returns:
        ``doc_id``, the best-matching ``license`` and its ``dice`` score (both null if nothing matches), and all
        detected ``licenses`` in alphabetical order.
    """
    matches = (
        find_license_matches(docs, templates, threshold)
        .groupBy("doc_id")
        .agg(
            *_best_match_aggregates(),
            F.sort_array(F.collect_list("license")).alias("licenses"),
        )
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(matches, "doc_id", "left").withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )


def _best_match_aggregates() -> tuple[Column, Column]:
    return F.min_by("license", F.struct(-F.col("dice"), "license")).alias(
        "license"
    ), F.max("dice").alias("dice")


def _bigram_hashes(text: Column) -> Column:
    normalised = F.replace(
        F.regexp_replace(F.lower(text), _VARIABLE_PARTS, " "),
        F.lit("licenc"),
        F.lit("licens"),
    )
    return F.array_distinct(ngram_hashes(find_all(normalised, WORD_PATTERN), 2))


def _band(size: Column) -> Column:
    """Bucket a size into logarithmic bands, four per doubling."""
    return F.floor(4 * F.log2(size + 1))


def _extract_passages(docs: DataFrame, max_bigrams: int) -> DataFrame:
    """Extract bigram sets for each line, and for each paragraph and full text that may fit within ``max_bigrams``."""

    def extract_bigram_sets(text: Column, *separators: str) -> Column:
        if not separators:
            return F.array(_bigram_hashes(text))

        def append_full_text_set(part_sets: Column) -> Column:
            # A text contains all the bigrams of its parts, so most texts can be ruled out without re-tokenizing.
            may_fit = text.rlike(separators[0]) & (
                F.size(F.array_distinct(F.flatten(part_sets))) <= max_bigrams
            )
            return F.when(
                may_fit, F.concat(part_sets, extract_bigram_sets(text))
            ).otherwise(part_sets)

        parts = F.split(text, separators[0])
        return let(
            F.flatten(
                F.transform(
                    parts, lambda part: extract_bigram_sets(part, *separators[1:])
                )
            ),
            append_full_text_set,
        )

    bigram_sets = extract_bigram_sets(F.col("text"), _PARAGRAPH_BREAK, "\n")
    passages = docs.select(
        "doc_id", F.posexplode(bigram_sets).alias("passage", "bigrams")
    )
    return passages.withColumn("band", _band(F.size("bigrams")))


def _banded_templates(templates: DataFrame, threshold: float) -> DataFrame:
    """Explode each template into one row per size band it can match. ``largest`` is the maximum matching size."""
    hashed = templates.select(
        "license", _bigram_hashes(F.col("text")).alias("template")
    ).filter(F.size("template") > 0)
    size = F.size("template")
    max_size_ratio = (2 - threshold) / threshold
    min_size = F.floor(size / max_size_ratio)
    max_size = F.ceil(size * max_size_ratio)
    bands = F.sequence(_band(min_size), _band(max_size))
    return hashed.select("*", max_size.alias("largest"), F.explode(bands).alias("band"))
