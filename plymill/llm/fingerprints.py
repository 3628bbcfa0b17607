"""Fingerprint documents with closed syncmers (Edgar, PeerJ 2021), using only built-in Spark functions.

A k-mer is a sequence of k consecutive tokens. It is a closed syncmer if its first or last s-mer has the minimum
hash among its s-mers. Unlike minimizer selection, this depends only on the k-mer itself, so a passage has
the same anchors in any context. Two texts that share ``2k - s - 1`` consecutive tokens share an anchor.
Short texts rarely overlap that much, so their fingerprints also include character-level closed syncmers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.llm.documents import select_texts, select_deduplicated_texts
from plymill.llm.expressions import (
    WORD_PATTERN,
    find_all,
    let,
    ngram_hashes,
    map_sliding_windows,
)
from plymill.operators.joins import join_lookup
from plymill.sources.scratch import materialize, scratch_tables

CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection scheme. Selects about 2 in every ``k - s + 1`` positions.

    Attributes:
        token: Regex used to tokenize the lowercased text, such as ``WORD_PATTERN`` or ``CHARACTER_PATTERN``.
    """

    k: int = 8
    s: int = 2
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be between 1 and k - 1")

    def anchors(self, text: Column) -> Column:
        """Return the token ``position`` and ``hash`` of each closed syncmer, in order. Null is treated as empty."""
        return self._anchors(find_all(_folded(text), self.token))

    def fingerprint(self, text: Column) -> Column:
        """Return the sorted, distinct anchor hashes, using a full-text hash if the text is too short for an anchor.

        Texts of up to ``2k - s - 1`` tokens also include their character-level anchors. Up to twice that length,
        these are sampled by hash at a decreasing rate, so that texts of similar length remain comparable.
        """
        cutoff = 2 * self.k - self.s - 1

        def compute_hashes(tokens: Column) -> Column:
            token_hashes = let(
                self._anchors(tokens)["hash"],
                lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(
                    F.array(F.xxhash64(_folded(text)))
                ),
            )
            excess = F.size(tokens) - cutoff
            char_hashes = F.filter(
                _SHORT_TEXT_SYNCMERS.anchors(text)["hash"],
                lambda value: F.pmod(value, cutoff) >= excess,
            )
            return F.when(
                excess < cutoff, F.concat(token_hashes, char_hashes)
            ).otherwise(token_hashes)

        return F.sort_array(
            F.array_distinct(let(find_all(_folded(text), self.token), compute_hashes))
        )

    def _anchors(self, tokens: Column) -> Column:
        def to_anchor(window: list[Column], position: Column) -> Column:
            is_closed = F.least(window[0], window[-1]) == F.least(*window)
            return F.when(
                is_closed,
                F.struct(position.alias("position"), F.xxhash64(*window).alias("hash")),
            )

        smers = ngram_hashes(tokens, self.s)
        return F.array_compact(
            let(
                smers,
                lambda hashes: map_sliding_windows(
                    hashes, self.k - self.s + 1, to_anchor
                ),
            )
        )


# Seven consecutive matching characters guarantee a shared anchor.
_SHORT_TEXT_SYNCMERS = Syncmers(k=5, s=2, token=CHARACTER_PATTERN)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per anchor."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, an estimate of the texts' k-mer Jaccard similarity."""
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / (F.size(left) + F.size(right) - intersection_size)


def fingerprint_documents(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Return ``doc_id`` and a ``fingerprint`` string for each document's full text, without a shuffle.

    Produces one row per input row, including duplicates and null ids. Null text is treated as empty, and
    other columns are ignored.
    """
    return select_texts(docs).select(
        "doc_id",
        fingerprint_to_hex(scheme.fingerprint(F.col("text"))).alias("fingerprint"),
    )


def find_copied_passages(
    docs: DataFrame, scheme: Syncmers = Syncmers(), min_anchors: int = 3
) -> DataFrame:
    """Find passages copied from earlier documents by grouping matching anchors on their relative offset.

    Each anchor is joined only to its first occurrence, in the document with the lowest id, so a passage shared
    by a million documents yields a million rows rather than all pairs. Input is deduplicated as in
    ``deduplicate_documents``; null, empty and very short texts have no anchors.

    Returns:
        ``doc_id``, ``source_id``, token range ``start`` to ``end`` (exclusive), ``source_start`` and ``n_anchors``.
    """
    with scratch_tables(docs.sparkSession) as stage:
        anchors = stage(
            select_deduplicated_texts(docs).select(
                "doc_id", F.inline(scheme.anchors(F.col("text")))
            )
        )
        first_seen = F.min(F.struct("doc_id", "position")).alias("first")
        repeated = stage(
            anchors.groupBy("hash")
            .agg(first_seen, F.count("*").alias("count"))
            .filter("count > 1")
        )
        matches = join_lookup(
            anchors,
            repeated,
            ["hash"],
            table_rows=repeated.count(),
            key_counts=repeated,
        )
        offset = (F.col("position") - F.col("first.position")).alias("offset")
        passages = (
            matches.filter("doc_id != first.doc_id")
            .groupBy("doc_id", F.col("first.doc_id").alias("source_id"), offset)
            .agg(
                F.min("position").alias("start"),
                (F.max("position") + scheme.k).alias("end"),
                F.min("first.position").alias("source_start"),
                F.count("*").alias("n_anchors"),
            )
        )
        return materialize(
            passages.filter(F.col("n_anchors") >= min_anchors).drop("offset")
        )


def _folded(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))
