"""Deduplicate passages across a corpus using sliding spans of sentences.

Every short span of consecutive sentences is hashed, and the hashes are joined across all documents. A span's
first occurrence, ordered by ``doc_id`` and then by position, is kept. Exactly the text covered by later
occurrences is removed. Matching ignores case and whitespace.

A passage may also start and end mid-sentence, or contain no sentence boundary. To handle this, every window of
``passage_words`` words that occurred earlier is removed too, regardless of sentence boundaries.

The joins carry only hashes and offsets. Occurrences are counted with partial aggregation, and
spans shared by very many documents are salted to avoid skew.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.llm.documents import (
    unused_column_name,
    keep_ids,
    deduplicate_documents,
    select_deduplicated_texts,
)
from plymill.llm.rows import map_rows
from plymill.operators.joins import join_lookup
from plymill.sources.scratch import Keep, materialize, scratch_tables

# A sentence ends at a newline, a full-width terminator, or a terminator and any closing marks before whitespace.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*\s+)""")
# Lookup table indexed by code point. There is no whitespace above U+3000.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
# Kana and Han characters are written without spaces, so each begins a word.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF
# Odd multipliers that mix every bit of a character and its position into the word hash.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_RANGE_PACKING_BASE = 2**32


@dataclass(frozen=True)
class SpanRule:
    """Minimum span lengths for a match to count as a duplicate rather than a coincidence.

    A run of sentences qualifies if it has at least ``sentences`` sentences and ``min_words`` words, or at least
    ``enough_words`` words in any number of sentences. A copied passage may start or end mid-sentence, so if the
    shortest run starting or ending at a boundary exceeds ``enough_words``, that many words next to the boundary
    also form a span. A duplicate of ``passage_words`` words or more is removed in full, regardless of boundaries.
    """

    sentences: int = 3
    min_words: int = 30
    enough_words: int = 40
    passage_words: int = 51

    def __post_init__(self) -> None:
        if (
            min(self.sentences, self.min_words, self.enough_words, self.passage_words)
            < 1
        ):
            raise ValueError("A span needs at least one sentence and one word")

    def spans(self, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Return the shortest spans starting or ending at each sentence, as sorted half-open word ranges.

        Together these cover every qualifying run, so a duplicate passage is removed in full.

        Args:
            bounds: The word index at which each sentence starts, followed by the total word count.
        """
        num_words = int(bounds[-1])
        backward_spans = (
            (num_words - end, num_words - start)
            for start, end in self._forwards(num_words - bounds[::-1])
        )
        return sorted({*self._forwards(bounds), *backward_spans})

    def _forwards(self, bounds: np.ndarray) -> list[tuple[int, int]]:
        min_sentences_ends = np.arange(len(bounds) - 1) + self.sentences
        min_words_ends = bounds.searchsorted(bounds[:-1] + self.min_words)
        enough_words_ends = bounds.searchsorted(bounds[:-1] + self.enough_words)
        ends = np.minimum(
            np.maximum(min_sentences_ends, min_words_ends), enough_words_ends
        )
        spans = list(
            zip(
                bounds.tolist(), bounds[ends[ends < len(bounds)]].tolist(), strict=False
            )
        )
        return spans + [
            (start, start + self.enough_words)
            for start, end in spans
            if end - start > self.enough_words
        ]


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` to remove for each document that contains duplicate text.

    Spans are sorted, disjoint, non-adjacent code point ranges from ``start`` to ``end`` (exclusive). A word
    includes its trailing whitespace. Input rows are deduplicated as in ``deduplicate_documents``.
    """
    docs = select_deduplicated_texts(docs)
    with scratch_tables(docs.sparkSession) as checkpoint:
        duplicates = _find_duplicate_ranges(
            _hashed_spans(docs, rule), checkpoint
        ).union(_find_repeated_passages(docs, rule.passage_words, checkpoint))
        ranges_by_doc = _collect_packed_ranges(duplicates)
        return materialize(
            map_rows(
                ranges_by_doc,
                _merge_ranges,
                "doc_id bigint, spans array<struct<start: int, end: int>>",
            )
        )


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    *,
    spans_column: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Deduplicate documents and remove the spans found by ``find_repeated_spans`` from ``text``, keeping all columns.

    Text with no duplicate spans, including null or empty text, is returned unchanged. Text made up entirely of
    duplicates is left with no words. An empty input produces an empty output.

    Args:
        spans_column: Also return the removed spans in this column, replacing any existing column of that name.
        drop_emptied: Drop documents that have all their words removed.
    """
    join_key = unused_column_name(docs, "cut_id")
    spans_col = unused_column_name(docs, "cut_spans")
    # Never broadcast the spans: the table grows with the corpus and its row size is unbounded.
    duplicate_spans = (
        find_repeated_spans(docs, rule).toDF(join_key, spans_col).hint("merge")
    )
    joined = deduplicate_documents(docs).join(
        duplicate_spans, F.col("doc_id") == F.col(join_key), "left"
    )
    if drop_emptied:
        first_span = F.get(spans_col, 0)
        is_emptied = (first_span["end"] == F.length("text")) & ~F.left(
            F.col("text"), first_span["start"]
        ).rlike(r"(?U)\S")
        joined = joined.filter(~is_emptied.eqNullSafe(True))
    remove_ranges_udf = F.arrow_udf(_remove_ranges, "string")
    result = joined.withColumn(
        "text",
        remove_ranges_udf("text", F.col(spans_col)["start"], F.col(spans_col)["end"]),
    )
    if spans_column:
        result = result.withColumn(spans_column, F.coalesce(spans_col, F.array()))
    return result.drop(*{join_key, spans_col} - {spans_column})


def _find_duplicate_ranges(
    hashed_spans: DataFrame, checkpoint_result: Keep
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for every occurrence of a span after its first."""
    with scratch_tables(hashed_spans.sparkSession) as checkpoint:
        spans = checkpoint(hashed_spans)
        distinct_per_doc = spans.filter("not again")
        shared_hashes = checkpoint(
            distinct_per_doc.groupBy("high", "low")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("count"))
            .filter("count > 1")
        )
        matched = join_lookup(
            distinct_per_doc, shared_hashes, ["high", "low"], key_counts=shared_hashes
        )
        duplicates = matched.filter("doc_id != first_id").unionByName(
            spans.filter("again"), allowMissingColumns=True
        )
        return checkpoint_result(duplicates.select("doc_id", "start", "end"))


def _find_repeated_passages(
    docs: DataFrame, width: int, checkpoint_result: Keep
) -> DataFrame:
    """Return ranges covering exactly the duplicate ``width``-word windows, in the schema of ``_find_duplicate_ranges``.

    Identical windows share an anchor, so a region with a unique anchor has no duplicates. If all regions with an
    anchor are identical, the later ones are duplicates in full. Only the rest are compared window by window.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        regions = checkpoint(_hashed_anchor_regions(docs, width))
        distinct_per_doc = regions.filter("not again")
        hashes_differ = (F.min("high") != F.max("high")) | (
            F.min("low") != F.max("low")
        )
        shared_anchors = checkpoint(
            distinct_per_doc.groupBy("anchor")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("count"),
                hashes_differ.alias("varied"),
            )
            .filter("count > 1")
        )
        matched = join_lookup(
            distinct_per_doc, shared_anchors, ["anchor"], key_counts=shared_anchors
        )
        candidates = checkpoint(
            matched.filter("varied or doc_id != first_id").select(
                "doc_id", "start", "end", "varied"
            )
        )
        duplicates = candidates.filter("not varied").unionByName(
            regions.filter("again"), allowMissingColumns=True
        )
        duplicates = checkpoint_result(duplicates.select("doc_id", "start", "end"))
        unverified = checkpoint_result(
            _collect_packed_ranges(candidates.filter("varied"))
        )
    windows = _hashed_windows(
        keep_ids(docs, unverified).join(unverified.hint("merge"), "doc_id"), width
    )
    return duplicates.union(_find_duplicate_ranges(windows, checkpoint_result))


def _collect_packed_ranges(spans: DataFrame) -> DataFrame:
    """Collect sorted ``ranges`` per document, each packed into one integer, which Python reads faster than a pair."""
    packed = F.col("start").cast("bigint") * _RANGE_PACKING_BASE + F.col("end")
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(packed)).alias("ranges")
    )


def _hashed_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    def hash_spans(doc_id: int, text: str) -> tuple:
        offsets, normalised, byte_offsets = _tokenize_with_offsets(text)
        sentence_ends = [
            0,
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ]
        spans = np.array(
            rule.spans(np.unique(offsets.searchsorted(sentence_ends))), np.int64
        ).reshape(-1, 2)
        return doc_id, *_hash_slices(normalised, byte_offsets[spans], offsets[spans])

    return _build_hash_rows(docs, hash_spans)


def _hashed_anchor_regions(docs: DataFrame, width: int) -> DataFrame:
    """Hash each region of consecutive windows that share an ``anchor``, their lowest-hash word n-gram (minimizer)."""
    anchor_words = max(width // 3, 1)

    def hash_regions(doc_id: int, text: str) -> tuple:
        offsets, hashes = _word_hashes(text)
        if len(hashes) < width:
            return doc_id, [], [], [], [], [], []
        ngram_hashes = sliding_window_view(hashes, anchor_words).sum(axis=1)
        min_indices = sliding_window_view(
            ngram_hashes, width - anchor_words + 1
        ).argmin(axis=1)
        anchors, starts, counts = np.unique(
            min_indices + np.arange(len(min_indices)),
            return_index=True,
            return_counts=True,
        )
        spans = np.column_stack([starts, starts + counts - 1 + width])
        return (
            doc_id,
            *_hash_slices(hashes.tobytes(), spans * hashes.itemsize, offsets[spans]),
            ngram_hashes[anchors],
        )

    return _build_hash_rows(docs, hash_regions, anchor="bigint")


def _hashed_windows(docs: DataFrame, width: int) -> DataFrame:
    """Hash every window of ``width`` words that lies within one of its document's ``ranges``."""

    def hash_windows(doc_id: int, text: str, ranges: list[int]) -> tuple:
        offsets, hashes = _word_hashes(text)
        regions = offsets.searchsorted(
            np.divmod(ranges, _RANGE_PACKING_BASE)
        ).T.tolist()
        starts = np.concatenate(
            [np.arange(start, end - width + 1) for start, end in regions]
        )
        spans = np.column_stack([starts, starts + width])
        return doc_id, *_hash_slices(
            hashes.tobytes(), spans * hashes.itemsize, offsets[spans]
        )

    return _build_hash_rows(docs, hash_windows)


def _build_hash_rows(
    docs: DataFrame, function: Callable[..., tuple], **extra_types: str
) -> DataFrame:
    """Build one row per span. ``function`` returns a document's id, its ``_hash_slices`` output and any extra arrays."""
    types = {
        "high": "bigint",
        "low": "bigint",
        "start": "int",
        "end": "int",
        "again": "boolean",
        **extra_types,
    }
    array_fields = ", ".join(
        f"{name} array<{element_type}>" for name, element_type in types.items()
    )
    return map_rows(docs, function, f"doc_id bigint, {array_fields}").select(
        "doc_id", F.inline(F.arrays_zip(*types))
    )


def _hash_slices(
    content: bytes, byte_offsets: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return each slice's hash as two 64-bit halves, its offsets, and whether it occurred earlier in the document."""
    digests = [
        xxhash.xxh3_128_digest(content[start:end])
        for start, end in byte_offsets.tolist()
    ]
    first_index: dict[bytes, int] = {}
    is_duplicate = [
        first_index.setdefault(digest, i) != i for i, digest in enumerate(digests)
    ]
    hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return *hash_halves.T.copy(), *offsets.T.tolist(), is_duplicate


def _word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the word start offsets, ending with the text length, and a 64-bit hash of each word."""
    offsets, normalised, byte_offsets = _tokenize_with_offsets(text)
    codes = np.frombuffer(normalised, "<u4")
    bounds = byte_offsets // codes.itemsize
    distance_to_word_end = bounds[1:].repeat(np.diff(bounds)) - np.arange(len(codes))
    mixed = (distance_to_word_end * _RANGE_PACKING_BASE + codes).view(np.uint64)
    for multiplier in _HASH_MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> 32
    return offsets, np.add.reduceat(mixed, bounds[:-1]).view(np.int64)


def _tokenize_with_offsets(text: str) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Return the word start offsets, the normalised text, and the corresponding byte offsets into it.

    The normalised text is lowercase UTF-32 with whitespace removed. Both offset arrays include the end of the text.
    """
    # The dotted capital I is the only character that gets longer when lowercased.
    codes = np.frombuffer(text.replace("İ", "i").lower().encode("utf-32-le"), "<u4")
    is_space = _IS_SPACE.take(codes, mode="clip")
    is_word_start = ~is_space & (
        np.append(True, is_space[:-1])
        | (codes >= _FIRST_UNSPACED) & (codes <= _LAST_UNSPACED)
    )
    offsets, normalised_offsets = (
        np.flatnonzero(np.append(mask, True))
        for mask in (is_word_start, is_word_start[~is_space])
    )
    return offsets, codes[~is_space].tobytes(), normalised_offsets * codes.itemsize


def _merge_ranges(doc_id: int, ranges: list[int]) -> tuple:
    merged: list[dict[str, int]] = []
    for packed in ranges:
        start, end = divmod(packed, _RANGE_PACKING_BASE)
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return doc_id, merged


def _remove_ranges(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_spans(
        value: str | None, span_starts: list[int] | None, span_ends: list[int] | None
    ) -> str | None:
        if span_starts is None:
            return value
        return "".join(
            value[start:end]
            for start, end in zip(
                [0, *span_ends], [*span_starts, len(value)], strict=True
            )
        )

    return pa.array(
        map(remove_spans, text.to_pylist(), starts.to_pylist(), ends.to_pylist()),
        text.type,
    )
