import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from plymill.llm.fingerprints import (
    CHARACTER_PATTERN,
    Syncmers,
    find_copied_passages,
    fingerprint_documents,
    jaccard_similarity,
)
from plymill.sources.tables import create_local_df
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import tuples


def spark_hash(tokens):
    """Reproduce Spark's xxhash64 over multiple strings, using each hash as the seed for the next."""
    value = 42
    for token in tokens:
        value = xxhash.xxh64_intdigest(token.encode(), value)
    return value - 2**64 * (value >= 2**63)


def closed_syncmers(tokens, k, s):
    smer_hashes = [spark_hash(tokens[i : i + s]) for i in range(len(tokens) - s + 1)]
    windows = {i: smer_hashes[i : i + k - s + 1] for i in range(len(tokens) - k + 1)}
    return [
        i for i, window in windows.items() if min(window) in (window[0], window[-1])
    ]


def compute_anchors(spark, scheme, text):
    return documents(spark, {0: text}).select(scheme.anchors(F.col("text"))).first()[0]


@pytest.mark.parametrize(
    ("scheme", "split"),
    [(Syncmers(), str.split), (Syncmers(15, 4, CHARACTER_PATTERN), list)],
)
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, scheme, split):
    text = " ".join(words(300, 1) + ["tie"] * 20)
    positions = [anchor.position for anchor in compute_anchors(spark, scheme, text)]
    assert positions == closed_syncmers(split(text), scheme.k, scheme.s)
    assert (
        max(current - previous for previous, current in pairwise(positions))
        <= scheme.k - scheme.s
    )


def test_anchors_are_context_independent(spark):
    standalone = compute_anchors(spark, Syncmers(), generate_text(60, 1))
    embedded = compute_anchors(
        spark,
        Syncmers(),
        f"{generate_text(17, 2)} {generate_text(60, 1).upper()} {generate_text(30, 3)}",
    )
    assert standalone and {
        (position + 17, value) for position, value in standalone
    } <= set(map(tuple, embedded))


def test_similarity_reflects_text_overlap(spark):
    first, second = words(1_500, 1), words(1_500, 2)
    texts_by_overlap = {
        overlap: " ".join(first[:overlap] + second[overlap:])
        for overlap in (0, 1_000, 1_500)
    }
    fingerprint = Syncmers().fingerprint
    similarity = jaccard_similarity(
        fingerprint(F.lit(" ".join(first))), fingerprint(F.col("text"))
    )
    assert dict(
        documents(spark, texts_by_overlap).select("doc_id", similarity).collect()
    ) == {
        0: 0,
        1_000: pytest.approx(0.5, abs=0.05),
        1_500: 1,
    }


def test_similarity_separates_edited_from_unrelated_short_texts(spark):
    rows = []
    for size in range(2, 32):
        tokens = words(size, size)
        unrelated = words(size + 1, f"other {size}")
        prefix_len = size - size // 3
        rows.append(
            (
                size,
                *map(
                    " ".join,
                    (tokens, tokens[:prefix_len] + unrelated[prefix_len:], unrelated),
                ),
            )
        )
    original, edited, unrelated = (
        Syncmers().fingerprint(F.col(name)) for name in ("text", "edited", "other")
    )
    df = create_local_df(
        spark, rows, "size int, text string, edited string, other string"
    )
    scores = df.select(
        "size",
        jaccard_similarity(original, edited),
        jaccard_similarity(original, unrelated),
    ).collect()
    assert [
        size
        for size, edited_score, unrelated_score in scores
        if not unrelated_score < 0.1 < edited_score
    ] == []


def test_copied_passage_is_attributed_to_earliest_source(spark, tiny_limits):
    docs = {
        i: f"{generate_text(10 * i, i)} {generate_text(80, 'shared')} {generate_text(20, -i - 50)}"
        for i in range(1, 7)
    }
    passages = find_copied_passages(
        documents(spark, docs | {9: generate_text(90, 9)})
    ).collect()
    assert sorted(row[:2] for row in passages) == [(i, 1) for i in range(2, 7)]
    for row in passages:
        assert row.start - row.source_start == 10 * row.doc_id - 10
        assert 10 * row.doc_id <= row.start < row.end <= 10 * row.doc_id + 80
        assert row.end - row.start >= 70


def test_handles_edge_cases(spark, odd_docs, no_docs):
    rows = fingerprint_documents(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(re.fullmatch("([0-9a-f]{16})+", row.fingerprint) for row in rows)
    fingerprints = dict(rows)
    assert fingerprints[1] == fingerprints[2] != fingerprints[5]
    assert (
        fingerprints[4]
        != fingerprint_documents(documents(spark, {4: LONG_TEXT[:-200]}))
        .first()
        .fingerprint
    )
    assert (
        tuples(find_copied_passages(odd_docs))
        == tuples(find_copied_passages(no_docs))
        == []
    )
    assert fingerprint_documents(no_docs).isEmpty()


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, plan_of):
    plan = plan_of(
        fingerprint_documents(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
