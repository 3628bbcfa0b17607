import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from plymill.llm import jaccard
from plymill.llm.jaccard import find_similar_groups, find_similar_pairs
from plymill.llm.queries import jaccard_groups
from plymill.llm.shingles import shingle_hashes
from plymill.llm.statements import JACCARD_GROUPS
from tests.llm.support import (
    LONG_TEXT,
    DEDUPLICATED_EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    words,
)
from tests.support import assert_same_rows, tuples


def shingles(text, width):
    tokens = text.split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def generate_near_duplicates(seed):
    """Generate texts of varying length, with chained edits that cross similarity thresholds and size bands."""
    rng = random.Random(seed)
    vocabulary = words(400, seed)
    texts = []
    for size in (1, 2, 3, 4, 6, 8, 12, 16, 30, 34, 60, 70, 130):
        variants = [rng.sample(vocabulary, size)]
        for _ in range(14):
            tokens = list(rng.choice(variants))
            for _ in range(rng.randrange(1 + size // 8) + 1):
                position = rng.randrange(len(tokens) + 1)
                tokens[position : position + rng.randrange(2)] = rng.sample(
                    vocabulary, rng.randrange(3)
                )
            variants.append(tokens)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-1_000, 1_000), len(texts)), texts, strict=True))


def brute_force_similar_pairs(sets, threshold):
    pairs = ((a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and sets[b])
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= Fraction(str(threshold))
    ]


def brute_force_clusters(sets, threshold):
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b, _ in brute_force_similar_pairs(sets, threshold):
        groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted(
        (doc_id, len(sets[doc_id]), min(group)) for doc_id, group in groups.items()
    )


@pytest.mark.parametrize("threshold", [0.3, 0.75, 0.9])
def test_similar_pairs_match_brute_force(spark, threshold):
    texts = generate_near_duplicates(threshold)
    sets = {doc_id: shingles(text, 1) for doc_id, text in texts.items()}
    canonical_ids = {
        tokens: doc_id
        for doc_id, tokens in sorted(sets.items(), reverse=True)
        if tokens
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), threshold, words=1
    )
    assert (
        tuples(pairs_df)
        == brute_force_similar_pairs(
            {doc_id: tokens for tokens, doc_id in canonical_ids.items()}, threshold
        )
        != []
    )
    assert tuples(members_df) == sorted(
        (key, len(tokens), canonical_ids.get(tokens, key))
        for key, tokens in sets.items()
    )


def test_groups_match_brute_force_with_salting(spark, tiny_limits):
    texts = generate_near_duplicates(1)
    expected = brute_force_clusters(
        {doc_id: shingles(text, 2) for doc_id, text in texts.items()}, 0.75
    )
    assert tuples(find_similar_groups(documents(spark, texts), words=2)) == expected


def test_groups_match_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert_same_rows(
            jaccard_groups(spark, sample_dir), pa.table(connection.sql(JACCARD_GROUPS))
        )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base_tokens = words(120, 0)
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    texts = {
        i: " ".join([*base_tokens[: i % 120], f"edit{i}", *base_tokens[i % 120 + 1 :]])
        for i in range(2_000)
    }
    assert tuples(
        find_similar_groups(documents(spark, texts)).groupBy("component_id").count()
    ) == [(0, 2_000)]
    assert sum(pair_counts) < 5 * len(texts)


def test_shingling_normalizes_only_ascii_case_and_whitespace():
    def hashes(text):
        return shingle_hashes(text, 5).tolist()

    assert (
        hashes("One\ttwo\x0b\x0cTHREE\r\n")
        == hashes("one two three")
        != hashes("three two one")
    )
    assert hashes("É") != hashes("é") and hashes("a\xa0b") != hashes("a b") != hashes(
        "a\x1cb"
    )
    assert [
        len(hashes(text))
        for text in ("", " ", "a", "a b c d e", "a b c d e f", "a " * 50)
    ] == [0, 0, 1, 1, 2, 1]


def test_handles_edge_cases(spark, odd_docs):
    near_duplicate_df = documents(spark, {40: LONG_TEXT[: len(LONG_TEXT) * 4 // 5]})
    groups = collect_by_id(
        find_similar_groups(
            odd_docs.unionByName(near_duplicate_df, allowMissingColumns=True)
        )
    )
    assert {key: row.component_id for key, row in groups.items()} == {
        key: key for key in DEDUPLICATED_EDGE_CASE_ROWS
    } | {40: 4}
    assert [groups[doc_id].n_shingles for doc_id in (1, 2, 3, 4, 5, 7, 8)] == [
        0,
        0,
        0,
        99_996,
        1,
        66,
        1,
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(no_docs):
    assert find_similar_groups(no_docs).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_similar_groups(no_docs, 0)
