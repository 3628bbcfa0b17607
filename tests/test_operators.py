import math
import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plymill.operators.components import connected_components
from plymill.operators.heavy_hitters import frequent_ngrams
from plymill.operators.joins import join_null_safe, join_lookup
from plymill.operators.neighbours import nearest_neighbours
from plymill.operators.numbering import KeyRanges, number_rows, running_offsets
from plymill.operators.packing import pack_in_order
from plymill.operators.sampling import stratified_sample
from plymill.operators.similar_sequences import similar_pairs
from plymill.session import settings_for_block
from plymill.sources.tables import create_local_df
from tests.support import tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, tiny_limits, how):
    keys = ["hot"] * 50 + [None] * 30 + ["absent"] * 20 + ["cold", "unmatched"]
    fact_df = create_local_df(
        spark, list(enumerate(keys)), "id int, key string"
    ).repartition(7)
    lookup_df = create_local_df(
        spark,
        [("hot", 1), (None, 2), ("cold", 3), ("unused", 4)],
        "key string, value int",
    )
    assert tuples(join_lookup(fact_df, lookup_df, ["key"], how)) == tuples(
        join_null_safe(fact_df, lookup_df, ["key"], how)
    )


def test_running_offsets_over_a_composite_key(spark, tiny_limits):
    rng = random.Random(1)
    files = ["", "a", "é", "b" * 9]
    rows = sorted(
        (rng.choice(files), rng.getrandbits(63) - 2**62, rng.randrange(9))
        for _ in range(300)
    )
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "file string, line bigint, size int"
    )
    expected_offsets = accumulate((size for _, _, size in rows), initial=0)
    offsets_df = running_offsets(df, ["file", "line"], {"start": F.col("size")})
    assert tuples(offsets_df) == [
        (*row, offset) for row, offset in zip(rows, expected_offsets, strict=False)
    ]


@pytest.mark.parametrize("first", [0, 1, 37, 500])
def test_number_rows_returns_only_first_n_rows(spark, tiny_limits, first):
    numbered_df = number_rows(spark.range(1_000, 0, -10), ["id"], "place", first=first)
    assert tuples(numbered_df) == [(10 * (i + 1), i) for i in range(min(first, 100))]


def test_key_ranges_are_balanced_for_skewed_keys(spark):
    keys = spark.range(40_000).select(
        F.expr("IF(id % 10 = 0, id * 1000000000000, id)").alias("key")
    )
    ranges = KeyRanges.of(keys, ["key"])
    sizes = [count for _, count in keys.groupBy(ranges.index()).count().collect()]
    assert len(sizes) >= 12
    assert max(sizes) < 3 * 40_000 / len(sizes)


@pytest.mark.parametrize("limit", [1, 90, 400, 10**6])
def test_bin_packing_matches_sequential_next_fit(spark, tiny_limits, limit):
    rng = random.Random(limit)
    items = [(key * key - 50, rng.choice([1, 2, 45, 88, 90, 500])) for key in range(40)]
    expected, bin_index, bin_size = [], 0, 0
    for key, size in items:
        if bin_size and bin_size + size > limit:
            bin_index, bin_size = bin_index + 1, 0
        bin_size += size
        expected.append((key, bin_index))
    packed_df, bin_count = pack_in_order(
        create_local_df(spark, items, "key bigint, size bigint"),
        "key",
        "size",
        limit,
        "bin",
    )
    assert (tuples(packed_df), bin_count) == (expected, bin_index + 1)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, tiny_limits):
    chain = random.Random(2).sample(range(1_000, 1_600), 600)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((50, node) for node in range(10, 200)),
        (1, 1),
        (2, None),
    ]
    nodes = create_local_df(
        spark, [(node,) for node in [*chain, *range(10, 200), 1, 2, 3]], "node int"
    )
    with settings_for_block(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = tuples(
            connected_components(nodes, create_local_df(spark, edges, "a int, b int"))
        )
    isolated_rows = [(node, node, 1) for node in (1, 2, 3)]
    star_rows = [(node, 10, 190) for node in range(10, 200)]
    assert actual == isolated_rows + star_rows + [
        (node, 1_000, 600) for node in sorted(chain)
    ]


def create_stratified_df(spark):
    return spark.range(30_000).withColumn(
        "stratum", F.expr("IF(id % 3 = 0, NULL, int(log(id) * 4))")
    )


@pytest.mark.parametrize("fraction", [0, 0.0424, 1 / 3, 1])
def test_sample_size_is_proportional_per_stratum(spark, fraction):
    df = create_stratified_df(spark)
    stratum_sizes = dict(df.groupBy("stratum").count().collect())
    sample = tuples(stratified_sample(df, "stratum", "id", fraction, seed=3))
    sample_counts = Counter(stratum for _, stratum, _ in sample)
    assert all(size == stratum_sizes[stratum] for _, stratum, size in sample)
    assert all(
        abs(sample_counts[stratum] - size * fraction) < 0.999999
        for stratum, size in stratum_sizes.items()
    )


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    def sample_ids(df, seed):
        return [
            row[0]
            for row in tuples(
                stratified_sample(df, "stratum", "id", 0.1, seed).filter(
                    "stratum IS NULL"
                )
            )
        ]

    ids = sample_ids(create_stratified_df(spark), 1)
    assert (
        ids
        == sample_ids(
            create_stratified_df(spark).orderBy(F.desc("id")).repartition(3), 1
        )
        != sample_ids(create_stratified_df(spark), 2)
    )
    assert all(
        200 < count < 300
        for count in Counter(row_id // 7_500 for row_id in ids).values()
    )


def test_frequent_ngram_estimates_are_within_error_bound(spark):
    rng = random.Random(4)
    sequences = [
        [f"t{int(rng.paretovariate(1))}" for _ in range(rng.randrange(30))]
        for _ in range(2_000)
    ]
    exact_counts = Counter(
        " ".join(tokens[i : i + 3])
        for tokens in sequences
        for i in range(len(tokens) - 2)
    )
    df = create_local_df(
        spark, [(tokens,) for tokens in sequences], "tokens array<string>"
    ).repartition(9)
    actual = tuples(frequent_ngrams(df, 3, support=0.004, error=0.002))
    assert {
        ngram
        for ngram, count in exact_counts.items()
        if count >= 0.004 * exact_counts.total()
    } <= {ngram for ngram, _, _ in actual}
    for ngram, estimate, total in actual:
        assert total == exact_counts.total()
        assert (
            max(exact_counts[ngram] - 0.002 * total, 0.002 * total)
            <= estimate
            <= exact_counts[ngram]
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_pairs_match_brute_force(spark, tiny_limits, threshold):
    rng = random.Random(5)
    sequences = []
    for base_length in (30, 36, 45, 81, 200):
        for _ in range(16):
            length = max(
                30,
                base_length - rng.choice([0, 0, 1, base_length // 5, base_length // 4]),
            )
            mutated_positions = set(
                rng.sample(
                    range(length), rng.choice([0, 0, 1, length // 9, length // 9 + 1])
                )
            )
            sequences.append(
                [
                    "x" if i in mutated_positions else f"t{base_length + i % 7}"
                    for i in range(length)
                ]
            )
    sets = [set(enumerate(tokens)) for tokens in sequences]
    all_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    df = create_local_df(
        spark, list(enumerate(sequences)), "id bigint, tokens array<string>"
    )
    assert tuples(similar_pairs(df, threshold, 30)) == [
        pair for pair in all_pairs if pair[2] >= threshold
    ]


def test_nearest_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(6).normal(size=(40, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), list(vector)) for i, vector in enumerate(vectors)]
    df = create_local_df(spark, rows, "name string, vector array<double>")
    actual = tuples(nearest_neighbours(df, 3, block_rows=7))
    assert len(actual) == 120
    for name, rank, neighbour, similarity in actual:
        scores = vectors @ vectors[int(name)]
        assert int(neighbour) == np.argsort(-scores)[rank]
        assert math.isclose(similarity, scores[int(neighbour)], abs_tol=1e-8)
