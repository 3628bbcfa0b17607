import random

import pytest
from pyspark.sql import functions as F

from plymill.llm.quality import fit_quality_model, score_quality
from plymill.llm.queries import quality_scores
from plymill.llm.text_statistics import FEATURES, compute_features, text_features
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import read_rows

# Each generator produces a different kind of synthetic low-quality text.
LOW_QUALITY_GENERATORS = (
    lambda seed: " | ".join(words(80, seed)),
    lambda seed: "!! ".join(words(80, seed)).upper(),
    lambda seed: " ".join(word for word in words(4, seed) for _ in range(20)),
    lambda seed: " ".join(map(str, random.Random(seed).sample(range(10**6), 80))),
)


def ids(spark, doc_ids):
    return documents(spark, [(doc_id, None) for doc_id in doc_ids])


def test_computes_features_for_short_text():
    features = dict(zip(FEATURES, compute_features("No no |\nNo no |"), strict=True))
    assert features["upper_case"] == features["symbols"] == 2 / 15
    assert [
        features[name] for name in ("wordless_tokens", "stutter", "repeated_pairs")
    ] == pytest.approx([1 / 3] * 3)
    assert features["repeated_lines"] == 1 / 2


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_rejects_low_quality_text_without_negative_labels(spark, prior):
    n_positive = int(1_000 * prior)
    texts = {
        i: (
            generate_text(30 + i % 120, i)
            if i < n_positive
            else LOW_QUALITY_GENERATORS[i % 4](i)
        )
        for i in range(1_000)
    }
    features_df = text_features(documents(spark, texts))
    model = fit_quality_model(
        features_df,
        ids(spark, random.Random(0).sample(range(n_positive), n_positive // 2)),
    )
    assert model.prior == pytest.approx(prior, abs=0.03)
    scores = features_df.select("doc_id", model.score(F.col("features"))).collect()
    assert (
        sum((score >= 0.5) == (doc_id < n_positive) for doc_id, score in scores) >= 990
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored = collect_by_id(quality_scores(spark, sample_dir))
    held_out = [
        row for row in read_rows(sample_dir, "labels") if scored[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_handles_edge_cases(spark, odd_docs):
    rows = score_quality(odd_docs, ids(spark, [4, 7, 7, 1, None, 99])).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    scores = dict(rows)
    assert scores[1] == scores[2] == scores[3] == 0
    assert min(scores[4], scores[7]) > max(scores[5], scores[6])


def test_score_is_neutral_without_usable_positive_examples(spark, no_docs):
    assert dict(
        score_quality(
            documents(spark, {1: "Some text.", 2: ""}), ids(spark, [2])
        ).collect()
    ) == {1: 0.5, 2: 0}
    assert score_quality(no_docs, no_docs).isEmpty()
