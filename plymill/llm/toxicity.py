"""Score documents for toxicity with a weighted lexicon, and train the lexicon on labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.llm.documents import select_texts, deduplicate_documents
from plymill.llm.lexicon import Lexicon, normalise_words
from plymill.llm.rows import map_rows, prefer_small_batches
from plymill.operators.joins import broadcast_if_small
from plymill.sources.scratch import scratch_tables

THRESHOLD = 0.3

# Allowlist of benign English phrases containing a word that can also be an insult.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

_STEM_LENGTHS = (4, 8)
_MIN_FORMS_PER_STEM = 3
_MIN_TOXIC_DOCUMENTS = 2
_EM_ITERATIONS = 300
# Cap the base rate so that text with no matching term is never rejected, even if many toxic examples have no match.
_MAX_BASE_RATE = 0.1


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    max_rows: int = 50_000,
    max_terms: int | None = None,
    penalty: float = 2.0,
) -> Lexicon:
    """Learn terms and weights from labelled documents.

    Words and stems that occur mostly in toxic documents become candidates. Their weights are fitted jointly, so a
    word that merely co-occurs with toxic terms, such as any word in a heavily duplicated toxic text, gets no weight.

    Null labels and labels without a document are ignored. A document with conflicting labels is treated as toxic,
    and duplicate ids resolve to the greatest text in sort order. Without toxic examples the lexicon is empty.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1).
        max_rows: Maximum number of labelled documents to train on, sampled by a hash of their id.
        max_terms: Maximum number of candidates to fit, ranked with duplicate texts counted once. Defaults to all.
        penalty: The L1 penalty on the weights, as a pseudocount of clean documents containing each term.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        doc_labels = (
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg((F.max("toxic") == 1).alias("toxic"))
        )
        sample = (
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_rows)
        )
        labelled = checkpoint(
            select_texts(docs).join(broadcast_if_small(sample, max_rows), "doc_id")
        )
        examples = deduplicate_documents(labelled).select("toxic", "text")
        num_toxic, num_clean = _class_sizes(examples)
        if not num_toxic:
            return Lexicon({}, exceptions)
        terms = _select_candidate_terms(examples, num_toxic, num_clean, max_terms)
        features = _extract_term_features(
            examples, Lexicon(dict.fromkeys(terms, 1.0), exceptions)
        ).toArrow()
    weights, base_rate = _fit_weights(
        features, len(terms), num_toxic, num_clean, penalty
    )
    term_weights = {
        term: round(weight, 4)
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight >= 0.01
    }
    return Lexicon(term_weights, exceptions, round(min(base_rate, _MAX_BASE_RATE), 6))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score the full text of every document, without a shuffle.

    There is one output row per input row, including duplicate rows and null ids. Null or empty text gets the
    same score as text with no matching terms. Other columns are ignored.

    Returns:
        ``doc_id``, a ``score`` from 0 to 1, and the sorted ``terms`` that matched.
    """

    def score_document(doc_id: int | None, text: str) -> tuple:
        evidence = lexicon.evidence(text)
        return doc_id, lexicon.score(evidence), sorted(evidence)

    return map_rows(
        select_texts(docs),
        score_document,
        "doc_id bigint, score double, terms array<string>",
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` would score below ``threshold``, with all columns unchanged."""

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [lexicon.score(lexicon.evidence(text.as_py() or "")) for text in batch],
            pa.float64(),
        )

    prefer_small_batches(docs.sparkSession)
    return docs.filter(F.arrow_udf(score_batch, "double")("text") < threshold)


def _class_sizes(examples: DataFrame) -> tuple[int, int]:
    """Count the toxic and clean examples."""
    counts = dict(examples.groupBy("toxic").count().collect())
    return counts.get(True, 0), counts.get(False, 0)


def _select_candidate_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int | None
) -> list[str]:
    """Select the words and stems that are predictive of a toxic label."""
    candidates = (
        _term_odds(examples, num_toxic, num_clean)
        .filter(
            (F.col("bad") >= _MIN_TOXIC_DOCUMENTS)
            & (F.col("bad") > F.col("good"))
            & (F.col("odds") > 2)
        )
        .select("term")
    )
    if max_terms is not None:
        distinct_examples = examples.distinct()
        deduplicated_odds = _term_odds(
            distinct_examples, *_class_sizes(distinct_examples)
        ).join(candidates, "term", "left_semi")
        candidates = deduplicated_odds.orderBy(
            F.desc(F.col("bad") * F.log("odds")), "term"
        ).limit(max_terms)
    return sorted(row.term for row in candidates.collect())


def _term_odds(examples: DataFrame, num_toxic: int, num_clean: int) -> DataFrame:
    """Count each word and stem in toxic (``bad``) and clean (``good``) examples, and add the smoothed rate ratio."""
    schema = "toxic boolean, words array<string>"
    tokenized = map_rows(
        examples, lambda label, text: (label, list(set(normalise_words(text)))), schema
    )
    word_counts = (
        tokenized.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")
        )
    )
    lengths = F.filter(
        F.sequence(*map(F.lit, _STEM_LENGTHS)),
        lambda length: length <= F.length("word"),
    )
    stems = F.transform(
        lengths, lambda length: F.concat(F.left(F.col("word"), length), F.lit("*"))
    )
    term_counts = (
        word_counts.select(
            "bad", "good", F.explode(F.array_append(stems, F.col("word"))).alias("term")
        )
        .groupBy("term")
        .agg(
            F.count_if(F.col("bad") > 0).alias("forms"),
            F.sum("bad").alias("bad"),
            F.sum("good").alias("good"),
        )
        .filter(~F.col("term").endswith("*") | (F.col("forms") >= _MIN_FORMS_PER_STEM))
    )
    odds = ((F.col("bad") + 0.5) / (num_toxic + 1)) / (
        (F.col("good") + 0.5) / (num_clean + 1)
    )
    return term_counts.withColumn("odds", odds)


def _extract_term_features(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the label and sparse feature vector of each example that matches at least one term."""
    term_ids = {term: i for i, term in enumerate(lexicon.weights)}

    def extract_features(label: bool, text: str) -> tuple:
        evidence = lexicon.evidence(text)
        return label, [term_ids[term] for term in evidence], list(evidence.values())

    features = map_rows(
        examples,
        extract_features,
        "toxic boolean, terms array<int>, amounts array<float>",
    )
    return features.filter(F.size("terms") > 0)


def _fit_weights(
    features: pa.Table, num_terms: int, num_toxic: int, num_clean: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Maximise the penalised likelihood of the labels by expectation maximisation, which keeps weights positive."""
    is_toxic = features["toxic"].to_numpy()
    row_ids = np.repeat(
        np.arange(len(is_toxic)), pc.list_value_length(features["terms"]).to_numpy()
    )
    term_ids, values = (
        pc.list_flatten(features[name]).to_numpy() for name in ("terms", "amounts")
    )
    exposure = np.bincount(term_ids, values, num_terms) + penalty
    weights, base_rate = np.full(num_terms, 0.1), 0.01
    for _ in range(_EM_ITERATIONS):
        total_rates = base_rate + np.bincount(
            row_ids, weights[term_ids] * values, len(is_toxic)
        )
        posterior_scale = is_toxic / -np.expm1(-total_rates)
        weights *= (
            np.bincount(term_ids, posterior_scale[row_ids] * values, num_terms)
            / exposure
        )
        unmatched_scale = (num_toxic - is_toxic.sum()) / -np.expm1(-base_rate)
        base_rate = max(
            base_rate
            * (posterior_scale.sum() + unmatched_scale)
            / (num_toxic + num_clean + penalty),
            1e-6,
        )
    return weights, float(base_rate)
