"""Train a text quality classifier with positive-unlabelled (PU) learning, using trusted documents as positives.

The corpus is a mixture of high-quality text, with class prior π, and low-quality text. The negative-class loss can
therefore be estimated without negative labels, as the corpus loss minus π times the loss on trusted examples.
The classifier minimises the resulting unbiased risk, with that difference clamped at zero (Kiryo, Niu,
du Plessis and Sugiyama, NeurIPS 2017). π comes from best bin estimation (Garg et al., NeurIPS 2021).

Training is full-batch, with no sampling: each step aggregates over the materialized features of all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.llm.text_statistics import FEATURES, text_features
from plymill.operators.joins import join_lookup
from plymill.sources.scratch import materialize, scratch_tables

# Line search step sizes, all evaluated in a single pass over the features.
_STEP_SIZES = 2.0 ** np.arange(-4, 4)
_PRIOR_BINS = np.linspace(-8, 8, 1025)
_PRIOR_ERROR_PROBABILITY = 0.1
_RIDGE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over ``FEATURES``, with the estimated positive class prior used to fit it."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    intercept: float = 0.0
    prior: float = 0.5

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 to 1 (higher is better). Texts without features have no content and score 0."""
        margin = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )
        return F.coalesce((1 + F.tanh(margin / 2)) / 2, F.lit(0.0))


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Fit a model on ``docs`` and return ``doc_id`` and ``score`` for every row, scanning the texts once.

    Duplicate rows and null ids are preserved. Null, empty and blank texts score 0. If no trusted
    document has text, all other texts score 0.5. Other columns are ignored.

    Args:
        trusted: The ``doc_id`` of known high-quality documents. Nulls and duplicates are ignored.
    """
    features = materialize(text_features(docs))
    return features.select(
        "doc_id",
        fit_quality_model(features, trusted).score(F.col("features")).alias("score"),
    )


def fit_quality_model(
    features: DataFrame,
    trusted: DataFrame,
    max_iter: int = 12,
    l2_penalty: float = 1e-4,
) -> QualityModel:
    """Fit the classifier by minimising the non-negative PU risk with sigmoid loss.

    Args:
        features: Output of ``text_features`` for the corpus, including trusted documents.
        max_iter: Maximum number of gradient steps. Each takes one pass over the data.
        l2_penalty: L2 regularisation strength for the weights of the whitened features.
    """
    with scratch_tables(features.sparkSession) as stage:
        trusted_ids = (
            trusted.select("doc_id")
            .dropna()
            .distinct()
            .withColumn("trusted", F.lit(True))
        )
        labelled = join_lookup(
            features.dropna(subset="features"),
            trusted_ids,
            ["doc_id"],
            "left",
            table_rows=trusted.count(),
        )
        examples = stage(
            labelled.select("features", F.col("trusted").isNotNull().alias("trusted"))
        )
        if examples.filter("trusted").isEmpty():
            return QualityModel()

        whitening, trusted_mean = _fit_whitening(examples)
        direction = np.append(trusted_mean[:-1], 0)
        prior = _estimate_prior(
            examples, whitening @ direction / (np.linalg.norm(direction) or 1)
        )
        # Initialise from the closed-form squared-loss solution to avoid the plateau where all predictions are positive.
        initial_weights = 4 * np.append(2 * prior * direction[:-1], 2 * prior - 1)
        *weights, intercept = (
            whitening
            @ _run_gradient_descent(
                examples, whitening, initial_weights, prior, max_iter, l2_penalty
            )
        ).tolist()
        return QualityModel(tuple(weights), intercept, prior)


def _class_means(
    examples: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row counts and the means of a statistic for the corpus and its trusted subset.

    ``statistic`` takes a matrix of examples, whose last column is the constant 1, and returns a sum over its rows.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            values = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, len(FEATURES))
            )
            corpus = np.column_stack([values, np.ones(batch.num_rows)])
            subsets = corpus, corpus[batch["trusted"].to_numpy(zero_copy_only=False)]
            sums = np.concatenate(
                [np.append(len(subset), statistic(subset)) for subset in subsets]
            )
            totals = sums if totals is None else totals + sums
        if totals is not None:
            yield pa.record_batch(
                {"at": np.arange(len(totals)), "value": totals.astype(float)}
            )

    sums = (
        examples.mapInArrow(sum_partition, "at bigint, value double")
        .groupBy("at")
        .sum("value")
        .collect()
    )
    totals = np.array([value for _, value in sorted(sums)]).reshape(2, -1)
    return totals[:, 0], totals[:, 1:] / totals[:, :1]


def _fit_whitening(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix that centres and decorrelates the features, and the whitened mean of the trusted examples."""
    dim = len(FEATURES) + 1
    corpus_moments, trusted_moments = _class_means(
        examples, lambda rows: rows.T @ rows
    )[1].reshape(2, dim, dim)
    mean = corpus_moments[-1, :-1]
    covariance = corpus_moments[:-1, :-1] - np.outer(mean, mean)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance + _RIDGE * np.eye(len(mean)))
    whitening = np.eye(dim)
    whitening[:-1, :-1] = eigenvectors / np.sqrt(eigenvalues) @ eigenvectors.T
    whitening[-1, :-1] = -mean @ whitening[:-1, :-1]
    return whitening, trusted_moments[-1] @ whitening


def _estimate_prior(examples: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior as the ratio of corpus to trusted fractions above a score only positives reach."""

    def compute_histogram(rows: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.digitize(rows @ weights, _PRIOR_BINS), minlength=len(_PRIOR_BINS) + 1
        )

    row_counts, bin_fractions = _class_means(examples, compute_histogram)
    corpus_tail, trusted_tail = np.cumsum(bin_fractions[:, ::-1], axis=1)
    corpus_tail = corpus_tail[trusted_tail > 0]
    trusted_tail = trusted_tail[trusted_tail > 0]
    sampling_error = np.sqrt(
        np.log(4 / _PRIOR_ERROR_PROBABILITY) / (2 * row_counts)
    ).sum()
    best_bin = np.argmin((corpus_tail + sampling_error) / trusted_tail)
    return min(float(corpus_tail[best_bin] / trusted_tail[best_bin]), 1.0)


def _run_gradient_descent(
    examples: DataFrame,
    whitening: np.ndarray,
    weights: np.ndarray,
    prior: float,
    max_iter: int,
    l2_penalty: float,
) -> np.ndarray:
    """Run gradient descent. Each pass evaluates the risk and gradient at several step sizes and picks the best."""
    best_risk, candidates = np.inf, weights[:, None]
    for _ in range(max_iter + 1):
        risks, gradients = _compute_risks_and_gradients(
            examples, whitening, candidates, prior
        )
        risks += l2_penalty * (candidates[:-1] ** 2).sum(axis=0)
        gradients[:-1] += 2 * l2_penalty * candidates[:-1]
        best_index = np.argmin(risks)
        if risks[best_index] > best_risk - 1e-6:
            break
        best_risk = risks[best_index]
        weights = candidates[:, best_index]
        gradient = gradients[:, best_index]
        candidates = weights[:, None] - np.outer(
            gradient / (np.linalg.norm(gradient) or 1), _STEP_SIZES
        )
    return weights


def _compute_risks_and_gradients(
    examples: DataFrame, whitening: np.ndarray, candidates: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative PU risk and its gradient for each column of weights in ``candidates``."""

    def sum_scores_and_gradients(rows: np.ndarray) -> np.ndarray:
        whitened = rows @ whitening
        scores = (1 + np.tanh(whitened @ candidates / 2)) / 2
        return np.vstack([scores.sum(axis=0), whitened.T @ (scores * (1 - scores))])

    # Row 0 is the mean score; the rest are its gradient. The loss is score for negatives and 1 - score for positives.
    corpus_means, trusted_means = _class_means(examples, sum_scores_and_gradients)[
        1
    ].reshape(2, -1, candidates.shape[1])
    negative_term = corpus_means - prior * trusted_means
    total = negative_term * (negative_term[0] > 0) - prior * trusted_means
    return prior + total[0], total[1:]
