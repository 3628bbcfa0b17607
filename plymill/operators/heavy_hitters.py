"""Find frequent n-grams with lossy counting, so the long tail of rare n-grams is never shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.sources.scratch import materialize


def frequent_ngrams(
    token_arrays: DataFrame, n: int, support: float, error: float
) -> DataFrame:
    """Return the n-grams of length ``n`` with a relative frequency of at least ``support``.

    Each Arrow batch prunes n-grams whose frequency within the batch is below ``error``, so it emits at most
    1/``error`` counts. An ``estimate`` therefore undercounts by less than ``error * total``. Every frequent
    n-gram is returned, and none with a frequency below ``support - error``.

    Args:
        token_arrays: A single column of token arrays.

    Returns:
        A DataFrame with the columns ``sequence`` (space-separated tokens), ``estimate`` and the exact ``total``.
    """
    if not 0 < error < support:
        raise ValueError("The error must lie between 0 and the support")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(0).flatten().dictionary_encode()
            row_indices = pc.list_parent_indices(batch.column(0)).to_numpy()
            end_row_indices = row_indices[n - 1 :]
            starts = np.flatnonzero(
                row_indices[: len(end_row_indices)] == end_row_indices
            )
            ngrams = pa.table(
                {
                    str(offset): tokens.indices.take(starts + offset)
                    for offset in range(n)
                }
            )
            counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            candidates = counts.filter(pc.field("count_all") >= error * len(starts))
            token_cols = [
                tokens.dictionary.take(candidates[name]).cast(pa.string())
                for name in ngrams.column_names
            ]
            sequences = pc.binary_join_element_wise(*token_cols, " ").to_pylist()
            # A sentinel row with a null sequence holds the batch's total n-gram count.
            yield pa.record_batch(
                {
                    "sequence": pa.array([*sequences, None], tokens.dictionary.type),
                    "estimate": pa.array(
                        [*candidates["count_all"].to_pylist(), len(starts)], pa.int64()
                    ),
                }
            )

    partial_counts = token_arrays.mapInArrow(
        count_ngrams, "sequence string, estimate bigint"
    )
    merged = materialize(
        partial_counts.groupBy("sequence").agg(F.sum("estimate").alias("estimate"))
    )
    total = (
        merged.filter(F.col("sequence").isNull()).agg(F.sum("estimate")).first()[0] or 0
    )
    frequent = merged.filter(
        F.col("sequence").isNotNull() & (F.col("estimate") >= (support - error) * total)
    )
    return frequent.withColumn("total", F.lit(total).cast("bigint"))
