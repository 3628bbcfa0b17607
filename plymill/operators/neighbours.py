"""Exact nearest neighbours by blocked matrix multiplication."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2_048


def nearest_neighbours(
    vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each unit vector, with their cosine ``similarity`` and ``rank``.

    Each task multiplies two blocks of vectors and emits only the top ``k`` matches per row, so the full
    cross join is never materialized. The computation is still quadratic, so this suits reference tables
    such as the openings, not tables that grow with the number of games.

    Args:
        vectors: A DataFrame with a unique string ``name`` and a ``vector`` of doubles.
    """
    min_blocks = math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism)
    num_blocks = max(min_blocks, math.ceil(vectors.count() / block_rows))
    block_id = F.pmod(F.hash("name"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def find_block_top_k(
        queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        candidates = candidates.sort_values("name")
        scores = np.round(
            np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T, 9
        )
        # Take k + 1 because the results may include a self-match.
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
        rows = np.repeat(np.arange(len(queries)), top_indices.shape[1])
        cols = top_indices.ravel()
        names = queries["name"].to_numpy()
        neighbours = candidates["name"].to_numpy()
        return pd.DataFrame(
            {
                "name": names[rows],
                "neighbour": neighbours[cols],
                "similarity": scores[rows, cols],
            }
        )

    def group_by_block_pair(block_col: str, replicated_col: str) -> GroupedData:
        tiles = vectors.select(
            "name",
            "vector",
            block_id.alias(block_col),
            all_block_ids.alias(replicated_col),
        )
        # Both sides of the cogroup share a source, so each needs new attribute IDs to avoid ambiguous columns.
        return tiles.toDF(*tiles.columns).groupBy("row_block", "column_block")

    pairs = group_by_block_pair("row_block", "column_block").cogroup(
        group_by_block_pair("column_block", "row_block")
    )
    block_top_k = pairs.applyInPandas(
        find_block_top_k, "name string, neighbour string, similarity double"
    )
    rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("similarity"), "neighbour")
    )
    ranked = block_top_k.where("name != neighbour").select(
        "name", rank.alias("rank"), "neighbour", "similarity"
    )
    return ranked.where(F.col("rank") <= k)
