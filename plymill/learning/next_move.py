"""Predict the next move from the previous two plies and evaluate the model on held-out games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.analytics.archive import with_plies
from plymill.learning import backoff
from plymill.learning.holdout import is_held_out
from plymill.sources.files import Folder
from plymill.sources.tables import save


def train_next_move_model(raw_df: DataFrame, folder: Folder) -> DataFrame:
    """Fit a backoff model on the training games, then save and return it.

    Each context is the side to move followed by the previous two plies, most recent first.
    """
    return save(
        backoff.fit(_build_context_examples(raw_df.filter(~is_held_out()))),
        folder / "replies",
    )


def evaluate_next_move_model(raw_df: DataFrame, model: DataFrame) -> DataFrame:
    """Count the total ``plies`` and correct predictions (``hits``) for each held-out game."""
    predictions = backoff.predict(
        _build_context_examples(raw_df.filter(is_held_out())), model
    )
    return predictions.groupBy("src_row").agg(
        F.count("*").cast("int").alias("plies"),
        F.count_if(F.col("prediction") == F.col("label")).cast("int").alias("hits"),
    )


def _build_context_examples(raw_df: DataFrame) -> DataFrame:
    ply_idx = F.col("at")
    side = F.when(ply_idx % 2 == 0, "w").otherwise("b")
    context = F.concat_ws(
        " ", side, F.get("plies", ply_idx - 1), F.get("plies", ply_idx - 2)
    )
    plies = with_plies(raw_df).select(
        "src_row", "plies", F.posexplode("plies").alias("at", "label")
    )
    return plies.select("src_row", context.alias("context"), "label")
