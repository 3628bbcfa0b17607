"""Classify a game's opening from its first moves."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.analytics.archive import with_plies
from plymill.functions import movetext
from plymill.learning import backoff
from plymill.learning.holdout import is_held_out
from plymill.sources.files import Folder
from plymill.sources.scratch import materialize
from plymill.sources.tables import save

log = logging.getLogger(__name__)

OPENING_PLIES = 10


def classify_openings(raw_games: DataFrame, folder: Folder) -> DataFrame:
    """Predict the opening of held-out and unlabelled games.

    The prediction is the most frequent opening among the training games that share the longest move prefix
    with the game. The model, the predictions and the held-out accuracy are saved to ``folder``.
    """
    # Prefix every context with the same token, so the model ultimately backs off to the most frequent opening.
    context = F.concat(F.lit("* "), movetext.line(F.col("plies"), OPENING_PLIES))
    games = materialize(
        with_plies(raw_games, at_least=1).select(
            "src_row", "opening", context.alias("context")
        )
    )
    is_training = F.col("opening").isNotNull() & ~is_held_out()
    model = save(
        backoff.fit(games.filter(is_training).withColumnRenamed("opening", "label")),
        folder / "model",
    )
    predictions = backoff.predict(games.filter(~is_training), model).withColumnRenamed(
        "prediction", "predicted_opening"
    )
    saved_predictions = save(predictions.drop("context"), folder / "named")
    log.info(
        "Opening classifier: %s",
        save(accuracy(saved_predictions), folder / "metrics").first().asDict(),
    )
    return saved_predictions


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled games and the prediction accuracy on them."""
    correct_count = F.count_if(F.col("opening") == F.col("predicted_opening"))
    return predictions.agg(
        F.count("opening").alias("held_out"),
        F.try_divide(correct_count, F.count("opening")).alias("accuracy"),
    )
