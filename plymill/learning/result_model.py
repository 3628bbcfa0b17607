"""Predict win, draw and loss probabilities from a game's header and its first twenty plies."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill import schemas as codes
from plymill.analytics.archive import with_plies
from plymill.board import positions, replay
from plymill.functions import headers, results
from plymill.functions.common import first_match
from plymill.learning.holdout import is_held_out
from plymill.sources.files import Folder
from plymill.sources.scratch import materialize
from plymill.sources.tables import save

log = logging.getLogger(__name__)

FEATURE_PLIES = 20
PROBABILITY_COLUMNS = ("p_white", "p_draw", "p_black")


def predict_results(raw_games: DataFrame, folder: Folder) -> DataFrame:
    """Fit a multinomial logistic regression and predict the three result probabilities for each held-out game.

    The model is saved to ``folder`` and reloaded for scoring. Its held-out log loss is saved there
    too, along with that of a baseline that always predicts the training class priors.
    """
    games = materialize(_with_features(raw_games))
    training_games = games.filter(~is_held_out())
    held_out_games = games.filter(is_held_out())
    class_counts = dict(training_games.groupBy("result").count().collect())
    total = sum(class_counts.values())
    priors = F.lit(
        [class_counts.get(result, 0) / max(total, 1) for result in codes.FINAL_RESULTS]
    )
    if len(class_counts) > 1:
        model = _fit_and_reload(training_games, folder / "model")
        predictions = model.transform(held_out_games).withColumn(
            "chances", vector_to_array("probability")
        )
    else:
        predictions = held_out_games.withColumn("chances", priors)

    def laplace_smooth(probabilities: Column, label: Column | int) -> Column:
        """Apply add-one smoothing so every probability is positive, even for a class absent from training."""
        return (F.coalesce(F.get(probabilities, label), F.lit(0.0)) * total + 1) / (
            total + len(PROBABILITY_COLUMNS)
        )

    label = F.col("label")
    metrics = predictions.agg(
        F.count("*").alias("held_out"),
        F.avg(-F.log(laplace_smooth(F.col("chances"), label))).alias("log_loss"),
        F.avg(-F.log(laplace_smooth(priors, label))).alias("baseline_log_loss"),
    )
    log.info("Result model: %s", save(metrics, folder / "metrics").first().asDict())
    probability_cols = [
        laplace_smooth(F.col("chances"), i).alias(name)
        for i, name in enumerate(PROBABILITY_COLUMNS)
    ]
    return predictions.select("src_row", "result", *probability_cols)


def _features() -> dict[str, Column]:
    """Return the feature expressions by name. Each is bounded so an outlier rating cannot dominate the fit."""
    white_elo = F.col("white_elo").cast("double")
    black_elo = F.col("black_elo").cast("double")
    material_balance = sum(
        value
        * (
            positions.piece_count(codes.WHITE, piece)
            - positions.piece_count(codes.BLACK, piece)
        )
        for piece, value in codes.PIECE_VALUES.items()
    )
    # Black has just moved; if that was a capture, white often recaptures immediately.
    captured_value = first_match(
        (F.col("captured_piece") == piece, value)
        for piece, value in codes.PIECE_VALUES.items()
    )
    rating_edge = F.tanh((white_elo - black_elo) / 800)
    material_edge = F.tanh(material_balance / 8)
    event_class = headers.event_class(F.col("event"))
    return {
        "rating_edge": rating_edge,
        "rating_gap": F.abs(rating_edge),
        "rating_level": F.tanh((white_elo + black_elo - 3200) / 1600),
        "material_edge": material_edge,
        "material_gap": F.abs(material_edge),
        "just_lost": F.tanh(captured_value / 8),
        **{
            f"is_{name.lower()}": event_class == name
            for name in headers.EVENT_SPELLINGS
        },
    }


def _with_features(raw_games: DataFrame) -> DataFrame:
    """Build the label and features. Null features are imputed with the neutral value 0, so no game is dropped."""
    games = with_plies(
        raw_games.filter(results.is_decided()), at_least=FEATURE_PLIES + 1
    ).select(
        "src_row",
        "result",
        "event",
        "white_elo",
        "black_elo",
        F.slice("plies", 1, FEATURE_PLIES).alias("plies"),
    )
    label = F.array_position(F.lit(list(codes.FINAL_RESULTS)), F.col("result")) - 1
    features = [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in _features().items()
    ]
    return replay.final_positions(games).select(
        "src_row", "result", label.cast("int").alias("label"), *features
    )


def _fit_and_reload(training_games: DataFrame, folder: Folder) -> PipelineModel:
    assembler = VectorAssembler(
        inputCols=training_games.drop("src_row", "result", "label").columns,
        outputCol="features",
    )
    regression = LogisticRegression(
        family="multinomial", regParam=0.001, maxIter=30, tol=1e-4
    )
    Pipeline(stages=[assembler, regression]).fit(
        training_games
    ).write().overwrite().save(folder.claim())
    return PipelineModel.load(folder.path)
