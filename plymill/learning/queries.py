"""Entry points that run the machine learning jobs on a folder of input tables.

Models and their metrics are saved under ``output_dir``, or in a scratch folder if it is not set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plymill.learning import (
    next_move,
    opening_names,
    opening_vectors,
    result_model,
    styles,
    unusual_games,
)
from plymill.sources.scratch import output_folder
from plymill.sources.tables import read_archive, read_games, read_moves


def predict_result(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict win, draw and loss probabilities for each held-out game after twenty plies."""
    folder = output_folder(spark, output_dir) / "result_model"
    return result_model.predict_results(read_archive(spark, data_dir), folder)


def classify_opening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the opening of held-out and unlabelled games."""
    folder = output_folder(spark, output_dir) / "opening_names"
    return opening_names.classify_openings(read_archive(spark, data_dir), folder)


def next_move_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the plies in each held-out game that match the most frequent reply to the previous two."""
    raw_games = read_archive(spark, data_dir)
    return next_move.evaluate_next_move_model(
        raw_games,
        next_move.train_next_move_model(
            raw_games, output_folder(spark, output_dir) / "next_move"
        ),
    )


def cluster_game_styles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each game's piece usage shares and playing style cluster."""
    return styles.cluster_styles(
        read_archive(spark, data_dir), output_folder(spark, output_dir) / "styles"
    )


def similar_openings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each opening's five nearest neighbours by move distribution."""
    folder = output_folder(spark, output_dir) / "opening_vectors"
    return opening_vectors.similar_openings(read_archive(spark, data_dir), folder)


def unusual_game_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the loaded games that pass the data quality checks by anomaly score."""
    folder = output_folder(spark, output_dir) / "unusual_games"
    return unusual_games.unusual_game_scores(
        read_games(spark, data_dir), read_moves(spark, data_dir), folder
    )
