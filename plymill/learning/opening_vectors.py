"""Build an embedding for each opening from the moves played in its games."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.analytics.archive import with_plies
from plymill.functions import notation
from plymill.functions.common import array_literal, with_pushdown_barrier
from plymill.operators.neighbours import nearest_neighbours
from plymill.schemas import PIECES
from plymill.sources.files import Folder
from plymill.sources.scratch import materialize
from plymill.sources.tables import save

SUGGESTIONS = 5
# Ply weights decay exponentially with this half-life, because later moves say less about the opening.
HALF_LIFE_PLIES = 8

# One dimension per side, piece and target square.
DIMENSIONS = 2 * len(PIECES) * 64


def similar_openings(
    raw_games: DataFrame, folder: Folder, top_k: int = SUGGESTIONS
) -> DataFrame:
    """Return each opening's nearest neighbours with their ``rank``. The vectors are saved to ``folder``."""
    vectors = save(opening_vectors(raw_games), folder / "vectors")
    neighbours = nearest_neighbours(vectors.withColumnRenamed("opening", "name"), top_k)
    return neighbours.toDF("opening", "rank", "similar_opening", "similarity")


def opening_vectors(raw_games: DataFrame) -> DataFrame:
    """Return a unit ``vector`` per opening describing how its move distribution differs from the archive's.

    The vector is the difference between the square roots of the two distributions, which stabilises the
    variance across frequent and rare moves.
    """
    weights = materialize(_target_square_weights(raw_games))
    global_weights = dict(weights.groupBy("dimension").sum("weight").collect())
    total_weight = sum(global_weights.values()) or 1.0
    baseline = array_literal(
        [(global_weights.get(i, 0.0) / total_weight) ** 0.5 for i in range(DIMENSIONS)],
        "double",
    )
    profiles = weights.groupBy("opening").agg(
        F.collect_list(F.struct("dimension", "weight")).alias("used"),
        F.sum("weight").alias("total"),
    )
    zero_entries = F.transform(
        F.array_except(F.sequence(F.lit(0), F.lit(DIMENSIONS - 1)), "used.dimension"),
        lambda dimension: F.struct(
            dimension.alias("dimension"), F.lit(0.0).alias("weight")
        ),
    )
    dense_weights = F.sort_array(F.concat("used", zero_entries))["weight"]
    deviation = F.zip_with(
        dense_weights,
        baseline,
        lambda weight, expected: F.sqrt(weight / F.col("total")) - expected,
    )
    l2_norm = F.sqrt(F.aggregate("departure", F.lit(0.0), lambda acc, x: acc + x * x))
    with_norm = profiles.withColumn("departure", deviation).withColumn(
        "length", with_pushdown_barrier(l2_norm)
    )
    unit_vector = F.transform(
        "departure", lambda x: x / F.greatest("length", F.lit(1e-9))
    )
    return with_norm.select("opening", unit_vector.alias("vector"))


def _target_square_weights(raw_games: DataFrame) -> DataFrame:
    games = with_plies(raw_games.filter(F.col("opening").isNotNull()))
    move_weights = (
        games.select("opening", F.posexplode("plies").alias("at", "move"))
        .groupBy("opening", (F.col("at") % 2).alias("side"), "move")
        .agg(
            F.sum(F.exp(F.col("at") * (math.log(0.5) / HALF_LIFE_PLIES))).alias(
                "weight"
            )
        )
    )
    move = F.col("move")
    side = F.col("side")
    square_name = F.col("named")
    square_index = F.coalesce(
        F.ascii(square_name)
        - ord("a")
        + 8 * (F.ascii(F.substring(square_name, 2, 1)) - ord("1")),
        # Castling notation has no target square, so use the king's destination.
        F.get(F.lit([6, 2]), notation.castling(move) - 1) + 56 * side,
    )
    dimension = with_pushdown_barrier(
        (side * len(PIECES) + notation.piece(move) - 1) * 64 + square_index
    )
    return (
        move_weights.withColumn("named", notation.target_square(move))
        .withColumn("dimension", dimension)
        .filter("dimension IS NOT NULL AND weight > 0")
        .groupBy("opening", "dimension")
        .agg(F.sum("weight").alias("weight"))
    )
