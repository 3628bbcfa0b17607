"""Connected components and strength ratings over the player matchup graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.functions import results
from plymill.functions.common import first_match
from plymill.operators import joins
from plymill.operators.components import connected_components
from plymill.operators.joins import broadcast_if_small, join_lookup
from plymill.schemas import DRAW, WHITE_WIN
from plymill.sources.scratch import materialize, scratch_tables

STRENGTH_ITERATIONS = 20
_SIDES = ("white", "black")


def player_pools(raw: DataFrame) -> DataFrame:
    """Group players into pools (connected components of the matchup graph). Strengths are comparable only within a pool."""
    players = raw.select(F.explode(F.array("white", "black"))).dropna().distinct()
    return connected_components(players, raw.select("white", "black")).toDF(
        "player_name", "pool_name", "pool_size"
    )


def player_strength(raw: DataFrame, iterations: int = STRENGTH_ITERATIONS) -> DataFrame:
    """Fit Bradley-Terry strengths from game results alone, using minorisation-maximisation (Hunter, 2004).

    As a prior, each player gets one win and one loss against a virtual opponent of strength 1. This keeps
    strengths finite and positive for players who won or lost every game.

    Matchups are mapped to integer ids, salted to handle skewed players and partitioned by white up front.
    Each iteration then shuffles them only by black, or not at all if the strengths can be broadcast.
    """
    white_points = first_match(
        [(F.col("result") == WHITE_WIN, 1.0), (F.col("result") == DRAW, 0.5)], 0.0
    )
    with scratch_tables(raw.sparkSession) as checkpoint:
        matchups = checkpoint(
            raw.filter(results.is_decided() & (F.col("white") != F.col("black")))
            .groupBy(*_SIDES)
            .agg(F.count("*").alias("met"), F.sum(white_points).alias("scored"))
        )
        players = checkpoint(
            matchups.selectExpr(
                "stack(2, white, scored, black, met - scored) AS (player_name, points)",
                "met",
            )
            .groupBy("player_name")
            .agg(
                F.sum("met").alias("games"),
                F.sum("points").alias("points"),
                F.count("*").alias("count"),
            )
            .withColumns(
                {
                    "id": F.monotonically_increasing_id(),
                    "lanes": F.ceil(F.col("count") / joins.ROWS_PER_LANE),
                }
            )
        )
        total_salt_buckets = players.agg(F.sum("lanes")).first()[0] or 0
        edges = _map_players_to_ids(matchups, players, total_salt_buckets).persist()
        try:
            edges.count()
            strengths = players.select(
                "id", "lanes", "points", F.lit(1.0).alias("strength")
            )
            for _ in range(iterations):
                strengths = checkpoint(
                    _update_strengths(strengths, edges, total_salt_buckets)
                )
        finally:
            edges.unpersist()
        rated_players = players.join(strengths.select("id", "strength"), "id")
        return materialize(
            rated_players.select("player_name", "games", "points", "strength")
        )


def _map_players_to_ids(
    matchups: DataFrame, players: DataFrame, max_player_count: int
) -> DataFrame:
    """Replace each player name in the matchups with the player's id and a salt bucket."""
    edges = matchups.withColumn("salt", F.xxhash64(*_SIDES))
    for side in _SIDES:
        player_ids = players.select(
            F.col("player_name").alias(side),
            F.col("id").alias(f"{side}_id"),
            "lanes",
            "count",
        )
        edges = join_lookup(
            edges,
            player_ids.drop("count"),
            [side],
            table_rows=max_player_count,
            key_counts=player_ids,
        )
        edges = edges.withColumn(f"{side}_lane", F.pmod("salt", "lanes")).drop(
            side, "lanes"
        )
    return edges.drop("salt", "scored").repartition("white_id", "white_lane")


def _update_strengths(
    strengths: DataFrame, edges: DataFrame, total_salt_buckets: int
) -> DataFrame:
    salted_strengths = strengths.select(
        "id",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("lanes") - 1)),
        "strength",
    )
    for side in _SIDES:
        join_keys = [f"{side}_id", f"{side}_lane"]
        edges = edges.join(
            broadcast_if_small(
                salted_strengths.toDF(*join_keys, f"{side}_strength"),
                total_salt_buckets,
            ),
            join_keys,
        )
    terms = edges.selectExpr(
        "met / (white_strength + black_strength) AS term",
        "stack(2, white_id, black_id) AS id",
    )
    points = F.max("points")
    prior_term = 2 / (F.max("strength") + 1)
    updated_strength = ((points + 1) / (prior_term + F.sum("term"))).alias("strength")
    terms_and_strengths = terms.unionByName(strengths, allowMissingColumns=True)
    return terms_and_strengths.groupBy("id").agg(
        F.max("lanes").alias("lanes"), points.alias("points"), updated_strength
    )
