"""Opening analytics: outcomes, popularity trends, frequent move sequences and transpositions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plymill.analytics.archive import repartition_games, with_plies
from plymill.functions import movetext, results
from plymill.functions.common import first_match
from plymill.operators.components import connected_components
from plymill.operators.joins import join_lookup
from plymill.sources.scratch import materialize

WEEK_DAYS = 7
SEQUENCE_PLIES = 3
TOP_SEQUENCES = 10
TRANSPOSITION_PLIES = 8


def opening_outcomes(raw: DataFrame) -> DataFrame:
    """Roll up outcomes per opening, per opening family (the name before the first colon) and overall."""
    openings = (
        raw.filter(F.col("opening").isNotNull() & results.is_decided())
        .groupBy("opening")
        .agg(*results.count_outcomes())
    )
    level = first_match(
        [(F.grouping("family") == 1, "all"), (F.grouping("opening") == 1, "family")],
        "opening",
    )
    return (
        openings.withColumn("family", F.substring_index("opening", ":", 1))
        .rollup("family", "opening")
        .agg(level.alias("level"), *results.sum_outcome_counts())
        .select(
            "level",
            "family",
            "opening",
            *results.OUTCOME_COUNT_COLUMNS,
            results.white_score().alias("white_score"),
        )
    )


def opening_trends(games: DataFrame) -> DataFrame:
    """Compute each opening's game count and share of games, daily and over a trailing seven-day window."""
    dated_games = games.select("game_id", "opening", "utcdate").dropna().distinct()
    daily_counts = dated_games.groupBy(
        "opening", F.unix_date("utcdate").cast("bigint").alias("day")
    ).agg(F.count("*").alias("games"))
    # Each day's games contribute to the rolling totals for that day and the next six.
    totals = (
        daily_counts.select(
            "day",
            "games",
            F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1))).alias("lag"),
        )
        .groupBy((F.col("day") + F.col("lag")).alias("day"))
        .agg(
            F.sum(F.when(F.col("lag") == 0, F.col("games"))).alias("of_day"),
            F.sum("games").alias("of_week"),
        )
    )
    rolling_window = (
        Window.partitionBy("opening").orderBy("day").rangeBetween(1 - WEEK_DAYS, 0)
    )
    return (
        daily_counts.withColumn("week_games", F.sum("games").over(rolling_window))
        .join(totals, "day")
        .select(
            "opening",
            F.date_from_unix_date("day").alias("utcdate"),
            "games",
            (F.col("games") / F.col("of_day")).alias("day_share"),
            "week_games",
            (F.col("week_games") / F.col("of_week")).alias("week_share"),
        )
    )


def top_move_sequences(raw: DataFrame, top_n: int = TOP_SEQUENCES) -> DataFrame:
    """Return the ``top_n`` three-ply sequences per opening, ranked by the number of games containing them."""
    sequences = F.array_distinct(movetext.ply_ngrams(F.col("plies"), SEQUENCE_PLIES))
    rank = F.row_number().over(
        Window.partitionBy("opening").orderBy(F.desc("games"), "sequence")
    )
    games, num_partitions = repartition_games(raw.filter(F.col("opening").isNotNull()))
    # Pre-aggregate locally so a frequent sequence is shuffled once per partition instead of once per game.
    game_sequences = with_plies(games).select(
        "share", "opening", F.explode(sequences).alias("sequence")
    )
    partial_counts = game_sequences.groupBy("share", "opening", "sequence").count()
    # Spark applies the top-N limit within each partition before shuffling by opening.
    return (
        partial_counts.repartition(num_partitions, "opening", "sequence")
        .groupBy("opening", "sequence")
        .agg(F.sum("count").alias("games"))
        .select("opening", rank.alias("rank"), "sequence", "games")
        .filter(F.col("rank") <= top_n)
    )


def transposition_groups(raw: DataFrame, depth: int = TRANSPOSITION_PLIES) -> DataFrame:
    """Find connected components of openings linked by the same first ``depth`` plies, ignoring each side's move order."""
    plies = F.col("plies")
    moves_by_side = [
        F.sort_array(F.array(*(plies[i] for i in range(side, depth, 2))))
        for side in (0, 1)
    ]
    games = with_plies(raw.filter(F.col("opening").isNotNull()), at_least=depth)
    opening_keys = materialize(
        games.select(
            "opening", F.concat_ws(" ", *moves_by_side).alias("start")
        ).distinct()
    )
    # Linking each opening to the minimum opening with the same key gives the same components as linking all pairs.
    anchors = opening_keys.groupBy("start").agg(
        F.min("opening").alias("anchor"), F.count("*").alias("count")
    )
    shared_keys = anchors.filter(F.col("count") > 1)
    edges = join_lookup(
        opening_keys, shared_keys, ["start"], table_rows=opening_keys.count() // 2
    ).select("opening", "anchor")
    components = connected_components(opening_keys.select("opening").distinct(), edges)
    return components.toDF("opening", "group_name", "group_size")
