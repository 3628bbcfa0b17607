"""Rank the loaded games that pass all data quality checks by anomaly score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plymill.models.definitions import stage_moves
from plymill.models.plies import deduplicate_games, plies_by_game
from plymill.operators.joins import join_lookup
from plymill.operators.numbering import number_rows
from plymill.quality.listings import find_failing_games
from plymill.quality.suite import select_checks
from plymill.sources.files import Folder
from plymill.sources.scratch import materialize
from plymill.sources.tables import save

# Features are counted in logarithmic bins. There is no upper bound, but even a 64-bit count needs only about 2,000.
_BINS_PER_DOUBLING = 32


def unusual_game_scores(
    games: DataFrame, moves: DataFrame, folder: Folder
) -> DataFrame:
    """Return each valid game's 1-based ``rank``, anomaly ``score`` and top contributing feature (``reason``).

    Games are only ranked, never flagged as corrupt. Higher feature values are more anomalous, and a value's
    rarity is the negative log of its empirical right-tail probability (after Li et al., ECOD, 2022). The
    score is the L2 norm of the rarities, so one very rare value outweighs several slightly unusual
    ones. The rarity table is the model and is saved to ``folder``.
    """
    invalid_games = find_failing_games(games, select_checks(["staged_games"])).union(
        find_failing_games(stage_moves(moves), select_checks(["staged_moves"]))
    )
    valid_games = deduplicate_games(games).join(
        invalid_games.distinct(), "game_id", "left_anti"
    )
    features = materialize(_extract_features(valid_games, moves))
    binned = features.unpivot("game_id", None, "trait", "value").withColumn(
        "bin", F.floor(F.log2(1 + F.col("value")) * _BINS_PER_DOUBLING)
    )
    feature_window = Window.partitionBy("trait")
    rarity = F.log(
        F.sum("count").over(feature_window)
        / F.sum("count").over(feature_window.orderBy(F.desc("bin")))
    )
    model = save(
        binned.groupBy("trait", "bin").count().withColumn("rarity", rarity),
        folder / "model",
    )
    scores = (
        binned.join(F.broadcast(model), ["trait", "bin"])
        .groupBy("game_id")
        .agg(
            F.round(F.sqrt(F.sum(F.col("rarity") ** 2)), 6).alias("score"),
            F.max(F.struct("rarity", "trait"))["trait"].alias("reason"),
        )
    )
    ranked = number_rows(
        materialize(scores.withColumn("descent", -F.col("score"))),
        ["descent", "game_id"],
        "place",
    )
    return ranked.select(
        "game_id", (F.col("place") + 1).alias("rank"), "score", "reason"
    )


def _extract_features(games: DataFrame, moves: DataFrame) -> DataFrame:
    row_counts = moves.groupBy("game_id").agg(F.count("*").alias("rows"))
    game_stats = materialize(
        games.join(_aggregate_move_stats(moves), "game_id", "left").join(
            row_counts, "game_id", "left"
        )
    )
    scored_games = _with_surprisal(
        game_stats, ["result", "termination", "last_side", "last_position"]
    )
    ply_count = F.col("plies")
    features = {
        "no_moves": ply_count.isNull(),
        "missing_plies": F.abs(F.col("last_ply") - ply_count),
        "resent_plies": F.col("rows") - ply_count,
        "doubled_plies": F.col("doubled"),
        "odd_ply": F.col("odd_ply"),
        "odd_ending": F.when(ply_count > 0, F.col("surprise")),
        "many_captures": 10 * F.col("captures") / ply_count,
        "many_checks": 10 * F.col("checks") / ply_count,
    }
    feature_cols = [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]
    return scored_games.select("game_id", *feature_cols)


def _aggregate_move_stats(moves: DataFrame) -> DataFrame:
    """Aggregate ply statistics per game. A ply is anomalous if its pattern rarely occurs with its codes and side."""
    # Normalise every file and rank to get the move's pattern, e.g. "Nbxd7+" becomes "Naxa1+".
    move_pattern = F.translate("move", "bcdefgh2345678", "aaaaaaa1111111")
    enriched_moves = moves.withColumns(
        {"form": move_pattern, "side": F.col("move_num") % 2}
    )
    group_cols = [
        "form",
        "side",
        "player",
        "castling",
        "piece_name",
        "capture",
        "pawn_promotion",
        "position",
    ]
    plies = _with_surprisal(plies_by_game(enriched_moves), group_cols)
    repeats_previous = F.col("move") == F.lag("move").over(
        Window.partitionBy("game_id").orderBy("move_num")
    )
    return (
        plies.withColumn(
            "doubled", repeats_previous & ~F.col("capture") & (F.col("castling") == 0)
        )
        .groupBy("game_id")
        .agg(
            F.count("*").alias("plies"),
            F.max("move_num").alias("last_ply"),
            _at_last_ply("side"),
            _at_last_ply("position"),
            F.max("surprise").alias("odd_ply"),
            F.count_if("doubled").alias("doubled"),
            F.count_if("capture").alias("captures"),
            F.count_if(F.col("position") != 0).alias("checks"),
        )
    )


def _with_surprisal(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a ``surprise`` column: the negative log of the fraction of rows with the same ``group_cols`` values."""
    counts = materialize(df.groupBy(*group_cols).count())
    group_count, total = counts.agg(F.count("*"), F.sum("count")).first()
    surprisals = counts.select(
        *group_cols, F.log((total or 0) / F.col("count")).alias("surprise")
    )
    return join_lookup(
        df, surprisals, group_cols, table_rows=group_count, key_counts=counts
    )


def _at_last_ply(column: str) -> Column:
    return F.max_by(column, "move_num").alias(f"last_{column}")
