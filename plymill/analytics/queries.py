"""Entry points that run each analytics query on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plymill.analytics import (
    annotations,
    duplicates,
    estimates,
    games,
    lines,
    openings,
    pieces,
    players,
)
from plymill.models.definitions import stage_moves
from plymill.operators.sampling import stratified_sample
from plymill.sources.batch_table import BatchTable
from plymill.sources.scratch import output_folder
from plymill.sources.tables import (
    read_archive,
    read_games,
    read_moves,
    read_raw_games,
    read_table,
)

# Fraction of a monthly archive to sample so that its moves fit in the dashboard.
DASHBOARD_FRACTION = 0.0424


def piece_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves and captures by side and piece."""
    return pieces.piece_usage(read_moves(spark, data_dir))


def moves_with_piece_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each staged move with the value of the piece that moved."""
    moves = stage_moves(read_moves(spark, data_dir)).drop(
        "castling", "pawn_promotion", "position"
    )
    return pieces.with_piece_cost(moves, read_table(spark, data_dir, "piece_costs"))


def square_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate moves and captures by piece and target square."""
    return pieces.square_heatmap(read_moves(spark, data_dir))


def piece_usage_by_ply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate piece usage over the course of a game, per event class."""
    return pieces.piece_usage_by_ply(
        read_games(spark, data_dir), read_moves(spark, data_dir)
    )


def promotion_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pawn promotions: the piece chosen, the timing and the promoting side's win rate."""
    return pieces.promotion_outcomes(
        read_games(spark, data_dir), read_moves(spark, data_dir)
    )


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each game's length, last move, captures, castling, checks and promotions."""
    return games.game_summary(read_games(spark, data_dir), read_moves(spark, data_dir))


def rebuild_movetext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild numbered movetext from the warehouse's move rows."""
    return games.rebuild_movetext(
        read_games(spark, data_dir), read_moves(spark, data_dir)
    )


def castling_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by whether the sides castle on the same wing, on opposite wings or not at all."""
    return games.castling_outcomes(
        read_games(spark, data_dir), read_moves(spark, data_dir)
    )


def checkmate_patterns(
    spark: SparkSession, data_dir: str, top: int = games.TOP_MATES
) -> DataFrame:
    """Return the most frequent checkmating moves per event class."""
    return games.checkmate_patterns(
        read_games(spark, data_dir), read_moves(spark, data_dir), top
    )


def capture_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of captures on consecutive plies."""
    return games.capture_streaks(read_moves(spark, data_dir))


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results and game length for every combination of event, tournament and termination."""
    return games.outcome_cube(read_games(spark, data_dir), read_moves(spark, data_dir))


def opening_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results by opening, with subtotals per family and a grand total."""
    return openings.opening_outcomes(read_raw_games(spark, data_dir))


def opening_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each opening's daily popularity with its share over the trailing week."""
    return openings.opening_trends(read_games(spark, data_dir))


def top_move_sequences(
    spark: SparkSession, data_dir: str, top: int = openings.TOP_SEQUENCES
) -> DataFrame:
    """Return the most characteristic three-ply sequences for each opening."""
    return openings.top_move_sequences(read_archive(spark, data_dir), top)


def transposition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group openings that transpose into one another."""
    return openings.transposition_groups(read_archive(spark, data_dir))


def opening_tree(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = lines.MAX_DEPTH,
    min_games: int = lines.MIN_GAMES,
) -> DataFrame:
    """Build a tree of frequently played opening lines and their results."""
    return lines.opening_tree(read_archive(spark, data_dir), max_depth, min_games)


def opening_tree_minimax(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = lines.MAX_DEPTH,
    min_games: int = lines.MIN_GAMES,
) -> DataFrame:
    """Compute the minimax value and best practical next move for each line of the opening tree."""
    return lines.minimax(opening_tree(spark, data_dir, max_depth, min_games))


def opening_novelties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's first move that no earlier game played after the same move sequence."""
    return lines.opening_novelties(read_archive(spark, data_dir))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate players from results alone, adjusting for opponent strength."""
    return players.player_strength(read_raw_games(spark, data_dir))


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of players linked by games."""
    return players.player_pools(read_raw_games(spark, data_dir))


def annotated_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plies, engine scores and clock times from games that have comments."""
    return annotations.annotated_moves(read_archive(spark, data_dir))


def blunders_by_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate blunders by piece and player strength, based on engine scores."""
    return annotations.blunders_by_piece(read_archive(spark, data_dir))


def clock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clock usage over the course of a game, per time control."""
    return annotations.clock_usage(read_archive(spark, data_dir))


def duplicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records that duplicate an earlier record."""
    return duplicates.duplicate_games(read_raw_games(spark, data_dir))


def near_duplicate_games(
    spark: SparkSession,
    data_dir: str,
    similarity: float = duplicates.NEAR_DUPLICATE_SIMILARITY,
) -> DataFrame:
    """Find pairs of games with nearly identical moves, such as copied, prearranged or truncated records."""
    return duplicates.near_duplicate_games(read_archive(spark, data_dir), similarity)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of movetext length, overall and per opening."""
    return estimates.length_quantiles(read_raw_games(spark, data_dir))


def approx_distinct_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Store this batch's line sketches and estimate the distinct line count across all stored batches.

    A batch overwrites any earlier batch with the same number, so ``output_dir`` requires a ``batch_no``.
    """
    if output_dir and batch_no is None:
        raise ValueError("Sketches that are kept in an output_dir need a batch_no")
    sketches = estimates.line_sketches(read_archive(spark, data_dir))
    sketch_table = BatchTable(
        output_folder(spark, output_dir) / "line_sketches", sketches.schema
    )
    sketch_table.write(sketches, batch_no or 0)
    return estimates.distinct_lines(sketch_table.read())


def approx_frequent_sequences(
    spark: SparkSession, data_dir: str, support: float = estimates.SEQUENCE_SUPPORT
) -> DataFrame:
    """Return the most frequent three-ply sequences with approximate counts."""
    return estimates.frequent_sequences(read_archive(spark, data_dir), support)


def stratified_game_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DASHBOARD_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Return a dashboard-sized sample of the raw games, stratified by opening."""
    raw_games = read_raw_games(spark, data_dir).select("src_row", "opening", "result")
    return stratified_sample(raw_games, "opening", "src_row", fraction, seed)
