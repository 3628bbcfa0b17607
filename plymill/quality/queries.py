"""Data quality queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from plymill.ingest.rules import DASHBOARD_ROW_LIMIT, DEFAULT_RULES, LoadRules
from plymill.models.definitions import read_model
from plymill.models.plies import deduplicate_games
from plymill.quality import headers, listings, rules, suite
from plymill.quality.offenders import store_failures
from plymill.quality.reconciliation import reconcile
from plymill.quality.report import run_checks
from plymill.sources.tables import (
    read_archive,
    read_games,
    read_moves,
    read_raw_games,
    read_table,
    table_folder,
)
from plymill.sources.warehouse import GAMES_TABLE, MOVES_TABLE, Warehouse

# Each warehouse table with its primary key and the model whose column checks apply to it.
_WAREHOUSE_TABLES = (
    (GAMES_TABLE, "game_id", "staged_games"),
    (MOVES_TABLE, "move_id", "staged_moves"),
)
_ANALYSIS_MODELS = ("mirror_castling", "win_with_fewer_captures", "winning_last_move")


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Collection[str] = (),
    tags: Collection[str] = (),
) -> DataFrame:
    """Run the suite, optionally filtered by model and tag, and return the stored report."""
    report = run_checks(
        spark, suite.select_checks(models, tags), partial(read_model, spark, data_dir)
    )
    return report.store(Warehouse.open(spark, output_dir))


def quality_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Collection[str] = (),
    tags: Collection[str] = (),
) -> DataFrame:
    """Write and return the games and moves that fail the suite's checks, optionally filtered by model and tag."""
    warehouse = Warehouse.open(spark, output_dir)
    return store_failures(
        warehouse,
        suite.select_checks(models, tags),
        partial(read_model, spark, data_dir),
    )


def quality_report_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for the staged games."""
    return quality_report(spark, data_dir, models=["staged_games"]).drop(
        "model", "run_status"
    )


def quality_report_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for the staged moves, including null checks and chess rules."""
    return quality_report(spark, data_dir, models=["staged_moves"]).drop(
        "model", "run_status"
    )


def quality_report_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for the three analysis models."""
    return quality_report(spark, data_dir, models=_ANALYSIS_MODELS).drop("run_status")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null value in a required warehouse column."""

    def find_nulls(df: DataFrame, key: str, model: str) -> DataFrame:
        violations = listings.find_invalid_values(
            df, _checks_by_column(model, suite.COMPLETENESS), key
        )
        return violations.select(
            F.col("label").alias("column_name"), F.col(key).alias("row_id")
        )

    return _check_warehouse_tables(spark, data_dir, find_nulls)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate game ids and move ids."""

    def find_duplicates(df: DataFrame, key: str, model: str) -> DataFrame:
        return rules.unique(key).violations(df, {}).withColumnRenamed(key, "key_value")

    return _check_warehouse_tables(spark, data_dir, find_duplicates)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside their column's accepted values, with their row counts."""

    def count_unexpected_values(df: DataFrame, key: str, model: str) -> DataFrame:
        violations = listings.count_invalid_values(
            df, _checks_by_column(model, suite.DOMAINS)
        )
        return violations.withColumnRenamed("label", "column_name")

    return _check_warehouse_tables(spark, data_dir, count_unexpected_values)


def check_conditional_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations of the six chess rules that relate two columns of a move."""
    checks = {
        check.name: check for check in suite.select_checks(tags=[suite.MOVE_RULES])
    }
    violations = listings.count_invalid_values(
        read_model(spark, data_dir, "staged_moves"), checks
    )
    return violations.withColumnRenamed("label", "rule")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned moves, whose game is missing from the games table."""
    return _find_violations(spark, data_dir, "relationships:game_id").select(
        "move_id", "game_id", "move_num"
    )


def check_row_counts(
    spark: SparkSession, data_dir: str, row_limit: int = DASHBOARD_ROW_LIMIT
) -> DataFrame:
    """Compare row counts: both tables against the dashboard's limit, and winning last moves against games."""
    games = read_games(spark, data_dir)
    moves = read_moves(spark, data_dir)
    actual, target = F.col("actual"), F.col("target")

    def check_limit(name: str, df: DataFrame) -> DataFrame:
        counts = df.agg(
            F.count("*").alias("actual"),
            F.lit(row_limit).cast("bigint").alias("target"),
        )
        return counts.select(
            F.lit(name).alias("check_name"), "*", (actual <= target).alias("passed")
        )

    last_moves = read_model(spark, data_dir, "winning_last_move")
    comparison = rules.EqualRowCount(GAMES_TABLE).counts(
        last_moves, {GAMES_TABLE: games}
    )
    return (
        check_limit("games_row_limit", games)
        .union(check_limit("moves_row_limit", moves))
        .union(comparison.select(F.lit("equal_rowcount"), "*", actual == target))
    )


def check_row_limit(
    spark: SparkSession, data_dir: str, row_limit: int = DASHBOARD_ROW_LIMIT
) -> DataFrame:
    """Return the warehouse tables that exceed the dashboard's row limit, with their row counts."""
    return _check_warehouse_tables(
        spark, data_dir, lambda df, *_: rules.CountLimit(row_limit).violations(df, {})
    )


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of winning last moves and games if they differ. Any drawn game causes a mismatch."""
    return _find_violations(spark, data_dir, "equal_rowcount", "winning_last_move")


def check_game_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with more captures, castlings, promotions or checkmates than the rules allow."""
    checks = suite.select_checks(tags=[suite.GAME_LIMITS])
    exceeded = listings.find_exceeded_limits(
        read_model(spark, data_dir, "staged_moves"), checks
    )
    return exceeded.select("rule", "game_id", "player", "n_rows")


def check_captures_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players who captured more pieces in a game than their opponent had."""
    return _find_violations(spark, data_dir, "captures_per_player")


def check_captures_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with more captures than capturable pieces."""
    return _find_violations(spark, data_dir, "captures_per_game")


def check_castlings_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with more than two castling moves."""
    return _find_violations(spark, data_dir, "castlings_per_game")


def check_promotions_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with more promotions than pawns."""
    return _find_violations(spark, data_dir, "promotions_per_game")


def check_one_checkmate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with more than one checkmate."""
    return _find_violations(spark, data_dir, "one_checkmate")


def check_checkmate_is_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with moves after a checkmate."""
    return _find_violations(spark, data_dir, "checkmate_is_last")


def reconcile_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile the warehouse with its raw source records, and return the missing, changed and extra games."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("source_games", GAMES_TABLE, MOVES_TABLE)
    )
    return reconcile(*tables, Warehouse.open(spark, output_dir), load_rules)


def unmapped_events(
    spark: SparkSession, data_dir: str, load_rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw event spellings that the load rules do not map, with a suggested class for each."""
    return headers.unmapped_events(read_raw_games(spark, data_dir), load_rules)


def opening_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw opening names that are spelling variants of a more frequent name."""
    return headers.opening_spelling_variants(read_raw_games(spark, data_dir))


def _checks_by_column(model: str, tag: str) -> dict[str, suite.Check]:
    return {check.rule.column: check for check in suite.select_checks([model], [tag])}


def _check_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    check_fn: Callable[[DataFrame, str, str], DataFrame],
) -> DataFrame:
    violation_dfs = (
        check_fn(read_table(spark, data_dir, table), key, model).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, key, model in _WAREHOUSE_TABLES
    )
    return reduce(DataFrame.union, violation_dfs)


def _find_violations(
    spark: SparkSession, data_dir: str, check_name: str, model: str = "staged_moves"
) -> DataFrame:
    """Return the violations of the named check in the suite."""
    check = next(
        check for check in suite.select_checks([model]) if check.name == check_name
    )
    return check.violations(
        {
            name: read_model(spark, data_dir, name)
            for name in (model, *check.other_models)
        }
    )
