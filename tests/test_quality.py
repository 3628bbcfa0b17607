import json
from collections import Counter

import pytest
from plymill.quality import queries, rules, suite
from plymill.quality.offenders import list_failures
from plymill.quality.report import run_checks
from plymill.quality.suite import SUITE, Check
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    create_df,
    game,
    move,
    make_moves,
    raw_game,
    tuples,
    write_tables,
)


def test_suite_has_expected_check_counts():
    assert Counter(check.model for check in SUITE) == {
        "staged_games": 10,
        "staged_moves": 30,
        "mirror_castling": 12,
        "win_with_fewer_captures": 9,
        "winning_last_move": 7,
    }
    assert len({(check.model, check.name) for check in SUITE}) == 68
    assert Counter(check.severity for check in SUITE) == {"error": 61, "warn": 7}


def test_selects_checks_by_model_and_tag():
    assert len(suite.select_checks(tags=[suite.MOVE_RULES, suite.GAME_LIMITS])) == 11
    assert [
        check.name for check in suite.select_checks(["staged_games"], [suite.KEYS])
    ] == ["unique:game_id"]
    with pytest.raises(ValueError, match="typo"):
        suite.select_checks(tags=["typo"])


def test_warnings_do_not_raise(spark):
    games = create_df(
        spark, "loaded_games", [game(1, event="Rapid"), game(2, event="Rapid")]
    )
    report = run_checks(
        spark, suite.select_checks(["staged_games"]), lambda name: games
    )
    assert report.status == "warn"
    assert sum(outcome.failures for outcome in report.outcomes) == 1
    report.raise_on_errors()


def test_failure_count_matches_violations_for_each_rule_type(spark):
    tables = generate_edge_case_tables()
    models = {
        name: create_df(spark, name, tables[name])
        for name in ("loaded_games", "loaded_moves")
    }
    rules_under_test = [
        rules.NotNull("move"),
        rules.AcceptedValues("player", (1,)),
        rules.unique("move_id"),
        rules.CountLimit(10),
        rules.CountLimit(2, ("game_id", "player"), "capture"),
        rules.CheckmateIsLast(),
        rules.Relationship("game_id", "loaded_games", "game_id"),
    ]
    checks = [
        Check("loaded_moves", str(rule), rule, where="move_num < 30")
        for rule in rules_under_test
    ]
    for outcome in run_checks(spark, checks, models.get).outcomes:
        assert (
            outcome.failures == outcome.check.violations(models).count() > 0
        ), outcome.check.name


def test_count_equal_to_limit_passes(spark):
    games = create_df(spark, "loaded_games", [game(1), game(2)])
    assert [
        rules.CountLimit(limit).violations(games, {}).count() for limit in (1, 2)
    ] == [1, 0]
    assert rules.EqualRowCount("other").violations(games, {"other": games}).isEmpty()


def test_failures_include_game_and_move_ids(spark, tmp_path):
    moves = [
        move(1, 1, 1, "e4#"),
        move(2, 1, 2, player=7),
        move(3, 1, 3, "Qh5#"),
        move(4, 9, 1),
        move(4, 9, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        loaded_games=[game(1, event="Rapid"), game(2, opening=None)],
        loaded_moves=moves,
    )
    assert tuples(queries.quality_failures(spark, data_dir)) == [
        ("staged_games", "accepted_values:event", "warn", 1, None, "Rapid", 1),
        ("staged_games", "not_null:opening", "error", 2, None, None, 1),
        ("staged_moves", "accepted_values:player", "error", 1, 2, "7", 1),
        ("staged_moves", "checkmate_is_last", "error", 1, None, None, 1),
        ("staged_moves", "one_checkmate", "error", 1, None, None, 2),
        ("staged_moves", "relationships:game_id", "error", 9, 4, "9", 2),
        ("staged_moves", "unique:move_id", "error", 9, 4, "4", 2),
        ("winning_last_move", "equal_rowcount", "error", None, None, None, 1),
    ]


def test_row_limit_failure_includes_row_count(spark):
    games = create_df(spark, "loaded_games", [game(1), game(2)])
    checks = [
        Check("staged_games", f"at_most_{limit}", rules.CountLimit(limit))
        for limit in (1, 2)
    ]
    failures = list_failures(spark, checks, lambda _: games)
    assert tuples(failures) == [
        ("staged_games", "at_most_1", "error", None, None, None, 2)
    ]


def test_reconciliation_detects_lost_extra_and_changed_games(spark, tmp_path):
    source_games = [
        raw_game(0, "1. e4 e5 2. Nf3 1-0", game_id=game_id, utcdate="2021.02.01")
        for game_id in (1, 2, 3)
    ]
    moves = [
        *make_moves(1, ["e4", "e5", "Nf3"], 0),
        *make_moves(3, ["e4", "e5"], 10),
        move(20, 3, 2, "e6"),
        move(30, 4, 1),
    ]
    games = [game(1), game(3, result=None, event="Bullet")]
    data_dir = write_tables(
        tmp_path / "in",
        source_games=source_games,
        loaded_games=games,
        loaded_moves=moves,
    )
    assert tuples(queries.reconcile_load(spark, data_dir, str(tmp_path / "out"))) == [
        (2, "lost", 0, None, 3, 0, 0),
        (3, "changed", 1, "event,result", 1, 1, 1),
        (4, "extra", 0, None, 0, 0, 1),
    ]
    metrics = json.loads((tmp_path / "out" / "audit" / "reconcile.json").read_text())
    assert metrics == {"matching": 1, "lost": 1, "extra": 1, "changed": 1}
