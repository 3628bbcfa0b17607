"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from plymill.catalogue import all_queries
from plymill.models.definitions import evaluate
from plymill.quality.report import run_checks
from plymill.quality.suite import SUITE
from plymill.session import settings_for_block
from plymill.sources.tables import read_games, read_moves

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that captures a query's physical plan, disabling auto-broadcast to simulate large tables."""

    def explain(name):
        with settings_for_block(spark, LARGE_SCALE_CONF):
            all_queries()[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "filter_common_openings",
        "staged_moves",
        "moves_with_piece_cost",
        "check_not_null",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "assign_move_id",
        "first_n_rows",
        "next_move",
        "duplicate_games",
        "opening_trends",
    ],
)
def test_order_dependent_queries_stay_parallel_and_in_the_jvm(plan_of, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Arrow", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    ["game_summary", "checkmate_patterns", "top_move_sequences", "lookup_move_at_ply"],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_views_allow_predicate_pushdown_and_column_pruning(plan_of):
    scan = next(
        line
        for line in plan_of("win_with_fewer_captures").splitlines()
        if "loaded_moves" in line
    )
    assert "EqualTo(capture,true)" in scan
    assert (
        "ReadSchema: struct<game_id:bigint,move_num:smallint,player:tinyint,capture:boolean>"
        in scan
    )


def test_filters_are_pushed_down_when_games_exceed_broadcast_limit(
    plan_of, tiny_limits
):
    scans = [
        line
        for line in plan_of("filter_decisive_captures").splitlines()
        if "loaded_moves" in line
    ]
    assert scans and all("EqualTo(capture,true)" in scan for scan in scans)


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [("next_move", 3), ("mirror_castling", 3), ("quality_report", 8)],
)
def test_moves_scan_count_is_bounded(spark, sample_dir, name, most_scans):
    moves = read_moves(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tables = {
        "loaded_games": read_games(spark, sample_dir),
        "loaded_moves": moves.mapInArrow(count_rows, moves.schema),
    }
    with settings_for_block(spark, LARGE_SCALE_CONF):
        if name == "quality_report":
            run_checks(spark, SUITE, lambda model: evaluate(model, tables.get))
        else:
            evaluate(name, tables.get).toArrow()
    assert 1 <= rows_read.value / moves.count() <= most_scans


@pytest.mark.parametrize(
    ("name", "unfiltered_scans"), [("winning_last_move", 0), ("mirror_castling", 1)]
)
def test_game_id_filter_is_pushed_down_through_views(
    spark, sample_dir, capsys, name, unfiltered_scans
):
    with settings_for_block(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        all_queries()[name](spark, sample_dir).filter("game_id = 5").explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert len(scans) == 2 + unfiltered_scans
    assert sum("EqualTo(game_id,5)" in scan for scan in scans) == 2
