"""Tests for data skew: when one key holds half the rows, no rows are lost and partitions stay balanced."""

import pytest
from pyspark.sql import functions as F

from plymill.analytics.duplicates import duplicate_games
from plymill.models.definitions import evaluate
from plymill.models.plies import plies_by_game
from plymill.operators import sizing
from plymill.operators.joins import join_lookup
from plymill.plans import exports
from plymill.plans.exports import sort_moves
from plymill.schemas import GAMES, MOVES
from plymill.session import settings_for_block
from tests.support import (
    create_df,
    game,
    move,
    make_moves,
    count_rows_per_partition,
    tuples,
)

ROW_COUNT = 1_600_000
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(autouse=True)
def as_at_scale(spark):
    with settings_for_block(spark, LARGE_SCALE_CONF):
        yield


def table(spark, schema, **expressions):
    """Build a DataFrame from SQL expressions over ``id`` and ``hot`` (true for even IDs). Unspecified columns are null."""
    df = spark.range(0, ROW_COUNT, 1, 32).withColumn("hot", F.col("id") % 2 == 0)
    return df.select(
        [
            F.expr(expressions.get(c.name, "NULL")).cast(c.dataType).alias(c.name)
            for c in schema
        ]
    )


@pytest.fixture(params=["one game sent again and again", "one row repeated"])
def moves(spark, request):
    hot_id, hot_ply = (
        ("id", "id DIV 2 % 50 + 1") if "game" in request.param else ("0", "1")
    )
    return table(
        spark,
        MOVES,
        move_id=f"IF(hot, {hot_id}, id)",
        game_id="IF(hot, -1, id DIV 100)",
        move_num=f"IF(hot, {hot_ply}, id DIV 2 % 50 + 1)",
    )


def assert_balanced_partitions(df, expected_count, largest_share=0.2):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < largest_share * expected_count


def test_join_lookup_handles_skew(moves):
    assert_balanced_partitions(
        join_lookup(moves, moves.groupBy("game_id").count(), ["game_id"]), ROW_COUNT
    )


def test_next_move_handles_skew(moves):
    game_count = ROW_COUNT // 100 + 1
    assert_balanced_partitions(
        evaluate("next_move", lambda _: moves).filter("next_move_num IS NOT NULL"),
        ROW_COUNT - game_count,
    )


def test_plies_by_game_handles_skew(moves):
    hot_ply_count = moves.filter("game_id = -1").select("move_num").distinct().count()
    assert_balanced_partitions(plies_by_game(moves), ROW_COUNT // 2 + hot_ply_count)


def test_skewed_game_is_deduplicated_before_any_sort(moves, capsys):
    plies_by_game(moves).explain()
    plan_above_semi_join = capsys.readouterr().out.partition("LeftSemi")[0]
    assert plan_above_semi_join.rfind("HashAggregate") > plan_above_semi_join.rfind(
        "Sort ["
    )


def test_deduplication_keeps_first_row_per_ply(spark, tiny_limits):
    rows = [
        (7, 1, "e4"),
        (5, 1, "d4"),
        (6, 1, "e4"),
        (9, 1, "d4"),
        (2, 2, "e5"),
        (None, 2, None),
        (8, 2, None),
    ]
    input_df = spark.createDataFrame(
        rows * 2, "move_id bigint, move_num smallint, move string"
    )
    plies = plies_by_game(input_df.withColumn("game_id", F.lit(1)))
    assert tuples(plies.select(*input_df.columns)) == [(None, 2, None), (5, 1, "d4")]


def test_partition_count_scales_with_ply_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 40_000)
    plies = plies_by_game(
        table(spark, MOVES, move_id="id", game_id="id DIV 50", move_num="id % 50 + 1")
    )
    partition_sizes = count_rows_per_partition(plies)
    assert sum(partition_sizes) == ROW_COUNT and max(partition_sizes) < 50_000


def test_large_extract_is_written_by_multiple_tasks(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    games = create_df(spark, "loaded_games", map(game, range(4_000)))
    moves = create_df(spark, "loaded_moves", [move(i, i, 1) for i in range(4_000)])
    with settings_for_block(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
    ):
        exports.export_dashboard_extracts(
            games, moves, folder / "extracts", row_limit=2_000
        )
    rows_per_file = [
        len(file.read_text().splitlines()) - 1
        for file in tmp_path.glob("extracts/*/*.csv")
    ]
    assert sum(rows_per_file) == 4_000 and max(rows_per_file) < 700


def test_extract_sizing_aggregates_moves_before_join(
    spark, folder, monkeypatch, capsys
):
    pack_in_order = exports.pack_in_order

    def explain_and_pack(sizes_df, *args):
        sizes_df.explain()
        return pack_in_order(sizes_df, *args)

    monkeypatch.setattr(exports, "pack_in_order", explain_and_pack)
    games = create_df(spark, "loaded_games", [game(1)])
    moves = create_df(spark, "loaded_moves", make_moves(1, ["e4", "e5"], 0))
    with settings_for_block(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        exports.export_dashboard_extracts(games, moves, folder / "extracts")
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("bit_or")


def test_sort_moves_handles_skew(moves):
    assert_balanced_partitions(sort_moves(moves), ROW_COUNT, largest_share=0.35)


def test_winning_last_move_handles_skew(spark):
    tables = {
        "loaded_games": table(
            spark, GAMES, game_id="IF(hot, 0, id DIV 10000)", result="'1-0'"
        ),
        "loaded_moves": table(
            spark, MOVES, move_id="id", game_id="id DIV 10000", move_num="1"
        ),
    }
    assert_balanced_partitions(evaluate("winning_last_move", tables.get), ROW_COUNT)


def test_duplicate_games_handles_skew(spark):
    raw_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id AS src_row", "IF(id % 2 = 0, 'e4', string(id)) AS an"
    )
    assert_balanced_partitions(duplicate_games(raw_df), 99_999, largest_share=0.35)
