"""Tests for write jobs: stored output, idempotent reruns and recovery after an interruption."""

import csv
from datetime import date, datetime

import pytest
from plymill.plans import daily_table, exports, history, load, queries, release
from plymill.plans.append import append_batch, ledger_table
from plymill.plans.fixes import read_games_after_fixes, merge_fixes
from plymill.plans.load import LoadReport, load_csv_folder, start_from
from plymill.plans.refresh import refresh
from plymill.plans.repair import repair_moves
from plymill.sources.csv_export import write_export
from plymill.sources.files import Folder
from plymill.sources.stored_table import BucketedTable
from plymill.sources.tables import read_games, read_moves
from plymill.sources.warehouse import (
    AUDIT,
    GAMES_TABLE,
    MARTS,
    MOVES_TABLE,
    SEEDS,
    Warehouse,
)
from tests import worked_games
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    fix,
    create_df,
    game,
    move,
    make_moves,
    rows_by_file,
    run_reference_query,
    stopped_at,
    tuples,
    write_tables,
)

# Before committing, a load claims its two export folders and writes a layout marker for each draft.
EXPORT_MARKER_COUNT = 2


@pytest.fixture
def raw(spark):
    return create_df(spark, "raw_games", worked_games.RAW_GAMES)


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse with games 1 (duplicated), 2 and 3, and moves for games 1, 2 and 9 (orphaned)."""
    games = create_df(spark, "loaded_games", [game(1), game(1), game(2), game(3)])
    moves = create_df(
        spark,
        "loaded_moves",
        [move(5, 1, 1), move(6, 2, 1), move(6, 2, 1), move(99, 9, 1)],
    )
    start_from(warehouse, games, moves)
    return warehouse


def published_ids(warehouse):
    games = warehouse.read(MARTS, GAMES_TABLE)
    moves = warehouse.read(MARTS, MOVES_TABLE)
    return [row[0] for row in tuples(games)], [row[0] for row in tuples(moves)]


def test_csv_load_recovers_after_interruption(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(
        worked_games.csv_text(worked_games.VALID_GAMES[:2])
    )
    load_csv_folder(Folder(spark, str(input_dir)), warehouse)
    (input_dir / "2.csv").write_text(
        worked_games.csv_text(
            worked_games.REJECTED_GAMES + worked_games.VALID_GAMES[2:]
        )
        + "cut,off\n"
    )

    with stopped_at(BucketedTable, "draft", call=2):
        load_csv_folder(Folder(spark, str(input_dir)), warehouse)
    warehouse.publish_marts()
    assert published_ids(warehouse) == ([0, 1], list(range(23)))

    report = load_csv_folder(Folder(spark, str(input_dir)), warehouse)
    removed_counts = {
        "finished": 1,
        "min_length": 1,
        "unannotated": 1,
        "common_openings": 0,
        "max_length": 0,
    }
    assert report == LoadReport(
        9, removed_counts, 6, {GAMES_TABLE: 6, MOVES_TABLE: 92}, rejected_lines=1
    )
    assert published_ids(warehouse) == (list(range(6)), list(range(92)))
    quarantine_df = spark.read.parquet(f"{warehouse.root.path}/quarantine/csv_lines")
    assert tuples(quarantine_df.drop("file")) == [(8, "field_count", "cut,off")]


def test_refresh_writes_all_outputs_despite_failed_checks(spark, raw, warehouse):
    costs = create_df(spark, "piece_costs", worked_games.PIECE_COSTS)
    with stopped_at(Warehouse, "publish_view", call=3):
        refresh(raw, costs, warehouse)
    _, report = refresh(raw, costs, warehouse)
    assert report.status == "error"
    assert tuples(
        warehouse.read(AUDIT, "quality_report").groupBy("status").count()
    ) == [("error", 1), ("pass", 67)]
    assert warehouse.read(SEEDS, "piece_costs").dtypes == [
        ("piece_id", "bigint"),
        ("piece_cost", "int"),
    ]
    assert published_ids(warehouse) == (list(range(6)), list(range(92)))


@pytest.mark.parametrize("writes_done", [1, 2, 3])
def test_append_is_idempotent_after_interruption(raw, stocked, writes_done):
    with stopped_at(BucketedTable, "append_missing", call=writes_done + 1):
        append_batch(raw, stocked)
    appended = tuples(append_batch(raw, stocked))
    assert appended[:2] == [(10, 0, 100, 112), (11, 10, 113, 122)]
    assert tuples(append_batch(raw.repartition(3), stocked)) == appended
    assert published_ids(stocked) == (
        [1, 1, 2, 3, *range(10, 16)],
        [5, 6, 6, *range(99, 192)],
    )
    assert tuples(ledger_table(stocked).read().select("status")) == [
        ("loaded",),
        ("reserved",),
    ]


def test_ids_reserved_by_interrupted_append_are_not_reassigned(spark, raw, stocked):
    with stopped_at(BucketedTable, "append_missing", call=2):
        append_batch(raw, stocked)
    assert tuples(
        append_batch(
            create_df(spark, "raw_games", worked_games.VALID_GAMES[:1]), stocked
        )
    ) == [(16, 0, 192, 204)]
    append_batch(raw, stocked)
    assert published_ids(stocked) == (
        [1, 1, 2, 3, *range(10, 17)],
        [5, 6, 6, *range(99, 205)],
    )


@pytest.mark.parametrize("merges_done", [1, 2])
def test_merge_fixes_is_idempotent_after_interruption(spark, stocked, merges_done):
    batch = create_df(
        spark,
        "game_fixes",
        [fix(1, 2, 5, withdrawn=True), fix(2, 3, 5, opening="New"), fix(3, 9, 5)],
    )
    with stopped_at(BucketedTable, "merge", call=merges_done + 1):
        merge_fixes(batch, stocked)
    merge_fixes(batch, stocked)
    merge_fixes(batch, stocked)
    merge_fixes(
        create_df(spark, "game_fixes", [fix(4, 2, 4), fix(5, 3, 4, opening="Older")]),
        stocked,
    )
    merged_df = read_games_after_fixes(stocked).select(
        "game_id", "opening", "action", "move_rows"
    )
    assert tuples(merged_df) == [
        (1, "Open", "kept", 1),
        (3, "New", "updated", 0),
        (9, "Open", "inserted", 1),
    ]
    assert published_ids(stocked)[1] == [5, 99]


def test_withdrawing_one_game_rewrites_a_small_part_of_each_table(
    spark, large_sample_dir, warehouse
):
    games = read_games(spark, large_sample_dir)
    start_from(warehouse, games, read_moves(spark, large_sample_dir))
    table_paths = [table.folder.path for table in (warehouse.games, warehouse.moves)]
    counts_before = list(map(rows_by_file, table_paths))
    withdrawal = fix(1, games.selectExpr("max(game_id)").first()[0], withdrawn=True)
    merge_fixes(create_df(spark, "game_fixes", [withdrawal]), warehouse)
    for old_counts, new_counts in zip(
        counts_before, map(rows_by_file, table_paths), strict=True
    ):
        assert old_counts != new_counts
        assert (
            sum(count for file, count in new_counts.items() if file not in old_counts)
            < sum(old_counts.values()) / 10
        )


def test_repair_is_idempotent(spark, warehouse):
    rows = [
        move(1, 1, 1, "Nxf3", capture=None),
        move(2, 1, 1, "e4", player=2),
        move(3, 1, 3, None, piece_name=2),
    ]
    start_from(
        warehouse,
        create_df(spark, "loaded_games", []),
        create_df(spark, "loaded_moves", rows + rows[:1]),
    )
    warehouse.publish_marts()
    with stopped_at(Folder, "mark"):
        repair_moves(warehouse)
    assert published_ids(warehouse)[1] == [1, 1, 2, 3]

    first_run = repair_moves(warehouse)
    assert first_run.dropped_rows == 2
    assert tuples(first_run.corrections) == [
        (1, "capture", 1, None, 1),
        (3, "piece_name", 1, 2, 6),
    ]
    second_run = repair_moves(warehouse)
    assert (
        second_run.dropped_rows,
        tuples(second_run.corrections),
        published_ids(warehouse)[1],
    ) == (0, [], [1, 3])


def test_daily_partitions_support_overwrite_append_and_reload(spark, warehouse):
    first_day = date(2021, 2, 1)
    second_day = date(2021, 2, 2)
    export_folder = warehouse.export_folder("days")

    def export_games(*id_date_pairs):
        write_export(
            create_df(
                spark,
                "loaded_games",
                [game(game_id, utcdate=day) for game_id, day in id_date_pairs],
            ),
            export_folder,
            "game_id",
        )

    def read_game_ids():
        return [row[0] for row in tuples(daily_table.read_days(warehouse))]

    export_games((1, first_day), (2, second_day), (3, None))
    daily_table.load_days(warehouse, export_folder)
    daily_table.load_days(warehouse, export_folder, append=True)
    assert read_game_ids() == [1, 1, 2, 2, 3, 3]
    assert (
        "utcdate=2021-02-02"
        in (warehouse.root / MARTS / daily_table.DAILY_TABLE).names()
    )
    export_games((4, first_day), (5, second_day))
    daily_table.reload_day(warehouse, export_folder, second_day)
    assert read_game_ids() == [1, 1, 3, 3, 5]
    daily_table.load_days(warehouse, export_folder)
    assert read_game_ids() == [4, 5]


def test_daily_table_uses_location_of_latest_load(spark, tmp_path):
    for name, ids in (("first", [1]), ("second", [2, 3])):
        data_dir = write_tables(tmp_path / name, loaded_games=map(game, ids))
        assert [
            row[0]
            for row in tuples(queries.table_load(spark, data_dir, f"{data_dir}/out"))
        ] == ids


def test_sorted_export_is_ordered_across_files(spark, sample_dir, tmp_path):
    for _ in range(2):
        exported_df = queries.sorted_moves_export(spark, sample_dir, str(tmp_path))
    files = sorted((tmp_path / "exports" / "sorted_moves").glob("*.csv"))
    keys = []
    for path in files:
        with path.open(newline="") as file:
            keys += [
                (int(row["game_id"]), int(row["move_num"]), int(row["move_id"]))
                for row in csv.DictReader(file)
            ]
    assert len(files) > 1
    assert keys == sorted(keys)
    assert len(keys) == exported_df.count()


def test_extracts_respect_row_limit_and_are_overwritten(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **generate_edge_case_tables())
    output_dir = tmp_path / "out"
    for limit in (100, 1_000):
        extracts = queries.dashboard_extract(spark, data_dir, str(output_dir), limit)
        expected = run_reference_query(
            data_dir, "dashboard_extract", [("15000000", str(limit))]
        )
        assert_same_rows(extracts, expected)
        assert (
            len(list(output_dir.glob("exports/dashboard/extract_no=*")))
            == len(expected["extract_no"].unique())
            > 1
        )
    with pytest.raises(RuntimeError, match="over 500 rows"):
        exports.verify_extracts(extracts, 500)


def test_logs_each_game_exceeding_extract_row_limit(spark, tmp_path, caplog):
    moves = [
        *make_moves(1, ["e4"] * 3, 0),
        *make_moves(2, ["e4"], 10),
        *make_moves(3, ["e4"] * 4, 20),
    ]
    data_dir = write_tables(
        tmp_path, loaded_games=map(game, (1, 2, 3)), loaded_moves=moves
    )
    queries.dashboard_extract(spark, data_dir, row_limit=2)
    assert sorted(message.split(",")[0] for message in caplog.messages) == [
        "Game 1 alone has 3 plies",
        "Game 3 alone has 4 plies",
    ]


def test_release_includes_only_complete_games_that_pass_checks(spark, warehouse):
    games = create_df(
        spark,
        "loaded_games",
        [game(1, event="Rapid"), game(1, event="Rapid"), game(2), game(3, event=None)],
    )
    rows = [
        move(1, 1, 1),
        move(2, 1, 1, player=9),
        move(3, 2, 1),
        move(4, 2, 3),
        move(5, 3, 1),
        move(6, 4, 1),
    ]
    moves = create_df(spark, "loaded_moves", rows)
    first_release = release.publish_tested(games, moves, warehouse)
    assert tuples(first_release.verdicts()) == [
        (1, True, None, 1),
        (2, False, "ply_sequence", 2),
        (3, False, "staged_games.not_null:event", 1),
        (4, False, "staged_moves.relationships:game_id", 1),
    ]
    published_tables = read_games(spark, first_release.folder.path), read_moves(
        spark, first_release.folder.path
    )
    with stopped_at(release, "commit"):
        release.publish_tested(*published_tables, warehouse)
    assert release.current_release(warehouse) == first_release
    assert tuples(release.publish_tested(*published_tables, warehouse).verdicts()) == [
        (1, True, None, 1)
    ]


def test_late_arriving_fix_splits_validity_period(spark, warehouse):
    history.init_history(
        warehouse, create_df(spark, "loaded_games", [game(1), game(1), game(2)])
    )
    history.record_fixes(
        warehouse,
        create_df(spark, "game_fixes", [fix(1, 1, 5), fix(2, 2, 3, withdrawn=True)]),
    )
    late_fixes = create_df(
        spark,
        "game_fixes",
        [fix(3, 1, 2, opening="Lost"), fix(4, 1, 2, opening="New"), fix(5, 2, 9)],
    )
    with stopped_at(BucketedTable, "merge"):
        history.record_fixes(warehouse, late_fixes)
    history_df = history.record_fixes(warehouse, late_fixes)
    validity_df = history_df.selectExpr(
        "game_id", "version", "opening", "day(valid_from)", "day(valid_to)"
    )
    assert tuples(validity_df) == [
        (1, 1, "Open", None, 2),
        (1, 2, "New", 2, 5),
        (1, 3, "Open", 5, None),
        (2, 1, "Open", None, 3),
        (2, 2, "Open", 9, None),
    ]
    assert tuples(
        history.games_as_of(history_df, datetime(2021, 3, 3)).select(
            "game_id", "opening"
        )
    ) == [(1, "New")]
