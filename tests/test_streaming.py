"""Test that streaming results match batch results regardless of arrival order or failure point."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from plymill.ingest.rules import LoadRules
from plymill.schemas import TABLES
from plymill.sources import change_log
from plymill.sources.batch_table import BatchTable
from plymill.sources.change_log import ChangeLog
from plymill.sources.stored_table import BucketedTable
from plymill.streaming import moves as move_jobs
from plymill.streaming import queries
from plymill.streaming.job import read_parquet_stream
from tests.support import (
    arrow_table,
    assert_same_rows,
    fix,
    game,
    move,
    raw_game,
    read_rows,
    rows_by_file,
    run_reference_query,
    stopped_at,
    tuples,
)

STREAMED_TABLES = {
    "stream_etl_moves": ["raw_games"],
    "stream_common_openings": ["raw_games"],
    "stream_dedup_games": ["raw_games"],
    "stream_hourly_results": ["raw_games"],
    "stream_piece_usage": ["loaded_moves"],
    "stream_limit_alerts": ["loaded_moves"],
    "stream_mirror_castling": ["loaded_moves"],
    "stream_winning_last_move": ["loaded_games", "loaded_moves"],
    "stream_fixed_opening_results": ["game_fixes"],
}


class StreamHarness:
    """Append files to input table folders and run a streaming query over the available data."""

    def __init__(self, spark, path, query, **options):
        self.spark = spark
        self.data = path / "in"
        self.output = path / "out"
        self.query, self.options = query, options
        for table in TABLES:
            (self.data / f"{table}.parquet").mkdir(parents=True)
            self.deliver(table, [])

    def deliver(self, table, rows, days_old=0):
        folder = self.data / f"{table}.parquet"
        file = folder / f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(table, rows), file)
        os.utime(file, (time.time() - days_old * 86_400,) * 2)
        return self

    def catch_up(self):
        return self.query(self.spark, str(self.data), str(self.output), **self.options)

    def after(self, table, *rows):
        return tuples(self.deliver(table, rows).catch_up())

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        last_commit = max(
            self.output.glob("*/checkpoint/commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def replay_in_shuffled_batches(spark, sample_dir, path, name):
    tables = {
        table: read_rows(sample_dir, table)
        for table in {"loaded_games", *STREAMED_TABLES[name]}
    }
    options = (
        {"min_games": LoadRules().min_opening_games(len(tables["raw_games"]))}
        if "common" in name
        else {}
    )
    harness = StreamHarness(spark, path / name, getattr(queries, name), **options)
    for table, rows in tables.items():
        random.Random(1).shuffle(rows)
        if table not in STREAMED_TABLES[name]:
            harness.deliver(table, rows)
    for batch_no in range(3):
        for table in STREAMED_TABLES[name]:
            harness.deliver(table, tables[table][batch_no::3], days_old=21 * batch_no)
        result_df = harness.catch_up()
        if batch_no == 1:
            harness.forget_last_commit()
    assert_same_rows(result_df, run_reference_query(sample_dir, name))


def test_streaming_matches_batch_with_shuffled_backdated_and_replayed_input(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "BATCHES_PER_COMPACTION", 1)
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                partial(replay_in_shuffled_batches, spark, sample_dir, tmp_path),
                STREAMED_TABLES,
            )
        )


def test_games_are_buffered_until_opening_reaches_min_games(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, queries.stream_common_openings, min_games=2
    )
    assert [
        row[0]
        for row in harness.after("raw_games", raw_game(1), raw_game(2, opening=None))
    ] == [2]
    with stopped_at(BatchTable, "write"):
        harness.after("raw_games", raw_game(3, "e" * 600), raw_game(4, opening="Rare"))
    assert [row[0] for row in harness.after("raw_games", raw_game(5))] == [1, 2, 5]


def test_common_openings_rejects_threshold_change_on_restart(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, queries.stream_common_openings)
    with pytest.raises(ValueError, match="needs min_games"):
        harness.catch_up()
    harness.options["min_games"] = 2
    assert harness.after("raw_games", raw_game(1)) == []
    harness.options["min_games"] = 1
    with pytest.raises(ValueError, match="started with min_games=2"):
        harness.catch_up()


def test_alert_is_emitted_once_when_limit_is_first_exceeded(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, queries.stream_limit_alerts)
    assert (
        harness.after(
            "loaded_moves",
            move(1, 7, 9, "Qh7#"),
            move(2, 7, 9, "Qh7#"),
            move(3, 7, 4, "Kd2#"),
        )
        == []
    )
    assert harness.after("loaded_moves", move(4, 7, 5, "Qh7#")) == [
        (7, "checkmates", 1)
    ]
    assert harness.after("loaded_moves", move(5, 7, 3, "Qh7#")) == [
        (7, "checkmates", 1)
    ]


def test_late_ply_retracts_or_updates_winning_move(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, queries.stream_winning_last_move)
    assert harness.after("loaded_moves", move(1, 7, 1, "e4")) == []
    assert harness.after("loaded_games", game(7)) == [(7, 1, "e4", 6)]
    assert harness.after("loaded_moves", move(2, 7, 2, "e5")) == []
    assert harness.after(
        "loaded_moves", move(4, 7, 3, "Qh5"), move(3, 7, 3, "Ke2+")
    ) == [(7, 3, "Ke2", 1)]


@pytest.mark.parametrize(
    ("owner", "method"),
    [(BucketedTable, "merge"), (BucketedTable, "_apply"), (ChangeLog, "record")],
)
def test_interrupted_fix_batch_updates_totals_exactly_once(
    spark, tmp_path, owner, method
):
    harness = StreamHarness(spark, tmp_path, queries.stream_fixed_opening_results)
    harness.deliver(
        "loaded_games",
        [game(1, opening="A"), game(2, opening=None), game(3, opening=None)],
    )
    with stopped_at(owner, method):
        harness.after(
            "game_fixes",
            fix(1, 1, 5, withdrawn=True),
            fix(2, 2, 5, opening="B", result="0-1"),
        )
    assert harness.after("game_fixes", fix(3, 1, 4, opening="A")) == [
        (None, 1, 1, 0, 0),
        ("B", 1, 0, 0, 1),
    ]


def test_piece_usage_deduplicates_move_ids_across_restart(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, queries.stream_piece_usage).deliver(
        "loaded_games", [game(1)]
    )
    harness.after("loaded_moves", move(-1, 1, 1, "exd5"))
    with stopped_at(ChangeLog, "record"):
        harness.after(
            "loaded_moves", move(-1, 1, 1, "exd5"), move(-2, 1, 1), move(63, 2, 1)
        )
    assert harness.after("loaded_moves", move(-2, 1, 1)) == [
        (None, 6, 1, 1, 0),
        ("Blitz", 6, 1, 2, 1),
    ]


def test_sparse_fix_batch_writes_only_affected_games(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, queries.stream_fixed_opening_results)
    harness.deliver("loaded_games", [game(i) for i in range(5_000)]).catch_up()
    games_dir = harness.output / "fixed_opening_results" / "games"
    initial_files = rows_by_file(games_dir)
    assert harness.after(
        "game_fixes", *(fix(i, 100 * i, result="0-1") for i in range(50))
    ) == [("Open", 5_000, 4_950, 0, 50)]
    assert (
        sum(
            row_count
            for file, row_count in rows_by_file(games_dir).items()
            if file not in initial_files
        )
        == 50
    )


def test_running_job_picks_up_new_files(spark, tmp_path, folder):
    harness = StreamHarness(spark, tmp_path, None).deliver(
        "loaded_moves", [move(2, 1, 10, "O-O-O")]
    )
    moves_stream = read_parquet_stream(
        folder / "in" / "loaded_moves.parquet",
        TABLES["loaded_moves"],
        files_per_batch=1,
    )
    job = move_jobs.mirror_castling(moves_stream, folder / "out")
    streaming_query = job.start("100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        assert job.result().isEmpty()
        pq.write_table(
            arrow_table("loaded_moves", [move(1, 1, 9, "O-O")]),
            tmp_path / "late.parquet",
        )
        (tmp_path / "late.parquet").rename(
            harness.data / "loaded_moves.parquet" / "late.parquet"
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert tuples(job.result()) == [(1, 9, 1, 2)]
