import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plymill.session import settings_for_block
from plymill.sources import change_log
from plymill.sources.csv_export import read_export, write_export
from plymill.sources.csv_reader import number_in_source_order, scan_csv_folder
from plymill.sources.files import Folder
from plymill.sources.scratch import materialize, checkpoint_folder
from plymill.sources.stored_table import BucketLayout, BucketedTable
from plymill.sources.tables import read_table, create_local_df
from plymill.sources.uploads import restore_uploads
from plymill.sources.versions import commit
from tests.awkward_tables import HEADER, EDGE_CASE_TEXTS, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    stopped_at,
    tuples,
    write_tables,
)

ROW_SCHEMA = "id bigint, text string"


def test_csv_export_round_trip(spark, folder, tmp_path):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                '"',
                '""',
                "a\r\nb",
                "\r",
                "\t",
                "\\N",
                "#",
                "\x00",
                "\ufeff",
            ]
        )
    )
    write_export(
        create_local_df(spark, rows, ROW_SCHEMA).select("text", "id"),
        folder / "export",
        "id",
    )
    assert (
        tuples(read_export(folder / "export", StructType.fromDDL(ROW_SCHEMA))) == rows
    )
    for path in (tmp_path / "export").glob("*.csv"):
        with path.open(newline="") as file:
            assert next(csv.reader(file)) == ["id", "text"]


def test_read_export_rejects_header_mismatch(spark, folder):
    write_export(
        create_local_df(spark, [(1, "a")], ROW_SCHEMA), folder / "export", "id"
    )
    with pytest.raises(Exception, match="header"):
        read_export(
            folder / "export", StructType.fromDDL("id bigint, name string")
        ).collect()


def test_write_export_does_not_overwrite_unrelated_files(spark, folder, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_export(
            create_local_df(spark, [(1, "a")], ROW_SCHEMA), folder / "theirs", "id"
        )
    assert (tmp_path / "theirs" / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("split_bytes", [700, 10**8])
def test_line_numbers_are_independent_of_file_splits(
    spark, folder, tmp_path, split_bytes
):
    for name, line_ending in (("b 2%.csv", "\r\n"), ("a.csv", "\n")):
        lines = [
            HEADER,
            *(
                f"{name},,,,,{line_no}" if line_no % 50 else "broken"
                for line_no in range(1, 201)
            ),
        ]
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
    (tmp_path / "empty.csv").touch()
    with settings_for_block(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        scan = scan_csv_folder(folder)
    expected = [
        (name, line_no)
        for name in ("a.csv", "b 2%.csv")
        for line_no in range(1, 201)
        if line_no % 50
    ]
    numbered_df = number_in_source_order(scan.records, chunk_rows=150).select(
        "src_row", "chunk_no", "event", "line_no", "an"
    )
    assert tuples(numbered_df) == [
        (i, i // 150, name, line_no, str(line_no))
        for i, (name, line_no) in enumerate(expected)
    ]
    rejects_df = scan.rejects.select("line_no", "reason").distinct()
    assert tuples(rejects_df) == [
        (line_no, "field_count") for line_no in (50, 100, 150, 200)
    ]


def test_large_uploads_are_restored_as_multiple_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    uploads = restore_uploads(
        read_table(spark, data_dir, "csv_lines"), min_lines_per_file=3
    )
    scan = uploads.scan()
    assert len(uploads.folder.names()) > 15
    assert_same_rows(
        uploads.trace(scan.records), run_reference_query(data_dir, "csv_scan")
    )
    assert_same_rows(
        uploads.trace(scan.rejects), run_reference_query(data_dir, "csv_rejects")
    )


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_uri = Path(checkpoint_folder(spark).path.removeprefix("file:")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(5)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def table(spark, folder):
    """Create a table with IDs 0 to 11 in three buckets of four rows."""
    bucketed_table = BucketedTable(
        folder / "table", StructType.fromDDL(ROW_SCHEMA), "id"
    )
    commit(
        bucketed_table.draft(
            create_local_df(spark, [(i, "old") for i in range(12)], ROW_SCHEMA),
            layout=BucketLayout(4, 16),
        )
    )
    return bucketed_table


def merge(spark, table, change_id, ids, new_rows):
    table.merge(
        change_id,
        create_local_df(spark, [(row_id,) for row_id in ids], "id bigint"),
        create_local_df(spark, new_rows, ROW_SCHEMA),
    )


def test_merge_rewrites_only_affected_buckets(spark, table):
    unaffected_files = {
        file for file in table.read().inputFiles() if "bucket=2" in file
    }
    merge(spark, table, "one", [0, 1, 2, 3, 5, 40], [(5, "new"), (40, "new")])
    merge(spark, table, "one", [6], [])
    assert tuples(table.read()) == [
        (4, "old"),
        (5, "new"),
        *((i, "old") for i in range(6, 12)),
        (40, "new"),
    ]
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


@pytest.mark.parametrize("marks_made", [0, 1, 2])
def test_interrupted_merge_recovers_on_retry(spark, table, marks_made):
    with stopped_at(Folder, "mark", call=marks_made + 1):
        merge(spark, table, "one", range(5), [(4, "one")])
    merge(spark, table, "one", range(5), [(4, "one")])
    merge(spark, table, "two", range(5, 12), [(5, "two")])
    assert tuples(table.read()) == [(4, "one"), (5, "two")]


def test_rows_appended_after_interrupted_merge_are_preserved(spark, table):
    with stopped_at(BucketedTable, "_apply"):
        merge(spark, table, "one", [0, 1], [])
    table.append_missing(create_local_df(spark, [(0, "back")], ROW_SCHEMA), ["id"])
    merge(spark, table, "one", [0, 1], [])
    assert tuples(table.read().filter("id < 3")) == [(0, "back"), (2, "old")]


def test_uncommitted_replace_is_not_visible_to_readers(spark, table):
    with stopped_at(Folder, "mark"):
        table.replace(create_local_df(spark, [(1, "half")], ROW_SCHEMA))
    assert table.read().count() == 12
    table.replace(create_local_df(spark, [(2, "whole")], ROW_SCHEMA))
    assert tuples(table.read()) == [(2, "whole")]


def test_append_adds_only_missing_rows(spark, table):
    for _ in range(2):
        table.append_missing(
            create_local_df(spark, [(11, "again"), (12, "new")], ROW_SCHEMA), ["id"]
        )
    assert tuples(table.read().filter("id > 10")) == [(11, "old"), (12, "new")]


def test_bucket_count_scales_with_table_size():
    small = BucketLayout.for_size(400_000, 8_000)
    large = BucketLayout.for_size(10**11, 2 * 10**9)
    assert (8_000 // small.ids_per_block, 2 * 10**9 // large.ids_per_block) == (
        23,
        25_000,
    )
    assert large.buckets > 25_000


def test_change_log_returns_latest_rows_across_compactions_and_replays(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(change_log, "BATCHES_PER_COMPACTION", 2)
    log = change_log.ChangeLog(folder / "log", StructType.fromDDL(ROW_SCHEMA), "id")
    batches = [
        [(1, "a"), (2, "a")],
        [(2, None), (3, "b")],
        [(1, None), (2, "c")],
        [(3, "d")],
    ]
    for batch_no in (0, 1, 2, 2, 3):
        log.record(
            batch_no,
            create_local_df(spark, batches[batch_no], ROW_SCHEMA),
            deleted=F.isnull(log.schema.names[1]),
        )
    assert tuples(log.read()) == [(2, "c"), (3, "d")]
    assert tuples(log.read(before=3, ids=spark.range(3, 5))) == [(3, "b")]
    assert (folder / "log" / "snapshot").names() == ["v00000001"]


def test_publish_view_does_not_drop_managed_table_with_same_name(spark, warehouse):
    warehouse.create_layer("staging")
    spark.range(3).write.saveAsTable(warehouse.qualified("staging", "mine"))
    with pytest.raises(ValueError, match="managed"):
        warehouse.publish_view("staging", "mine", "SELECT 1 AS id")
    assert warehouse.read("staging", "mine").count() == 3
