import json
from pathlib import Path

import pytest

from plymill.catalogue import all_queries
from plymill.cli import main
from plymill.sources.tables import read_moves, read_raw_games
from tests import worked_games
from tests.support import fix, tuples, write_tables


def test_warehouse_commands_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "games.csv").write_text(
        worked_games.csv_text(worked_games.VALID_GAMES)
    )
    (tmp_path / "seed.csv").write_text("piece_id,piece_cost\n1,0\n2,9\n")
    data_dir = write_tables(
        tmp_path / "in",
        raw_games=worked_games.VALID_GAMES[:1],
        game_fixes=[fix(1, 0, withdrawn=True)],
    )
    data_args = ["--data", data_dir]
    output_args = ["--output", str(tmp_path / "ware house"), "--prefix", "cli_"]

    assert (
        main(
            [
                "load",
                "--input",
                str(tmp_path / "csv"),
                "--max-length",
                "100",
                *output_args,
            ]
        )
        == 0
    )
    assert main(["append", *data_args, *output_args]) == 0
    assert main(["merge-fixes", *data_args, *output_args]) == 0
    assert main(["repair", *output_args]) == 0
    assert main(["superseded", *output_args]) == 0
    assert [
        line.split("/marts/")[1] for line in capsys.readouterr().out.splitlines()
    ] == ["loaded_moves/v00000001"]
    assert main(["models", *output_args]) == 0
    assert dict(spark.table("cli_seeds.piece_costs").collect()) == {
        1: 0,
        2: 900,
        3: 500,
        4: 300,
        5: 300,
        6: 100,
    }
    assert main(["models", "--seed", str(tmp_path / "seed.csv"), *output_args]) == 0
    assert main(["models", *output_args]) == 0

    assert sorted(
        row.game_id for row in spark.table("cli_staging.staged_games").collect()
    ) == [1, 2, 3, 4, 5]
    assert spark.table("cli_seeds.piece_costs").count() == 2
    assert (
        main(
            ["test", "--model", "staged_games", "--model", "staged_moves", *output_args]
        )
        == 0
    )
    assert main(["test", "--tag", "size", "--failures", *output_args]) == 1
    assert "error winning_last_move equal_rowcount: 2" in capsys.readouterr().out
    assert [
        row.check_name for row in spark.table("cli_audit.quality_failures").collect()
    ] == ["equal_rowcount"]


def test_csv_files_are_imported_refreshed_and_published(spark, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "games.csv").write_text(
        worked_games.csv_text(worked_games.VALID_GAMES) + "cut,off\n"
    )
    archive_dir = str(tmp_path / "archive")
    output_args = ["--output", str(tmp_path / "out"), "--prefix", "imported_"]
    for _ in range(2):
        assert (
            main(["import", "--input", str(tmp_path / "csv"), "--output", archive_dir])
            == 0
        )
    imported_df = read_raw_games(spark, archive_dir).select("src_row", "white", "an")
    assert tuples(imported_df) == [
        (i, None, an) for i, an in enumerate(worked_games.MOVETEXTS)
    ]
    assert json.loads(Path(archive_dir, "audit", "import.json").read_text()) == {
        "records_imported": 6,
        "lines_rejected": 1,
    }

    assert main(["refresh", "--data", archive_dir, *output_args]) == 1
    assert main(["publish", *output_args]) == 0
    assert read_moves(spark, capsys.readouterr().out.splitlines()[-1]).count() == sum(
        worked_games.PLY_COUNTS
    )


def test_missing_warehouse_logs_a_clear_error(spark, tmp_path, caplog):
    assert main(["test", "--output", str(tmp_path)]) == 2
    assert "No table has been loaded" in caplog.text


def test_query_validates_and_applies_options(spark, sample_dir, tmp_path):
    command = [
        "query",
        "first_n_rows",
        "--data",
        sample_dir,
        "--save",
        str(tmp_path / "first"),
    ]
    with pytest.raises(SystemExit, match="no option typo"):
        main([*command, "--set", "typo=3"])
    assert main([*command, "--set", "rows=3"]) == 0
    assert spark.read.parquet(str(tmp_path / "first")).count() == 3


def test_read_only_query_rejects_output_directory(sample_dir, tmp_path):
    with pytest.raises(SystemExit, match="use --save"):
        main(["query", "piece_usage", "--data", sample_dir, "--output", str(tmp_path)])


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    assert all(len(line.split()) > 4 for line in capsys.readouterr().out.splitlines())


def test_every_query_is_in_the_readme():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []
