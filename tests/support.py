"""Test helpers for building input tables, comparing results with DuckDB queries, and injecting job failures."""

import math
import re
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from plymill import crosscheck
from plymill.operators import components, joins, numbering, similar_sequences, sizing
from plymill.schemas import TABLES

SHORT_MATE = (
    "1. e4 e5 2. Nf3 d6 3. Bc4 Bg4 4. Nc3 g6 5. Nxe5 Bxd1 6. Bxf7+ Ke7 7. Nd5# 1-0"
)


def raw_game(src_row, an=SHORT_MATE, **changes):
    defaults = {
        "event": " Blitz ",
        "white": "ann",
        "black": "bo",
        "result": "1-0",
        "utcdate": "2021.03.01",
    }
    extras = {
        "utctime": "12:00:00",
        "white_elo": 1500,
        "black_elo": 1500,
        "opening": "Open",
        "termination": "Normal",
    }
    return {"src_row": src_row, "an": an, **defaults, **extras, **changes}


def game(game_id, **changes):
    defaults = {
        "event": "Blitz",
        "result": "1-0",
        "utcdate": date(2021, 2, 1),
        "opening": "Open",
    }
    return {
        "game_id": game_id,
        **defaults,
        "termination": "Normal",
        "tournament": False,
        **changes,
    }


def move(move_id, game_id, move_num, token="e4", **changes):
    """Build a moves table row, deriving the codes from a standard token unless overridden."""
    text = token or ""
    return {
        "move_id": move_id,
        "game_id": game_id,
        "move_num": move_num,
        "player": 2 - move_num % 2,
        "move": token,
        "castling": {"O-O": 1, "O-O-O": 2}.get(text.rstrip("+#"), 0),
        "piece_name": {"O": 1, "K": 1, "Q": 2, "R": 3, "B": 4, "N": 5}.get(text[:1], 6),
        "capture": "x" in text,
        "pawn_promotion": {"Q": 2, "R": 3, "B": 4, "N": 5}.get(
            text.partition("=")[2][:1], 0
        ),
        "position": {"+": 1, "#": 2}.get(text[-1:], 0),
        **changes,
    }


def make_moves(game_id, plies, first_id):
    return [move(first_id + i, game_id, i + 1, ply) for i, ply in enumerate(plies)]


def fix(fix_id, game_id, day=1, withdrawn=False, **changes):
    return {
        "fix_id": fix_id,
        "fixed_at": datetime(2021, 3, day),
        "withdrawn": withdrawn,
        **game(game_id, **changes),
    }


def movetext(plies, result="1-0"):
    return " ".join(
        [
            *(
                f"{i // 2 + 1}. {ply}" if i % 2 == 0 else ply
                for i, ply in enumerate(plies)
            ),
            result,
        ]
    )


def parse_plies(an):
    tokens = re.sub(r"\{[^}]*\}", " ", an or "").split(" ")
    return [token.rstrip("!?") for token in tokens if re.match("[A-Za-z]", token)]


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def create_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def write_tables(path: Path, **rows_by_table) -> str:
    """Write all input tables as Parquet. Unspecified tables are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def rows_by_file(folder):
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(folder).rglob("*.parquet")
    }


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def run_reference_query(data_dir, name, substitutions=()) -> pa.Table:
    """Run a DuckDB reference query on the input tables, optionally substituting constants in its SQL."""
    sql = crosscheck.render_statement(name)
    for old, new in substitutions:
        assert old in sql
        sql = sql.replace(old, new)
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(df, expected: pa.Table):
    """Assert that column names and rows match, ignoring row order and tolerating floating-point error."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def tuples(df):
    return _sorted_rows(df.toArrow())


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if type(value) is not float
        ],
    )


def _is_close(value, wanted):
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def shrink_limits(patch: pytest.MonkeyPatch) -> None:
    """Lower size thresholds so small inputs exercise the large-scale paths: salted joins, many ranges and tiles."""
    patch.setattr(components, "EDGES_PER_TASK", 3)
    patch.setattr(joins, "BROADCAST_ROWS", 0)
    patch.setattr(joins, "ROWS_PER_LANE", 3)
    patch.setattr(numbering, "MIN_ROWS_PER_RANGE", 2)
    patch.setattr(similar_sequences, "TILE_ROWS", 2)
    patch.setattr(sizing, "ROWS_PER_TASK", 300)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, method, call=1):
    """Inject a failure just before the given call of a method and assert that the block raises it."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args, **kwargs):
        calls.append(method)
        if len(calls) == call:
            raise Stopped("Stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="Stopped on purpose"):
            yield
