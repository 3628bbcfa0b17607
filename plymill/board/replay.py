"""Replay games inside Spark tasks, advancing batches of a few thousand games one ply at a time.

This is the only step that is too slow with built-in expressions. It requires no shuffle, and everything
before and after it (tokenization, formatting, valuation, aggregation) uses native Spark operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import plymill
from plymill.board.bitboards import (
    OWN,
    occupied,
    apply_moves,
    parse_moves,
    starting_boards,
)
from plymill.board.positions import BIT_PLANE_COLUMNS
from plymill.schemas import PIECES

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(plymill)

# A trace has one row per ply, so games are replayed in batches of about this many plies.
PLIES_AT_ONCE = 250_000

_TRACE_SCHEMA = "ply int, piece_name tinyint, captured_piece tinyint, " + ", ".join(
    f"{p} bigint" for p in BIT_PLANE_COLUMNS
)
_VISIT_SCHEMA = (
    ", ".join(f"{p} bigint" for p in BIT_PLANE_COLUMNS) + ", ply int, games bigint"
)


class PlyBatch(NamedTuple):
    """The flattened plies of a batch of games. Game i spans ``starts[i]`` to ``ends[i]`` (exclusive)."""

    moves: np.ndarray
    tokens: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class ReplayStep(NamedTuple):
    """The result of replaying one ply: the games in which it was legal and their updated boards."""

    games: np.ndarray
    boards: np.ndarray
    piece: np.ndarray
    captured: np.ndarray


def final_positions(games: DataFrame) -> DataFrame:
    """Return one row per game with the position after its legal ``plies`` and their count as ``ply``."""
    return _replay(games, _final_ply_indices)


def captures(games: DataFrame) -> DataFrame:
    """Return one row per legal capture with its ``ply``, the capturing ``piece_name`` and the ``captured_piece``."""
    return _replay(games, _capture_indices)


def count_position_visits(games: DataFrame) -> DataFrame:
    """Return partial aggregates per position: the number of ``games`` that reach it and the earliest ``ply``.

    Each game counts once per position. Within a replay batch, games that match on all columns except
    ``plies`` are pre-aggregated, so a common position yields a few rows to sum instead of one per game.
    """
    passthrough_schema = games.drop("plies").schema
    keys = [*passthrough_schema.names, *BIT_PLANE_COLUMNS]

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _select_trace_rows(batches, _first_visit_indices):
            visits = pa.table(batch).append_column(
                "side", pa.array(batch["ply"].to_numpy() % 2)
            )
            counts = visits.group_by([*keys, "side"], use_threads=False).aggregate(
                [("ply", "min"), ([], "count_all")]
            )
            counts = counts.select([*keys, "ply_min", "count_all"]).rename_columns(
                [*keys, "ply", "games"]
            )
            yield from counts.to_batches()

    return games.mapInArrow(
        count_visits,
        StructType([*passthrough_schema, *StructType.fromDDL(_VISIT_SCHEMA)]),
    )


def parse_ply_batch(plies: pa.Array) -> PlyBatch:
    """Dictionary-encode and parse a batch of plies. Only the few thousand distinct tokens are parsed in Python."""
    tokens = plies.flatten().dictionary_encode()
    offsets = plies.offsets.to_numpy().astype(np.intp) - plies.offsets[0].as_py()
    return PlyBatch(
        parse_moves(tokens.dictionary.to_pylist()),
        tokens.indices.to_numpy(),
        offsets[:-1],
        offsets[1:],
    )


def iter_replay_steps(
    ply_batch: PlyBatch, boards: np.ndarray, plies_played: np.ndarray
) -> Iterator[ReplayStep]:
    """Replay each game from its board after ``plies_played`` plies, until it ends or reaches an illegal ply."""
    games, offset = np.arange(len(plies_played)), 0
    while (
        has_next_ply := ply_batch.starts[games] + offset < ply_batch.ends[games]
    ).any():
        games = games[has_next_ply]
        moves = ply_batch.moves[
            (plies_played[games] + offset) % 2,
            ply_batch.tokens[ply_batch.starts[games] + offset],
        ]
        legal_counts, next_boards, captured = apply_moves(
            boards.compress(has_next_ply, axis=1), moves
        )
        is_legal = legal_counts == 1
        games = games[is_legal]
        boards = next_boards.compress(is_legal, axis=1)
        offset = offset + 1
        yield ReplayStep(games, boards, moves["piece"][is_legal], captured[is_legal])


def _replay(
    games: DataFrame, row_selector: Callable[[dict[str, np.ndarray]], np.ndarray]
) -> DataFrame:
    """Return the selected rows of each game's trace, along with all input columns except ``plies``."""
    schema = StructType(
        [*games.drop("plies").schema, *StructType.fromDDL(_TRACE_SCHEMA)]
    )
    return games.mapInArrow(
        lambda batches: _select_trace_rows(batches, row_selector), schema
    )


def _select_trace_rows(
    batches: Iterator[pa.RecordBatch],
    row_selector: Callable[[dict[str, np.ndarray]], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        trace = _build_trace(batch["plies"])
        row_indices = row_selector(trace)
        game_indices = trace.pop("game")[row_indices]
        columns = {
            name: batch[name].take(game_indices)
            for name in batch.schema.names
            if name != "plies"
        }
        yield pa.record_batch(
            columns | {name: trace.pop(name)[row_indices] for name in list(trace)}
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at game boundaries. Each slice exceeds ``PLIES_AT_ONCE`` by at most its last game."""
    for batch in batches:
        # Count one extra row per game for its starting position.
        row_offsets = batch["plies"].offsets.to_numpy()[:-1] + np.arange(batch.num_rows)
        _, starts = np.unique(row_offsets // PLIES_AT_ONCE, return_index=True)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _build_trace(plies: pa.Array) -> dict[str, np.ndarray]:
    """Build a columnar trace with one row per game and legal ply, ordered by ply starting from 0."""
    zeros = np.zeros(len(plies), np.int8)
    initial_step = ReplayStep(
        np.arange(len(plies)), starting_boards(len(plies)), zeros, zeros
    )
    steps = chain(
        [initial_step],
        iter_replay_steps(
            parse_ply_batch(plies), initial_step.boards, zeros.astype(np.intp)
        ),
    )
    # Keep only each step's bit planes, which use less than half the memory of the full boards.
    history = [
        step._replace(boards=_encode_bit_planes(step.boards, ply % 2 == 1))
        for ply, step in enumerate(steps)
    ]
    planes = np.hstack([step.boards for step in history])
    return {
        "game": np.concatenate([step.games for step in history]),
        "ply": np.repeat(
            np.arange(len(history), dtype=np.int32),
            [len(step.games) for step in history],
        ),
        "piece_name": np.concatenate([step.piece for step in history]),
        "captured_piece": np.concatenate([step.captured for step in history]),
        **dict(zip(BIT_PLANE_COLUMNS, planes.view(np.int64), strict=True)),
    }


def _encode_bit_planes(boards: np.ndarray, black_to_move: bool) -> np.ndarray:
    code_bits = [
        np.bitwise_or.reduce(boards[[code for code in PIECES if code >> bit & 1]])
        for bit in range(3)
    ]
    if black_to_move:
        return np.stack([*code_bits, boards[OWN]]).byteswap()
    return np.stack([*code_bits, occupied(boards) ^ boards[OWN]])


def _final_ply_indices(trace: dict[str, np.ndarray]) -> np.ndarray:
    return np.flatnonzero(trace["ply"] == np.bincount(trace["game"])[trace["game"]] - 1)


def _capture_indices(trace: dict[str, np.ndarray]) -> np.ndarray:
    return np.flatnonzero(trace["captured_piece"])


def _first_visit_indices(trace: dict[str, np.ndarray]) -> np.ndarray:
    keys = {"side": trace["ply"] % 2} | {
        name: trace[name] for name in ("game", *BIT_PLANE_COLUMNS)
    }
    visits = pa.table(keys | {"row": np.arange(len(trace["ply"]))}).filter(
        trace["ply"] > 0
    )
    return (
        visits.group_by(list(keys), use_threads=False)
        .aggregate([("row", "min")])["row_min"]
        .to_numpy()
    )
