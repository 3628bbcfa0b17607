"""Search all single-ply edits at given ply indices for those that make the rest of a game legal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plymill.board.bitboards import (
    in_check,
    prefilter_moves,
    apply_moves,
    parse_moves,
    starting_boards,
)
from plymill.board.replay import PlyBatch, parse_ply_batch, iter_replay_steps
from plymill.functions.notation import CASTLINGS, PIECE_LETTERS

DELETE = "delete"
INSERT = "insert"
REPLACE = "replace"

_FILES, _RANKS = "abcdefgh", "12345678"
# Each board fans out to about a thousand SAN candidates, so limit how many boards a task processes at once.
BOARD_BATCH_SIZE = 1_024
PLY_INDICES_PER_BLOCK = 32


def find_legal_edits(blocks: DataFrame) -> DataFrame:
    """Find the single-ply edits that make an entire game legal.

    Args:
        blocks: ``src_row``, ``plies``, and up to ``PLY_INDICES_PER_BLOCK`` ply indices from ``first_place``
            to ``last_place``. A ply index (``place``) is the number of legal plies before the edit.

    Returns:
        ``src_row``, ``place``, the ``edit`` type, and the ``new_move`` that it writes (null for a deletion).
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(
                0, batch.num_rows, BOARD_BATCH_SIZE // PLY_INDICES_PER_BLOCK
            ):
                yield from _search_edits(
                    batch.slice(offset, BOARD_BATCH_SIZE // PLY_INDICES_PER_BLOCK)
                )

    search_input = blocks.select("src_row", "first_place", "last_place", "plies")
    return search_input.mapInArrow(
        search_batches, "src_row bigint, place int, edit string, new_move string"
    )


def _search_edits(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ply_batch = parse_ply_batch(batch["plies"])
    games, ply_indices, boards = _replay_ply_range(
        ply_batch, batch["first_place"].to_numpy(), batch["last_place"].to_numpy()
    )
    board_indices, san_moves, next_boards = legal_moves(boards, ply_indices % 2)

    # Edit type -> (board indices, boards after the edit, new moves, plies written, plies skipped).
    candidates = {
        DELETE: (np.arange(len(games)), boards, np.full(len(games), None), 0, 1),
        INSERT: (board_indices, next_boards, san_moves, 1, 0),
        REPLACE: (board_indices, next_boards, san_moves, 1, 1),
    }
    string_type = batch["plies"].type.value_type
    for edit, (
        rows,
        edited_boards,
        new_moves,
        num_written,
        num_skipped,
    ) in candidates.items():
        remaining = ply_batch._replace(
            starts=(ply_batch.starts[games] + ply_indices)[rows] + num_skipped,
            ends=ply_batch.ends[games[rows]],
        )
        is_legal = _is_legal_to_the_end(
            remaining, edited_boards, ply_indices[rows] + num_written
        )
        rows = rows[is_legal]
        yield pa.record_batch(
            {
                "src_row": batch["src_row"].take(games[rows]),
                "place": ply_indices[rows].astype(np.int32),
                "edit": pa.array([edit] * len(rows), string_type),
                "new_move": pa.array(
                    _with_mate_marks(
                        new_moves[is_legal],
                        edited_boards[:, is_legal],
                        ply_indices[rows] + 1,
                    ),
                    string_type,
                ),
            }
        )


def _replay_ply_range(
    ply_batch: PlyBatch, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replay each game once and return the game, ply index and board at every index from ``first`` to ``last``."""
    games = np.arange(len(first))
    initial_boards = starting_boards(len(first))
    steps = iter_replay_steps(
        ply_batch._replace(ends=ply_batch.starts + last),
        initial_boards,
        np.zeros_like(games),
    )
    results = []
    for ply_index, (active_games, boards) in enumerate(
        [(games, initial_boards), *((step.games, step.boards) for step in steps)]
    ):
        in_range = first[active_games] <= ply_index
        results.append(
            (
                active_games[in_range],
                np.full(in_range.sum(), ply_index),
                boards[:, in_range],
            )
        )
    return tuple(np.concatenate(part, axis=-1) for part in zip(*results, strict=True))


def _with_mate_marks(
    moves: np.ndarray, next_boards: np.ndarray, plies_played: np.ndarray
) -> np.ndarray:
    """Replace ``+`` with ``#``, in place, on moves that leave the opponent no legal reply."""
    checks = np.flatnonzero([bool(move) and move.endswith("+") for move in moves])
    if len(checks):
        indices_with_reply, _, _ = legal_moves(
            next_boards[:, checks], plies_played[checks] % 2
        )
        for mate in np.delete(checks, indices_with_reply):
            moves[mate] = moves[mate].replace("+", "#")
    return moves


def _is_legal_to_the_end(
    ply_batch: PlyBatch, boards: np.ndarray, plies_played: np.ndarray
) -> np.ndarray:
    num_remaining = ply_batch.ends - ply_batch.starts
    for step in iter_replay_steps(ply_batch, boards, plies_played):
        num_remaining[step.games] -= 1
    return num_remaining == 0


def legal_moves(
    boards: np.ndarray, side: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the board index, shortest notation and resulting board for every legal move on every board."""
    san_candidates = _generate_san_candidates()
    parsed_moves = parse_moves(san_candidates)[side]
    results = []

    def try_moves(
        rows: np.ndarray, san_moves: np.ndarray, moves: np.ndarray
    ) -> list[tuple[int, str]]:
        """Record the candidates that match exactly one legal move, and return the ambiguous ones."""
        legal_counts, next_boards, _ = apply_moves(boards.take(rows, axis=1), moves)
        results.append(
            (
                rows[legal_counts == 1],
                san_moves[legal_counts == 1],
                next_boards[:, legal_counts == 1],
            )
        )
        return list(
            zip(rows[legal_counts > 1], san_moves[legal_counts > 1], strict=True)
        )

    rows, columns = np.nonzero(prefilter_moves(boards, parsed_moves))
    ambiguous = try_moves(rows, san_candidates[columns], parsed_moves[rows, columns])
    # When several pieces can make the move, disambiguate by file, then also by rank if needed.
    for offset, disambiguators in ((1, _FILES), (2, _RANKS)):
        rows = np.array([row for row, _ in ambiguous for _ in disambiguators], np.intp)
        san_moves = np.array(
            [
                san[:offset] + char + san[offset:]
                for _, san in ambiguous
                for char in disambiguators
            ],
            object,
        )
        ambiguous = try_moves(
            rows, san_moves, parse_moves(san_moves)[side[rows], np.arange(len(rows))]
        )
    rows, san_moves, next_boards = (
        np.concatenate(part, axis=-1) for part in zip(*results, strict=True)
    )
    return (
        rows,
        np.where(in_check(next_boards), san_moves + "+", san_moves),
        next_boards,
    )


def _generate_san_candidates() -> np.ndarray:
    """Generate every candidate move in SAN, without disambiguation."""
    squares = [file + rank for file in _FILES for rank in _RANKS]
    piece_moves = [
        letter + capture_mark + square
        for letter in PIECE_LETTERS
        for capture_mark in ("", "x")
        for square in squares
    ]
    pawn_captures = [
        f"{file}x{square}"
        for file in _FILES
        for square in squares
        if abs(ord(file) - ord(square[0])) == 1
    ]
    pawn_moves = [
        move + promotion
        for move in squares + pawn_captures
        for promotion in (("=Q", "=R", "=B", "=N") if move[-1] in "18" else ("",))
    ]
    return np.array([*piece_moves, *pawn_moves, *CASTLINGS], object)
