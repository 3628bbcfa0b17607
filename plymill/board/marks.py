"""Validate check and mate marks, from which the load derives the ``position`` code without verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.analytics.archive import with_plies
from plymill.board.bitboards import in_check, starting_boards
from plymill.board.edits import BOARD_BATCH_SIZE, legal_moves
from plymill.board.replay import parse_ply_batch, iter_replay_steps
from plymill.functions import notation
from plymill.functions.common import first_match
from plymill.schemas import CHECK, CHECKMATE

_NOT_REACHED = -1


def check_mark_findings(raw_games: DataFrame) -> DataFrame:
    """Return the legal plies whose stored ``position`` would differ from the ``true_position`` on the board.

    The ``finding`` is ``missing_mark``, ``false_mark`` or ``wrong_mark`` if the source record is incorrect. It is
    ``erased_in_staging`` for a king move with a correctly marked discovered check, which the staging model drops.
    """
    replayed = (
        with_plies(raw_games)
        .select("src_row", "plies")
        .mapInArrow(
            _compute_check_codes,
            "src_row bigint, plies array<string>, codes array<tinyint>",
        )
    )
    plies = replayed.select(
        "src_row", "codes", F.posexplode("plies").alias("at", "move")
    ).select(
        "src_row",
        (F.col("at") + 1).alias("move_num"),
        "move",
        notation.check_state(F.col("move")).alias("position"),
        F.col("codes")[F.col("at")].alias("true_position"),
    )
    recorded = F.col("position")
    actual = F.col("true_position")
    finding = first_match(
        [
            (
                recorded == actual,
                F.when(
                    (actual != 0) & F.col("move").startswith("K"), "erased_in_staging"
                ),
            ),
            (recorded == 0, "missing_mark"),
            (actual == 0, "false_mark"),
        ],
        "wrong_mark",
    )
    return (
        plies.filter(actual != _NOT_REACHED)
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
    )


def _compute_check_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ply_batch = parse_ply_batch(batch["plies"])
        boards = starting_boards(batch.num_rows)
        codes = np.full(len(ply_batch.tokens), _NOT_REACHED, np.int8)
        last_indices = ply_batch.starts - 1
        for step in iter_replay_steps(
            ply_batch, boards.copy(), np.zeros_like(last_indices)
        ):
            last_indices[step.games] += 1
            boards[:, step.games] = step.boards
            codes[last_indices[step.games]] = CHECK * in_check(step.boards)
        # Only a game's last legal ply can be checkmate, since every earlier ply has a legal reply.
        games_in_check = np.flatnonzero(in_check(boards))
        for start in range(0, len(games_in_check), BOARD_BATCH_SIZE):
            games = games_in_check[start : start + BOARD_BATCH_SIZE]
            indices_with_reply, _, _ = legal_moves(
                boards[:, games], (last_indices + 1 - ply_batch.starts)[games] % 2
            )
            codes[last_indices[np.delete(games, indices_with_reply)]] = CHECKMATE
        offsets = np.append(ply_batch.starts, len(codes)).astype(np.int32)
        yield batch.append_column("codes", pa.ListArray.from_arrays(offsets, codes))
