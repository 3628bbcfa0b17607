"""Column expressions for positions encoded as four bigint bit planes, one bit per square from a1 to h8.

Three columns hold the bits of each square's piece code, and the fourth flags black's pieces.
The encoding is lossless, and far cheaper to shuffle and group by than text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from plymill.schemas import BLACK

BIT_PLANE_COLUMNS = ("code_bit_0", "code_bit_1", "code_bit_2", "black_pieces")

# FEN characters indexed by a square's four-bit code. An empty square has a run length of 1.
_FEN_PIECE_LETTERS = "1KQRBNP??kqrbnp"


def placement() -> Column:
    """Format the position as the FEN piece placement field."""

    def format_square(square: Column) -> Column:
        square_code = sum(
            F.getbit(plane, square) * (1 << bit)
            for bit, plane in enumerate(BIT_PLANE_COLUMNS)
        )
        return F.lit(list(_FEN_PIECE_LETTERS))[square_code]

    def format_rank(first_square: Column) -> Column:
        return F.array_join(
            F.transform(F.sequence(first_square, first_square + 7), format_square), ""
        )

    fen = F.array_join(F.transform(F.lit(list(range(56, -1, -8))), format_rank), "/")
    for run_length in range(8, 1, -1):
        fen = F.replace(fen, F.lit("1" * run_length), F.lit(str(run_length)))
    return fen


def piece_count(player: int, piece: int) -> Column:
    """Count a player's pieces of the given type."""
    square_code = piece + 8 * (player == BLACK)
    match_masks = [
        F.col(plane) if square_code >> bit & 1 else F.bitwise_not(plane)
        for bit, plane in enumerate(BIT_PLANE_COLUMNS)
    ]
    return F.bit_count(reduce(lambda left, right: left.bitwiseAND(right), match_masks))
