"""Column expressions for a single move in standard algebraic notation (SAN), such as ``Nbxd7+`` or ``O-O``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plymill import schemas as codes
from plymill.functions.common import first_match, is_full_match, null_if_empty

# Mappings from SAN letters and symbols to their stored codes.
PIECE_LETTERS = {
    "K": codes.KING,
    "Q": codes.QUEEN,
    "R": codes.ROOK,
    "B": codes.BISHOP,
    "N": codes.KNIGHT,
}
CASTLINGS = {"O-O": codes.KINGSIDE, "O-O-O": codes.QUEENSIDE}
CHECK_MARKS = {"+": codes.CHECK, "#": codes.CHECKMATE}

# Patterns for well-formed moves. PARTS_PATTERN adds groups for piece, capture, promotion and check mark.
MOVE_PATTERN = r"[KQRBN]?[a-h]?[1-8]?x?[a-h][1-8](?:=[QRBN])?[+#]?"
CASTLING_PATTERN = r"O-O(?:-O)?[+#]?"
PARTS_PATTERN = r"([KQRBN]?)[a-h]?[1-8]?([a-h]?x)?[a-h][1-8](=[QRBN])?([+#])?"


def player(move_num: Column) -> Column:
    """Return the player code: white for odd plies, black for even ones."""
    return F.when(move_num % 2 != 0, codes.WHITE).otherwise(codes.BLACK).cast("tinyint")


def castling(move: Column) -> Column:
    """Return the castling side code, or 0. The only suffix allowed is a single check mark."""
    cases = (
        (move.isin(token, *(token + mark for mark in CHECK_MARKS)), side)
        for token, side in CASTLINGS.items()
    )
    return first_match(cases, 0).cast("tinyint")


def piece(move: Column) -> Column:
    """Return the moving piece's code. Castling is a king move; other tokens without a piece letter are pawn moves."""
    letter_cases = [
        (move.startswith(letter), code) for letter, code in PIECE_LETTERS.items()
    ]
    return first_match(
        [*letter_cases, (move.startswith("O-O"), codes.KING)], codes.PAWN
    ).cast("tinyint")


def is_capture(move: Column) -> Column:
    return F.coalesce(move.contains("x"), F.lit(False))


def promotion(move: Column) -> Column:
    """Return the promotion piece code, or 0 if the move is not a promotion."""
    cases = (
        (move.contains(f"={letter}"), code)
        for letter, code in PIECE_LETTERS.items()
        if code in codes.PROMOTION_PIECES
    )
    return first_match(cases, 0).cast("tinyint")


def check_state(move: Column) -> Column:
    """Return the check or checkmate code for the token's last character, or 0 if it is not a check mark."""
    return first_match(
        ((move.endswith(mark), code) for mark, code in CHECK_MARKS.items()), 0
    ).cast("tinyint")


def move_codes(move: Column) -> dict[str, Column]:
    """Return the five columns of the moves table derived from the token. All are non-null."""
    return {
        "castling": castling(move),
        "piece_name": piece(move),
        "capture": is_capture(move),
        "pawn_promotion": promotion(move),
        "position": check_state(move),
    }


def is_well_formed(move: Column) -> Column:
    """Check whether the token has valid move syntax. Move legality is not checked."""
    return F.coalesce(
        is_full_match(move, f"{MOVE_PATTERN}|{CASTLING_PATTERN}"), F.lit(False)
    )


def parts(move: Column) -> dict[str, Column]:
    """Extract the piece letter and the capture, promotion and check marks as raw strings.

    A pawn has an empty piece letter and a missing mark is null. All four columns are null for
    castling and malformed tokens.
    """
    is_move = is_full_match(move, PARTS_PATTERN)

    def extract_group(idx: int, is_present: Column) -> Column:
        return F.when(
            is_present,
            null_if_empty(F.regexp_extract(move, rf"\A{PARTS_PATTERN}\z", idx)),
        )

    first_char = F.substring(move, 1, 1)
    return {
        "piece_name": F.when(
            is_move, F.when(first_char.isin(*PIECE_LETTERS), first_char).otherwise("")
        ),
        "capture": extract_group(2, move.contains("x")),
        "promotion": extract_group(3, move.contains("=")),
        "position": extract_group(4, check_state(move) != 0),
    }


def target_square(move: Column) -> Column:
    """Extract the last square in the token, or null if there is none."""
    return F.try_element_at(
        F.regexp_extract_all(move, F.lit("[a-h][1-8]"), 0), F.lit(-1)
    )
