"""Vectorized NumPy bitboard operations that apply one ply to many boards at once.

A bitboard is a 64-bit mask in which square 0 is a1 and square 63 is h8. A board array has shape (9, N):
nine bitboards for each of N games. Boards are always oriented so that the side to move plays upwards.
The ranks are mirrored after each ply, so that each rule is implemented once for both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

from plymill.functions.notation import CASTLING_PATTERN, CASTLINGS, PIECE_LETTERS
from plymill.schemas import (
    BISHOP,
    KING,
    KINGSIDE,
    KNIGHT,
    PAWN,
    PIECES,
    QUEEN,
    QUEENSIDE,
    ROOK,
)

# Row indices of a board array. Rows 1 to 6 hold both sides' pieces, indexed by piece code.
OWN, CASTLING_ROOKS, EN_PASSANT = 0, 7, 8
_PIECE_ROWS = slice(KING, PAWN + 1)

MOVE = np.dtype(
    [
        ("origins", "u8"),
        ("piece", "i1"),
        ("target", "i1"),
        ("takes", "?"),
        ("promotion", "i1"),
        ("wing", "i1"),
    ],
    align=True,
)

SQUARE = np.uint64(1) << np.arange(64, dtype=np.uint64)
_ANYWHERE = 2**64 - 1
_FILE_A = 0x0101010101010101
_RANK_1 = 0xFF
_KING_HOME = 4
# Wing -> (king's target, rook's home square, square the king crosses, mask of the squares between king and rook).
_CASTLING = {KINGSIDE: (6, 7, 5, 0b01100000), QUEENSIDE: (2, 0, 3, 0b00001110)}
_SAN_PATTERN = re.compile(
    r"([KQRBN])?([a-h])?([1-8])?(x)?([a-h])([1-8])(?:=([QRBN]))?[+#]?"
)


def _build_attack_masks(
    steps: Iterable[tuple[int, int]], max_distance: int = 1
) -> np.ndarray:
    """Build a mask per square of the squares reachable by repeating a (file, rank) step up to ``max_distance`` times."""
    files = np.arange(64) % 8
    ranks = np.arange(64) // 8
    masks = np.zeros(64, np.uint64)
    for file_step, rank_step in steps:
        for distance in range(1, max_distance + 1):
            file = files + file_step * distance
            rank = ranks + rank_step * distance
            on_board = (file >= 0) & (file < 8) & (rank >= 0) & (rank < 8)
            masks[on_board] |= SQUARE[(file + 8 * rank)[on_board]]
    return masks


# Two straight and two diagonal directions towards higher square indices, followed by their opposites.
_DIRECTIONS = [(0, 1), (1, 0), (1, 1), (-1, 1), (0, -1), (-1, 0), (-1, -1), (1, -1)]
_RAYS = np.stack([_build_attack_masks([step], 7) for step in _DIRECTIONS])
_KING_ATTACKS = _build_attack_masks(_DIRECTIONS)
_KNIGHT_ATTACKS = _build_attack_masks(
    (a, b) for a in range(-2, 3) for b in range(-2, 3) if abs(a * b) == 2
)
_DIAGONALLY_BELOW = _build_attack_masks([(-1, -1), (1, -1)])
_DIAGONALLY_ABOVE = _build_attack_masks([(-1, 1), (1, 1)])
# Possible origin squares on an empty board, indexed by piece code and target square.
_EMPTY_BOARD_MOVE_MASKS = np.stack(
    [
        _build_attack_masks([]),
        _KING_ATTACKS | SQUARE[_KING_HOME],
        _build_attack_masks(_DIRECTIONS, 7),
        _build_attack_masks([step for step in _DIRECTIONS if 0 in step], 7),
        _build_attack_masks([step for step in _DIRECTIONS if 0 not in step], 7),
        _KNIGHT_ATTACKS,
        _build_attack_masks([(0, -1)], 2) | _DIAGONALLY_BELOW,
    ]
)


def starting_boards(count: int) -> np.ndarray:
    white = np.zeros(9, np.uint64)
    for file, letter in enumerate("RNBQKBNR"):
        white[PIECE_LETTERS[letter]] |= SQUARE[file]
    white[PAWN], white[CASTLING_ROOKS] = _RANK_1 << 8, white[ROOK]
    board = white | white.byteswap()
    board[OWN] = occupied(white)
    return np.repeat(board[:, None], count, axis=1)


def occupied(boards: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(boards[_PIECE_ROWS])


def parse_moves(tokens: Iterable[str]) -> np.ndarray:
    """Parse SAN tokens into moves: row 0 for white, row 1 mirrored for black. Malformed tokens get piece 0."""
    moves = np.tile(np.array([_parse_move(token) for token in tokens], MOVE), (2, 1))
    not_castling = moves["wing"][1] == 0
    moves["target"][1, not_castling] ^= 56
    moves["origins"][1] = moves["origins"][1].byteswap()
    return moves


def apply_moves(
    boards: np.ndarray, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate and apply one move per board.

    Returns:
        The number of legal origin squares for each move; the boards after moving from one of them,
        oriented for the opponent; and the code of the captured piece, or 0.
    """
    piece = moves["piece"]
    target = moves["target"].astype(np.intp)
    is_capture = moves["takes"]
    target_mask = SQUARE[target]
    own = boards[OWN]
    occupancy = occupied(boards)
    is_pawn = piece == PAWN
    capture_mask = (
        np.where(
            is_pawn & is_capture & (target_mask == boards[EN_PASSANT]),
            target_mask >> 8,
            target_mask,
        )
        & occupancy
    )
    captured = sum(
        code * (boards[code] & capture_mask != 0).view(np.int8) for code in PIECES
    )

    straight, diagonal = _nearest_blockers(target, occupancy)
    double_step = ((target_mask & _RANK_1 << 24) >> 8 & ~occupancy) >> 8
    pawn = np.where(
        is_capture, _DIAGONALLY_BELOW[target], target_mask >> 8 | double_step
    )
    king = np.where(
        moves["wing"] == 0,
        _KING_ATTACKS[target],
        _castling_origin(boards, moves["wing"]),
    )
    origins_by_piece = np.stack(
        [
            np.zeros_like(target_mask),
            king,
            straight | diagonal,
            straight,
            diagonal,
            _KNIGHT_ATTACKS[target],
            pawn,
        ]
    )
    has_valid_marks = (is_capture == (capture_mask != 0)) & (
        (moves["promotion"] != 0) == (is_pawn & (target >= 56))
    )
    board_indices = np.arange(len(moves))
    origins = (
        origins_by_piece[piece, board_indices]
        & boards[piece, board_indices]
        & own
        & moves["origins"]
    )
    origins *= has_valid_marks & (target_mask & own == 0)

    legal_counts = np.zeros(len(moves), np.int8)
    next_boards = boards.copy()
    while (pending := np.flatnonzero(origins)).size:
        origin = _lowest_set_bit(origins[pending])
        origins[pending] ^= origin
        candidate_boards = _update_boards(
            boards.take(pending, axis=1), moves[pending], origin, capture_mask[pending]
        )
        is_legal = ~in_check(candidate_boards)
        legal_counts[pending] += is_legal
        next_boards[:, pending[is_legal]] = candidate_boards.compress(is_legal, axis=1)
    next_boards[OWN] ^= occupied(next_boards)
    return legal_counts, next_boards.byteswap(inplace=True), captured


def prefilter_moves(boards: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Cheaply flag moves that have a piece aligned with an available target, given one row of moves per board."""
    target = moves["target"]
    own = boards[OWN, :, None]
    origins = (
        np.take_along_axis(boards.T, moves["piece"].astype(np.intp), axis=1)
        & own
        & moves["origins"]
    )
    capturable = (occupied(boards) | boards[EN_PASSANT])[:, None]
    available_target = (
        SQUARE[target]
        & ~own
        & np.where(moves["takes"], capturable, ~occupied(boards)[:, None])
    )
    return (origins & _EMPTY_BOARD_MOVE_MASKS[moves["piece"], target] != 0) & (
        available_target != 0
    )


def in_check(boards: np.ndarray) -> np.ndarray:
    king_square = np.bitwise_count((boards[KING] & boards[OWN]) - 1)
    return _is_attacked(boards, king_square.astype(np.intp))


def _parse_move(token: str) -> tuple:
    if san_match := _SAN_PATTERN.fullmatch(token):
        letter, from_file, from_rank, capture_mark, file, rank, promotion = (
            san_match.groups()
        )
        file_mask = _FILE_A << ord(from_file) - ord("a") if from_file else _ANYWHERE
        rank_mask = _RANK_1 << 8 * (int(from_rank) - 1) if from_rank else _ANYWHERE
        target = ord(file) - ord("a") + 8 * (int(rank) - 1)
        piece = PIECE_LETTERS.get(letter, PAWN)
        promoted_piece = PIECE_LETTERS.get(promotion, 0)
        return (
            file_mask & rank_mask,
            piece,
            target,
            bool(capture_mark),
            promoted_piece,
            0,
        )
    if re.fullmatch(CASTLING_PATTERN, token):
        wing = CASTLINGS[token.rstrip("+#")]
        return _ANYWHERE, KING, _CASTLING[wing][0], False, 0, wing
    return 0, 0, 0, False, 0, 0


def _update_boards(
    boards: np.ndarray, moves: np.ndarray, origin: np.ndarray, capture_mask: np.ndarray
) -> np.ndarray:
    piece = moves["piece"]
    target_mask = SQUARE[moves["target"]]
    # Clearing a square in every row also removes the castling right of any rook on that square.
    boards &= ~(origin | capture_mask)
    boards[OWN] |= target_mask
    boards[
        np.where(moves["promotion"] != 0, moves["promotion"], piece),
        np.arange(len(moves)),
    ] |= target_mask
    boards[CASTLING_ROOKS, piece == KING] &= _ANYWHERE ^ _RANK_1
    boards[EN_PASSANT] = (origin << 8) * (
        (piece == PAWN) & (target_mask == origin << 16)
    )
    for wing, (_, rook_home, transit_square, _) in _CASTLING.items():
        castling = np.flatnonzero(moves["wing"] == wing)
        boards[[[OWN], [ROOK]], castling] ^= SQUARE[rook_home] | SQUARE[transit_square]
    return boards


def _castling_origin(boards: np.ndarray, wings: np.ndarray) -> np.ndarray:
    """Return the king's home square mask where castling is allowed. The target is checked later, as for any move."""
    origins = np.zeros(len(wings), np.uint64)
    for wing, (_, rook_home, transit_square, between_mask) in _CASTLING.items():
        if (castling := np.flatnonzero(wings == wing)).size:
            castling_boards = boards.take(castling, axis=1)
            allowed = (castling_boards[CASTLING_ROOKS] & SQUARE[rook_home] != 0) & (
                occupied(castling_boards) & between_mask == 0
            )
            for square in (_KING_HOME, transit_square):
                allowed &= ~_is_attacked(
                    castling_boards, np.full(castling.size, square)
                )
            origins[castling] = SQUARE[_KING_HOME] * allowed
    return origins


def _is_attacked(boards: np.ndarray, square: np.ndarray) -> np.ndarray:
    straight, diagonal = _nearest_blockers(square, occupied(boards))
    attackers = (
        straight & (boards[ROOK] | boards[QUEEN])
        | diagonal & (boards[BISHOP] | boards[QUEEN])
        | _KNIGHT_ATTACKS[square] & boards[KNIGHT]
        | _KING_ATTACKS[square] & boards[KING]
        | _DIAGONALLY_ABOVE[square] & boards[PAWN]
    )
    return attackers & ~boards[OWN] != 0


def _nearest_blockers(
    square: np.ndarray, occupancy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the nearest pieces on the straight rays and on the diagonal rays from a square."""
    blockers = _RAYS.take(square, axis=1) & occupancy
    nearest = _lowest_set_bit(blockers[:4]) | _highest_set_bit(blockers[4:])
    return nearest[0] | nearest[1], nearest[2] | nearest[3]


def _lowest_set_bit(mask: np.ndarray) -> np.ndarray:
    return mask & -mask


def _highest_set_bit(ray_mask: np.ndarray) -> np.ndarray:
    """Isolate the highest set bit by zeroing a float's mantissa. Exact because a ray has too few bits to round up."""
    return (
        (ray_mask.astype(np.float64).view(np.uint64) >> 52 << 52)
        .view(np.float64)
        .astype(np.uint64)
    )
