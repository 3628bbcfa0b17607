"""Naive square-by-square reference implementation of the chess rules, used to verify the optimised replay."""

import re
from typing import NamedTuple

STRAIGHT = [(1, 0), (-1, 0), (0, 1), (0, -1)]
DIAGONAL = [(1, 1), (1, -1), (-1, 1), (-1, -1)]
KNIGHT_OFFSETS = [
    (1, 2),
    (2, 1),
    (-1, 2),
    (-2, 1),
    (1, -2),
    (2, -1),
    (-1, -2),
    (-2, -1),
]
PIECE_DIRECTIONS = {
    "K": STRAIGHT + DIAGONAL,
    "Q": STRAIGHT + DIAGONAL,
    "R": STRAIGHT,
    "B": DIAGONAL,
    "N": KNIGHT_OFFSETS,
}


class Move(NamedTuple):
    piece: str
    origin: str
    target: str
    victim_square: str = ""
    promotion: str = ""
    castling: str = ""


def shift(square, file_offset, rank_offset):
    file = chr(ord(square[0]) + file_offset)
    rank = int(square[1]) + rank_offset
    return f"{file}{rank}" if "a" <= file <= "h" and 1 <= rank <= 8 else None


class Board(NamedTuple):
    pieces: dict
    white: bool = True
    unmoved: frozenset = frozenset({"a1", "e1", "h1", "a8", "e8", "h8"})
    passed: str = ""

    @classmethod
    def start(cls):
        ranks = {1: "RNBQKBNR", 2: "P" * 8, 7: "p" * 8, 8: "rnbqkbnr"}
        return cls(
            {
                f"{file}{rank}": row[i]
                for rank, row in ranks.items()
                for i, file in enumerate("abcdefgh")
            }
        )

    def attacks(self, origin):
        piece = self.pieces[origin]
        for step in {"P": [(1, 1), (-1, 1)], "p": [(1, -1), (-1, -1)]}.get(
            piece
        ) or PIECE_DIRECTIONS[piece.upper()]:
            square = origin
            while square := shift(square, *step):
                yield square
                if square in self.pieces or piece.upper() in "KNP":
                    break

    def is_attacked(self, square, by_white):
        return any(
            square in self.attacks(origin)
            for origin, piece in self.pieces.items()
            if piece.isupper() == by_white
        )

    def candidates(self):
        """Yield pseudo-legal moves, which follow the movement rules but may leave the king in check."""
        for origin, piece in self.pieces.items():
            if piece.isupper() != self.white:
                continue
            if piece.upper() == "P":
                yield from self._pawn_moves(origin)
                continue
            for target in self.attacks(origin):
                if target not in self.pieces or self._is_enemy(target):
                    yield Move(
                        piece.upper(),
                        origin,
                        target,
                        target if target in self.pieces else "",
                    )
        rank = "1" if self.white else "8"
        for token, rook, between, path in (
            ("O-O", "h", "fg", "efg"),
            ("O-O-O", "a", "bcd", "edc"),
        ):
            if (
                {"e" + rank, rook + rank} <= self.unmoved
                and not any(file + rank in self.pieces for file in between)
                and not any(
                    self.is_attacked(file + rank, not self.white) for file in path
                )
            ):
                yield Move("K", "e" + rank, path[-1] + rank, castling=token)

    def _is_enemy(self, square):
        return square in self.pieces and self.pieces[square].isupper() != self.white

    def _pawn_moves(self, origin):
        direction = 1 if self.white else -1
        targets = []
        if shift(origin, 0, direction) not in self.pieces:
            targets.append((shift(origin, 0, direction), ""))
            if (
                origin[1] == ("2" if self.white else "7")
                and shift(origin, 0, 2 * direction) not in self.pieces
            ):
                targets.append((shift(origin, 0, 2 * direction), ""))
        for target in self.attacks(origin):
            if self._is_enemy(target):
                targets.append((target, target))
            elif target == self.passed:
                targets.append((target, shift(target, 0, -direction)))
        for target, victim_square in targets:
            for promotion in "QRBN" if target[1] in "18" else [""]:
                yield Move("P", origin, target, victim_square, promotion)

    def after(self, move):
        pieces = {
            square: piece
            for square, piece in self.pieces.items()
            if square not in (move.origin, move.victim_square)
        }
        letter = move.promotion or move.piece
        pieces[move.target] = letter if self.white else letter.lower()
        if move.castling:
            rook_from, rook_to = ("h", "f") if move.castling == "O-O" else ("a", "d")
            pieces[rook_to + move.origin[1]] = pieces.pop(rook_from + move.origin[1])
        distance = int(move.target[1]) - int(move.origin[1])
        en_passant_square = (
            shift(move.origin, 0, distance // 2)
            if move.piece == "P" and abs(distance) == 2
            else ""
        )
        return Board(
            pieces,
            not self.white,
            self.unmoved - {move.origin, move.target},
            en_passant_square,
        )

    def is_safe(self, move):
        board = self.after(move)
        king_square = next(
            square
            for square, piece in board.pieces.items()
            if piece == ("K" if self.white else "k")
        )
        return not board.is_attacked(king_square, board.white)

    def legal_moves(self):
        return [move for move in self.candidates() if self.is_safe(move)]

    def read(self, token):
        """Parse a token into a legal move, or return None if it is invalid or ambiguous."""

        def matches_token(move):
            if move.castling:
                return re.fullmatch(move.castling + "[+#]?", token)
            letter = move.piece.strip("P")
            capture_mark = "x" if move.victim_square else ""
            suffix = (
                capture_mark
                + move.target
                + ("=" + move.promotion if move.promotion else "")
            )
            origin_hints = ("", move.origin[0], move.origin[1], move.origin)
            return suffix in token and any(
                token == letter + hint + suffix + mark
                for hint in origin_hints
                for mark in ("", "+", "#")
            )

        matches = [
            move
            for move in self.candidates()
            if matches_token(move) and self.is_safe(move)
        ]
        return matches[0] if len(matches) == 1 else None

    def spell(self, move):
        if move.castling:
            return move.castling
        suffix = (
            ("x" if move.victim_square else "")
            + move.target
            + ("=" + move.promotion if move.promotion else "")
        )
        if move.piece == "P":
            return (move.origin[0] if move.victim_square else "") + suffix
        candidate_tokens = (
            move.piece + hint + suffix
            for hint in ("", move.origin[0], move.origin[1], move.origin)
        )
        return next(token for token in candidate_tokens if self.read(token) == move)

    def placement(self):
        rows = (
            "".join(self.pieces.get(file + rank, ".") for file in "abcdefgh")
            for rank in "87654321"
        )
        return re.sub(r"\.+", lambda match: str(len(match[0])), "/".join(rows))


def replay(plies, start=None):
    """Replay up to the first illegal ply and return the boards (including the initial one) and moves."""
    boards, moves = [start or Board.start()], []
    for token in plies:
        if not (move := boards[-1].read(token)):
            break
        moves.append(move)
        boards.append(boards[-1].after(move))
    return boards, moves


def random_game(rng, length):
    """Generate random legal plies, biased towards pawn moves, castling, promotion and en passant."""
    board, plies = Board.start(), []
    for _ in range(length):

        def sampling_key(move):
            is_special = (
                move.castling
                or move.promotion
                or move.victim_square not in ("", move.target)
            )
            return rng.expovariate(
                30
                if is_special
                else 2 if move.piece == "P" else 0.2 if move.piece in "KR" else 1
            )

        move = next(
            (
                move
                for move in sorted(board.candidates(), key=sampling_key)
                if board.is_safe(move)
            ),
            None,
        )
        if move is None:
            break
        plies.append(board.spell(move))
        board = board.after(move)
    return plies
