"""Six short games with hand-computed expected moves, models and test outcomes."""

from tests.support import SHORT_MATE, raw_game

MOVETEXTS = [
    SHORT_MATE,
    "1. e4 e5 2. Nf3 Nf6 3. Bc4 Bc5 4. O-O O-O 5. d3 d6 1/2-1/2",
    "1. e4 e5 2. Nf3 Nc6 3. Bc4 Nf6 4. Ng5 Nxe4 5. Qh5 a6 1-0",
    "1. d4 d5 2. c4 e5 3. dxe5 d4 4. e3 Bb4+ 5. Bd2 dxe3 6. Bxb4 exf2+ 7. Ke2 fxg1=N+ 0-1",
    "1. d4 e6 2. Nf3 f5 3. Nc3 Nf6 4. Bg5 Be7 5. Bxf6 Bxf6 6. e4 fxe4 7. Nxe4 b6 8. Ne5 O-O 9. Bd3 Bb7 "
    "10. Qh5 Qe7 11. Qxh7+ Kxh7 12. Nxf6+ Kh6 13. Neg4+ Kg5 14. h4+ Kf4 15. g3+ Kf3 16. Be2+ Kg2 "
    "17. Rh2+ Kg1 18. Kd2# 1-0",
    "1. d4 Nf6 2. Nc3 g6 3. Bf4 Bg7 4. Qd2 O-O 5. O-O-O d5 0-1",
]
PLY_COUNTS = [13, 10, 10, 14, 35, 10]

VALID_GAMES = [
    raw_game(10 * i, movetext, result=movetext.split()[-1])
    for i, movetext in enumerate(MOVETEXTS)
]
REJECTED_GAMES = [
    raw_game(5, result="*"),
    raw_game(15, "1. e4 1-0"),
    raw_game(25, SHORT_MATE + " { [%eval 1] }"),
]
RAW_GAMES = REJECTED_GAMES + VALID_GAMES[::-1]
PIECE_COSTS = [
    {"piece_id": piece_id, "piece_cost": cost}
    for piece_id, cost in enumerate((0, 9, 5, 3, 3, 1), start=1)
]


def csv_text(games):
    header = "AN,Event,Result,UTCDate,Opening,Termination"
    lines = [
        ",".join(row[column] for column in header.lower().split(",")) for row in games
    ]
    return "\n".join([header, *lines, ""])
