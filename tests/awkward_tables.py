"""Small test tables covering edge cases. All names, games and malformed text are synthetic."""

import random
from datetime import date, timedelta

from tests.naive_board import random_game
from tests.support import SHORT_MATE, fix, game, move, make_moves, movetext, raw_game

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "?",
    " padded ",
    'a, "b": c',
    "é",
    "e\u0301",
    "\U0001d11e",
    "\uffee",
    ":",
    "a\nb",
    "\\",
]
TOKENS = [
    None,
    "",
    "0-0",
    "E4",
    "♘f3",
    "Kg2+!",
    "Kd2#",
    "K#+",
    "e4\n",
    " e4",
    "O-O+",
    "O-O-O-O",
    "a,b",
    '"',
    "e8=N=Q",
]
RESULTS = ["1-0", "1-0", "0-1", "0-1", "1/2-1/2", "*", None, " 1-0"]
DATES = [
    None,
    "????.??.??",
    "2021.02.30",
    "2021-03-05",
    "2021.3.5",
    "2021.03.05 ",
    "2020.02.29",
    "0000.01.01",
]
TIMES = [None, "24:00:00", "23:59:59", "00:00:00", "7:00:00", "12:60:00", "12:00:00\n"]
MOVETEXTS = [
    None,
    "",
    "   ",
    "1-0",
    "1. e4",
    SHORT_MATE.replace(" ", "  "),
    SHORT_MATE[:-5],
    SHORT_MATE + "  ",
    SHORT_MATE.replace("1-0", "0-1"),
    SHORT_MATE.replace("Nf3", "♘f3"),
    SHORT_MATE.replace("d6", "d6\t"),
    SHORT_MATE.replace("d6", 'd6,"\n'),
    "♘" * 50,
    "\U0001d11e" * 51,
    "é" * 540,
    "e" * 541,
    "{ [%eval 9] } 1. e4!? { [%eval 0.125] [%eval 3] [%clk 1:02:03] } { [%eval #-2] } 1... e5?? { [%eval -0.005] }",
    "1. e4{[%eval 99999999999][%clk 999999999:00:00]}e5{[%eval #99999999999]} 2. Nf3 [%eval 1] { open Nc6 1-0",
    "1. d4 { [%eval 21474836.47] } d5 { [%eval -21474836.48] } 2. c4 { a { b } c } e6 { [%eval 1.] [%eval 2] } *",
]
HEADER = "Event,Result,UTCDate,Opening,Termination,AN"
RECORD = f" Blitz ,1-0,2021.03.01,Open,Normal,{SHORT_MATE}"


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    sample_games = [
        random_game(rng, length) for length in (4, 9, 22, 31, 36, 45, 60, 75, 90, 130)
    ]
    return {
        "raw_games": _raw_games(rng, sample_games),
        "csv_lines": _csv_lines(),
        "loaded_games": _games(rng),
        "loaded_moves": _moves(rng, sample_games),
        "game_fixes": _fixes(rng),
        "piece_costs": [
            {"piece_id": piece, "piece_cost": 7 * piece}
            for piece in (1, 2, 3, 5, 6, 258)
        ],
        "source_games": _source_games(rng, sample_games),
    }


def _game_id(index):
    """Map an index to a sparse game id, covering negative values and values a double cannot represent exactly."""
    return (index - 5) * (2**55 + 2**20 + 1)


def _raw_games(rng, sample_games):
    movetexts = list(MOVETEXTS)
    for plies in sample_games:
        movetexts += [movetext(plies)] * 6
        for _ in range(6):
            mutated = [
                rng.choice(["a3", "h6"]) if rng.random() < 0.06 else ply
                for ply in plies
            ]
            movetexts.append(
                movetext(mutated[: len(plies) - rng.randrange(len(plies) // 4 + 1)])
            )
    rows = [raw_game(0, text) for text in MOVETEXTS]
    for text in movetexts:
        header = {
            "event": rng.choice(
                [
                    " Blitz tournament ",
                    "Bullet tournament ",
                    " Correspondence ",
                    "Blitz",
                    None,
                ]
            ),
            "white": rng.choice(EDGE_CASE_TEXTS + [f"p{i}" for i in range(90)]),
            "black": rng.choice(EDGE_CASE_TEXTS + [f"p{i}" for i in range(90)]),
            "result": rng.choice(RESULTS),
            "utcdate": rng.choice([*DATES, "2021.03.01", "1500.01.01", "+12021.03.01"]),
            "utctime": rng.choice(TIMES),
            "white_elo": rng.choice([None, -1, 0, 1599, 1600, 2**31 - 1]),
            "opening": rng.choice(EDGE_CASE_TEXTS),
            "termination": rng.choice(
                ["Normal"] * 4 + ["Time forfeit", "Abandoned", "Rules infraction", None]
            ),
        }
        rows.append(raw_game(0, text, **header))
    rows += [raw_game(0)] * 40 + [raw_game(0, eco=""), *rng.sample(rows, 10)]
    rng.shuffle(rows)
    return [
        {**row, "src_row": src_row}
        for row, src_row in zip(rows, rng.sample(range(-(2**61), 2**61), len(rows)))
    ]


def _source_games(rng, sample_games):
    movetexts = [*MOVETEXTS[:8], *map(movetext, sample_games * 4)]
    header = {"utcdate": "2021.02.01", "result": "0-1"}
    rows = [
        raw_game(0, text, opening=rng.choice(EDGE_CASE_TEXTS), **header)
        for text in movetexts
    ]
    return [
        {**row, "game_id": _game_id(index)} for index, row in enumerate(rows, start=1)
    ]


def _csv_lines():
    quoted = ",".join(f'"{value}"' for value in RECORD.split(","))
    files = {
        -7: [
            HEADER,
            RECORD,
            "",
            " ",
            HEADER,
            "\ufeff" + HEADER,
            RECORD + ",",
            RECORD[:20],
            quoted,
            quoted[:-1],
        ],
        -3: [
            "\ufeff" + HEADER,
            HEADER,
            ",,,,,",
            '"","",NA," a, ""b"" ",é,x',
            'a"b,,,,,',
            '"a"b,,,,,',
            ' "a",,,,,',
        ],
        2: [
            '"AN",X,Termination,Opening,UTCDate,Result,"Event"',
            *[f"{SHORT_MATE},x,Normal,O,?,0-1, Bullet "] * 12,
        ],
        10: [
            HEADER,
            RECORD + "\r",
            RECORD.replace("Open", "Op\nen"),
            RECORD.replace("Open", "\\"),
            RECORD,
        ],
        11: [HEADER + ",AN", RECORD + ",x"],
        12: [HEADER.lower(), RECORD, ""],
        13: [HEADER],
        14: ["", RECORD],
        15: ["\ufeff\ufeff" + HEADER, RECORD],
        16: [
            f"WhiteElo,white,White,White,{HEADER}",
            *(
                f"{elo},a,b,c,{RECORD}"
                for elo in ("1500", '"-07"', "+1", " 1", "1.0", "2147483648", "?", "")
            ),
        ],
        2**62: [HEADER + ',"', RECORD],
    }
    return [
        {"file_id": file_id, "line_no": 3 * i * i - 4, "line": line}
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    ][::-1]


def _header(rng):
    return {
        "event": rng.choice(["Blitz", "Bullet", "blitz", "", None]),
        "result": rng.choice(RESULTS),
        "utcdate": rng.choice(
            [None, *(date(2021, 2, 1) + timedelta(days) for days in (0, 1, 6, 7, 20))]
        ),
        "opening": rng.choice(EDGE_CASE_TEXTS),
        "termination": rng.choice(["Normal", "Time forfeit", "Unterminated", None]),
        "tournament": rng.choice([True, False, None]),
    }


def _games(rng):
    rows = [game(_game_id(index), **_header(rng)) for index in range(2, 46)]
    return rows + rng.sample(rows, 6) + [rows[1]] * 15


def _moves(rng, sample_games):
    rows = []
    for index in range(40):
        plies = list(rng.choice(sample_games))
        plies[-1] += rng.choice(["", "#"])
        rows += make_moves(_game_id(index), plies, 0)
    for _ in range(25):
        rows += make_moves(
            _game_id(3),
            ["e4", "O-O", "O-O-O", "exd8=Q#", rng.choice(["O-O", "Kxd8+"])],
            0,
        )
    rows += make_moves(_game_id(50), ["axb8=Q#"] * 40, 0)
    rows += [
        move(0, _game_id(7), ply, "O-O", capture=True)
        for ply in (-32768, -3, 0, 32766, 32767)
    ]
    rows = [
        {**row, "move_id": (i - 100) * 1_000_003 + i % 2}
        for i, row in enumerate(rows)
        if rng.random() > 0.01
    ]
    for row in rng.sample(rows, 120):
        row["move"] = rng.choice(TOKENS)
    for column in ("player", "castling", "piece_name", "pawn_promotion", "position"):
        for row in rng.sample(rows, 60):
            row[column] = rng.choice([None, -128, 0, 1, 2, 7])
    for row in rng.sample(rows, 60):
        row["capture"] = rng.choice([None, True])
    rows += [
        move(2**61 + i, _game_id(8), 200 + i, "Kd2+", position=code)
        for i, code in enumerate((None, 99))
    ]
    rows += (
        rng.sample(rows, 40) + [next(row for row in rows if row["castling"] == 1)] * 300
    )
    rng.shuffle(rows)
    return rows


def _fixes(rng):
    rows = [
        fix(
            fix_id,
            _game_id(rng.randrange(55)),
            rng.randint(1, 3),
            rng.random() < 0.3,
            **_header(rng),
        )
        for fix_id in range(-10, 40)
    ]
    return rows + rng.sample(rows, 5)
