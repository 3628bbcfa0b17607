import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from plymill.board import reports
from plymill.board.edits import find_legal_edits
from plymill.board.marks import check_mark_findings
from plymill.board.repair import repair_damaged_games
from plymill.board.replay import captures, count_position_visits
from plymill.operators import sizing
from plymill.session import settings_for_block
from plymill.sources.tables import create_local_df
from tests.naive_board import Board, random_game, replay
from tests.support import (
    SHORT_MATE,
    create_df,
    movetext,
    parse_plies,
    raw_game,
    read_rows,
    count_rows_per_partition,
    tuples,
)
from tests.worked_games import MOVETEXTS

PIECE_CODES = {letter: code for code, letter in enumerate("KQRBNP", start=1)}
PIECE_COSTS = {2: 900, 3: 500, 5: 300, 6: 100}

# Each case is (line, whether its last ply is legal). All earlier plies are legal.
RULE_CASES = [
    ("e4 a6 e5 d5 exd6", True),
    ("e4 a6 e5 d5 a3 a5 exd6", False),
    ("e4 d6 e5 d5 exd6", False),
    ("e4 h5 e5 h4 Ke2 Rh5 Kd3 a6 Kc4 Nc6 Kd5 f5 exf6", False),
    ("e4 d5 xd5", True),
    ("e4 d5 ed5", False),
    ("e4 e5 e5", False),
    ("e2e4 Ng8f6#", True),
    ("Nxf3", False),
    ("Nf3 a6 f4", False),
    ("Nf3 a6 d3 a5 Nd2", False),
    ("Nf3 a6 d3 a5 N1d2", True),
    ("d4 e6 Nc3 Bb4 e3 a6 Ne2", True),
    ("d4 e6 Nc3 Bb4 e3 a6 Nce2", False),
    ("e4 e5 Nf3 Nf6 Be2 Be7 O-O O-O", True),
    ("e4 e5 Nf3 Nf6 Be2 Be7 Kg1", False),
    ("e4 e5 Nf3 Nf6 Be2 Be7 Rg1 a6 Rh1 a5 O-O", False),
    ("e4 e5 Nf3 Nf6 Be2 Be7 Kf1 a6 Ke1 a5 O-O", False),
    ("e4 b6 Nf3 Ba6 g3 h6 Bg2 h5 O-O", False),
    ("d4 e6 Nf3 a6 e3 a5 Be2 Bb4+ O-O", False),
    ("d4 d5 Bf4 Bf5 Qd2 Qd7 O-O-O", False),
    ("d4 d5 Bf4 Bf5 c4 a6 Nc3 a5 Qd2 a4 O-O-O", True),
    ("a4 b5 axb5 h6 b6 h5 bxa7 h4 axb8", False),
    ("a4 b5 axb5 h6 b6 h5 bxa7 h4 axb8=N Rxb8", True),
    ("e4=Q", False),
    ("f3 e5 g4 Qh4# a3", False),
]


@pytest.fixture(scope="module")
def games(sample_dir):
    rng = random.Random(11)
    lines = [random_game(rng, 150) for _ in range(40)] + [
        text.split() for text, _ in RULE_CASES
    ]
    # Synthetic corruption: replace one ply with a ply from another game.
    for plies in lines[:40] * 3:
        i = rng.randrange(len(plies))
        lines.append([*plies[:i], rng.choice(rng.choice(lines)), *plies[i + 1 :]])
    results = ["1-0", "0-1", "1/2-1/2", "*"]
    generated = [
        raw_game(-1 - i, movetext(plies), result=rng.choice(results))
        for i, plies in enumerate(lines)
    ]
    generated += [
        raw_game(-1_000, None),
        raw_game(-1_001, ""),
        raw_game(-1_002, "Nf3 Nf6 Ng1 Ng8 " * 30),
    ]
    return [
        (row, *replay(parse_plies(row["an"])))
        for row in generated + read_rows(sample_dir, "raw_games")[:400]
    ]


@pytest.fixture
def raw(spark, games):
    with settings_for_block(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        yield create_df(spark, "raw_games", [row for row, _, _ in games])


@pytest.fixture
def costs(spark):
    return create_df(
        spark,
        "piece_costs",
        [
            {"piece_id": piece, "piece_cost": cost}
            for piece, cost in PIECE_COSTS.items()
        ],
    )


def test_reference_board_matches_known_perft_counts():
    def perft(board, depth):
        return (
            sum(perft(board.after(move), depth - 1) for move in board.legal_moves())
            if depth
            else 1
        )

    assert [perft(Board.start(), depth) for depth in (1, 2, 3)] == [20, 400, 8_902]


def test_special_rules(spark):
    rows = [raw_game(i, text) for i, (text, _) in enumerate(RULE_CASES)]
    results = tuples(reports.replay_legality(create_df(spark, "raw_games", rows)))
    for (text, is_legal), (_, plies, legal_plies, _, _) in zip(
        RULE_CASES, results, strict=True
    ):
        assert legal_plies == plies - (not is_legal), text


def test_legality_and_last_position(raw, games):
    expected = []
    for row, boards, moves in games:
        plies = parse_plies(row["an"])
        expected.append(
            (
                row["src_row"],
                len(plies),
                len(moves),
                [*plies, None][len(moves)],
                boards[-1].placement(),
            )
        )
    assert tuples(reports.replay_legality(raw)) == sorted(expected)


def test_captured_pieces(raw, costs, games):
    counts = Counter(
        (
            2 - board.white,
            PIECE_CODES[move.piece],
            PIECE_CODES[board.pieces[move.victim_square].upper()],
        )
        for _, boards, moves in games
        for board, move in zip(boards, moves, strict=False)
        if move.victim_square
    )
    expected = [
        (*key, count, count * PIECE_COSTS[key[2]] if key[2] in PIECE_COSTS else None)
        for key, count in counts.items()
    ]
    assert tuples(reports.captured_pieces(raw, costs)) == sorted(expected)


def test_wins_with_less_material(raw, costs, games):
    expected = []
    for row, boards, moves in games:
        material = Counter()
        for piece in boards[-1].pieces.values():
            material[piece.isupper()] += PIECE_COSTS.get(PIECE_CODES[piece.upper()], 0)
        white, black = material[True], material[False]
        deficit = {"1-0": black - white, "0-1": white - black}.get(row["result"], 0)
        if deficit > 0 and len(moves) == len(parse_plies(row["an"])):
            expected.append(
                (
                    row["src_row"],
                    row["result"],
                    row["termination"],
                    white,
                    black,
                    deficit,
                )
            )
    assert expected
    assert tuples(reports.win_with_less_material(raw, costs)) == sorted(expected)


@pytest.mark.parametrize("min_games", [1, 5])
def test_position_explorer(raw, games, min_games):
    visits = defaultdict(dict)
    for row, boards, _ in games:
        if row["result"] in ("1-0", "1/2-1/2", "0-1"):
            for ply, board in enumerate(boards[1:], start=1):
                visits[board.placement(), 2 - board.white].setdefault(
                    row["src_row"], (ply, row["result"])
                )
    expected = []
    for position, by_game in visits.items():
        plies, results = zip(*by_game.values(), strict=True)
        if len(by_game) >= min_games:
            expected.append(
                (
                    *position,
                    len(by_game),
                    *map(results.count, ("1-0", "1/2-1/2", "0-1")),
                    min(plies),
                )
            )
    assert tuples(reports.position_explorer(raw, min_games)) == sorted(expected)


def test_position_explorer_bounds_partition_size(spark, monkeypatch):
    rng = random.Random(14)
    raw_df = create_df(
        spark,
        "raw_games",
        [raw_game(i, movetext(random_game(rng, 20))) for i in range(200)],
    )
    expected = tuples(reports.position_explorer(raw_df, 1))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 250)
    explorer_df = reports.position_explorer(raw_df, 1)
    assert tuples(explorer_df) == expected
    assert max(count_rows_per_partition(explorer_df)) < 500 < len(expected) / 4


def test_position_visits_are_aggregated_before_the_shuffle(spark):
    plies_expr = "array('Nf3', 'Nf6', 'Ng1', 'Ng8', 'Nf3') AS plies"
    visits_df = count_position_visits(
        spark.range(0, 1_000, 1, 1).selectExpr("id < 300 AS won", plies_expr)
    )
    expected = [
        (won, ply, 300 if won else 700) for won in (False, True) for ply in (1, 2, 3, 4)
    ]
    assert tuples(visits_df.select("won", "ply", "games")) == expected


def test_replay_peak_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    line = ["e4", "d5", "exd5", *["Nf6", "Nf3", "Ng8", "Ng1"] * 25]
    games = create_local_df(spark, [], "plies array<string>")
    monkeypatch.setattr(games, "mapInArrow", lambda map_fn, _: map_fn)

    def measure_peak_bytes(batch_size):
        batch = pa.record_batch({"plies": [line] * batch_size})
        map_fn = captures(games)
        tracemalloc.start()
        try:
            assert (
                sum(output_batch.num_rows for output_batch in map_fn(iter([batch])))
                == batch_size
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(10_000) < 1.5 * measure_peak_bytes(2_500)


def test_replay_results_are_independent_of_chunk_size(spark, costs, monkeypatch):
    texts = [None, SHORT_MATE, "", MOVETEXTS[4], "e4 d5 exd5 zz", SHORT_MATE] * 4
    raw_df = create_df(
        spark, "raw_games", [raw_game(i, an) for i, an in enumerate(texts)]
    )

    def collect_reports():
        report_dfs = reports.replay_legality(raw_df), reports.captured_pieces(
            raw_df, costs
        )
        return [*map(tuples, report_dfs), tuples(reports.position_explorer(raw_df))]

    expected = collect_reports()
    monkeypatch.setattr("plymill.board.replay.PLIES_AT_ONCE", 10)
    assert collect_reports() == expected


def test_check_marks(raw, games):
    expected = []
    for row, boards, _ in games:
        for ply, (token, board) in enumerate(
            zip(parse_plies(row["an"]), boards[1:], strict=False), start=1
        ):
            king_square = next(
                square
                for square, piece in board.pieces.items()
                if piece == "kK"[board.white]
            )
            correct_mark = int(board.is_attacked(king_square, not board.white)) and (
                1 if board.legal_moves() else 2
            )
            recorded_mark = {"+": 1, "#": 2}.get(token[-1], 0)
            if recorded_mark != correct_mark or (correct_mark and token[0] == "K"):
                expected.append(
                    (row["src_row"], ply, token, recorded_mark, correct_mark)
                )
    assert tuples(check_mark_findings(raw).drop("finding")) == sorted(expected)


def test_check_mark_finding_types(spark):
    # The check marks in the first game are synthetic.
    rows = [raw_game(0, "e4+ f6 Qh5 g6 Qxg6# hxg6 zz Qh5+"), raw_game(1, MOVETEXTS[4])]
    assert tuples(
        check_mark_findings(create_df(spark, "raw_games", rows)).select(
            "move_num", "move", "finding"
        )
    ) == [
        (1, "e4+", "false_mark"),
        (3, "Qh5", "missing_mark"),
        (5, "Qxg6#", "wrong_mark"),
        (35, "Kd2#", "erased_in_staging"),
    ]


def test_edit_search_matches_brute_force(spark):
    rng = random.Random(12)
    rows, expected = [], []
    for src_row in range(25):
        plies = random_game(rng, rng.randrange(4, 120))
        index = len(plies) - 3
        board = replay(plies[:index])[0][-1]
        rows.append((src_row, index, index, plies))
        candidates = [("delete", None, plies[index + 1 :])]
        for token in map(board.spell, board.legal_moves()):
            candidates += [
                ("insert", token, [token, *plies[index:]]),
                ("replace", token, [token, *plies[index + 1 :]]),
            ]
        expected += [
            (src_row, edit, token)
            for edit, token, rest in candidates
            if len(replay(rest, board)[1]) == len(rest)
        ]
    blocks_df = create_local_df(
        spark,
        rows,
        "src_row bigint, first_place int, last_place int, plies array<string>",
    )
    edits = find_legal_edits(blocks_df).collect()
    actual = [
        (row.src_row, row.edit, row.new_move and row.new_move.rstrip("+#"))
        for row in edits
    ]
    assert Counter(actual) == Counter(expected)


def test_repair_restores_most_corrupted_games(spark, games):
    rng = random.Random(13)
    valid_rows = [
        row
        for row, _, moves in games
        if row["src_row"] >= 0 and 30 <= len(moves) == len(parse_plies(row["an"]))
    ]
    # Synthetic corruption.
    faults = {
        "lost": lambda ply: [],
        "doubled": lambda ply: [ply, ply],
        "garbled": lambda ply: ["z" + ply],
    }
    originals, corrupted = {}, []
    for row, fault in zip(valid_rows, list(faults) * 30, strict=False):
        plies = parse_plies(row["an"])
        i = rng.randrange(len(plies) // 2)
        originals[row["src_row"]] = fault, [ply.rstrip("+#") for ply in plies]
        corrupted.append(
            raw_game(
                row["src_row"],
                movetext([*plies[:i], *faults[fault](plies[i]), *plies[i + 1 :]]),
            )
        )
    corrupted += [
        raw_game(-1, "1. e4 e5 2. ♘f3 ♞f6 3. Be2 Be7 4. 0-0 0-0 1-0"),
        raw_game(-2, "1. e4 zz 2. zz e5 1-0"),
        raw_game(
            -3, "1. e3 a6 2. Nf3 a5 3. Ng5 a4 4. Nxh7 a3 5. Nxf8 d5 6. exd5 Kxf8 1-0"
        ),
    ]

    raw_df = create_df(spark, "raw_games", corrupted + valid_rows[90:])
    repairs = {row.src_row: row for row in repair_damaged_games(raw_df).collect()}

    assert set(repairs) == {row["src_row"] for row in corrupted}
    assert (repairs[-1].edit, repairs[-1].repaired) == (
        "respell",
        "e4 e5 Nf3 Nf6 Be2 Be7 O-O O-O",
    )
    assert (repairs[-2].edit, repairs[-2].repaired, repairs[-2].alternatives) == (
        None,
        None,
        0,
    )
    assert repairs[-3][1:5] == ("replace", 1, "e3", "e4")
    restored = Counter()
    for src_row, (fault, original) in originals.items():
        plies = repairs[src_row].repaired.split()
        assert len(replay(plies)[1]) == len(plies)
        assert 0 < repairs[src_row].confidence <= 1
        restored[fault] += [ply.rstrip("+#") for ply in plies] == original
    assert (
        restored["doubled"] >= 29
        and restored["garbled"] >= 27
        and restored["lost"] >= 18
    ), restored


def test_repair_restores_late_plies_with_check_marks_and_handles_long_invalid_tokens(
    spark,
):
    long_mate = MOVETEXTS[4]
    # Synthetic corruption.
    cases = {
        SHORT_MATE.replace("Nd5#", "Nd9#"): SHORT_MATE,
        SHORT_MATE.replace("Bc4", "q" * 40): SHORT_MATE,
        SHORT_MATE.replace("Bc4", "q" * 4_000): SHORT_MATE,
        long_mate.replace("Rh2+", "Rh9+"): long_mate,
        long_mate.replace("Kd2#", "Kd9"): long_mate,
    }
    rows = [
        raw_game(i, an) for i, an in enumerate([*cases, *[SHORT_MATE, long_mate] * 60])
    ]
    repairs = (
        repair_damaged_games(create_df(spark, "raw_games", rows))
        .orderBy("src_row")
        .collect()
    )
    assert [row.repaired.split() for row in repairs] == [
        parse_plies(an) for an in cases.values()
    ]
    assert all(0.5 < row.confidence <= 1 for row in repairs)
