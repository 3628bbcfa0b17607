"""Small hand-computed cases that catch bugs shared by a job and its reference SQL query."""

import re
from datetime import date

import pytest

from plymill.analytics import annotations, duplicates, games, lines, openings, players
from plymill.operators import sizing
from plymill.quality import headers
from tests.support import create_df, game, move, make_moves, movetext, raw_game, tuples


def archive(spark, *rows):
    return create_df(
        spark,
        "raw_games",
        [raw_game(i, **overrides) for i, overrides in enumerate(rows)],
    )


def test_tags_attach_to_the_preceding_ply(spark):
    an = "{ [%eval 9] } 1. e4!? { [%eval 0.125] [%eval 3] } { [%clk 1:02:03] } e5 [%eval 1] 2. Qh5{[%eval #-2]}g6 { x"
    assert tuples(
        annotations.annotated_moves(archive(spark, {"an": an}, {})).drop("src_row")
    ) == [
        (1, "e4", "!?", 13, None, 3_723),
        (2, "e5", None, None, None, None),
        (3, "Qh5", None, None, -2, None),
        (4, "g6", None, None, None, None),
        (5, "x", None, None, None, None),
    ]


def test_centipawn_loss_is_relative_to_the_moving_player(spark):
    an = "e4 {[%eval 0.2]} f6 {[%eval 3.2]} Nf3 {[%eval 4]} g5 {[%eval #1]} Qh5 {[%eval 0]}"
    raw_df = archive(spark, {"an": an, "white_elo": 1599, "black_elo": None})
    assert tuples(annotations.blunders_by_piece(raw_df)) == [
        (None, 6, 1, 1, 300.0),
        (1_400, 5, 1, 0, 0.0),
    ]


def test_time_spent_includes_the_increment(spark):
    an = "e4 {[%clk 0:01:00]} e5 {[%clk 0:01:00]} Nf3 {[%clk 0:00:59]} Nc6 {[%clk 0:00:05]}"
    raw_df = archive(
        spark, {"an": an, "time_control": "60+2"}, {"an": an, "time_control": "-"}
    )
    assert tuples(annotations.clock_usage(raw_df)) == [("60+2", 1, 2, 30.0, 1)]


def test_minimax_selects_the_best_line_for_each_side(spark):
    rows = [
        ("e4 e5 Nf3", "1-0"),
        ("e4 e5 f4", "0-1"),
        ("e4 c5", "1/2-1/2"),
        *[("e4 e6", "1/2-1/2")] * 2,
    ]
    raw_df = archive(spark, *({"an": an, "result": result} for an, result in rows))
    assert tuples(
        lines.minimax(lines.opening_tree(raw_df, min_games=1)).filter("depth < 3")
    ) == [
        ("e4", 1, 0.5, "e6"),
        ("e4 c5", 2, 0.5, None),
        ("e4 e5", 2, 1.0, "Nf3"),
        ("e4 e6", 2, 0.5, None),
    ]


def test_novelties_are_found_at_any_depth(spark):
    prefix = ["Nf3", "Nf6", "Ng1", "Ng8"] * 500
    sequences = [
        [*prefix, "e4"],
        [*prefix, "d4", "d5"],
        [*prefix, "d4"],
        ["Nf3", "d5"],
        ["e4"],
        [],
    ]
    raw_df = archive(spark, *({"an": movetext(plies)} for plies in sequences))
    assert tuples(lines.opening_novelties(raw_df)) == [
        (0, 0, None, "Nf3"),
        (1, 2_000, 0, "d4"),
        (2, 2_001, 1, None),
        (3, 1, 0, "d5"),
        (4, 0, None, "e4"),
    ]


def test_openings_are_grouped_transitively_by_transposition(spark):
    rows = [
        ("C", "a b c d e f g h"),
        ("B", "c b a h e f g d"),
        ("B", "a a b b c c d d"),
        ("A", "b b a a d d c c"),
    ]
    raw_df = archive(
        spark,
        *(
            {"opening": opening, "an": an}
            for opening, an in [*rows, ("D", "b a c d e f g h")]
        ),
    )
    assert tuples(openings.transposition_groups(raw_df)) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
    ]


def test_rolling_window_spans_seven_calendar_days(spark):
    opening_days = [("A", 1), ("B", 2), ("A", 7), ("A", 8)]
    rows = [
        game(i, opening=opening, utcdate=date(2021, 2, day))
        for i, (opening, day) in enumerate(opening_days)
    ]
    trends_df = openings.opening_trends(
        create_df(spark, "loaded_games", rows * 2)
    ).filter("opening = 'A'")
    assert [row[-2:] for row in tuples(trends_df)] == [(1, 1.0), (2, 2 / 3), (2, 2 / 3)]


def test_player_strength_after_one_iteration(spark):
    raw_df = archive(
        spark,
        {},
        {},
        {"result": "1/2-1/2"},
        {"black": "ann"},
        {"black": None},
        {"result": "*"},
    )
    assert tuples(players.player_strength(raw_df, iterations=1)) == [
        ("ann", 3, 2.5, 1.4),
        ("bo", 3, 0.5, 0.6),
    ]


def test_duplicate_detection_distinguishes_null_from_empty_string(spark):
    raw_df = archive(
        spark,
        {"eco": None},
        {"eco": ""},
        {"time_control": ""},
        {"eco": None},
        {"eco": None},
    )
    assert tuples(duplicates.duplicate_games(raw_df)) == [(3, 0, 2), (4, 0, 3)]


@pytest.fixture
def damaged_game(spark):
    """Return games and moves where ply 4 is missing, ply 5 has a null token and ply 2 has a conflicting duplicate."""
    rows = make_moves(1, ["e4", "dxe4", "Nxe4", "lost", None, "Qxd1"], first_id=10)
    rows = [*rows[:3], {**rows[4], "capture": True}, rows[5], move(20, 1, 2, "d5")]
    return create_df(spark, "loaded_games", [game(1), game(2, result=None)]), create_df(
        spark, "loaded_moves", rows
    )


def test_movetext_is_rebuilt_from_the_first_record_per_ply(damaged_game):
    assert tuples(games.rebuild_movetext(*damaged_game)) == [
        (1, "1. e4 dxe4 2. Nxe4 3. -- Qxd1 1-0", 5),
        (2, "*", 0),
    ]


def test_missing_ply_ends_capture_streak(damaged_game):
    assert tuples(games.capture_streaks(damaged_game[1])) == [
        (1, 2, 2, "dxe4 Nxe4"),
        (1, 5, 2, "-- Qxd1"),
    ]


def test_reports_unmapped_events_and_opening_spelling_variants(spark):
    variants = [
        ("Réti", " Blitz "),
        ("Réti", "BLITZ"),
        ("Réti", "Rapid"),
        (" RETI ", None),
        ("Retis", None),
    ]
    raw_df = archive(
        spark, *({"opening": opening, "event": event} for opening, event in variants)
    )
    assert tuples(headers.unmapped_events(raw_df)) == [
        ("BLITZ", 1, "Blitz"),
        ("Rapid", 1, None),
    ]
    assert tuples(headers.opening_spelling_variants(raw_df)) == [
        (" RETI ", 1, "Réti", 2),
        ("Réti", 1, "Réti", 2),
    ]


def test_drift_is_total_variation_distance(spark):
    baseline_df = create_df(spark, "loaded_games", [game(1), game(2, event="Bullet")])
    batch_df = create_df(
        spark, "loaded_games", [game(3), game(4), game(5), game(6, event=None)]
    )
    assert tuples(
        headers.measure_drift(baseline_df, batch_df, ["event", "result"])
    ) == [("event", 0.5, 1, 1), ("result", 0.0, 0, 0)]


def test_sequence_counting_bounds_partition_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 25)
    # The synthetic last ply gives each game a unique sequence.
    raw_df = archive(
        spark,
        *({"an": movetext(["e4", "e5", "Nf3", "Nc6", f"z{i:03}"])} for i in range(100)),
    )
    top_df = openings.top_move_sequences(raw_df, 3)
    top_df.explain()
    *_, sum_partitions, count_partitions = re.findall(
        r"Exchange .*, (\d+)\), ", capsys.readouterr().out
    )
    assert min(int(sum_partitions), int(count_partitions)) >= 300 / 25
    assert tuples(top_df.drop("opening")) == [
        (1, "e4 e5 Nf3", 100),
        (2, "e5 Nf3 Nc6", 100),
        (3, "Nf3 Nc6 z000", 1),
    ]
