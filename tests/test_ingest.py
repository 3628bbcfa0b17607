import pytest

from plymill.ingest import filters
from plymill.ingest.rules import LoadRules
from tests.support import create_df, raw_game, tuples


def reasons(spark, rows, rules):
    flagged_df = filters.with_rejection_reason(
        create_df(spark, "raw_games", rows), rules
    )
    return [reason for _, reason in tuples(flagged_df.select("src_row", "reason"))]


def test_filter_boundaries(spark):
    cases = [
        ({"result": None, "termination": None}, None),
        ({"termination": "Unterminated"}, None),
        ({"result": "*", "an": None}, "unfinished"),
        ({"result": None, "termination": "Abandoned"}, "unfinished"),
        ({"termination": "Rules infraction"}, "unfinished"),
        ({"an": None}, "too_short"),
        ({"an": "\U0001d11e" * 50}, "too_short"),
        ({"an": "e" * 51}, None),
        ({"an": "[%clk 0:01:00]" * 5}, None),
        ({"an": "[%eval 0.2]" * 60}, "annotated"),
        ({"an": "é" * 540}, None),
        ({"an": "e" * 541}, "too_long"),
    ]
    rows = [raw_game(i, **overrides) for i, (overrides, _) in enumerate(cases)]
    assert reasons(spark, rows, LoadRules()) == [reason for _, reason in cases]


def test_openings_are_counted_after_other_filters_but_before_max_length(spark):
    rows = [
        raw_game(0, opening="A"),
        raw_game(1, "e" * 600, opening="A"),
        raw_game(2, opening="B"),
        raw_game(3, opening="B", result="*"),
        raw_game(4, opening=None),
    ]
    rules = LoadRules(opening_games=2, per_input_rows=None)
    assert reasons(spark, rows, rules) == [
        None,
        "too_long",
        "rare_opening",
        "unfinished",
        None,
    ]


def test_opening_threshold_scales_with_input_size():
    assert [
        LoadRules().min_opening_games(row_count)
        for row_count in (0, 1_600, 1_601, 800_000)
    ] == [0, 3, 4, 1_500]
