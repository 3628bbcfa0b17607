from datetime import date

from pyspark.sql import functions as F

from plymill.functions import csv_line, headers, movetext, notation
from plymill.sources.tables import create_local_df


def evaluate(spark, expression, cases):
    df = create_local_df(spark, [(text,) for text in cases], "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())


def as_struct(columns):
    return F.struct(*columns.values())


def test_move_codes(spark):
    cases = {
        "e4": (0, 6, False, 0, 0),
        "bxc6": (0, 6, True, 0, 0),
        "Bxc6": (0, 4, True, 0, 0),
        "Nbd7": (0, 5, False, 0, 0),
        "Re8#": (0, 3, False, 0, 2),
        "Qa4xd1+": (0, 2, True, 0, 1),
        "a1=R": (0, 6, False, 3, 0),
        "fxg1=N+": (0, 6, True, 5, 1),
        "e8=N=Q": (0, 6, False, 2, 0),
        "Kd2#": (0, 1, False, 0, 2),
        "O-O+": (1, 1, False, 0, 1),
        "O-O-O#": (2, 1, False, 0, 2),
        "O-O+#": (0, 1, False, 0, 2),
        "0-0": (0, 6, False, 0, 0),
        "Nf3+!": (0, 5, False, 0, 0),
        "": (0, 6, False, 0, 0),
        None: (0, 6, False, 0, 0),
    }
    assert (
        evaluate(spark, lambda move: as_struct(notation.move_codes(move)), cases)
        == cases
    )


def test_parses_move_components(spark):
    all_nulls = (None,) * 4
    cases = {
        "e4": ("", None, None, None),
        "fxg1=N+": ("", "x", "=N", "+"),
        "Qa4xd1#": ("Q", "x", None, "#"),
        "Nabxc3": ("N", "bx", None, None),
        "O-O+": all_nulls,
        "zNxf3+": all_nulls,
        "e4\n": all_nulls,
    }
    assert evaluate(spark, lambda move: as_struct(notation.parts(move)), cases) == cases


def test_well_formed_tokens(spark):
    cases = dict.fromkeys(["e4", "R1e2", "c8=B#", "O-O-O+"], True)
    cases |= dict.fromkeys(
        [None, "", "E4", "0-0", "zNc6", "Nf3!?", " e4", "e4\n", "e9", "c8=K"], False
    )
    assert evaluate(spark, notation.is_well_formed, cases) == cases


def test_malformed_text_is_kept_in_tokens_and_dropped_from_plies(spark):
    text = "1. e4!?  e5 { a 2. b } 2... ♘f3 1/2-1/2"
    tokens = evaluate(spark, lambda an: movetext.tokens(movetext.clean(an)), [text])
    assert tokens[text] == ["e4!?", "", "e5", "{", "a", "b", "}", "2...", "♘f3"]
    cases = {
        text: ["e4", "e5"],
        "e4{x}e5 { open": ["e4", "e5", "open"],
        "a?b?": ["a?b"],
        "": [],
        None: [],
    }
    assert evaluate(spark, movetext.plies, cases) == cases


def test_date_parsing_rejects_invalid_dates_and_formats(spark):
    cases = {"2020.02.29": date(2020, 2, 29)}
    cases |= dict.fromkeys(
        ["2021.02.29", "2021-03-05", "2021.3.5", " 2021.03.05", "????.??.??", None]
    )
    assert evaluate(spark, headers.played_on, cases) == cases


def test_event_mapping_is_whitespace_sensitive(spark):
    cases = {
        " Correspondence ": "Classical",
        "Blitz tournament ": "Blitz",
        "Bullet tournament ": None,
        "Blitz": None,
    }
    assert evaluate(spark, headers.event_class, cases) == cases


def test_csv_fields(spark):
    long_field = 'a"' * 20_000
    cases = {
        'a,"b,""c""",,""': ["a", 'b,"c"', "", ""],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        **dict.fromkeys(['a"b', '"a', '"a"b', ' "a"']),
    }
    assert (
        evaluate(
            spark,
            lambda line: F.transform(csv_line.fields(line), csv_line.unquote),
            cases,
        )
        == cases
    )
