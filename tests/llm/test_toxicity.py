"""Toxicity scoring tests. The insults and their obfuscated variants are synthetic test data."""

import pytest

from plymill.llm.lexicon import Lexicon, normalise_words
from plymill.llm.queries import toxicity_scores
from plymill.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from plymill.sources.tables import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows

LEXICON = Lexicon(
    {"idiot*": 2.0, "loser": 1.0, "trash": 1.0, "shut up": 0.5},
    ["trash can", "idiot proof"],
)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!!", ["idiot*"]),
        ("1d10t, l0$3r and tr@sh", ["idiot*", "loser", "trash"]),
        ("1oser", ["loser"]),
        ("l\N{CYRILLIC SMALL LETTER O}s\N{GREEK SMALL LETTER EPSILON}r", ["loser"]),
        ("\N{FULLWIDTH LATIN CAPITAL LETTER T}ra\N{ZERO WIDTH SPACE}sh", ["trash"]),
        ("Shut\n...up", ["shut up"]),
        ("Come closer, the file was trashed", []),
        ("An idiot-proof trash can", []),
        ("You trash, use the trash can", ["trash"]),
    ],
)
def test_lexicon_matches_obfuscated_terms_and_skips_exceptions(text, terms):
    assert sorted(LEXICON.evidence(text)) == terms


def test_normalisation_preserves_numbers():
    assert normalise_words("Room 1055, $13!") == ["room", "1055", "13"]


def test_score_increases_with_matches_and_decreases_with_length():
    texts = [
        generate_text(200, 1),
        f"{generate_text(2_000, 1)} loser",
        f"{generate_text(200, 1)} loser",
        f"{generate_text(200, 1)} loser loser idiot",
    ]
    scores = [LEXICON.score(LEXICON.evidence(text)) for text in texts]
    assert 0 == scores[0] < scores[1] < scores[2] < scores[3] < 1


def test_words_that_only_cooccur_with_toxic_terms_get_no_weight(spark):
    texts = {i: generate_text(50, i) for i in range(200)}
    texts |= {
        i: f"{generate_text(50, i)} {'grobble' if i % 2 else 'snerk'}"
        for i in range(200, 240)
    }
    texts |= dict.fromkeys(range(240, 270), f"{generate_text(50, 'copied')} grobble")
    lexicon = learn_lexicon(
        documents(spark, texts), labels(spark, [(i, int(i >= 200)) for i in texts])
    )
    assert sorted(lexicon.weights) == ["grobble", "snerk"]


@pytest.mark.parametrize(
    ("options", "near_copies"), [({}, True), ({"max_terms": 20}, False)]
)
def test_rare_toxic_term_is_learned_despite_duplicate_documents(
    spark, options, near_copies
):
    duplicate_text = generate_text(11_000, "copied")
    texts = {i: generate_text(50, i) for i in range(200)}
    texts |= {i: f"{generate_text(50, i)} snerk" for i in range(200, 206)}
    texts |= {
        i: f"{duplicate_text} {i if near_copies else ''}" for i in range(206, 216)
    }
    labels_df = labels(spark, [(i, int(i >= 200)) for i in texts])
    assert (
        "snerk" in learn_lexicon(documents(spark, texts), labels_df, **options).weights
    )


def test_held_out_accuracy_on_the_sample(spark, large_sample_dir):
    scored = collect_by_id(toxicity_scores(spark, large_sample_dir))
    held_out = [
        row
        for row in read_rows(large_sample_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        predictions = [
            scored[row["doc_id"]].predicted for row in held_out if row["toxic"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_edge_case_rows_are_scored_and_filtered(odd_docs, no_docs):
    last_word = LONG_TEXT.split()[-1].rstrip(".").lower()
    lexicon = Lexicon({last_word: 100.0})
    rows = score_toxicity(odd_docs, lexicon).collect()
    assert [(row.doc_id, row.terms) for row in rows if row.score] == [(4, [last_word])]
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert drop_toxic(odd_docs, lexicon).collect() == [
        row for row in odd_docs.collect() if row.doc_id != 4
    ]
    assert (
        score_toxicity(no_docs, lexicon).isEmpty()
        and drop_toxic(no_docs, lexicon).isEmpty()
    )


def test_learn_lexicon_handles_edge_case_labels(spark, odd_docs, no_docs):
    labels_df = with_conflicting_columns(
        labels(spark, [(1, 1), (2, 1), (7, 0), (7, 1), (8, None), (None, 1), (99, 1)])
    )
    for docs_df in (odd_docs, no_docs):
        lexicon = learn_lexicon(docs_df, labels_df)
        assert not lexicon.weights and lexicon.score(lexicon.evidence("anything")) < 0.1
