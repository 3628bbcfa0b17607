"""Tests for benchmark decontamination. The questions are synthetic and not taken from any benchmark."""

import pytest

from plymill.llm.decontamination import (
    summarize_contamination,
    drop_contaminated,
    find_leaks,
)
from plymill.llm.queries import benchmark_contamination
from plymill.sources.tables import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    DEDUPLICATED_EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import read_rows, shrink_limits, tuples

QUESTION_TEMPLATE = "{} walks {} {} to the Straße with {} and then {} walks {} {} more. How far ahead of {} is {} by now?"
QUESTION = QUESTION_TEMPLATE.format("Ann", 3, "km", "Bo", "Ann", 4, "km", "Bo", "Ann")
SERIES = "2 3 5 7 11 13 17 19 23 29 31 37 41"


def benchmark(spark, *rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def embed_passage(passage, seed=0):
    return f"{generate_text(40, seed)} and so {passage} {generate_text(40, seed + 1)}"


@pytest.mark.parametrize("too_large_to_broadcast", [False, True])
def test_distinguishes_reparameterized_questions_from_structurally_similar_text(
    spark, monkeypatch, too_large_to_broadcast
):
    if too_large_to_broadcast:
        shrink_limits(monkeypatch)
    renamed = QUESTION_TEMPLATE.format(
        "Maria", "twelve", "miles", "Tom", "Maria", "1,200.5", "miles", "Tom", "Maria"
    )
    swapped = QUESTION_TEMPLATE.format("Bo", 3, "km", "Ann", "Bo", 4, "km", "Ann", "Bo")
    docs = {
        1: embed_passage(QUESTION),
        2: embed_passage(QUESTION.upper().replace(" ", " ,\n")),
        3: embed_passage(renamed),
        4: embed_passage(renamed) + embed_passage(swapped),
        5: embed_passage(QUESTION.replace("and then", "and only then")),
        6: embed_passage(SERIES),
        7: embed_passage(
            QUESTION_TEMPLATE.format(
                "Maria", 3, "km", "Tom", "Eve", 4, "kg", "Joe", "Ida"
            )
        ),
        8: embed_passage(
            QUESTION_TEMPLATE.format(
                "Tom", 3, "km", "Tom", "Tom", 4, "kg", "Tom", "Tom"
            )
        ),
        9: embed_passage(" ".join(map(str, range(100, 140)))),
        10: embed_passage("How far ahead of Bo is Ann by now?"),
    }
    leaks = collect_by_id(
        find_leaks(
            documents(spark, docs), benchmark(spark, (50, QUESTION), (51, SERIES))
        )
    )
    assert {doc_id: row[1:] for doc_id, row in leaks.items()} == {
        1: (50, 1.0, 0),
        2: (50, 1.0, 0),
        3: (50, 1.0, 9),
        4: (50, 1.0, 9),
        5: (50, 1.0, 0),
        6: (51, 1.0, 0),
    }


def test_exact_13_gram_match_is_a_leak_regardless_of_item_length(spark):
    tokens = [
        *words(20, "start"),
        "7",
        *words(20, "middle"),
        "Ann",
        "met",
        "Ann",
        *words(15, "end"),
    ]
    excerpts = {
        1: tokens[:29],
        2: tokens[14:27],
        3: [*tokens[28:41], "Eve", "met", "Ida"],
        4: tokens[14:26],
        5: [*tokens[10:20], "8", *tokens[21:31]],
        6: [*tokens[:10], "other", *tokens[11:21]],
    }
    docs_df = documents(
        spark,
        {
            doc_id: embed_passage(" ".join(excerpt))
            for doc_id, excerpt in excerpts.items()
        },
    )
    assert collect_by_id(
        find_leaks(docs_df, benchmark(spark, (1, " ".join(tokens))))
    ).keys() == {1, 2, 3}


def test_matches_substring_search_on_sample_data(spark, sample_dir):
    items = {
        row["item_id"]: row["text"].casefold()
        for row in read_rows(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: row["text"].casefold()
        for row in read_rows(sample_dir, "documents")
    }
    actual = collect_by_id(benchmark_contamination(spark, sample_dir))
    expected = {
        doc_id: sorted(key for key, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    assert {doc_id: row.item_ids for doc_id, row in actual.items()} == expected
    assert any(expected.values()) and all(
        row.contaminated == bool(row.item_ids) for row in actual.values()
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_docs):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items_df = benchmark(
        spark,
        (1, suffix),
        (1, suffix),
        (None, generate_text(70, 7)),
        (2, None),
        (3, ""),
        (4, "the greatest"),
    )
    actual = collect_by_id(
        summarize_contamination(odd_docs, with_conflicting_columns(items_df))
    )
    assert actual.keys() == DEDUPLICATED_EDGE_CASE_ROWS.keys()
    assert {
        doc_id: row.item_ids for doc_id, row in actual.items() if row.contaminated
    } == {4: [1], 7: []}


def test_handles_empty_inputs(spark, no_docs):
    assert summarize_contamination(no_docs, benchmark(spark, (1, QUESTION))).isEmpty()
    assert tuples(
        drop_contaminated(documents(spark, {1: QUESTION}), benchmark(spark))
    ) == [(1, QUESTION)]
