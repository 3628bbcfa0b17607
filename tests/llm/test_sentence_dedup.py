import random
import re
from itertools import accumulate, combinations

import pytest

from plymill.llm.sentence_dedup import SpanRule, remove_repeated_spans
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    DEDUPLICATED_EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import shrink_limits


def run_deduplication(spark, docs, *args, **kwargs):
    return dict(
        remove_repeated_spans(documents(spark, docs), *args, **kwargs).collect()
    )


def brute_force_deduplicate(sentences_by_id, rule):
    """Deduplicate by comparing sentence spans of every length, plus truncated long spans, with all earlier spans."""
    seen, texts = set(), {}
    for doc_id, sentences in sorted(sentences_by_id.items()):
        tokens = re.findall(r"\S+\s*", "".join(sentences))
        bounds = [0, *accumulate(len(sentence.split()) for sentence in sentences)]
        spans = {
            (start, end)
            for (i, start), (j, end) in combinations(enumerate(bounds), 2)
            if end - start
            >= (rule.min_words if j - i >= rule.sentences else rule.enough_words)
        }
        short_spans = [span for span in spans if span[1] - span[0] < rule.enough_words]
        spans |= {
            (bound, bound + rule.enough_words)
            for bound in set(bounds) - {start for start, _ in short_spans}
        }
        spans |= {
            (bound - rule.enough_words, bound)
            for bound in set(bounds) - {end for _, end in short_spans}
        }
        removed_positions = set()
        for start, end in sorted(
            span for span in spans if span[0] >= 0 and span[1] <= len(tokens)
        ):
            span_tokens = tuple(map(str.strip, tokens[start:end]))
            if span_tokens in seen:
                removed_positions.update(range(start, end))
            seen.add(span_tokens)
        texts[doc_id] = "".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
    return texts


@pytest.mark.parametrize("salted", [False, True])
def test_matches_brute_force(spark, monkeypatch, salted):
    if salted:
        shrink_limits(monkeypatch)
    rng = random.Random(salted)
    rule = SpanRule(sentences=3, min_words=9, enough_words=14)
    sentence_pool = [
        generate_text(size, size, per_sentence=99) + rng.choice(" \n")
        for size in (1, 2, 3, 4, 5, 6, 8, 15)
    ]
    corpus = {
        doc_id: rng.choices(sentence_pool, k=rng.randrange(14))
        for doc_id in rng.sample(range(-99, 99), 60)
    }
    texts = {doc_id: "".join(sentences) for doc_id, sentences in corpus.items()}
    assert (
        run_deduplication(spark, texts, rule)
        == brute_force_deduplicate(corpus, rule)
        != texts
    )


@pytest.mark.parametrize("per_sentence", [3, 12, 48, 99])
def test_removes_duplicate_passage_over_50_words_regardless_of_punctuation(
    spark, per_sentence
):
    passage = generate_text(51, "shared", per_sentence)
    boilerplate = "Home. Contact us. All rights reserved."
    docs = {
        i: f"{generate_text(30, i)}\n{passage}\n{generate_text(30, -i - 9)}\n{boilerplate}"
        for i in (1, 2)
    }
    docs[3] = passage.upper().replace(" ", "  ")
    assert run_deduplication(spark, docs) == {
        1: docs[1],
        2: docs[2].replace(f"{passage}\n", ""),
        3: "",
    }


def test_removes_embedded_duplicate_and_preserves_surrounding_text(spark):
    def embed_passage(doc_id, passage):
        return " ".join([*words(7, doc_id), *passage, *words(9, f"after {doc_id}")])

    docs, expected = {}, {}
    for per_sentence in (3, 12, 30, 48, 99):
        passage, duplicate_id = (
            generate_text(51, f"shared {per_sentence}", per_sentence).split(),
            100 + per_sentence,
        )
        docs |= {
            doc_id: embed_passage(doc_id, passage)
            for doc_id in (per_sentence, duplicate_id)
        }
        expected |= {
            per_sentence: docs[per_sentence],
            duplicate_id: embed_passage(duplicate_id, []),
        }
    assert run_deduplication(spark, docs) == expected


def test_removes_mid_sentence_duplicates_only_above_50_words(spark):
    docs, expected = {}, {}
    for i, (size, sentence_ends) in enumerate(
        [(51, [24]), (51, []), (68, [30, 38]), (200, []), (50, [24]), (50, [])]
    ):
        passage = [
            word + "." * (position in sentence_ends)
            for position, word in enumerate(words(size, f"shared {i}"), 1)
        ]
        for doc_id in (i, 100 + i):
            prefix = words(45, doc_id)
            suffix = words(45, f"after {doc_id}")
            docs[doc_id] = " ".join(prefix + passage + suffix)
            expected[doc_id] = (
                " ".join(prefix + suffix) if doc_id != i and size > 50 else docs[doc_id]
            )
    assert run_deduplication(spark, docs) == expected


@pytest.mark.parametrize("salted", [False, True])
def test_matches_sliding_window_search_on_unpunctuated_text(spark, monkeypatch, salted):
    if salted:
        shrink_limits(monkeypatch)
    rng, window_size = random.Random(salted), 9
    corpus = {
        i: rng.choices(words(1 + i % 4, "stock"), k=rng.randrange(39))
        for i in range(200)
    }
    corpus |= {200 + i: corpus[i] for i in range(20)}
    seen, expected = set(), {}
    for doc_id, tokens in corpus.items():
        removed_positions = set()
        for i in range(len(tokens) - window_size + 1):
            if (window := tuple(tokens[i : i + window_size])) in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(window)
        expected[doc_id] = "".join(
            f"{word} " for i, word in enumerate(tokens) if i not in removed_positions
        )
    texts = {
        doc_id: "".join(f"{word} " for word in tokens)
        for doc_id, tokens in corpus.items()
    }
    assert (
        run_deduplication(spark, texts, SpanRule(passage_words=window_size))
        == expected
        != texts
    )


def test_cjk_characters_count_as_words(spark):
    passage = "".join(chr(0x4E00 + i) + "。" * (i % 12 == 11) for i in range(36))
    assert run_deduplication(spark, {1: passage, 2: f"İİ。{passage}終"}) == {
        1: passage,
        2: "İİ。終",
    }


def test_drop_emptied_drops_fully_duplicated_documents_but_keeps_empty_inputs(spark):
    docs = {
        1: LONG_TEXT,
        2: f"\n {LONG_TEXT}",
        3: f"\U0001d11e new. {LONG_TEXT}",
        4: "",
    }
    assert run_deduplication(spark, docs, drop_emptied=True) == {
        1: LONG_TEXT,
        3: "\U0001d11e new. ",
        4: "",
    }


def test_handles_edge_cases(odd_docs, no_docs):
    result_df = remove_repeated_spans(odd_docs)
    assert result_df.columns == odd_docs.columns
    rows = collect_by_id(result_df)
    assert {
        doc_id: row.text for doc_id, row in rows.items()
    } == DEDUPLICATED_EDGE_CASE_ROWS
    assert {row[name] for row in rows.values() for name in CONFLICTING_COLUMNS} == {
        "extra"
    }
    assert remove_repeated_spans(no_docs).isEmpty()
