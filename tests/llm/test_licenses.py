import random
import re
import textwrap
from itertools import pairwise

import pytest

from plymill.llm.license_templates import TEMPLATES
from plymill.llm.licenses import find_license_matches, scan_licenses
from plymill.llm.queries import license_scan
from tests.llm.support import (
    LONG_TEXT,
    DEDUPLICATED_EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import tuples


def dice(text_a, text_b):
    a = set(pairwise(text_a.split()))
    b = set(pairwise(text_b.split()))
    return 2 * len(a & b) / (len(a) + len(b))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng, vocabulary = random.Random(1), words(120, 1)
    templates = [
        (f"L{size:03}", " ".join(vocabulary[:size]))
        for size in (2, 3, 4, 7, 13, 31, 60)
    ]
    docs = {
        i: " ".join(
            word for word in vocabulary[: i % 120] if i < 120 or rng.random() < 0.9
        )
        for i in range(360)
    }
    best_matches = {
        doc_id: min((-dice(text, template), name) for name, template in templates)
        for doc_id, text in docs.items()
    }
    expected = [
        (doc_id, name, -neg_score)
        for doc_id, (neg_score, name) in best_matches.items()
        if -neg_score >= threshold
    ]
    assert (
        tuples(find_license_matches(documents(spark, docs), templates, threshold))
        == expected
        != []
    )


def test_detects_licenses_at_file_paragraph_and_line_level(spark):
    longest_templates = {
        name: text
        for name, text in sorted(TEMPLATES, key=lambda template: len(template[1]))
    }
    mit, gpl = (
        textwrap.fill(" ".join(longest_templates[name].split()), 60)
        for name in ("MIT", "GPL-3.0")
    )
    # The copyright holder is fictional.
    docs = {
        1: f"MIT License\nCopyright (c) 2021 Example Holder\n{mit}",
        2: f"{textwrap.indent(gpl, '# ')}\n\n{generate_text(300, 2)}",
        3: f"{LONG_TEXT}\nLICENCED under CC BY-NC 4.0 https://example.org/by-nc",
        4: "© 2021 Example Holder. All rights reserved.\nThis file is released under the Apache License, Version 2.0",
        5: "They were released under the bridge, and the licence was never seen again.",
        6: "Released under\n\nthe ISC\nLicense",
        7: "All\nrights\nreserved\n" * 500,
    }
    actual = collect_by_id(scan_licenses(documents(spark, docs)))
    assert {doc_id: row.licenses for doc_id, row in actual.items()} == {
        1: ["MIT"],
        2: ["GPL-3.0"],
        3: ["CC-BY-NC-4.0"],
        4: ["Apache-2.0", "LicenseRef-All-Rights-Reserved"],
        5: [],
        6: ["ISC"],
        7: ["LicenseRef-All-Rights-Reserved"],
    }
    assert (actual[4].license, actual[4].dice, actual[5].license) == (
        "LicenseRef-All-Rights-Reserved",
        1,
        None,
    )


def test_handles_edge_cases_and_tied_templates(odd_docs, no_docs):
    templates = [
        ("B", "the greatest text"),
        ("A", "The greatest text!"),
        ("C", "a lesser text"),
        ("Blank", ""),
    ]
    actual = collect_by_id(scan_licenses(odd_docs, templates))
    assert actual.keys() == DEDUPLICATED_EDGE_CASE_ROWS.keys()
    assert {doc_id: row.licenses for doc_id, row in actual.items() if row.license} == {
        8: ["A"]
    }
    assert (
        scan_licenses(no_docs).isEmpty()
        and find_license_matches(odd_docs, []).isEmpty()
    )


def test_plan_uses_equi_joins_and_no_python_udfs(spark, sample_dir, plan_of):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan_of(license_scan(spark, sample_dir))
    )
