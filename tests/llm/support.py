"""Helpers for building small synthetic test corpora."""

import random
import string

import pyarrow as pa

from plymill.sources.tables import create_local_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "count",
    "hash",
    "id",
    "size",
    "score",
    "row",
    "listed_id",
    "cut_spans",
    "removed_spans",
    "a.b",
)


def words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8)))
        for _ in range(count)
    ]


def generate_text(word_count, seed, per_sentence=12):
    """Generate ``word_count`` random words grouped into sentences. Different seeds produce different words."""
    tokens = words(word_count, seed)
    sentences = (
        " ".join(tokens[i : i + per_sentence])
        for i in range(0, word_count, per_sentence)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs or a dict."""
    return create_local_df(
        spark,
        list(rows.items() if isinstance(rows, dict) else rows),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df):
    table = df.toArrow()
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array(["extra"] * table.num_rows, pa.string())
        )
    return df.sparkSession.createDataFrame(table)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


LONG_TEXT = generate_text(100_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, "x" * 50_000),
    (6, "1," * 20_000 + "!" * 20_000),
    (7, generate_text(70, 7)),
    (7, generate_text(70, 7)),
    (8, "a lesser text"),
    (8, "the greatest text"),
    (8, None),
    (-(2**63), "\0 \U0001d11e 中文。"),
    (None, generate_text(70, "no id")),
]
DEDUPLICATED_EDGE_CASE_ROWS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
} | {8: "the greatest text"}
