"""Tests for the corpus pipeline. The corpus, toxic phrases and benchmark are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plymill.llm.inputs import read_tokenizer
from plymill.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DEDUPLICATED_EDGE_CASE_ROWS,
    collect_by_id,
    generate_text,
)

PASSAGE = generate_text(60, "passage")
QUESTION = generate_text(30, "question")
CLEAN = {doc_id: generate_text(90, doc_id) for doc_id in range(100, 130)}
CORPUS = {
    **CLEAN,
    **{doc_id: f"{generate_text(60, doc_id)} You grobble." for doc_id in range(10, 30)},
    # This text and passage first appear in toxic documents, which are dropped, so deduplication keeps the next copies.
    30: f"{generate_text(200, 'original')} You grobble.",
    31: f"{PASSAGE}\n{generate_text(90, 31)} You grobble.",
    40: generate_text(200, "original"),
    41: f"{generate_text(200, 'original')} One more sentence.",
    50: f"{generate_text(90, 50)}\n{PASSAGE}",
    51: f"{PASSAGE}\n{generate_text(90, 51)}",
    52: PASSAGE,
    60: f"{generate_text(90, 60)} {QUESTION}",
}
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def write_inputs(path, **rows_by_table):
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{name}.parquet")
    return str(path)


@pytest.fixture
def data_dir(tmp_path):
    return write_inputs(
        tmp_path,
        documents=[(doc_id, text, len(text)) for doc_id, text in CORPUS.items()],
        labels=[(doc_id, int("grobble" in text)) for doc_id, text in CORPUS.items()],
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    encoded = collect_by_id(corpus_pipeline.run(spark, data_dir))
    tokenizer = read_tokenizer()
    texts = {doc_id: tokenizer.decode(row.token_ids) for doc_id, row in encoded.items()}
    assert texts == CLEAN | {40: CORPUS[40], 50: CORPUS[50], 51: generate_text(90, 51)}


def test_passage_deduplication_updates_n_chars(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, data_dir)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert all(row.n_chars == len(row.text) for row in deduplicated_df.collect())


def test_stages_preserve_edge_case_rows_and_schema(spark, odd_docs, data_dir):
    *filter_stages, (_, tokenize_stage) = corpus_pipeline.STAGES
    docs_df = odd_docs
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == odd_docs.dtypes
    extra_values = ("extra",) * len(CONFLICTING_COLUMNS)
    assert {key: row[1:] for key, row in collect_by_id(docs_df).items()} == {
        k: (v, *extra_values) for k, v in DEDUPLICATED_EDGE_CASE_ROWS.items()
    }
    assert {
        key
        for key, row in collect_by_id(tokenize_stage(spark, docs_df, data_dir)).items()
        if not row.n_tokens
    } == {1, 2}


def test_empty_inputs_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path)).isEmpty()
