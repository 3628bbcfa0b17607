import hashlib
import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plymill.llm.bpe import BytePairTokenizer, detokenize, tokenize
from plymill.llm.inputs import VOCABULARY_FILE, read_tokenizer
from plymill.llm.queries import bpe_round_trip
from plymill.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id
from tests.support import read_rows

FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "aaa",
    "é",
    "12",
    ".",
]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map("".join)
)
def test_encode_matches_reference_tokenizer(tokenizer, library, text):
    token_ids = tokenizer.encode(text).tolist()
    assert token_ids == library.encode(text, add_special_tokens=False).ids
    assert tokenizer.decode(token_ids) == text


def test_unicode_character_classes_match_reference_tokenizer(tokenizer, library):
    # After a letter or number, 's is a single token. Otherwise the apostrophe is grouped with the preceding character.
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(code)}'s" for code in code_points[i : i + 16])
        for i in range(0, len(code_points), 16)
    ]
    for text, expected in zip(
        texts, library.encode_batch(texts, add_special_tokens=False), strict=True
    ):
        assert tokenizer.encode(text).tolist() == expected.ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_300), max_size=8))
def test_decode_matches_reference_tokenizer(tokenizer, library, token_ids):
    assert tokenizer.decode(token_ids) == library.decode(
        token_ids, skip_special_tokens=False
    )


def test_round_trip_digests_on_sample_data(spark, sample_dir, library):
    actual = collect_by_id(bpe_round_trip(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        token_ids = library.encode(row["text"], add_special_tokens=False).ids
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed, row["text"].encode())
        ]
        assert list(actual[row["doc_id"]][1:]) == [len(token_ids), *digests]


def test_round_trip_handles_edge_cases(spark, odd_docs, no_docs, tokenizer, library):
    encoded_df = tokenize(odd_docs, tokenizer)
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert [
        tuple(row) for row in detokenize(encoded_df, tokenizer).collect()
    ] == expected
    for row, (_, text) in zip(encoded_df.collect(), expected, strict=True):
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            library.encode(text).ids,
            len(row.token_ids),
            text,
        )
    invalid_df = create_local_df(
        spark, [(1, None), (2, [None, -5, 64])], "doc_id bigint, token_ids array<int>"
    )
    assert dict(detokenize(invalid_df, tokenizer).collect()) == {1: "", 2: "a"}
    assert tokenize(no_docs, tokenizer).isEmpty()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
