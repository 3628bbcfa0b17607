"""Language-independent document features that distinguish prose from menus, all-caps text, noise and repetition."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from plymill.llm.documents import select_texts
from plymill.llm.rows import map_rows

_CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digits",
    "spaces",
    "stops",
    "exclamations",
    "symbols",
)
FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "wordless_tokens",
    "stutter",
    "repeated_pairs",
    "repeated_lines",
)


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        name = "upper_case" if character.isupper() else "lower_case"
    elif character.isdigit() or character.isspace():
        name = "digits" if character.isdigit() else "spaces"
    else:
        name = (
            "stops"
            if character in ".,;:'\"()-’“”、。，"
            else "exclamations" if character in "!?" else "symbols"
        )
    return _CHARACTER_CLASSES.index(name)


# Character class of each BMP code point. Higher code points, mostly emoji, clip to the last entry, a symbol.
_CHARACTER_CLASS_LOOKUP = np.array(
    [_classify_character(chr(code)) for code in range(0x10000)], np.uint8
)


def compute_features(text: str) -> np.ndarray | None:
    """Return the ``FEATURES`` vector of a text, or None if it is blank. All but the log features are fractions."""
    words = text.lower().encode().split()
    if not words:
        return None
    char_classes = _CHARACTER_CLASS_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    bigram_hashes = np.sort(hashes[:-1] * 3 + hashes[1:])
    lines = [line for line in text.splitlines() if line.strip()]

    # Dropping punctuation and symbols leaves one word for each token that contains a letter or a digit.
    space_class = _CHARACTER_CLASSES.index("spaces")
    in_word = np.concatenate(
        [[False], char_classes[char_classes <= space_class] != space_class]
    )
    num_alnum_words = np.count_nonzero(in_word[1:] & ~in_word[:-1])
    return np.array(
        [
            *np.bincount(char_classes, minlength=len(_CHARACTER_CLASSES)) / len(text),
            math.log(len(words)),
            math.log(len(text) / len(words)),
            max(1 - num_alnum_words / len(words), 0),
            np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
            np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]) / len(words),
            (len(lines) - len(set(lines))) / max(len(lines), 1),
        ]
    )


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for every row. ``features`` is null for null, empty or blank text."""
    schema = "doc_id bigint, features array<double>"
    return map_rows(
        select_texts(docs),
        lambda doc_id, text: (doc_id, compute_features(text)),
        schema,
    )
