"""Array expressions for the operators that run without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kana and Han characters are written without spaces, so each counts as a word.
CJK_CHARACTER_PATTERN = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"
WORD_PATTERN = CJK_CHARACTER_PATTERN + r"|[\p{L}\p{M}\p{N}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once. Inside a lambda it would be computed for every element."""
    return F.transform(F.array(value), body)[0]


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def map_sliding_windows(
    values: Column, width: int, function: Callable[[list[Column], Column], Column]
) -> Column:
    """``function(window, position)`` for each run of ``width`` elements; empty if there are fewer.

    ``values`` is read many times, so it should be bound by ``let``.
    """
    starts = F.slice(values, 1, F.greatest(F.size(values) - (width - 1), F.lit(0)))
    return F.transform(
        starts,
        lambda first, at: function(
            [first, *(values[at + n] for n in range(1, width))], at
        ),
    )


def ngram_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` tokens."""
    return let(
        tokens,
        lambda bound: map_sliding_windows(
            bound, width, lambda window, _: F.xxhash64(*window)
        ),
    )
