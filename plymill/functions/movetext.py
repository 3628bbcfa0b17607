"""Column expressions for movetext, such as ``1. e4 e5 2. Nf3 { a comment } Nc6 1-0``.

Movetext is parsed in two ways. The load uses *tokens*: the text split on single spaces after removing
move numbers and the result, so that malformed values reach the warehouse tests. Analytics use
*plies*: only the words that can be moves, without comments and evaluation marks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the move numbers and results that the load strips from movetext.
MOVE_NUMBER_OR_RESULT_PATTERN = r"[0-9]+\. | 1-0| 0-1| 1/2-1/2| \*"

COMMENT_PATTERN = r"\{[^}]*+\}"
_PLY_PATTERN = r" ([A-Za-z][^ ]*(?<![!?]))"
_MAX_BYTES_PER_CHARACTER = 4


def is_longer_than(movetext: Column, num_chars: int) -> Column:
    """Check whether the movetext has more than ``num_chars`` characters.

    Counting characters scans every byte, so it is done only when the byte length is inconclusive.
    """
    size = F.octet_length(movetext)
    return (size > num_chars) & (
        (size > _MAX_BYTES_PER_CHARACTER * num_chars) | (F.length(movetext) > num_chars)
    )


def clean(movetext: Column) -> Column:
    """Strip move numbers and the result from movetext."""
    return F.regexp_replace(movetext, MOVE_NUMBER_OR_RESULT_PATTERN, "")


def tokens(cleaned_text: Column) -> Column:
    """Split cleaned movetext into tokens, including empty ones."""
    return F.split(cleaned_text, " ")


def token_count(cleaned_text: Column) -> Column:
    """Return the size of ``tokens(cleaned_text)`` without building the array."""
    return (
        F.octet_length(cleaned_text)
        - F.octet_length(F.replace(cleaned_text, F.lit(" ")))
        + 1
    )


def plies(movetext: Column) -> Column:
    """Extract words outside comments that start with an ASCII letter, stripping trailing ``!`` and ``?``."""
    uncommented = F.when(
        movetext.contains("{"), F.regexp_replace(movetext, COMMENT_PATTERN, " ")
    ).otherwise(movetext)
    return F.regexp_extract_all(
        F.concat_ws(" ", F.lit(""), uncommented), F.lit(_PLY_PATTERN), 1
    )


def line(game_plies: Column, depth: Column | int) -> Column:
    """Join the first ``depth`` plies with spaces."""
    return F.array_join(F.slice(game_plies, 1, depth), " ")


def ply_ngrams(game_plies: Column, n: int) -> Column:
    """Return all overlapping n-grams of ``n`` plies as space-separated strings."""
    start_plies = F.slice(
        game_plies, 1, F.greatest(F.size(game_plies) - (n - 1), F.lit(0))
    )
    return F.transform(
        start_plies,
        lambda ply, idx: F.concat_ws(
            " ", ply, *(game_plies[idx + offset] for offset in range(1, n))
        ),
    )


def result_token(movetext: Column) -> Column:
    """Return the last word of the movetext, which should be the result, or an empty string if there is none."""
    return F.substring_index(F.rtrim(movetext), " ", -1)
