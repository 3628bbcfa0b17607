"""General-purpose column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition, or ``default``."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build a constant array from JSON. ``lit`` would need one expression and one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Catalyst inlines an aliased expression into every downstream filter on it and pushes those filters
    towards the scan. It cannot push them through a generator, so the expression is evaluated once,
    in the ``select`` that defines it.
    """
    return F.explode(F.array(expression))


def row_hash(*columns: Column) -> Column:
    """Compute a 64-bit hash of the columns. Null flags are included because ``xxhash64`` skips nulls."""
    return F.xxhash64(*columns, *(column.isNull() for column in columns))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 32-byte SHA-256 digest of the columns that distinguishes nulls from empty strings."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
