"""Column expressions for strict parsing of a single CSV line.

Spark's CSV source silently repairs unescaped quotes and applies one header to all files. Neither
suits uploads: each file has its own column layout, and malformed lines must be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plymill.functions.common import is_full_match

# A field is either fully quoted, with inner quotes escaped by doubling, or has no commas or quotes.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'


def fields(line: Column) -> Column:
    """Split the line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_full_match(line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"),
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
    )


def unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
