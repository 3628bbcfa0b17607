"""Parse a folder of raw game CSV files into records and rejects, using each file's own header."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.functions import csv_line
from plymill.functions.common import first_match, null_if_empty
from plymill.operators.joins import join_lookup
from plymill.operators.numbering import number_rows_in_read_order, number_rows
from plymill.schemas import REQUIRED_COLUMNS, REQUIRED_HEADERS
from plymill.sources.files import Folder, input_file_count
from plymill.sources.scratch import materialize

SOURCE_ORDER = ("file", "line_no")
CHUNK_ROWS = 50_000


@dataclass(frozen=True)
class CsvScan:
    """All lines after the headers, identified by ``file`` and ``line_no`` (the header is line 0).

    Attributes:
        records: Lines parsed as games, with the six required columns and any optional ones.
        rejects: All other lines, with their rejection ``reason`` and raw text.
    """

    records: DataFrame
    rejects: DataFrame


def scan_csv_folder(
    folder: Folder,
    line_sep: str | None = None,
    optional: Mapping[str, str] | None = None,
) -> CsvScan:
    """Read all files under ``folder`` recursively. Malformed lines or files never fail the read.

    Records never span lines, so Spark can split a large file across any number of tasks.

    Args:
        optional: Extra columns to read, mapped to their header names. Each is null for files that lack it.
    """
    headers = {
        **dict(zip(REQUIRED_COLUMNS, REQUIRED_HEADERS, strict=True)),
        **(optional or {}),
    }
    text_df = folder.spark.read.text(
        folder.path, lineSep=line_sep, recursiveFileLookup=True
    )
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    with_headers_df = join_lookup(
        lines_df,
        _parse_headers(lines_df, list(headers.values())),
        ["file"],
        table_rows=input_file_count(text_df),
    )
    parsed_df = materialize(_parse_lines(with_headers_df, list(headers)))
    body_df = number_rows_in_read_order(
        parsed_df, "split", "serial", "line_no", per=["file"]
    ).filter(F.col("line_no") > 0)
    return CsvScan(
        records=body_df.filter(F.col("reason").isNull()).select(
            *SOURCE_ORDER, *headers
        ),
        rejects=body_df.filter(F.col("reason").isNotNull()).select(
            *SOURCE_ORDER, "reason", "line"
        ),
    )


def number_in_source_order(
    records_df: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add ``src_row``, a consecutive row number ordered by file name and line, and its batch number ``chunk_no``."""
    numbered_df = number_rows(records_df, SOURCE_ORDER, "src_row")
    return numbered_df.withColumn("chunk_no", F.expr(f"src_row div {chunk_rows:d}"))


def append_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def _parse_headers(lines_df: DataFrame, selected_headers: list[str]) -> DataFrame:
    """Return each file's header, field count and indices of ``selected_headers`` (null if the header is invalid).

    The text source has already stripped any byte order mark from the start of the file.
    """
    headers_df = (
        lines_df.filter(F.col("split") == 0)
        .groupBy("file")
        .agg(F.min_by("line", "serial").alias("header"))
    )
    parsed_df = headers_df.withColumn(
        "names", F.transform(csv_line.fields(F.col("header")), csv_line.unquote)
    )
    required = F.lit(list(REQUIRED_HEADERS))
    is_valid_header = F.forall(
        required,
        lambda header: F.size(F.filter("names", lambda name: name == header)) == 1,
    )
    indices = F.transform(
        F.lit(selected_headers),
        lambda header: F.array_position("names", header).cast("int") - 1,
    )
    return parsed_df.select(
        "file",
        "header",
        F.array_size("names").alias("width"),
        F.when(is_valid_header, indices).alias("places"),
    )


def _parse_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    line, fields = F.col("line"), F.col("fields")
    reject_reason = first_match(
        [
            (F.col("places").isNull(), "bad_header"),
            (line == "", "blank"),
            (line == F.col("header"), "repeated_header"),
            (fields.isNull(), "bad_quoting"),
            (F.size(fields) != F.col("width"), "field_count"),
        ]
    )
    validated_df = lines_df.withColumn("fields", csv_line.fields(line)).withColumn(
        "reason", reject_reason
    )
    is_valid = F.col("reason").isNull()
    extracted_df = validated_df.withColumns(
        {
            name: F.when(is_valid, F.get(fields, F.col("places")[index]))
            for index, name in enumerate(columns)
        }
    )
    values = [
        null_if_empty(csv_line.unquote(F.col(name))).alias(name) for name in columns
    ]
    return extracted_df.select(
        "file",
        "split",
        "serial",
        "reason",
        F.when(~is_valid, line).alias("line"),
        *values,
    )
