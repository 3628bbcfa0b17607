"""Restore uploads archived as one table row per line to a directory of CSV files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plymill.operators.numbering import KeyRanges
from plymill.sources.csv_reader import CsvScan, scan_csv_folder
from plymill.sources.files import Folder
from plymill.sources.scratch import scratch_folder

MIN_LINES_PER_FILE = 2_000


@dataclass(frozen=True)
class RestoredUploads:
    """A directory of CSV files whose names sort in upload order, with the lineage of each line."""

    folder: Folder
    line_sep: str
    origins: DataFrame

    def scan(self) -> CsvScan:
        return scan_csv_folder(self.folder, self.line_sep)

    def trace(self, lines: DataFrame) -> DataFrame:
        """Map the ``file`` and ``line_no`` of scanned lines back to the upload's ``file_id`` and ``line_no``."""
        with_upload = lines.withColumn(
            "upload", F.regexp_extract("file", r"upload=([^/]+)/[^/]+$", 1)
        )
        joined = with_upload.withColumnRenamed("line_no", "place").join(
            self.origins, ["upload", "place"]
        )
        return joined.select(
            "file_id", "line_no", *lines.drop("file", "line_no").columns
        )


def restore_uploads(
    csv_lines: DataFrame, min_lines_per_file: int = MIN_LINES_PER_FILE
) -> RestoredUploads:
    """Write the uploads as CSV files in a scratch directory.

    A large upload is split into several files, each starting with its header, so that no single task
    has to write all of it.
    """
    ranges = KeyRanges.of(csv_lines, ["file_id", "line_no"], min_lines_per_file)
    lines = csv_lines.withColumn(
        "upload", _upload_name(F.col("file_id"), ranges.index())
    )
    first_lines = lines.groupBy("file_id", "upload").agg(
        F.min(F.struct("line_no", "line")).alias("start")
    )
    added_headers = (
        first_lines.withColumn(
            "header", F.min("start").over(Window.partitionBy("file_id"))
        )
        .filter(F.col("start.line_no") > F.col("header.line_no"))
        .select("file_id", "header.line_no", "header.line", "upload")
    )
    all_lines = lines.unionByName(added_headers)

    # An embedded newline must not be treated as a line separator in the output file.
    no_embedded_newlines = csv_lines.filter(F.col("line").contains("\n")).isEmpty()
    line_sep = "\n" if no_embedded_newlines else f"\x1e{uuid.uuid4().hex}\n"
    folder = scratch_folder(csv_lines.sparkSession)
    sorted_lines = (
        all_lines.repartition("upload")
        .sortWithinPartitions("upload", "line_no")
        .select("upload", "line")
    )
    writer = (
        sorted_lines.write.partitionBy("upload")
        .option("maxRecordsPerFile", 0)
        .mode("append")
    )
    writer.text(folder.path, lineSep=line_sep)

    line_idx = (
        F.row_number()
        .over(Window.partitionBy("upload").orderBy("line_no"))
        .cast("bigint")
        - 1
    )
    return RestoredUploads(
        folder,
        line_sep,
        all_lines.select("upload", line_idx.alias("place"), "file_id", "line_no"),
    )


def _upload_name(file_id: Column, part_idx: Column) -> Column:
    """Build a name whose lexicographic order matches ``(file_id, part_idx)``, including for negative ids."""
    sign = F.when(file_id < 0, "-").otherwise("")
    return F.format_string(
        "%s%019d.%06d", sign, file_id.bitwiseAND(2**63 - 1), part_idx
    )
