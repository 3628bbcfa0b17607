"""Write pages as WARC files and index WARC records using Spark's text data source.

Records are split on delimiters rather than by Content-Length. As a result, a corrupt header does not
affect later records, large uncompressed files are read in parallel, and no file is held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plymill.sources.files import Folder
from plymill.sources.scratch import materialize
from plymill.sources.tables import create_local_df

_RECORD_START = "WARC/"
_RECORD_END = "\r\n\r\n"
_INDEX_SCHEMA = (
    "file string, offset bigint, length bigint, record_id string, digest binary"
)


def resource_record(
    key: Column, uri: Column, body: Column, date: Column, media_type: str = "text/html"
) -> Column:
    """Build a WARC 1.1 resource record, without the terminating blank lines.

    The record ID is derived from ``key`` and ``uri``. A null body becomes empty, and a null URI becomes about:blank.
    """
    body = F.coalesce(body, F.lit(""))
    uri = F.regexp_replace(F.coalesce(uri, F.lit("about:blank")), r"[\r\n]", "")
    uuid = F.regexp_replace(
        F.md5(F.concat_ws(" ", key, uri)),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "$1-$2-3$3-8$4-$5",
    )
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "Content-Type": F.lit(media_type),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()
    ]
    return F.concat_ws(
        "\r\n", F.lit(f"{_RECORD_START}1.1"), *header_lines, F.lit(""), body
    )


def write_warc(
    records: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    compress: bool = True,
) -> None:
    """Overwrite ``folder`` with the ``record`` column as WARC files, one per partition, preserving row order."""
    (
        records.select(*partition_by, F.col("record").cast("string"))
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("zlib.compress.level", "BEST_SPEED")
        .text(
            folder.claim(),
            compression="gzip" if compress else "none",
            lineSep=_RECORD_END,
        )
    )


def index_records(spark: SparkSession, path: str) -> DataFrame:
    """Index and hash every record in the uncompressed or gzipped WARC files under ``path``, recursively.

    Every byte of a file maps to exactly one row, so invalid data between records is attributed to the previous
    record, and a record that embeds a complete WARC record is indexed as two. A truncated gzip stream yields
    the records before the truncation. A missing or empty folder yields no records.

    Returns:
        The ``file`` relative to the folder, the ``offset`` and ``length`` in uncompressed bytes, the
        ``record_id`` if it can be parsed, and a SHA-256 ``digest``.
    """
    folder = Folder(spark, path)
    if not folder.names():
        return create_local_df(spark, [], _INDEX_SCHEMA)
    delimiter = _RECORD_END + _RECORD_START
    records = spark.read.option("ignoreCorruptFiles", True).text(
        path, lineSep=delimiter, recursiveFileLookup=True
    )
    depth = len([segment for segment in folder.uri().split("/") if segment])
    header = F.substring_index("value", _RECORD_END, 1)
    hashed = records.select(
        F.regexp_replace("_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", "").alias(
            "file"
        ),
        F.when(
            ~F.col("_metadata.file_name").endswith(".gz"), F.col("_metadata.file_size")
        ).alias("plain_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        (F.octet_length("value") + len(delimiter)).alias("stride"),
        F.nullif(
            F.regexp_extract(header, r"(?im)^WARC-Record-ID: *(\S{1,200})", 1),
            F.lit(""),
        ).alias("record_id"),
        F.unhex(
            F.sha2(_strip_record_delimiters(F.col("value").cast("binary")), 256)
        ).alias("digest"),
    )
    return _with_offsets(materialize(hashed)).select(
        "file", "offset", "length", "record_id", "digest"
    )


def _strip_record_delimiters(record: Column) -> Column:
    """Strip the delimiters that the reader leaves on a file's first and last records, so hashes are consistent."""
    prefix_len = F.startswith(record, F.lit(_RECORD_START.encode())).cast("int") * len(
        _RECORD_START
    )
    # The body may itself end with the terminator, so strip all repeats. They still count towards the record length.
    terminators = F.regexp_extract(record.cast("string"), rf"(?:{_RECORD_END})++\z", 0)
    suffix_len = F.when(
        F.endswith(record, F.lit(_RECORD_END.encode())), F.length(terminators)
    ).otherwise(0)
    return F.substring(
        record, prefix_len + 1, F.length(record) - prefix_len - suffix_len
    )


def _with_offsets(records: DataFrame) -> DataFrame:
    """Add ``offset`` and ``length`` columns using cumulative byte counts within and across file splits."""
    file_window = Window.partitionBy("file")
    splits = (
        records.groupBy("file", "split")
        .agg(F.sum("stride").alias("bytes"))
        .withColumn(
            "before", F.sum("bytes").over(file_window.orderBy("split")) - F.col("bytes")
        )
        .withColumn("total", F.sum("bytes").over(file_window))
    )
    cumulative_bytes = F.col("before") + F.sum("stride").over(
        Window.partitionBy("file", "split").orderBy("serial")
    )
    start = F.greatest(
        cumulative_bytes - F.col("stride") - len(_RECORD_START), F.lit(0)
    )
    end = F.least(cumulative_bytes, F.col("total") - len(_RECORD_END)) - len(
        _RECORD_START
    )
    # The reader silently drops a byte order mark. For uncompressed files, infer its length from the file size.
    bom_len = F.coalesce(
        F.pmod(F.col("plain_size") - F.col("total"), len(_RECORD_END + _RECORD_START)),
        F.lit(0),
    )
    return records.join(splits, ["file", "split"]).withColumns(
        {"offset": bom_len + start, "length": end - start}
    )
