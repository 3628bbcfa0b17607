"""Tests for WARC fixity checks, using synthetic archives and simulated corruption."""

import gzip
import re

import pytest
from pyspark.sql import functions as F

from plymill.llm.fixity import (
    TreeShape,
    audit_replicas,
    find_mismatched_leaves,
    build_merkle_trees,
)
from plymill.llm.warc import index_records, resource_record, write_warc
from plymill.session import settings_for_block
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import tuples

SMALL_LEAVES = TreeShape(leaf_bytes=1_024, fan_out=4)


def record(record_id, body=None):
    body = generate_text(40, record_id).encode() + b"\xff\x00" if body is None else body
    return (
        b"WARC/1.0\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (record_id, len(body), body)
    )


RECORDS = [record(record_id) for record_id in range(40)]


def record_offset(index):
    return sum(map(len, RECORDS[:index]))


def write_replicas(tmp_path, **files_by_replica):
    for replica, files in files_by_replica.items():
        for file, chunks in files.items():
            (tmp_path / replica / file).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / replica / file).write_bytes(b"".join(chunks))
    return {replica: str(tmp_path / replica) for replica in files_by_replica}


def test_offsets_do_not_depend_on_splits_or_compression(spark, tmp_path):
    [replica_dir] = write_replicas(
        tmp_path, one={"a.warc": RECORDS, "sub/b.warc.gz": map(gzip.compress, RECORDS)}
    ).values()
    with settings_for_block(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = tuples(index_records(spark, replica_dir))
    expected = [(record_offset(i), len(RECORDS[i]), f"<{i}>") for i in range(40)]
    assert [row[:4] for row in rows] == [
        (file, *row) for file in ("a.warc", "sub/b.warc.gz") for row in expected
    ]
    assert [row[4] for row in rows[:40]] == [row[4] for row in rows[40:]]


def test_audit_locates_corruption_by_majority_vote(spark, tmp_path, tiny_limits):
    intact = {
        "flipped.warc": RECORDS,
        "intact.warc": RECORDS[:3] * 2,
        "lost.warc": RECORDS[:1],
        "short.warc": RECORDS,
    }
    corrupted = {
        "flipped.warc": [
            *RECORDS[:17],
            RECORDS[17].replace(b"\xff", b"\xfe"),
            *RECORDS[18:],
        ],
        "intact.warc": RECORDS[:3] * 2,
        "short.warc": [*RECORDS[:38], RECORDS[39]],
    }
    audit_df = audit_replicas(
        spark, write_replicas(tmp_path, a=intact, b=intact, c=corrupted), SMALL_LEAVES
    )
    actual_df = audit_df.filter("replica != 'b'").select(
        "file", "replica", "offset", "status", "outvoted", "absent_from"
    )
    assert tuples(actual_df) == [
        ("flipped.warc", "a", record_offset(17), "altered", False, []),
        ("flipped.warc", "c", record_offset(17), "altered", True, []),
        ("lost.warc", "a", 0, "unmatched", False, ["c"]),
        ("short.warc", "a", record_offset(38), "unmatched", False, ["c"]),
        ("short.warc", "a", record_offset(39), "moved", False, []),
        ("short.warc", "c", record_offset(38), "moved", True, []),
    ]


def test_audit_detects_any_byte_change(spark, tmp_path):
    data = record(1, b"ab") + record(2, b"") + record(3, b"c\r\n\r\n")
    corrupted = {f"flip{i}": [data[:i], b"?", data[i + 1 :]] for i in range(len(data))}
    corrupted |= {f"cut{i}": [data[:i]] for i in range(len(data))}
    corrupted |= {"longer": [data, b"\n"], "marked": [b"\xef\xbb\xbf", data]}
    replica_dirs = write_replicas(
        tmp_path,
        a=dict.fromkeys([*corrupted, "same"], [data]),
        b=corrupted | {"same": [data]},
    )
    assert {row.file for row in audit_replicas(spark, replica_dirs).collect()} == set(
        corrupted
    )


def test_merkle_comparison_skips_subtrees_with_matching_digests(spark, tmp_path):
    [replica_dir] = write_replicas(tmp_path, one={"a.warc": RECORDS}).values()
    records_df = index_records(spark, replica_dir).withColumn(
        "replica", F.explode(F.lit(["a", "b"]))
    )
    is_altered = (F.col("replica") == "b") & (F.col("record_id") == "<39>")
    trees_df = build_merkle_trees(
        records_df.withColumn("length", F.when(~is_altered, F.col("length"))),
        SMALL_LEAVES,
    )
    is_pruned_leaf = F.expr("replica = 'b' AND level = 0 AND node = 0")
    tampered_df = trees_df.withColumn(
        "digest", F.when(is_pruned_leaf, F.lit(b"forged")).otherwise(F.col("digest"))
    )
    assert tuples(find_mismatched_leaves(tampered_df, 2, SMALL_LEAVES)) == [
        ("a.warc", record_offset(39) // 1_024)
    ]


def test_audit_reports_records_missing_from_truncated_gzip(spark, tmp_path):
    members = list(map(gzip.compress, RECORDS))
    replica_dirs = write_replicas(
        tmp_path,
        a={"x.warc.gz": members},
        b={"x.warc.gz": [*members[:39], members[39][:30]]},
    )
    assert ("<39>", ["b"]) in tuples(
        audit_replicas(spark, replica_dirs).select("record_id", "absent_from")
    )


def test_edge_case_rows_are_written_as_valid_warc_records(
    spark, odd_docs, folder, tmp_path
):
    uri = F.when(F.col("doc_id") > 3, F.lit("http://example.org/\r\nInjected: header"))
    record_col = resource_record(
        F.col("doc_id"), uri, F.col("text"), F.lit("2021-03-01T00:00:00Z")
    )
    write_warc(odd_docs.coalesce(1).withColumn("record", record_col), folder / "out")
    data = gzip.decompress(next(tmp_path.glob("out/*.gz")).read_bytes())
    bodies = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\n") == 6
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        bodies = [*bodies, data[:length].decode()]
        data = data[length:].removeprefix(b"\r\n\r\n")
    assert bodies == [text or "" for _, text in EDGE_CASE_ROWS]
    assert index_records(spark, (folder / "out").path).count() == len(EDGE_CASE_ROWS)


def test_audit_handles_empty_archives_and_requires_two_replicas(spark, tmp_path):
    assert audit_replicas(
        spark, write_replicas(tmp_path, a={"empty.warc": []}, b={})
    ).isEmpty()
    with pytest.raises(ValueError, match="two replicas"):
        audit_replicas(spark, {"a": str(tmp_path)})
