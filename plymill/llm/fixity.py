"""Audit replicas of a web archive against each other with Merkle trees.

One tree is built per file and replica. A leaf hashes the ordered records that start within one offset
range, and a parent hashes its children. Matching roots mean the files are identical. When roots differ,
only the children of mismatched nodes are compared, level by level, down to the records.

The trees form a small table that sites can store and exchange instead of the archives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plymill.llm.warc import index_records
from plymill.operators.joins import broadcast_if_small, join_lookup
from plymill.sources.scratch import materialize, staged


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout. ``leaf_bytes`` per leaf and ``fan_out`` children per parent bound each aggregation group."""

    leaf_bytes: int = 64 * 1024
    fan_out: int = 32

    def __post_init__(self) -> None:
        if self.leaf_bytes < 1 or self.fan_out < 2:
            raise ValueError("A leaf needs a byte, and a parent two children")

    def leaf(self) -> Column:
        return F.expr(f"`offset` div {self.leaf_bytes}")

    def parent(self) -> Column:
        return F.expr(f"node div {self.fan_out}")

    def height(self, max_offset: int) -> int:
        """Return the root level needed to cover ``max_offset``. Leaves are at level 0."""
        height = 0
        while self.leaf_bytes * self.fan_out**height <= max_offset:
            height += 1
        return height


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], shape: TreeShape = TreeShape()
) -> DataFrame:
    """Run ``find_mismatched_records`` on WARC directories keyed by replica name, reading each byte once."""
    if len(replicas) < 2:
        raise ValueError("An audit compares at least two replicas")
    indexes = [
        index_records(spark, path).withColumn("replica", F.lit(name))
        for name, path in replicas.items()
    ]
    with staged(reduce(DataFrame.union, indexes)) as records:
        return find_mismatched_records(
            records, build_merkle_trees(records, shape), list(replicas), shape
        )


def build_merkle_trees(records: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Build trees of equal height, with one row per node: ``replica``, ``file``, ``level``, ``node`` and ``digest``.

    Args:
        records: Output of ``index_records`` with an added ``replica`` column.
    """

    def build_level(
        children: DataFrame, level: int, node: Column, *fields: str
    ) -> DataFrame:
        sorted_json = F.to_json(F.sort_array(F.collect_list(F.struct(*fields))))
        digest = F.unhex(F.sha2(F.concat(F.lit(f"{level}:"), sorted_json), 256))
        nodes = children.groupBy("replica", "file", node.alias("number")).agg(
            digest.alias("digest")
        )
        return materialize(nodes.withColumnRenamed("number", "node")).withColumn(
            "level", F.lit(level)
        )

    levels = [build_level(records, 0, shape.leaf(), "offset", "length", "digest")]
    for level in range(
        1, shape.height(records.agg(F.max("offset")).first()[0] or 0) + 1
    ):
        levels.append(build_level(levels[-1], level, shape.parent(), "node", "digest"))
    return reduce(DataFrame.union, levels).select(
        "replica", "file", "level", "node", "digest"
    )


def find_mismatched_leaves(
    trees: DataFrame, replica_count: int, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Traverse the trees top-down and return the ``file`` and ``node`` of leaves that differ across replicas."""
    mismatched = None
    for level in range(trees.agg(F.max("level")).first()[0] or 0, -1, -1):
        nodes = trees.filter(F.col("level") == level)
        if mismatched is not None:
            nodes = _filter_by_parent(nodes, shape.parent(), mismatched)
        is_mismatch = (F.count("*") < replica_count) | (
            F.min("digest") != F.max("digest")
        )
        compared = nodes.groupBy("file", "node").agg(is_mismatch.alias("disagree"))
        mismatched = materialize(compared.filter("disagree").select("file", "node"))
    return mismatched


def find_mismatched_records(
    records: DataFrame,
    trees: DataFrame,
    replicas: Sequence[str],
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return one row per replica and record whose content or offset does not match across all replicas.

    Intact archives, including empty ones, produce no rows. Duplicate records are distinguished by offset.

    Returns:
        ``replica``, ``file``, ``offset``, ``length``, ``record_id``, ``agreeing`` (the number of replicas with
        an identical record), ``outvoted`` (whether those are a minority), ``status`` and ``absent_from``. The status
        is ``moved`` if every replica has the record's bytes somewhere in the file, ``altered`` if every replica
        has its id, and otherwise ``unmatched``, with ``absent_from`` listing the replicas that are missing it.
    """
    candidates = _filter_by_parent(
        records, shape.leaf(), find_mismatched_leaves(trees, len(replicas), shape)
    )
    match_count = F.count("*").over(
        Window.partitionBy("file", "offset", "length", "digest")
    )
    mismatched = materialize(
        candidates.withColumn("agreeing", match_count).filter(
            F.col("agreeing") < len(replicas)
        )
    )

    enriched = mismatched
    row_count = mismatched.count()
    for column in ("digest", "record_id"):
        missing_replicas = F.array_except(
            F.lit(sorted(replicas)), F.collect_set("replica")
        ).alias(f"lack_{column}")
        missing_by_key = mismatched.groupBy("file", column).agg(missing_replicas)
        enriched = join_lookup(
            enriched, missing_by_key, ["file", column], table_rows=row_count
        )
    status = F.when(F.size("lack_digest") == 0, "moved").when(
        F.size("lack_record_id") == 0, "altered"
    )
    return enriched.select(
        *("replica", "file", "offset", "length", "record_id", "agreeing"),
        (2 * F.col("agreeing") < len(replicas)).alias("outvoted"),
        status.otherwise("unmatched").alias("status"),
        F.col("lack_record_id").alias("absent_from"),
    )


def _filter_by_parent(
    children: DataFrame, parent: Column, parent_nodes: DataFrame
) -> DataFrame:
    lookup = broadcast_if_small(
        parent_nodes.toDF("wanted_file", "wanted_node"), parent_nodes.count()
    )
    return children.join(
        lookup,
        [F.col("file") == F.col("wanted_file"), parent == F.col("wanted_node")],
        "left_semi",
    )
