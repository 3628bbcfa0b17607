"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.operators.joins import join_lookup
from plymill.sources.scratch import materialize, scratch_tables

# Each task processes one million edges at a time, or 100 Arrow batches at the default batch size.
EDGES_PER_TASK = 1_000_000
_BATCHES_PER_CHUNK = 100


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID and the size of its connected component.

    Each iteration contracts every node into a nearby node with a low hash. Using only direct neighbours
    would already shrink any graph by a constant factor, so even a long chain converges in O(log n)
    iterations; traversing all the edges within a task eliminates most of those. High-degree nodes are
    handled with partial aggregation and salted joins.

    Args:
        nodes: A single column of unique, non-null node IDs.
        edges: Two columns of node IDs. Duplicates, self-loops and nulls are ignored.

    Returns:
        A DataFrame with the columns ``node``, ``component`` and ``size``.
    """
    with scratch_tables(nodes.sparkSession) as checkpoint:
        edges = checkpoint(_normalise_edges(edges.toDF("a", "b")))
        contractions: list[tuple[DataFrame, int]] = []
        while edge_count := edges.count():
            coalesced_edges = edges.coalesce(math.ceil(edge_count / EDGES_PER_TASK))
            representatives = checkpoint(
                _find_representatives(coalesced_edges, seed=len(contractions))
            )
            contraction = representatives, 2 * edge_count
            edges = checkpoint(
                _normalise_edges(_relabel_nodes(edges, ["a", "b"], *contraction))
            )
            contractions.append(contraction)

        # Resolve roots in reverse, from the last (smallest) iteration, so each contracted node is processed once.
        roots = None
        for representatives, max_rows in reversed(contractions):
            if roots is not None:
                representatives = checkpoint(
                    _relabel_nodes(representatives, ["leader"], *roots)
                )
            roots = representatives, max_rows
        labelled = nodes.toDF("node").withColumn("root", F.col("node"))
        labelled = materialize(
            _relabel_nodes(labelled, ["root"], *roots) if roots else labelled
        )
    components = labelled.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(
        labelled, components, ["root"], table_rows=labelled.count()
    ).drop("root")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in ``edges`` to the node with the lowest hash in any of its task-local components."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column).alias(f"{column}_draw")

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            endpoints = pa.concat_arrays(
                [batch[column] for column in "ab" for batch in chunk]
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [batch[f"{column}_draw"] for column in "ab" for batch in chunk]
            )
            hash_order = np.argsort(hashes)
            a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
            root = np.arange(len(hashes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch({"node": nodes, "leader": nodes.take(root)})

    hashed_edges = edges.select("a", "b", hash_node("a"), hash_node("b"))
    candidates = hashed_edges.mapInArrow(
        find_local_components, edges.toDF("node", "leader").schema
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct(hash_node("leader"), "leader"))["leader"].alias("leader")
    )


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], representatives: DataFrame, max_rows: int
) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives, leaving unmatched nodes unchanged."""
    relabelled = df
    for column in columns:
        lookup = representatives.toDF(column, "_leader")
        degrees = df.groupBy(column).count()
        joined = join_lookup(
            relabelled,
            lookup,
            [column],
            "left",
            table_rows=max_rows,
            key_counts=degrees,
        )
        relabelled = joined.withColumn(column, F.coalesce("_leader", column)).drop(
            "_leader"
        )
    return relabelled
