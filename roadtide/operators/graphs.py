"""Graph primitives whose iteration count is logarithmic in the size of the graph."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from roadtide.runtime import (
    compact,
    run_concurrently,
    broadcast_if_small,
    materialize,
    materialize_counted,
    materialize_observed,
    parallelism,
    release,
)

LINKS_PER_TASK = 200_000

# This odd multiplier permutes 64-bit ids, so that node numbering does not slow convergence.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REPRESENTATIVE_SCHEMA = "node bigint, leader bigint"


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node, component` for every node in the edge list `a, b`.

    A component is identified by one of its nodes. Each iteration splits the edges, including
    those of high-degree nodes, into range partitions of bounded size and contracts each
    partition's components to representatives. Representatives that share a node are connected
    for the next iteration. The first iteration runs on all cores, and the graph shrinks by a
    constant factor, regardless of its diameter, until the remaining edges fit in one partition.
    """
    edges, edge_count = materialize_counted(edges.select("a", "b"))
    input_edges = edges
    levels = []
    min_partitions = parallelism(edges.sparkSession)
    while not levels or edge_count > edges_per_task:
        num_partitions = max(math.ceil(2 * edge_count / edges_per_task), min_partitions)
        partitioned = edges.union(edges.select("b", "a")).repartitionByRange(
            num_partitions, "a", "b"
        )
        by_node = partitioned.mapInArrow(
            _find_local_representatives, _REPRESENTATIVE_SCHEMA
        ).groupBy("node")
        level = by_node.agg(
            F.min("leader").alias("parent"), collect_set("leader").alias("bids")
        )
        level, edge_count = materialize_observed(
            compact(level), expr("coalesce(sum(size(bids) - 1), 0)")
        )
        levels.append(level)
        edges = level.selectExpr(
            "parent AS a", "explode(array_remove(bids, parent)) AS b"
        )
        min_partitions = 1

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _find_local_representatives, _REPRESENTATIVE_SCHEMA
        )
    )
    for level in reversed(levels):
        parent_labels = labels
        joined = level.join(
            broadcast_if_small(parent_labels.toDF("parent", "leader")), "parent", "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(leader, parent) AS component")
        )
        release(input_edges, level, parent_labels)
    return labels


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to its component's representative within the partition, using union-find."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    hashed_ids = endpoints.view(np.uint64) * _HASH_MULTIPLIER
    _, first_indices, inverse = np.unique(
        hashed_ids, return_index=True, return_inverse=True
    )
    nodes, (a, b) = endpoints[first_indices], inverse.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    yield pa.record_batch({"node": nodes, "leader": nodes[parent]})


def follow_pointers(starts: DataFrame, pointers: DataFrame) -> DataFrame:
    """Traverse the `node -> next` chain from each `start` to its end, using pointer jumping.

    Returns `start, node, position` for every visited node, with the start at position 0. Each
    iteration doubles the pointer stride. No cycle may be reachable from a start node.
    """
    visited = starts.selectExpr("start", "start AS node", "0L AS position")
    pointers = materialize(pointers.select("node", "next"))
    stride = 1
    while True:
        next_nodes = visited.join(broadcast_if_small(pointers), "node")
        next_nodes = next_nodes.selectExpr("start", "next", f"position + {stride}")
        doubled_pointers = pointers.join(
            broadcast_if_small(pointers.toDF("next", "beyond")), "next"
        )
        previous_dfs = visited, pointers
        (visited, active_count), pointers = run_concurrently(
            starts.sparkSession,
            partial(
                materialize_counted,
                visited.union(next_nodes),
                col("position") == 2 * stride - 1,
            ),
            partial(materialize, doubled_pointers.selectExpr("node", "beyond AS next")),
        )
        release(*previous_dfs)
        if not active_count:
            release(pointers)
            return visited
        stride *= 2
