"""Connected components of a graph of document ids, computed with iterative joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlake.llm.frames import salted_join, materialize

EDGE_SCHEMA = "node bigint, other bigint"
# Target number of edges to contract per task. A task flushes its union-find once it holds twice this many nodes.
EDGES_PER_TASK = 250_000


class UnionFind:
    """Task-local disjoint sets of nodes. The root of each set is its smallest node."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            grandparent = self.parents.get(parent, parent)
            self.parents[node] = grandparent
            node = grandparent
        return node

    def join(self, node: int, other: int) -> None:
        min_root, max_root = sorted((self.root(node), self.root(other)))
        if min_root != max_root:
            self.parents[max_root] = min_root

    def links(self) -> pa.RecordBatch:
        """Return a spanning forest of the sets: one edge from each non-root node to its root."""
        nodes = list(self.parents)
        columns = {"node": nodes, "other": [self.root(node) for node in nodes]}
        return pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs with the same connectivity, so fewer iterations are needed."""
    union_find = UnionFind()
    for batch in batches:
        for node, other in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            union_find.join(node, other)
        if len(union_find.parents) >= 2 * EDGES_PER_TASK:
            yield union_find.links()
            union_find = UnionFind()
    yield union_find.links()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Run one iteration of pointer jumping on edges directed from the larger node to the smaller.

    A node's parent is its smallest neighbour. The edge to the parent is redirected to the grandparent; any other
    edge is replaced by an edge between the parents of its endpoints.
    """
    parents = materialize(
        edges.groupBy("node").agg(
            F.min("other").alias("parent"), F.count("*").alias("count")
        )
    )
    neighbour_parents = parents.select(
        F.col("node").alias("other"), F.col("parent").alias("beyond")
    )
    joined = salted_join(edges, neighbour_parents, "other", "node", "left")
    joined = salted_join(joined, parents.drop("count"), "node", "other", counts=parents)
    is_parent_edge = F.col("other") == F.col("parent")
    ends = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")), F.coalesce(
        "beyond", "other"
    )
    grouped = joined.filter(ends[0] != ends[1]).groupBy(
        F.greatest(*ends).alias("node"), F.least(*ends).alias("other")
    )
    return materialize(
        grouped.agg(
            F.bool_or(~is_parent_edge | F.col("beyond").isNotNull()).alias("moved")
        )
    )


def find_connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges ``(node, other)``, map each ``node`` to the smallest node in its component, returned as ``other``.

    The smallest node of each component is omitted. Each iteration halves the path lengths and is materialized. No
    task has to hold a whole component or all edges of a node. The input is read twice, so materialize it first.
    """
    repartitioned = input_edges.select("node", "other").repartition(
        input_edges.count() // links_per_task + 1
    )
    edges = materialize(repartitioned.mapInArrow(_contract, EDGE_SCHEMA))
    while True:
        edges = _compress_paths(edges.select("node", "other"))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
