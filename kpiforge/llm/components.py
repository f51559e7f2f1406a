"""Connected components of an undirected edge table, computed as Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kpiforge.session import materialize


class Forest:
    """Union-find over hashable nodes with path halving."""

    def __init__(self):
        self.parent: dict = {}

    def root(self, node):
        parent = self.parent
        parent.setdefault(node, node)
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def link(self, a, b) -> bool:
        """Join two trees under the smaller root; False if they were one already."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition by stars with the same components."""
    forest, schema = Forest(), None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.link(a, b)
    if schema is None:
        return
    rows = [(n, r) for n in forest.parent if (r := forest.root(n)) != n]
    for start in range(0, len(rows), 50_000):
        part = rows[start : start + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in part], type=schema.field(i).type) for i in range(2)], schema=schema
        )


def _rank(node: str, step: int) -> Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(step)).alias("h"), F.col(node).alias("n"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges(a, b)`` as ``(node, root)``; ``root`` is the smallest node.

    Nodes may be of any type that Spark orders; edges with a NULL end and loops
    are ignored, repeated edges are harmless, and an edge table without rows gives
    no rows.  Each partition first reduces its edges to stars.  Then rounds of
    contraction follow: every node joins its neighbour with the smallest random
    rank, which shrinks the graph by a constant factor whatever its shape, so the
    number of rounds grows with the logarithm of the longest chain.  Every round
    is written to the shared work folder, so a lost executor costs no earlier round.
    """
    kind = edges.schema["a"].dataType.simpleString()
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    edges = materialize(edges.mapInArrow(_local_stars, f"a {kind}, b {kind}"), "edges")
    roots = None
    for step in range(200):
        if edges.isEmpty():
            break
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step_map = materialize(
            both.groupBy("a").agg(F.least(F.min(_rank("b", step)), F.min(_rank("a", step)))["n"].alias("to")), "contraction"
        )
        ends = edges.join(step_map, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
        ends = ends.join(step_map, "a").select(F.col("x").alias("a"), F.col("to").alias("b")).where("a <> b")
        moved = step_map.select(F.col("a").alias("root"), "to")
        if roots is None:
            roots = step_map.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = materialize(roots, "roots")
        edges = materialize(ends.distinct(), "edges")
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("node").alias("least"))
    return roots.join(smallest, "root").select("node", F.col("least").alias("root"))
