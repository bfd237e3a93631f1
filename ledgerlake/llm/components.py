"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


class Sets:
    """Disjoint sets over 0 .. n - 1, each named by its smallest member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one partition as an edge from each node to the smallest that it reaches there."""
    held = [(b["a"].to_numpy(), b["b"].to_numpy()) for b in batches if b.num_rows]
    if not held:
        return
    a, b = (np.concatenate(x) for x in zip(*held))
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    sets = Sets(len(nodes))
    for x, y in zip(codes[: len(a)].tolist(), codes[len(a) :].tolist()):
        sets.join(x, y)
    roots = np.fromiter(map(sets.find, range(len(nodes))), dtype=np.int64, count=len(nodes))
    other = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(nodes[roots[other]])], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that ``edges`` (a, b: long) link to a smaller one.

    ``component`` is the smallest node that can be reached; nodes that are
    missing in the result are their own component. Each round first shrinks
    the edges of every partition to stars. A node then has one edge for each
    partition that it occurs in, at most; it keeps the smallest, and the other
    ends are linked in its stead in the next round. Only the centres of stars
    go on to that round, in fewer partitions. A popular node never gathers its
    neighbours: they gather their few centres.
    """
    shared_dir(edges.sparkSession)
    rounds = []
    edges = edges.where("a <> b")
    while True:
        stars = edges.mapInArrow(_local_stars, "a bigint, b bigint").groupBy("a").agg(F.collect_set("b").alias("centres"))
        kept = stars.select("a", F.array_min("centres").alias("b"), "centres").checkpoint()
        rounds.append(kept.select(F.col("a").alias("node"), F.col("b").alias("component")))
        centres = kept.select(F.explode("centres").alias("a"), "b")
        moved = kept.select("a", "b").join(centres.select("a").distinct(), "a", "left_semi")
        partitions = max(1, kept.rdd.getNumPartitions() // 4 ** len(rounds))
        edges = centres.where("a <> b").unionByName(moved).distinct().repartition(partitions).checkpoint()
        if edges.isEmpty():
            break
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("further"))
        earlier = rounds.pop().join(later, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
        found = earlier.unionByName(found).distinct().checkpoint()
    return found
