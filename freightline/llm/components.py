"""Connected components of a graph that no single task has to hold.

Every task first joins up its own share of the links by union-find and passes
on one link a node. Then large and small stars alternate: each node's
neighbours are linked to its smallest neighbour, until every component is a
star around its smallest node. As soon as few enough links are left for the
share of one task, union-find ends the work at once, so small graphs need no
star steps. Links stay in tables; none reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.llm.storage import materialise

_LINKS = "a long, b long"
#: Nodes that a task joins up before it passes their links on.
NODES_AT_ONCE = 500_000


class Groups:
    """Union-find over integer nodes; a group is known by its smallest member."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent, top = self.parent, node
        while top in parent:
            top = parent[top]
        while node != top:
            parent[node], node = top, parent[node]
        return top

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def links(self) -> pa.RecordBatch:
        """One link a node, from its group's smallest member."""
        nodes = list(self.parent)
        return pa.RecordBatch.from_arrays([pa.array([self.root(n) for n in nodes], pa.int64()), pa.array(nodes, pa.int64())], ["a", "b"])


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = Groups()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            groups.link(a, b)
        if len(groups.parent) >= NODES_AT_ONCE:
            yield groups.links()
            groups = Groups()
    yield groups.links()


def _stars(links: DataFrame) -> DataFrame:
    """One large and one small star step over links with a < b."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = links.join(least, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()
    least = large.groupBy("b").agg(F.min("a").alias("low"))
    small = large.join(least, "b")
    return small.select(F.col("low").alias("a"), F.col("a").alias("b")).where("a < b") \
        .union(small.select(F.col("low").alias("a"), "b")).distinct()


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every node of links (a, b).

    Repeated links, links of a node with itself and either order of ends are
    fine. Nodes that only link with themselves are left out.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b")
    links = materialise(links.mapInArrow(_join_up, _LINKS), "forest")
    while links.count() >= NODES_AT_ONCE:
        if _is_done(links):
            break
        links = materialise(_stars(links).mapInArrow(_join_up, _LINKS), "stars")
    else:
        links = materialise(links.coalesce(1).mapInArrow(_join_up, _LINKS), "joined")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component"))


def _is_done(links: DataFrame) -> bool:
    """Whether every node has one link, to a node without one."""
    ends = links.select(F.col("a").alias("node"), F.lit(0).alias("up")).union(links.select("b", F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("leaf")) \
        .where("up > 1 or (up = 1 and leaf = 0)").isEmpty()
