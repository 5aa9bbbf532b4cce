"""Connected components of large link tables: union-find inside partitions, star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage


class Forest:
    """Union-find over integers in which the smallest member is the root of its tree."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def link(self, a: int, b: int) -> bool:
        """Join two trees; false when they were one already."""
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
        return a != b


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links by one link from each node to the smallest node of its tree."""
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            forest.link(a, b)
    below = [x for x, up in forest.parent.items() if x != up]
    for k in range(0, len(below), 100_000):
        part = below[k : k + 100_000]
        yield pa.RecordBatch.from_pydict({"a": pa.array(part, pa.int64()), "b": pa.array([forest.root(x) for x in part], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as `node` and `component`.

    `links` has two integer columns `a` and `b`; order, repeats and links of a node to
    itself don't matter. Nodes without a link to another node are absent, as is any row
    with a null. Each round points all larger neighbours of a node at its smallest one,
    then links the smaller ones among each other; the table never grows, needs a number
    of rounds about the logarithm of the longest chain, and is checkpointed after each.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b")
    now = cut_lineage(links.mapInArrow(contract, "a long, b long"))
    seen = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = cut_lineage(small.union(lower.select("a", F.col("m").alias("b"))).distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
