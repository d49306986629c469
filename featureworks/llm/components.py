"""Connected components: a numpy forest inside a task, star contraction across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.lineage import cut


class Forest:
    """Components over positions ``0 .. size - 1``, fed with arrays of links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the components of ``left[i]`` and ``right[i]``; the smaller position is the root."""
        while len(left):
            a, b = self.root[left], self.root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, self.root[self.root]):
                self.root = self.root[self.root]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from every position that is not a root to its root."""
        linked = np.flatnonzero(self.root != np.arange(len(self.root)))
        return linked, self.root[linked]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, any order).

    The component is its smallest node.  Rows with a null end or equal ends link nothing; no
    edges give an empty table.  Each turn hangs all neighbours of a node on the smallest one,
    first the larger neighbours, then the smaller, until every node hangs on its root.  Minima
    are aggregated before the shuffle and joined back, so a node with very many links is never
    gathered in one place, and the links never pass through the driver.
    """
    links = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b")).distinct())
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        links = cut(small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                    .union(lowest).distinct())
