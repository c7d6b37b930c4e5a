"""Connected components, using union-find within a task and iterative joins across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fraudsift.functions.sql import aliased_columns
from fraudsift.runtime import checkpoint_as_parquet


class UnionFind:
    """Vectorised union-find over the node ids ``0`` to ``size - 1``."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the smallest node id in each node's component."""
        while not np.array_equal(parents := self._parents[nodes], nodes):
            grandparents = self._parents[parents]
            self._parents[nodes] = grandparents
            nodes = grandparents
        return nodes

    def unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Merge the components of ``src[i]`` and ``dst[i]`` for every ``i``."""
        while len(src):
            src, dst = self.roots(src), self.roots(dst)
            roots_differ = src != dst
            src, dst = src[roots_differ], dst[roots_differ]
            np.minimum.at(self._parents, np.maximum(src, dst), np.minimum(src, dst))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``parent``, with ``parent < node``. Each iteration
    connects a node's other parents to its smallest parent and then applies pointer jumping (the
    star operations of Kiveris et al., 2014), so long chains converge in a logarithmic number of
    iterations.

    Adjacency lists are never collected: minima are aggregated before the shuffle, and both sides of
    each join are materialised, which lets Spark split the skewed partition of a huge component.
    """
    while True:
        min_parents = edges.groupBy("node").agg(
            *aliased_columns(root="min(parent)", highest="max(parent)")
        )
        min_parents = checkpoint_as_parquet(min_parents)
        ancestors = min_parents.selectExpr("node AS root", "root AS ancestor")
        with_ancestors = min_parents.join(ancestors, "root", "left")
        if not with_ancestors.filter("root < highest OR ancestor IS NOT NULL").count():
            return min_parents.select("node", "root")

        new_parent = coalesce("ancestor", "root").alias("parent")
        other_parents = edges.join(min_parents.filter("root < highest"), "node").filter(
            "parent > root"
        )
        rewired_edges = other_parents.selectExpr(
            "parent AS node", "root AS parent"
        ).distinct()
        edges = checkpoint_as_parquet(
            with_ancestors.select("node", new_parent).unionByName(rewired_edges)
        )
