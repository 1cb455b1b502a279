"""Union-find over an edge list, implemented with DataFrame operations."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import Scratch, broadcast_if_small, rebalance_partitions
from tallyhouse.operators.joins import join_lookup

_JUMPS_PER_TABLE = 3
_MEMBERS_PER_FILE = 250_000


class DisjointSets:
    """Disjoint sets of integers, each identified by its smallest member (the root).

    Only non-root members are stored, as (member, root) pairs. Each iteration of ``unite`` hooks
    every root to its smallest adjacent root, then flattens the trees by pointer jumping. The number
    of iterations is logarithmic in the size of the largest set.
    """

    def __init__(self, scratch: Scratch):
        self._scratch = scratch
        self._forest: DataFrame | None = None
        self._for_lookups: DataFrame | None = None
        self._size = 0

    def unite(self, edges: DataFrame) -> None:
        """Merge the sets containing the two endpoints of each edge."""
        edges, n_edges = self._scratch.counted(
            rebalance_partitions(self._between_roots(edges))
        )
        while n_edges:
            parents = edges.groupBy("high").agg(F.min("low")).toDF("member", "root")
            forest = parents if self._forest is None else self._forest.union(parents)
            self._flatten(
                forest.coalesce(ceil((self._size + n_edges) / _MEMBERS_PER_FILE))
            )
            edges, n_edges = self._scratch.counted(self._between_roots(edges))

    def find(self, df: DataFrame, member_col: str, root_col: str) -> DataFrame:
        """Add a ``root_col`` column with the root of each value in ``member_col``."""
        if self._forest is None:
            return df.withColumn(root_col, F.col(member_col))
        joined = join_lookup(
            df, self._for_lookups.toDF(member_col, root_col), member_col
        )
        return joined.withColumn(root_col, F.coalesce(root_col, member_col))

    def _between_roots(self, edges: DataFrame) -> DataFrame:
        roots = self.find(
            self.find(edges.toDF("one", "other"), "one", "a"), "other", "b"
        )
        ordered = roots.filter("a != b").select(F.least("a", "b"), F.greatest("a", "b"))
        return ordered.toDF("low", "high")

    def _flatten(self, forest: DataFrame) -> None:
        forest, self._size = self._scratch.counted(forest)
        n_changed = self._size
        while True:
            self._forest = forest = forest.select("member", "root")
            self._for_lookups = broadcast_if_small(forest, 2 * self._size)
            if not n_changed:
                return
            for _ in range(_JUMPS_PER_TABLE):
                forest = self.find(
                    forest.selectExpr("member", "root AS below"), "below", "root"
                )
            forest, n_changed = self._scratch.counted(
                forest, F.col("root") != F.col("below")
            )
