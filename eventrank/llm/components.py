"""Connected groups of a graph given as pairs, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.llm.tables import StoredTables


def connected_groups(links: DataFrame, tables: StoredTables, name: str = "stars") -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b) that is not the smallest of its group.

    Each round hangs the larger neighbours of every node on its smallest neighbour,
    then the smaller ones likewise, until the edges are stars around the roots.  A node
    with many neighbours is aggregated in parts, and the number of rounds grows with the
    logarithm of the longest path.  The tables it stores begin with ``name``.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before, step = None, 0
    while True:
        edges = tables.store(edges, f"{name}_{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if step:
            tables.drop(f"{name}_{step - 1}")
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = state, step + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = smallest(large)
        edges = large.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b"))
        ).distinct()
