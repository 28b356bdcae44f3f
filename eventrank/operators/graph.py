"""Graphs of countries: vertices, weighted edges and their sizes.

A graph is kept as two DataFrames.  Edges are pre-aggregated to one row per
``(group, src, dst)`` with the event count ``n`` as weight, so a graph never
has more rows than ordered pairs of countries, however many events feed it.
The aggregation is partial on the map side, so a very frequent pair costs no
more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.functions.scalars import edge_relation


def distinct_vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ids over both ends of every edge: ``(*by, id)``."""
    return edges.select(*by, F.explode(F.array("src", "dst")).alias("id")).distinct()


def weighted_edges(edges: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """The directed multigraph as weights: ``(*by, src, dst, n)``.

    ``n`` is the number of edge rows, or the sum of ``weight`` when the rows are
    already counted pairs.
    """
    total = F.sum(weight) if weight else F.count(F.lit(1))
    return edges.groupBy(*by, "src", "dst").agg(total.alias("n"))


def build_graph(edges: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Vertices and weighted edges of the edge list, one graph per group of ``by``."""
    weighted = weighted_edges(edges, by)
    return distinct_vertices(weighted, by), weighted


def labelled_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weighted edges with the ``SRC:DST`` relation label: ``(*by, src, dst, relation, n)``."""
    return weighted_edges(edges, by).select(*by, "src", "dst", edge_relation("src", "dst").alias("relation"), "n")


def graph_sizes(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Events, vertices, ordered pairs, self-loop events and sinks per group.

    Computed from the weighted edges, so the only pass over the events is the
    partial aggregation that builds them.
    """
    keys = list(by) or ["_graph"]
    if not by:
        edges = edges.withColumn("_graph", F.lit(0))
    w = weighted_edges(edges, keys)
    per_group = w.groupBy(*keys).agg(
        F.sum("n").alias("n_events"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).alias("n_self"),
    )
    ends = w.select(*keys, F.col("src").alias("id"), F.lit(1).alias("is_src")).unionByName(
        w.select(*keys, F.col("dst").alias("id"), F.lit(0).alias("is_src"))
    )
    per_vertex = ends.groupBy(*keys, "id").agg(F.max("is_src").alias("sends"))
    vertices = per_vertex.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum(F.when(F.col("sends") == 0, 1).otherwise(0)).cast("long").alias("n_sinks"),
    )
    return per_group.join(vertices, keys).select(
        *by,
        F.col("n_events").cast("long").alias("n_events"),
        F.col("n_vertices").cast("long").alias("n_vertices"),
        F.col("n_pairs").cast("long").alias("n_pairs"),
        F.col("n_self").cast("long").alias("n_self"),
        F.col("n_sinks").cast("long").alias("n_sinks"),
    )
