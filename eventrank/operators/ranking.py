"""Positions, comparisons of two periods, sorted and top-k views of scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores equal to this many decimals count as tied and are ordered by id.
TIE_DECIMALS = 12


def _score_order(score: str, id_col: str, descending: bool = True):
    rounded = F.round(F.col(score), TIE_DECIMALS)
    return [rounded.desc() if descending else rounded.asc(), F.col(id_col).asc()]


def rank_positions(scores: DataFrame, by: Sequence[str] = (), score: str = "pagerank", id_col: str = "id", name: str = "ranking") -> DataFrame:
    """Zero-based position by descending score within each group; ties by id ascending.

    Every row gets its own position.  The window is partitioned by the groups;
    each group holds one row per vertex of its graph.
    """
    w = Window.partitionBy(*by).orderBy(*_score_order(score, id_col))
    return scores.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def compare_periods(ranked: DataFrame, current: int, previous: int, period: str = "year", id_col: str = "id") -> DataFrame:
    """Two rankings side by side, newer first, for countries ranked in both periods.

    Columns ``country, pagerank<current>, ranking<current>, pagerank<previous>,
    ranking<previous>``.  Positions were set before the join, so they can have gaps.
    """
    def side(p: int) -> DataFrame:
        return ranked.where(F.col(period) == F.lit(p)).select(
            F.col(id_col).alias("country"),
            F.col("pagerank").cast("double").alias(f"pagerank{p}"),
            F.col("ranking").cast("long").alias(f"ranking{p}"),
        )

    return side(current).join(side(previous), "country", "inner").select(
        "country", f"pagerank{current}", f"ranking{current}", f"pagerank{previous}", f"ranking{previous}"
    )


def compare_consecutive(ranked: DataFrame, period: str = "year", id_col: str = "id") -> DataFrame:
    """Each period's ranking next to the one before it (``period - 1``), all periods at once."""
    cur = ranked.select(F.col(period), F.col(id_col).alias("country"), "pagerank", "ranking")
    prev = ranked.select(
        (F.col(period) + 1).alias(period), F.col(id_col).alias("country"),
        F.col("pagerank").alias("prev_pagerank"), F.col("ranking").alias("prev_ranking"),
    )
    return cur.join(prev, [period, "country"], "inner")


def sort_ranks(ranks: DataFrame, ascending: bool = False, score: str = "pagerank", id_col: str = "id") -> DataFrame:
    """Total order by score (descending by default), ties by id."""
    return ranks.orderBy(*_score_order(score, id_col, descending=not ascending))


def top_ranked(ranks: DataFrame, n: int = 20, score: str = "pagerank", id_col: str = "id") -> DataFrame:
    """The ``n`` highest scores, ties by id; planned as a bounded top-k, not a full sort."""
    return ranks.orderBy(*_score_order(score, id_col)).limit(n)


def top_per_group(df: DataFrame, by: Sequence[str], order, n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of every group by ``order``, numbered from 1 in ``name``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def attach_vertex_names(ranks: DataFrame, vertices: DataFrame, id_col: str | Sequence[str] = "vertex_id") -> DataFrame:
    """Numeric-id scores joined back to names: inner equi-join on ``id_col``, one column or several.

    ``vertices`` has ``(id_col, name)``.  Ids that collide join every name that
    carries them, which is why the graph jobs key on names instead.
    """
    return ranks.join(vertices, id_col, "inner")
