"""Mutual scores of senders and receivers in weighted directed graphs, many graphs at once.

A vertex sends strongly if it sends to strong receivers, and receives strongly if
strong senders send to it.  The loop joins the scores with the weighted edges, so its
work depends on the number of pairs and not on the number of events behind them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.operators.graph import distinct_vertices, weighted_edges
from eventrank.session import cut_lineage, static_plans

EDGES_PER_PARTITION = 200_000
# Rounds planned into one job before the lineage is cut.
ROUNDS_PER_JOB = 5


def sender_receiver_scores(edges: DataFrame, by: Sequence[str] = (), rounds: int = 20, weight: str | None = None) -> DataFrame:
    """``(*by, id, sends, receives)`` for every vertex; each score sums to 1 within its graph.

    All senders start equal.  A round sets every receiver to the weighted sum of its
    senders and then every sender to the weighted sum of its receivers.  Vertices that
    never send or never receive score 0 there.
    """
    if not by:
        return sender_receiver_scores(edges.withColumn("_graph", F.lit(0)), ["_graph"], rounds, weight).drop("_graph")
    keys = list(by)
    weighted = cut_lineage(weighted_edges(edges, keys, weight))
    # Weights as shares of their graph's norm: scores then neither overflow nor vanish.
    norm = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("n").cast("double") * F.col("n"))).alias("norm"))
    shares = weighted.join(norm, keys)
    shares = cut_lineage(shares.select(*keys, "src", "dst", (F.col("n") / F.col("norm")).alias("share")))
    parts = max(2, math.ceil(shares.count() / EDGES_PER_PARTITION))
    placed = {end: shares.repartition(parts, *keys, end) for end in ("src", "dst")}

    def pass_on(scores: DataFrame, start: str, end: str) -> DataFrame:
        moved = scores.withColumnRenamed("id", start).join(placed[start].hint("shuffle_hash"), [*keys, start])
        moved = moved.select(*keys, F.col(end).alias("id"), (F.col("score") * F.col("share")).alias("part"))
        return moved.repartition(parts, *keys, "id").groupBy(*keys, "id").agg(F.sum("part").alias("score"))

    with static_plans(edges.sparkSession):
        senders = cut_lineage(shares.select(*keys, F.col("src").alias("id")).distinct().withColumn("score", F.lit(1.0)).repartition(parts, *keys, "id"))
        receivers = senders.limit(0)
        for done in range(1, rounds + 1):
            receivers = pass_on(senders, "src", "dst")
            if done == rounds:
                receivers = cut_lineage(receivers)
            senders = pass_on(receivers, "dst", "src")
            if done % ROUNDS_PER_JOB == 0 or done == rounds:
                senders = cut_lineage(senders)

    found = distinct_vertices(weighted, keys)
    for name, scores in (("sends", senders), ("receives", receivers)):
        found = found.join(scores.withColumnRenamed("score", name), [*keys, "id"], "left")
    totals = found.groupBy(*keys).agg(F.sum("sends").alias("all_sends"), F.sum("receives").alias("all_receives"))
    return found.join(totals, keys).select(*keys, "id", *[F.coalesce(F.col(name) / F.col(f"all_{name}"), F.lit(0.0)).alias(name) for name in ("sends", "receives")])
