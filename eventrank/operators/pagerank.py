"""PageRank of weighted directed graphs, many graphs at once, as a DataFrame loop.

Semantics (``a`` is the reset probability, ``n(u,v)`` the weight of u->v and
``p(u,v) = n(u,v) / sum_w n(u,w)``; a sink passes nothing on and its score is
not redistributed; a self-loop is an ordinary edge):

* ``pagerank_threshold`` (score to a tolerance): ``d_0(v) = a``;
  ``d_{k+1}(v) = (1-a) * sum{ d_k(u) p(u,v) : d_k(u) > tol }``;
  ``score(v) = sum_k d_k(v)``.  ``tol`` is a per-vertex threshold for sending,
  so the result differs slightly from the exact fixed point.
* ``pagerank_fixed`` (fixed rounds): ``r_0 = initial`` (``a`` by default);
  ``r_{k+1}(v) = a + (1-a) * sum_u r_k(u) p(u,v)``; ``score = r_rounds``.
* ``pagerank_fixed_point``: the solution of ``p(v) = a + (1-a) sum_u p(u) p(u,v)``
  to a relative accuracy, with a stopping rule that bounds the error.
* ``normalize`` rescales scores to sum to the vertex count within each graph.

How it runs.  The input is pre-aggregated to weighted edges, so the loop only
touches ``O(pairs)`` rows whatever the number of events.  Every group of ``by``
(a year, a month, a code family, a window) is its own graph and all groups run
in the same loop: the group columns are part of every join and aggregation key.

Each vertex carries its state ``(score, delta)``.  The link table holds the
weighted edges plus one *self link* per vertex; a round is a single join of the
state with the links followed by one aggregation on the target, where the self
link carries the vertex's own state forward.  The state is used once per round,
so the logical plan grows linearly with the rounds and several rounds are
planned into one job.  After each job the state is checkpointed (reliable
checkpoint under ``spark.checkpoint.dir``), which cuts lineage and lets a lost
executor be replaced without recomputing earlier rounds; the stopping test runs
on the checkpointed state.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.operators.graph import weighted_edges
from eventrank.session import cut_lineage, static_plans

# Rounds planned into one Spark job between two checkpoints.
ROUNDS_PER_JOB = 8
# Link rows per partition of the loop; the count is taken once the link table is
# checkpointed.  Links are hash partitioned on the source vertex and the state
# on the vertex with the same number of partitions, so the join is local and a
# round costs one shuffle, sized to the graph rather than to the event count.
LINK_ROWS_PER_PARTITION = 200_000


def _check_reset(reset_prob: float) -> None:
    if not 0.0 < reset_prob < 1.0:
        raise ValueError("reset_prob must lie strictly between 0 and 1")


class _Graphs:
    """The link table of all graphs and how the loop joins it.

    ``links`` has ``(*by, src, dst, p, own)``: the weighted edges with their
    transition probabilities plus one self link per vertex (``own`` true, ``p``
    NULL), which carries a vertex's own state into the next round.
    """

    def __init__(self, edges: DataFrame, by: Sequence[str], weight: str | None = None):
        self.keys = list(by)
        keys = self.keys
        weighted = weighted_edges(edges, keys, weight)
        out = weighted.groupBy(*keys, "src").agg(F.sum("n").alias("_out"))
        moves = weighted.join(out, [*keys, "src"]).select(
            *keys, "src", "dst",
            (F.col("n").cast("double") / F.col("_out").cast("double")).alias("p"),
            F.lit(False).alias("own"),
        )
        vertices = weighted.select(*keys, F.explode(F.array("src", "dst")).alias("src")).distinct()
        own = vertices.select(*keys, "src", F.col("src").alias("dst"), F.lit(None).cast("double").alias("p"), F.lit(True).alias("own"))
        links = cut_lineage(moves.unionByName(own))
        n_links = links.count()
        self.parts = max(2, math.ceil(n_links / LINK_ROWS_PER_PARTITION))
        # Both sides of the round's join share one partitioning, so the join
        # reads them in place.
        # Rounds read the links hash partitioned on the source; the exchange that
        # places them is the same in every round of a job and is reused.
        self.links = cut_lineage(links).repartition(self.parts, *keys, "src")

    def _place(self, df: DataFrame, col: str) -> DataFrame:
        return df.repartition(self.parts, *self.keys, col)

    def initial(self, score: float, delta: float) -> DataFrame:
        state = self.links.where(F.col("own")).select(
            *self.keys, F.col("src").alias("id"), F.lit(score).alias("score"), F.lit(delta).alias("delta")
        )
        return cut_lineage(self._place(state, "id"))

    def spread_rounds(self, state: DataFrame, rounds: int, reset_prob: float, send_above: float | None = None, fixed: bool = False) -> DataFrame:
        """``rounds`` rounds in which every vertex sends along its links and each target sums what arrives.

        Threshold rounds (``fixed`` false): vertices whose ``delta`` exceeds
        ``send_above`` send ``delta * p``; the new delta is ``(1-a)`` times what
        arrives and is added to the score.  Fixed rounds: every vertex sends
        ``score * p`` and the new score is ``a + (1-a) * received``.  The self link
        carries each vertex's previous score into the aggregation.

        The rounds are chained common table expressions of one SQL statement, so
        the multi-round plan is analysed once rather than once per DataFrame call.
        The state arrives hash partitioned on (group, id) and each round
        repartitions on (group, target), so a round costs one shuffle.
        """
        keys = [f"`{k}`" for k in self.keys]
        lk = "".join(f"l.{k}, " for k in keys)
        on = " AND ".join([f"s.{k} = l.{k}" for k in keys] + ["s.id = l.src"])
        group = ", ".join([*keys, "dst"])
        keep = 1.0 - reset_prob
        if fixed:
            sent = "CASE WHEN NOT own THEN score * p END"
        else:
            sent = f"CASE WHEN NOT own AND delta > {float(send_above)!r}D THEN delta * p END"
        ctes = []
        prev = "{state}"
        for i in range(rounds):
            received = f"{keep!r}D * coalesce(sum({sent}), 0.0D)"
            if fixed:
                score = f"{float(reset_prob)!r}D + {received}"
                delta = f"{score} - max(CASE WHEN own THEN score END)"
            else:
                score = f"max(CASE WHEN own THEN score END) + {received}"
                delta = received
            moved = (
                f"SELECT /*+ REPARTITION({self.parts}, {group}), SHUFFLE_HASH(l) */ {lk}l.dst, l.p, l.own, s.score, s.delta "
                f"FROM {prev} s JOIN {{links}} l ON {on}"
            )
            ctes.append(
                f"r{i} AS (SELECT {''.join(k + ', ' for k in keys)}dst AS id, {score} AS score, {delta} AS delta "
                f"FROM ({moved}) m GROUP BY {group})"
            )
            prev = f"r{i}"
        query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {prev}"
        return state.sparkSession.sql(query, state=state, links=self.links)


def _normalized(scores: DataFrame, by: Sequence[str], col: str = "pagerank") -> DataFrame:
    keys = list(by) or ["_graph"]
    if not by:
        scores = scores.withColumn("_graph", F.lit(0))
    totals = scores.groupBy(*keys).agg(F.count(F.lit(1)).alias("_v"), F.sum(col).alias("_s"))
    out = scores.join(totals, keys).withColumn(col, F.col(col) * F.col("_v") / F.col("_s"))
    return out.drop("_v", "_s", *([] if by else ["_graph"]))


def _finish(state: DataFrame, by: Sequence[str], normalize: bool) -> DataFrame:
    scores = state.select(*by, "id", F.col("score").alias("pagerank"))
    return _normalized(scores, by) if normalize else scores


def pagerank_threshold(
    edges: DataFrame,
    tol: float = 1e-4,
    reset_prob: float = 0.15,
    by: Sequence[str] = (),
    normalize: bool = False,
    max_rounds: int = 100_000,
    weight: str | None = None,
) -> DataFrame:
    """PageRank until no vertex has more than ``tol`` left to send.

    ``edges`` has one row per event ``(*by, src, dst)``; repeated events act as
    weight (or, with ``weight``, each row counts that many events).  Returns
    ``(*by, id, pagerank)`` for every vertex of every group.
    """
    _check_reset(reset_prob)
    if not tol > 0:
        raise ValueError("tol must be positive")
    graphs = _Graphs(edges, by, weight)
    with static_plans(edges.sparkSession):
        state = graphs.initial(reset_prob, reset_prob)
        rounds = 0
        while state.where(F.col("delta") > F.lit(tol)).take(1):
            if rounds >= max_rounds:
                raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")
            state = graphs.spread_rounds(state, ROUNDS_PER_JOB, reset_prob, send_above=tol)
            rounds += ROUNDS_PER_JOB
            state = cut_lineage(state)
    return _finish(state, by, normalize)


def pagerank_fixed(
    edges: DataFrame,
    max_iter: int = 20,
    reset_prob: float = 0.15,
    by: Sequence[str] = (),
    initial: float | None = None,
    normalize: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """PageRank for exactly ``max_iter`` rounds, every vertex starting at ``initial`` (``reset_prob`` if None)."""
    _check_reset(reset_prob)
    start = reset_prob if initial is None else float(initial)
    graphs = _Graphs(edges, by, weight)
    with static_plans(edges.sparkSession):
        state = graphs.initial(start, 0.0)
        done = 0
        while done < max_iter:
            step = min(ROUNDS_PER_JOB, max_iter - done)
            state = graphs.spread_rounds(state, step, reset_prob, fixed=True)
            done += step
            state = cut_lineage(state)
    return _finish(state, by, normalize)


def pagerank_fixed_point(
    edges: DataFrame,
    rel_tol: float = 1e-7,
    reset_prob: float = 0.15,
    by: Sequence[str] = (),
    max_rounds: int = 100_000,
    weight: str | None = None,
) -> DataFrame:
    """The exact PageRank fixed point to a guaranteed relative accuracy ``rel_tol``.

    Runs the series ``sum_k ((1-a) P^T)^k a`` with every vertex sending every
    round.  The transition matrix has column sums at most ``1-a``, so the part
    of the series not yet added is at most ``||d_k||_1 (1-a)/a`` in total; every
    score is at least ``a``.  The loop stops once that bound, divided by ``a``,
    is below ``rel_tol`` in every group.
    """
    _check_reset(reset_prob)
    graphs = _Graphs(edges, by, weight)
    bound = rel_tol * reset_prob * reset_prob / (1.0 - reset_prob)
    keys = list(by)
    with static_plans(edges.sparkSession):
        state = graphs.initial(reset_prob, reset_prob)
        rounds = 0
        while True:
            residual = state.groupBy(*keys).agg(F.sum("delta").alias("r")).agg(F.max("r")).first()[0]
            if residual is None or residual <= bound or math.isnan(residual):
                break
            if rounds >= max_rounds:
                raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
            state = graphs.spread_rounds(state, ROUNDS_PER_JOB, reset_prob, send_above=-1.0)
            rounds += ROUNDS_PER_JOB
            state = cut_lineage(state)
    return _finish(state, by, False)
