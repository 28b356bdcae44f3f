"""Exact newest-N selection that never gathers N rows in one task.

``orderBy(...).limit(n)`` with a large ``n`` (the two-year job keeps the newest
20,000,000 events) ends in a single task holding ``n`` rows.  Instead the cut
is found from counts: events are counted per day (one row per day), the day on
which the cut falls is found, newer days are kept whole, and on the cut day the
largest ids are kept by a value threshold found from quantile buckets.  Every
step is a distributed filter or aggregation; only bounded count tables reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Below this many rows the cut-day threshold is found with a bounded top-k.
SMALL_CUT = 1_000_000
# Number of quantile buckets per refinement step on the cut day.
BUCKETS = 512


def _threshold_for_largest(df: DataFrame, col: str, k: int) -> float | int:
    """A value ``t`` with exactly ``k`` rows having ``col >= t`` (``col`` unique, k >= 1)."""
    part = df.select(col)
    need = k
    lower = None
    upper = None
    while True:
        scope = part
        if lower is not None:
            scope = scope.where(F.col(col) >= F.lit(lower))
        if upper is not None:
            scope = scope.where(F.col(col) < F.lit(upper))
        size = scope.count()
        if size <= SMALL_CUT:
            return scope.orderBy(F.col(col).desc()).limit(need).agg(F.min(col)).first()[0]
        probs = [i / BUCKETS for i in range(1, BUCKETS)]
        cuts = sorted(set(scope.approxQuantile(col, probs, 1.0 / (4 * BUCKETS))))
        bucket = F.lit(0)
        for i, c in enumerate(cuts):
            bucket = F.when(F.col(col) >= F.lit(c), F.lit(i + 1)).otherwise(bucket)
        counts = dict(
            (r["b"], r["n"]) for r in scope.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
        )
        acc = 0
        for b in range(len(cuts), -1, -1):
            n = counts.get(b, 0)
            if acc + n >= need:
                lo = cuts[b - 1] if b > 0 else lower
                hi = cuts[b] if b < len(cuts) else upper
                need -= acc
                lower, upper = lo, hi
                break
            acc += n


def newest_rows(df: DataFrame, n: int | None, date_col: str = "sqldate", id_col: str = "event_id") -> DataFrame:
    """The ``n`` rows with the newest ``date_col``, ties by larger ``id_col``; all rows if fewer.

    ``id_col`` must be unique (one row per event).  ``n=None`` turns the cap off.
    """
    if n is None:
        return df
    if n <= 0:
        return df.limit(0)
    per_day = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    newest_first = Window.orderBy(F.col(date_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per distinct day: the running count from the newest day backwards.
    running = per_day.withColumn("_cum", F.sum("_n").over(newest_first))
    cut = running.where(F.col("_cum") >= n).orderBy(F.col(date_col).desc()).select(date_col, "_n", "_cum").first()
    if cut is None:
        return df
    cut_day, on_cut, cum = cut[0], cut[1], cut[2]
    keep_on_cut = n - (cum - on_cut)
    newer = df.where(F.col(date_col) > F.lit(cut_day))
    cut_rows = df.where(F.col(date_col) == F.lit(cut_day))
    if keep_on_cut >= on_cut:
        return newer.unionByName(cut_rows)
    t = _threshold_for_largest(cut_rows, id_col, keep_on_cut)
    return newer.unionByName(cut_rows.where(F.col(id_col) >= F.lit(t)))
