"""Shared pieces of the reference SQL (DuckDB dialect) that tests run beside the jobs.

Each job module builds its complete reference statements from these parts as
module-level constants named for what they compute.
"""

# Each event once: its version with the greatest date_added (repeats are copies).
LATEST_EVENTS = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY date_added DESC) AS rn
    FROM world_events
  ) WHERE rn = 1
)"""

# Latest versions with both countries non-NULL and non-empty, compared as stored.
CLEAN_EVENTS = (
    LATEST_EVENTS
    + """,
clean AS (
  SELECT * FROM latest
  WHERE actor1_country IS NOT NULL AND actor1_country <> ''
    AND actor2_country IS NOT NULL AND actor2_country <> ''
)"""
)

# Threshold PageRank over a relation edges(g, src, dst): reset 0.15, tolerance {tol}.
THRESHOLD_PAGERANK = """
pairs AS (SELECT g, src, dst, count(*) AS n FROM edges GROUP BY g, src, dst),
w AS (SELECT g, src, dst, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY g, src) AS p FROM pairs),
v AS (SELECT g, src AS id FROM pairs UNION SELECT g, dst FROM pairs),
d(k, g, id, delta) AS (
  SELECT 0, g, id, CAST(0.15 AS DOUBLE) FROM v
  UNION ALL
  SELECT d.k + 1, w.g, w.dst, CAST(0.85 AS DOUBLE) * sum(d.delta * w.p)
  FROM d JOIN w ON d.g = w.g AND d.id = w.src
  WHERE d.delta > {tol}
  GROUP BY d.k, w.g, w.dst
),
scores AS (SELECT g, id, sum(delta) AS pagerank FROM d GROUP BY g, id),
ranked AS (
  SELECT g, id, pagerank,
         CAST(row_number() OVER (PARTITION BY g ORDER BY round(pagerank, 12) DESC, id) - 1 AS BIGINT) AS ranking
  FROM scores
)"""


def threshold_pagerank(tol: str = "0.0001") -> str:
    return THRESHOLD_PAGERANK.replace("{tol}", tol)
