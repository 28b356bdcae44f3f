"""Profiles of the country graphs: vertices, weighted edges, sizes, balances, sinks and trends.

All jobs start from the cleaned events: each event once as its latest version,
both countries non-NULL and non-empty, compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import vertex_id
from eventrank.operators.events import clean_events, drop_self_loops, latest_versions_where, project_edges
from eventrank.operators.graph import graph_sizes, labelled_edges, weighted_edges
from eventrank.operators.ranking import top_per_group
from eventrank.plans.sql_parts import CLEAN_EVENTS
from eventrank.sources.tables import read_table


def _clean(spark: SparkSession, data_dir: str, columns=("year",)) -> DataFrame:
    return clean_events(read_table(spark, data_dir, "world_events"), list(columns))


def _clean_family(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Cleaned events of one root family; only events with a row of that family are reduced."""
    a1, a2 = F.col("actor1_country"), F.col("actor2_country")
    keep = a1.isNotNull() & (a1 != "") & a2.isNotNull() & (a2 != "") & (F.col("event_root_code") == F.lit(root))
    cols = ["year", "event_root_code", "actor1_country", "actor2_country"]
    return latest_versions_where(read_table(spark, data_dir, "world_events"), cols, keep)


def country_vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country at either end of a cleaned event, per year."""
    edges = project_edges(_clean(spark, data_dir), by=["year"])
    return edges.select("year", F.explode(F.array("src", "dst")).alias("country")).distinct()


COUNTRY_VERTEX_SET_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """
SELECT year, actor1_country AS country FROM clean
UNION
SELECT year, actor2_country FROM clean"""
)


def weighted_country_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted directed country graph of each year, with the ``SRC:DST`` relation label."""
    return labelled_edges(project_edges(_clean(spark, data_dir), by=["year"]), by=["year"])


WEIGHTED_COUNTRY_EDGES_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """
SELECT year, actor1_country AS src, actor2_country AS dst,
       actor1_country || ':' || actor2_country AS relation, count(*) AS n
FROM clean GROUP BY year, actor1_country, actor2_country"""
)


def conflict_graph_sizes(spark: SparkSession, data_dir: str, root: str = "19") -> DataFrame:
    """Events, countries, pairs, self-loop events and sinks of each year's fight-event graph."""
    return graph_sizes(project_edges(_clean_family(spark, data_dir, root), by=["year"]), by=["year"])


CONFLICT_GRAPH_SIZES_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """,
f AS (SELECT year, actor1_country AS src, actor2_country AS dst FROM clean WHERE event_root_code = '19'),
ends AS (SELECT year, src AS id, 1 AS s FROM f UNION ALL SELECT year, dst, 0 FROM f),
per_vertex AS (SELECT year, id, max(s) AS sends FROM ends GROUP BY year, id),
v AS (SELECT year, count(*) AS n_vertices, sum(CASE WHEN sends = 0 THEN 1 ELSE 0 END) AS n_sinks
      FROM per_vertex GROUP BY year),
e AS (SELECT year, count(*) AS n_events, count(DISTINCT (src, dst)) AS n_pairs,
             sum(CASE WHEN src = dst THEN 1 ELSE 0 END) AS n_self FROM f GROUP BY year)
SELECT e.year, e.n_events, v.n_vertices, e.n_pairs, e.n_self, v.n_sinks
FROM e JOIN v USING (year)"""
)


def country_event_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and country: events sent and received, self events, distinct partners each way."""
    w = weighted_edges(project_edges(_clean(spark, data_dir), by=["year"]), by=["year"])
    other = F.col("src") != F.col("dst")
    sent = w.groupBy("year", F.col("src").alias("country")).agg(
        F.sum("n").alias("n_out"),
        F.coalesce(F.sum(F.when(~other, F.col("n"))), F.lit(0)).alias("n_self"),
        F.count(F.when(other, 1)).alias("out_partners"),
    )
    received = w.groupBy("year", F.col("dst").alias("country")).agg(
        F.sum("n").alias("n_in"), F.count(F.when(other, 1)).alias("in_partners")
    )
    both = sent.join(received, ["year", "country"], "full_outer")
    return both.select(
        "year",
        "country",
        F.coalesce("n_out", F.lit(0)).cast("long").alias("n_out"),
        F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in"),
        F.coalesce("n_self", F.lit(0)).cast("long").alias("n_self"),
        F.coalesce("out_partners", F.lit(0)).cast("long").alias("out_partners"),
        F.coalesce("in_partners", F.lit(0)).cast("long").alias("in_partners"),
    )


COUNTRY_EVENT_BALANCE_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """,
c AS (SELECT year, actor1_country AS country FROM clean UNION SELECT year, actor2_country FROM clean)
SELECT c.year, c.country,
  (SELECT count(*) FROM clean e WHERE e.year = c.year AND e.actor1_country = c.country) AS n_out,
  (SELECT count(*) FROM clean e WHERE e.year = c.year AND e.actor2_country = c.country) AS n_in,
  (SELECT count(*) FROM clean e WHERE e.year = c.year AND e.actor1_country = c.country
      AND e.actor2_country = c.country) AS n_self,
  (SELECT count(DISTINCT e.actor2_country) FROM clean e WHERE e.year = c.year
      AND e.actor1_country = c.country AND e.actor2_country <> c.country) AS out_partners,
  (SELECT count(DISTINCT e.actor1_country) FROM clean e WHERE e.year = c.year
      AND e.actor2_country = c.country AND e.actor1_country <> c.country) AS in_partners
FROM c"""
)


def sink_countries(spark: SparkSession, data_dir: str, root: str = "19") -> DataFrame:
    """Per year, countries that receive fight events but send none, with their incoming events."""
    w = weighted_edges(project_edges(_clean_family(spark, data_dir, root), by=["year"]), by=["year"])
    senders = w.select("year", F.col("src").alias("country")).distinct()
    received = w.groupBy("year", F.col("dst").alias("country")).agg(F.sum("n").cast("long").alias("n_in"))
    return received.join(senders, ["year", "country"], "left_anti")


SINK_COUNTRIES_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """,
f AS (SELECT * FROM clean WHERE event_root_code = '19')
SELECT year, actor2_country AS country, count(*) AS n_in FROM f
WHERE NOT EXISTS (SELECT 1 FROM f g WHERE g.year = f.year AND g.actor1_country = f.actor2_country)
GROUP BY year, actor2_country"""
)


def country_pair_yearly_trend(spark: SparkSession, data_dir: str, current: int = 2016, previous: int = 2015) -> DataFrame:
    """Event counts per ordered pair in two years, self-loops dropped, and their change."""
    events = drop_self_loops(_clean(spark, data_dir)).where(F.col("year").isin(current, previous))
    counts = project_edges(events, by=["year"]).groupBy("src", "dst").agg(
        F.count(F.when(F.col("year") == previous, 1)).alias(f"n{previous}"),
        F.count(F.when(F.col("year") == current, 1)).alias(f"n{current}"),
    )
    return counts.select(
        "src", "dst", f"n{previous}", f"n{current}", (F.col(f"n{current}") - F.col(f"n{previous}")).alias("change")
    )


COUNTRY_PAIR_YEARLY_TREND_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """
SELECT actor1_country AS src, actor2_country AS dst,
       count(*) FILTER (WHERE year = 2015) AS n2015,
       count(*) FILTER (WHERE year = 2016) AS n2016,
       count(*) FILTER (WHERE year = 2016) - count(*) FILTER (WHERE year = 2015) AS change
FROM clean WHERE year IN (2015, 2016) AND actor1_country <> actor2_country
GROUP BY actor1_country, actor2_country"""
)


def top_targets_per_source(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each year and acting country, its ``k`` most frequent targets (self-loops dropped)."""
    w = weighted_edges(project_edges(drop_self_loops(_clean(spark, data_dir)), by=["year"]), by=["year"])
    top = top_per_group(w, ["year", "src"], [F.col("n").desc(), F.col("dst").asc()], k)
    return top.select("year", "src", F.col("position").cast("int").alias("position"), "dst", "n")


TOP_TARGETS_PER_SOURCE_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """,
w AS (SELECT year, actor1_country AS src, actor2_country AS dst, count(*) AS n
      FROM clean WHERE actor1_country <> actor2_country GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year, src ORDER BY n DESC, dst) AS position FROM w)
SELECT year, src, CAST(position AS INTEGER) AS position, dst, n FROM r WHERE position <= 3"""
)


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    world = read_table(spark, data_dir, "world_events")
    return (
        world.select(F.explode(F.array("actor1_country", "actor2_country")).alias("country"))
        .where(F.col("country").isNotNull())
        .distinct()
    )


def country_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct country value with its 32-bit string-hash vertex id."""
    return _countries(spark, data_dir).select("country", vertex_id("country").alias("vertex_id"))


def hash_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex ids shared by two or more distinct countries, with the countries sorted."""
    ids = country_vertex_ids(spark, data_dir)
    grouped = ids.groupBy("vertex_id").agg(
        F.count(F.lit(1)).alias("n_countries"), F.array_sort(F.collect_list("country")).alias("countries")
    )
    return grouped.where(F.col("n_countries") >= 2)


# The JVM string hash, computed over UTF-16 code units in DuckDB.
HASH_IDS = """
countries AS (
  SELECT DISTINCT c AS country FROM (
    SELECT actor1_country AS c FROM world_events UNION ALL SELECT actor2_country FROM world_events
  ) WHERE c IS NOT NULL
),
units AS (
  SELECT country, list_reduce(
           list_prepend(0::HUGEINT, [ord(ch)::HUGEINT FOR ch IN string_split(country, '')]),
           lambda h, c: (h * 31 + c) % 4294967296) AS u
  FROM countries
),
ids AS (
  SELECT country,
         CAST(CASE WHEN country = '' THEN 0 WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS BIGINT) AS vertex_id
  FROM units
)"""

COUNTRY_VERTEX_IDS_SQL = "WITH" + HASH_IDS + "\nSELECT country, vertex_id FROM ids"

HASH_ID_COLLISIONS_SQL = (
    "WITH"
    + HASH_IDS
    + """
SELECT vertex_id, count(*) AS n_countries, list_sort(list(country)) AS countries
FROM ids GROUP BY vertex_id HAVING count(*) >= 2"""
)


def pair_reciprocity(spark: SparkSession, data_dir: str, root: str = "19") -> DataFrame:
    """Per year, how much of the fight-event traffic between different countries is answered.

    An ordered pair is reciprocated when the reverse pair also occurs in the same
    year.  ``n_pairs`` and ``n_events`` count the pairs and events between
    different countries; ``n_reciprocated_pairs`` and ``reciprocated_events``
    count those whose reverse pair exists; ``share`` is the event share.
    """
    w = weighted_edges(project_edges(drop_self_loops(_clean_family(spark, data_dir, root)), by=["year"]), by=["year"])
    reverse = w.select("year", F.col("dst").alias("src"), F.col("src").alias("dst")).withColumn("_back", F.lit(True))
    marked = w.join(reverse, ["year", "src", "dst"], "left")
    answered = F.col("_back").isNotNull()
    out = marked.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("n").cast("long").alias("n_events"),
        F.count(F.when(answered, 1)).alias("n_reciprocated_pairs"),
        F.coalesce(F.sum(F.when(answered, F.col("n"))), F.lit(0)).cast("long").alias("reciprocated_events"),
    )
    return out.withColumn("share", F.col("reciprocated_events") / F.col("n_events"))


PAIR_RECIPROCITY_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """,
w AS (SELECT year, actor1_country AS src, actor2_country AS dst, count(*) AS n FROM clean
      WHERE event_root_code = '19' AND actor1_country <> actor2_country GROUP BY 1, 2, 3),
m AS (SELECT w.*, EXISTS (SELECT 1 FROM w b WHERE b.year = w.year AND b.src = w.dst AND b.dst = w.src) AS back FROM w)
SELECT year, count(*) AS n_pairs, CAST(sum(n) AS BIGINT) AS n_events,
       count(*) FILTER (WHERE back) AS n_reciprocated_pairs,
       CAST(coalesce(sum(n) FILTER (WHERE back), 0) AS BIGINT) AS reciprocated_events,
       coalesce(sum(n) FILTER (WHERE back), 0) / sum(n) AS share
FROM m GROUP BY year"""
)
