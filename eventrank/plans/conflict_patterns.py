"""Patterns between countries: episodes of conflict, triangles of ties, and ranks by numeric id.

Each event counts once, as its latest version, with countries compared as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.functions.scalars import vertex_id, yyyymmdd_to_date
from eventrank.operators.events import A1, A2, latest_versions_where, project_edges
from eventrank.operators.graph import build_graph
from eventrank.operators.pagerank import pagerank_threshold
from eventrank.operators.ranking import attach_vertex_names, rank_positions
from eventrank.plans.graph_profiles import HASH_IDS
from eventrank.plans.sql_parts import CLEAN_EVENTS, threshold_pagerank
from eventrank.session import cut_lineage
from eventrank.sources.tables import read_table


def named() -> Column:
    """Both countries are non-NULL and non-empty."""
    return (F.col(A1) != "") & (F.col(A2) != "")


def between_two() -> Column:
    """Both countries are named and different."""
    return named() & (F.col(A1) != F.col(A2))


def conflict_episodes(spark: SparkSession, data_dir: str, root: str = "19", quiet_days: int = 30) -> DataFrame:
    """Fight events between two countries, in episodes separated by more than ``quiet_days`` days.

    A pair is the same whichever country acts.  Events are counted per pair and day
    first, so the window over a pair holds no more rows than there are days.
    """
    keep = between_two() & (F.col("event_root_code") == root)
    events = latest_versions_where(read_table(spark, data_dir, "world_events"), ["sqldate", A1, A2], keep)
    days = (
        events.select(F.least(A1, A2).alias("country_a"), F.greatest(A1, A2).alias("country_b"), A1, yyyymmdd_to_date("sqldate").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("country_a", "country_b", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(A1) == F.col("country_a"), 1)).alias("by_a"))
    )
    pair = Window.partitionBy("country_a", "country_b").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(pair)) > quiet_days, F.lit(True))
    episodes = days.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(pair))
    return episodes.groupBy("country_a", "country_b", "episode").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.sum("n").alias("n_events"), F.sum("by_a").alias("n_by_a")
    ).drop("episode")


CONFLICT_EPISODES_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """,
d AS (SELECT least(actor1_country, actor2_country) AS a, greatest(actor1_country, actor2_country) AS b,
             actor1_country < actor2_country AS by_a, TRY_STRPTIME(CAST(sqldate AS VARCHAR), '%Y%m%d')::DATE AS day
      FROM clean WHERE event_root_code = '19' AND actor1_country <> actor2_country),
s AS (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY a, b ORDER BY day) <= 30 THEN 0 ELSE 1 END AS starts
      FROM d WHERE day IS NOT NULL),
e AS (SELECT *, sum(starts) OVER (PARTITION BY a, b ORDER BY day) AS episode FROM s)
SELECT a AS country_a, b AS country_b, min(day) AS start_day, max(day) AS end_day,
       count(*) AS n_events, count(*) FILTER (WHERE by_a) AS n_by_a
FROM e GROUP BY a, b, episode"""
)


def alliance_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, triangles of countries by how many of their three ties are hostile.

    Two countries are friends or enemies by the sign of the summed impact score of
    their events.  Every tie points to the end with more ties, and a triangle is found
    at the country both of whose ties point away.  No country has more than the square
    root of twice the number of ties pointing away, so hubs do not multiply the work.
    """
    score = F.col("goldstein")
    keep = between_two() & score.isNotNull() & ~F.isnan(score) & (F.abs(score) < float("inf"))
    events = latest_versions_where(read_table(spark, data_dir, "world_events"), ["year", "goldstein", A1, A2], keep)
    sums = events.groupBy("year", F.least(A1, A2).alias("a"), F.greatest(A1, A2).alias("b")).agg(F.round(F.sum("goldstein"), 6).alias("total"))
    ties = cut_lineage(sums.where("total != 0").select("year", "a", "b", (F.col("total") < 0).cast("int").alias("enemy")))

    degree = ties.select("year", F.explode(F.array("a", "b")).alias("country")).groupBy("year", "country").count()
    ends = degree.select("year", "country", F.struct("count", "country").alias("end"))
    placed = ties.join(ends.withColumnsRenamed({"country": "a", "end": "end_a"}), ["year", "a"]).join(
        ends.withColumnsRenamed({"country": "b", "end": "end_b"}), ["year", "b"]
    )
    away = cut_lineage(placed.select("year", F.least("end_a", "end_b").alias("low"), F.greatest("end_a", "end_b").alias("high"), "enemy"))
    second = away.withColumnsRenamed({"high": "third", "enemy": "enemy_2"})
    closing = away.select("year", F.col("low").alias("high"), F.col("high").alias("third"), F.col("enemy").alias("enemy_3"))
    triangles = away.join(second, ["year", "low"]).where(F.col("high") < F.col("third")).join(closing, ["year", "high", "third"])
    counts = triangles.groupBy("year", (F.col("enemy") + F.col("enemy_2") + F.col("enemy_3")).alias("n_enemy_ties")).agg(F.count(F.lit(1)).alias("n"))

    kinds = ties.select("year").distinct().select("year", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("n_enemy_ties"))
    return kinds.join(counts, ["year", "n_enemy_ties"], "left").select(
        "year", "n_enemy_ties", F.coalesce("n", F.lit(0)).alias("n_triangles"), F.col("n_enemy_ties").isin(0, 2).alias("balanced")
    )


ALLIANCE_TRIANGLES_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """,
sums AS (SELECT year, least(actor1_country, actor2_country) AS a, greatest(actor1_country, actor2_country) AS b,
                round(sum(goldstein), 6) AS total
         FROM clean WHERE actor1_country <> actor2_country AND isfinite(goldstein) GROUP BY 1, 2, 3),
ties AS (SELECT year, a, b, CAST(total < 0 AS INTEGER) AS enemy FROM sums WHERE total <> 0),
found AS (SELECT ab.year, ab.enemy + bc.enemy + ac.enemy AS n
          FROM ties ab JOIN ties bc ON bc.year = ab.year AND bc.a = ab.b
          JOIN ties ac ON ac.year = ab.year AND ac.a = ab.a AND ac.b = bc.b),
kinds AS (SELECT year, unnest([0, 1, 2, 3]) AS k FROM (SELECT DISTINCT year FROM ties))
SELECT kinds.year, k AS n_enemy_ties, count(found.n) AS n_triangles, k IN (0, 2) AS balanced
FROM kinds LEFT JOIN found ON found.year = kinds.year AND found.n = k GROUP BY kinds.year, k"""
)


def id_keyed_conflict_rank(spark: SparkSession, data_dir: str, root: str = "19") -> DataFrame:
    """PageRank of countries over fight events in a graph of numeric ids, with the names joined back.

    Countries that share an id are one vertex: all of them get its score, which
    counts the events of each.
    """
    keep = named() & (F.col("event_root_code") == root)
    events = latest_versions_where(read_table(spark, data_dir, "world_events"), ["year", A1, A2], keep)
    countries, pairs = build_graph(project_edges(events, by=["year"]), by=["year"])
    scores = pagerank_threshold(
        pairs.select("year", vertex_id("src").alias("src"), vertex_id("dst").alias("dst"), "n"), by=["year"], weight="n"
    )
    names = countries.select("year", F.col("id").alias("country"), vertex_id("id").alias("vertex_id"))
    ranked = attach_vertex_names(scores.withColumnRenamed("id", "vertex_id"), names, ["year", "vertex_id"])
    return rank_positions(ranked.select("year", "country", "vertex_id", "pagerank"), by=["year"], id_col="country")


ID_KEYED_CONFLICT_RANK_SQL = (
    "WITH RECURSIVE"
    + CLEAN_EVENTS
    + ","
    + HASH_IDS
    + """,
fights AS (SELECT year, actor1_country, actor2_country FROM clean WHERE event_root_code = '19'),
edges AS (SELECT year AS g, s.vertex_id AS src, t.vertex_id AS dst FROM fights
          JOIN ids s ON s.country = actor1_country JOIN ids t ON t.country = actor2_country),"""
    + threshold_pagerank()
    + """,
names AS (SELECT year, actor1_country AS country FROM fights UNION SELECT year, actor2_country FROM fights)
SELECT year, country, vertex_id, pagerank,
       row_number() OVER (PARTITION BY year ORDER BY round(pagerank, 12) DESC, country) - 1 AS ranking
FROM names JOIN ids USING (country) JOIN scores ON g = year AND id = vertex_id"""
)
