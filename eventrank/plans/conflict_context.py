"""Fights in their context: the ranks of both sides before them, and who took sides while they lasted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.functions.scalars import yyyymmdd_to_date
from eventrank.operators.events import A1, A2, latest_versions_where, project_edges
from eventrank.operators.joins import as_of_join, span_join
from eventrank.plans.conflict_patterns import CONFLICT_EPISODES_SQL, between_two, conflict_episodes, named
from eventrank.plans.rankings import scores_by
from eventrank.plans.sql_parts import CLEAN_EVENTS, threshold_pagerank
from eventrank.session import cut_lineage
from eventrank.sources.tables import read_table

def fights_by_prior_rank(spark: SparkSession, data_dir: str, root: str = "19") -> DataFrame:
    """Every fight event with each country's score and position in its last monthly ranking before the event's month."""
    keep = named() & (F.col("event_root_code") == root)
    fights = cut_lineage(latest_versions_where(read_table(spark, data_dir, "world_events"), ["month_year", A1, A2], keep).drop("date_added"))
    ranked = scores_by(project_edges(fights, by=["month_year"]), ["month_year"])
    states = cut_lineage(ranked.withColumn("rank_month", F.col("month_year")))
    for actor in ("actor1", "actor2"):
        own = states.withColumnsRenamed({"country": f"{actor}_country"} | {name: f"{actor}_{name}" for name in ("rank_month", "pagerank", "ranking")})
        fights = as_of_join(fights, own, [f"{actor}_country"], "month_year", [f"{actor}_rank_month", f"{actor}_pagerank", f"{actor}_ranking"])
    return fights


FIGHTS_BY_PRIOR_RANK_SQL = (
    "WITH RECURSIVE"
    + CLEAN_EVENTS
    + """,
fights AS (SELECT event_id, month_year, actor1_country, actor2_country FROM clean WHERE event_root_code = '19'),
edges AS (SELECT month_year AS g, actor1_country AS src, actor2_country AS dst FROM fights),"""
    + threshold_pagerank()
    + """
SELECT event_id, month_year, actor1_country, actor2_country,
       a.g AS actor1_rank_month, a.pagerank AS actor1_pagerank, a.ranking AS actor1_ranking,
       b.g AS actor2_rank_month, b.pagerank AS actor2_pagerank, b.ranking AS actor2_ranking
FROM fights ASOF LEFT JOIN ranked a ON a.id = actor1_country AND month_year > a.g
ASOF LEFT JOIN ranked b ON b.id = actor2_country AND month_year > b.g"""
)


def conflict_side_takers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per episode of conflict, the third countries that acted towards a side, and the side they treated better.

    Events are added up per day and pair of countries first, so a country that many others
    act towards adds no more rows than there are days and actors.
    """
    score = F.when(F.abs("goldstein") < float("inf"), F.col("goldstein")).otherwise(0.0)
    events = latest_versions_where(read_table(spark, data_dir, "world_events"), ["sqldate", "goldstein", A1, A2], named())
    days = (
        events.groupBy(F.col(A1).alias("third_country"), F.col(A2).alias("side"), yyyymmdd_to_date("sqldate").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("impact"))
        .where("day IS NOT NULL")
    )
    episodes = conflict_episodes(spark, data_dir).select("country_a", "country_b", "start_day", "end_day")
    sides = episodes.withColumn("side", F.explode(F.array("country_a", "country_b")))
    met = span_join(days, sides, ["side"], "day", "start_day", "end_day").where("third_country NOT IN (country_a, country_b)")

    def total(column: str, side: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side") == F.col(side), F.col(column))), F.lit(0))

    found = met.groupBy("country_a", "country_b", "start_day", "end_day", "third_country").agg(
        total("n", "country_a").alias("n_to_a"), total("n", "country_b").alias("n_to_b"),
        F.round(total("impact", "country_a"), 6).alias("impact_a"), F.round(total("impact", "country_b"), 6).alias("impact_b"),
    )
    a, b = F.col("impact_a"), F.col("impact_b")
    return found.withColumn("favoured", F.when(a > b, F.col("country_a")).when(b > a, F.col("country_b")))


CONFLICT_SIDE_TAKERS_SQL = (
    "WITH episodes AS ("
    + CONFLICT_EPISODES_SQL
    + "),"
    + CLEAN_EVENTS
    + """,
days AS (SELECT *, TRY_STRPTIME(CAST(sqldate AS VARCHAR), '%Y%m%d')::DATE AS day,
                CASE WHEN isfinite(goldstein) THEN goldstein ELSE 0 END AS impact FROM clean),
sums AS (SELECT country_a, country_b, start_day, end_day, actor1_country AS third_country,
                count(*) FILTER (WHERE actor2_country = country_a) AS n_to_a, count(*) FILTER (WHERE actor2_country = country_b) AS n_to_b,
                round(coalesce(sum(impact) FILTER (WHERE actor2_country = country_a), 0), 6) AS impact_a,
                round(coalesce(sum(impact) FILTER (WHERE actor2_country = country_b), 0), 6) AS impact_b
         FROM episodes JOIN days ON actor2_country IN (country_a, country_b) AND actor1_country NOT IN (country_a, country_b)
              AND day BETWEEN start_day AND end_day GROUP BY ALL)
SELECT *, CASE WHEN impact_a > impact_b THEN country_a WHEN impact_b > impact_a THEN country_b END AS favoured FROM sums"""
)


def relation_turning_points(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Months in which the balance of a pair's relations over ``months`` months changes its sign.

    Impact scores are added up per pair and month first.  The frame then covers calendar
    months, so months without events count as 0.
    """
    score = F.col("goldstein")
    keep = between_two() & (F.abs(score) < float("inf"))
    events = latest_versions_where(read_table(spark, data_dir, "world_events"), ["sqldate", "goldstein", A1, A2], keep)
    month = F.trunc(yyyymmdd_to_date("sqldate"), "month")
    sums = events.groupBy(F.least(A1, A2).alias("country_a"), F.greatest(A1, A2).alias("country_b"), month.alias("month")).agg(F.sum(score).alias("impact"))
    pair = Window.partitionBy("country_a", "country_b")
    number = F.year("month") * 12 + F.month("month")
    trailing = pair.orderBy("number").rangeBetween(1 - months, 0)
    balances = sums.where("month IS NOT NULL").withColumn("number", number).withColumn("balance", F.round(F.sum("impact").over(trailing), 6)).where("balance != 0")
    turns = balances.withColumn("previous_balance", F.lag("balance").over(pair.orderBy("month")))
    return turns.where(F.signum("previous_balance") != F.signum("balance")).select("country_a", "country_b", "month", "previous_balance", "balance")


RELATION_TURNING_POINTS_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """,
sums AS (SELECT least(actor1_country, actor2_country) AS country_a, greatest(actor1_country, actor2_country) AS country_b,
                date_trunc('month', TRY_STRPTIME(CAST(sqldate AS VARCHAR), '%Y%m%d'))::DATE AS month, sum(goldstein) AS impact
         FROM clean WHERE actor1_country <> actor2_country AND isfinite(goldstein) GROUP BY ALL),
balances AS (SELECT *, round(sum(impact) OVER (PARTITION BY country_a, country_b ORDER BY month
                                               RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW), 6) AS balance
             FROM sums WHERE month IS NOT NULL),
turns AS (SELECT *, lag(balance) OVER (PARTITION BY country_a, country_b ORDER BY month) AS previous_balance FROM balances WHERE balance <> 0)
SELECT country_a, country_b, month, previous_balance, balance FROM turns WHERE sign(previous_balance) <> sign(balance)"""
)
