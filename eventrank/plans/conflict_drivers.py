"""What drives fighting: who instigates it, how firm the yearly ranks are, and which events precede it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.functions.scalars import yyyymmdd_to_date
from eventrank.operators.events import A1, A2, latest_versions_where, project_edges
from eventrank.operators.graph import weighted_edges
from eventrank.operators.hubs import sender_receiver_scores
from eventrank.operators.pagerank import pagerank_threshold
from eventrank.operators.ranking import rank_positions
from eventrank.plans.code_labels import LOOKUP_SQL, code_lookup_load, label_event_codes
from eventrank.plans.conflict_patterns import between_two, named
from eventrank.plans.sql_parts import CLEAN_EVENTS, threshold_pagerank
from eventrank.session import cut_lineage
from eventrank.sources.tables import read_table


def conflict_instigators(spark: SparkSession, data_dir: str, root: str = "19", rounds: int = 20) -> DataFrame:
    """Countries per year by how much they fight the main targets, and how much the main instigators fight them."""
    keep = between_two() & (F.col("event_root_code") == root)
    events = latest_versions_where(read_table(spark, data_dir, "world_events"), ["year", A1, A2], keep)
    scores = sender_receiver_scores(project_edges(events, by=["year"]), ["year"], rounds)
    scores = scores.withColumnsRenamed({"id": "country", "sends": "instigator", "receives": "target"})
    for role in ("instigator", "target"):
        scores = rank_positions(scores, ["year"], role, "country", f"{role}_ranking")
    return scores.select("year", "country", "instigator", "instigator_ranking", "target", "target_ranking")


CONFLICT_INSTIGATORS_SQL = (
    "WITH RECURSIVE"
    + CLEAN_EVENTS
    + """,
pairs AS (SELECT year, actor1_country AS src, actor2_country AS dst, count(*) AS n FROM clean
          WHERE event_root_code = '19' AND actor1_country <> actor2_country GROUP BY ALL),
shares AS (SELECT year, src, dst, n / sqrt(sum(n * n) OVER (PARTITION BY year)) AS share FROM pairs),
-- Odd steps hold target scores, even ones instigator scores.
steps(k, year, id, score) AS (
  SELECT 0, year, src, CAST(1 AS DOUBLE) FROM (SELECT DISTINCT year, src FROM pairs)
  UNION ALL
  SELECT k + 1, year, CASE WHEN k % 2 = 0 THEN dst ELSE src END, sum(score * share)
  FROM steps JOIN shares USING (year) WHERE k < 40 AND id = CASE WHEN k % 2 = 0 THEN src ELSE dst END GROUP BY ALL
),
last AS (SELECT k, year, id, score / sum(score) OVER (PARTITION BY k, year) AS score FROM steps WHERE k >= 39),
countries AS (SELECT year, src AS country FROM pairs UNION SELECT year, dst FROM pairs),
found AS (SELECT c.year, country, coalesce(i.score, 0) AS instigator, coalesce(t.score, 0) AS target FROM countries c
          LEFT JOIN last i ON i.k = 40 AND i.year = c.year AND i.id = country LEFT JOIN last t ON t.k = 39 AND t.year = c.year AND t.id = country)
SELECT year, country, instigator, row_number() OVER (PARTITION BY year ORDER BY round(instigator, 12) DESC, country) - 1 AS instigator_ranking,
       target, row_number() OVER (PARTITION BY year ORDER BY round(target, 12) DESC, country) - 1 AS target_ranking FROM found"""
)


def conflict_rank_stability(spark: SparkSession, data_dir: str, root: str = "19") -> DataFrame:
    """Each country's yearly fight rank, and its best and worst rank when any one month is left out.

    Events are counted per month and pair once.  The graph without a month has the year's
    counts less that month's, and all graphs are ranked in one loop.
    """
    keep = named() & (F.col("event_root_code") == root)
    events = latest_versions_where(read_table(spark, data_dir, "world_events"), ["year", "month_year", A1, A2], keep)
    monthly = cut_lineage(weighted_edges(project_edges(events, by=["year", "month_year"]), ["year", "month_year"]))
    whole = weighted_edges(monthly, ["year"], "n")
    months = monthly.select("year", "month_year").distinct()
    without = (
        whole.join(months, "year").join(monthly.withColumnRenamed("n", "n_month"), ["year", "month_year", "src", "dst"], "left")
        .select("year", F.col("month_year").cast("string").alias("left_out"), "src", "dst", (F.col("n") - F.coalesce("n_month", F.lit(0))).alias("n"))
        .where("n > 0")
    )
    graphs = whole.withColumn("left_out", F.lit("")).unionByName(without)
    groups = ["year", "left_out"]
    ranked = cut_lineage(rank_positions(pagerank_threshold(graphs, by=groups, weight="n"), groups).withColumnRenamed("id", "country"))
    reduced = ranked.where("left_out != ''").groupBy("year", "country").agg(
        F.min("ranking").alias("best_ranking"), F.max("ranking").alias("worst_ranking"), F.count(F.lit(1)).alias("n_rankings")
    )
    return ranked.where("left_out = ''").join(reduced, ["year", "country"], "left").select(
        "year", "country", "ranking", "best_ranking", "worst_ranking", F.coalesce("n_rankings", F.lit(0)).alias("n_rankings")
    )


CONFLICT_RANK_STABILITY_SQL = (
    "WITH RECURSIVE"
    + CLEAN_EVENTS
    + """,
fights AS (SELECT year, month_year, actor1_country AS src, actor2_country AS dst FROM clean WHERE event_root_code = '19'),
months AS (SELECT DISTINCT year, month_year AS left_out FROM fights),
edges AS (SELECT {'year': year, 'left_out': 0} AS g, src, dst FROM fights UNION ALL
          SELECT {'year': year, 'left_out': left_out}, src, dst FROM fights JOIN months USING (year) WHERE month_year <> left_out),"""
    + threshold_pagerank()
    + """
SELECT a.g.year AS year, a.id AS country, any_value(a.ranking) AS ranking, min(b.ranking) AS best_ranking, max(b.ranking) AS worst_ranking,
       count(b.ranking) AS n_rankings
FROM ranked a LEFT JOIN ranked b ON b.g.year = a.g.year AND b.id = a.id AND b.g.left_out <> 0 WHERE a.g.left_out = 0 GROUP BY ALL"""
)


def escalating_event_codes(spark: SparkSession, data_dir: str, root: str = "19", days: int = 30) -> DataFrame:
    """Per event code, how many events had a fight of the same two countries in the ``days`` days before or after.

    Events are counted per pair, day and code first, so the frames over calendar days hold
    few rows, however often a pair meets.
    """
    events = latest_versions_where(read_table(spark, data_dir, "world_events"), ["sqldate", "event_code", "event_root_code", A1, A2], between_two())
    counts = (
        events.groupBy(F.least(A1, A2).alias("country_a"), F.greatest(A1, A2).alias("country_b"), F.unix_date(yyyymmdd_to_date("sqldate")).alias("day"), "event_code")
        .agg(F.count(F.lit(1)).alias("n"), F.max((F.col("event_root_code") == root).cast("int")).alias("fights"))
        .where("day IS NOT NULL")
    )
    pair = Window.partitionBy("country_a", "country_b").orderBy("day")
    near = counts.withColumns({"before": F.max("fights").over(pair.rangeBetween(-days, -1)), "after": F.max("fights").over(pair.rangeBetween(1, days))})

    def events_with(side: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(side) == 1, F.col("n"))), F.lit(0))

    found = near.groupBy("event_code").agg(F.sum("n").alias("n_events"), events_with("before").alias("n_fight_before"), events_with("after").alias("n_fight_after"))
    return label_event_codes(found, code_lookup_load(spark, data_dir)).select("event_code", "description", "n_events", "n_fight_before", "n_fight_after")


ESCALATING_EVENT_CODES_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + ","
    + LOOKUP_SQL
    + """,
dated AS (SELECT event_id, event_code, event_root_code, least(actor1_country, actor2_country) AS a, greatest(actor1_country, actor2_country) AS b,
                 TRY_STRPTIME(CAST(sqldate AS VARCHAR), '%Y%m%d')::DATE AS day FROM clean WHERE actor1_country <> actor2_country),
fights AS (SELECT DISTINCT a, b, day AS fight_day FROM dated WHERE event_root_code = '19' AND day IS NOT NULL),
near AS (SELECT event_id, event_code, coalesce(bool_or(fight_day - day BETWEEN -30 AND -1), false) AS before,
                coalesce(bool_or(fight_day - day BETWEEN 1 AND 30), false) AS after
         FROM dated LEFT JOIN fights USING (a, b) WHERE day IS NOT NULL GROUP BY ALL)
SELECT event_code, description, count(*) AS n_events, count(*) FILTER (WHERE before) AS n_fight_before, count(*) FILTER (WHERE after) AS n_fight_after
FROM near LEFT JOIN lookup USING (event_code) GROUP BY ALL"""
)
