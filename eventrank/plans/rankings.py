"""Country rankings by PageRank: two-year comparisons, reports and per-group graphs.

The expensive part of every job is the single pass over the events that
reduces them to their latest versions and to weighted country pairs; PageRank
then works on at most one row per ordered country pair and group, and every
group (year, month, code family) is scored in the same loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.functions.scalars import display_rank
from eventrank.operators.events import (
    code_predicate,
    drop_self_loops,
    filter_actors_nonempty,
    filter_actors_not_null,
    filter_years,
    latest_versions,
    latest_versions_where,
    project_edges,
)
from eventrank.operators import pagerank as pr
from eventrank.operators.pagerank import pagerank_fixed, pagerank_threshold
from eventrank.operators.ranking import compare_consecutive, compare_periods, rank_positions, top_per_group, top_ranked
from eventrank.operators.topn import newest_rows
from eventrank.plans import sql_parts
from eventrank.session import cut_lineage, output_path
from eventrank.sinks.files import export_json, materialize_extract, read_json, write_rank_table
from eventrank.sources.code_lookup import parse_code_lookup
from eventrank.sources.json_records import decode_json_events
from eventrank.sources.tables import read_table

# Input cap of the two-year job: the newest events over both years together.
TWO_YEAR_CAP = 20_000_000
# Rows of the labelled report.
REPORT_ROWS = 300
EXTRACT_COLUMNS = ["event_id", "sqldate", "year", "actor1_country", "actor2_country", "event_code"]


def _world(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "world_events")


def scores_by(edges: DataFrame, by: Sequence[str], tol: float = 1e-4) -> DataFrame:
    """Threshold PageRank per group with zero-based positions: ``(*by, country, pagerank, ranking)``."""
    scores = pagerank_threshold(edges, tol=tol, by=by)
    return rank_positions(scores, by=by).withColumnRenamed("id", "country")


def two_year_extract(world_events: DataFrame, code: str, match: str, years: Sequence[int], cap: int | None) -> DataFrame:
    """Latest versions of the years' events with the code test, both countries non-NULL and different, capped newest first."""
    return newest_rows(two_year_candidates(world_events, code, match, years), cap)


def two_year_candidates(world_events: DataFrame, code: str, match: str, years: Sequence[int]) -> DataFrame:
    """The two-year extract before the newest-N cap."""
    needed = ["event_id", "sqldate", "year", "actor1_country", "actor2_country", "event_code", "event_root_code", "date_added"]
    a1, a2 = F.col("actor1_country"), F.col("actor2_country")
    keep = F.col("year").isin(list(years)) & a1.isNotNull() & a2.isNotNull() & (a1 != a2) & code_predicate(code, match)
    return latest_versions_where(world_events, needed, keep).select(*EXTRACT_COLUMNS)


def store_capped_extract(candidates: DataFrame, target: str, cap: int | None) -> DataFrame:
    """Stores the extract partitioned by year, with the newest-N cap applied, and returns it.

    The candidates are written to a folder of their own first, so the events are read
    once.  The extract itself is always the table at ``target``.
    """
    staged = materialize_extract(candidates, output_path(candidates.sparkSession, "extract_candidates"))
    return materialize_extract(newest_rows(staged, cap), target)


def rank_two_years(extract: DataFrame, current: int, previous: int) -> DataFrame:
    """Per-year PageRank of the extract and the side-by-side comparison."""
    ranked = scores_by(project_edges(extract, by=["year"]), ["year"])
    return compare_periods(ranked, current, previous, id_col="country")


def two_year_ranking(
    spark: SparkSession,
    data_dir: str,
    code: str = "061",
    match: str = "exact",
    current: int = 2016,
    previous: int = 2015,
    cap: int | None = TWO_YEAR_CAP,
    out_dir: str | None = None,
) -> DataFrame:
    """Stores the two-year extract by year, ranks both years and stores the five-column table."""
    out = out_dir or output_path(spark, "two_year_ranking")
    candidates = two_year_candidates(_world(spark, data_dir), code, match, [current, previous])
    stored = store_capped_extract(candidates, f"{out}/extract", cap)
    return write_rank_table(rank_two_years(stored, current, previous), f"{out}/ranking", current, previous)


def two_year_code_ranking(spark: SparkSession, data_dir: str, code: str = "061", out_dir: str | None = None) -> DataFrame:
    """Countries as targets of one exact event code, 2016 against 2015."""
    return two_year_ranking(spark, data_dir, code=code, match="exact", out_dir=out_dir)


def two_year_root_ranking(spark: SparkSession, data_dir: str, root: str = "19", out_dir: str | None = None) -> DataFrame:
    """Countries as targets of one root family (fight, root 19), 2016 against 2015."""
    return two_year_ranking(spark, data_dir, code=root, match="root", out_dir=out_dir)


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-code lookup of ``code_file`` as ``(event_code, description)``."""
    return parse_code_lookup(read_table(spark, data_dir, "code_file"))


REPORT_SCHEMA = (
    "country string, rank2016 bigint, pagerank2016 double, rank2015 bigint, pagerank2015 double, "
    "event_code string, description string"
)


def report_rows(comparison: DataFrame, prefix: str, description: str | None, current: int = 2016, previous: int = 2015, n: int = REPORT_ROWS) -> DataFrame:
    """The first ``n`` countries by the newer position, positions shown one-based, with the code's label."""
    top = comparison.orderBy(F.col(f"ranking{current}"), F.col("country")).limit(n)
    return top.select(
        "country",
        display_rank(f"ranking{current}").alias(f"rank{current}"),
        F.col(f"pagerank{current}"),
        display_rank(f"ranking{previous}").alias(f"rank{previous}"),
        F.col(f"pagerank{previous}"),
        F.lit(prefix).alias("event_code"),
        F.lit(description).cast("string").alias("description"),
    )


def event_family_rank_report(spark: SparkSession, data_dir: str, prefix: str = "061", out_dir: str | None = None) -> DataFrame:
    """Labelled top-300 report for a code and its descendants, stored as JSON and read back."""
    out = out_dir or output_path(spark, "event_family_rank_report")
    comparison = two_year_ranking(spark, data_dir, code=prefix, match="prefix", out_dir=out)
    label_row = code_labels(spark, data_dir).where(F.col("event_code") == F.lit(prefix)).select("description").first()
    report = report_rows(comparison, prefix, label_row[0] if label_row else None)
    export_json(report, f"{out}/report")
    return read_json(spark, f"{out}/report", REPORT_SCHEMA)


def _cap_per_group(extract: DataFrame, group: str, cap: int | None) -> DataFrame:
    """Applies the newest-N cap within each group; groups under the cap pass whole."""
    if cap is None:
        return extract
    over = [r[0] for r in extract.groupBy(group).count().where(F.col("count") > cap).select(group).collect()]
    if not over:
        return extract
    kept = extract.where(~F.col(group).isin(over))
    for g in over:
        kept = kept.unionByName(newest_rows(extract.where(F.col(group) == F.lit(g)), cap))
    return kept


def all_family_reports(spark: SparkSession, data_dir: str, current: int = 2016, previous: int = 2015, out_dir: str | None = None) -> DataFrame:
    """The labelled two-year top-300 report of every root family, all families in one PageRank loop.

    Writes one JSON report per family (a folder per ``event_root_code``) and returns them read back.
    The root list has at most one row per two-character code, so it is broadcast.
    """
    out = out_dir or output_path(spark, "all_family_reports")
    world = _world(spark, data_dir)
    needed = ["event_id", "sqldate", "year", "actor1_country", "actor2_country", "event_code", "date_added"]
    roots = world.select(F.col("event_root_code").alias("family")).where(F.length("family") == 2).distinct()
    events = latest_versions(world.select(*needed), needed)
    chosen = drop_self_loops(filter_actors_not_null(filter_years(events, [current, previous])))
    # A two-character root prefixes a code exactly when it equals the code's first
    # two characters, so families attach by an equi-join with the (small) root list.
    fam = chosen.withColumn("family", F.substring("event_code", 1, 2)).join(F.broadcast(roots), "family", "left_semi")
    fam = fam.select("family", *EXTRACT_COLUMNS)
    # Staged first, so the events are read once; the extract is always the table below ``out``.
    staged = materialize_extract(fam, output_path(spark, "family_candidates"), partition_by=("family", "year"))
    stored = materialize_extract(_cap_per_group(staged, "family", TWO_YEAR_CAP), f"{out}/extract", partition_by=("family", "year"))
    ranked = scores_by(project_edges(stored, by=["family", "year"]), ["family", "year"])

    def side(y: int) -> DataFrame:
        return ranked.where(F.col("year") == y).select(
            "family", "country", F.col("pagerank").alias(f"pagerank{y}"), F.col("ranking").alias(f"ranking{y}")
        )

    cmp = side(current).join(side(previous), ["family", "country"])
    top = top_per_group(cmp, ["family"], [F.col(f"ranking{current}"), F.col("country")], REPORT_ROWS, name="_pos")
    labels = code_labels(spark, data_dir)
    report = (
        top
        .join(F.broadcast(labels.withColumnRenamed("event_code", "family")), "family", "left")
        .select(
            F.col("family").alias("event_root_code"),
            "country",
            display_rank(f"ranking{current}").alias(f"rank{current}"),
            F.col(f"pagerank{current}"),
            display_rank(f"ranking{previous}").alias(f"rank{previous}"),
            F.col(f"pagerank{previous}"),
            "description",
        )
    )
    # One folder per family; the code also stays inside each row, because a
    # folder name such as "01" would be read back as a number.
    report = report.withColumn("family", F.col("event_root_code"))
    report.write.mode("overwrite").partitionBy("family").option("ignoreNullFields", "false").json(f"{out}/reports")
    schema = (
        f"event_root_code string, country string, rank{current} bigint, pagerank{current} double, "
        f"rank{previous} bigint, pagerank{previous} double, description string"
    )
    back = spark.read.schema(schema).json(f"{out}/reports")
    return back.select("event_root_code", "country", f"rank{current}", f"pagerank{current}", f"rank{previous}", f"pagerank{previous}", "description")


def _fight_edges(spark: SparkSession, data_dir: str, by: Sequence[str], year: int | None = None, root: str | None = "19") -> DataFrame:
    """Edges of cleaned events of one root family (and year), each event as its latest version."""
    a1, a2 = F.col("actor1_country"), F.col("actor2_country")
    keep = a1.isNotNull() & (a1 != "") & a2.isNotNull() & (a2 != "")
    if root is not None:
        keep = keep & (F.col("event_root_code") == F.lit(root))
    if year is not None:
        keep = keep & (F.col("year") == year)
    cols = ["year", "month_year", "event_root_code", "actor1_country", "actor2_country"]
    return project_edges(latest_versions_where(_world(spark, data_dir), cols, keep), by=by)


def pagerank_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fight-event PageRank of every year at once, with positions and the normalized score."""
    ranked = scores_by(_fight_edges(spark, data_dir, ["year"]), ["year"])
    totals = ranked.groupBy("year").agg(F.count(F.lit(1)).alias("_v"), F.sum("pagerank").alias("_s"))
    return ranked.join(totals, "year").select(
        "year", "country", "pagerank", "ranking", (F.col("pagerank") * F.col("_v") / F.col("_s")).alias("pagerank_normalized")
    )


def goldstein_weighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fight-event PageRank of every year with edges weighted by impact, not by count.

    An edge's weight is the summed absolute Goldstein score of its events (each
    event as its latest version), so a few destabilising attacks can outweigh
    many minor clashes.  A NULL or NaN score counts as zero; pairs whose events
    all score zero carry no weight and are left out of the graph.  Events are
    pre-aggregated to one row per (year, source, target) before the loop, so the
    loop's size is bounded by country pairs whatever the number of events.
    """
    a1, a2 = F.col("actor1_country"), F.col("actor2_country")
    keep = a1.isNotNull() & (a1 != "") & a2.isNotNull() & (a2 != "") & (F.col("event_root_code") == F.lit("19"))
    cols = ["year", "event_root_code", "actor1_country", "actor2_country", "goldstein"]
    events = latest_versions_where(_world(spark, data_dir), cols, keep)
    impact = F.coalesce(F.nanvl(F.abs(F.col("goldstein")), F.lit(0.0)), F.lit(0.0))
    edges = (
        events.groupBy("year", F.col("actor1_country").alias("src"), F.col("actor2_country").alias("dst"))
        .agg(F.sum(impact).alias("impact"))
        .where(F.col("impact") > 0)
    )
    scores = pagerank_threshold(edges, tol=1e-4, by=["year"], weight="impact")
    return rank_positions(scores, by=["year"]).select("year", F.col("id").alias("country"), "pagerank", "ranking")


def monthly_country_pagerank(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Fight-event PageRank per month of one year, each month its own graph."""
    return scores_by(_fight_edges(spark, data_dir, ["month_year"], year=year), ["month_year"])


def pagerank_by_root_family(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """PageRank within each root family for one year, self-loops dropped, one graph per family."""
    a1, a2 = F.col("actor1_country"), F.col("actor2_country")
    keep = a1.isNotNull() & (a1 != "") & a2.isNotNull() & (a2 != "") & (a1 != a2) & (F.col("year") == year)
    events = latest_versions_where(_world(spark, data_dir), ["year", "event_root_code", "actor1_country", "actor2_country"], keep)
    ranked = scores_by(project_edges(events, by=["event_root_code"]), ["event_root_code"])
    return ranked.select("event_root_code", "country", "pagerank", "ranking")


def pagerank_fixed_rounds(spark: SparkSession, data_dir: str, year: int = 2016, rounds: int = 20) -> DataFrame:
    """Fixed-round PageRank of the year's fight events, starting at 1 and normalized to the vertex count."""
    edges = _fight_edges(spark, data_dir, [], year=year)
    scores = pagerank_fixed(edges, max_iter=rounds, reset_prob=0.15, initial=1.0, normalize=True)
    return scores.select(F.col("id").alias("country"), "pagerank")


def pagerank_fixed_point(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """The exact PageRank fixed point of the year's fight-event graph (relative error below 5e-7)."""
    edges = _fight_edges(spark, data_dir, [], year=year)
    return pr.pagerank_fixed_point(edges, rel_tol=5e-7).select(F.col("id").alias("country"), "pagerank")


def conflict_rank_from_table(spark: SparkSession, data_dir: str, cap: int = 100_000, n: int = 20) -> DataFrame:
    """Top countries by PageRank (tolerance 0.01) over any ``cap`` qualifying fight-event rows of the table."""
    rows = filter_actors_nonempty(_world(spark, data_dir).select("actor1_country", "actor2_country", "event_root_code"))
    rows = rows.where(F.col("event_root_code") == "19").limit(cap)
    # Which rows the limit takes may differ between reads, so they are stored before the loop reads them.
    scores = pagerank_threshold(cut_lineage(project_edges(rows)), tol=0.01)
    return top_ranked(scores, n).select(F.col("id").alias("country"), "pagerank")


def rank_movers(spark: SparkSession, data_dir: str, n: int = 20, out_dir: str | None = None) -> DataFrame:
    """Countries whose fight-event position moved most from 2015 to 2016 (positive: rose)."""
    cmp = two_year_root_ranking(spark, data_dir, out_dir=out_dir)
    moved = cmp.select("country", "ranking2016", "ranking2015", (F.col("ranking2015") - F.col("ranking2016")).alias("change"))
    return moved.orderBy(F.abs("change").desc(), F.col("country")).limit(n)


def consecutive_year_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every year's fight-event ranking next to the year before, for countries ranked in both."""
    ranked = scores_by(_fight_edges(spark, data_dir, ["year"]), ["year"])
    return compare_consecutive(ranked, id_col="country").select(
        "year", "country", "pagerank", "ranking", "prev_pagerank", "prev_ranking"
    )


JSON_RANKING_SCHEMA = "country string, pagerank2016 double, ranking2016 bigint, pagerank2015 double, ranking2015 bigint"


def json_two_year_ranking(spark: SparkSession, data_dir: str, current: int = 2016, previous: int = 2015, out_dir: str | None = None) -> DataFrame:
    """Ranks 2016 and 2015 from connector JSON records and writes the rows as JSON objects.

    Records that are not valid JSON, or lack a country, are set aside in their own folder.
    """
    out = out_dir or output_path(spark, "json_two_year_ranking")
    decoded = decode_json_events(read_table(spark, data_dir, "event_records"))
    usable = F.col("valid") & F.col("actor1_country").isNotNull() & F.col("actor2_country").isNotNull()
    decoded.where(~usable).select("record_id", "payload").write.mode("overwrite").parquet(f"{out}/set_aside")
    years = {str(current): current, str(previous): previous}
    edges = decoded.where(usable & F.col("year_text").isin(list(years))).select(
        F.col("year_text").cast("int").alias("year"), F.col("actor1_country").alias("src"), F.col("actor2_country").alias("dst")
    )
    ranked = scores_by(edges, ["year"])
    cmp = compare_periods(ranked, current, previous, id_col="country")
    export_json(cmp, f"{out}/ranking")
    return read_json(spark, f"{out}/ranking", JSON_RANKING_SCHEMA)


def _two_year_sql(code_test: str) -> str:
    return (
        "WITH RECURSIVE"
        + sql_parts.LATEST_EVENTS
        + f""",
ext AS (
  SELECT event_id, sqldate, year, actor1_country, actor2_country FROM latest
  WHERE year IN (2015, 2016) AND {code_test}
    AND actor1_country IS NOT NULL AND actor2_country IS NOT NULL AND actor1_country <> actor2_country
  ORDER BY sqldate DESC, event_id DESC LIMIT 20000000
),
edges AS (SELECT year AS g, actor1_country AS src, actor2_country AS dst FROM ext),"""
        + sql_parts.threshold_pagerank()
        + """,
cmp AS (
  SELECT c.id AS country, c.pagerank AS pagerank2016, c.ranking AS ranking2016,
         p.pagerank AS pagerank2015, p.ranking AS ranking2015
  FROM ranked c JOIN ranked p ON c.id = p.id AND c.g = 2016 AND p.g = 2015
)"""
    )


TWO_YEAR_CODE_RANKING_SQL = _two_year_sql("event_code = '061'") + "\nSELECT * FROM cmp"
TWO_YEAR_ROOT_RANKING_SQL = _two_year_sql("event_root_code = '19'") + "\nSELECT * FROM cmp"

RANK_MOVERS_SQL = (
    _two_year_sql("event_root_code = '19'")
    + """
SELECT country, ranking2016, ranking2015, ranking2015 - ranking2016 AS change FROM cmp
ORDER BY abs(ranking2015 - ranking2016) DESC, country LIMIT 20"""
)

EVENT_FAMILY_RANK_REPORT_SQL = (
    _two_year_sql("starts_with(event_code, '061')")
    + """,
lookup_lines AS (
  SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM code_file WHERE line_no > (SELECT min(line_no) FROM code_file)
),
lookup AS (
  SELECT trim(text[1:strpos(text, chr(9)) - 1]) AS event_code,
         arg_max(text[strpos(text, chr(9)) + 1:], line_no) AS description
  FROM lookup_lines WHERE text <> '' AND strpos(text, chr(9)) > 0 GROUP BY 1
)
SELECT country, ranking2016 + 1 AS rank2016, pagerank2016, ranking2015 + 1 AS rank2015, pagerank2015,
       '061' AS event_code, (SELECT description FROM lookup WHERE event_code = '061') AS description
FROM cmp ORDER BY ranking2016 LIMIT 300"""
)

_FIGHT_EDGES = "WITH RECURSIVE" + sql_parts.CLEAN_EVENTS

PAGERANK_ALL_YEARS_SQL = (
    _FIGHT_EDGES
    + """,
edges AS (SELECT year AS g, actor1_country AS src, actor2_country AS dst FROM clean WHERE event_root_code = '19'),"""
    + sql_parts.threshold_pagerank()
    + """
SELECT g AS year, id AS country, pagerank, ranking,
       pagerank * count(*) OVER (PARTITION BY g) / sum(pagerank) OVER (PARTITION BY g) AS pagerank_normalized
FROM ranked"""
)

MONTHLY_COUNTRY_PAGERANK_SQL = (
    _FIGHT_EDGES
    + """,
edges AS (SELECT month_year AS g, actor1_country AS src, actor2_country AS dst FROM clean
          WHERE event_root_code = '19' AND year = 2016),"""
    + sql_parts.threshold_pagerank()
    + "\nSELECT g AS month_year, id AS country, pagerank, ranking FROM ranked"
)

PAGERANK_BY_ROOT_FAMILY_SQL = (
    _FIGHT_EDGES
    + """,
edges AS (SELECT event_root_code AS g, actor1_country AS src, actor2_country AS dst FROM clean
          WHERE year = 2016 AND actor1_country <> actor2_country),"""
    + sql_parts.threshold_pagerank()
    + "\nSELECT g AS event_root_code, id AS country, pagerank, ranking FROM ranked"
)

CONSECUTIVE_YEAR_RANK_CHANGES_SQL = (
    _FIGHT_EDGES
    + """,
edges AS (SELECT year AS g, actor1_country AS src, actor2_country AS dst FROM clean WHERE event_root_code = '19'),"""
    + sql_parts.threshold_pagerank()
    + """
SELECT c.g AS year, c.id AS country, c.pagerank, c.ranking, p.pagerank AS prev_pagerank, p.ranking AS prev_ranking
FROM ranked c JOIN ranked p ON c.id = p.id AND p.g = c.g - 1"""
)

CONFLICT_RANK_FROM_TABLE_SQL = (
    """WITH RECURSIVE
edges AS (
  SELECT 0 AS g, actor1_country AS src, actor2_country AS dst FROM world_events
  WHERE actor1_country IS NOT NULL AND actor1_country <> '' AND actor2_country IS NOT NULL
    AND actor2_country <> '' AND event_root_code = '19'
),"""
    + sql_parts.threshold_pagerank("0.01")
    + "\nSELECT id AS country, pagerank FROM ranked ORDER BY round(pagerank, 12) DESC, id LIMIT 20"
)

PAGERANK_FIXED_ROUNDS_SQL = (
    _FIGHT_EDGES
    + """,
pairs AS (SELECT actor1_country AS src, actor2_country AS dst, count(*) AS n FROM clean
          WHERE event_root_code = '19' AND year = 2016 GROUP BY 1, 2),
w AS (SELECT src, dst, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY src) AS p FROM pairs),
v AS (SELECT src AS id FROM pairs UNION SELECT dst FROM pairs),
links AS (SELECT src, dst, p, false AS own FROM w UNION ALL SELECT id, id, NULL, true FROM v),
r(k, id, score) AS (
  SELECT 0, id, CAST(1.0 AS DOUBLE) FROM v
  UNION ALL
  SELECT r.k + 1, l.dst, 0.15 + 0.85 * coalesce(sum(CASE WHEN NOT l.own THEN r.score * l.p END), 0)
  FROM r JOIN links l ON r.id = l.src
  WHERE r.k < 20
  GROUP BY r.k, l.dst
),
last AS (SELECT id, score FROM r WHERE k = 20)
SELECT id AS country, score * count(*) OVER () / sum(score) OVER () AS pagerank FROM last"""
)


def country_rank_streaks(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Runs of consecutive years each country spends in the top ``top`` fight-event positions.

    One row per country and run: first and last year of the run, its length and
    the best position reached in it.  Years are consecutive calendar years; a
    year without a graph breaks a run.
    """
    ranked = scores_by(_fight_edges(spark, data_dir, ["year"]), ["year"]).where(F.col("ranking") < top)
    w = Window.partitionBy("country").orderBy("year")
    runs = ranked.withColumn("_run", F.col("year") - F.row_number().over(w))
    return runs.groupBy("country", "_run").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.min("ranking").alias("best_ranking"),
    ).drop("_run")


COUNTRY_RANK_STREAKS_SQL = (
    _FIGHT_EDGES
    + """,
edges AS (SELECT year AS g, actor1_country AS src, actor2_country AS dst FROM clean WHERE event_root_code = '19'),"""
    + sql_parts.threshold_pagerank()
    + """,
topr AS (SELECT g AS year, id AS country, ranking FROM ranked WHERE ranking < 20),
runs AS (SELECT *, year - row_number() OVER (PARTITION BY country ORDER BY year) AS run FROM topr)
SELECT country, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years, min(ranking) AS best_ranking
FROM runs GROUP BY country, run"""
)

ALL_FAMILY_REPORTS_SQL = (
    "WITH RECURSIVE"
    + sql_parts.LATEST_EVENTS
    + """,
roots AS (SELECT DISTINCT event_root_code AS family FROM world_events WHERE length(event_root_code) = 2),
ext AS (
  SELECT r.family, l.event_id, l.sqldate, l.year, l.actor1_country, l.actor2_country
  FROM latest l JOIN roots r ON starts_with(l.event_code, r.family)
  WHERE l.year IN (2015, 2016) AND l.actor1_country IS NOT NULL AND l.actor2_country IS NOT NULL
    AND l.actor1_country <> l.actor2_country
),
edges AS (SELECT family || ':' || year AS g, actor1_country AS src, actor2_country AS dst FROM ext),"""
    + sql_parts.threshold_pagerank()
    + """,
split AS (SELECT split_part(g, ':', 1) AS family, CAST(split_part(g, ':', 2) AS INTEGER) AS year, id, pagerank, ranking FROM ranked),
cmp AS (
  SELECT c.family, c.id AS country, c.pagerank AS pagerank2016, c.ranking AS ranking2016,
         p.pagerank AS pagerank2015, p.ranking AS ranking2015,
         row_number() OVER (PARTITION BY c.family ORDER BY c.ranking, c.id) AS pos
  FROM split c JOIN split p ON c.family = p.family AND c.id = p.id AND c.year = 2016 AND p.year = 2015
),
lookup_lines AS (
  SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM code_file WHERE line_no > (SELECT min(line_no) FROM code_file)
),
lookup AS (
  SELECT trim(text[1:strpos(text, chr(9)) - 1]) AS event_code,
         arg_max(text[strpos(text, chr(9)) + 1:], line_no) AS description
  FROM lookup_lines WHERE text <> '' AND strpos(text, chr(9)) > 0 GROUP BY 1
)
SELECT family AS event_root_code, country, ranking2016 + 1 AS rank2016, pagerank2016, ranking2015 + 1 AS rank2015,
       pagerank2015, lookup.description
FROM cmp LEFT JOIN lookup ON lookup.event_code = cmp.family WHERE pos <= 300"""
)

JSON_TWO_YEAR_RANKING_SQL = (
    """WITH RECURSIVE
ok AS (SELECT payload FROM event_records WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
rec AS (
  SELECT json_extract_string(payload, '$.Year') AS year_text,
         json_extract_string(payload, '$.Actor1CountryCode') AS a1,
         json_extract_string(payload, '$.Actor2CountryCode') AS a2
  FROM ok
),
edges AS (SELECT CAST(year_text AS INTEGER) AS g, a1 AS src, a2 AS dst FROM rec
          WHERE a1 IS NOT NULL AND a2 IS NOT NULL AND year_text IN ('2015', '2016')),"""
    + sql_parts.threshold_pagerank()
    + """
SELECT c.id AS country, c.pagerank AS pagerank2016, c.ranking AS ranking2016, p.pagerank AS pagerank2015, p.ranking AS ranking2015
FROM ranked c JOIN ranked p ON c.id = p.id AND c.g = 2016 AND p.g = 2015"""
)
