"""Checks and extracts of the warehouse event table: versions, codes, countries, arrival and caps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import is_clean_country, yyyymmdd_to_date
from eventrank.operators.events import clean_events, first_versions, latest_versions
from eventrank.operators.topn import newest_rows
from eventrank.plans.rankings import TWO_YEAR_CAP, store_capped_extract, two_year_candidates
from eventrank.plans.sql_parts import CLEAN_EVENTS, LATEST_EVENTS
from eventrank.schema import WORLD_EVENT_COLUMNS
from eventrank.session import cut_lineage, output_path
from eventrank.sinks.files import export_csv, read_csv
from eventrank.sinks.versions import merge_into
from eventrank.sources.tables import read_table


def _world(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "world_events")


def code_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per year at the root, base and full-code level, plus yearly totals."""
    cols = ["year", "event_root_code", "event_base_code", "event_code"]
    events = latest_versions(_world(spark, data_dir).select("event_id", "date_added", *cols), cols)
    rolled = events.rollup(*cols).agg(F.count(F.lit(1)).alias("n_events"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, "code").when(F.col("_gid") == 1, "base").when(F.col("_gid") == 3, "root").when(F.col("_gid") == 7, "year")
    )
    return rolled.where(F.col("_gid").isin(0, 1, 3, 7)).select("year", level.alias("level"), *cols[1:], "n_events")


CODE_HIERARCHY_ROLLUP_SQL = (
    "WITH"
    + LATEST_EVENTS
    + """
SELECT year,
       CASE grouping(event_root_code, event_base_code, event_code)
            WHEN 0 THEN 'code' WHEN 1 THEN 'base' WHEN 3 THEN 'root' ELSE 'year' END AS level,
       event_root_code, event_base_code, event_code, count(*) AS n_events
FROM latest
GROUP BY GROUPING SETS ((year), (year, event_root_code), (year, event_root_code, event_base_code),
                        (year, event_root_code, event_base_code, event_code))"""
)


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events republished at least once: versions, rows, first and latest arrival and coverage."""
    world = _world(spark, data_dir).select("event_id", "date_added", "num_mentions")
    # Copies of a version collapse first (partially, on the map side).
    versions = world.groupBy("event_id", "date_added").agg(F.count(F.lit(1)).alias("_rows"), F.max("num_mentions").alias("_m"))
    per_event = versions.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("_rows").alias("n_rows"),
        F.min("date_added").alias("first_added"),
        F.max("date_added").alias("last_added"),
        F.min_by("_m", "date_added").alias("mentions_first"),
        F.max_by("_m", "date_added").alias("mentions_last"),
    )
    return per_event.where(F.col("n_versions") >= 2).select(
        "event_id", "n_versions", F.col("n_rows").cast("long").alias("n_rows"), "first_added", "last_added", "mentions_first", "mentions_last"
    )


EVENT_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT event_id, date_added, count(*) AS r, max(num_mentions) AS m FROM world_events GROUP BY event_id, date_added
)
SELECT event_id, count(*) AS n_versions, CAST(sum(r) AS BIGINT) AS n_rows, min(date_added) AS first_added,
       max(date_added) AS last_added, arg_min(m, date_added) AS mentions_first, arg_max(m, date_added) AS mentions_last
FROM v GROUP BY event_id HAVING count(*) >= 2"""


def dirty_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country values that are not exactly three letters A to Z, with their rows on each side."""
    world = _world(spark, data_dir)
    sides = world.select(F.col("actor1_country").alias("country"), F.lit(1).alias("a1"), F.lit(0).alias("a2")).unionByName(
        world.select(F.col("actor2_country").alias("country"), F.lit(0).alias("a1"), F.lit(1).alias("a2"))
    )
    dirty = sides.where(F.col("country").isNotNull() & ~is_clean_country("country"))
    return dirty.groupBy("country").agg(F.sum("a1").cast("long").alias("n_actor1"), F.sum("a2").cast("long").alias("n_actor2"))


DIRTY_COUNTRY_CODES_SQL = """
WITH s AS (
  SELECT actor1_country AS country, 1 AS a1, 0 AS a2 FROM world_events
  UNION ALL SELECT actor2_country, 0, 1 FROM world_events
)
SELECT country, CAST(sum(a1) AS BIGINT) AS n_actor1, CAST(sum(a2) AS BIGINT) AS n_actor2 FROM s
WHERE country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{3}')
GROUP BY country"""


def late_after(day_col, added_col, days: int = 3):
    """True when ``added`` is at or after midnight (UTC) starting day ``day + days + 1``."""
    limit = (F.unix_date(day_col).cast("long") + days + 1) * F.lit(86_400_000_000)
    return F.unix_micros(added_col) >= limit


def late_arrivals(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Per event month: events, and those whose first arrival came more than ``days`` days after their day."""
    cols = ["sqldate", "month_year", "date_added"]
    first = first_versions(_world(spark, data_dir).select("event_id", *cols), cols)
    late = late_after(yyyymmdd_to_date("sqldate"), F.col("date_added"), days)
    return first.groupBy("month_year").agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(late, 1)).alias("n_late")
    )


LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY date_added) AS rn FROM world_events
  ) WHERE rn = 1
)
SELECT month_year, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(date_added) >=
         (datediff('day', DATE '1970-01-01', strptime(CAST(sqldate AS VARCHAR), '%Y%m%d')::DATE) + 4)
         * 86400000000) AS n_late
FROM f GROUP BY month_year"""


def code_prefix_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose root or base code does not prefix the stored event code, per distinct code triple."""
    w = _world(spark, data_dir)
    broken = (F.substring("event_code", 1, 2) != F.col("event_root_code")) | (F.substring("event_code", 1, 3) != F.col("event_base_code"))
    return w.where(broken).groupBy("event_code", "event_base_code", "event_root_code").agg(F.count(F.lit(1)).alias("n_rows"))


CODE_PREFIX_INTEGRITY_SQL = """
SELECT event_code, event_base_code, event_root_code, count(*) AS n_rows FROM world_events
WHERE substr(event_code, 1, 2) <> event_root_code OR substr(event_code, 1, 3) <> event_base_code
GROUP BY 1, 2, 3"""


def approx_distinct_countries_by_year(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty countries acting per year (HyperLogLog++, relative error ``rsd``)."""
    w = _world(spark, data_dir).select("year", F.explode(F.array("actor1_country", "actor2_country")).alias("c"))
    return w.groupBy("year").agg(F.approx_count_distinct(F.when(F.col("c") != "", F.col("c")), rsd).alias("n_countries"))


def approx_heavy_pairs(spark: SparkSession, data_dir: str, report_share: float = 0.0075) -> DataFrame:
    """Ordered country pairs carrying more than about 1% of a year's counted events.

    The pair space is bounded by the square of the number of countries, so the
    counts come from an exact partial aggregation that is no dearer than a
    sketch; pairs at or above ``report_share`` of the year's events are reported.
    """
    events = clean_events(_world(spark, data_dir), ["year"])
    pairs = events.groupBy("year", F.col("actor1_country").alias("src"), F.col("actor2_country").alias("dst")).agg(
        F.count(F.lit(1)).alias("est_n")
    )
    totals = pairs.groupBy("year").agg(F.sum("est_n").alias("_total"))
    return pairs.join(totals, "year").where(F.col("est_n") >= F.col("_total") * report_share).select("year", "src", "dst", "est_n")


def newest_events_cap(spark: SparkSession, data_dir: str, years: Sequence[int] = (2015, 2016), n: int = TWO_YEAR_CAP) -> DataFrame:
    """The ``n`` newest events of the years together, by day then larger event id."""
    cols = ["sqldate", "year"]
    events = latest_versions(_world(spark, data_dir).select("event_id", "date_added", *cols), cols)
    # The cap reads the events several times, so their versions are reduced once before.
    return newest_rows(cut_lineage(events.where(F.col("year").isin(list(years))).select("event_id", "sqldate", "year")), n)


NEWEST_EVENTS_CAP_SQL = (
    "WITH"
    + LATEST_EVENTS
    + """
SELECT event_id, sqldate, year FROM latest WHERE year IN (2015, 2016)
ORDER BY sqldate DESC, event_id DESC LIMIT 20000000"""
)


def extract_materialize(spark: SparkSession, data_dir: str, code: str = "061", years: Sequence[int] = (2015, 2016), out_dir: str | None = None) -> DataFrame:
    """Stores the two-year extract of one exact code as a table partitioned by year and returns it."""
    out = out_dir or output_path(spark, "extract_materialize")
    candidates = two_year_candidates(_world(spark, data_dir), code, "exact", list(years))
    return store_capped_extract(candidates, out, TWO_YEAR_CAP)


EXTRACT_MATERIALIZE_SQL = (
    "WITH"
    + LATEST_EVENTS
    + """
SELECT event_id, sqldate, year, actor1_country, actor2_country, event_code FROM latest
WHERE year IN (2015, 2016) AND event_code = '061'
  AND actor1_country IS NOT NULL AND actor2_country IS NOT NULL AND actor1_country <> actor2_country
ORDER BY sqldate DESC, event_id DESC LIMIT 20000000"""
)

CSV_SCHEMA = "event_id bigint, actor1_code string, actor2_code string"


def csv_actor_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every event row's id and both actor codes as CSV files and returns them read back."""
    out = out_dir or output_path(spark, "csv_actor_export")
    export_csv(_world(spark, data_dir), out, ["event_id", "actor1_code", "actor2_code"])
    return read_csv(spark, out, CSV_SCHEMA)


CSV_ACTOR_EXPORT_SQL = "SELECT event_id, actor1_code, actor2_code FROM world_events"


def latest_event_rows(df: DataFrame) -> DataFrame:
    """One row per event: its version with the greatest date_added, all columns as stored."""
    return latest_versions(df, WORLD_EVENT_COLUMNS)


def event_version_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: Sequence[DataFrame] | None = None) -> DataFrame:
    """Merges event versions into the current-events table, newer ``date_added`` replacing older.

    ``batches`` default to the whole ``world_events`` table as one batch; each
    batch becomes one committed snapshot of the target.
    """
    out = out_dir or output_path(spark, "event_version_merge")
    result = None
    for batch in batches if batches is not None else [_world(spark, data_dir)]:
        result = merge_into(spark, out, batch.select(*WORLD_EVENT_COLUMNS), latest_event_rows)
    return result


EVENT_VERSION_MERGE_SQL = "WITH" + LATEST_EVENTS + "\nSELECT * FROM latest"

APPROX_HEAVY_PAIRS_EXACT_SQL = (
    "WITH"
    + CLEAN_EVENTS
    + """
SELECT year, actor1_country AS src, actor2_country AS dst, count(*) AS n FROM clean GROUP BY 1, 2, 3"""
)
