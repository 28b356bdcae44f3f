"""The daily plain-text export feed: fields, widths, day profiles, gaps, ingest and rankings.

Lines come from the ``export_lines`` table, one row per landed line with its
file path.  A file's day is the ``YYYYMMDD`` in its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import file_date_of_path
from eventrank.operators.days import missing_days, trailing_days
from eventrank.operators.pagerank import pagerank_threshold
from eventrank.operators.ranking import rank_positions, sort_ranks
from eventrank.plans import sql_parts
from eventrank.schema import EXPORT_POSITIONS, EXPORT_WIDTH
from eventrank.session import output_path
from eventrank.sources.export_text import conflict_lines, field, parse_export_lines, with_fields
from eventrank.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def export_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split on tabs: its width and the fields the ranking reads, by position."""
    lines = with_fields(_lines(spark, data_dir))
    p = EXPORT_POSITIONS
    return lines.select(
        "line_id",
        "path",
        file_date_of_path("path").alias("file_date"),
        F.col("n_fields").cast("int").alias("n_fields"),
        field("fields", p["actor1_country"]).alias("actor1_country"),
        field("fields", p["actor2_country"]).alias("actor2_country"),
        field("fields", p["event_root_code"]).alias("event_root_code"),
    )


_FILE_DATE_SQL = "strptime(regexp_extract(path, '([0-9]{8})\\.export\\.CSV[^/]*$', 1), '%Y%m%d')::DATE"

EXPORT_LINE_FIELDS_SQL = f"""
SELECT line_id, path, {_FILE_DATE_SQL} AS file_date,
       CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields,
       string_split(line, chr(9))[8] AS actor1_country,
       string_split(line, chr(9))[18] AS actor2_country,
       string_split(line, chr(9))[29] AS event_root_code
FROM export_lines"""


def valid_width_lines(spark: SparkSession, data_dir: str, width: int = EXPORT_WIDTH) -> DataFrame:
    """Per file: all lines, lines of exactly ``width`` fields, blank, short and long lines."""
    lines = with_fields(_lines(spark, data_dir))
    n = F.col("n_fields")
    blank = F.col("line") == ""
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(n == width, 1)).alias("n_valid"),
        F.count(F.when(blank, 1)).alias("n_blank"),
        F.count(F.when(~blank & (n < width), 1)).alias("n_short"),
        F.count(F.when(n > width, 1)).alias("n_long"),
    )


VALID_WIDTH_LINES_SQL = """
WITH l AS (SELECT path, line, len(string_split(line, chr(9))) AS n FROM export_lines)
SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE n = 58) AS n_valid,
       count(*) FILTER (WHERE line = '') AS n_blank,
       count(*) FILTER (WHERE line <> '' AND n < 58) AS n_short,
       count(*) FILTER (WHERE n > 58) AS n_long
FROM l GROUP BY path"""


def daily_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day: files, lines, valid lines, fight-event lines and distinct event ids."""
    lines = with_fields(_lines(spark, data_dir)).withColumn("file_date", file_date_of_path("path"))
    p = EXPORT_POSITIONS
    valid = F.col("n_fields") == EXPORT_WIDTH
    conflict = (
        valid
        & (field("fields", p["actor1_country"]) != "")
        & (field("fields", p["actor2_country"]) != "")
        & (field("fields", p["event_root_code"]) == "19")
    )
    return lines.groupBy("file_date").agg(
        F.countDistinct("path").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(conflict, 1)).alias("n_conflict"),
        F.countDistinct(F.when(valid, field("fields", 0))).alias("n_events"),
    )


DAILY_FEED_PROFILE_SQL = f"""
WITH l AS (
  SELECT path, {_FILE_DATE_SQL} AS file_date, string_split(line, chr(9)) AS f FROM export_lines
)
SELECT file_date, count(DISTINCT path) AS n_files, count(*) AS n_lines,
       count(*) FILTER (WHERE len(f) = 58) AS n_valid,
       count(*) FILTER (WHERE len(f) = 58 AND f[8] <> '' AND f[18] <> '' AND f[29] = '19') AS n_conflict,
       count(DISTINCT CASE WHEN len(f) = 58 THEN f[1] END) AS n_events
FROM l GROUP BY file_date"""


def file_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days between the first and last file day with no file."""
    days = _lines(spark, data_dir).select(file_date_of_path("path").alias("file_date")).distinct()
    return missing_days(days, "file_date")


FILE_DAY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT {_FILE_DATE_SQL} AS day FROM export_lines),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS missing_day FROM d)
SELECT missing_day FROM cal WHERE missing_day NOT IN (SELECT day FROM d WHERE day IS NOT NULL)"""


def repeated_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty line texts found in two or more files, with their files and rows."""
    lines = _lines(spark, data_dir).where(F.col("line") != "")
    per_path = lines.groupBy("line", "path").agg(F.count(F.lit(1)).alias("_rows"))
    grouped = per_path.groupBy("line").agg(F.count(F.lit(1)).alias("n_paths"), F.sum("_rows").cast("long").alias("n_rows"))
    return grouped.where(F.col("n_paths") >= 2)


REPEATED_EXPORT_LINES_SQL = """
SELECT line, count(DISTINCT path) AS n_paths, count(*) AS n_rows FROM export_lines
WHERE line <> '' GROUP BY line HAVING count(DISTINCT path) >= 2"""


def trailing_day_files(spark: SparkSession, data_dir: str, as_of: str = "2016-12-20", days: int = 10) -> DataFrame:
    """Files of the ``days`` calendar days before ``as_of``, with their line counts."""
    files = _lines(spark, data_dir).groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    files = files.withColumn("file_date", file_date_of_path("path"))
    return trailing_days(files, "file_date", as_of, days).select("path", "file_date", "n_lines")


TRAILING_DAY_FILES_SQL = f"""
SELECT path, {_FILE_DATE_SQL} AS file_date, count(*) AS n_lines FROM export_lines
GROUP BY path
HAVING {_FILE_DATE_SQL} BETWEEN DATE '2016-12-10' AND DATE '2016-12-19'"""


TYPED_SCHEMA = (
    "path string, line_no int, file_date date, event_id bigint, sqldate int, year int, actor1_code string, "
    "actor1_country string, actor2_code string, actor2_country string, event_code string, event_base_code string, "
    "event_root_code string, num_mentions int, date_added date, source_url string"
)


def text_export_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads export lines into the typed event table by file day, wrong-width lines to quarantine.

    Both tables are written with overwrite, so a re-run replaces them rather than
    adding rows.  Returns the typed table read back.
    """
    out = out_dir or output_path(spark, "text_export_ingest")
    typed, quarantine = parse_export_lines(_lines(spark, data_dir))
    quarantine.select("path", "line_no", "n_fields", "line", "file_date").write.mode("overwrite").parquet(f"{out}/quarantine")
    typed.write.mode("overwrite").partitionBy("file_date").parquet(f"{out}/events")
    return spark.read.schema(TYPED_SCHEMA).parquet(f"{out}/events").select(*[c.split()[0] for c in TYPED_SCHEMA.split(", ")])


def _typed_sql(source: str, keys: str) -> str:
    return f"""
SELECT {keys}, {_FILE_DATE_SQL} AS file_date,
       TRY_CAST(f[1] AS BIGINT) AS event_id, TRY_CAST(f[2] AS INTEGER) AS sqldate, TRY_CAST(f[4] AS INTEGER) AS year,
       f[6] AS actor1_code, f[8] AS actor1_country, f[16] AS actor2_code, f[18] AS actor2_country,
       f[27] AS event_code, f[28] AS event_base_code, f[29] AS event_root_code,
       TRY_CAST(f[32] AS INTEGER) AS num_mentions,
       CASE WHEN regexp_full_match(f[57], '[0-9]{{8}}') THEN TRY_STRPTIME(f[57], '%Y%m%d')::DATE END AS date_added,
       f[58] AS source_url
FROM {source} WHERE len(f) = 58"""


TEXT_EXPORT_INGEST_SQL = _typed_sql(
    "(SELECT path, line_no, string_split(line, chr(9)) AS f FROM export_lines)", "path, line_no"
)


def recent_conflict_rank_from_text(spark: SparkSession, data_dir: str, as_of: str = "2017-01-01", days: int = 10) -> DataFrame:
    """Threshold PageRank over fight-event lines of the files of the ``days`` days before ``as_of``.

    All chosen files form one input; rows are ordered by score ascending, ties by country.
    """
    files = _lines(spark, data_dir).withColumn("file_date", file_date_of_path("path"))
    chosen = trailing_days(files, "file_date", as_of, days)
    edges = conflict_lines(chosen, min_fields=29).select("src", "dst")
    scores = pagerank_threshold(edges, tol=1e-4)
    return sort_ranks(scores, ascending=True).select(F.col("id").alias("country"), "pagerank")


def rolling_conflict_rank(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """For every file day D, PageRank over fight-event lines of the files dated D-9 to D.

    Each line is counted once per window it falls in: lines are reduced to
    weighted pairs per file day first, then the pairs of a day are sent to the
    ``days`` windows that contain it, and all windows run in one PageRank loop.
    """
    lines = _lines(spark, data_dir).withColumn("file_date", file_date_of_path("path"))
    pairs = conflict_lines(lines, min_fields=29).groupBy("file_date", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    file_days = lines.select(F.col("file_date").alias("window_end")).where(F.col("window_end").isNotNull()).distinct()
    windows = pairs.select(
        "src", "dst", "n", F.explode(F.sequence(F.col("file_date"), F.date_add("file_date", days - 1))).alias("window_end")
    ).join(file_days, "window_end", "left_semi")
    scores = pagerank_threshold(windows, tol=1e-4, by=["window_end"], weight="n")
    return rank_positions(scores, by=["window_end"]).select("window_end", F.col("id").alias("country"), "pagerank", "ranking")


def approx_feed_distinct_events(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct event ids per file day among valid lines (HyperLogLog++)."""
    lines = with_fields(_lines(spark, data_dir))
    return lines.groupBy(file_date_of_path("path").alias("file_date")).agg(
        F.approx_count_distinct(F.when(F.col("n_fields") == EXPORT_WIDTH, field("fields", 0)), rsd).alias("n_events")
    )



def conflict_rank_from_tsv(spark: SparkSession, paths, as_of: str, days: int = 10) -> DataFrame:
    """The text-feed ranking over export files on a file system, chosen by the date in their names.

    One scan reads all paths; files outside the ``days`` days before ``as_of`` are
    dropped by their file date before any line is split.
    """
    from eventrank.sources.export_text import scan_event_tsv

    lines = trailing_days(scan_event_tsv(spark, paths), "file_date", as_of, days)
    edges = conflict_lines(lines, min_fields=29).select("src", "dst")
    return sort_ranks(pagerank_threshold(edges, tol=1e-4), ascending=True).select(F.col("id").alias("country"), "pagerank")


RECENT_CONFLICT_RANK_FROM_TEXT_SQL = (
    f"""WITH RECURSIVE
l AS (SELECT {_FILE_DATE_SQL} AS d, string_split(line, chr(9)) AS f FROM export_lines),
edges AS (SELECT 0 AS g, f[8] AS src, f[18] AS dst FROM l
          WHERE d BETWEEN DATE '2016-12-22' AND DATE '2016-12-31' AND len(f) >= 29
            AND f[8] <> '' AND f[18] <> '' AND f[29] = '19'),"""
    + sql_parts.threshold_pagerank()
    + "\nSELECT id AS country, pagerank FROM ranked"
)

ROLLING_CONFLICT_RANK_SQL = (
    f"""WITH RECURSIVE
l AS (SELECT {_FILE_DATE_SQL} AS d, string_split(line, chr(9)) AS f FROM export_lines),
days AS (SELECT DISTINCT d AS window_end FROM l WHERE d IS NOT NULL),
edges AS (SELECT w.window_end AS g, f[8] AS src, f[18] AS dst FROM l JOIN days w ON l.d BETWEEN w.window_end - 9 AND w.window_end
          WHERE len(f) >= 29 AND f[8] <> '' AND f[18] <> '' AND f[29] = '19'),"""
    + sql_parts.threshold_pagerank()
    + "\nSELECT g AS window_end, id AS country, pagerank, ranking FROM ranked"
)
