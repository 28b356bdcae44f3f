"""Fetched daily zip archives and the index pages that list them.

Archives are rows of ``archive_files`` (``file_id, path, fetched_at,
content``); index pages are rows of ``index_pages``.  Unpacking and HTML
parsing run in Python inside tasks (one archive or page per row); everything
else is DataFrame work.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import archive_name, yyyymmdd_to_date
from eventrank.operators.days import latest_available_days as newest_days
from eventrank.operators.graph import weighted_edges
from eventrank.operators.pagerank import pagerank_fixed
from eventrank.operators.ranking import top_ranked
from eventrank.schema import EXPORT_WIDTH
from eventrank.session import cut_lineage, output_path
from eventrank.sinks.runs import new_run, part_path, read_committed
from eventrank.sources.archives import member_lines, unpack_archives
from eventrank.sources.export_text import conflict_lines, parse_export_lines
from eventrank.sources.index_pages import extract_index_links
from eventrank.sources.tables import read_table

log = logging.getLogger(__name__)

# Pattern of a daily archive name, capturing its YYYYMMDD.
DAILY_ARCHIVE_PATTERN = r"^([0-9]{8})\.export\.CSV\.zip\z"
# Row bound under which a list of chosen archive ids is broadcast to the join.
BROADCAST_ID_ROWS = 1_000_000
# Ids that a filter lists one by one.
LITERAL_IDS = 1_000


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def _file_name(path_col: str = "path") -> F.Column:
    return F.substring_index(F.col(path_col), "/", -1)


def daily_archive_day(name_col) -> F.Column:
    """The date of a daily archive file name, NULL for other names or impossible dates."""
    return yyyymmdd_to_date(F.regexp_extract(name_col, DAILY_ARCHIVE_PATTERN, 1))


def _keep_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids``.

    A short list becomes a filter that reaches the scan, so the contents of other archives
    needn't be read.  A longer one is joined, and broadcast up to a checked count.
    """
    few = [row[0] for row in ids.limit(LITERAL_IDS + 1).collect()]
    if len(few) <= LITERAL_IDS:
        return df.where(F.col(key).isin(few))
    n = ids.count()
    side = F.broadcast(ids) if n <= BROADCAST_ID_ROWS else ids
    return df.join(side, key, "left_semi")


def latest_fetches(archives: DataFrame, path_filter=None) -> DataFrame:
    """Each archive path once, from its latest fetch.

    The choice is made on ``(path, fetched_at, file_id)`` only; the chosen rows
    are then taken from the table with a semi join, so file contents are not
    shuffled.
    """
    meta = archives.select("file_id", "path", "fetched_at")
    if path_filter is not None:
        meta = meta.where(path_filter)
    return _keep_ids(archives, latest_fetch_ids(meta), "file_id")


def latest_fetch_ids(meta: DataFrame) -> DataFrame:
    """``file_id`` of the latest fetch of each path in ``(file_id, path, fetched_at)`` rows."""
    return meta.groupBy("path").agg(F.max_by("file_id", F.struct("fetched_at", "file_id")).alias("file_id")).select("file_id")


def archive_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every member of every readable archive row (each fetch on its own)."""
    return member_lines(_archives(spark, data_dir))


def archive_fetch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths fetched more than once: fetches, distinct contents (by SHA-256 and length), first and last fetch."""
    a = _archives(spark, data_dir).select("path", "fetched_at", F.sha2(F.col("content"), 256).alias("_h"), F.length("content").alias("_len"))
    g = a.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.countDistinct("_h", "_len").alias("n_contents"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return g.where(F.col("n_fetches") >= 2)


ARCHIVE_FETCH_DUPLICATES_SQL = """
SELECT path, count(*) AS n_fetches, count(DISTINCT content) AS n_contents,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM archive_files GROUP BY path HAVING count(*) >= 2"""

ARCHIVE_EVENT_SCHEMA = (
    "path string, member string, line_no int, file_date date, event_id bigint, sqldate int, year int, "
    "actor1_code string, actor1_country string, actor2_code string, actor2_country string, event_code string, "
    "event_base_code string, event_root_code string, num_mentions int, date_added date, source_url string"
)
BAD_ARCHIVE_SCHEMA = "file_id bigint, path string, error string"
BAD_LINE_SCHEMA = "path string, member string, line_no int, file_date date, n_fields int, line string"
LOADED_SCHEMA = "path string, file_id bigint"


def unpack_to_events(archives: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed events, unreadable archives and wrong-width lines of archive rows.

    Lines have one trailing CR removed before they are split on tabs.
    """
    return split_unpacked(unpack_archives(archives))


def split_unpacked(unpacked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The same three tables from lines that are unpacked already."""
    bad_archives = unpacked.where(F.col("error").isNotNull()).select("file_id", "path", "error")
    lines = unpacked.where(F.col("error").isNull()).withColumn(
        "line", F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    )
    typed, bad_lines = parse_export_lines(lines, keys=("path", "member", "line_no"), width=EXPORT_WIDTH)
    return typed, bad_archives, bad_lines.select("path", "member", "line_no", "file_date", "n_fields", "line")


def load_new_archives(spark: SparkSession, archives: DataFrame, root: str) -> str | None:
    """Loads the archives whose paths no committed run has loaded; returns the new run's id.

    Events are written partitioned by ``file_date``, unreadable archives and
    wrong-width lines to their quarantine tables, and the run is committed by
    writing the list of loaded paths last.
    """
    zips = latest_fetches(archives, F.col("path").endswith(".zip"))
    done = read_committed(spark, root, "loaded", LOADED_SCHEMA).select("path")
    todo = zips.join(done, "path", "left_anti")
    todo_ids = todo.select("file_id", "path")
    if not todo_ids.take(1):
        return None
    run = new_run()
    batch = _keep_ids(archives, todo_ids.select("file_id"), "file_id")
    # Unpacked once: the three tables are written from the stored lines.
    unpacked = cut_lineage(unpack_archives(batch.repartition("file_id")))
    typed, bad_archives, bad_lines = split_unpacked(unpacked)
    typed.write.mode("overwrite").partitionBy("file_date").parquet(part_path(root, "events", run))
    bad_archives.write.mode("overwrite").parquet(part_path(root, "bad_archives", run))
    bad_lines.write.mode("overwrite").parquet(part_path(root, "bad_lines", run))
    todo_ids.select("path", "file_id").write.mode("overwrite").parquet(part_path(root, "loaded", run))
    return run


def daily_archive_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpacks the latest fetch of every archive into the typed event table and returns it.

    Re-running (or restarting after a stop) loads only archives not yet in a
    committed run, so each archive is loaded exactly once.
    """
    root = out_dir or output_path(spark, "daily_archive_ingest")
    load_new_archives(spark, _archives(spark, data_dir), root)
    return read_committed(spark, root, "events", ARCHIVE_EVENT_SCHEMA).select(*[c.split()[0] for c in ARCHIVE_EVENT_SCHEMA.split(", ")])


def archive_quarantine(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Unreadable archives and wrong-width lines of all committed runs."""
    return read_committed(spark, root, "bad_archives", BAD_ARCHIVE_SCHEMA), read_committed(spark, root, "bad_lines", BAD_LINE_SCHEMA)


def latest_available_days(spark: SparkSession, data_dir: str, as_of: str = "2016-12-20", n: int = 6) -> DataFrame:
    """The ``n`` newest days up to ``as_of`` that have a dated archive, with their distinct paths."""
    named = _archives(spark, data_dir).select("path", daily_archive_day(_file_name()).alias("file_date")).where(F.col("file_date").isNotNull())
    chosen = newest_days(named, "file_date", as_of, n)
    return chosen.groupBy("file_date").agg(F.countDistinct("path").alias("n_paths"))


LATEST_AVAILABLE_DAYS_SQL = """
WITH a AS (
  SELECT path, TRY_STRPTIME(regexp_extract(regexp_extract(path, '[^/]*$'), '^([0-9]{8})\\.export\\.CSV\\.zip$', 1), '%Y%m%d')::DATE AS file_date
  FROM archive_files
), d AS (
  SELECT DISTINCT file_date FROM a WHERE file_date IS NOT NULL AND file_date <= DATE '2016-12-20'
  ORDER BY file_date DESC LIMIT 6
)
SELECT file_date, count(DISTINCT path) AS n_paths FROM a WHERE file_date IN (SELECT file_date FROM d) GROUP BY file_date"""


def _fetched_names(archives: DataFrame) -> DataFrame:
    """File names of archive paths that have a folder part, as ``path`` ends with '/' + name."""
    return archives.where(F.col("path").contains("/")).select(_file_name().alias("archive_name")).distinct()


def archive_names_for_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event day, its daily archive name, whether it was fetched, and its event rows."""
    world = read_table(spark, data_dir, "world_events")
    days = world.groupBy("sqldate").agg(F.count(F.lit(1)).alias("n_events"))
    days = days.select(yyyymmdd_to_date(F.col("sqldate")).alias("event_day"), "n_events").where(F.col("event_day").isNotNull())
    days = days.groupBy("event_day").agg(F.sum("n_events").cast("long").alias("n_events")).withColumn("archive_name", archive_name("event_day"))
    fetched = _fetched_names(_archives(spark, data_dir)).withColumn("fetched", F.lit(True))
    joined = days.join(fetched, "archive_name", "left")
    return joined.select("event_day", "archive_name", F.coalesce("fetched", F.lit(False)).alias("fetched"), "n_events")


ARCHIVE_NAMES_FOR_DAYS_SQL = """
WITH d AS (
  SELECT TRY_STRPTIME(CAST(sqldate AS VARCHAR), '%Y%m%d')::DATE AS event_day, count(*) AS n_events
  FROM world_events GROUP BY 1
)
SELECT event_day, strftime(event_day, '%Y%m%d') || '.export.CSV.zip' AS archive_name,
       EXISTS (SELECT 1 FROM archive_files a WHERE a.path LIKE '%/' || strftime(event_day, '%Y%m%d') || '.export.CSV.zip') AS fetched,
       n_events
FROM d WHERE event_day IS NOT NULL"""


def index_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links listed on index pages (``ul > li > a[href]``), numbered per page in document order."""
    return extract_index_links(read_table(spark, data_dir, "index_pages"))


def filter_dated_links(links: DataFrame) -> DataFrame:
    """Links whose first four characters are digits, or short all-digit links; with the date they spell."""
    h = F.col("href")
    keep = F.substring(h, 1, 4).rlike("^[0-9]{4}$") | ((F.length(h) < 4) & h.rlike(r"^[0-9]+\z"))
    return links.where(keep).withColumn("file_date", yyyymmdd_to_date(F.substring(h, 1, 8)))


def dated_link_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index links naming dated files, with the date read from the first eight characters."""
    return filter_dated_links(index_link_extract(spark, data_dir)).select("page_id", "link_no", "href", "file_date")


def listed_daily_archives(links: DataFrame) -> DataFrame:
    """Listed links of the form ``YYYYMMDD.export.CSV.zip`` with a valid date: ``(page_id, archive_name, file_date)``."""
    return links.select("page_id", F.col("href").alias("archive_name"), daily_archive_day(F.col("href")).alias("file_date")).where(
        F.col("file_date").isNotNull()
    )


def listed_but_unfetched_archives(spark: SparkSession, data_dir: str, start: str = "2016-11-01", end: str = "2016-12-31") -> DataFrame:
    """Daily archives listed on index pages within the dates but never fetched, with the pages listing them."""
    listed = listed_daily_archives(index_link_extract(spark, data_dir)).where(
        F.col("file_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )
    unfetched = listed.join(_fetched_names(_archives(spark, data_dir)), "archive_name", "left_anti")
    return unfetched.groupBy("archive_name", "file_date").agg(F.countDistinct("page_id").alias("n_pages"))


def recent_conflict_rank_from_archives(
    spark: SparkSession, data_dir: str, as_of: str = "2017-01-01", days: int = 6, rounds: int = 20, reset_prob: float = 0.0001, n: int = 20, out_dir: str | None = None
) -> DataFrame:
    """Top countries by fixed-round PageRank over fight events in the newest listed daily archives.

    The days are the ``days`` newest listed archive days up to ``as_of``; every
    fetched path of those days is read once (latest fetch) and unreadable
    archives add nothing.  The number of qualifying lines is logged and stored
    beside the result.
    """
    out = out_dir or output_path(spark, "recent_conflict_rank_from_archives")
    listed = listed_daily_archives(index_link_extract(spark, data_dir)).select("archive_name", "file_date").distinct()
    chosen_days = newest_days(listed, "file_date", as_of, days).select("archive_name").distinct()
    archives = _archives(spark, data_dir)
    wanted = archives.select("file_id", "path", "fetched_at").withColumn("archive_name", _file_name()).join(
        F.broadcast(chosen_days), "archive_name", "left_semi"
    )
    batch = _keep_ids(archives, latest_fetch_ids(wanted), "file_id")
    lines = member_lines(batch)
    # Archives are unpacked once: the weighted pairs are stored, and both the line
    # count and PageRank read them.
    pairs = cut_lineage(weighted_edges(conflict_lines(lines, exact_width=EXPORT_WIDTH).select("src", "dst")))
    counted = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    log.info("recent_conflict_rank_from_archives: %d qualifying lines", counted)
    spark.createDataFrame([(counted,)], "qualifying_lines bigint").write.mode("overwrite").json(f"{out}/stats")
    scores = pagerank_fixed(pairs, max_iter=rounds, reset_prob=reset_prob, weight="n")
    return top_ranked(scores, n).select(F.col("id").alias("country"), "pagerank")


def qualifying_line_count(spark: SparkSession, out_dir: str) -> int:
    """The qualifying-line count stored by ``recent_conflict_rank_from_archives``."""
    return spark.read.schema("qualifying_lines bigint").json(f"{out_dir}/stats").first()[0]



def conflict_rank_from_archives(
    spark: SparkSession, zip_paths, listed_names: DataFrame, as_of: str = "2017-01-01", days: int = 6, rounds: int = 20, reset_prob: float = 0.0001, n: int = 20
) -> DataFrame:
    """The archive ranking over zip files on a file system.

    ``listed_names`` has ``archive_name`` (for example the hrefs of
    ``index_link_extract``).  Only archives of the ``days`` newest listed days up
    to ``as_of`` are read; their bytes come from the ``binaryFile`` source.
    """
    from eventrank.sources.archives import scan_zip_archives

    listed = listed_names.select("archive_name", daily_archive_day(F.col("archive_name")).alias("file_date")).where(
        F.col("file_date").isNotNull()
    )
    chosen = newest_days(listed.distinct(), "file_date", as_of, days).select("archive_name").distinct()
    archives = scan_zip_archives(spark, zip_paths).withColumn("archive_name", _file_name())
    batch = archives.join(F.broadcast(chosen), "archive_name", "left_semi").drop("archive_name")
    edges = conflict_lines(member_lines(batch), exact_width=EXPORT_WIDTH).select("src", "dst")
    scores = pagerank_fixed(edges, max_iter=rounds, reset_prob=reset_prob)
    return top_ranked(scores, n).select(F.col("id").alias("country"), "pagerank")
