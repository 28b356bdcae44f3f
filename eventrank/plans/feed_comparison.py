"""The text feed and the daily archives side by side: where they differ, and one table from both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import strip_one_cr, yyyymmdd_to_date
from eventrank.plans.archive_feed import latest_fetches
from eventrank.schema import EXPORT_POSITIONS, EXPORT_WIDTH
from eventrank.session import cut_lineage, output_path
from eventrank.sinks.runs import new_run, part_path
from eventrank.sinks.versions import merge_into
from eventrank.sources.archives import unpack_archives
from eventrank.sources.export_text import field, split_fields, with_fields
from eventrank.sources.tables import read_table


def _day(suffix: str) -> Column:
    """The date in a path that ends with ``YYYYMMDD`` and ``suffix``; NULL for other paths."""
    return yyyymmdd_to_date(F.regexp_extract("path", rf"(?:^|/)([0-9]{{8}}){suffix}\z", 1))


def archive_vs_text_agreement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events per file day that both feeds hold, or only one of them.

    The missing events are written to ``missing_events`` under ``out_dir``, each with its
    file day and the feed that lacks it.  A day without events still has its row.
    """
    text_day, archive_day = _day(r"\.export\.CSV"), _day(r"\.export\.CSV\.zip")
    archives = read_table(spark, data_dir, "day_archives")
    lines = read_table(spark, data_dir, "export_lines").select("path", "line")
    unpacked = unpack_archives(latest_fetches(archives, archive_day.isNotNull()).repartition("file_id"))

    def events(rows: DataFrame, day: Column, feed: str) -> DataFrame:
        event = F.when(F.col("n_fields") == EXPORT_WIDTH, field("fields", 0))
        return with_fields(rows).select(day.alias("file_date"), event.alias("event_id"), F.lit(feed).alias("feed"))

    no_event = archives.select(archive_day.alias("file_date"), F.lit(None).cast("string").alias("event_id"), F.lit("archive").alias("feed"))
    both = events(lines, text_day, "text").union(events(unpacked, archive_day, "archive")).union(no_event).where("file_date is not null")
    seen = cut_lineage(both.groupBy("file_date", "event_id").agg(
        F.max(F.col("feed") == "text").alias("in_text"), F.max(F.col("feed") == "archive").alias("in_archive")
    ))
    real, in_text, in_archive = F.col("event_id").isNotNull(), F.col("in_text"), F.col("in_archive")
    missing = seen.where(real & (in_text != in_archive))
    missing.select("file_date", "event_id", F.when(in_text, "archive").otherwise("text").alias("missing_from")).write.parquet(
        f"{out_dir or output_path(spark, 'archive_vs_text_agreement')}/missing_events"
    )
    return seen.groupBy("file_date").agg(
        F.count(F.when(real & in_text, 1)).alias("n_text"),
        F.count(F.when(real & in_archive, 1)).alias("n_archive"),
        F.count(F.when(real & in_text & in_archive, 1)).alias("n_both"),
        F.count(F.when(real & in_archive & ~in_text, 1)).alias("only_archive"),
        F.count(F.when(real & in_text & ~in_archive, 1)).alias("only_text"),
    )


REPAIRED_COLUMNS = {
    "sqldate": "int", "year": "int", "actor1_country": "string", "actor2_country": "string", "event_code": "string",
    "event_root_code": "string", "num_mentions": "int", "source_url": "string",
}


def _whole_number(text: Column, kind: str) -> Column:
    """The number that a text of digits spells; NULL for other texts and numbers out of range."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(kind))


def _with_event_columns(rows: DataFrame) -> DataFrame:
    """``rows`` (event_id, line, in_text, in_archive) with the columns read from the line."""
    fields = split_fields("line")
    columns = []
    for name, kind in REPAIRED_COLUMNS.items():
        text = F.get(fields, EXPORT_POSITIONS[name])
        columns.append((text if kind == "string" else _whole_number(text, kind)).alias(name))
    return rows.select("event_id", *columns, "in_text", "in_archive", "line")


def _one_line_per_event(rows: DataFrame) -> DataFrame:
    """The newest line of each event, by its date added and then by the line itself."""
    added = F.get(split_fields("line"), EXPORT_POSITIONS["date_added"])
    newest = rows.groupBy("event_id").agg(
        F.max(F.struct(added.alias("added"), "line")).alias("newest"), F.max("in_text").alias("in_text"), F.max("in_archive").alias("in_archive")
    )
    return _with_event_columns(newest.select("event_id", "newest.line", "in_text", "in_archive"))


def feed_gap_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One event table from both feeds, in which each fills the other's gaps.

    The table is ``events`` under ``out_dir``.  A later run merges its lines into it, so
    an event never has two rows.  Each run sets aside the unreadable archives and the
    lines that are no event, in ``bad_archives`` and ``bad_lines``.
    """
    root, run = out_dir or output_path(spark, "feed_gap_repair"), new_run()
    unpacked = cut_lineage(unpack_archives(read_table(spark, data_dir, "day_archives").repartition("file_id")))
    unpacked.where("error is not null").select("file_id", "path", "error").write.parquet(part_path(root, "bad_archives", run))

    text = read_table(spark, data_dir, "export_lines").select("path", "line", F.lit(True).alias("in_text"))
    both = text.union(unpacked.where("error is null").select("path", "line", F.lit(False)))
    lines = with_fields(both.withColumn("line", strip_one_cr("line")))
    lines = lines.withColumn("event_id", F.when(F.col("n_fields") == EXPORT_WIDTH, _whole_number(field("fields", 0), "bigint")))
    lines.where("event_id is null").select("path", "in_text", "n_fields", "line").write.parquet(part_path(root, "bad_lines", run))

    found = lines.where("event_id is not null").select("event_id", "line", "in_text", (~F.col("in_text")).alias("in_archive"))
    return merge_into(spark, f"{root}/events", _with_event_columns(found), _one_line_per_event).drop("line").select(
        "event_id", *REPAIRED_COLUMNS, "in_text", "in_archive"
    )
