"""Pairs each event of the text feed with the same event in the archive feed as both arrive.

The newest file day of a feed is its progress.  An event stays open until both feeds are
past the days on which it could still be confirmed, and is then written for good and
forgotten.  So what is kept covers the days between the two feeds and a few more, however
long the stream runs and whichever feed is ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import yyyymmdd_to_date
from eventrank.schema import ARCHIVE_FILE_SCHEMA, EXPORT_LINE_SCHEMA, EXPORT_WIDTH
from eventrank.session import cut_lineage, output_path
from eventrank.sources.archives import member_lines
from eventrank.streaming.common import read_batches, read_stream, run_batches, table_glob, write_batch

CONFIRMED_SCHEMA = "feed string, file_date date, event_id string, confirmed_day date"
PROGRESS_SCHEMA = "feed string, newest date"
KEYS = ["feed", "file_date", "event_id"]


def feed_events(lines: DataFrame, feed: str, suffix: str) -> DataFrame:
    """``feed, file_date, event_id`` of the well-formed lines in files named by their day."""
    fields = F.split("line", "\t", -1)
    day = yyyymmdd_to_date(F.regexp_extract("path", rf"(?:^|/)([0-9]{{8}}){suffix}\z", 1))
    events = lines.select(F.lit(feed).alias("feed"), day.alias("file_date"), F.when(F.size(fields) == EXPORT_WIDTH, F.get(fields, F.lit(0))).alias("event_id"))
    return events.where("file_date IS NOT NULL AND event_id IS NOT NULL")


def with_confirmations(events: DataFrame, days: int = 3) -> DataFrame:
    """``events`` (feed, file_date, event_id, confirmed_day) with the closest day on which the other feed has the event.

    A day more than ``days`` away doesn't count, and of two equally close ones the earlier
    does.  A confirmation found before stays unless a closer one is there.  Days are gathered
    per event, so an id that occurs on many days makes no pairs of rows.
    """

    def distance(day: Column) -> Column:
        return F.struct(F.abs(F.datediff(day, "file_date")).alias("away"), day.alias("day"))

    held = events.groupBy("event_id").agg(*[F.collect_set(F.when(F.col("feed") == feed, F.col("file_date"))).alias(f"in_{feed}") for feed in ("text", "archive")])
    other = F.when(F.col("feed") == "text", F.col("in_archive")).otherwise(F.col("in_text"))
    near = F.filter(F.concat(other, F.array("confirmed_day")), lambda day: F.abs(F.datediff(day, "file_date")) <= days)
    return events.join(held, "event_id").select(*KEYS, F.array_min(F.transform(near, distance))["day"].alias("confirmed_day"))


def confirm_feeds(spark: SparkSession, lines: str, archives: str, out: str, days: int = 3, max_files_per_trigger: int | None = None) -> None:
    """Streams both feeds; writes ``settled`` events once and keeps the others in ``open``.

    A settled event without a ``confirmed_day`` is one that the other feed never confirmed.
    Unreadable archives are skipped.
    """
    text = feed_events(read_stream(spark, lines, EXPORT_LINE_SCHEMA, max_files_per_trigger), "text", r"\.export\.CSV")
    unpacked = member_lines(read_stream(spark, archives, ARCHIVE_FILE_SCHEMA, max_files_per_trigger))
    both = text.union(feed_events(unpacked, "archive", r"\.export\.CSV\.zip"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def last(name: str, schema: str) -> DataFrame:
            return read_batches(spark, out, name, schema, keep_batch_id=True).where(F.col("batch_id") == batch_id - 1).drop("batch_id")

        new = cut_lineage(batch.distinct().withColumn("confirmed_day", F.lit(None).cast("date")))
        progress = last("progress", PROGRESS_SCHEMA).union(new.select("feed", "file_date")).groupBy("feed").agg(F.max("newest").alias("newest"))
        write_batch(progress, out, "progress", batch_id)
        newest = {row["feed"]: row["newest"] for row in progress.collect()}  # a row per feed

        events = last("open", CONFIRMED_SCHEMA).union(new).groupBy(*KEYS).agg(F.max("confirmed_day").alias("confirmed_day"))
        events = cut_lineage(with_confirmations(events, days))
        own, other = (F.when(F.col("feed") == feed, F.lit(newest.get(first))).otherwise(F.lit(newest.get(second))) for feed, first, second in (("text", "text", "archive"), ("text", "archive", "text")))
        over = F.coalesce((own.cast("date") > F.col("file_date")) & (other.cast("date") > F.date_add("file_date", days)), F.lit(False))
        write_batch(events.where(over), out, "settled", batch_id)
        write_batch(events.where(~over), out, "open", batch_id)

    run_batches(both, handle, f"{out}/_checkpoint")


def confirmed_events(spark: SparkSession, out: str) -> DataFrame:
    """All events so far, settled or open, each with the day of the other feed that confirms it."""
    still_open = read_batches(spark, out, "open", CONFIRMED_SCHEMA, keep_batch_id=True)
    last = read_batches(spark, out, "progress", PROGRESS_SCHEMA, keep_batch_id=True).agg(F.max("batch_id")).first()[0]
    return read_batches(spark, out, "settled", CONFIRMED_SCHEMA).union(still_open.where(F.col("batch_id") == F.lit(last)).drop("batch_id"))


def streaming_feed_confirmation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, lines: str | None = None, archives: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams both feeds of daily files and returns every event with its confirmation."""
    out = out_dir or output_path(spark, "streaming_feed_confirmation")
    confirm_feeds(
        spark, lines or table_glob(data_dir, "export_lines"), archives or table_glob(data_dir, "day_archives"), out, max_files_per_trigger=max_files_per_trigger
    )
    return confirmed_events(spark, out)
