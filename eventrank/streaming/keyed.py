"""Streams keyed by event id: upserts, first arrivals, pair counts and day counts with a late cut-off.

World events arrive in ``date_added`` order.  Within a micro-batch an event can
appear several times (copies, later versions), so each batch is first reduced
per event with a partial aggregation; across batches the job compares with
what earlier, committed batches produced.  Outputs are written per batch id,
so a batch replayed after a restart reproduces its own slice and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import yyyymmdd_to_date
from eventrank.operators.events import filter_actors_nonempty, first_versions
from eventrank.plans.event_quality import late_after, latest_event_rows
from eventrank.schema import WORLD_EVENT_COLUMNS, WORLD_EVENT_SCHEMA
from eventrank.session import cut_lineage, output_path
from eventrank.sinks.versions import merge_into, read_current
from eventrank.streaming.common import read_batches, read_stream, run_batches, table_glob, write_batch

FIRST_SEEN_COLUMNS = ["event_id", "date_added", "sqldate", "actor1_country", "actor2_country", "event_code", "num_mentions"]
FIRST_SEEN_SCHEMA = (
    "event_id bigint, date_added timestamp, sqldate int, actor1_country string, actor2_country string, "
    "event_code string, num_mentions int, year int, id_block bigint"
)
# Event ids per block of the first-arrival log.  A micro-batch reads back only
# the blocks its own event ids fall in, so the check against earlier batches
# grows with the batch, not with the history.
ID_BLOCK = 1_000_000
PROGRESS_SCHEMA = "newest_added timestamp"
PAIR_SCHEMA = "year int, src string, dst string, n bigint"
DAY_SCHEMA = "event_day date, n_events bigint"
LATE_SCHEMA = "event_id bigint, sqldate int, date_added timestamp"
CLOSED_SCHEMA = "event_day date, n_events bigint, closed_by timestamp"


def _source(spark: SparkSession, data_dir: str, source: str | None, max_files: int | None) -> DataFrame:
    return read_stream(spark, source or table_glob(data_dir, "world_events"), WORLD_EVENT_SCHEMA, max_files)


def upsert_stream(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None) -> None:
    """Upserts every micro-batch into the current-events table: a newer ``date_added`` replaces the row.

    Batch ``b`` writes snapshot ``b + 1`` of the target; a replayed batch finds
    its snapshot committed and changes nothing.
    """
    events = read_stream(spark, source, WORLD_EVENT_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, f"{target}/table", batch.select(*WORLD_EVENT_COLUMNS), latest_event_rows, version=batch_id + 1)

    run_batches(events, handle, f"{target}/_checkpoint")


def streaming_event_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams event versions into the current-events table and returns the table after the stream."""
    out = out_dir or output_path(spark, "streaming_event_upsert")
    upsert_stream(spark, source or table_glob(data_dir, "world_events"), out, max_files_per_trigger)
    current = read_current(spark, f"{out}/table", schema=WORLD_EVENT_SCHEMA)
    return current if current is not None else spark.createDataFrame([], WORLD_EVENT_SCHEMA)


def _new_first_arrivals(spark: SparkSession, batch: DataFrame, out: str, batch_id: int, more: Sequence[str]) -> DataFrame:
    """Events of the batch never seen in an earlier batch, each as its earliest version in the batch."""
    cols = [c for c in FIRST_SEEN_COLUMNS if c != "event_id"] + ["year", *more]
    first = first_versions(batch.select("event_id", *cols), cols).withColumn("id_block", F.floor(F.col("event_id") / ID_BLOCK))
    first = cut_lineage(first)
    # The distinct blocks of one batch: at most one row per million event ids.
    blocks = [r[0] for r in first.select("id_block").distinct().collect()]
    seen = read_batches(spark, out, "first_seen", FIRST_SEEN_SCHEMA, before=batch_id)
    seen = seen.where(F.col("id_block").isin(blocks)).select("id_block", "event_id")
    return first.join(seen, ["id_block", "event_id"], "left_anti").select("event_id", *cols, "id_block")


def track_first_arrivals(spark: SparkSession, source: str, out: str, max_files: int | None, also=None, more: Sequence[str] = ()) -> None:
    """Writes each event at its first arrival, with the columns ``more`` besides the usual ones.

    ``also(new, batch_id)`` gets the first arrivals of every batch.
    """
    events = read_stream(spark, source, WORLD_EVENT_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = cut_lineage(_new_first_arrivals(spark, batch, out, batch_id, more))
        write_batch(new, out, "first_seen", batch_id, ("id_block",))
        newest = batch.agg(F.max("date_added").alias("newest_added"))
        write_batch(newest, out, "progress", batch_id)
        if also is not None:
            also(new, batch_id)

    run_batches(events, handle, f"{out}/_checkpoint")


def streaming_first_seen_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Passes on each event once, at its first arrival; seen ids persist across restarts."""
    out = out_dir or output_path(spark, "streaming_first_seen_events")
    track_first_arrivals(spark, source or table_glob(data_dir, "world_events"), out, max_files_per_trigger)
    return read_batches(spark, out, "first_seen", FIRST_SEEN_SCHEMA).select(*FIRST_SEEN_COLUMNS)


def streaming_pair_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running events per year and ordered country pair, each event counted once at its first arrival."""
    out = out_dir or output_path(spark, "streaming_pair_counts")

    def count_pairs(new: DataFrame, batch_id: int) -> None:
        pairs = filter_actors_nonempty(new).groupBy("year", F.col("actor1_country").alias("src"), F.col("actor2_country").alias("dst"))
        write_batch(pairs.agg(F.count(F.lit(1)).alias("n")), out, "pair_counts", batch_id)

    track_first_arrivals(spark, source or table_glob(data_dir, "world_events"), out, max_files_per_trigger, also=count_pairs)
    running = read_batches(spark, out, "pair_counts", PAIR_SCHEMA)
    return running.groupBy("year", "src", "dst").agg(F.sum("n").cast("long").alias("n"))


def streaming_daily_counts_late_cutoff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    days: int = 3,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """On-time first arrivals per event day; late first arrivals go to a side output.

    A first arrival is late once it comes at or after midnight starting the
    fourth day after its event day.  A day closes when the stream's newest
    ``date_added`` passes that point; each batch emits the days it closed, with
    their final counts, to ``closed_days``.  Returns the counts of all days.
    """
    out = out_dir or output_path(spark, "streaming_daily_counts_late_cutoff")

    def count_days(new: DataFrame, batch_id: int) -> None:
        day = yyyymmdd_to_date(F.col("sqldate"))
        late = late_after(day, F.col("date_added"), days)
        write_batch(new.where(late).select("event_id", "sqldate", "date_added"), out, "late", batch_id)
        on_time = new.where(~late).groupBy(day.alias("event_day")).agg(F.count(F.lit(1)).alias("n_events"))
        write_batch(on_time.where(F.col("event_day").isNotNull()), out, "day_counts", batch_id)
        # The newest arrival so far, from one row per batch.
        newest = read_batches(spark, out, "progress", PROGRESS_SCHEMA, before=batch_id + 1).agg(F.max("newest_added")).first()[0]
        if newest is None:
            return
        totals = read_batches(spark, out, "day_counts", DAY_SCHEMA, before=batch_id + 1).groupBy("event_day").agg(
            F.sum("n_events").cast("long").alias("n_events")
        )
        closes = F.timestamp_seconds((F.unix_date("event_day").cast("long") + days + 1) * 86400)
        closed = totals.where(closes <= F.lit(newest)).withColumn("closed_by", F.lit(newest))
        done = read_batches(spark, out, "closed_days", CLOSED_SCHEMA, before=batch_id).select("event_day")
        write_batch(closed.join(done, "event_day", "left_anti"), out, "closed_days", batch_id)

    track_first_arrivals(spark, source or table_glob(data_dir, "world_events"), out, max_files_per_trigger, also=count_days)
    counts = read_batches(spark, out, "day_counts", DAY_SCHEMA)
    return counts.groupBy("event_day").agg(F.sum("n_events").cast("long").alias("n_events"))
