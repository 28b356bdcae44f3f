"""A country PageRank over the last ten event days of fight events, refreshed as daily files land.

Each micro-batch of export lines is reduced to weighted fight-event pairs per
event day (field 1 of the line) and kept under its batch id.  After the batch,
the window ends at the newest event day seen so far and holds that day and the
nine before it; the window's pairs are ranked by threshold PageRank and the
ranking is stored as the batch's snapshot.  The newest snapshot is the current
ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import yyyymmdd_to_date
from eventrank.operators.pagerank import pagerank_threshold
from eventrank.operators.ranking import rank_positions
from eventrank.schema import EXPORT_LINE_SCHEMA, EXPORT_POSITIONS
from eventrank.session import output_path
from eventrank.sources.export_text import conflict_lines, field
from eventrank.streaming.common import read_batches, read_stream, run_batches, table_glob, write_batch

DAY_PAIR_SCHEMA = "event_day date, src string, dst string, n bigint"
RANK_SCHEMA = "window_end date, country string, pagerank double, ranking bigint"


def rank_window_stream(spark: SparkSession, source: str, out: str, days: int = 10, max_files_per_trigger: int | None = None) -> None:
    lines = read_stream(spark, source, EXPORT_LINE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fights = conflict_lines(batch, min_fields=29)
        day = yyyymmdd_to_date(field("fields", EXPORT_POSITIONS["sqldate"]))
        pairs = fights.groupBy(day.alias("event_day"), "src", "dst").agg(F.count(F.lit(1)).alias("n"))
        write_batch(pairs.where(F.col("event_day").isNotNull()), out, "day_pairs", batch_id)
        known = read_batches(spark, out, "day_pairs", DAY_PAIR_SCHEMA, before=batch_id + 1)
        end = known.agg(F.max("event_day")).first()[0]
        if end is None:
            return
        window = known.where(F.col("event_day").between(F.date_sub(F.lit(end), days - 1), F.lit(end)))
        scores = pagerank_threshold(window.withColumn("window_end", F.lit(end)), by=["window_end"], weight="n")
        ranked = rank_positions(scores, by=["window_end"]).select("window_end", F.col("id").alias("country"), "pagerank", "ranking")
        write_batch(ranked, out, "ranks", batch_id)

    run_batches(lines, handle, f"{out}/_checkpoint")


def current_window_rank(spark: SparkSession, out: str) -> DataFrame:
    """The ranking of the newest window."""
    ranks = read_batches(spark, out, "ranks", RANK_SCHEMA, keep_batch_id=True)
    newest = ranks.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return ranks.drop("batch_id")
    return ranks.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def streaming_window_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the text feed and returns the current ten-day fight-event ranking."""
    out = out_dir or output_path(spark, "streaming_window_rank")
    rank_window_stream(spark, source or table_glob(data_dir, "export_lines"), out, max_files_per_trigger=max_files_per_trigger)
    return current_window_rank(spark, out)
