"""Streams split into micro-batches, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventrank.operators.events import filter_actors_nonempty, first_versions
from eventrank.plans import event_quality, json_feed, text_feed
from eventrank.sources.tables import read_table
from eventrank.streaming import feeds, keyed, window_rank
from tests.helpers import assert_same_rows


def land(df, folder: str, column: str, cuts: list) -> list[str]:
    """Writes ``df`` as one Parquet folder per slice of ``column`` between ``cuts``; returns the slice folders."""
    bounds = [None, *cuts, None]
    out = []
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(column) >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col(column) < F.lit(bounds[i + 1]))
        path = f"{folder}/part{i:02d}"
        part.coalesce(1).write.parquet(path)
        out.append(path)
    return out


def move_into(spark, parts: list[str], landing: str) -> None:
    """Publishes prepared slices into the landing folder, one Parquet file per slice."""
    for i, p in enumerate(parts):
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def world_slices(spark, sf0001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("slices"))
    world = read_table(spark, sf0001, "world_events")
    cuts = [dt.datetime(2014, 9, 1), dt.datetime(2015, 6, 1), dt.datetime(2016, 3, 1), dt.datetime(2016, 10, 1)]
    return world, land(world, base, "date_added", cuts)


def test_first_seen_pairs_and_days_with_restarts(spark, sf0001, world_slices, scratch):
    world, parts = world_slices
    landing = f"{scratch}/landing"
    move_into(spark, parts[:2], landing)
    keyed.streaming_pair_counts(spark, sf0001, out_dir=f"{scratch}/pairs", source=landing, max_files_per_trigger=1)
    move_into(spark, parts[2:], landing)
    pairs = keyed.streaming_pair_counts(spark, sf0001, out_dir=f"{scratch}/pairs", source=landing, max_files_per_trigger=1)
    first = first_versions(world.select("event_id", "date_added", "year", "actor1_country", "actor2_country"))
    expected = filter_actors_nonempty(first).groupBy("year", F.col("actor1_country").alias("src"), F.col("actor2_country").alias("dst")).count()
    assert_same_rows(pairs.collect(), expected.collect())

    seen = keyed.streaming_first_seen_events(spark, sf0001, out_dir=f"{scratch}/seen", source=landing, max_files_per_trigger=2)
    cols = keyed.FIRST_SEEN_COLUMNS
    assert_same_rows(seen.collect(), first_versions(world.select(*cols), cols[1:]).select(*cols).collect())

    days = keyed.streaming_daily_counts_late_cutoff(spark, sf0001, out_dir=f"{scratch}/days", source=landing, max_files_per_trigger=1)
    f = first_versions(world.select("event_id", "date_added", "sqldate"))
    day = F.to_date(F.col("sqldate").cast("string"), "yyyyMMdd")
    on_time = f.where(F.unix_micros("date_added") < (F.unix_date(day).cast("long") + 4) * 86_400_000_000)
    assert_same_rows(days.collect(), on_time.groupBy(day.alias("event_day")).count().collect())


def test_upsert_equals_merge(spark, sf0001, world_slices, scratch):
    world, parts = world_slices
    landing = f"{scratch}/landing"
    move_into(spark, parts[:3], landing)
    keyed.streaming_event_upsert(spark, sf0001, out_dir=f"{scratch}/up", source=landing, max_files_per_trigger=1)
    move_into(spark, parts[3:], landing)
    current = keyed.streaming_event_upsert(spark, sf0001, out_dir=f"{scratch}/up", source=landing, max_files_per_trigger=1)
    assert_same_rows(current.collect(), event_quality.latest_event_rows(world).collect())


def test_text_and_json_streams_equal_batch(spark, sf001, scratch):
    lines = read_table(spark, sf001, "export_lines")
    parts = land(lines, f"{scratch}/lines", "line_id", [lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]])
    move_into(spark, parts[:1], f"{scratch}/landing")
    feeds.streaming_text_ingest(spark, sf001, out_dir=f"{scratch}/text", source=f"{scratch}/landing", max_files_per_trigger=1)
    move_into(spark, parts[1:], f"{scratch}/landing")
    streamed = feeds.streaming_text_ingest(spark, sf001, out_dir=f"{scratch}/text", source=f"{scratch}/landing", max_files_per_trigger=1)
    assert_same_rows(streamed.collect(), text_feed.text_export_ingest(spark, sf001, out_dir=f"{scratch}/batch").collect())

    decoded = feeds.streaming_json_decode(spark, sf001, out_dir=f"{scratch}/json")
    expected = json_feed.json_record_decode(spark, sf001).where("valid").drop("valid")
    assert_same_rows(decoded.collect(), expected.collect())


def test_archive_stream_loads_each_path_once(spark, sf001, scratch):
    streamed = feeds.streaming_archive_ingest(spark, sf001, out_dir=f"{scratch}/a")
    again = feeds.streaming_archive_ingest(spark, sf001, out_dir=f"{scratch}/a")
    rows = again.collect()
    assert len(rows) == streamed.count() > 0
    keys = [(r["path"], r["member"], r["line_no"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_window_rank_runs(spark, sf001, scratch):
    ranks = window_rank.streaming_window_rank(spark, sf001, out_dir=f"{scratch}/w").collect()
    assert ranks and len({r["window_end"] for r in ranks}) == 1
    assert sorted(r["ranking"] for r in ranks) == list(range(len(ranks)))


def test_window_rank_over_batches_equals_batch(spark, sf001, scratch):
    from eventrank.operators.pagerank import pagerank_threshold
    from eventrank.operators.ranking import rank_positions
    from eventrank.sources.export_text import conflict_lines, field

    lines = read_table(spark, sf001, "export_lines")
    mid = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    parts = land(lines, f"{scratch}/lines", "line_id", [mid])
    landing = f"{scratch}/landing"
    move_into(spark, parts[:1], landing)
    window_rank.streaming_window_rank(spark, sf001, out_dir=f"{scratch}/w", source=landing, max_files_per_trigger=1)
    move_into(spark, parts[1:], landing)
    got = window_rank.streaming_window_rank(spark, sf001, out_dir=f"{scratch}/w", source=landing, max_files_per_trigger=1)

    fights = conflict_lines(lines, min_fields=29).withColumn("event_day", F.to_date(field("fields", 1), "yyyyMMdd"))
    fights = fights.where(F.col("event_day").isNotNull())
    end = fights.agg(F.max("event_day")).first()[0]
    window = fights.where(F.col("event_day") >= F.date_sub(F.lit(end), 9)).select(F.lit(end).alias("window_end"), "src", "dst")
    expected = rank_positions(pagerank_threshold(window, by=["window_end"]), by=["window_end"])
    assert_same_rows(got.collect(), expected.select("window_end", "id", "pagerank", "ranking").collect())
