"""Surges and feed confirmations over several batches, with late events and restarts."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventrank.schema import WORLD_EVENT_SCHEMA
from eventrank.sources.tables import read_table
from eventrank.streaming import confirmation, surges
from eventrank.streaming.common import read_batches
from tests.conftest import duck_for
from tests.helpers import assert_same_rows
from tests.test_streaming import land, move_into


def fights(first_id: int, day: dt.date, n: int, added: dt.datetime) -> list[dict]:
    return [
        {"event_id": first_id + i, "sqldate": int(day.strftime("%Y%m%d")), "actor1_country": "AAA", "actor2_country": "BBB", "event_root_code": "19", "date_added": added}
        for i in range(n)
    ]


def test_late_events_withdraw_a_surge(spark, scratch):
    monday = dt.date(2016, 3, 7)
    batches = [
        fights(0, monday + dt.timedelta(2), 3, dt.datetime(2016, 3, 10)),
        fights(10, monday - dt.timedelta(1), 8, dt.datetime(2016, 3, 20)) + fights(0, monday - dt.timedelta(30), 3, dt.datetime(2016, 3, 20)),
        fights(30, monday + dt.timedelta(6), 1, dt.datetime(2016, 3, 21)),
    ]
    stands = []
    for number, rows in enumerate(batches):  # each call goes on from the saved progress
        full = [[row.get(name) for name in WORLD_EVENT_SCHEMA.names] for row in rows]
        spark.createDataFrame(full, WORLD_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        found = surges.streaming_conflict_surges(spark, "", out_dir=f"{scratch}/out", source=f"{scratch}/landing").collect()
        stands.append(sorted((r["week_start"], r["n_events"], r["usual"]) for r in found))
    before = monday - dt.timedelta(7)
    assert stands == [[(monday, 3, 0.0)], [(before, 8, 0.0)], [(before, 8, 0.0), (monday, 4, 1.0)]]
    changes = read_batches(spark, f"{scratch}/out", "changes", surges.CHANGE_SCHEMA, keep_batch_id=True).collect()
    assert sorted((r["batch_id"], r["week_start"], r["stands"]) for r in changes) == [(0, monday, True), (1, before, True), (1, monday, False), (2, monday, True)]


def test_surges_over_batches_equal_one_pass(spark, sf001, scratch):
    world = read_table(spark, sf001, "world_events")
    parts = land(world, f"{scratch}/parts", "date_added", [dt.datetime(2015, 6, 1), dt.datetime(2016, 6, 1)])
    for some in (parts[:2], parts[2:]):
        move_into(spark, some, f"{scratch}/landing")
        found = surges.streaming_conflict_surges(spark, sf001, out_dir=f"{scratch}/out", source=f"{scratch}/landing", max_files_per_trigger=1)
    assert_same_rows(found.collect(), duck_for(sf001).sql(surges.STREAMING_CONFLICT_SURGES_SQL).fetchall())


def plain_confirmations(lines, archives) -> set[tuple]:
    held = {"text": defaultdict(set), "archive": defaultdict(set)}

    def add(feed: str, path: str, suffix: str, line: str) -> None:
        name = re.search(rf"(?:^|/)(\d{{8}}){suffix}$", path)
        fields = line.split("\t")
        if name and len(fields) == 58:
            held[feed][fields[0]].add(dt.datetime.strptime(name[1], "%Y%m%d").date())

    for row in lines:
        add("text", row["path"], r"\.export\.CSV", row["line"])
    for row in archives:
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            for line in archive.read(name).decode("utf-8", "replace").split("\n"):
                add("archive", row["path"], r"\.export\.CSV\.zip", line)
    out = set()
    for feed, other in (("text", "archive"), ("archive", "text")):
        for event, days in held[feed].items():
            for day in days:
                near = [(abs(d - day), d) for d in held[other][event] if abs((d - day).days) <= 3]
                out.add((feed, day, event, min(near)[1] if near else None))
    return out


@pytest.mark.parametrize("ahead", [None, "text", "archive"])
def test_feed_confirmation(spark, sf0001, scratch, ahead):
    lines, archives = read_table(spark, sf0001, "export_lines"), read_table(spark, sf0001, "day_archives")
    expected = plain_confirmations(lines.collect(), archives.collect())
    if ahead is None:
        found = confirmation.streaming_feed_confirmation(spark, sf0001, out_dir=f"{scratch}/out").collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected
        return
    day = F.regexp_extract("path", r"([0-9]{8})\.export", 1)
    cuts = ["20161115", "20161201", "20161216"]
    parts = {
        "text": land(lines.withColumn("day", day), f"{scratch}/lines", "day", cuts),
        "archive": land(archives.withColumn("day", day), f"{scratch}/archives", "day", cuts),
    }
    for step in range(5):  # one feed is a step ahead of the other, and every step is a restart
        for feed in parts:
            at = step if feed == ahead else step - 1
            if 0 <= at < 4:
                move_into(spark, parts[feed][at : at + 1], f"{scratch}/{feed}")
            elif at < 0:
                parts_schema = spark.read.parquet(parts[feed][0]).limit(0)
                parts_schema.write.mode("append").parquet(f"{scratch}/{feed}")
        found = confirmation.streaming_feed_confirmation(spark, "", out_dir=f"{scratch}/out", lines=f"{scratch}/text", archives=f"{scratch}/archive").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    still_open = read_batches(spark, f"{scratch}/out", "open", confirmation.CONFIRMED_SCHEMA, keep_batch_id=True)
    last = still_open.where(F.col("batch_id") == still_open.agg(F.max("batch_id")).first()[0])
    assert last.agg(F.min("file_date")).first()[0] > dt.date(2016, 12, 20)
