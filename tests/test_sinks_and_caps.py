"""Writers read back equal; merges are idempotent; the newest-N cap is exact."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventrank.operators import topn
from eventrank.operators.topn import newest_rows
from eventrank.plans import event_quality, rankings
from eventrank.sinks.files import export_csv, export_json, read_csv, read_json, write_rank_table
from eventrank.sinks.versions import committed_versions, merge_into
from eventrank.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_csv_round_trip_keeps_null_and_empty(spark, scratch):
    rows = [(1, "A", None), (2, "", "B"), (3, None, None), (4, 'q"uote,comma', "x")]
    df = spark.createDataFrame(rows, "event_id long, actor1_code string, actor2_code string")
    export_csv(df, f"{scratch}/csv")
    assert_same_rows(read_csv(spark, f"{scratch}/csv", "event_id long, actor1_code string, actor2_code string").collect(), rows)


def test_json_and_rank_table_round_trip(spark, scratch):
    rows = [("USA", 1.5, 0, None, None), ("CHN", 0.25, 1, 0.3, 4)]
    df = spark.createDataFrame(rows, "country string, pagerank2016 double, ranking2016 long, pagerank2015 double, ranking2015 long")
    export_json(df, f"{scratch}/json")
    assert_same_rows(read_json(spark, f"{scratch}/json", df.schema).collect(), rows)
    stored = write_rank_table(df, f"{scratch}/table", 2016, 2015)
    assert stored.schema == df.schema
    assert_same_rows(stored.collect(), rows)


def test_merge_is_idempotent_and_order_free(spark, sf0001, scratch):
    world = read_table(spark, sf0001, "world_events")
    first = world.where(F.col("date_added") < F.lit(dt.datetime(2015, 6, 1)))
    second = world.where(F.col("date_added") >= F.lit(dt.datetime(2015, 6, 1)))
    expected = event_quality.latest_event_rows(world).collect()
    a = event_quality.event_version_merge(spark, sf0001, out_dir=f"{scratch}/a", batches=[first, second])
    b = event_quality.event_version_merge(spark, sf0001, out_dir=f"{scratch}/b", batches=[second, first, second])
    assert_same_rows(a.collect(), expected)
    assert_same_rows(b.collect(), expected)
    # Replaying a committed snapshot number changes nothing.
    before = committed_versions(spark, f"{scratch}/a")
    merge_into(spark, f"{scratch}/a", first, event_quality.latest_event_rows, version=before[-1])
    assert committed_versions(spark, f"{scratch}/a") == before


@pytest.mark.parametrize("n", [1, 37, 500, 999, 5000])
def test_newest_rows_exact(spark, n, monkeypatch):
    monkeypatch.setattr(topn, "SMALL_CUT", 50)
    monkeypatch.setattr(topn, "BUCKETS", 8)
    rows = [(i, 20160100 + (i * 7919) % 5) for i in range(1000)]
    df = spark.createDataFrame(rows, "event_id long, sqldate int")
    expected = sorted(rows, key=lambda r: (-r[1], -r[0]))[:n]
    assert_same_rows(newest_rows(df, n).collect(), expected)


def test_extract_cap_cuts_older_rows_first(spark, sf001, scratch):
    capped = rankings.two_year_extract(read_table(spark, sf001, "world_events"), "19", "root", [2015, 2016], 100).collect()
    full = rankings.two_year_extract(read_table(spark, sf001, "world_events"), "19", "root", [2015, 2016], None).collect()
    expected = sorted(full, key=lambda r: (-r["sqldate"], -r["event_id"]))[:100]
    assert_same_rows(capped, expected)


def test_stored_extract_with_a_cutting_cap(spark, sf001, scratch):
    candidates = rankings.two_year_candidates(read_table(spark, sf001, "world_events"), "19", "root", [2015, 2016])
    full = candidates.collect()
    stored = rankings.store_capped_extract(candidates, f"{scratch}/extract", 250).collect()
    expected = sorted(full, key=lambda r: (-r["sqldate"], -r["event_id"]))[:250]
    assert_same_rows(stored, expected)
    assert_same_rows(rankings.store_capped_extract(candidates, f"{scratch}/whole", None).collect(), full)


def test_cap_per_family(spark):
    rows = [("a" if i % 3 else "b", i, 20160100 + (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "family string, event_id long, sqldate int")
    got = rankings._cap_per_group(df, "family", 40).collect()
    expected = []
    for fam in ("a", "b"):
        mine = [r for r in rows if r[0] == fam]
        expected += sorted(mine, key=lambda r: (-r[2], -r[1]))[:40]
    assert_same_rows(got, expected)
    assert rankings._cap_per_group(df, "family", 1000) is df
