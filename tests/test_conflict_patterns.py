"""Episodes, triangles and id-keyed ranks on made-up events, beside the reference SQL and by hand."""

from __future__ import annotations

import random
from datetime import date, datetime

import duckdb
import pytest

from eventrank.plans import conflict_patterns, rankings
from eventrank.schema import WORLD_EVENT_COLUMNS, WORLD_EVENT_SCHEMA
from tests.helpers import assert_same_rows


def store(spark, folder, events) -> str:
    """Rows ``(event_id, sqldate, actor 1, actor 2, root code, impact, day added)`` as the event table."""
    rows = []
    for event_id, sqldate, one, other, root, impact, added in events:
        values = dict(event_id=event_id, sqldate=sqldate, year=sqldate // 10000, actor1_country=one, actor2_country=other,
                      event_root_code=root, goldstein=impact, date_added=datetime(2016, 1, added))
        rows.append(tuple(values.get(c) for c in WORLD_EVENT_COLUMNS))
    spark.createDataFrame(rows, WORLD_EVENT_SCHEMA).write.parquet(f"{folder}/world_events.parquet")
    return folder


@pytest.mark.parametrize("job, sql", [
    (conflict_patterns.conflict_episodes, conflict_patterns.CONFLICT_EPISODES_SQL),
    (conflict_patterns.alliance_triangles, conflict_patterns.ALLIANCE_TRIANGLES_SQL),
    (conflict_patterns.id_keyed_conflict_rank, conflict_patterns.ID_KEYED_CONFLICT_RANK_SQL),
], ids=["episodes", "triangles", "ids"])
def test_random_events(spark, scratch, job, sql):
    draw = random.Random(5)
    names = ["Aa", "BB", "USA", "usa", " USA", "É", "FRA", "", None]  # Aa and BB share an id
    events = [
        (draw.randrange(300), draw.choice([2015, 2016]) * 10000 + draw.randrange(1, 14) * 100 + draw.randrange(1, 30), draw.choice(names), draw.choice(names),
         draw.choice(["19", "19", "04"]), draw.choice([1.5, -2.0, 0.1, -0.1, None, float("nan"), float("inf")]), 1 + number % 28)
        for number in range(900)
    ]
    newest = {}  # one row per event and day added, so that the latest version is a single row
    for event in events:
        newest[event[0], event[-1]] = event
    folder = store(spark, scratch, newest.values())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW world_events AS SELECT * FROM '{folder}/world_events.parquet/*.parquet'")
    got = job(spark, folder).collect()
    assert got
    assert_same_rows(got, con.execute(sql).fetchall())


def test_an_episode_ends_after_thirty_quiet_days(spark, scratch):
    events = [(1, 20160101, "A", "B", "19", 1.0, 1), (2, 20160131, "B", "A", "19", 1.0, 1), (3, 20160302, "A", "B", "19", 1.0, 1), (4, 20160230, "A", "B", "19", 1.0, 1)]
    got = {tuple(r) for r in conflict_patterns.conflict_episodes(spark, store(spark, scratch, events)).collect()}
    assert got == {("A", "B", date(2016, 1, 1), date(2016, 1, 31), 2, 1), ("A", "B", date(2016, 3, 2), date(2016, 3, 2), 1, 1)}


def test_countries_that_share_an_id_share_a_vertex(spark, scratch):
    events = [(1, 20160101, "Aa", "USA", "19", 1.0, 1), (2, 20160101, "USA", "BB", "19", 1.0, 1)]
    ranks = {r["country"]: r for r in conflict_patterns.id_keyed_conflict_rank(spark, store(spark, scratch, events)).collect()}
    assert ranks["Aa"]["vertex_id"] == ranks["BB"]["vertex_id"] == 2112
    assert ranks["Aa"]["pagerank"] == ranks["BB"]["pagerank"]
    assert sorted(r["ranking"] for r in ranks.values()) == [0, 1, 2]


def test_ranks_by_id_equal_ranks_by_name(spark, scratch):
    names = ["USA", "FRA", "DEU", "USA", "", None]  # none of them share an id
    events = [(i, 20160101, a, b, "19", 1.0, 1) for i, (a, b) in enumerate((a, b) for a in names for b in names)]
    folder = store(spark, scratch, events)
    by_id, by_name = (
        {(r["year"], r["country"]): r["pagerank"] for r in job(spark, folder).collect()} for job in (conflict_patterns.id_keyed_conflict_rank, rankings.pagerank_all_years)
    )
    assert len(by_id) == 3 and by_id == pytest.approx(by_name)
