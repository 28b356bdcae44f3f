"""Event filters, version picks, positions and the comparison of two periods."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventrank.operators import events as ev
from eventrank.operators.pagerank import pagerank_threshold
from eventrank.operators.ranking import compare_periods, rank_positions

ROWS = [
    (1, 2016, "USA", "CHN", "061"),
    (2, 2016, "USA", "CHN", "0611"),
    (3, 2015, "USA", "USA", "190"),
    (4, 2015, "", "CHN", "061"),
    (5, 2016, None, "CHN", "190"),
    (6, 2014, "FRA", "DEU", "193"),
    (7, 2015, "FRA", "DEU", "190"),
    (8, 2016, "USA", "CHN", "061"),
]


@pytest.fixture(scope="module")
def events(spark):
    df = spark.createDataFrame(ROWS, "event_id long, year int, actor1_country string, actor2_country string, event_code string")
    return df.withColumn("event_root_code", F.substring("event_code", 1, 2))


def ids(df):
    return sorted(r["event_id"] for r in df.collect())


def test_filters(events):
    assert ids(ev.filter_actors_nonempty(events)) == [1, 2, 3, 6, 7, 8]
    assert ids(ev.filter_actors_not_null(events)) == [1, 2, 3, 4, 6, 7, 8]
    assert ids(ev.drop_self_loops(events)) == [1, 2, 4, 6, 7, 8]
    assert ids(ev.filter_root_code(events, "19")) == [3, 5, 6, 7]
    assert ids(ev.filter_event_code(events, "061")) == [1, 4, 8]
    assert ids(ev.filter_event_prefix(events, "061")) == [1, 2, 4, 8]
    assert ids(ev.filter_years(events, [2015, 2016])) == [1, 2, 3, 4, 5, 7, 8]


def test_prefix_is_literal(spark):
    df = spark.createDataFrame([(1, "06%"), (2, "0611"), (3, "06_1")], "event_id long, event_code string")
    assert ids(ev.filter_event_prefix(df, "06%")) == [1]
    assert ids(ev.filter_event_prefix(df, "06_")) == [3]


def test_version_picks(spark):
    t = dt.datetime
    rows = [
        (1, t(2016, 1, 1), "A", 1),
        (1, t(2016, 1, 1), "A", 1),  # an exact copy
        (1, t(2016, 1, 3), "B", 5),
        (1, t(2016, 1, 2), "C", 3),
        (2, t(2016, 2, 1), None, 2),
    ]
    df = spark.createDataFrame(rows, "event_id long, date_added timestamp, actor1_country string, num_mentions int")
    latest = {r["event_id"]: (r["actor1_country"], r["num_mentions"]) for r in ev.latest_versions(df).collect()}
    first = {r["event_id"]: (r["actor1_country"], r["num_mentions"]) for r in ev.first_versions(df).collect()}
    assert latest == {1: ("B", 5), 2: (None, 2)}
    assert first == {1: ("A", 1), 2: (None, 2)}


def test_positions_break_ties_by_id(spark):
    df = spark.createDataFrame([("B", 1.0), ("A", 1.0 + 1e-14), ("C", 2.0)], "id string, pagerank double")
    got = {r["id"]: r["ranking"] for r in rank_positions(df).collect()}
    assert got == {"C": 0, "A": 1, "B": 2}


def test_two_periods_keep_gaps(spark):
    toy = ["AB", "AB", "AC", "BC", "CA", "CC", "CD", "EA", "FA"]
    older = ["BA", "CA", "GA", "AG"]
    rows = [(2016, e[0], e[1]) for e in toy] + [(2015, e[0], e[1]) for e in older]
    edges = spark.createDataFrame(rows, "year int, src string, dst string")
    ranked = rank_positions(pagerank_threshold(edges, by=["year"]), by=["year"])
    got = {r["country"]: (r["ranking2016"], r["ranking2015"]) for r in compare_periods(ranked, 2016, 2015).collect()}
    assert got == {"C": (0, 3), "A": (1, 0), "B": (2, 2)}


def test_two_periods_empty_year_keeps_columns(spark):
    edges = spark.createDataFrame([(2016, "A", "B")], "year int, src string, dst string")
    ranked = rank_positions(pagerank_threshold(edges, by=["year"]), by=["year"])
    out = compare_periods(ranked, 2016, 2015)
    assert out.columns == ["country", "pagerank2016", "ranking2016", "pagerank2015", "ranking2015"]
    assert out.count() == 0


def test_latest_versions_where_uses_the_latest_version(spark):
    t = dt.datetime
    rows = [
        (1, t(2016, 1, 1), "190"),  # an older version passes ...
        (1, t(2016, 1, 5), "010"),  # ... but the latest does not: excluded
        (2, t(2016, 1, 1), "010"),  # an older version fails ...
        (2, t(2016, 1, 5), "193"),  # ... and the latest passes: included
        (3, t(2016, 1, 1), "195"),
        (3, t(2016, 1, 1), "195"),  # an exact copy
        (4, t(2016, 1, 1), "020"),
    ]
    df = spark.createDataFrame(rows, "event_id long, date_added timestamp, event_code string")
    got = ev.latest_versions_where(df, ["event_code"], F.col("event_code").startswith("19")).collect()
    assert sorted((r["event_id"], r["event_code"]) for r in got) == [(2, "193"), (3, "195")]
