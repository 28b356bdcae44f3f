"""Joins by time, context of fights, forecasts, blocs and article counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventrank.operators.joins import as_of_join, span_join
from eventrank.plans import article_reach, conflict_context, conflict_forecast
from eventrank.plans.cooperation_blocs import cooperation_blocs, find_blocs
from eventrank.schema import WORLD_EVENT_SCHEMA
from eventrank.sources.tables import read_table
from tests.conftest import duck_for
from tests.helpers import assert_same_rows


def test_as_of_join(spark):
    rng = random.Random(2)
    states = {(rng.choice("abc"), rng.randint(0, 30)): i for i in range(25)}
    left = [(rng.choice("abcd"), rng.randint(0, 32), i % 40) for i in range(200)] + [(None, 3, 1), ("a", None, 2), ("a", 5, 3), ("a", 5, 3)]
    found = as_of_join(
        spark.createDataFrame(left, "key string, time int, other int"),
        spark.createDataFrame([(k, t, v) for (k, t), v in states.items()], "key string, time int, value int"), ["key"], "time", ["value"],
    )

    def last(key, time):
        earlier = [(t, v) for (k, t), v in states.items() if k == key and time is not None and t < time]
        return max(earlier)[1] if earlier else None

    assert_same_rows(found.collect(), [(k, t, o, last(k, t)) for k, t, o in left])


def test_span_join(spark):
    rng = random.Random(3)
    day = dt.date(2015, 1, 1)
    spans = [(rng.choice("ab"), day + dt.timedelta(s), day + dt.timedelta(s + rng.randint(0, 50)), i) for i, s in enumerate(rng.choices(range(900), k=40))]
    spans += [("a", dt.date(1950, 1, 1), dt.date(2030, 1, 1), 99)]  # a very long one
    points = [(rng.choice("abc"), day + dt.timedelta(rng.randint(0, 1000)), i) for i in range(300)] + [("a", None, 300), (None, day, 301)]
    found = span_join(
        spark.createDataFrame(points, "key string, day date, point int"),
        spark.createDataFrame(spans, "key string, start date, end date, span int"), ["key"], "day", "start", "end",
    )
    expected = [(p, s) for k, d, p in points for other, start, end, s in spans if k == other and d is not None and start <= d <= end]
    assert_same_rows(found.select("point", "span").collect(), expected)
    parts = found.select("key", F.floor(F.unix_date("day") / 32).alias("bucket"), "span").where("span = 99").groupBy("bucket").count()
    assert parts.count() > 20  # the long span's points lie in many groups


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["fights_by_prior_rank", "conflict_side_takers", "relation_turning_points"])
def test_context_of_fights_equals_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    found = getattr(conflict_context, name)(spark, data_dir)
    expected = duck_for(data_dir).sql(getattr(conflict_context, f"{name.upper()}_SQL")).select(*found.columns).fetchall()
    assert_same_rows(found.collect(), expected)


def world(spark, rows: list[dict]):
    return spark.createDataFrame([[row.get(name) for name in WORLD_EVENT_SCHEMA.names] for row in rows], WORLD_EVENT_SCHEMA)


def steady_fights(per_month: dict[str, int]) -> list[dict]:
    months = [(year, month) for year in (2014, 2015, 2016) for month in range(1, 13)][:35]
    return [
        {"event_id": i * 1_000 + n * 10 + k, "month_year": year * 100 + month, "actor1_country": "XXX", "actor2_country": country,
         "event_root_code": "19", "date_added": dt.datetime(year, month, 10)}
        for i, (year, month) in enumerate(months) for k, (country, count) in enumerate(per_month.items()) for n in range(count)
    ]


def test_forecast_of_steady_counts_and_its_cut_off(spark, scratch):
    per_month = {"AAA": 1, "BBB": 7, "CCC": 40}
    rows = steady_fights(per_month)
    later = [
        {"event_id": 900_000 + n, "month_year": 201612, "actor1_country": "XXX", "actor2_country": "AAA", "event_root_code": "19", "date_added": dt.datetime(2016, 12, 5)}
        for n in range(30)
    ]
    # A back-dated event that entered the table too late, and a later version that moves a known event to another country.
    later += [rows[0] | {"event_id": 950_000, "date_added": dt.datetime(2016, 12, 1)}, rows[-1] | {"actor2_country": "AAA", "date_added": dt.datetime(2017, 1, 1)}]
    results = []
    for number, found in enumerate((rows, rows + later)):
        world(spark, found).write.parquet(f"{scratch}/{number}/world_events.parquet")
        forecast = conflict_forecast.conflict_forecast(spark, f"{scratch}/{number}", out_dir=f"{scratch}/{number}/out").collect()
        results.append({r["country"]: (r["n_known"], r["forecast"]) for r in forecast})
        assert {r["country"]: r["actual"] for r in forecast} == {"AAA": 30 * number, "BBB": 0, "CCC": 0}
    assert results[0] == results[1]
    assert {c: n for c, (n, _) in results[0].items()} == {c: 35 * n for c, n in per_month.items()}
    assert {c: f for c, (_, f) in results[0].items()} == pytest.approx(per_month, rel=0.01)
    errors = spark.read.parquet(f"{scratch}/0/out/errors").collect()
    assert sorted(r["month_year"] for r in errors) == list(range(201606, 201612))


def test_forecasts_beat_repeating_the_month_before(spark, sf001):
    errors = conflict_forecast.conflict_forecast_errors(spark, sf001).agg(F.sum("forecast_error"), F.sum("repeat_error")).first()
    assert errors[0] < errors[1]


def test_planted_blocs_are_found(spark):
    rng = random.Random(4)
    names = [f"{i:02d}" for i in range(30)]
    bloc = {name: int(name) % 3 for name in names}
    ties = []
    for graph in (1, 2):
        for a in names:
            for b in names:
                if a < b:
                    ties.append((graph, *rng.sample([a, b], 2), rng.randint(4, 9) if bloc[a] == bloc[b] else rng.randint(0, 3)))
    ties += [(1, "00", "00", 1_000), (1, "00", "01", -5), (1, None, "01", 3)]
    frame = spark.createDataFrame(ties, "year int, a string, b string, weight int")
    found = find_blocs(frame, ["year"])
    assert {(r["year"], r["country"]): r["bloc"] for r in found.collect()} == {(y, n): f"{bloc[n]:02d}" for y in (1, 2) for n in names}
    alone = find_blocs(frame.where("year = 2").drop("year").repartition(3))
    assert {r["country"]: r["bloc"] for r in alone.collect()} == {n: f"{bloc[n]:02d}" for n in names}


def test_blocs_cooperate_inside(spark, sf0001):
    found = cooperation_blocs(spark, sf0001).collect()
    assert len(found) == len({(r["year"], r["country"]) for r in found}) > 0
    inside, expected = (sum(r[name] * r["n_events"] for r in found) for name in ("share_inside", "share_expected"))
    assert inside > 2 * expected


def test_rounds_of_small_graphs_have_few_tasks(spark, scratch):
    pairs = [("A", "B"), ("B", "C"), ("A", "C"), ("D", "E"), ("E", "F"), ("D", "F"), ("C", "D")]
    rows = [{"event_id": i, "year": 2016, "actor1_country": a, "actor2_country": b, "goldstein": 1.0, "date_added": dt.datetime(2016, 1, 1)} for i, (a, b) in enumerate(pairs)]
    world(spark, rows).write.parquet(f"{scratch}/world_events.parquet")
    context, before = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    context.setJobGroup("blocs", "blocs")
    try:
        found = {r["country"]: r["bloc"] for r in cooperation_blocs(spark, scratch).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == dict(zip("ABCDEF", "AAADDD"))
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("blocs") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and all(stage.numTasks < 61 for stage in stages if stage)


def test_article_reach_is_close_and_grows_by_updates(spark, sf001, scratch):
    events = read_table(spark, sf001, "world_events")
    for part in (events.where("event_id % 3 = 0"), events.where("event_id % 3 != 0"), events.where("event_id % 3 = 1")):
        summaries = article_reach.update_summaries(spark, f"{scratch}/daily", part)
    found = {(r["country"], r["month"]): tuple(r)[2:] for r in article_reach.monthly_reach(summaries).collect()}
    exact = duck_for(sf001).sql("""
        WITH e AS (SELECT unnest([actor1_country, actor2_country]) AS country, source_url,
                          date_trunc('month', TRY_STRPTIME(CAST(sqldate AS VARCHAR), '%Y%m%d'))::DATE AS month FROM world_events WHERE source_url <> ''),
        f AS (SELECT DISTINCT * FROM e WHERE country <> '' AND month IS NOT NULL), k AS (SELECT DISTINCT country, month FROM f)
        SELECT k.country, k.month, count(DISTINCT source_url) FILTER (WHERE f.month = k.month),
               count(DISTINCT source_url) FILTER (WHERE f.month > k.month - INTERVAL 3 MONTH), count(DISTINCT source_url)
        FROM k JOIN f ON f.country = k.country AND f.month <= k.month AND f.month > k.month - INTERVAL 12 MONTH GROUP BY ALL""").fetchall()
    assert len(found) == len(exact)
    for country, month, *counts in exact:
        assert found[country, month] == pytest.approx(counts, rel=0.05)
    days = article_reach.articles_between(summaries, "2016-02-10", "2016-03-05").collect()
    counted = duck_for(sf001).sql("""SELECT country, count(DISTINCT source_url) FROM (SELECT unnest([actor1_country, actor2_country]) AS country, source_url FROM world_events
        WHERE sqldate BETWEEN 20160210 AND 20160305 AND source_url <> '') WHERE country <> '' GROUP BY ALL""").fetchall()
    assert dict(map(tuple, days)) == pytest.approx(dict(counted), rel=0.05)
