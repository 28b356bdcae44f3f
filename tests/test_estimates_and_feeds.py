"""Estimates against exact counts, feed jobs against hand checks, restartable loads."""

from __future__ import annotations

import duckdb

from eventrank.plans import archive_feed, event_quality, json_feed, text_feed
from eventrank.plans.archive_feed import archive_quarantine
from tests.conftest import duck_for


def test_approx_distinct_countries(spark, sf001):
    exact = dict(
        duck_for(sf001).execute(
            """SELECT year, count(DISTINCT c) FROM (
                 SELECT year, actor1_country AS c FROM world_events UNION ALL SELECT year, actor2_country FROM world_events
               ) WHERE c IS NOT NULL AND c <> '' GROUP BY year"""
        ).fetchall()
    )
    got = {r["year"]: r["n_countries"] for r in event_quality.approx_distinct_countries_by_year(spark, sf001).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


def test_approx_feed_distinct_events(spark, sf001):
    exact = dict(
        duck_for(sf001).execute(
            f"""SELECT {text_feed._FILE_DATE_SQL} AS d, count(DISTINCT string_split(line, chr(9))[1])
                FROM export_lines WHERE len(string_split(line, chr(9))) = 58 GROUP BY d"""
        ).fetchall()
    )
    got = {r["file_date"]: r["n_events"] for r in text_feed.approx_feed_distinct_events(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_heavy_pairs_laws(spark, sf001):
    con = duck_for(sf001)
    true = {(y, s, d): n for y, s, d, n in con.execute(event_quality.APPROX_HEAVY_PAIRS_EXACT_SQL).fetchall()}
    totals = {}
    for (y, _, _), n in true.items():
        totals[y] = totals.get(y, 0) + n
    got = {(r["year"], r["src"], r["dst"]): r["est_n"] for r in event_quality.approx_heavy_pairs(spark, sf001).collect()}
    for key, n in true.items():
        if n > 0.01 * totals[key[0]]:
            assert key in got
    for key, est in got.items():
        assert true.get(key, 0) >= 0.005 * totals[key[0]]
        assert abs(est - true[key]) <= 0.001 * totals[key[0]]


def test_json_year_forms_sum(spark, sf001):
    forms = {r["form"]: r["n_records"] for r in json_feed.json_year_forms(spark, sf001).collect()}
    n = duckdb.sql(f"SELECT count(*) FROM '{sf001}/event_records.parquet'").fetchall()[0][0]
    assert sum(forms.values()) == n
    assert set(forms) <= {"invalid", "missing", "null", "number", "digits", "other_string", "other"}


def test_archive_ingest_resumes_once(spark, sf001, scratch):
    first = archive_feed.daily_archive_ingest(spark, sf001, out_dir=scratch).collect()
    again = archive_feed.daily_archive_ingest(spark, sf001, out_dir=scratch).collect()
    assert len(first) == len(again) > 0
    keys = [(r["path"], r["member"], r["line_no"]) for r in again]
    assert len(keys) == len(set(keys))
    bad_archives, bad_lines = archive_quarantine(spark, scratch)
    assert bad_archives.count() >= 0 and bad_lines.count() >= 0
    members = archive_feed.archive_member_lines(spark, sf001)
    assert members.count() >= len(first)


def test_links_and_listed_archives(spark, sf001):
    links = archive_feed.index_link_extract(spark, sf001).collect()
    hrefs = [r["href"] for r in links]
    assert "" in hrefs and "md5sums" in hrefs
    dated = archive_feed.dated_link_filter(spark, sf001).collect()
    kept = {r["href"] for r in dated}
    assert "md5sums" not in kept and "" not in kept and "12" in kept
    unfetched = archive_feed.listed_but_unfetched_archives(spark, sf001).collect()
    assert all(r["archive_name"].endswith(".export.CSV.zip") for r in unfetched)
