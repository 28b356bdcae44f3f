"""Jobs without reference SQL, checked against plain-Python versions over the same tables."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile

import numpy as np
import pyarrow.parquet as pq

from eventrank.plans import archive_feed, rankings
from eventrank.sources.index_pages import list_links
from tests.conftest import duck_for


def test_fixed_point_job_solves_the_system(spark, sf001):
    edges = duck_for(sf001).execute(
        """WITH latest AS (
             SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY date_added DESC) rn FROM world_events)
             WHERE rn = 1)
           SELECT actor1_country, actor2_country FROM latest
           WHERE year = 2016 AND event_root_code = '19' AND actor1_country <> '' AND actor2_country <> ''"""
    ).fetchall()
    ids = sorted({v for e in edges for v in e})
    ix = {v: i for i, v in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        w[ix[s], ix[d]] += 1
    out = w.sum(axis=1, keepdims=True)
    p = np.divide(w, out, out=np.zeros_like(w), where=out > 0)
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * p.T, np.full(len(ids), 0.15))
    got = {r["country"]: r["pagerank"] for r in rankings.pagerank_fixed_point(spark, sf001).collect()}
    assert set(got) == set(ids)
    for v, x in zip(ids, exact):
        assert abs(got[v] - x) <= 1e-6 * x


def _links(folder):
    out = []
    for page in pq.read_table(os.path.join(folder, "index_pages.parquet")).to_pylist():
        for i, href in enumerate(list_links(page["html"]), start=1):
            out.append((page["page_id"], i, href))
    return out


def test_archive_member_lines_match_zipfile(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    expected = []
    for r in pq.read_table(os.path.join(folder, "archive_files.parquet")).to_pylist():
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["content"]))
            if zf.testzip() is not None:
                continue
        except Exception:
            continue
        for info in zf.infolist():
            pieces = zf.read(info).decode("utf-8", "replace").split("\n")
            if pieces and pieces[-1] == "":
                pieces = pieces[:-1]
            expected += [(r["file_id"], info.filename, i, line) for i, line in enumerate(pieces, start=1)]
    got = [(r["file_id"], r["member"], r["line_no"], r["line"]) for r in archive_feed.archive_member_lines(spark, folder).collect()]
    assert sorted(got) == sorted(expected)
    assert expected


def test_dated_links_and_unfetched_archives(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    links = _links(folder)

    def date_of(h):
        if re.fullmatch(r"[0-9]{8}", h[:8] or "x"):
            try:
                return dt.datetime.strptime(h[:8], "%Y%m%d").date()
            except ValueError:
                return None
        return None

    expected = [
        (p, i, h, date_of(h))
        for p, i, h in links
        if re.fullmatch(r"[0-9]{4}", h[:4]) or (0 < len(h) < 4 and h.isdigit() and h.isascii())
    ]
    got = [(r["page_id"], r["link_no"], r["href"], r["file_date"]) for r in archive_feed.dated_link_filter(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    fetched = {p.rsplit("/", 1)[-1] for p in pq.read_table(os.path.join(folder, "archive_files.parquet")).column("path").to_pylist() if "/" in p}
    pages = {}
    for p, _, h in links:
        m = re.fullmatch(r"([0-9]{8})\.export\.CSV\.zip", h)
        d = date_of(h) if m else None
        if d and dt.date(2016, 11, 1) <= d <= dt.date(2016, 12, 31) and h not in fetched:
            pages.setdefault((h, d), set()).add(p)
    want = sorted((h, d, len(ps)) for (h, d), ps in pages.items())
    got = sorted((r["archive_name"], r["file_date"], r["n_pages"]) for r in archive_feed.listed_but_unfetched_archives(spark, folder).collect())
    assert got == want


def _threshold_pagerank(weights: dict, tol: float = 1e-4, a: float = 0.15) -> dict:
    """Dense tolerance PageRank: vertices send only while their delta exceeds ``tol``."""
    ids = sorted({v for e in weights for v in e})
    ix = {v: i for i, v in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for (s, d), x in weights.items():
        w[ix[s], ix[d]] += x
    out = w.sum(axis=1, keepdims=True)
    p = np.divide(w, out, out=np.zeros_like(w), where=out > 0)
    delta = np.full(len(ids), a)
    score = delta.copy()
    while (delta > tol).any():
        delta = (1 - a) * p.T @ np.where(delta > tol, delta, 0.0)
        score += delta
    return dict(zip(ids, score))


def test_goldstein_weighted_rank_matches_dense_loop(spark, sf001):
    rows = duck_for(sf001).execute(
        """WITH latest AS (
             SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY date_added DESC) rn FROM world_events)
             WHERE rn = 1)
           SELECT year, actor1_country, actor2_country, sum(coalesce(CASE WHEN isnan(goldstein) THEN 0 ELSE abs(goldstein) END, 0))
           FROM latest
           WHERE event_root_code = '19' AND actor1_country <> '' AND actor2_country <> ''
           GROUP BY ALL"""
    ).fetchall()
    by_year: dict = {}
    for year, s, d, x in rows:
        if x > 0:
            by_year.setdefault(year, {})[(s, d)] = x
    got = rankings.goldstein_weighted_rank(spark, sf001).collect()
    assert {r["year"] for r in got} == set(by_year)
    for year, weights in by_year.items():
        expected = _threshold_pagerank(weights)
        mine = {r["country"]: r for r in got if r["year"] == year}
        assert set(mine) == set(expected)
        for v, x in expected.items():
            assert abs(mine[v]["pagerank"] - x) <= 1e-9 * x
        order = sorted(expected, key=lambda v: (-expected[v], v))
        assert [mine[v]["ranking"] for v in order] == list(range(len(order)))


def test_goldstein_weighted_rank_odd_scores(spark, scratch):
    t = dt.datetime
    # Made-up events: NULL and NaN scores count as zero, a pair scoring zero
    # drops out, and only the latest version of event 1 counts.
    rows = [
        (1, 2016, "19", "AAA", "BBB", -10.0, t(2016, 1, 1)),
        (1, 2016, "19", "AAA", "BBB", -2.0, t(2016, 1, 3)),
        (2, 2016, "19", "BBB", "CCC", None, t(2016, 1, 1)),
        (3, 2016, "19", "BBB", "CCC", float("nan"), t(2016, 1, 1)),
        (4, 2016, "19", "BBB", "CCC", 4.0, t(2016, 1, 1)),
        (5, 2016, "19", "CCC", "DDD", 0.0, t(2016, 1, 1)),
        (6, 2016, "19", "CCC", "AAA", -6.0, t(2016, 1, 1)),
        (7, 2016, "18", "CCC", "BBB", -9.0, t(2016, 1, 1)),
        (8, 2016, "19", "", "BBB", -9.0, t(2016, 1, 1)),
    ]
    schema = "event_id long, year int, event_root_code string, actor1_country string, actor2_country string, goldstein double, date_added timestamp"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "world_events.parquet"))
    got = {r["country"]: r["pagerank"] for r in rankings.goldstein_weighted_rank(spark, scratch).collect()}
    expected = _threshold_pagerank({("AAA", "BBB"): 2.0, ("BBB", "CCC"): 4.0, ("CCC", "AAA"): 6.0})
    assert set(got) == set(expected)
    for v, x in expected.items():
        assert abs(got[v] - x) <= 1e-9 * x
