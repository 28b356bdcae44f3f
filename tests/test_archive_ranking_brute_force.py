"""The archive ranking against a plain-Python computation over the same tables (sf0.1)."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile

import numpy as np
import pyarrow.parquet as pq

from eventrank.plans.archive_feed import recent_conflict_rank_from_archives
from eventrank.sources.index_pages import list_links


def brute_force(folder: str, as_of=dt.date(2017, 1, 1), days=6, rounds=20, a=0.0001, n=20):
    pages = pq.read_table(os.path.join(folder, "index_pages.parquet")).to_pylist()
    listed = set()
    for page in pages:
        for href in list_links(page["html"]):
            m = re.fullmatch(r"([0-9]{8})\.export\.CSV\.zip", href)
            if not m:
                continue
            try:
                day = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
            except ValueError:
                continue
            if day <= as_of:
                listed.add((day, href))
    newest = sorted({d for d, _ in listed}, reverse=True)[:days]
    names = {h for d, h in listed if d in newest}
    archives = pq.read_table(os.path.join(folder, "archive_files.parquet")).to_pylist()
    latest = {}
    for r in archives:
        if r["path"].rsplit("/", 1)[-1] in names:
            key = (r["fetched_at"], r["file_id"])
            if r["path"] not in latest or key > latest[r["path"]][0]:
                latest[r["path"]] = (key, r["content"])
    edges = []
    for _, content in latest.values():
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            if zf.testzip() is not None:
                continue
        except Exception:
            continue
        for info in zf.infolist():
            text = zf.read(info).decode("utf-8", "replace")
            pieces = text.split("\n")
            if pieces and pieces[-1] == "":
                pieces = pieces[:-1]
            for line in pieces:
                f = line.split("\t")
                if len(f) == 58 and f[7] != "" and f[17] != "" and f[28] == "19":
                    edges.append((f[7], f[17]))
    if not edges:
        return [], 0
    ids = sorted({v for e in edges for v in e})
    ix = {v: i for i, v in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        w[ix[s], ix[d]] += 1
    out = w.sum(axis=1, keepdims=True)
    p = np.divide(w, out, out=np.zeros_like(w), where=out > 0)
    r = np.full(len(ids), a)
    for _ in range(rounds):
        r = a + (1 - a) * (p.T @ r)
    ranked = sorted(zip(ids, r), key=lambda t: (-round(t[1], 12), t[0]))[:n]
    return ranked, len(edges)


def test_archive_ranking_matches_brute_force(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    expected, n_lines = brute_force(folder)
    assert expected and n_lines > 0
    got = recent_conflict_rank_from_archives(spark, folder, out_dir=scratch).collect()
    assert [r["country"] for r in got] == [c for c, _ in expected]
    for r, (_, score) in zip(got, expected):
        assert abs(r["pagerank"] - score) <= 1e-12 + 1e-9 * score
    stats = spark.read.json(f"{scratch}/stats").first()["qualifying_lines"]
    assert stats == n_lines
