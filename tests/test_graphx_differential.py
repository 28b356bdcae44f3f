"""The threshold and fixed-round loops against Spark's bundled GraphX PageRank.

GraphX (in the Spark distribution) normalises scores and starts fixed rounds at
1, so it is compared with ``normalize=True`` and ``initial=1``.
"""

from __future__ import annotations

import os

import numpy as np
import pytest

from eventrank.operators.pagerank import pagerank_fixed, pagerank_threshold


def graphx_ranks(spark, edges, path, tol=None, rounds=None, reset=0.15):
    ids = sorted({v for e in edges for v in e})
    num = {v: i + 1 for i, v in enumerate(ids)}
    with open(path, "w") as fh:
        for s, d in edges:
            fh.write(f"{num[s]} {num[d]}\n")
    jvm = spark.sparkContext._jvm
    level = jvm.org.apache.spark.storage.StorageLevel.MEMORY_ONLY()
    graph = jvm.org.apache.spark.graphx.GraphLoader.edgeListFile(spark.sparkContext._jsc.sc(), path, False, 1, level, level)
    ops = graph.ops()
    ranked = ops.pageRank(tol, reset) if tol is not None else ops.staticPageRank(rounds, reset)
    rows = ranked.vertices().toJavaRDD().collect()
    back = {i: v for v, i in num.items()}
    return {back[int(r._1())]: float(r._2()) for r in rows}


@pytest.fixture(scope="module")
def random_edges():
    rng = np.random.default_rng(11)
    names = [f"C{i:02d}" for i in range(25)]
    return [(names[rng.integers(25)], names[rng.integers(20)]) for _ in range(300)]


def test_threshold_matches_graphx(spark, random_edges, tmp_path):
    ref = graphx_ranks(spark, random_edges, os.path.join(tmp_path, "edges.txt"), tol=1e-4)
    df = spark.createDataFrame(random_edges, "src string, dst string")
    got = {r["id"]: r["pagerank"] for r in pagerank_threshold(df, tol=1e-4, normalize=True).collect()}
    assert set(got) == set(ref)
    for k, v in ref.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, v)


def test_fixed_rounds_match_graphx(spark, random_edges, tmp_path):
    ref = graphx_ranks(spark, random_edges, os.path.join(tmp_path, "edges.txt"), rounds=20)
    df = spark.createDataFrame(random_edges, "src string, dst string")
    got = {r["id"]: r["pagerank"] for r in pagerank_fixed(df, max_iter=20, initial=1.0, normalize=True).collect()}
    for k, v in ref.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, v)
