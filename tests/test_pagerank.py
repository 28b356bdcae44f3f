"""PageRank loops against hand-computed values, a dense solve and properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventrank.operators.pagerank import pagerank_fixed, pagerank_fixed_point, pagerank_threshold
from tests.helpers import close

# A toy graph with parallel edges (A->B twice), a self-loop (C->C), a sink (D)
# and two vertices that only send (E, F).
TOY = ["AB", "AB", "AC", "BC", "CA", "CC", "CD", "EA", "FA"]


@pytest.fixture(scope="module")
def toy(spark):
    return spark.createDataFrame([(e[0], e[1]) for e in TOY], "src string, dst string")


def scores(df) -> dict:
    return {r["id"]: r["pagerank"] for r in df.collect()}


@pytest.mark.parametrize(
    "kwargs, expected",
    [
        ({}, {"A": 0.737741730, "B": 0.567970977, "C": 1.174442055, "D": 0.482741730, "E": 0.15, "F": 0.15}),
        ({"normalize": True}, {"A": 1.356601532, "B": 1.044417397, "C": 2.159630974, "D": 0.887693001, "E": 0.275828547, "F": 0.275828547}),
        ({"tol": 0.01}, {"A": 0.723890024, "B": 0.554241886, "C": 1.128500381, "D": 0.468890024, "E": 0.15, "F": 0.15}),
    ],
)
def test_threshold_toy(toy, kwargs, expected):
    got = scores(pagerank_threshold(toy, **kwargs))
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9


def test_fixed_rounds_toy(toy):
    got = scores(pagerank_fixed(toy, max_iter=20, reset_prob=0.0001))
    expected = {"A": 0.000790505, "B": 0.000625513, "C": 0.001476957, "D": 0.000590525, "E": 0.0001, "F": 0.0001}
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9
    got = scores(pagerank_fixed(toy, max_iter=20, reset_prob=0.0001, initial=1.0, normalize=True))
    expected = {"A": 1.147004499, "B": 0.943423408, "C": 2.762566567, "D": 1.136740208, "E": 0.005132659, "F": 0.005132659}
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9
    # B and D swap places between the two settings, so the start value matters.
    assert (got["B"] < got["D"]) and (scores(pagerank_fixed(toy, 20, 0.0001))["B"] > scores(pagerank_fixed(toy, 20, 0.0001))["D"])


def dense_solution(edges, a=0.15):
    ids = sorted({v for e in edges for v in e})
    ix = {v: i for i, v in enumerate(ids)}
    n = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        n[ix[s], ix[d]] += 1
    out = n.sum(axis=1, keepdims=True)
    p = np.divide(n, out, out=np.zeros_like(n), where=out > 0)
    x = np.linalg.solve(np.eye(len(ids)) - (1 - a) * p.T, np.full(len(ids), a))
    return dict(zip(ids, x))


def test_fixed_point_matches_dense_solve(toy):
    got = scores(pagerank_fixed_point(toy, rel_tol=1e-7))
    exact = dense_solution([(e[0], e[1]) for e in TOY])
    for k, v in exact.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_fixed_point_random_graph(spark):
    rng = np.random.default_rng(7)
    names = [f"N{i}" for i in range(30)]
    edges = [(names[rng.integers(30)], names[rng.integers(30)]) for _ in range(200)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = scores(pagerank_fixed_point(df))
    exact = dense_solution(edges)
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_properties(spark, toy):
    base = scores(pagerank_threshold(toy))
    # Row order and partitioning do not matter.
    shuffled = scores(pagerank_threshold(toy.repartition(5).orderBy(F.rand(3))))
    assert all(close(base[k], shuffled[k]) for k in base)
    # Doubling every edge keeps every transition probability.
    doubled = scores(pagerank_threshold(toy.unionAll(toy)))
    assert all(close(base[k], doubled[k]) for k in base)
    # Unnormalised scores are at least the reset probability.
    assert min(base.values()) >= 0.15 - 1e-12
    # Normalised scores sum to the vertex count.
    norm = scores(pagerank_threshold(toy, normalize=True))
    assert abs(sum(norm.values()) - len(norm)) < 1e-9


def test_grouped_equals_separate(spark, toy):
    other = spark.createDataFrame([("B", "A"), ("C", "A"), ("G", "A"), ("A", "G")], "src string, dst string")
    both = toy.withColumn("g", F.lit(1)).unionByName(other.withColumn("g", F.lit(2)))
    grouped = pagerank_threshold(both, by=["g"]).collect()
    one = scores(pagerank_threshold(toy))
    two = scores(pagerank_threshold(other))
    for r in grouped:
        ref = one if r["g"] == 1 else two
        assert close(r["pagerank"], ref[r["id"]])
    assert len(grouped) == len(one) + len(two)


def test_weighted_rows_equal_repeated_rows(spark, toy):
    counted = toy.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    a = scores(pagerank_threshold(toy))
    b = scores(pagerank_threshold(counted, weight="n"))
    assert all(close(a[k], b[k]) for k in a)


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    assert pagerank_threshold(empty).count() == 0
    assert pagerank_fixed(empty).count() == 0


def test_invalid_parameters(toy):
    with pytest.raises(ValueError):
        pagerank_threshold(toy, reset_prob=1.5)
    with pytest.raises(ValueError):
        pagerank_threshold(toy, tol=0)
